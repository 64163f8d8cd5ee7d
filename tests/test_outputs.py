"""Saved tables, text reports and the approximate aggregates."""

from __future__ import annotations

import glob
import math
import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import prices, sectors
from marketlens.plans.shared import shared_annual_reports
from marketlens.sources.sinks import output_path
from tests.compare import assert_same, duckdb_rows


def _report_lines(spark, name: str) -> list[str]:
    path = output_path(spark, "reports", name)
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as f:
            lines.extend(f.read().splitlines())
    return lines


def test_statistics_table_and_report_round_trip(spark, sf001):
    first = prices.stock_statistics(spark, sf001).collect()
    again = prices.stock_statistics(spark, sf001).collect()
    assert first == again
    assert spark.table("stock_statistics").count() == len(first)
    lines = _report_lines(spark, "stock_statistics")
    assert lines == [r[0] for r in prices.stock_statistics_report(spark, sf001).collect()]
    assert [line.split(",")[0] for line in lines] == [r["ticker"] for r in first]


def test_annual_summary_saved_by_year(spark, sf001):
    prices.annual_summary(spark, sf001)
    files = spark.table("annual_summary").inputFiles()
    years = sorted({os.path.basename(os.path.dirname(f)) for f in files})
    assert years == [f"year={y}" for y in range(2008, 2019)]
    saved = spark.table("annual_summary")
    pruned = saved.where(F.col("year") == 2012)
    assert "PartitionFilters: [isnotnull(year" in pruned.sparkSession._jvm.PythonSQLUtils \
        .explainString(pruned._jdf.queryExecution(), "formatted")


def test_returned_results_outlive_a_rerun(spark, sf001, odd):
    held = prices.stock_statistics(spark, sf001)
    before = held.collect()
    shared_annual_reports(spark, odd)
    assert held.collect() == before


def test_shared_reports_match_separate_jobs(spark, sf001):
    lines = shared_annual_reports(spark, sf001)
    by_report = {}
    for r in lines.collect():
        by_report.setdefault(r["report"], []).append(r["line"])
    separate = [r[0] for r in prices.stock_statistics_report(spark, sf001).collect()]
    assert by_report["stock_statistics"] == separate
    assert sorted(by_report["sector_trends"]) == sorted(
        r[0] for r in sectors.sector_trends_report(spark, sf001).collect())


def test_distinct_ticker_estimate_within_five_percent(spark, sf001):
    got = {r["year"]: r["tickers_approx"] for r in
           prices.distinct_tickers_per_year_approx(spark, sf001).collect()}
    exact = dict(duckdb_rows(sf001, prices.DISTINCT_TICKERS_PER_YEAR_SQL))
    assert got.keys() == exact.keys()
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


def test_change_quantiles_within_rank_bound(spark, sf001):
    joined = sectors.ticker_year_sectors(spark, sf001).where(
        F.col("pct_change").isNotNull())
    values = {}
    for r in joined.collect():
        values.setdefault((r["sector"], r["year"]), []).append(r["pct_change"])
    got = sectors.sector_change_quantiles_approx(spark, sf001).collect()
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[(r["sector"], r["year"])])
        n = len(vals)
        assert r["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r["p50_change"]), (0.9, r["p90_change"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - target) <= slack for k in ranks), (q, v, vals)


def test_sector_trends_from_annual_reads_saved_summary(spark, sf001):
    df = sectors.sector_trends_from_annual(spark, sf001)
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")
    assert "quotes.parquet" not in plan
    assert_same(df.collect(), duckdb_rows(sf001, sectors.SECTOR_TRENDS_SQL))


@pytest.mark.parametrize("name", ["sector_trends_tsv", "same_trend_tsv"])
def test_tsv_reports_are_written(spark, sf001, name):
    from marketlens.plans import companies

    job = getattr(sectors, name, None) or getattr(companies, name)
    rows = [r[0] for r in job(spark, sf001).collect()]
    assert sorted(_report_lines(spark, name)) == sorted(rows)
    assert all("\t" in line for line in rows)


def test_tsv_keeps_blanks_and_quotes(spark, scratch):
    from marketlens.sources.sinks import write_tsv

    path = os.path.join(scratch, "tickers-tsv")
    write_tsv(spark.createDataFrame([('AC ', 1.5, None), ('A"C', 1e-7, 2)], "t string, x double, n long"),
              path)
    assert sorted(r[0] for r in spark.read.text(path).collect()) == ['A"C\t1.0E-7\t2', "AC \t1.5\t"]
