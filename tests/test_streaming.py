"""Streaming jobs fed in two waves: the second wave holds late rows for old years
and the job restarts from its checkpoint in between.  After both waves the
maintained tables equal the batch results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from marketlens.operators.cleaning import drop_invalid_prices
from marketlens.plans import daily, ingest, prices, sectors
from marketlens.sources import schemas
from marketlens.sources.published import Publication
from marketlens.streaming import jobs
from tests.compare import assert_same


def _land(table: str, src_dir: str, landing: str, parts: range, n_parts: int) -> None:
    """Copy row slices of a table into the landing folder, one file per slice."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    # Reverse the rows so later waves carry the earliest dates (late rows).
    data = data.take(list(range(data.num_rows - 1, -1, -1)))
    step = -(-data.num_rows // n_parts)
    for i in parts:
        pq.write_table(data.slice(i * step, step),
                       os.path.join(landing, f"{table}-{i:03d}.parquet"))


@pytest.fixture()
def landing():
    return tempfile.mkdtemp(prefix="landing-", dir="/tmp")


@pytest.mark.parametrize("job,batch", [
    (jobs.stock_statistics_stream, lambda s, d: prices.stock_statistics(s, d, save=False)),
    (jobs.annual_summary_stream, prices.annual_summary),
    (jobs.sector_trends_stream, lambda s, d: sectors.sector_trends(s, d, save=False)),
    (jobs.one_price_per_day_stream, daily.one_price_per_day),
], ids=["stock_statistics", "annual_summary", "sector_trends", "one_price_per_day"])
def test_two_waves_equal_batch(spark, sf001, landing, job, batch):
    source = os.path.join(landing, "quotes*.parquet")
    _land("quotes", sf001, landing, range(0, 3), 5)
    first = job(spark, sf001, source=source).count()
    assert first > 0
    _land("quotes", sf001, landing, range(3, 5), 5)
    result = job(spark, sf001, source=source)
    assert_same(result.collect(), batch(spark, sf001).collect())


def test_ingest_stream_two_waves(spark, sf001, landing):
    source = os.path.join(landing, "quote_lines*.parquet")
    _land("quote_lines", sf001, landing, range(0, 2), 4)
    jobs.price_ingest_stream(spark, sf001, source=source)
    _land("quote_lines", sf001, landing, range(2, 4), 4)
    streamed = jobs.price_ingest_stream(spark, sf001, source=source)
    assert_same(streamed.collect(), ingest.price_file_ingest(spark, sf001).collect())
    quarantined = jobs.ingested_quarantine(spark, sf001, source=source)
    assert_same(quarantined.collect(), ingest.price_quarantine(spark, sf001).collect())
    # A rerun with nothing new changes nothing.
    again = jobs.price_ingest_stream(spark, sf001, source=source)
    assert again.count() == streamed.count()


def test_nothing_landed_gives_empty_tables(spark, sf001, landing):
    stats = jobs.stock_statistics_stream(
        spark, sf001, source=os.path.join(landing, "quotes*.parquet"))
    assert stats.count() == 0
    assert stats.columns == ["ticker", "min_close", "max_close", "mean_volume",
                             "pct_change"]
    trends = jobs.sector_trends_stream(
        spark, sf001, source=os.path.join(landing, "quotes*.parquet"))
    assert trends.count() == 0
    ingested = jobs.price_ingest_stream(
        spark, sf001, source=os.path.join(landing, "quote_lines*.parquet"))
    assert ingested.count() == 0
    assert ingested.columns[:3] == ["source", "line_no", "ticker"]


def test_odd_rows_stream_like_batch(spark, odd, landing):
    source = os.path.join(landing, "quotes*.parquet")
    _land("quotes", odd, landing, range(0, 2), 3)
    jobs.annual_summary_stream(spark, odd, source=source)
    _land("quotes", odd, landing, range(2, 3), 3)
    streamed = jobs.annual_summary_stream(spark, odd, source=source)
    assert_same(streamed.collect(), prices.annual_summary(spark, odd).collect())
    trends = jobs.sector_trends_stream(spark, odd, source=source)
    assert_same(trends.collect(), sectors.sector_trends(spark, odd, save=False).collect())


def test_a_single_file_is_a_source(spark, odd, landing):
    data = pq.read_table(os.path.join(odd, "quotes.parquet"))
    pq.write_table(data, os.path.join(landing, "quotes.parquet"))
    # A file whose name only begins alike isn't read.
    pq.write_table(data, os.path.join(landing, "quotes.parquet_backup"))
    streamed = jobs.stock_statistics_stream(spark, landing)
    assert_same(streamed.collect(), prices.stock_statistics(spark, odd, save=False).collect())


def test_late_copies_change_a_settled_day(spark, landing):
    source = os.path.join(landing, "*.parquet")
    day = "DATE '2015-03-02'"

    def land(*closes: float) -> list[tuple]:
        rows = " UNION ALL ".join(
            f"SELECT 'AB' AS ticker, 1D AS open, {close}D AS close, 1D AS adj_close, 1D AS low, "
            f"1D AS high, 5L AS volume, {day} AS date" for close in closes)
        spark.sql(rows).coalesce(1).write.mode("append").parquet(landing)
        result = jobs.one_price_per_day_stream(spark, landing, source=source)
        return [(r.close, r.n_rows, r.n_versions) for r in result.collect()]

    assert land(10, 10, 11) == [(10.0, 3, 2)]
    assert land(11, 11) == [(11.0, 5, 2)]
    assert jobs.one_price_per_day_stream(spark, landing, source=source).count() == 1


def test_settled_days_of_odd_rows_equal_batch(spark, landing):
    source = os.path.join(landing, "*.parquet")
    day, next_year = dt.date(2015, 3, 2), dt.date(2016, 1, 4)
    row = ("A", 1.0, 2.0, None, 1.0, 3.0, 5, day)  # ticker, open, close, adj_close, low, high, volume, date
    waves = [
        [row, row, ("A", None, 2.0, 4.0, None, 9.0, 5, day), ("", 1.0, -0.0, 1.0, 1.0, 1.0, 0, day),
         ("", 1.0, 0.0, 2.0, 1.0, 1.0, 0, day), (None, *row[1:]), (*row[:-1], None)],
        [(*row[:2], None, *row[3:]), (*row[:6], None, day)],
        [("A", 1.0, 7.0, 7.0, 1.0, 7.0, 5, day)] * 4 + [("A", *row[1:-1], next_year), row],
    ]
    for wave in waves:
        spark.createDataFrame(wave, schemas.PRICES).coalesce(1).write.mode("append").parquet(landing)
        streamed = jobs.one_price_per_day_stream(spark, landing, source=source)
        landed = drop_invalid_prices(spark.read.schema(schemas.PRICES).parquet(landing))
        assert_same(streamed.collect(), daily.settle_days(landed).collect())


def test_settling_a_batch_shuffles_its_rows_once_per_step(spark, sf001, landing, monkeypatch):
    _land("quotes", sf001, landing, range(0, 1), 5)
    plans = []

    def watch(owner, name: str, position: int) -> None:
        function = getattr(owner, name)

        def watched(*args):
            plans.append(args[position]._jdf.queryExecution().executedPlan().toString())
            return function(*args)

        monkeypatch.setattr(owner, name, watched)

    watch(jobs, "save_step", 0)
    watch(Publication, "write", 2)
    jobs.one_price_per_day_stream(spark, sf001, source=os.path.join(landing, "quotes*.parquet"))
    # Saved as they landed, then counted by version, then settled by day.
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [0, 1, 1]
