"""Plan shapes: one price scan per job, filters and column pruning reaching the
Parquet scan, a bounded number of shuffles, and no Python evaluation."""

from __future__ import annotations

import re

import pytest

from marketlens.plans import companies, histories, ingest, prices, quality, sectors

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


def _price_scans(formatted: str) -> list[str]:
    """The detail blocks of the Parquet scans of the price table."""
    blocks = re.split(r"\n(?=\(\d+\) )", formatted)
    return [b for b in blocks if b.split("\n")[0].endswith("Scan parquet ")
            and "quotes.parquet" in b]


def _shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning|Exchange rangepartitioning", plan))


@pytest.mark.parametrize("job,max_shuffles", [
    (lambda s, d: prices.stock_statistics(s, d, save=False), 2),
    (lambda s, d: sectors.sector_trends(s, d, save=False), 2),
    (lambda s, d: companies.same_trend_companies(s, d, save=False), 4),
], ids=["stock_statistics", "sector_trends", "same_trend_companies"])
def test_headline_plans(spark, sf001, job, max_shuffles):
    df = job(spark, sf001)
    plan = _plan(df)
    scans = _price_scans(_formatted(df))
    assert len(scans) == 1
    scan = scans[0]
    assert "GreaterThanOrEqual(date,2008-01-01)" in scan
    assert "LessThanOrEqual(date,2018-12-31)" in scan
    assert "ReadSchema: struct<ticker:string,close:double,volume:bigint,date:date>" in scan
    assert _shuffles(plan) <= max_shuffles


@pytest.mark.parametrize("job", [
    prices.top_movers, prices.ticker_year_statistics, prices.largest_annual_moves,
    prices.annual_volume_leaders, prices.yearly_market_trends, prices.ticker_boundary_rows,
    sectors.industry_trends, sectors.sector_top_movers, sectors.sector_period_trends,
    sectors.sector_change_quantiles_approx, companies.company_history,
    companies.company_trend_labels, companies.trend_group_members,
    companies.trend_group_sizes, ingest.price_quarantine, ingest.price_validation_summary,
    quality.duplicate_price_days, quality.unlisted_tickers,
    prices.ticker_year_gaps, prices.volume_spikes, sectors.sector_volume_share,
    sectors.sector_breadth, sectors.exchange_trends, sectors.industry_top_movers,
    companies.company_run_breaks,
], ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_movers_is_a_bounded_top_k(spark, sf001):
    plan = _plan(prices.top_movers(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_ranked_groups_limit_before_shuffle(spark, sf001):
    plan = _plan(prices.annual_volume_leaders(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_shared_reports_scan_prices_once(spark, sf001):
    from marketlens.plans import shared

    lines = shared.shared_annual_reports(spark, sf001)
    assert not _price_scans(_formatted(lines))
    assert lines.count() > 0


@pytest.mark.parametrize("job", [
    lambda s, d: prices.stock_statistics(s, d, save=False),
    lambda s, d: sectors.sector_trends(s, d, save=False),
    lambda s, d: companies.same_trend_companies(s, d, save=False),
    quality.duplicate_price_days,
], ids=["stock_statistics", "sector_trends", "same_trend_companies", "duplicate_price_days"])
def test_price_side_combines_before_the_shuffle(spark, sf001, job):
    """The first exchange above the price scan carries partial aggregates, so a
    ticker holding a large share of the rows is collapsed in each map task."""
    plan = _plan(job(spark, sf001))
    lines = plan.splitlines()
    scan = max(i for i, line in enumerate(lines) if "quotes.parquet" in line)
    above = [line for line in lines[:scan] if "Exchange hashpartitioning" in line]
    assert above
    first_exchange = max(i for i, line in enumerate(lines[:scan])
                         if "Exchange hashpartitioning" in line)
    below = "\n".join(lines[first_exchange:scan])
    assert "partial_" in below


def _parsed_listings(spark, data_dir):
    from marketlens.sources import raw_listings, tables

    return raw_listings.parse_listing_lines(tables.load_listing_lines(spark, data_dir))


def _line_counts(spark, data_dir):
    from marketlens.sources import raw_prices

    return raw_prices.validation_summary(ingest.classified_lines(spark, data_dir))


@pytest.mark.parametrize("job", [_parsed_listings, _line_counts, ingest.classified_lines],
                         ids=["listings", "line_counts", "price_lines"])
def test_parsing_plans_stay_small(spark, sf001, job):
    """No filter or aggregate inlines the chain of parsing projections into one
    oversized expression (which would fail code generation)."""
    # A filter on the computed status pushed below the parsing projections gives
    # a plan of about 40,000 characters; the parsing plans stay near 5,000.
    assert len(_plan(job(spark, sf001))) < 15000


@pytest.mark.parametrize("job", [prices.ticker_boundary_rows, prices.volume_spikes],
                         ids=lambda f: f.__name__)
def test_small_bounds_are_broadcast_to_the_price_rows(spark, sf001, job):
    """The per-key bounds or means are small here, so the price rows are joined
    to them where they are read, without shuffling the rows."""
    df = job(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_split_adjustment_carries_only_the_columns_it_uses(spark, sf001):
    scan, = _price_scans(_formatted(histories.split_adjusted_prices(spark, sf001)))
    assert ("ReadSchema: struct<ticker:string,close:double,adj_close:double,volume:bigint,date:date>"
            in scan)
