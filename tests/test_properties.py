"""Laws the jobs must keep whatever the physical layout of their input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.operators import sectors, summaries
from marketlens.plans.common import period_prices
from marketlens.plans.prices import statistics_frame
from tests.compare import assert_same


def test_input_order_and_partitioning_do_not_matter(spark, sf001):
    prices = period_prices(spark, sf001)
    shuffled = prices.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5))
    assert_same(statistics_frame(shuffled).collect(), statistics_frame(prices).collect())
    assert_same(summaries.ticker_year_summary(shuffled).collect(),
                summaries.ticker_year_summary(prices).collect())


def test_duplicating_every_row_keeps_means_and_changes(spark, sf001):
    prices = period_prices(spark, sf001)
    doubled = prices.unionByName(prices)
    keep = ["ticker", "min_close", "max_close", "mean_volume", "pct_change"]
    assert_same(statistics_frame(doubled).select(*keep).collect(),
                statistics_frame(prices).select(*keep).collect())


def test_pooled_equals_per_ticker_when_day_counts_match(spark):
    joined = spark.createDataFrame(
        [("S", 2010, "A", 100.0, 1.0, 30.0, 3, 10.0),
         ("S", 2010, "B", 200.0, 2.0, 60.0, 3, 20.0)],
        "sector string, year int, ticker string, annual_volume double, pct_change double, "
        "sum_close double, trading_days bigint, mean_close double",
    )
    per_ticker = sectors.group_trends(joined, ["sector", "year"]).first()
    pooled = sectors.group_trends(joined, ["sector", "year"], "pooled").first()
    assert per_ticker["mean_close"] == pytest.approx(pooled["mean_close"])
    assert per_ticker["mean_volume"] == 150.0
    assert per_ticker["mean_pct_change"] == 1.5


def test_period_rollup_equals_direct_statistics(spark, sf001):
    prices = period_prices(spark, sf001)
    direct = summaries.ticker_period_summary(prices)
    rolled = summaries.period_from_years(summaries.ticker_year_summary(prices))
    cols = ["ticker", "min_close", "max_close", "mean_volume", "pct_change", "first_date",
            "last_date", "trading_days"]
    assert_same(rolled.select(*cols).collect(), direct.select(*cols).collect())
