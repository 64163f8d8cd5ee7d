"""Approximate aggregates: sketches that stay small whatever the group size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000

# Relative standard deviation of the HyperLogLog++ distinct counter.
DISTINCT_RSD = 0.01


def change_quantiles(joined: DataFrame, keys: list[str]) -> DataFrame:
    """Exact count and approximate median and 90th percentile of non-NULL changes."""
    valid = joined.where(F.col("pct_change").isNotNull())
    q = F.percentile_approx("pct_change", [0.5, 0.9], QUANTILE_ACCURACY)
    return valid.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        *keys,
        "n",
        F.col("_q")[0].alias("p50_change"),
        F.col("_q")[1].alias("p90_change"),
    )


def distinct_tickers_per_year(prices: DataFrame) -> DataFrame:
    """Estimated number of distinct tickers per calendar year (HyperLogLog++)."""
    return prices.groupBy(F.year("date").alias("year")).agg(
        F.approx_count_distinct("ticker", rsd=DISTINCT_RSD).alias("tickers_approx")
    )
