"""Attaching company attributes to ticker summaries and averaging them per group.

The price side is always aggregated to ticker-year rows before it meets the
company table, so the join moves summaries, never daily rows.  The join is a plain
equi-join: Spark broadcasts the company side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise sort-merges, and AQE
re-plans from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_listing(summary: DataFrame, listings: DataFrame, *attributes: str) -> DataFrame:
    """Inner join on the exact ticker string, keeping every matching company row.

    Unlisted tickers drop out and a ticker listed twice yields two rows, one per
    listing.
    """
    return summary.join(listings.select("ticker", *attributes), "ticker", "inner")


def attach_distinct(summary: DataFrame, listings: DataFrame, attribute: str) -> DataFrame:
    """Join each ticker to the distinct values of one company attribute, so a
    repeated listing counts once per distinct value."""
    pairs = listings.select("ticker", attribute).distinct()
    return summary.join(pairs, "ticker", "inner")


def group_trends(joined: DataFrame, keys: list[str], close_mean: str = "per_ticker") -> DataFrame:
    """Average joined ticker-year rows per group.

    mean_volume is the mean of annual total volumes; mean_pct_change the mean of
    non-NULL annual changes; mean_close either the mean of the tickers' mean
    closes (``per_ticker``, every ticker weighs the same) or the pooled mean of
    all daily closes (``pooled``, every trading day weighs the same).
    """
    if close_mean == "per_ticker":
        close = F.avg("mean_close")
    elif close_mean == "pooled":
        close = F.sum("sum_close") / F.sum("trading_days")
    else:
        raise ValueError(f"unknown close mean {close_mean!r}")
    return joined.groupBy(*keys).agg(
        F.avg("annual_volume").alias("mean_volume"),
        F.avg("pct_change").alias("mean_pct_change"),
        close.alias("mean_close"),
    )
