"""Orderings and top-k selections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_by_change(stats: DataFrame) -> DataFrame:
    """Largest percent change first, NULL changes last, ties by ticker."""
    return stats.orderBy(F.desc_nulls_last("pct_change"), F.asc("ticker"))


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` column.

    Planned as a per-partition top-k followed by a single merge of at most
    ``k`` rows per partition (TakeOrderedAndProject), never a full sort.
    """
    ranked = df.orderBy(*order).limit(k)
    window = Window.orderBy(*order)
    return ranked.withColumn("rank", F.row_number().over(window))


def top_k_per_group(df: DataFrame, keys: list[str], k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked 1 to k.

    Spark plans the rank filter as a WindowGroupLimit before the shuffle, so each
    map task forwards at most ``k`` rows per group.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
