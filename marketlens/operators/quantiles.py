"""Exact quantiles of groups of any size, by histograms that are refined until they are exact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.sinks import save_step

BINS = 1024


def order_statistics(values: DataFrame, group: list[str], value: str, ranks: DataFrame) -> DataFrame:
    """The values at the given ranks (from 1) of each group: group, rank and ``value``.

    The values between the bounds within which a rank's value lies are counted in BINS equal bins.
    The smallest and largest value of the bin with the rank are the next bounds; when they are
    equal, they are the value. Counting combines before the shuffle, so no group is gathered or
    sorted, and each turn sends at most BINS rows per rank and task. ``ranks`` has columns of the
    group and ``rank``; values aren't null.
    """
    key = [*group, "rank"]
    bounds = values.groupBy(*group).agg(F.min(value).alias("low"), F.max(value).alias("high"))
    open_ranks = save_step(ranks.join(bounds, group).withColumn("below", F.lit(0).cast("long")), "ranks")
    done = [open_ranks.where("low = high").select(*key, F.col("low").alias(value))]
    open_ranks = open_ranks.where("low < high")
    while not open_ranks.isEmpty():
        inside = values.join(open_ranks, group).where(F.col(value).between(F.col("low"), F.col("high")))
        place = F.floor((F.col(value) - F.col("low")) / (F.col("high") - F.col("low")) * (BINS - 1))
        bins = inside.groupBy(*key, "below", place.alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        up_to = F.col("below") + F.sum("n").over(Window.partitionBy(*key).orderBy("bin"))
        found = bins.withColumn("up_to", up_to).where(
            F.col("rank").between(F.col("up_to") - F.col("n") + 1, F.col("up_to")))
        found = save_step(found.select(*key, "low", "high", (F.col("up_to") - F.col("n")).alias(
            "below")), "ranks")
        done.append(found.where("low = high").select(*key, F.col("low").alias(value)))
        open_ranks = found.where("low < high")
    return reduce(DataFrame.union, done)


def exact_quantiles(values: DataFrame, group: list[str], value: str,
                    shares: dict[str, float]) -> DataFrame:
    """A column for each named share between 0 and 1: the value at position
    ``1 + share * (n - 1)`` of the group's n values, interpolated between neighbours."""
    sizes = save_step(values.groupBy(*group).agg(F.count(F.lit(1)).alias("n")), "sizes")
    position = lambda share: 1 + share * (F.col("n") - 1)
    ends = [f(position(share)) for share in shares.values() for f in (F.floor, F.ceil)]
    ranks = sizes.select(*group, F.explode(F.array_distinct(F.array(*ends))).alias("rank"))
    found = order_statistics(values, group, value, ranks).groupBy(*group).agg(
        F.map_from_entries(F.collect_list(F.struct("rank", value))).alias("at"))
    result = sizes.join(found, group)
    for name, share in shares.items():
        low, high = (F.try_element_at("at", f(position(share))) for f in (F.floor, F.ceil))
        part = position(share) - F.floor(position(share))
        result = result.withColumn(name, F.when(low == high, low).otherwise(low + part * (high - low)))
    return result.select(*group, *shares)
