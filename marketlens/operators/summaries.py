"""Per-ticker and per-ticker-year summaries of daily prices.

The first close of a group is the smallest close on its earliest date and the last
close the largest close on its latest date.  Both come from the lexicographic
minimum and maximum of ``struct(date, close)``, computed in the same single
aggregation as every other metric: one scan, a map-side partial aggregate and one
shuffle whose size is bounded by the number of groups per input split.  Repeated
rows of one hot ticker collapse in the partial aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import pct_change, pct_change_on_last


def _boundary_aggs() -> list[Column]:
    day_close = F.struct(F.col("date").alias("d"), F.col("close").alias("c"))
    return [
        F.min(day_close).alias("_first"),
        F.max(day_close).alias("_last"),
    ]


def _change(base: str) -> Column:
    if base == "first":
        return pct_change("first_close", "last_close")
    if base == "last":
        return pct_change_on_last("first_close", "last_close")
    raise ValueError(f"unknown change base {base!r}")


def _volume_sums() -> list[Column]:
    """Sums of the volumes' upper and lower 32 bits, which no number of rows makes overflow."""
    return [F.sum(F.shiftright("volume", 32)).alias("_upper"),
            F.sum(F.col("volume").bitwiseAND(0xFFFFFFFF)).alias("_lower")]


def _exact_volume() -> Column:
    return F.col("_upper").cast("decimal(19,0)") * F.lit(1 << 32).cast("decimal(10,0)") + F.col(
        "_lower").cast("decimal(19,0)")


def ticker_year_summary(prices: DataFrame, base: str = "first") -> DataFrame:
    """One row per ticker and calendar year of already-valid, in-period prices.

    Columns: ticker, year, first_date, last_date, first_close, last_close,
    pct_change, total_volume (NULL beyond 64 bits), annual_volume (the same as a
    double, for means), sum_close, trading_days, mean_close, min_close, max_close.
    ``base`` picks the change denominator: the year's first close
    (default) or its last close.  A one-day year has first_close = smallest and
    last_close = largest close of that day.
    """
    agg = (
        prices.groupBy("ticker", F.year("date").alias("year"))
        .agg(
            *_boundary_aggs(),
            *_volume_sums(),
            F.sum("close").alias("sum_close"),
            F.count(F.lit(1)).alias("trading_days"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
    )
    return agg.select(
        "ticker",
        "year",
        F.col("_first.d").alias("first_date"),
        F.col("_last.d").alias("last_date"),
        F.col("_first.c").alias("first_close"),
        F.col("_last.c").alias("last_close"),
        _exact_volume().try_cast("bigint").alias("total_volume"),
        _exact_volume().cast("double").alias("annual_volume"),
        "sum_close",
        "trading_days",
        "min_close",
        "max_close",
    ).withColumn("pct_change", _change(base)).withColumn(
        "mean_close", F.col("sum_close") / F.col("trading_days")
    )


ANNUAL_SUMMARY_COLUMNS = [
    "ticker", "year", "first_close", "last_close", "pct_change", "total_volume",
    "sum_close", "trading_days", "mean_close",
]


def ticker_period_summary(prices: DataFrame) -> DataFrame:
    """One row per ticker over the whole (already filtered) period.

    Columns: ticker, min_close, max_close, mean_volume, pct_change, first_date,
    last_date, first_close, last_close, trading_days.
    """
    agg = prices.groupBy("ticker").agg(
        *_boundary_aggs(),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.avg("volume").alias("mean_volume"),
        F.count(F.lit(1)).alias("trading_days"),
    )
    return agg.select(
        "ticker",
        "min_close",
        "max_close",
        "mean_volume",
        pct_change(F.col("_first.c"), F.col("_last.c")).alias("pct_change"),
        F.col("_first.d").alias("first_date"),
        F.col("_last.d").alias("last_date"),
        F.col("_first.c").alias("first_close"),
        F.col("_last.c").alias("last_close"),
        "trading_days",
    )


def period_from_years(summary: DataFrame) -> DataFrame:
    """Roll a ticker-year summary up to whole-period ticker statistics.

    Gives the same rows as ``ticker_period_summary`` on the prices the summary was
    built from, reading one row per ticker-year instead of one per day.
    """
    first = F.struct(F.col("first_date").alias("d"), F.col("first_close").alias("c"))
    last = F.struct(F.col("last_date").alias("d"), F.col("last_close").alias("c"))
    agg = summary.groupBy("ticker").agg(
        F.min(first).alias("_first"),
        F.max(last).alias("_last"),
        F.min("min_close").alias("min_close"),
        F.max("max_close").alias("max_close"),
        F.sum("annual_volume").alias("_volume"),
        F.sum("trading_days").alias("trading_days"),
    )
    return agg.select(
        "ticker",
        "min_close",
        "max_close",
        (F.col("_volume") / F.col("trading_days")).alias("mean_volume"),
        pct_change(F.col("_first.c"), F.col("_last.c")).alias("pct_change"),
        F.col("_first.d").alias("first_date"),
        F.col("_last.d").alias("last_date"),
        F.col("_first.c").alias("first_close"),
        F.col("_last.c").alias("last_close"),
        "trading_days",
    )


def ticker_year_statistics(prices: DataFrame) -> DataFrame:
    """Per ticker and year: lowest and highest close, mean daily volume, change."""
    s = ticker_year_summary(prices)
    return s.select(
        "ticker",
        "year",
        "min_close",
        "max_close",
        (F.col("annual_volume") / F.col("trading_days")).alias("mean_volume"),
        "pct_change",
    )


def boundary_rows(prices: DataFrame, keys: list[str]) -> DataFrame:
    """Every row on each group's earliest and on its latest date, ties kept.

    The group bounds (one small row per group) are unpivoted to two
    ``(keys, date, boundary)`` rows and equi-joined back on ``keys + date``.  The
    join key includes the date, so the rows of a ticker holding a large share of
    the data spread over many tasks instead of one.  A group with a single date
    yields its rows once as ``first`` and once as ``last``.
    """
    bounds = prices.groupBy(*keys).agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    ends = bounds.select(
        *keys,
        F.explode(F.array(
            F.struct(F.lit("first").alias("boundary"), F.col("first").alias("date")),
            F.struct(F.lit("last").alias("boundary"), F.col("last").alias("date")),
        )).alias("_end"),
    ).select(*keys, "_end.boundary", "_end.date")
    return prices.join(ends, keys + ["date"], "inner")


def pair_boundaries(boundaries: DataFrame, keys: list[str]) -> DataFrame:
    """Pair each group's first-day rows with its last-day rows on ``keys``.

    Columns: keys, first_date, first_close, last_date, last_close, pct_change.
    A repeated first day counts with its smallest close and a repeated last day with its
    largest, as in ``ticker_year_summary``, so there is one row per key.
    """
    first = boundaries.where(F.col("boundary") == "first").groupBy(*keys).agg(
        F.min("date").alias("first_date"), F.min("close").alias("first_close")
    )
    last = boundaries.where(F.col("boundary") == "last").groupBy(*keys).agg(
        F.max("date").alias("last_date"), F.max("close").alias("last_close")
    )
    return first.join(last, keys, "inner").withColumn(
        "pct_change", pct_change("first_close", "last_close")
    )


def combine_metrics(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    """Put separately computed per-key metrics side by side with inner joins on
    ``keys``; each frame should hold one row per key."""
    combined = frames[0]
    for frame in frames[1:]:
        combined = combined.join(frame, keys, "inner")
    return combined
