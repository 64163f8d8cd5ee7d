"""Steps over the histories of settled prices: one row per ticker and day.

A ticker has at most one row per calendar day, which bounds every window here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import pct_change

# Market days without a price that make a halt.
HALT_DAYS = 5
# The least step of the ratio of close and adjusted close that is a split; dividends are smaller.
SPLIT_STEP = 1.2


def _day_before(column: str) -> Column:
    """The column's value on the ticker's preceding day."""
    return F.lag(column).over(Window.partitionBy("ticker").orderBy("date"))


def market_days(days: DataFrame) -> DataFrame:
    """The distinct days with any price and their number, from 1: one row per calendar day."""
    return days.select("date").distinct().select(
        "date", F.row_number().over(Window.orderBy("date")).alias("day_no"))


def trading_halts(days: DataFrame, halt_days: int = HALT_DAYS) -> DataFrame:
    """The spells of ``halt_days`` market days or more between two successive days of a ticker,
    with the price change across them."""
    numbered = days.join(F.broadcast(market_days(days)), "date")
    gaps = numbered.select(
        "ticker", _day_before("date").alias("last_date"), F.col("date").alias("resume_date"),
        (F.col("day_no") - _day_before("day_no") - 1).cast("bigint").alias("missed_days"),
        _day_before("close").alias("close_before"), F.col("close").alias("close_after"))
    return gaps.where(F.col("missed_days") >= halt_days).withColumn(
        "pct_change", pct_change("close_before", "close_after"))


def split_adjusted(days: DataFrame, step: float = SPLIT_STEP) -> DataFrame:
    """Closes and volumes restated for all later splits.

    The ratio of close and adjusted close jumps by the split's factor on the day of a split.
    ``factor`` is the product of the splits after a day. Days without a positive close and adjusted
    close are left out.
    """
    kept = days.where("close > 0 AND adj_close > 0").withColumn(
        "_ratio", F.col("close") / F.col("adj_close"))
    jump = _day_before("_ratio") / F.col("_ratio")
    split = F.when((jump > step) | (jump < 1 / step), jump).otherwise(F.lit(1.0))
    later = Window.partitionBy("ticker").orderBy(F.desc("date")).rowsBetween(
        Window.unboundedPreceding, -1)
    factor = F.coalesce(F.product("split").over(later), F.lit(1.0))
    return kept.withColumn("split", split).withColumn("factor", factor).select(
        "ticker", "date", "close", "split", "factor",
        (F.col("close") / F.col("factor")).alias("adjusted_close"),
        (F.col("volume") * F.col("factor")).alias("adjusted_volume"))


def last_known(wanted: DataFrame, known: DataFrame, key: str, value: str) -> DataFrame:
    """The value of ``known`` on each wanted key and date: that of the latest day up to and
    including the date; NULL if there is none before.

    ``known`` has one row per key and date. Both sides are merged in date order. A date that many
    rows want is looked up once, so a key has at most two rows per calendar day, however hot it is.
    """
    merged = wanted.select(key, "date").distinct().select(
        key, "date", F.lit(None).cast(known.schema[value].dataType).alias(value), F.lit(1).alias("_asks"))
    merged = merged.unionByName(known.select(key, "date", value, F.lit(0).alias("_asks")))
    in_order = Window.partitionBy(key).orderBy("date", "_asks")
    return merged.withColumn(value, F.last(value, ignorenulls=True).over(in_order)).where(
        "_asks = 1").drop("_asks")


def changes_beside_market(days: DataFrame, market: str, first_year: int, last_year: int) -> DataFrame:
    """Per ticker and year, the change between its first and last day and that of the ticker
    ``market`` between the same dates."""
    days = days.where("close > 0").select("ticker", "date", "close")
    in_year = F.struct("date", "close")
    years = days.where(F.year("date").between(first_year, last_year)).groupBy(
        "ticker", F.year("date").alias("year")).agg(F.min(in_year).alias("a"), F.max(in_year).alias("b"))
    dates = years.select(F.explode(F.array("a.date", "b.date")).alias("date")).select(
        F.lit(market).alias("ticker"), "date")
    prices = last_known(dates, days.where(F.col("ticker") == market), "ticker", "close").drop("ticker")
    for end in "ab":
        price = prices.select(F.col("date").alias(f"_{end}"), F.col("close").alias(f"market_{end}"))
        years = years.join(price, F.col(f"{end}.date") == F.col(f"_{end}"))
    change, of_market = pct_change("a.close", "b.close"), pct_change("market_a", "market_b")
    return years.select("ticker", "year", F.col("a.date").alias("first_date"),
                        F.col("b.date").alias("last_date"), change.alias("pct_change"),
                        of_market.alias("market_change"), (change - of_market).alias("excess_change"))


def equal_weight_index(days: DataFrame, members: DataFrame, group: str) -> DataFrame:
    """A daily index per group that starts at 100 and weighs all its tickers the same.

    ``members`` has distinct pairs of group and ticker. A ticker belongs to its group's mean return
    on every market day after its first up to its last, with return 0 where it has no price. Such
    days aren't made: the tickers that belong are counted by where they begin and end.
    """
    numbered = days.where("close > 0").select("ticker", "date", "close").join(
        F.broadcast(market_days(days.where("close > 0"))), "date")
    moves = numbered.select("ticker", "day_no", (
        F.col("close") / _day_before("close") - 1).alias("change"))
    spans = moves.groupBy("ticker").agg(F.min("day_no").alias("a"), F.max("day_no").alias("b"))
    # One more ticker from the day after its first, one less from the day after its last.
    edges = spans.join(members, "ticker").select(group, "a", "b", F.explode(F.array(
        F.struct((F.col("a") + 1).alias("day_no"), F.lit(1).alias("more")),
        F.struct((F.col("b") + 1).alias("day_no"), F.lit(-1).alias("more")))).alias("edge"))
    total = lambda rows, value, name: rows.groupBy(group, "day_no").agg(F.sum(value).alias(name))
    counts = total(edges.select(group, "edge.*"), "more", "more")
    changes = total(moves.join(members, "ticker"), "change", "change")
    lifetimes = edges.groupBy(group).agg(F.min("a").alias("a"), F.max("b").alias("b"))
    every_day = lifetimes.select(group, F.explode(F.sequence("a", "b")).alias("day_no"))
    so_far = Window.partitionBy(group).orderBy("day_no")
    daily = every_day.join(counts, [group, "day_no"], "left").join(
        changes, [group, "day_no"], "left").withColumn(
        "n_tickers", F.coalesce(F.sum("more").over(so_far), F.lit(0)))
    mean: Column = F.coalesce(F.try_divide("change", "n_tickers"), F.lit(0.0))
    return daily.withColumn("index_value", 100 * F.product(1 + mean).over(so_far)).join(
        F.broadcast(market_days(days.where("close > 0"))), "day_no").select(
        group, "date", "n_tickers", "index_value")
