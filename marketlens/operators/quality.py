"""Checks of the data's assumptions: repeated price days, repeated listings and
tickers present on only one side of the price-company join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.schemas import LISTING_COLUMNS, PRICE_COLUMNS


def duplicate_price_days(quotes: DataFrame) -> DataFrame:
    """Ticker-days delivered more than once: copies, distinct versions and the
    close range.

    Repeated days are found first from the (ticker, date) keys alone, a narrow
    partial-aggregated shuffle.  Only the rows of those days are then joined back
    (a left semi join, broadcast when the repeated days are few) and grouped by
    all eight columns to count versions (distinct rows, NULLs equal), so the
    wide rows of days delivered once never cross the network.
    """
    dated = quotes.where(F.col("date").isNotNull())
    repeated = (
        dated.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select("ticker", "date")
    )
    copies = dated.join(repeated, ["ticker", "date"], "left_semi")
    versions = copies.groupBy(*PRICE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return versions.groupBy("ticker", "date").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )


def duplicate_listings(listings: DataFrame) -> DataFrame:
    """Tickers with more than one company row: rows, distinct rows, exchanges."""
    versions = listings.groupBy(*LISTING_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_ticker = versions.groupBy("ticker").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.array_sort(F.collect_set("exchange")).alias("exchanges"),
    )
    return per_ticker.where(F.col("n_rows") > 1).select(
        "ticker", "n_rows", "n_versions", "exchanges"
    )


def unlisted_tickers(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Price tickers with no company row: row count and first and last date.

    Prices are aggregated per ticker first, then anti-joined with the distinct
    listed tickers.
    """
    per_ticker = quotes.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    listed = listings.select("ticker").distinct()
    return per_ticker.join(listed, "ticker", "left_anti")


def listings_without_prices(listings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Listed tickers that never occur in the prices, with their row count and
    smallest name."""
    per_ticker = listings.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_listings"), F.min("name").alias("name")
    )
    priced = quotes.select("ticker").distinct()
    return per_ticker.join(priced, "ticker", "left_anti")
