"""Checks of the assumptions the jobs rely on: one price row per ticker-day, one
listing per ticker, and tickers present on both sides of the price-company join.

Each check aggregates before it joins, so the joins move one row per ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import quality
from marketlens.sources.tables import load_listings, load_quotes


def duplicate_price_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-days delivered more than once, with copies, versions and close range."""
    return quality.duplicate_price_days(load_quotes(spark, data_dir))


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers listed more than once, with row and version counts and exchanges."""
    return quality.duplicate_listings(load_listings(spark, data_dir))


def unlisted_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price tickers with no company row, which the sector and company jobs lose."""
    return quality.unlisted_tickers(load_quotes(spark, data_dir),
                                    load_listings(spark, data_dir))


def listings_without_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed tickers that never occur in the prices."""
    return quality.listings_without_prices(load_listings(spark, data_dir),
                                           load_quotes(spark, data_dir))


# The jobs of this module that run with a session and a data folder alone.
JOBS = [
    "duplicate_price_days",
    "duplicate_listings",
    "unlisted_tickers",
    "listings_without_prices",
]


# Reference SQL (DuckDB) stating each result directly.

DUPLICATE_PRICE_DAYS_SQL = """
WITH v AS (SELECT ticker, open, close, adj_close, low, high, volume, date,
                  count(*) AS copies
           FROM quotes WHERE date IS NOT NULL GROUP BY ALL)
SELECT ticker, date, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions,
       min(close) AS min_close, max(close) AS max_close
FROM v GROUP BY ticker, date HAVING sum(copies) >= 2"""

DUPLICATE_LISTINGS_SQL = """
WITH v AS (SELECT ticker, exchange, name, sector, industry, count(*) AS copies
           FROM listings GROUP BY ALL)
SELECT ticker, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions,
       list(DISTINCT exchange ORDER BY exchange) AS exchanges
FROM v GROUP BY ticker HAVING sum(copies) > 1"""

UNLISTED_TICKERS_SQL = """
SELECT ticker, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
FROM quotes WHERE ticker NOT IN (SELECT ticker FROM listings) GROUP BY ticker"""

LISTINGS_WITHOUT_PRICES_SQL = """
SELECT ticker, count(*) AS n_listings, min(name) AS name
FROM listings WHERE ticker NOT IN (SELECT ticker FROM quotes) GROUP BY ticker"""
