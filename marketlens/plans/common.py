"""Inputs shared by the jobs: valid in-period prices and the company table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.config import DEFAULT_END, DEFAULT_START
from marketlens.operators.cleaning import usable_prices
from marketlens.sources.tables import load_listings, load_quotes

Bound = _dt.date | str | int | None


def period_prices(spark: SparkSession, data_dir: str, start: Bound = DEFAULT_START,
                  end: Bound = DEFAULT_END) -> DataFrame:
    """Price rows with ticker, close, volume and date present, dated in
    [start, end]; only those four columns are read from storage."""
    return usable_prices(load_quotes(spark, data_dir), start, end)


def company_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company (ticker dimension) table."""
    return load_listings(spark, data_dir)


# Reference SQL (DuckDB dialect) shared by the jobs' reference queries.  They
# read the tables as views named quotes, listings, quote_lines and listing_lines
# and state each result directly, without the jobs' operators.

# p: valid price rows of the default period.
PERIOD_PRICES_SQL = """
p AS (SELECT ticker, date, close, volume FROM quotes
      WHERE ticker IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
        AND date IS NOT NULL AND date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31')"""

# p: valid price rows of every year.
ALL_PRICES_SQL = """
p AS (SELECT ticker, date, close, volume FROM quotes
      WHERE ticker IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
        AND date IS NOT NULL)"""

# tys: ticker-year summary of p (first close: smallest close of the earliest
# date; last close: largest close of the latest date).
TICKER_YEAR_SQL = """
py AS (SELECT ticker, date, close, volume, CAST(year(date) AS INTEGER) AS year FROM p),
pb AS (SELECT *, min(date) OVER (PARTITION BY ticker, year) AS fd,
              max(date) OVER (PARTITION BY ticker, year) AS ld FROM py),
ty AS (SELECT ticker, year,
              min(close) FILTER (WHERE date = fd) AS first_close,
              max(close) FILTER (WHERE date = ld) AS last_close,
              CAST(sum(volume) AS BIGINT) AS total_volume, sum(close) AS sum_close,
              count(*) AS trading_days, min(close) AS min_close, max(close) AS max_close
       FROM pb GROUP BY ticker, year),
tys AS (SELECT *, (last_close - first_close) / nullif(first_close, 0) * 100 AS pct_change,
               sum_close / trading_days AS mean_close FROM ty)"""

# stats: whole-period ticker statistics of p.
TICKER_PERIOD_SQL = """
pt AS (SELECT *, min(date) OVER (PARTITION BY ticker) AS fd,
              max(date) OVER (PARTITION BY ticker) AS ld FROM p),
pf AS (SELECT ticker, min(close) AS min_close, max(close) AS max_close,
              avg(volume) AS mean_volume,
              min(close) FILTER (WHERE date = fd) AS first_close,
              max(close) FILTER (WHERE date = ld) AS last_close
       FROM pt GROUP BY ticker),
stats AS (SELECT ticker, min_close, max_close, mean_volume,
                 (last_close - first_close) / nullif(first_close, 0) * 100 AS pct_change
          FROM pf)"""



def fixed2_sql(x: str) -> str:
    """DuckDB text of ``x`` with exactly two decimals, the exact binary value
    rounded half away from zero, '' for NULL.  printf rounds the exact value;
    the only exact ties (fractions .125, .375, .625, .875) go through round,
    which rounds them away from zero."""
    return (f"coalesce(CASE WHEN {x} = 0 THEN '0.00' "
            f"WHEN {x} * 8 = floor({x} * 8) THEN printf('%.2f', round({x}, 2)) "
            f"ELSE printf('%.2f', {x}) END, '')")
