"""Jobs on ticker histories: halts, splits, indexes, comparison with the market, outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.config import DEFAULT_END, DEFAULT_START
from marketlens.operators import histories, summaries
from marketlens.operators.cleaning import drop_invalid_prices
from marketlens.operators.quantiles import exact_quantiles
from marketlens.operators.sectors import attach_distinct
from marketlens.plans.common import PERIOD_PRICES_SQL, TICKER_YEAR_SQL, company_table, period_prices
from marketlens.plans.daily import DAYS_SQL, period_days, settle_days
from marketlens.sources.sinks import save_step
from marketlens.sources.tables import load_quotes

# The fund that stands for the market.
MARKET_FUND = "QXM"
# Changes further outside the quartiles than so many times their distance are outliers.
FENCE = 1.5


def trading_halts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spell of 2008-2018 in which a ticker had no price for a week or more while the market
    traded, with the price change across it."""
    return histories.trading_halts(period_days(spark, data_dir))


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes and volumes of every day restated for later splits, which show in the adjusted
    closes; changes across a split then show the market's move only."""
    prices = drop_invalid_prices(load_quotes(spark, data_dir))
    return histories.split_adjusted(settle_days(prices.select(
        "ticker", "date", "close", "volume", "adj_close")))


def market_relative_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and year of 2008-2018, its change beside that of the market fund between the same
    two dates."""
    days = settle_days(drop_invalid_prices(load_quotes(spark, data_dir)))
    return histories.changes_beside_market(days, MARKET_FUND, DEFAULT_START.year, DEFAULT_END.year)


def sector_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector, a daily price index over 2008-2018 that starts at 100 and weighs all its tickers
    the same."""
    members = company_table(spark, data_dir).select("sector", "ticker").distinct()
    days = save_step(period_days(spark, data_dir).select("ticker", "date", "close"), "days")
    return histories.equal_weight_index(days, members, "sector")


def annual_change_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-years whose annual change lies far outside the usual range of their sector in that
    year, with the sector's exact quartiles; such values distort sector means."""
    summary = summaries.ticker_year_summary(period_prices(spark, data_dir)).where(
        "pct_change IS NOT NULL").select("ticker", "year", "pct_change")
    changes = save_step(attach_distinct(summary, company_table(spark, data_dir), "sector"), "changes")
    quartiles = exact_quantiles(changes, ["sector", "year"], "pct_change", {"q1": 0.25, "q3": 0.75})
    room = FENCE * (F.col("q3") - F.col("q1"))
    return changes.join(quartiles, ["sector", "year"]).where(
        (F.col("pct_change") < F.col("q1") - room) | (F.col("pct_change") > F.col("q3") + room)).select(
        "sector", "year", "ticker", "pct_change", "q1", "q3")


# The jobs of this module that run with a session and a data folder alone.
JOBS = [
    "trading_halts",
    "split_adjusted_prices",
    "market_relative_changes",
    "sector_price_index",
    "annual_change_outliers",
]


# Reference SQL (DuckDB) stating each result directly.

TRADING_HALTS_SQL = DAYS_SQL + """,
m AS (SELECT DISTINCT date FROM period),
g AS (SELECT ticker, lag(date) OVER w AS last_date, date AS resume_date,
             lag(close) OVER w AS close_before, close AS close_after
      FROM period WINDOW w AS (PARTITION BY ticker ORDER BY date))
SELECT ticker, last_date, resume_date,
       (SELECT count(*) FROM m WHERE m.date > last_date AND m.date < resume_date) AS missed_days,
       close_before, close_after,
       (close_after - close_before) / nullif(close_before, 0) * 100 AS pct_change
FROM g WHERE last_date IS NOT NULL AND missed_days >= 5"""

SPLIT_ADJUSTED_PRICES_SQL = DAYS_SQL + """,
k AS (SELECT *, close / adj_close AS ratio FROM days WHERE close > 0 AND adj_close > 0),
j AS (SELECT *, lag(ratio) OVER (PARTITION BY ticker ORDER BY date) / ratio AS step FROM k),
s AS (SELECT *, CASE WHEN step > 1.2 OR step < 1 / 1.2 THEN step ELSE 1 END AS split FROM j),
f AS (SELECT a.ticker, a.date, coalesce(product(b.split), 1) AS factor
      FROM s a LEFT JOIN s b ON b.ticker = a.ticker AND b.date > a.date AND b.split <> 1
      GROUP BY a.ticker, a.date)
SELECT ticker, date, close, split, factor, close / factor, volume * factor
FROM s JOIN f USING (ticker, date)"""

MARKET_RELATIVE_CHANGES_SQL = DAYS_SQL + """,
closes AS (SELECT ticker, date, close FROM days WHERE close > 0),
y AS (SELECT ticker, CAST(year(date) AS INTEGER) AS year, min(date) AS a, max(date) AS b,
             arg_min(close, date) AS ca, arg_max(close, date) AS cb
      FROM closes WHERE year(date) BETWEEN 2008 AND 2018 GROUP BY ALL),
r AS (SELECT *, (cb - ca) / ca * 100 AS change,
             (SELECT arg_max(close, date) FROM closes WHERE ticker = 'QXM' AND date <= a) AS ma,
             (SELECT arg_max(close, date) FROM closes WHERE ticker = 'QXM' AND date <= b) AS mb FROM y)
SELECT ticker, year, a, b, change, (mb - ma) / ma * 100, change - (mb - ma) / ma * 100 FROM r"""

SECTOR_PRICE_INDEX_SQL = DAYS_SQL + """,
closes AS (SELECT ticker, date, close FROM period WHERE close > 0),
m AS (SELECT DISTINCT date FROM closes),
r AS (SELECT ticker, date, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS change
      FROM closes),
b AS (SELECT sector, ticker, min(date) AS a, max(date) AS b
      FROM closes JOIN (SELECT DISTINCT sector, ticker FROM listings) USING (ticker) GROUP BY ALL),
s AS (SELECT sector, min(a) AS a, max(b) AS b FROM b GROUP BY sector),
t AS (SELECT s.sector, m.date, count(b.ticker) AS n_tickers,
             coalesce(sum(coalesce(r.change, 0)) / nullif(count(b.ticker), 0), 0) AS change
      FROM s JOIN m ON m.date BETWEEN s.a AND s.b
      LEFT JOIN b ON b.sector = s.sector AND m.date > b.a AND m.date <= b.b
      LEFT JOIN r ON r.ticker = b.ticker AND r.date = m.date GROUP BY ALL)
SELECT sector, date, n_tickers,
       100 * product(1 + change) OVER (PARTITION BY sector ORDER BY date) AS index_value FROM t"""

ANNUAL_CHANGE_OUTLIERS_SQL = "WITH" + PERIOD_PRICES_SQL + "," + TICKER_YEAR_SQL + """,
c AS (SELECT l.sector, t.year, t.ticker, t.pct_change
      FROM tys t JOIN (SELECT DISTINCT sector, ticker FROM listings) l USING (ticker)
      WHERE t.pct_change IS NOT NULL),
q AS (SELECT *, quantile_cont(pct_change, 0.25) OVER w AS q1, quantile_cont(pct_change, 0.75) OVER w AS q3
      FROM c WINDOW w AS (PARTITION BY sector, year))
SELECT * FROM q WHERE pct_change < q1 - 1.5 * (q3 - q1) OR pct_change > q3 + 1.5 * (q3 - q1)"""
