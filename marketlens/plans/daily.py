"""Jobs on settled prices: one row per ticker and trading day.

Vendors send days again and restate them. The rows of a day are first counted per version
(close and volume), then the version sent most often wins. Both steps aggregate before they
shuffle, so a day sent very often isn't gathered anywhere. After that a ticker has at most one
row per calendar day, which bounds the windows over its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import pct_change
from marketlens.operators.cleaning import drop_invalid_prices, filter_period
from marketlens.operators.peers import closest_peers
from marketlens.operators.sectors import attach_distinct
from marketlens.plans.common import company_table
from marketlens.sources.sinks import save_result
from marketlens.sources.tables import load_quotes

DAILY_TABLE = "daily_prices"
DAILY_COLUMNS = ["ticker", "date", "open", "close", "adj_close", "low", "high", "volume",
                 "n_rows", "n_versions"]
# Columns that don't decide which version of a day wins; prices may come without some of them.
OTHER_PRICES = ["open", "adj_close", "high", "low"]


def count_versions(prices: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The versions of each ticker-day: rows with equal close and volume are copies of one. Of
    the other columns each version has the largest value, and the smallest low. The rows are
    added to the versions ``known`` from earlier ones, if any."""
    single = prices.withColumn("copies", F.lit(1).cast("long"))
    return merge_versions(single if known is None else known.unionByName(single))


def merge_versions(versions: DataFrame) -> DataFrame:
    """Add up versions that were counted separately."""
    return versions.groupBy("ticker", "date", "close", "volume").agg(
        F.sum("copies").alias("copies"),
        *((F.min(c) if c == "low" else F.max(c)).alias(c)
          for c in OTHER_PRICES if c in versions.columns),
    )


def choose_versions(versions: DataFrame) -> DataFrame:
    """One row per ticker and date: the version with the most copies, then the one with the
    larger volume, then the larger close. n_rows and n_versions say how many rows and versions
    the day had."""
    # copies, volume and close decide: no two versions of a day agree in all three.
    others = [c for c in OTHER_PRICES if c in versions.columns]
    version = F.struct("copies", "volume", "close", *others)
    days = versions.groupBy("ticker", "date").agg(
        F.max(version).alias("won"), F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"))
    return days.select("ticker", "date", "won.*", "n_rows", "n_versions").select(
        *(c for c in DAILY_COLUMNS if c not in OTHER_PRICES or c in others))


def settle_days(prices: DataFrame) -> DataFrame:
    """One row per ticker and date of valid price rows.

    Versions are compared as a whole, so Spark can't leave out columns that a job doesn't use. Jobs
    on large histories select theirs beforehand: ticker, date, close, volume and any other prices.
    """
    return choose_versions(count_versions(prices))


def period_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ticker and trading day of the default period."""
    return settle_days(filter_period(drop_invalid_prices(load_quotes(spark, data_dir))))


def one_price_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle re-sent and restated price rows into one row per ticker and trading day, saved
    as the table ``daily_prices`` for later jobs."""
    return save_result(settle_days(drop_invalid_prices(load_quotes(spark, data_dir))), DAILY_TABLE)


def monthly_bars(days: DataFrame) -> DataFrame:
    """Opening, highest, lowest and closing price, volume and trading days per ticker and
    month. A volume beyond 64 bits is NULL."""
    first = F.min(F.when(F.col("open").isNotNull(), F.struct("date", "open")))
    return days.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        first["open"].alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max(F.struct("date", "close"))["close"].alias("close"),
        F.sum(F.col("volume").cast("decimal(28,0)")).try_cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("trading_days"),
    )


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily prices of 2008-2018 as monthly bars."""
    return monthly_bars(period_days(spark, data_dir))


def ticker_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker over 2008-2018: first and last close, yearly growth, volatility of the daily
    returns and the deepest fall from a peak, in percent.  Days without a positive close don't
    count."""
    by_day = Window.partitionBy("ticker").orderBy("date")
    days = period_days(spark, data_dir).where("close > 0").select(
        "ticker", "date", "close",
        pct_change(F.lag("close").over(by_day), F.col("close")).alias("daily_return"),
        F.max("close").over(by_day).alias("peak"))
    report = days.groupBy("ticker").agg(
        F.min(F.struct("date", "close")).alias("first"),
        F.max(F.struct("date", "close")).alias("last"),
        F.stddev_samp("daily_return").alias("volatility_pct"),
        F.max((F.col("peak") - F.col("close")) / F.col("peak") * 100).alias("max_drawdown_pct"))
    length = F.datediff("last.date", "first.date")
    growth = F.pow(F.col("last.close") / F.col("first.close"), F.try_divide(F.lit(365.25), length))
    return report.select(
        "ticker", F.col("first.date").alias("first_date"), F.col("first.close").alias("first_close"),
        F.col("last.date").alias("last_date"), F.col("last.close").alias("last_close"),
        F.when(length >= 365, (growth - 1) * 100).alias("annual_growth_pct"),
        "volatility_pct", "max_drawdown_pct")


def monthly_returns(bars: DataFrame) -> DataFrame:
    """The percent change of each month's close from that of the calendar month just before."""
    by_month = Window.partitionBy("ticker").orderBy("month")
    bars = bars.select("ticker", "month", "close", F.lag("month").over(by_month).alias("month_before"),
                       F.lag("close").over(by_month).alias("before"))
    return bars.where((F.add_months("month_before", 1) == F.col("month")) & (
        F.col("before") > 0)).select("ticker", "month", pct_change("before", "close").alias("change"))


def ticker_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ticker, the other ticker whose monthly returns moved most closely with its own over
    2008-2018, to find pairs and substitutes."""
    returns = monthly_returns(monthly_price_bars(spark, data_dir))
    number = 12 * F.year("month") + F.month("month")
    return closest_peers(returns.withColumn("month", number))


def sector_return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of sectors, the correlation of their monthly returns over 2008-2018.

    A sector's return is the mean over its tickers that also traded in the month before.
    """
    returns = monthly_returns(monthly_price_bars(spark, data_dir))
    sectors = attach_distinct(returns, company_table(spark, data_dir), "sector").groupBy(
        "sector", "month").agg(F.avg("change").alias("change"))
    a, b = (sectors.select("month", F.col("sector").alias(f"sector_{x}"), F.col("change").alias(x))
            for x in "ab")
    pairs = a.join(b, "month").where("sector_a < sector_b").groupBy("sector_a", "sector_b").agg(
        F.count(F.lit(1)).alias("n_months"), F.covar_pop("a", "b").alias("together"),
        (F.stddev_pop("a") * F.stddev_pop("b")).alias("apart"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("varied"))
    return pairs.select("sector_a", "sector_b", "n_months", F.when(
        F.col("varied"), F.try_divide("together", "apart")).alias("correlation"))


# The jobs of this module that run with a session and a data folder alone.
JOBS = [
    "one_price_per_day",
    "monthly_price_bars",
    "ticker_risk_report",
    "sector_return_correlations",
    "ticker_peers",
]


# Reference SQL (DuckDB) stating each result directly.

# days: one row per ticker and day; period: those of the default period.
DAYS_SQL = """
WITH v AS (SELECT ticker, date, close, volume, count(*) AS copies, max(open) AS open,
                  max(adj_close) AS adj_close, min(low) AS low, max(high) AS high
           FROM quotes
           WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
             AND volume IS NOT NULL
           GROUP BY ALL),
d AS (SELECT *, CAST(sum(copies) OVER day AS BIGINT) AS n_rows, count(*) OVER day AS n_versions,
             row_number() OVER (PARTITION BY ticker, date
                                ORDER BY copies DESC, volume DESC, close DESC) AS place
      FROM v WINDOW day AS (PARTITION BY ticker, date)),
days AS (SELECT ticker, date, open, close, adj_close, low, high, volume, n_rows, n_versions
         FROM d WHERE place = 1),
period AS (SELECT * FROM days WHERE date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31')"""

ONE_PRICE_PER_DAY_SQL = DAYS_SQL + " SELECT * FROM days"

BARS_SQL = DAYS_SQL + """,
bars AS (SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month,
                arg_min(open, date) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high,
                min(low) AS low, arg_max(close, date) AS close,
                TRY_CAST(sum(volume) AS BIGINT) AS volume, count(*) AS trading_days
         FROM period GROUP BY 1, 2)"""

MONTHLY_PRICE_BARS_SQL = BARS_SQL + " SELECT * FROM bars"

TICKER_RISK_REPORT_SQL = DAYS_SQL + """,
r AS (SELECT ticker, date, close, max(close) OVER w AS peak,
             (close - lag(close) OVER w) / lag(close) OVER w * 100 AS change
      FROM period WHERE close > 0 WINDOW w AS (PARTITION BY ticker ORDER BY date)),
t AS (SELECT ticker, min(date) AS first_date, arg_min(close, date) AS first_close,
             max(date) AS last_date, arg_max(close, date) AS last_close,
             stddev_samp(change) AS volatility_pct,
             max((peak - close) / peak * 100) AS max_drawdown_pct
      FROM r GROUP BY ticker)
SELECT ticker, first_date, first_close, last_date, last_close,
       CASE WHEN last_date - first_date >= 365
            THEN (pow(last_close / first_close, 365.25 / (last_date - first_date)) - 1) * 100
       END AS annual_growth_pct, volatility_pct, max_drawdown_pct
FROM t"""

SECTOR_RETURN_CORRELATIONS_SQL = BARS_SQL + """,
r AS (SELECT b.ticker, b.month, (b.close - p.close) / p.close * 100 AS change
      FROM bars b JOIN bars p ON p.ticker = b.ticker AND p.month + INTERVAL 1 MONTH = b.month
      WHERE p.close > 0),
s AS (SELECT sector, month, avg(change) AS change
      FROM r JOIN (SELECT DISTINCT sector, ticker FROM listings) USING (ticker)
      GROUP BY sector, month)
SELECT a.sector AS sector_a, b.sector AS sector_b, count(*) AS n_months,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN corr(a.change, b.change) END AS correlation
FROM s a JOIN s b ON a.month = b.month AND a.sector < b.sector GROUP BY 1, 2"""

TICKER_PEERS_SQL = BARS_SQL + """,
r AS (SELECT b.ticker, b.month, (b.close - p.close) / p.close * 100 AS change
      FROM bars b JOIN bars p ON p.ticker = b.ticker AND p.month + INTERVAL 1 MONTH = b.month
      WHERE p.close > 0),
c AS (SELECT a.ticker, b.ticker AS peer, count(*) AS n_months, corr(a.change, b.change) AS correlation
      FROM r a JOIN r b ON a.month = b.month AND a.ticker <> b.ticker GROUP BY 1, 2
      HAVING count(*) >= 24 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change))
SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) = 1"""
