"""Per-ticker jobs over the daily prices: whole-period statistics, the ticker-year
summary and the rankings and boundary rows built on them.

Every job reads the price table once, keeps the four needed columns and filters
the period inside the Parquet scan, then aggregates with a map-side partial step:
the shuffle carries one partial row per ticker (or ticker-year) per input split,
however many rows a single ticker holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.config import DEFAULT_END, DEFAULT_START
from marketlens.operators import approximate, rankings, reports, summaries
from marketlens.operators.cleaning import drop_invalid_prices
from marketlens.plans.common import (
    ALL_PRICES_SQL,
    PERIOD_PRICES_SQL,
    TICKER_PERIOD_SQL,
    TICKER_YEAR_SQL,
    Bound,
    fixed2_sql,
    period_prices,
)
from marketlens.sources.sinks import save_result, write_report, write_tsv_report
from marketlens.sources.tables import load_quotes

STATISTICS_COLUMNS = ["ticker", "min_close", "max_close", "mean_volume", "pct_change"]

# Name of the saved ticker-year table that the sector and company jobs reuse.
ANNUAL_TABLE = "annual_summary"


def statistics_frame(prices: DataFrame) -> DataFrame:
    """Whole-period ticker statistics of already-valid, in-period prices,
    largest change first."""
    stats = summaries.ticker_period_summary(prices).select(*STATISTICS_COLUMNS)
    return rankings.order_by_change(stats)


def stock_statistics(spark: SparkSession, data_dir: str, start: Bound = DEFAULT_START,
                     end: Bound = DEFAULT_END, save: bool = True) -> DataFrame:
    """Per ticker over the period: lowest and highest close, mean daily volume and
    percent change from the first to the last close, largest change first.

    With ``save``, the result replaces the ``stock_statistics`` table and its text
    report (``ticker,min,max,volume,change``, two decimals, in result order), and
    the returned DataFrame reads the saved table.
    """
    stats = summaries.ticker_period_summary(
        period_prices(spark, data_dir, start, end)).select(*STATISTICS_COLUMNS)
    if not save:
        return rankings.order_by_change(stats)
    # A table keeps no row order, so the rows are saved unsorted and sorted
    # when read back.
    saved = rankings.order_by_change(save_result(stats, "stock_statistics"))
    write_report(reports.statistics_lines(saved), "stock_statistics")
    return saved


def top_movers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` tickers with the largest period change, ranked from 1."""
    stats = summaries.ticker_period_summary(period_prices(spark, data_dir))
    ranked = rankings.top_k(
        stats, k, [F.desc_nulls_last("pct_change"), F.asc("ticker")]
    )
    return ranked.select("rank", *STATISTICS_COLUMNS)


def ticker_year_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and year: lowest and highest close, mean volume and change."""
    return summaries.ticker_year_statistics(period_prices(spark, data_dir))


def annual_summary_frame(prices: DataFrame, base: str = "first") -> DataFrame:
    """The ticker-year summary with the extra columns the later jobs need
    (first and last date, lowest and highest close)."""
    return summaries.ticker_year_summary(prices, base)


def saved_annual_summary(spark: SparkSession, data_dir: str,
                         start: Bound = DEFAULT_START, end: Bound = DEFAULT_END) -> DataFrame:
    """Compute the ticker-year summary, save it as a table partitioned by year
    (replacing an earlier copy) and return the saved table.

    Reading the saved table cuts the lineage back to the prices: later jobs start
    from one row per ticker-year, and a lost executor recomputes nothing upstream.
    """
    summary = annual_summary_frame(period_prices(spark, data_dir, start, end))
    return save_result(summary, ANNUAL_TABLE, partition_by=["year"])


def annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and year: first and last close, change, total volume, close sum,
    day count and mean close; saved (partitioned by year) for reuse."""
    saved = saved_annual_summary(spark, data_dir)
    return saved.select(*summaries.ANNUAL_SUMMARY_COLUMNS)


def largest_annual_moves(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` ticker-years with the largest absolute change, sign kept."""
    summary = summaries.ticker_year_summary(period_prices(spark, data_dir))
    moves = summary.where(F.col("pct_change").isNotNull())
    ranked = rankings.top_k(
        moves, k, [F.desc(F.abs("pct_change")), F.asc("ticker"), F.asc("year")]
    )
    return ranked.select("rank", "ticker", "year", "pct_change")


def stock_statistics_from_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticker statistics put together from separately computed parts: the range of closes and
    the mean volume, and the change between the paired rows of the first and the last day."""
    prices = period_prices(spark, data_dir)
    ranges = prices.groupBy("ticker").agg(
        F.min("close").alias("min_close"), F.max("close").alias("max_close"))
    volumes = prices.groupBy("ticker").agg(F.avg("volume").alias("mean_volume"))
    changes = summaries.pair_boundaries(summaries.boundary_rows(prices, ["ticker"]), ["ticker"])
    combined = summaries.combine_metrics([ranges, volumes, changes], ["ticker"])
    return rankings.order_by_change(combined.select(*STATISTICS_COLUMNS))


def annual_volume_leaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per year, the ``k`` tickers with the largest total volume, ranked from 1."""
    summary = summaries.ticker_year_summary(period_prices(spark, data_dir))
    ranked = rankings.top_k_per_group(
        summary.select("year", "ticker", "total_volume", "annual_volume"), ["year"], k,
        [F.desc("annual_volume"), F.desc("total_volume"), F.asc("ticker")],
    )
    return ranked.select("year", "rank", "ticker", "total_volume")


def yearly_market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year over all tickers, listed or not: ticker count, mean annual volume,
    mean annual change and mean of the tickers' mean closes."""
    summary = summaries.ticker_year_summary(period_prices(spark, data_dir))
    return summary.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.avg("annual_volume").alias("mean_volume"),
        F.avg("pct_change").alias("mean_pct_change"),
        F.avg("mean_close").alias("mean_close"),
    )


def ticker_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers with years missing between their first and last priced year of the
    period: the span, the years present and the missing years ascending.

    A missing year breaks every three-year run across it.  Years are gathered per
    ticker after the ticker-year aggregation, so a list holds at most the
    period's years.
    """
    summary = summaries.ticker_year_summary(period_prices(spark, data_dir))
    spans = summary.groupBy("ticker").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_years"),
        F.collect_list("year").alias("_years"),
    )
    missing = F.array_except(F.sequence("first_year", "last_year"), F.col("_years"))
    return spans.where(
        F.col("n_years") < F.col("last_year") - F.col("first_year") + 1
    ).select("ticker", "first_year", "last_year", "n_years",
             F.array_sort(missing).alias("missing_years"))


def volume_spikes(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    """Price rows whose volume exceeds ``factor`` times their ticker-year's mean
    daily volume, with that mean and the ratio, largest ratio first.

    The per-row test joins each row to one summary row per ticker-year on
    (ticker, year); Spark broadcasts the summary while it is small, and adaptive
    execution splits a ticker-year holding a large share of the rows otherwise.
    Repeated rows are judged one by one.
    """
    prices = period_prices(spark, data_dir).withColumn("year", F.year("date"))
    means = summaries.ticker_year_summary(prices.drop("year")).select(
        "ticker", "year",
        (F.col("annual_volume") / F.col("trading_days")).alias("mean_volume"),
    )
    joined = prices.join(means, ["ticker", "year"], "inner")
    ratio = F.try_divide(F.col("volume").cast("double"), F.col("mean_volume"))
    spikes = joined.select(
        "ticker", "date", "close", "volume", "mean_volume", ratio.alias("ratio")
    ).where(F.col("ratio") > F.lit(factor))
    return spikes.orderBy(F.desc("ratio"), "ticker", "date")


def ticker_boundary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price row on each ticker's first and last trading day of the period,
    ties and repeats kept, tagged ``first`` or ``last``."""
    rows = summaries.boundary_rows(period_prices(spark, data_dir), ["ticker"])
    return rows.select("ticker", "boundary", "date", "close", "volume")


def ticker_year_boundary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price row on each ticker-year's first and last trading day."""
    prices = period_prices(spark, data_dir).withColumn("year", F.year("date"))
    rows = summaries.boundary_rows(prices, ["ticker", "year"])
    return rows.select("ticker", "year", "boundary", "date", "close", "volume")


def distinct_tickers_per_year_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar year (no period bound), an estimate of the distinct tickers
    with a valid price row."""
    prices = drop_invalid_prices(load_quotes(spark, data_dir)).select("ticker", "date")
    return approximate.distinct_tickers_per_year(prices)


def stock_statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticker statistics as ``ticker,min,max,volume,change`` lines with two
    decimals, largest change first; also written as text files."""
    lines = reports.statistics_lines(
        statistics_frame(period_prices(spark, data_dir))
    )
    write_report(lines, "stock_statistics_report")
    return lines


def stock_statistics_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticker statistics in the tab-separated column order (ticker, change,
    minimum, maximum, mean volume), unrounded; also written without a header."""
    table = reports.statistics_tsv(statistics_frame(period_prices(spark, data_dir)))
    write_tsv_report(table, "stock_statistics_tsv")
    return table


# The jobs of this module that run with a session and a data folder alone.
JOBS = [
    "stock_statistics",
    "stock_statistics_from_parts",
    "top_movers",
    "ticker_year_statistics",
    "annual_summary",
    "largest_annual_moves",
    "annual_volume_leaders",
    "yearly_market_trends",
    "ticker_year_gaps",
    "volume_spikes",
    "ticker_boundary_rows",
    "ticker_year_boundary_rows",
    "distinct_tickers_per_year_approx",
    "stock_statistics_report",
    "stock_statistics_tsv",
]


# Reference SQL (DuckDB) stating each result directly.

STOCK_STATISTICS_SQL = ("WITH" + PERIOD_PRICES_SQL + "," + TICKER_PERIOD_SQL + """
SELECT * FROM stats ORDER BY pct_change DESC NULLS LAST, ticker""")

TOP_MOVERS_SQL = ("WITH" + PERIOD_PRICES_SQL + "," + TICKER_PERIOD_SQL + """
SELECT CAST(row_number() OVER (ORDER BY pct_change DESC NULLS LAST, ticker) AS INTEGER)
       AS rank, * FROM stats ORDER BY rank LIMIT 10""")

TICKER_YEAR_STATISTICS_SQL = ("WITH" + PERIOD_PRICES_SQL + "," + TICKER_YEAR_SQL + """
SELECT ticker, year, min_close, max_close, total_volume / trading_days AS mean_volume,
       pct_change FROM tys""")

ANNUAL_SUMMARY_SQL = ("WITH" + PERIOD_PRICES_SQL + "," + TICKER_YEAR_SQL + """
SELECT ticker, year, first_close, last_close, pct_change, total_volume, sum_close,
       trading_days, mean_close FROM tys""")

LARGEST_ANNUAL_MOVES_SQL = ("WITH" + PERIOD_PRICES_SQL + "," + TICKER_YEAR_SQL + """
SELECT CAST(row_number() OVER (ORDER BY abs(pct_change) DESC, ticker, year) AS INTEGER)
       AS rank, ticker, year, pct_change
FROM tys WHERE pct_change IS NOT NULL ORDER BY rank LIMIT 20""")

ANNUAL_VOLUME_LEADERS_SQL = ("WITH" + PERIOD_PRICES_SQL + "," + TICKER_YEAR_SQL + """
SELECT year, rank, ticker, total_volume FROM (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY total_volume DESC, ticker)
                    AS INTEGER) AS rank, ticker, total_volume FROM tys)
WHERE rank <= 10""")

YEARLY_MARKET_TRENDS_SQL = ("WITH" + PERIOD_PRICES_SQL + "," + TICKER_YEAR_SQL + """
SELECT year, count(*) AS n_tickers, avg(total_volume) AS mean_volume,
       avg(pct_change) AS mean_pct_change, avg(mean_close) AS mean_close
FROM tys GROUP BY year""")

TICKER_BOUNDARY_ROWS_SQL = ("WITH" + PERIOD_PRICES_SQL + """,
b AS (SELECT *, min(date) OVER (PARTITION BY ticker) AS fd,
             max(date) OVER (PARTITION BY ticker) AS ld FROM p)
SELECT ticker, 'first' AS boundary, date, close, volume FROM b WHERE date = fd
UNION ALL
SELECT ticker, 'last' AS boundary, date, close, volume FROM b WHERE date = ld""")

TICKER_YEAR_BOUNDARY_ROWS_SQL = ("WITH" + PERIOD_PRICES_SQL + """,
b AS (SELECT *, CAST(year(date) AS INTEGER) AS year,
             min(date) OVER (PARTITION BY ticker, year(date)) AS fd,
             max(date) OVER (PARTITION BY ticker, year(date)) AS ld FROM p)
SELECT ticker, year, 'first' AS boundary, date, close, volume FROM b WHERE date = fd
UNION ALL
SELECT ticker, year, 'last' AS boundary, date, close, volume FROM b WHERE date = ld""")

STOCK_STATISTICS_TSV_SQL = ("WITH" + PERIOD_PRICES_SQL + "," + TICKER_PERIOD_SQL + """
SELECT ticker, pct_change, min_close, max_close, mean_volume FROM stats
ORDER BY pct_change DESC NULLS LAST, ticker""")

# Exact distinct count; the job's estimate must lie within 5% of it.
DISTINCT_TICKERS_PER_YEAR_SQL = ("WITH" + ALL_PRICES_SQL + """
SELECT CAST(year(date) AS INTEGER) AS year, count(DISTINCT ticker) AS tickers
FROM p GROUP BY 1""")

TICKER_YEAR_GAPS_SQL = ("WITH" + PERIOD_PRICES_SQL + "," + TICKER_YEAR_SQL + """,
sp AS (SELECT ticker, min(year) AS first_year, max(year) AS last_year,
              count(*) AS n_years, list(year) AS years FROM tys GROUP BY ticker)
SELECT ticker, first_year, last_year, n_years,
       CAST(list_sort(list_filter(range(first_year, last_year + 1),
                                  lambda y: NOT list_contains(years, y))) AS INTEGER[])
       AS missing_years
FROM sp WHERE n_years < last_year - first_year + 1""")

STOCK_STATISTICS_REPORT_SQL = ("WITH" + PERIOD_PRICES_SQL + "," + TICKER_PERIOD_SQL + """
SELECT concat_ws(',', ticker, """ + ", ".join(fixed2_sql(c) for c in (
    "min_close", "max_close", "mean_volume", "pct_change")) + """) AS line
FROM stats ORDER BY pct_change DESC NULLS LAST, ticker""")

VOLUME_SPIKES_SQL = ("WITH" + PERIOD_PRICES_SQL + "," + TICKER_YEAR_SQL + """,
m AS (SELECT ticker, year, total_volume / trading_days AS mean_volume FROM tys)
SELECT p.ticker, p.date, p.close, p.volume, m.mean_volume,
       p.volume / m.mean_volume AS ratio
FROM py p JOIN m ON p.ticker = m.ticker AND p.year = m.year
WHERE p.volume / m.mean_volume > 5
ORDER BY ratio DESC, ticker, date""")

STOCK_STATISTICS_FROM_PARTS_SQL = STOCK_STATISTICS_SQL
