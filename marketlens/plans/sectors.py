"""Sector jobs: ticker-year (or whole-period) summaries joined to the company
table and averaged per sector, industry and year.

The prices are aggregated to one row per ticker-year before the join, so the join
moves summaries, never daily rows.  The company table is joined with a plain
equi-join: Spark broadcasts it only while its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and sort-merges it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.config import DEFAULT_END, DEFAULT_START
from marketlens.functions.sql import register_trend_label
from marketlens.operators import approximate, rankings, reports, sectors, summaries
from marketlens.plans.common import (
    PERIOD_PRICES_SQL,
    TICKER_PERIOD_SQL,
    TICKER_YEAR_SQL,
    Bound,
    company_table,
    fixed2_sql,
    period_prices,
)
from marketlens.plans.prices import saved_annual_summary
from marketlens.sources.sinks import save_result, write_report

TREND_COLUMNS = ["sector", "year", "mean_volume", "mean_pct_change", "mean_close"]


def trends_frame(summary: DataFrame, listings: DataFrame,
                 keys: tuple[str, ...] = ("sector", "year"),
                 close_mean: str = "per_ticker") -> DataFrame:
    """Average a ticker-year summary per group after attaching every matching
    listing row (unlisted tickers drop, a ticker listed twice counts twice)."""
    attributes = [k for k in keys if k != "year"]
    joined = sectors.attach_listing(summary, listings, *attributes)
    return sectors.group_trends(joined, list(keys), close_mean)


def sector_trends(spark: SparkSession, data_dir: str, start: Bound = DEFAULT_START,
                  end: Bound = DEFAULT_END, base: str = "first",
                  close_mean: str = "per_ticker", save: bool = True) -> DataFrame:
    """Per sector and year: mean annual volume of its tickers, mean annual percent
    change and mean of the tickers' mean closes.

    ``base`` is the change denominator (``first`` or ``last`` close of the year);
    ``close_mean`` is ``per_ticker`` (each ticker weighs the same) or ``pooled``
    (each trading day weighs the same).  With ``save`` the result replaces the
    ``sector_trends`` table and its text report.
    """
    summary = summaries.ticker_year_summary(period_prices(spark, data_dir, start, end), base)
    trends = trends_frame(summary, company_table(spark, data_dir),
                          close_mean=close_mean).select(*TREND_COLUMNS)
    if not save:
        return trends
    saved = save_result(trends, "sector_trends")
    write_report(reports.sector_lines(saved), "sector_trends")
    return saved


def sector_trends_last_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector trends with each ticker-year change measured against the year's last
    close instead of its first."""
    return sector_trends(spark, data_dir, base="last", save=False)


def sector_trends_pooled_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector trends whose mean close pools every daily close of the sector-year."""
    return sector_trends(spark, data_dir, close_mean="pooled", save=False)


def sector_rolling_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and year, the mean annual change over that year and the two before it,
    to smooth single-year swings.  Missing years and years without a change don't enter;
    ``n_years`` says how many did."""
    recent = Window.partitionBy("sector").orderBy("year").rangeBetween(-2, 0)
    change = F.col("mean_pct_change")
    # Adding equal values up and dividing again can miss them by a rounding error.
    mean = F.when(F.min(change).over(recent) == F.max(change).over(recent),
                  F.min(change).over(recent)).otherwise(F.avg(change).over(recent))
    return sector_trends(spark, data_dir, save=False).select(
        "sector", "year",
        mean.alias("rolling_pct_change"),
        F.count("mean_pct_change").over(recent).cast("int").alias("n_years"))


def industry_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector trends broken down by industry within each sector and year."""
    summary = summaries.ticker_year_summary(period_prices(spark, data_dir))
    return trends_frame(
        summary, company_table(spark, data_dir), keys=("sector", "industry", "year")
    ).select("sector", "industry", "year", "mean_volume", "mean_pct_change", "mean_close")


def ticker_year_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-year summaries with the sector attached, one row per matching
    listing."""
    summary = summaries.ticker_year_summary(period_prices(spark, data_dir))
    joined = sectors.attach_listing(summary, company_table(spark, data_dir), "sector")
    return joined.select("ticker", "year", "sector", "total_volume", "pct_change",
                         "mean_close")


def sector_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and year: total traded volume of its listed tickers and its
    share of that year's volume over all sectors.

    A ticker listed twice counts twice, as in the sector trends.  The yearly
    total is a window over the already aggregated sector-year rows, so it
    partitions at most sectors x years rows.
    """
    summary = summaries.ticker_year_summary(period_prices(spark, data_dir))
    joined = sectors.attach_listing(summary, company_table(spark, data_dir), "sector")
    per_sector = joined.groupBy("sector", "year").agg(
        F.sum(F.col("total_volume").cast("decimal(19,0)")).alias("_total"),
        F.sum("annual_volume").alias("_volume"),
    )
    year_total = F.sum("_volume").over(Window.partitionBy("year"))
    return per_sector.select(
        "sector", "year", F.col("_total").try_cast("bigint").alias("total_volume"),
        F.try_divide("_volume", year_total).alias("share"),
    )


def sector_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and year: how many of its tickers rose, fell or stayed flat over
    the year, and the share that rose among those with a change.

    Each distinct (sector, ticker) listing counts once; ticker-years with no
    change (first close 0) are left out.
    """
    summary = summaries.ticker_year_summary(period_prices(spark, data_dir)).where(
        F.col("pct_change").isNotNull())
    joined = sectors.attach_distinct(summary, company_table(spark, data_dir), "sector")
    change = F.col("pct_change")
    counts = joined.groupBy("sector", "year").agg(
        F.count(F.when(change > 0, F.lit(1))).alias("n_up"),
        F.count(F.when(change < 0, F.lit(1))).alias("n_down"),
        F.count(F.when(change == 0, F.lit(1))).alias("n_flat"),
        F.count(F.lit(1)).alias("n_tickers"),
    )
    return counts.select(
        "sector", "year", "n_up", "n_down", "n_flat",
        (F.col("n_up") / F.col("n_tickers")).alias("share_up"),
    )


def exchange_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange and year: listed tickers with prices, their mean annual
    change and their total traded volume.

    Each distinct (exchange, ticker) listing pair counts once, so a dual listing
    counts on both exchanges and an exact repeat only once.
    """
    summary = summaries.ticker_year_summary(period_prices(spark, data_dir))
    joined = sectors.attach_distinct(summary, company_table(spark, data_dir), "exchange")
    return joined.groupBy("exchange", "year").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.avg("pct_change").alias("mean_pct_change"),
        F.sum(F.col("total_volume").cast("decimal(19,0)")).try_cast("bigint").alias("total_volume"),
    )


def sector_trend_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector: its latest three consecutive years as ``{2018:-5,2017:20,2016:10}``, or
    ``{}``, by the SQL function ``latest_trend_label`` on its years and mean changes."""
    fn = register_trend_label(spark)
    sector_trends(spark, data_dir, save=False).where("mean_pct_change IS NOT NULL") \
        .createOrReplaceTempView("sector_changes_for_labels")
    return spark.sql(f"""
        SELECT sector, {fn}(transform(h, e -> e.year), transform(h, e -> e.change)) AS label
        FROM (SELECT sector, collect_list(named_struct('year', year,
                                                       'change', mean_pct_change)) AS h
              FROM sector_changes_for_labels GROUP BY sector)
    """)


def sector_trends_from_annual(spark: SparkSession, data_dir: str,
                              summary: DataFrame | None = None) -> DataFrame:
    """Sector trends from the saved ticker-year ``summary``.  Without one, it is computed,
    saved (partitioned by year) and read back first."""
    if summary is None:
        summary = saved_annual_summary(spark, data_dir)
    return trends_frame(summary, company_table(spark, data_dir)).select(*TREND_COLUMNS)


def _period_stats_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = summaries.ticker_period_summary(period_prices(spark, data_dir))
    return sectors.attach_distinct(stats, company_table(spark, data_dir), "sector")


def sector_top_movers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per sector, the ``k`` tickers with the largest period change, ranked from 1;
    a ticker listed twice in one sector counts once."""
    by_sector = _period_stats_by_sector(spark, data_dir).where(
        F.col("pct_change").isNotNull()
    )
    ranked = rankings.top_k_per_group(
        by_sector.select("sector", "ticker", "pct_change"), ["sector"], k,
        [F.desc("pct_change"), F.asc("ticker")],
    )
    return ranked.select("sector", "rank", "ticker", "pct_change")


def industry_top_movers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per sector and industry, the ``k`` tickers with the largest period change,
    ranked from 1; each distinct (sector, industry, ticker) listing counts once."""
    stats = summaries.ticker_period_summary(period_prices(spark, data_dir))
    pairs = company_table(spark, data_dir).select("ticker", "sector", "industry").distinct()
    joined = stats.where(F.col("pct_change").isNotNull()).join(pairs, "ticker", "inner")
    ranked = rankings.top_k_per_group(
        joined.select("sector", "industry", "ticker", "pct_change"),
        ["sector", "industry"], k, [F.desc("pct_change"), F.asc("ticker")],
    )
    return ranked.select("sector", "industry", "rank", "ticker", "pct_change")


def sector_period_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector over the whole period: ticker count, mean change and mean of the
    tickers' mean volumes."""
    return _period_stats_by_sector(spark, data_dir).groupBy("sector").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.avg("pct_change").alias("mean_pct_change"),
        F.avg("mean_volume").alias("mean_volume"),
    )


def sector_change_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and year: exact count and approximate median and 90th
    percentile of the tickers' annual changes."""
    joined = ticker_year_sectors(spark, data_dir)
    return approximate.change_quantiles(joined, ["sector", "year"])


def sector_trends_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector trends as ``sector,year,volume,change,close`` lines, two decimals;
    also written as text files."""
    lines = reports.sector_lines(sector_trends(spark, data_dir, save=False))
    write_report(lines, "sector_trends_report")
    return lines


def sector_trends_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector trends as ``SECTOR-year<TAB>volume<TAB>change<TAB>close`` lines;
    also written as text files."""
    lines = reports.sector_tsv_lines(sector_trends(spark, data_dir, save=False))
    write_report(lines, "sector_trends_tsv")
    return lines


# The jobs of this module that run with a session and a data folder alone.
JOBS = [
    "sector_trends",
    "sector_trends_last_base",
    "sector_trends_pooled_close",
    "industry_trends",
    "ticker_year_sectors",
    "sector_volume_share",
    "sector_breadth", "sector_rolling_trends",
    "exchange_trends",
    "sector_trend_labels",
    "sector_trends_from_annual",
    "sector_top_movers",
    "industry_top_movers",
    "sector_period_trends",
    "sector_change_quantiles_approx",
    "sector_trends_report",
    "sector_trends_tsv",
]


# Reference SQL (DuckDB) stating each result directly.

_SECTOR_BASE = "WITH" + PERIOD_PRICES_SQL + "," + TICKER_YEAR_SQL + """,
j AS (SELECT t.*, l.sector, l.industry FROM tys t JOIN listings l ON t.ticker = l.ticker)"""

SECTOR_TRENDS_SQL = _SECTOR_BASE + """
SELECT sector, year, avg(total_volume) AS mean_volume, avg(pct_change) AS mean_pct_change,
       avg(mean_close) AS mean_close FROM j GROUP BY sector, year"""

SECTOR_TRENDS_LAST_BASE_SQL = _SECTOR_BASE + """
SELECT sector, year, avg(total_volume) AS mean_volume,
       avg((last_close - first_close) / nullif(last_close, 0) * 100) AS mean_pct_change,
       avg(mean_close) AS mean_close FROM j GROUP BY sector, year"""

SECTOR_TRENDS_POOLED_CLOSE_SQL = _SECTOR_BASE + """
SELECT sector, year, avg(total_volume) AS mean_volume, avg(pct_change) AS mean_pct_change,
       sum(sum_close) / sum(trading_days) AS mean_close FROM j GROUP BY sector, year"""

INDUSTRY_TRENDS_SQL = _SECTOR_BASE + """
SELECT sector, industry, year, avg(total_volume) AS mean_volume,
       avg(pct_change) AS mean_pct_change, avg(mean_close) AS mean_close
FROM j GROUP BY sector, industry, year"""

TICKER_YEAR_SECTORS_SQL = _SECTOR_BASE + """
SELECT ticker, year, sector, total_volume, pct_change, mean_close FROM j"""

_SECTOR_STATS = "WITH" + PERIOD_PRICES_SQL + "," + TICKER_PERIOD_SQL + """,
sp AS (SELECT DISTINCT sector, ticker FROM listings),
js AS (SELECT sp.sector, s.* FROM stats s JOIN sp ON s.ticker = sp.ticker)"""

SECTOR_TOP_MOVERS_SQL = _SECTOR_STATS + """
SELECT sector, rank, ticker, pct_change FROM (
  SELECT sector, CAST(row_number() OVER (PARTITION BY sector ORDER BY pct_change DESC, ticker)
                      AS INTEGER) AS rank, ticker, pct_change
  FROM js WHERE pct_change IS NOT NULL)
WHERE rank <= 3"""

SECTOR_PERIOD_TRENDS_SQL = _SECTOR_STATS + """
SELECT sector, count(*) AS n_tickers, avg(pct_change) AS mean_pct_change,
       avg(mean_volume) AS mean_volume FROM js GROUP BY sector"""

SECTOR_VOLUME_SHARE_SQL = _SECTOR_BASE + """,
s AS (SELECT sector, year, CAST(sum(total_volume) AS BIGINT) AS total_volume
      FROM j GROUP BY sector, year)
SELECT sector, year, total_volume,
       CAST(total_volume AS DOUBLE) / nullif(sum(total_volume) OVER (PARTITION BY year), 0)
       AS share
FROM s"""

_SECTOR_NUMBERS = ", ".join(fixed2_sql(c) for c in ("mean_volume", "mean_pct_change",
                                                    "mean_close"))

SECTOR_TRENDS_REPORT_SQL = ("WITH t AS (" + SECTOR_TRENDS_SQL + """)
SELECT concat_ws(',', sector, CAST(year AS VARCHAR), """ + _SECTOR_NUMBERS + """) AS line
FROM t""")

SECTOR_TRENDS_TSV_SQL = ("WITH t AS (" + SECTOR_TRENDS_SQL + """)
SELECT concat_ws(chr(9), sector || '-' || CAST(year AS VARCHAR), """ + _SECTOR_NUMBERS
                         + """) AS line
FROM t""")

EXCHANGE_TRENDS_SQL = "WITH" + PERIOD_PRICES_SQL + "," + TICKER_YEAR_SQL + """,
ep AS (SELECT DISTINCT exchange, ticker FROM listings),
je AS (SELECT ep.exchange, t.* FROM tys t JOIN ep ON t.ticker = ep.ticker)
SELECT exchange, year, count(*) AS n_tickers, avg(pct_change) AS mean_pct_change,
       CAST(sum(total_volume) AS BIGINT) AS total_volume
FROM je GROUP BY exchange, year"""

INDUSTRY_TOP_MOVERS_SQL = "WITH" + PERIOD_PRICES_SQL + "," + TICKER_PERIOD_SQL + """,
ip AS (SELECT DISTINCT ticker, sector, industry FROM listings),
ji AS (SELECT ip.sector, ip.industry, s.ticker, s.pct_change
       FROM stats s JOIN ip ON s.ticker = ip.ticker WHERE s.pct_change IS NOT NULL)
SELECT sector, industry, rank, ticker, pct_change FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY sector, industry
                                    ORDER BY pct_change DESC, ticker) AS INTEGER) AS rank
  FROM ji)
WHERE rank <= 3"""

SECTOR_BREADTH_SQL = "WITH" + PERIOD_PRICES_SQL + "," + TICKER_YEAR_SQL + """,
sp AS (SELECT DISTINCT sector, ticker FROM listings),
js AS (SELECT sp.sector, t.year, t.pct_change FROM tys t JOIN sp ON t.ticker = sp.ticker
       WHERE t.pct_change IS NOT NULL)
SELECT sector, year, count(*) FILTER (WHERE pct_change > 0) AS n_up,
       count(*) FILTER (WHERE pct_change < 0) AS n_down,
       count(*) FILTER (WHERE pct_change = 0) AS n_flat,
       count(*) FILTER (WHERE pct_change > 0) / count(*) AS share_up
FROM js GROUP BY sector, year"""

SECTOR_ROLLING_TRENDS_SQL = f"""
WITH trends AS ({SECTOR_TRENDS_SQL.strip().rstrip(";")})
SELECT a.sector, a.year, avg(b.mean_pct_change) AS rolling_pct_change,
       CAST(count(b.mean_pct_change) AS INTEGER) AS n_years
FROM trends a JOIN trends b ON a.sector = b.sector AND b.year BETWEEN a.year - 2 AND a.year
GROUP BY a.sector, a.year
"""
