"""One table of all listed tickers to screen stocks with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.common import company_table, period_prices
from marketlens.plans.companies import COMPANY_TREND_LABELS_SQL, company_trend_labels
from marketlens.plans.daily import TICKER_RISK_REPORT_SQL, ticker_risk_report
from marketlens.plans.prices import STOCK_STATISTICS_SQL, statistics_frame
from marketlens.plans.sectors import SECTOR_PERIOD_TRENDS_SQL, sector_period_trends
from marketlens.sources.sinks import save_result

JOBS = ["ticker_fact_sheet"]


def fact_sheet(listings: DataFrame, statistics: DataFrame, risks: DataFrame, labels: DataFrame,
               sectors: DataFrame) -> DataFrame:
    """Every listed ticker, name and sector once, with its exchanges and the figures that the
    reports have for it; a figure is null where its report has none."""
    tickers = listings.groupBy("ticker", "name", "sector").agg(
        F.array_sort(F.collect_set("exchange")).alias("exchanges"))
    return (
        tickers.join(statistics.select("ticker", "pct_change", "mean_volume"), "ticker", "left")
        .join(risks.select("ticker", "annual_growth_pct", "volatility_pct", "max_drawdown_pct"), "ticker", "left")
        .join(labels.select("name", F.col("label").alias("trend")), "name", "left")
        .join(sectors.select("sector", F.col("mean_pct_change").alias("sector_pct_change")), "sector", "left")
        .select("ticker", "name", "sector", "exchanges", "pct_change", "mean_volume", "annual_growth_pct",
                "volatility_pct", "max_drawdown_pct", "trend", "sector_pct_change",
                (F.col("pct_change") - F.col("sector_pct_change")).alias("excess_pct_change")))


def ticker_fact_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact sheet of 2008-2018, saved as the table ``ticker_fact_sheet``."""
    return save_result(fact_sheet(
        company_table(spark, data_dir), statistics_frame(period_prices(spark, data_dir)),
        ticker_risk_report(spark, data_dir), company_trend_labels(spark, data_dir),
        sector_period_trends(spark, data_dir)), "ticker_fact_sheet")


TICKER_FACT_SHEET_SQL = f"""
WITH facts AS ({STOCK_STATISTICS_SQL}), risks AS ({TICKER_RISK_REPORT_SQL}),
labels AS ({COMPANY_TREND_LABELS_SQL}), trends AS ({SECTOR_PERIOD_TRENDS_SQL}),
listed AS (SELECT ticker, name, sector, list_sort(list(DISTINCT exchange)) AS exchanges
           FROM listings GROUP BY ticker, name, sector)
SELECT l.ticker, l.name, l.sector, l.exchanges, f.pct_change, f.mean_volume, r.annual_growth_pct,
       r.volatility_pct, r.max_drawdown_pct, n.label AS trend, t.mean_pct_change AS sector_pct_change,
       f.pct_change - t.mean_pct_change AS excess_pct_change
FROM listed l LEFT JOIN facts f ON f.ticker = l.ticker LEFT JOIN risks r ON r.ticker = l.ticker
LEFT JOIN labels n ON n.name = l.name LEFT JOIN trends t ON t.sector = l.sector"""
