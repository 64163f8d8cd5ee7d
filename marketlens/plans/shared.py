"""The three headline reports from one shared ticker-year summary.

The summary is computed once from the prices and saved; the ticker statistics
roll it up per ticker, the sector trends join it to sectors and the same-trend
groups join it to company names.  The prices are scanned once for all three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import rankings, reports, summaries
from marketlens.plans.common import company_table
from marketlens.plans.companies import groups_frame, save_groups
from marketlens.plans.prices import STATISTICS_COLUMNS, saved_annual_summary
from marketlens.plans.sectors import TREND_COLUMNS, trends_frame
from marketlens.sources.sinks import save_result, write_report


def shared_annual_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ticker statistics, sector trends and same-trend groups with their
    text reports, all from one saved ticker-year summary.

    Returns every report line with the report's name: columns report, line.
    """
    summary = saved_annual_summary(spark, data_dir)
    listings = company_table(spark, data_dir)

    stats = summaries.period_from_years(summary).select(*STATISTICS_COLUMNS)
    stats = rankings.order_by_change(save_result(stats, "stock_statistics"))
    stat_lines = reports.statistics_lines(stats)
    write_report(stat_lines, "stock_statistics")

    sector = save_result(trends_frame(summary, listings).select(*TREND_COLUMNS),
                         "sector_trends")
    sector_lines = reports.sector_lines(sector)
    write_report(sector_lines, "sector_trends")

    groups = save_groups(groups_frame(summary, listings))
    group_lines = reports.trend_lines(groups)

    return (
        stat_lines.withColumn("report", F.lit("stock_statistics"))
        .unionByName(sector_lines.withColumn("report", F.lit("sector_trends")))
        .unionByName(group_lines.withColumn("report", F.lit("same_trend_companies")))
        .select("report", "line")
    )


# The jobs of this module that run with a session and a data folder alone.
JOBS = [
    "shared_annual_reports",
]
