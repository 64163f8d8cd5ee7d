"""Text layouts of the three headline results.

Numbers are written with exactly two decimals by ``fixed2``; a NULL number is an
empty field.  Lines are built with column expressions, so a report is one more
projection in the result's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.formatting import (
    company_list,
    fixed2,
    period_label,
    trend_pairs,
)


def _number(name: str) -> Column:
    return F.coalesce(fixed2(name), F.lit(""))


def statistics_lines(stats: DataFrame) -> DataFrame:
    """``ticker,min,max,volume,change``, two decimals, in the input's order."""
    line = F.concat_ws(
        ",", F.col("ticker"), *[_number(c) for c in
                                ("min_close", "max_close", "mean_volume", "pct_change")]
    )
    return stats.select(line.alias("line"))


def statistics_tsv(stats: DataFrame) -> DataFrame:
    """The tab-separated column order: ticker, change, minimum, maximum, volume."""
    return stats.select("ticker", "pct_change", "min_close", "max_close", "mean_volume")


def sector_lines(trends: DataFrame) -> DataFrame:
    """``sector,year,volume,change,close``, two decimals."""
    line = F.concat_ws(
        ",", F.col("sector"), F.col("year").cast("string"),
        *[_number(c) for c in ("mean_volume", "mean_pct_change", "mean_close")]
    )
    return trends.select(line.alias("line"))


def sector_tsv_lines(trends: DataFrame) -> DataFrame:
    """``SECTOR-year<TAB>volume<TAB>change<TAB>close``, two decimals."""
    line = F.concat_ws(
        "\t", period_label("sector", "year"),
        *[_number(c) for c in ("mean_volume", "mean_pct_change", "mean_close")]
    )
    return trends.select(line.alias("line"))


def _trend_cols() -> list[Column]:
    return [F.col(c) for c in ("year", "change_latest", "change_middle", "change_earliest")]


def trend_lines(groups: DataFrame) -> DataFrame:
    """``{A,B}:2018:-5,2017:20,2016:10``: companies, then the run newest first."""
    line = F.concat(
        company_list("companies"), F.lit(":"), trend_pairs(*_trend_cols())
    )
    return groups.select(line.alias("line"))


def trend_tsv_lines(groups: DataFrame) -> DataFrame:
    """``{A,B}<TAB>2016:10,2017:20,2018:-5``: the run oldest first."""
    line = F.concat(
        company_list("companies"), F.lit("\t"),
        trend_pairs(*_trend_cols(), newest_first=False),
    )
    return groups.select(line.alias("line"))
