"""Validity rules, period bounds and projections of the price and company tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import DEFAULT_END, DEFAULT_START

# The fields every job needs; a price row missing any of them is not used.
REQUIRED_PRICE_FIELDS = ["ticker", "close", "volume", "date"]


def drop_invalid_prices(prices: DataFrame) -> DataFrame:
    """Keep rows whose ticker, close, volume and date are all present.

    The NOT NULL tests are pushed into the Parquet scan.
    """
    cond = None
    for name in REQUIRED_PRICE_FIELDS:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return prices.where(cond)


def _as_date(value: _dt.date | str | int | None, end: bool) -> _dt.date | None:
    if value is None or isinstance(value, _dt.date):
        return value
    if isinstance(value, int):
        return _dt.date(value, 12, 31) if end else _dt.date(value, 1, 1)
    return _dt.date.fromisoformat(value)


def filter_period(prices: DataFrame,
                  start: _dt.date | str | int | None = DEFAULT_START,
                  end: _dt.date | str | int | None = DEFAULT_END) -> DataFrame:
    """Keep rows dated within [start, end]; a year stands for its whole span and
    ``None`` lifts that bound.

    Bounds are date literals on the raw column, so Parquet row groups outside the
    period are skipped (a ``year(date)`` predicate would not be pushed down).
    """
    lo, hi = _as_date(start, end=False), _as_date(end, end=True)
    if lo is not None:
        prices = prices.where(F.col("date") >= F.lit(lo))
    if hi is not None:
        prices = prices.where(F.col("date") <= F.lit(hi))
    return prices


def usable_prices(prices: DataFrame,
                  start: _dt.date | str | int | None = DEFAULT_START,
                  end: _dt.date | str | int | None = DEFAULT_END) -> DataFrame:
    """Valid rows inside the period, projected to the columns the jobs read."""
    return filter_period(drop_invalid_prices(prices), start, end).select(
        "ticker", "date", "close", "volume"
    )


def project_listings(listings: DataFrame, attribute: str) -> DataFrame:
    """Ticker plus one company attribute (sector, name, industry, ...)."""
    return listings.select("ticker", attribute)
