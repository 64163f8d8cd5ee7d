"""Text rendering of results: fixed two-decimal numbers, labels and company lists.

Spark's ``round`` and ``format_string`` round the shortest decimal form of a double,
so 1.005 (really 1.00499999999999989...) prints as 1.01.  ``fixed2`` rounds the
double's exact binary value instead, with Dekker's error-free product, and stays a
plain JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# 2**27 + 1, Veltkamp's constant that splits a double into two 26-bit halves.
_SPLITTER = 134217729.0


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact_cents(ax: Column) -> Column:
    """Round |x| * 100 half away from zero, deciding ties on the exact product."""
    scaled = ax * F.lit(100.0)
    split = ax * F.lit(_SPLITTER)
    hi = split - (split - ax)
    lo = ax - hi
    # hi * 100 and lo * 100 are exact, so err is exactly |x| * 100 - scaled.
    err = (hi * F.lit(100.0) - scaled) + lo * F.lit(100.0)
    whole = F.floor(scaled)
    frac = scaled - whole
    up = whole + F.lit(1)
    return (
        F.when(frac > 0.5, up)
        .when(frac < 0.5, whole)
        .when(err < 0, whole)
        .otherwise(up)
    )


def fixed2(x: ColumnOrName) -> Column:
    """A double as text with exactly two decimals, its exact value rounded half
    away from zero, a leading minus when negative; NULL stays NULL.

    The whole part is split off first, which is exact, so only the fraction is
    rounded to cents.  Values from 2**63 on have no fraction.
    """
    x = _col(x)
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    small = F.abs(x) < F.lit(2.0**63)
    whole = F.abs(x).cast("bigint")
    cents = _exact_cents(F.abs(x) - whole.cast("double")).cast("bigint")
    text = F.concat(
        F.when(x < 0, F.lit("-")).otherwise(F.lit("")),
        (whole + F.when(cents == 100, 1).otherwise(0)).cast("string"),
        F.lit("."),
        F.lpad((cents % 100).cast("string"), 2, "0"),
    )
    return F.when(finite & small, text).when(finite, F.format_string("%.2f", x))



def period_label(key: ColumnOrName, year: ColumnOrName) -> Column:
    """``SECTOR-2016``: a key and a year joined by a hyphen."""
    return F.concat_ws("-", _col(key), _col(year).cast("string"))


def _pair(year: Column, change: Column) -> Column:
    return F.concat(year.cast("string"), F.lit(":"), change.cast("string"))


def trend_pairs(year: ColumnOrName, latest: ColumnOrName, middle: ColumnOrName,
                earliest: ColumnOrName, newest_first: bool = True) -> Column:
    """``2018:-5,2017:20,2016:10``: the three years of a run with their changes."""
    y = _col(year)
    pairs = [
        _pair(y, _col(latest)),
        _pair(y - 1, _col(middle)),
        _pair(y - 2, _col(earliest)),
    ]
    if not newest_first:
        pairs.reverse()
    return F.concat_ws(",", *pairs)


def trend_label(year: ColumnOrName, latest: ColumnOrName, middle: ColumnOrName,
                earliest: ColumnOrName) -> Column:
    """``{2018:-5,2017:20,2016:10}``, newest year first; ``{}`` when there is no run."""
    y = _col(year)
    return F.when(
        y.isNull(), F.lit("{}")
    ).otherwise(
        F.concat(F.lit("{"), trend_pairs(y, latest, middle, earliest), F.lit("}"))
    )


def company_list(names: ColumnOrName) -> Column:
    """``{A,B}``: names joined by commas inside braces, with no escaping."""
    return F.concat(F.lit("{"), F.array_join(_col(names), ","), F.lit("}"))
