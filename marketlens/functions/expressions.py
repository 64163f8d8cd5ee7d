"""Scalar Column expressions used by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage codegen
and never leave the JVM.  ANSI mode is assumed to be on: divisions and casts use the
``try_`` forms so one bad value yields NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_change(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Percent change from ``first`` to ``last``: (last - first) / first * 100.

    NULL when ``first`` is 0.  The operation order is fixed because truncating
    to a whole percent magnifies rounding error ((129-100)/100*100 is
    28.999999999999996).
    """
    first, last = _col(first), _col(last)
    return F.try_divide(last - first, first) * F.lit(100.0)


def pct_change_on_last(first: ColumnOrName, last: ColumnOrName) -> Column:
    """The same difference measured against the last close; NULL when it is 0."""
    first, last = _col(first), _col(last)
    return F.try_divide(last - first, last) * F.lit(100.0)


def trade_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` text into a date; NULL when malformed or not in
    the calendar (``2016-02-30``)."""
    text = _col(text)
    day = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(day.isNotNull() & text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day)


def trade_year(date: ColumnOrName) -> Column:
    """Calendar year of a trading date."""
    return F.year(_col(date))


def truncate_pct(x: ColumnOrName) -> Column:
    """Whole percent toward zero: -5.75 becomes -5."""
    return _col(x).try_cast("bigint")


def round_pct_half_up(x: ColumnOrName) -> Column:
    """Round to 2 decimals, then to a whole percent, both half away from zero.

    10.496 becomes 10.5 and then 11; -2.5 becomes -3.  Negative zero folds into 0.
    """
    return F.round(F.round(_col(x), 2), 0).try_cast("bigint")


def whole_pct(x: ColumnOrName, rounding: str = "truncate") -> Column:
    """Whole-number percent by the named rule: ``truncate`` or ``half_up``."""
    if rounding == "truncate":
        return truncate_pct(x)
    if rounding == "half_up":
        return round_pct_half_up(x)
    raise ValueError(f"unknown rounding rule {rounding!r}")


def zip_history(years: ColumnOrName, changes: ColumnOrName) -> Column:
    """Pair two arrays element by element, stopping at the shorter one."""
    years, changes = _col(years), _col(changes)
    zipped = F.arrays_zip(years.alias("year"), changes.alias("change"))
    return F.slice(zipped, 1, F.least(F.size(years), F.size(changes)))
