"""Defaults shared by the jobs."""

import datetime as _dt

# The analysis period of the yearly and whole-period jobs, inclusive on both ends.
DEFAULT_START = _dt.date(2008, 1, 1)
DEFAULT_END = _dt.date(2018, 12, 31)

# Length of the run of consecutive years that defines a company's trend.
TREND_YEARS = 3

# A trend is reported when at least this many companies share it.
MIN_COMPANIES = 2
