"""Column expressions: percent changes, rounding, dates and report formatting."""

from marketlens.functions.expressions import (
    pct_change,
    pct_change_on_last,
    round_pct_half_up,
    trade_date,
    trade_year,
    truncate_pct,
    whole_pct,
    zip_history,
)
from marketlens.functions.formatting import (
    company_list,
    fixed2,
    period_label,
    trend_label,
    trend_pairs,
)

__all__ = [
    "pct_change",
    "pct_change_on_last",
    "round_pct_half_up",
    "trade_date",
    "trade_year",
    "truncate_pct",
    "whole_pct",
    "zip_history",
    "company_list",
    "fixed2",
    "period_label",
    "trend_label",
    "trend_pairs",
]
