"""Reusable column expressions."""

from marketlens.functions.expressions import (
    band,
    capitalize_first,
    days_between,
    exact_ratio,
    months_between_calendar,
    ntz_literal,
    starts_with_symbol,
    strip_leading_symbols,
    trim_spaces,
    trunc_mean,
    year_month,
)

__all__ = [
    "band",
    "capitalize_first",
    "days_between",
    "exact_ratio",
    "months_between_calendar",
    "ntz_literal",
    "starts_with_symbol",
    "strip_leading_symbols",
    "trim_spaces",
    "trunc_mean",
    "year_month",
]
