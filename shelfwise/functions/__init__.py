"""Reusable column expressions: surrogate keys, cleansing, dates, exact ratios."""

from shelfwise.functions.columns import (
    BASKET,
    MONEY,
    MONEY_SUM,
    OPEN_END,
    SHOP,
    audit_columns,
    clean,
    date_from_key,
    date_key,
    hour_boundaries,
    micros_between,
    money,
    normalize_tier,
    ntz_micros,
    ntz_text,
    ratio_half_up,
    surrogate_key,
    trim_spaces,
    ts_lit,
    version_id,
    whole_units_between,
)

__all__ = [
    "BASKET",
    "MONEY",
    "MONEY_SUM",
    "OPEN_END",
    "SHOP",
    "audit_columns",
    "clean",
    "date_from_key",
    "date_key",
    "hour_boundaries",
    "micros_between",
    "money",
    "normalize_tier",
    "ntz_micros",
    "ntz_text",
    "ratio_half_up",
    "surrogate_key",
    "trim_spaces",
    "ts_lit",
    "version_id",
    "whole_units_between",
]
