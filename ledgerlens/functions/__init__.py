"""Column-level cleaning rules shared by every job."""

from ledgerlens.functions.text import (
    MISSING_TOKENS,
    fill_unknown,
    is_missing_token,
    null_missing,
    normalize_text,
    title_case,
)
from ledgerlens.functions.dates import parse_mixed_dates
from ledgerlens.functions.numbers import parse_amount, parse_rate
from ledgerlens.functions.calendar import month_key, time_features

__all__ = [
    "MISSING_TOKENS",
    "fill_unknown",
    "is_missing_token",
    "null_missing",
    "normalize_text",
    "title_case",
    "parse_mixed_dates",
    "parse_amount",
    "parse_rate",
    "month_key",
    "time_features",
]
