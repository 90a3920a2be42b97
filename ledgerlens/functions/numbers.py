"""The number rule: read money and rate texts as exact decimals.

A missing token gives null. Otherwise every comma and white-space character
is deleted; what remains must be an optional sign followed by digits with at
most one decimal point (and at least one digit). The value is rounded half
away from zero to the target scale; a value that does not fit gives null.
So ``1,234.50`` is 1234.50, ``1 234`` is 1234.00, ``12,5`` is 125.00, while
``5.47%`` and ``USD 40.00`` are null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_FORM = r"^[+-]?(\d+\.?\d*|\.\d+)$"

MONEY_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(9,6)"


def _numeric_text(c: Column | str) -> Column:
    # Missing-value tokens never match the number form, so they give null.
    stripped = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"(?U)[\s,]", "")
    return F.when(stripped.rlike(NUMBER_FORM), stripped)


def parse_number(c: Column | str, dtype: str) -> Column:
    """Number rule into ``dtype``; the decimal cast rounds half away from zero."""
    return _numeric_text(c).try_cast(dtype)


def parse_amount(c: Column | str) -> Column:
    """Money: number rule as ``decimal(18,2)``."""
    return parse_number(c, MONEY_TYPE)


def parse_rate(c: Column | str) -> Column:
    """Interest rate as a fraction: number rule as ``decimal(9,6)``."""
    return parse_number(c, RATE_TYPE)
