"""Text rules: missing-value tokens, white-space normalisation and title case.

All rules are built from native Spark expressions so that they stay inside
whole-stage code generation (the title rule uses one higher-order function).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a raw extract uses to mean "no value". Matched exactly and
# case-sensitively: a padded token or other casing is real text.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "NULL", "null", "NaN",
    "nan", "-NaN", "-nan", "None", "<NA>", "1.#IND", "1.#QNAN", "-1.#IND",
    "-1.#QNAN",
)

# After white-space normalisation these results also mean "no value".
EMPTY_AFTER_CLEANING = ("", "nan", "None")

# Placeholder for missing names and address parts.
UNKNOWN_TEXT = "Inconnu"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_token(c: Column | str) -> Column:
    """True when the raw text is null or exactly one of the missing tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_missing(c: Column | str) -> Column:
    """Null for a missing token, the raw text otherwise."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def normalize_text(c: Column | str) -> Column:
    """The text rule.

    Missing tokens become null; every run of white space (Unicode included:
    tabs, no-break spaces) becomes one space; the ends are trimmed; a result
    that is exactly '', 'nan' or 'None' becomes null. Case is kept.
    """
    collapsed = F.trim(F.regexp_replace(null_missing(c), r"(?U)\s+", " "))
    return F.when(~collapsed.isin(*EMPTY_AFTER_CLEANING), collapsed)


def fill_unknown(c: Column | str, value: str = UNKNOWN_TEXT) -> Column:
    """Replace a null with a placeholder."""
    return F.coalesce(_col(c), F.lit(value))


def title_case(c: Column | str) -> Column:
    """The title rule.

    In every maximal run of letters (any script) the first letter is upper
    case and the rest lower case; other characters are unchanged. So
    ``o'brien`` gives ``O'Brien`` and ``1st ave`` gives ``1St Ave``, unlike
    ``initcap``, which only starts words after white space.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.array_join(cased, "")


def clean_name(c: Column | str) -> Column:
    """Names and address parts: text rule, placeholder for missing, title rule."""
    return title_case(fill_unknown(normalize_text(c)))
