"""The date rule: read mixed-format date texts as ``timestamp_ntz``.

Each raw text is tried against an ordered list of forms; the first form that
reads the *whole* text as a real calendar date-time wins, otherwise the value
is null. Every form is guarded by an anchored regular expression and then
rewritten to ISO text, which Spark casts to ``timestamp_ntz`` without any
session time zone (no daylight-saving gaps) and with strict calendar checks
(``2021-02-30`` gives null). The forms, in order:

1. ``yyyy-M-d`` optionally followed by a space or ``T`` and ``H:mm[:ss[.ffffff]]``
2. ``yyyy/M/d``
3. ``M/d/yyyy``  (month first wins: ``03/04/2021`` is 4 March)
4. ``d/M/yyyy``  (``25/04/2021`` is 25 April)
5. ``M-d-yyyy``,  6. ``d-M-yyyy``,  7. ``M.d.yyyy``,  8. ``d.M.yyyy``
9. ``yyyyMMdd``
10. ``MMMM d, yyyy`` with the English month name (``March 5, 2024``)

Forms 2-9 may end in `` H:mm[:ss]``. A text without a time reads as midnight.
The text is not trimmed; missing tokens give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# A year is four digits other than 0000 (year 0 is not a calendar year).
_YEAR = r"(?!0000)\d{4}"
ISO_FORM = r"^" + _YEAR + r"-\d{1,2}-\d{1,2}(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?)?\z"
_TIME = r"( \d{1,2}:\d{2}(?::\d{2})?)?"

# (anchored pattern, ISO rewrite) for forms 2 to 9, in order.
REWRITE_FORMS = (
    (r"^(" + _YEAR + r")/(\d{1,2})/(\d{1,2})" + _TIME + r"\z", "$1-$2-$3$4"),
    (r"^(\d{1,2})/(\d{1,2})/(" + _YEAR + ")" + _TIME + r"\z", "$3-$1-$2$4"),
    (r"^(\d{1,2})/(\d{1,2})/(" + _YEAR + ")" + _TIME + r"\z", "$3-$2-$1$4"),
    (r"^(\d{1,2})-(\d{1,2})-(" + _YEAR + ")" + _TIME + r"\z", "$3-$1-$2$4"),
    (r"^(\d{1,2})-(\d{1,2})-(" + _YEAR + ")" + _TIME + r"\z", "$3-$2-$1$4"),
    (r"^(\d{1,2})\.(\d{1,2})\.(" + _YEAR + ")" + _TIME + r"\z", "$3-$1-$2$4"),
    (r"^(\d{1,2})\.(\d{1,2})\.(" + _YEAR + ")" + _TIME + r"\z", "$3-$2-$1$4"),
    (r"^(" + _YEAR + r")(\d{2})(\d{2})" + _TIME + r"\z", "$1-$2-$3$4"),
)

MONTH_NAME_FORM = r"^(" + "|".join(MONTH_NAMES) + r") (\d{1,2}), (" + _YEAR + r")\z"


def _as_timestamp(iso_text: Column) -> Column:
    return iso_text.try_cast("timestamp_ntz")


def parse_mixed_dates(c: Column | str) -> Column:
    """Parse raw date text by the date rule; unreadable text gives null.

    Missing-value tokens match no form, so they give null without a separate
    check (which keeps the expression tree small).
    """
    raw = F.col(c) if isinstance(c, str) else c
    candidates = [F.when(raw.rlike(ISO_FORM), _as_timestamp(raw))]
    for pattern, rewrite in REWRITE_FORMS:
        candidates.append(
            F.when(raw.rlike(pattern), _as_timestamp(F.regexp_replace(raw, pattern, rewrite)))
        )
    month_no = F.array_position(
        F.array(*[F.lit(m) for m in MONTH_NAMES]), F.regexp_extract(raw, MONTH_NAME_FORM, 1)
    )
    named = F.concat_ws(
        "-",
        F.regexp_extract(raw, MONTH_NAME_FORM, 3),
        month_no.cast("string"),
        F.regexp_extract(raw, MONTH_NAME_FORM, 2),
    )
    candidates.append(F.when(raw.rlike(MONTH_NAME_FORM), _as_timestamp(named)))
    return F.coalesce(*candidates)
