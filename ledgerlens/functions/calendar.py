"""Calendar features of an event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_key(ts: Column | str) -> Column:
    """'yyyy-MM' text of a date or time; null stays null."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")


def weekday_monday0(ts: Column | str) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(F.col(ts) if isinstance(ts, str) else ts)


def is_night_hour(hour: Column) -> Column:
    """Night is 22:00 to 05:59: hour 22 or later, or 5 or earlier."""
    return (hour >= 22) | (hour <= 5)


def time_features(df: DataFrame, ts: str = "TransactionDate") -> DataFrame:
    """Add year, month, hour, weekday (Monday 0) and the weekend and night flags.

    Parts are null for a null time; the two flags are then false.
    """
    t = F.col(ts)
    hour = F.hour(t)
    dow = weekday_monday0(t)
    return df.withColumns(
        {
            "TransactionYear": F.year(t),
            "TransactionMonth": F.month(t),
            "TransactionHour": hour,
            "TransactionDOW": dow,
            "is_weekend": F.coalesce(dow.isin(5, 6), F.lit(False)),
            "is_night": F.coalesce(is_night_hour(hour), F.lit(False)),
        }
    )
