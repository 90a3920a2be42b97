"""Edge cases of the text, title, date and number rules."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions import normalize_text, parse_amount, parse_mixed_dates, parse_rate, title_case


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


def test_text_rule(spark):
    got = _one_col(spark, ["  a \t b ", " None ", "none", "nan", "x  y", None, "N/A", " N/A"], normalize_text)
    assert got == ["a b", None, "none", None, "x y", None, None, "N/A"]


def test_title_rule(spark):
    got = _one_col(spark, ["o'brien", "jean-luc", "1st ave", "McDONALD", "éCOLE ÉLÉMENTAIRE", None], title_case)
    assert got == ["O'Brien", "Jean-Luc", "1St Ave", "Mcdonald", "École Élémentaire", None]


def test_date_rule_forms_and_priority(spark):
    values = [
        "03/04/2021", "25/04/2021", "2021-02-30", "2024-3-5 1:05", "2024-03-05T10:00:00.5",
        "07-01-2023 06:01:41", "2023/07/01", "20230701", "July 01, 2023", "March 5, 2024",
        "31/31/2024", "yesterday", "0000-00-00", " 2024-01-01", "2024-01-01 24:00:00",
        "1.2.2024", "12/2024", "N/A", None, "2024-01-05 10:00:00.1234567",
        "20240305 7:05", "20240305 07:05:09", "20240305 24:05",
    ]
    got = _one_col(spark, values, parse_mixed_dates)
    assert got == [
        dt.datetime(2021, 3, 4), dt.datetime(2021, 4, 25), None, dt.datetime(2024, 3, 5, 1, 5),
        dt.datetime(2024, 3, 5, 10, 0, 0, 500000), dt.datetime(2023, 7, 1, 6, 1, 41),
        dt.datetime(2023, 7, 1), dt.datetime(2023, 7, 1), dt.datetime(2023, 7, 1), dt.datetime(2024, 3, 5),
        None, None, None, None, None, dt.datetime(2024, 1, 2), None, None, None, None,
        dt.datetime(2024, 3, 5, 7, 5), dt.datetime(2024, 3, 5, 7, 5, 9), None,
    ]


def test_number_rule(spark):
    values = ["1,234.50", "1 234", "12,5", "abc", "5.47%", "USD 40.00", "-1.005", "1.005", "12.3.4", ".5", "NaN", "1.2e"]
    got = _one_col(spark, values, parse_amount)
    assert got == [
        Decimal("1234.50"), Decimal("1234.00"), Decimal("125.00"), None, None, None, Decimal("-1.01"),
        Decimal("1.01"), None, Decimal("0.50"), None, None,
    ]
    assert _one_col(spark, ["0.0547", "5.47%", "0.00000051"], parse_rate) == [
        Decimal("0.054700"), None, Decimal("0.000001"),
    ]
    assert _one_col(spark, ["99999999999999999.99"], parse_amount) == [None]
