"""Edge cases of the calendar measures, bands and rounding."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.rounding import percent, round_mean
from ledgerlens.plans.measures import amount_month_over_month, amount_ytd, fraud_band
from ledgerlens.plans.views import dim_date


def _fact(spark, rows):
    return spark.createDataFrame(
        [(ts, ts.strftime("%Y-%m"), Decimal(a)) for ts, a in rows],
        "TransactionDate timestamp_ntz, AnneeMois string, Amount decimal(18,2)",
    )


def test_month_over_month_uses_calendar_months(spark):
    fact = _fact(spark, [(dt.datetime(2024, 1, 10), "100"), (dt.datetime(2024, 3, 5), "50")])
    cal = dim_date(fact)
    got = {r["AnneeMois"]: r for r in amount_month_over_month(fact, cal).collect()}
    assert got["2024-02"]["amount_prev_month"] == Decimal("100") and got["2024-02"]["amount_mom"] == -1.0
    assert got["2024-03"]["amount_prev_month"] is None and got["2024-03"]["amount_mom"] is None
    assert got["2024-01"]["amount_prev_month"] is None


def test_ytd_restarts_in_january(spark):
    fact = _fact(spark, [(dt.datetime(2023, 12, 10), "100"), (dt.datetime(2024, 1, 5), "50")])
    got = {r["AnneeMois"]: r["amount_ytd"] for r in amount_ytd(fact, dim_date(fact)).collect()}
    assert got == {"2023-12": Decimal("100.00"), "2024-01": Decimal("50.00")}


def test_empty_calendar(spark):
    df = spark.createDataFrame([(None,)], "TransactionDate timestamp_ntz")
    assert dim_date(df).count() == 0


def test_bands(spark):
    df = spark.createDataFrame([(49, 10000), (5, 1000), (2, 100), (201, 10000)], "s long, n long")
    got = [r[0] for r in df.select(fraud_band(F.col("s"), F.col("n"))).collect()]
    assert got == ["green", "orange", "orange", "red"]


def test_rounding_is_half_away_from_zero_on_exact_values(spark):
    df = spark.createDataFrame(
        [(Decimal("2.01"), 2), (Decimal("-2.01"), 2), (Decimal("1.00"), 3), (Decimal("0.02"), 8)],
        "total decimal(28,2), n long",
    )
    got = [r[0] for r in df.select(round_mean(F.col("total"), F.col("n"))).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.33"), Decimal("0.00")]
    pct = spark.createDataFrame([(1, 8), (1, 3)], "a long, b long").select(percent(F.col("a"), F.col("b"), 3))
    assert [r[0] for r in pct.collect()] == [Decimal("12.500"), Decimal("33.333")]
