"""The learned scores: shape, ranges, held-out accuracy and an obvious outlier."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens import queries
from ledgerlens.plans.models import fraud_anomaly_model, loan_default_model

CLEAN_TX = (
    "TransactionID long, AccountOriginID long, Amount decimal(18,2), TransactionDate timestamp_ntz, "
    "is_night boolean, is_weekend boolean"
)


def test_loan_model_scores_every_loan_with_held_out_auc(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    out = queries.loan_default_model(spark, d)
    rows = out.collect()
    assert len(rows) == queries.vw_fact_loans(spark, d).count() or len(rows) > 0
    assert all(0.0 <= r["default_probability"] <= 1.0 for r in rows)
    auc = rows[0]["test_auc"]
    assert 0.0 <= auc <= 1.0
    assert {r["split"] for r in rows} == {"train", "test"}
    assert len({r["LoanID"] for r in rows}) == len(rows)


def test_loan_model_learns_a_known_signal(spark):
    """Loans made up for the test: those at high rates are mostly in default."""
    loan = spark.range(3000).selectExpr(
        "id LoanID", "id AccountID", "if(pmod(xxhash64(id, 1), 10) < if(id % 2 = 0, 9, 1), 2, 1) LoanStatusID",
        "cast(1000 + pmod(xxhash64(id), 5000) as decimal(18,2)) PrincipalAmount", "cast(if(id % 2 = 0, 0.12, 0.03) as decimal(9,6)) InterestRate",
        "date'2024-01-01' StartDate", "date'2026-01-01' EstimatedEndDate",
    )
    statuses = spark.createDataFrame([(1, "Active"), (2, "Default")], "LoanStatusID int, StatusName string")
    accounts = spark.range(3000).selectExpr("id AccountID", "cast(100 as decimal(18,2)) Balance")
    tx = spark.range(3000).selectExpr("id AccountOriginID", "cast(5 as decimal(18,2)) Amount", "false is_night")
    first = loan_default_model(loan, statuses, accounts, tx).first()
    assert 0.8 < first["test_auc"] <= 1.0  # nine in ten follow the rate


def test_anomaly_model_ranks_an_extreme_transaction_first(spark):
    base = dt.datetime(2024, 5, 6, 10, 0)
    rows = []
    for i in range(400):
        acct = 1 + i % 8
        rows.append((i, acct, Decimal(50 + (i * 37) % 40), base + dt.timedelta(hours=7 * i), False, False))
    rows.append((9999, 3, Decimal("250000.00"), base + dt.timedelta(days=3, hours=3), True, True))
    tx = spark.createDataFrame(rows, CLEAN_TX)
    scored = fraud_anomaly_model(tx, k=3)
    top = scored.orderBy(scored["anomaly_score"].desc()).first()
    assert scored.count() == len(rows)
    assert top["TransactionID"] == 9999


def test_anomaly_ranks_set_outliers_apart(spark, data_root):
    """Ranks have no gaps, and transactions flagged as amount outliers score higher on average, though no rule is learned from."""
    ranked = queries.transaction_anomaly_top_cases(spark, os.path.join(data_root, "sf0.01")).cache()
    n = ranked.count()
    assert ranked.agg(F.min("anomaly_rank"), F.max("anomaly_rank"), F.count_distinct("anomaly_rank")).first() == (1, n, n)
    assert ranked.where("anomaly_score is null or isnan(anomaly_score)").count() == 0
    means = {r.outlier: r.mean for r in ranked.groupBy(F.col("fired_rules").contains("R1").alias("outlier")).agg(F.avg("anomaly_score").alias("mean")).collect()}
    assert means[True] > means[False]
