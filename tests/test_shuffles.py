"""Large tables are shuffled once where once is enough."""

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import queries
from ledgerlens.operators.bursts import completes_burst, rows_in_trailing_window
from ledgerlens.operators.ranking import with_rank
from ledgerlens.operators.risk import apply_rules
from ledgerlens.plans import behavior
from ledgerlens.plans.cleaning import clean_transactions
from ledgerlens.plans.models import fraud_anomaly_model, transaction_features
from ledgerlens.sources.schemas import RAW_SCHEMAS


def test_burst_flag_equals_counted_rows(spark):
    rng = random.Random(5)
    start = dt.datetime(2024, 3, 1, 22)
    rows = [
        (i, rng.choice([1, 2, None]), rng.choice([None] + [start + dt.timedelta(minutes=10 * rng.randrange(60))] * 9))
        for i in range(400)
    ]
    tx = spark.createDataFrame(rows, "TransactionID long, AccountOriginID long, TransactionDate timestamp_ntz")
    for minutes in (60, 2000):
        flagged = {r[0] for r in completes_burst(tx, 5, minutes=minutes).filter("completes_burst").collect()}
        counted = {r[0] for r in rows_in_trailing_window(tx, minutes=minutes).filter("rows_in_hour > 5").collect()}
        assert flagged == counted and flagged


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_account_lookups_do_not_shuffle_whole_transactions(spark, no_broadcast):
    lines = [
        (1, 10, 11, 1, "5.00", "2024-01-01", 1, "a", 1),
        (1, 99, 98, 1, "5.00", "2024-01-01", 1, "a", 2),
        (2, 10, 98, 1, "5.00", "2024-01-01", 1, "b", 3),
        (3, None, 11, 1, "5.00", None, 1, "c", 4),
        (4, 98, 98, 1, "5.00", None, 1, "d", 5),
    ]
    columns = ["TransactionID", "AccountOriginID", "AccountDestinationID", "TransactionTypeID", "Amount", "TransactionDate", "BranchID", "Description", "SourceLine"]
    schema = ", ".join(f"{c} {RAW_SCHEMAS['bank_transactions'][c].dataType.simpleString()}" for c in columns)
    clean = clean_transactions(spark.createDataFrame(lines, schema), spark.createDataFrame([(10,), (11,)], "AccountID long"))
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(AccountDestinationID" not in plan and "hashpartitioning(AccountOriginID" not in plan
    got = {r["TransactionID"]: (r["origin_orphan"], r["destination_orphan"]) for r in clean.collect()}
    assert got == {1: (False, False), 2: (False, True), 3: (True, False), 4: (True, True)}


def test_anomaly_features_are_stored_once_for_training_and_scoring(spark, tmp_path):
    stored = []

    def keep(df):
        stored.append(df.columns)
        df.write.parquet(str(tmp_path / "features"))
        return spark.read.parquet(str(tmp_path / "features"))

    start = dt.datetime(2024, 3, 1)
    rows = [(i, i % 3, 10.0 + i, start + dt.timedelta(hours=i), i % 5 == 0, False) for i in range(40)]
    tx = spark.createDataFrame(rows, "TransactionID long, AccountOriginID long, Amount double, TransactionDate timestamp_ntz, is_night boolean, is_weekend boolean")
    scores = fraud_anomaly_model(tx, k=2, materialize=keep)
    assert len(stored) == 1 and scores.count() == 40


def _shuffles(df):
    """How many shuffles by key the plan of ``df`` has."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


PAYMENT = "TransactionID long, AccountOriginID long, AccountDestinationID long, Amount decimal(18,2), TransactionDate timestamp_ntz"


def test_features_of_the_past_shuffle_transactions_once_and_pairs_once(spark, no_broadcast):
    days = (0, 80, 91, 121, 121)  # made up: looks back over the limit of a quarter, once by exactly 30 days
    rows = [(i, 1, 2, Decimal(10), dt.datetime(1970, 1, 1) + dt.timedelta(days=d)) for i, d in enumerate(days)]
    features = behavior.transaction_behavior_features(spark.createDataFrame(rows, PAYMENT))
    assert _shuffles(features) == 2
    got = {r["TransactionID"]: (r["count_30d"], r["destinations_30d"], r["is_new_destination"]) for r in features.collect()}
    assert got == {0: (0, 0, True), 1: (0, 0, False), 2: (1, 1, False), 3: (1, 1, False), 4: (2, 1, False)}


def test_payments_sent_on_are_found_in_one_shuffle(spark, no_broadcast):
    noon = dt.datetime(1970, 1, 30, 12)  # made up: the account sends on after the limit of a month
    rows = [(1, 1, 2, Decimal(10), noon), (2, 2, 3, Decimal(4), noon + dt.timedelta(hours=13)), (3, 2, 3, Decimal(5), noon + dt.timedelta(days=1)), (4, 2, 3, Decimal(9), noon)]
    found = behavior.pass_through_payments(spark.createDataFrame(rows, PAYMENT))
    assert _shuffles(found) == 1
    assert [(r["TransactionID"], r["sent_count"], r["sent_amount"]) for r in found.collect()] == [(1, 2, 9)]


def test_scoring_shuffles_whole_transactions_once(spark, no_broadcast):
    times = [dt.datetime(1970, 6, 29, 23, 50), dt.datetime(1970, 6, 30, 0, 10), None]  # made up: two sides of a half-year
    rows = [(i, 1, Decimal(95), times[i % 3], False, False) for i in range(12)] + [(12, None, Decimal(5), times[0], False, False)]
    tx = spark.createDataFrame(rows, "TransactionID long, AccountOriginID long, Amount decimal(18,2), TransactionDate timestamp_ntz, is_night boolean, is_self_transfer boolean")
    accounts = spark.createDataFrame([(1, Decimal(100), 2)], "AccountID long, Balance decimal(18,2), AccountStatusID long")
    scored = apply_rules(tx, accounts, spark.createDataFrame([(2, "Closed")], "AccountStatusID long, StatusName string"))
    # One shuffle of the transactions, one of the sums per account.
    assert scored._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(AccountOriginID") == 2
    got = {r["TransactionID"]: (r["rule_R4_burst"], r["rule_R5_drains_balance"], r["rule_R6_inactive_account"]) for r in scored.collect()}
    late = {4, 7, 10}  # the sixth row within the hour and those after it
    assert got == {i: (i in late, True, True) for i in range(12)} | {12: (False, False, False)}


def test_anomaly_features_shuffle_whole_transactions_once(spark, no_broadcast):
    end = dt.datetime(1970, 6, 30)  # made up: two sides of a half-year, then a year without transactions
    times = [end - dt.timedelta(minutes=60), end - dt.timedelta(minutes=1), end, end + dt.timedelta(days=400), None]
    rows = [(i, 1, 10.0, at, False, False) for i, at in enumerate(times)] + [(5, None, 10.0, end, False, False)]
    tx = spark.createDataFrame(rows, "TransactionID long, AccountOriginID long, Amount double, TransactionDate timestamp_ntz, is_night boolean, is_weekend boolean")
    features = transaction_features(tx)
    # The transactions, the amounts of each account, and three for the table of accounts and half-years.
    assert _shuffles(features) == 5
    got = {r["TransactionID"]: (r["rows_in_hour_f"], round(math.expm1(r["log_gap_minutes"]))) for r in features.collect()}
    assert got == {0: (1, 0), 1: (2, 59), 2: (3, 1), 3: (1, 400 * 24 * 60), 4: (0, 0), 5: (0, 0)}


def test_stored_rows_are_ranked_without_another_shuffle(spark, tmp_path):
    def keep(df):
        df.write.parquet(str(tmp_path / "rows"))
        return spark.read.parquet(str(tmp_path / "rows"))

    rows = spark.range(1000).selectExpr("id", "pmod(xxhash64(id), 50) score")
    ranked = with_rank(rows, [F.desc("score"), F.asc("id")], "place", keep)
    assert _shuffles(ranked) == 1  # of the sizes of the ranges
    want = sorted(rows.collect(), key=lambda r: (-r["score"], r["id"]))
    assert [r["id"] for r in sorted(ranked.collect(), key=lambda r: r["place"])] == [r["id"] for r in want]
    assert ranked.agg(F.min("place"), F.max("place")).first() == (1, 1000)


@pytest.mark.parametrize("name", ["transaction_anomaly_top_cases", "score_transactions_at_time"])
def test_scores_by_model_and_by_state_store_no_texts(spark, data_root, monkeypatch, name):
    stored = []
    keep = queries.materialize
    monkeypatch.setattr(queries, "materialize", lambda spark, data_dir, df: stored.append(df.columns) or keep(spark, data_dir, df))
    assert getattr(queries, name)(spark, f"{data_root}/sf0.001").count()
    assert stored and not any("Description" in columns for columns in stored)
    assert any("valid_from" in columns for columns in stored) == (name == "score_transactions_at_time")
