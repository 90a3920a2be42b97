"""Edge cases of the six risk rules, the score and the rule building blocks."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators.bursts import previous_event, rows_in_trailing_window
from ledgerlens.operators.quantiles import exact_quantile
from ledgerlens.operators.risk import DEFAULT_CONFIG, apply_rules

TX_SCHEMA = (
    "TransactionID long, AccountOriginID long, Amount decimal(18,2), TransactionDate timestamp_ntz, "
    "is_night boolean, is_self_transfer boolean"
)
ACC_SCHEMA = "AccountID long, Balance decimal(18,2), AccountStatusID long"
STATUSES = [(1, "Active"), (2, "Inactive"), (3, "Closed"), (5, "closed - pending transfer"), (6, "INACTIVE (dormant)")]
T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def _score(spark, tx_rows, acc_rows):
    tx = spark.createDataFrame(tx_rows, TX_SCHEMA)
    acc = spark.createDataFrame([(a, Decimal(b), st) for a, b, st in acc_rows], ACC_SCHEMA)
    st = spark.createDataFrame(STATUSES, "AccountStatusID long, StatusName string")
    return {r["TransactionID"]: r for r in apply_rules(tx, acc, st).collect()}


def _tx(i, acct, amount, ts, night=False, self_t=False):
    return (i, acct, Decimal(amount) if amount is not None else None, ts, night, self_t)


def test_outlier_needs_eleven_rows(spark):
    nine = [_tx(i, 1, "10", T0 + dt.timedelta(days=i)) for i in range(9)] + [_tx(9, 1, "1000", T0 + dt.timedelta(days=9))]
    ten = [_tx(100 + i, 2, "10", T0 + dt.timedelta(days=i)) for i in range(10)] + [_tx(110, 2, "1000", T0 + dt.timedelta(days=10))]
    constant = [_tx(200 + i, 3, "0.10", T0 + dt.timedelta(days=i)) for i in range(30)]
    out = _score(spark, nine + ten + constant, [(1, "100000", 1), (2, "100000", 1), (3, "100000", 1)])
    assert not out[9]["rule_R1_amount_outlier"]
    assert out[110]["rule_R1_amount_outlier"]
    assert not any(out[200 + i]["rule_R1_amount_outlier"] for i in range(30))


def test_burst_boundaries(spark):
    hour_apart = [_tx(i, 1, "5", T0 + dt.timedelta(minutes=12 * i)) for i in range(6)]  # spans exactly 60 min
    just_over = [_tx(10 + i, 2, "5", T0 + dt.timedelta(minutes=12 * i, microseconds=i // 5)) for i in range(6)]
    same_instant = [_tx(20 + i, 3, "5", T0) for i in range(7)]
    undated = [_tx(30 + i, 4, "5", None) for i in range(7)]
    accounts = [(a, "1000000", 1) for a in (1, 2, 3, 4)]
    out = _score(spark, hour_apart + just_over + same_instant + undated, accounts)
    assert [out[i]["rule_R4_burst"] for i in range(6)] == [False] * 5 + [True]
    assert not any(out[10 + i]["rule_R4_burst"] for i in range(6))
    assert [out[20 + i]["rule_R4_burst"] for i in range(7)] == [False] * 5 + [True, True]
    assert not any(out[30 + i]["rule_R4_burst"] for i in range(7))


def test_drain_inactive_and_score(spark):
    rows = [
        _tx(1, 1, "90", T0), _tx(2, 1, "89.99", T0 + dt.timedelta(days=1)),
        _tx(3, 2, "50", T0), _tx(4, 99, "50", T0), _tx(5, 6, "10", T0), _tx(6, None, "10", T0),
    ]
    accounts = [(1, "100", 1), (2, "0", 1), (6, "1000", 6)]
    out = _score(spark, rows, accounts)
    assert out[1]["rule_R5_drains_balance"] and not out[2]["rule_R5_drains_balance"]
    assert not out[3]["rule_R5_drains_balance"] and not out[4]["rule_R5_drains_balance"]
    assert out[5]["rule_R6_inactive_account"] and out[5]["fraud_risk_score"] == 25
    assert out[4]["origin_balance"] is None and out[6]["origin_status_id"] is None
    assert all(out[i]["is_suspected_fraud"] == (1 if out[i]["fraud_risk_score"] >= 50 else 0) for i in out)


def test_score_weights(spark):
    from ledgerlens.operators.risk import RULE_COLUMNS, score_expression

    combos = {
        "r1r6": (1, 0, 0, 0, 0, 1), "r1r5": (1, 0, 0, 0, 1, 0), "r2r3r4": (0, 1, 1, 1, 0, 0), "all": (1,) * 6,
    }
    df = spark.createDataFrame(
        [(k, *[bool(x) for x in v]) for k, v in combos.items()],
        "k string, " + ", ".join(f"{c} boolean" for c in RULE_COLUMNS),
    )
    got = {r["k"]: r["s"] for r in df.select("k", score_expression(DEFAULT_CONFIG).alias("s")).collect()}
    assert got == {"r1r6": 50, "r1r5": 45, "r2r3r4": 50, "all": 100}


def test_exact_p90(spark):
    df = spark.createDataFrame([(Decimal("1"),), (Decimal("2"),), (Decimal("10"),), (None,)], "Amount decimal(18,2)")
    row = exact_quantile(df, "Amount", 0.9).collect()[0]
    assert row["n"] == 3 and abs(row["p"] - 8.4) < 1e-12


def _brute_counts(rows, minutes=60):
    out = {}
    for i, a, ts in rows:
        if a is None or ts is None:
            out[i] = None
            continue
        out[i] = sum(
            1 for j, b, t in rows
            if b == a and t is not None and (t, j) <= (ts, i) and t >= ts - dt.timedelta(minutes=minutes)
        )
    return out


def test_trailing_window_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        acct = rnd.choice([1, 1, 1, 2, 3, None])
        ts = None if rnd.random() < 0.05 else T0 + dt.timedelta(minutes=rnd.choice([0, 1, 30, 59, 60, 61]) + rnd.randint(0, 400))
        rows.append((i, acct, ts))
    df = spark.createDataFrame(rows, "TransactionID long, AccountOriginID long, TransactionDate timestamp_ntz")
    got = {r["TransactionID"]: r["rows_in_hour"] for r in rows_in_trailing_window(df).collect()}
    assert got == _brute_counts(rows)


def test_previous_event_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        acct = rnd.choice([1, 2, 2, None])
        ts = None if rnd.random() < 0.05 else T0 + dt.timedelta(hours=rnd.randint(0, 24 * 40), minutes=rnd.choice([0, 0, 7]))
        rows.append((i, acct, ts))
    df = spark.createDataFrame(rows, "TransactionID long, AccountOriginID long, TransactionDate timestamp_ntz")
    got = {r["TransactionID"]: (r["prev_transaction_date"], r["minutes_since_prev"]) for r in previous_event(df).collect()}
    for i, a, ts in rows:
        if a is None or ts is None:
            assert got[i] == (None, None)
            continue
        before = [(t, j) for j, b, t in rows if b == a and t is not None and (t, j) < (ts, i)]
        if not before:
            assert got[i] == (None, None)
        else:
            prev = max(before)[0]
            assert got[i][0] == prev
            assert abs(got[i][1] - (ts - prev).total_seconds() / 60) < 1e-9


def test_rows_survive_repartitioning(spark):
    rows = [(i, i % 3, T0 + dt.timedelta(minutes=i % 50)) for i in range(300)]
    df = spark.createDataFrame(rows, "TransactionID long, AccountOriginID long, TransactionDate timestamp_ntz")
    a = sorted(rows_in_trailing_window(df).collect())
    b = sorted(rows_in_trailing_window(df.repartition(7, F.col("TransactionID"))).collect())
    assert a == b


def test_exact_quantile_matches_numpy_on_skewed_values(spark):
    import numpy as np

    rnd = random.Random(3)
    values = [Decimal(rnd.choice(["7.00", "7.00", "7.00"])) for _ in range(900)]  # one value holds most rows
    values += [Decimal(rnd.randint(-5000, 500000)) / 100 for _ in range(2100)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "Amount decimal(18,2)")
    expected_n = len(values)
    for q in (0.0, 0.1, 0.5, 0.9, 0.999, 1.0):
        row = exact_quantile(df, "Amount", q).collect()[0]
        assert row["n"] == expected_n
        assert abs(row["p"] - float(np.quantile([float(v) for v in values], q))) < 1e-6, q
    single = spark.createDataFrame([(Decimal("5.00"),)], "Amount decimal(18,2)")
    assert exact_quantile(single, "Amount", 0.9).collect()[0]["p"] == 5.0
    empty = spark.createDataFrame([(None,)], "Amount decimal(18,2)")
    row = exact_quantile(empty, "Amount", 0.9).collect()[0]
    assert row["n"] == 0 and row["p"] is None
