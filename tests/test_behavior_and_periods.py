"""Running sums, features of an account's past, and answers from daily summaries."""

import datetime as dt
import os
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens import queries
from ledgerlens.operators.running import with_sums_before
from ledgerlens.plans import behavior, periods

START = dt.datetime(2024, 1, 1)


def _transactions(spark, n, seed):
    """Made-up payments, most of them of account 1, on whole hours so that many fall together."""
    rng = random.Random(seed)
    rows = [
        (i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([1, 2, 3, 4, 5, None]), rng.choice([None, Decimal(rng.randrange(-5, 50))]),
         rng.choice([None] + [START + dt.timedelta(hours=rng.randrange(24 * 90))] * 9))
        for i in range(n)
    ]
    schema = "TransactionID long, AccountOriginID long, AccountDestinationID long, Amount decimal(18,2), TransactionDate timestamp_ntz"
    return rows, spark.createDataFrame(rows, schema)


def test_running_sums_equal_a_plain_loop(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a", "b"]), rng.randrange(-50, 50), rng.choice([None, 1, 2])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, key string, at long, value long")
    found = {r.id: r.value for r in with_sums_before(df, "key", "at", ["id"], ["value"], bucket_micros=7).collect()}
    assert found == {i: sum(v or 0 for j, k, t, v in rows if k == key and (t, j) < (at, i)) for i, key, at, _ in rows}


def test_a_later_transaction_never_alters_earlier_features(spark):
    rows, tx = _transactions(spark, 300, 4)
    later = spark.createDataFrame([(999, 1, 9, Decimal(7), START + dt.timedelta(days=100))], tx.schema)
    before = {r.TransactionID: r for r in behavior.transaction_behavior_features(tx).collect()}
    after = {r.TransactionID: r for r in behavior.transaction_behavior_features(tx.union(later)).collect()}
    assert len(before) == 300 and after.pop(999).is_new_destination and after == before


def test_windows_over_transactions_are_dealt_by_time(spark):
    _, tx = _transactions(spark, 5, 5)
    for query in (behavior.transaction_behavior_features, behavior.pass_through_payments):
        plan = query(tx)._jdf.queryExecution().optimizedPlan().toString()
        assert "Join Cross" not in plan
        by_row = [line for line in plan.splitlines() if "Window [" in line and "_step" in line]
        assert by_row and all("_bucket" in line for line in by_row)


def test_periods_from_daily_summaries_stay_within_their_errors(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    tx = queries.clean_transactions(spark, data_dir).where("TransactionDate is not null")
    accounts, amounts, counts = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in tx.select("TransactionDate", "BranchID", "AccountOriginID", "Amount").collect():
        day = r.TransactionDate
        for period in (("month", f"{day:%Y-%m}"), ("quarter", f"{day.year}-Q{(day.month + 2) // 3}"), ("year", str(day.year))):
            for group in ((*period, False, r.BranchID), (*period, True, None)):
                counts[group] += 1
                if r.AccountOriginID is not None:
                    accounts[group].add(r.AccountOriginID)
                if r.Amount is not None:
                    amounts[group].append(float(r.Amount))
    rows = queries.activity_by_period(spark, data_dir).collect()
    assert {tuple(r[:4]): r.tx_count for r in rows} == counts and len(rows) == len(counts)
    for r in rows:
        group = tuple(r[:4])
        exact, values = len(accounts[group]), sorted(amounts[group])
        assert abs(r.distinct_origins - exact) <= 0.05 * exact and r.amount_count == len(values)
        for column, q in periods.QUANTILES.items():
            slack = 1 + 0.01 * len(values)
            if values:
                assert bisect_left(values, r[column]) <= q * len(values) + slack and bisect_right(values, r[column]) >= q * len(values) - slack
            else:
                assert r[column] is None


def test_summaries_without_accounts_or_amounts(spark):
    _, tx = _transactions(spark, 20, 6)
    bare = tx.withColumns({"AccountOriginID": F.lit(None).cast("long"), "Amount": F.lit(None).cast("decimal(18,2)"), "BranchID": F.lit(None).cast("long")})
    rows = periods.activity_by_period(periods.daily_activity(bare)).collect()
    assert rows and all(r.distinct_origins == 0 and r.amount_count == 0 and r.p50 is None for r in rows)
    assert periods.activity_by_period(periods.daily_activity(bare.limit(0))).count() == 0
