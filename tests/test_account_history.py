"""States over time: intervals, lookups as of a moment, and ranks over a whole table."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators.history import with_end, with_state_at
from ledgerlens.operators.ranking import with_rank
from ledgerlens.plans import history

START = dt.datetime(2024, 1, 1)


def _times(rng, n, days=60):
    """Moments on whole hours, so that several fall together."""
    return [START + dt.timedelta(hours=rng.randrange(24 * days)) for _ in range(n)]


def test_events_take_the_state_of_their_time(spark):
    rng = random.Random(1)
    # Account 1 has most of the rows; account 9 has no state.
    states = {(rng.choice([1, 1, 1, 2, 3]), t): i for i, t in enumerate(_times(rng, 400))}
    events = [(i, rng.choice([1, 1, 1, 1, 2, 3, 9, None]), t if i % 11 else None) for i, t in enumerate(_times(rng, 1500))]
    held = spark.createDataFrame([(a, t, v) for (a, t), v in states.items()], "account long, since timestamp_ntz, value long")
    asked = spark.createDataFrame(events, "id long, origin long, at timestamp_ntz")
    found = with_state_at(asked, held, "origin", "at", "account", "since", {"value": "state"})
    expected = {}
    for i, account, at in events:
        known = [(t, v) for (a, t), v in states.items() if at is not None and a == account and t <= at]
        expected[i] = max(known)[1] if known else None
    rows = found.collect()
    assert len(rows) == len(events) and {r.id: r.state for r in rows} == expected

    ends = {(r.account, r.since): r.until for r in with_end(held, "account", "since", "until").collect()}
    for (account, since), until in ends.items():
        assert until == min((t for a, t in states if a == account and t > since), default=None)


def test_a_busy_account_is_dealt_by_time(spark):
    """No window may be partitioned by the account alone where single rows pass through it."""
    held = spark.createDataFrame([(1, START, 5)], "account long, since timestamp_ntz, value long")
    asked = spark.range(10).select("id", F.lit(1).alias("origin"), F.lit(START).cast("timestamp_ntz").alias("at"))
    plan = with_state_at(asked, held, "origin", "at", "account", "since", {"value": "state"})._jdf.queryExecution().optimizedPlan().toString()
    wide = [line for line in plan.splitlines() if "Window [" in line and "_event" in line]
    assert all("_bucket" in line.split("],")[1] for line in wide)
    assert "Join Cross" not in plan and "Generate" not in plan


def _log(spark, rows):
    return spark.createDataFrame(rows, "ChangeID long, AccountID long, AccountStatusID long, Balance string, ChangedAt string, SourceLine long")


# Changes made up for the test: a repeated id, two at one time, a late line, one without a time and one without an account.
CHANGES = [
    (1, 7, 1, "100.00", "2024-01-01 00:00:00", 1),
    (2, 7, 2, "50", "2024-03-01 12:00:00", 5),
    (2, 7, 3, "60", "2024-03-01 12:00:00", 9),
    (3, 7, 1, None, "2024-02-01", 6),
    (4, 7, None, "70", "2024-02-01", 7),
    (5, 7, 1, "1", "soon", 8),
    (6, None, 1, "1", "2024-02-01", 10),
]


def test_history_of_repeated_late_and_simultaneous_changes(spark):
    changes = history.account_changes(_log(spark, CHANGES + CHANGES[:1]))
    rows = sorted(map(tuple, history.account_state_history(changes).collect()))
    jan, feb, mar = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1, 12)
    assert rows == [(7, jan, feb, 1, Decimal("100.00"), False), (7, feb, mar, None, Decimal("70.00"), False), (7, mar, None, 2, Decimal("50.00"), True)]
    assert tuple(history.unplaced_changes(changes).first()) == (6, 1, 1, 2)


def test_a_later_change_never_alters_an_earlier_score(spark):
    flags = ", ".join(f"{r} boolean" for r in ("rule_R1_amount_outlier", "rule_R2_night_high_amount", "rule_R3_self_transfer", "rule_R4_burst"))
    rows = [(i, 7, Decimal(95), START + dt.timedelta(days=20 * i), i == 2, False, False, False) for i in range(5)]
    flagged = spark.createDataFrame(rows, f"TransactionID long, AccountOriginID long, Amount decimal(18,2), TransactionDate timestamp_ntz, {flags}")
    statuses = spark.createDataFrame([(1, "Active"), (2, "INACTIVE (dormant)")], "AccountStatusID long, StatusName string")

    def scored(changes):
        states = history.account_state_history(history.account_changes(_log(spark, changes)))
        return {r.TransactionID: r for r in history.score_transactions_at_time(flagged, states, statuses).collect()}

    before, after = scored(CHANGES), scored([*CHANGES, (99, 7, 2, "1", "2024-03-10", 99)])
    assert [before[i].fraud_risk_score for i in range(5)] == [20, 20, 45, 20, 45]
    assert all(before[i] == after[i] for i in range(4)) and after[4].state_balance == 1


def test_ranks_equal_a_plain_sort(spark):
    rng = random.Random(2)
    scores = [(i, rng.choice([0.5, 0.5, 0.5, rng.random()])) for i in range(3000)]
    df = spark.createDataFrame(scores, "id long, score double")
    stored = []

    def materialize(dealt):
        stored.append(dealt.checkpoint())
        return stored[-1]

    merge_small_ranges = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge_small_ranges, "false")
    try:
        found = with_rank(df, [F.desc("score"), F.asc("id")], "rank", materialize)
        ranks = {r.id: r["rank"] for r in found.collect()}
    finally:
        spark.conf.set(merge_small_ranges, "true")
    assert ranks == {i: n for n, (i, _) in enumerate(sorted(scores, key=lambda x: (-x[1], x[0])), 1)}
    sizes = [r["count"] for r in stored[0].groupBy("_range").count().collect()]
    assert len(sizes) > 1 and max(sizes) < 1500  # three quarters of the scores are equal, and still dealt out
    assert with_rank(df.limit(0), [F.desc("score")], "rank", materialize).count() == 0
