"""The history of account states, and risk scores that use the state of their time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_mixed_dates
from ledgerlens.functions.numbers import MONEY_TYPE, parse_number
from ledgerlens.operators.history import with_end, with_state_at
from ledgerlens.operators.keys import keep_first, lookup_join
from ledgerlens.operators.risk import DEFAULT_CONFIG, RiskConfig, drains_balance, is_inactive, score_expression
from ledgerlens.plans.cleaning import DEFAULT_AS_OF


def account_changes(raw: DataFrame) -> DataFrame:
    """The log of account states, typed: the first line of each ``ChangeID``."""
    first = keep_first(raw, ["ChangeID"], ["SourceLine"])
    return first.select(
        "ChangeID", "AccountID", "AccountStatusID", parse_number("Balance", MONEY_TYPE).alias("Balance"),
        parse_mixed_dates("ChangedAt").alias("ChangedAt"), "SourceLine",
    )


def unplaced_changes(changes: DataFrame) -> DataFrame:
    """How many changes have no place in the history, for want of an account or a readable time."""
    no_account, no_time = F.col("AccountID").isNull(), F.col("ChangedAt").isNull()
    return changes.agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(no_account).alias("without_account"),
        F.count_if(no_time).alias("without_time"),
        F.count_if(no_account | no_time).alias("left_out"),
    )


def account_state_history(changes: DataFrame) -> DataFrame:
    """Which status and balance each account had, from when until when.

    Of several changes at one time the last delivered counts. A state holds until
    the account's next one, which is not included; the last has no end. Unknown
    statuses and balances stay unknown.
    """
    placed = changes.where(F.col("AccountID").isNotNull() & F.col("ChangedAt").isNotNull())
    last = keep_first(placed, ["AccountID", "ChangedAt"], [F.desc("SourceLine")]).withColumnRenamed("ChangedAt", "valid_from")
    states = with_end(last.select("AccountID", "valid_from", "AccountStatusID", "Balance"), "AccountID", "valid_from", "valid_to")
    return states.select("AccountID", "valid_from", "valid_to", "AccountStatusID", "Balance", F.col("valid_to").isNull().alias("is_current"))


def score_transactions_at_time(flagged: DataFrame, history: DataFrame, statuses: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scored transactions with the balance and status rules applied to the state that
    the origin account had when the transaction took place. An unknown state breaks no rule."""
    rules = ["rule_R1_amount_outlier", "rule_R2_night_high_amount", "rule_R3_self_transfer", "rule_R4_burst"]
    events = flagged.select("TransactionID", "AccountOriginID", "Amount", "TransactionDate", *rules)
    found = with_state_at(
        events, history, "AccountOriginID", "TransactionDate", "AccountID", "valid_from",
        {"AccountStatusID": "state_status_id", "Balance": "state_balance"},
    )
    found = lookup_join(found, statuses, "AccountStatusID", {"StatusName": "_status"}, how="left", on="state_status_id")
    ruled = found.withColumns({
        "rule_R5_drains_balance": drains_balance(F.col("Amount"), F.col("state_balance"), cfg),
        "rule_R6_inactive_account": is_inactive(F.col("_status"), cfg),
    })
    scored = ruled.withColumn("fraud_risk_score", score_expression(cfg))
    return scored.select(
        "TransactionID", "AccountOriginID", "Amount", "TransactionDate", "state_status_id", "state_balance",
        "rule_R5_drains_balance", "rule_R6_inactive_account", "fraud_risk_score",
        (F.col("fraud_risk_score") >= cfg.threshold).cast("int").alias("is_suspected_fraud"),
    )


def _month(ts: Column) -> Column:
    """Months since the year 0, so that months can be counted on."""
    return F.year(ts) * 12 + F.month(ts) - 1


def portfolio_month_end(history: DataFrame, statuses: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Accounts and balances by status at the end of every month before ``as_of``, with
    how many accounts entered and left each status since the month before.

    Only states that last over the end of a month count. Each adds to its status in its first
    month and takes off in the month that ends it; running sums over the few statuses and months
    give the portfolio, so accounts are never repeated for each month.
    """
    end = as_of.year * 12 + as_of.month - 1
    states = history.select(
        "AccountID", "AccountStatusID", F.col("Balance").alias("_balance"), _month(F.col("valid_from")).alias("_from"),
        F.coalesce(_month(F.col("valid_to")), F.lit(end)).alias("_to"),
    ).where((F.col("_from") < F.col("_to")) & (F.col("_from") < end))
    named = lookup_join(states, statuses, "AccountStatusID", {"StatusName": "StatutCompte"}, how="left")
    # At most one state a month is left of each account.
    before = F.lag(F.struct("StatutCompte")).over(Window.partitionBy("AccountID").orderBy("_from"))
    named = named.withColumn("_before", before)
    moved = ~F.col("_before.StatutCompte").eqNullSafe(F.col("StatutCompte"))
    first, gone = F.col("_before").isNull(), F.col("_before").isNotNull() & moved

    def change(month: str, status: str, sign: int, entered: Column = F.lit(False), left: Column = F.lit(False)) -> Column:
        return F.struct(
            F.col(month).alias("_month"), F.col(status).alias("StatutCompte"), F.lit(sign).alias("_accounts"),
            (F.col("_balance") * sign).cast("decimal(19,2)").alias("_balance"), (F.col("_balance").isNotNull().cast("int") * sign).alias("_balances"),
            entered.cast("int").alias("_entered"), left.cast("int").alias("_left"),
        )

    changes = named.select(F.explode(F.array(
        change("_from", "StatutCompte", 1, entered=first | moved),
        change("_to", "StatutCompte", -1),
        F.when(gone, change("_from", "_before.StatutCompte", 0, left=F.lit(True))),
    )).alias("_change")).where("_change is not null").select("_change.*").where(F.col("_month") < end)
    sums = ["_accounts", "_balance", "_balances", "_entered", "_left"]
    monthly = changes.groupBy("StatutCompte", "_month").agg(*[F.sum(c).alias(c) for c in sums])
    # Each status holds until its next change.
    by_month = Window.partitionBy("StatutCompte").orderBy("_month")
    running = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = monthly.select(
        "StatutCompte", "_month", "_entered", "_left", *[F.sum(c).over(running).alias(c) for c in sums[:3]],
        F.coalesce(F.lead("_month").over(by_month), F.lit(end)).alias("_next"),
    ).withColumn("_at", F.explode(F.sequence("_month", F.col("_next") - 1)))
    changed = F.col("_at") == F.col("_month")
    return held.select(
        F.format_string("%04d-%02d", F.floor(F.col("_at") / 12), F.col("_at") % 12 + 1).alias("AnneeMois"),
        "StatutCompte",
        F.col("_accounts").cast("long").alias("account_count"),
        F.when(F.col("_balances") > 0, F.col("_balance")).cast("decimal(38,2)").alias("total_balance"),
        F.when(changed, F.col("_entered")).otherwise(0).cast("long").alias("entered_count"),
        F.when(changed, F.col("_left")).otherwise(0).cast("long").alias("left_count"),
    ).where("account_count > 0 or entered_count > 0 or left_count > 0")
