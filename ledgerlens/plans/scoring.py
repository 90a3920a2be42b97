"""Risk scoring of cleaned transactions and the rule building blocks as reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import time_features
from ledgerlens.operators.bursts import previous_event, rows_in_trailing_window
from ledgerlens.operators.quantiles import exact_quantile
from ledgerlens.operators.risk import (
    DEFAULT_CONFIG,
    RULE_COLUMNS,
    RiskConfig,
    account_amount_stats,
    apply_rules,
    fired_rule_codes,
    rescore,
    rules_fired,
)
from ledgerlens.plans.cleaning import CLEAN_TRANSACTION_COLUMNS

FLAGGED_COLUMNS = CLEAN_TRANSACTION_COLUMNS + (
    "rule_R1_amount_outlier", "rule_R2_night_high_amount", "rule_R3_self_transfer",
    "rule_R4_burst", "origin_balance", "rule_R5_drains_balance", "origin_status_id",
    "rule_R6_inactive_account", "fraud_risk_score", "is_suspected_fraud",
)


def score_transactions(
    tx: DataFrame, accounts: DataFrame, statuses: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG
) -> DataFrame:
    """``transactions_flagged``: every cleaned transaction with its six rule
    flags, the origin's balance and status, the score and the suspect flag.

    Columns that no rule reads may be missing, and are then missing in the result."""
    # What follows from the date is not shuffled with the rows but added again.
    rows = tx.drop("TransactionYear", "TransactionMonth", "TransactionHour", "TransactionDOW", "is_weekend")
    scored = time_features(apply_rules(rows, accounts, statuses, cfg))
    return scored.select(*[c for c in FLAGGED_COLUMNS if c in scored.columns])


def score_with_config(flagged: DataFrame, cfg: RiskConfig) -> DataFrame:
    """Re-score flagged transactions under another configuration."""
    out = rescore(flagged, cfg).withColumn("rules_fired", rules_fired())
    return out.select("TransactionID", "rules_fired", "fraud_risk_score", "is_suspected_fraud")


def amount_stats_report(tx: DataFrame) -> DataFrame:
    """Per origin account: the statistics the outlier rule compares against."""
    return account_amount_stats(tx).drop("amount_sum")


def amount_p90(tx: DataFrame) -> DataFrame:
    """Exact interpolated 90th percentile of all non-null amounts, and their count."""
    return exact_quantile(tx, "Amount", 0.9, out="p90").select("n", F.col("p90").cast("double"))


def transaction_gaps(tx: DataFrame) -> DataFrame:
    """Previous dated transaction time of the same origin and minutes since it."""
    cols = tx.select("TransactionID", "AccountOriginID", "TransactionDate")
    return previous_event(cols).select(
        "TransactionID", "AccountOriginID", "TransactionDate", "prev_transaction_date", "minutes_since_prev"
    )


def burst_transactions(tx: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Transactions completing a burst: more than ``burst_max`` rows of one
    origin within the trailing ``burst_minutes``."""
    cols = tx.select("TransactionID", "AccountOriginID", "TransactionDate")
    counted = rows_in_trailing_window(cols, minutes=cfg.burst_minutes, out="rows_in_hour")
    return counted.filter(F.col("rows_in_hour") > cfg.burst_max)


def suspect_review_queue(flagged: DataFrame) -> DataFrame:
    """Every suspect transaction with the codes of the rules that fired."""
    return flagged.filter(F.col("is_suspected_fraud") == 1).select(
        "TransactionID", "AccountOriginID", "Amount", "TransactionDate", "BranchID",
        "fraud_risk_score", fired_rule_codes().alias("fired_rules"),
    )


__all__ = [
    "FLAGGED_COLUMNS",
    "RULE_COLUMNS",
    "amount_p90",
    "amount_stats_report",
    "burst_transactions",
    "score_transactions",
    "score_with_config",
    "suspect_review_queue",
    "transaction_gaps",
]
