"""Explainable transaction-risk rules and the weighted score.

"Account" is the origin account of a transaction. Six rules, each a non-null
boolean:

* R1 amount outlier: the account has at least ``min_count`` non-null amounts and
  the amount exceeds their mean + ``k`` sample standard deviations (statistics
  over all its rows, this one included; a null deviation counts as 0).
* R2 night and high amount: ``is_night`` and the amount exceeds the exact
  ``q`` quantile of all amounts.
* R3 self-transfer: copies ``is_self_transfer``.
* R4 burst: more than ``burst_max`` rows of the account in the trailing
  ``burst_minutes`` (inclusive, by position for equal times).
* R5 drains balance: the account's current balance is positive and the amount
  is at least ``drain_ratio`` of it.
* R6 inactive account: the account's current status name contains one of
  ``inactive_words``, case ignored.

The score is the capped weighted sum; a row is suspect when the score reaches
the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.bursts import SLOTS, completes_burst, time_slot
from ledgerlens.operators.keys import broadcast_if_small
from ledgerlens.operators.quantiles import exact_quantile

RULE_COLUMNS = (
    "rule_R1_amount_outlier",
    "rule_R2_night_high_amount",
    "rule_R3_self_transfer",
    "rule_R4_burst",
    "rule_R5_drains_balance",
    "rule_R6_inactive_account",
)

RULE_CODES = ("R1", "R2", "R3", "R4", "R5", "R6")


@dataclass(frozen=True)
class RiskConfig:
    """Rule parameters, weights (in RULE_COLUMNS order), cap and suspect threshold."""

    outlier_k: float = 3.0
    outlier_min_count: int = 5
    night_quantile: float = 0.9
    burst_minutes: int = 60
    burst_max: int = 5
    drain_ratio: str = "0.9"
    inactive_words: tuple[str, ...] = ("inactive", "closed")
    weights: tuple[int, ...] = (25, 15, 15, 20, 20, 25)
    cap: int = 100
    threshold: int = 50
    approximate_quantile: bool = False
    approximate_rel_error: float = 0.001


DEFAULT_CONFIG = RiskConfig()
EQUAL_WEIGHTS_CONFIG = RiskConfig(weights=(20, 20, 20, 20, 20, 20), cap=100, threshold=40)


def account_amount_stats(tx: DataFrame, key: str = "AccountOriginID", amount: str = "Amount", more: Sequence[Column] = ()) -> DataFrame:
    """Per non-null account: rows, non-null amounts, their mean and sample deviation (0 below two), and ``more`` aggregates.

    A plain grouped aggregate with a map-side combine, so a very busy account
    costs no more than any other.
    """
    return (
        tx.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(amount).alias("amount_count"),
            F.avg(F.col(amount).cast("double")).alias("amount_mean"),
            F.coalesce(F.stddev_samp(F.col(amount).cast("double")), F.lit(0.0)).alias("amount_std"),
            F.sum(amount).alias("amount_sum"),
            *more,
        )
    )


def amount_quantile(tx: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG, amount: str = "Amount") -> DataFrame:
    """One row with the night rule's amount threshold ``p_night``."""
    if cfg.approximate_quantile:
        acc = int(2 / cfg.approximate_rel_error)
        return tx.agg(F.percentile_approx(amount, cfg.night_quantile, acc).cast("double").alias("p_night"))
    return exact_quantile(tx, amount, cfg.night_quantile, out="p_night").select("p_night")


def account_profile(
    tx: DataFrame, accounts: DataFrame, statuses: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One row per origin account and ``time_slot`` that it has rows in: amount statistics of all
    its rows, current balance, status id and whether the status is inactive."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), time_slot("AccountOriginID", "TransactionDate", "TransactionID", cfg.burst_minutes).cast("int"))
    stats = account_amount_stats(tx, more=[F.bit_or(bit).alias("_slots")]).select(
        F.col("AccountOriginID").alias("_profile_id"), "amount_count", "amount_sum", "amount_std", "_slots"
    )
    status_flag = statuses.select(
        F.col("AccountStatusID").alias("_sid"),
        is_inactive(F.col("StatusName"), cfg).alias("_inactive"),
    )
    acc = accounts.select(
        F.col("AccountID").alias("_aid"),
        F.col("Balance").alias("origin_balance"),
        F.col("AccountStatusID").alias("origin_status_id"),
    )
    acc = acc.join(broadcast_if_small(status_flag), F.col("origin_status_id") == F.col("_sid"), "left").drop("_sid")
    prof = stats.join(acc, F.col("_profile_id") == F.col("_aid"), "left")
    used = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(SLOTS).cast("long")), lambda slot: F.getbit("_slots", slot.cast("int")) == 1)
    return prof.select(
        "_profile_id",
        F.explode(used).alias("_profile_slot"),
        "origin_balance", "origin_status_id",
        F.coalesce("_inactive", F.lit(False)).alias("_inactive"),
        "amount_count", "amount_sum", "amount_std",
    )


def drains_balance(amount: Column, balance: Column, cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """Whether an amount takes most of a positive balance; false where either is unknown."""
    return F.coalesce((balance > 0) & (amount >= F.lit(cfg.drain_ratio).cast("decimal(10,6)") * balance), F.lit(False))


def is_inactive(status: Column, cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """Whether a status name tells that the account is not in use; false for an unknown one."""
    return F.coalesce(status.rlike(f"(?i)({'|'.join(cfg.inactive_words)})"), F.lit(False))


def score_expression(cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    weighted = sum(
        (F.col(c).cast("int") * F.lit(w) for c, w in zip(RULE_COLUMNS, cfg.weights)),
        F.lit(0),
    )
    return F.least(weighted, F.lit(cfg.cap)).cast("int")


def apply_rules(
    tx: DataFrame, accounts: DataFrame, statuses: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add the six rule flags, ``origin_balance``, ``origin_status_id``,
    ``fraud_risk_score`` and ``is_suspected_fraud`` to cleaned transactions.

    Plan: the trailing-hour window for R4, dealt by account and time slot; one left
    join to the per-account profile (statistics, balance and status together), which
    goes to the slots of its account, so that whole transactions are shuffled once; and
    a one-row threshold from a pre-aggregated quantile. The row count is unchanged.
    """
    profile = account_profile(tx, accounts, statuses, cfg)
    threshold = amount_quantile(tx, cfg)  # exactly one row
    # The burst window runs on the transactions alone, so its halo rows rescan
    # them rather than repeating the profile join.
    df = completes_burst(tx, cfg.burst_max, minutes=cfg.burst_minutes, out="_burst", slot_out="_slot")
    same = (F.col("AccountOriginID") == F.col("_profile_id")) & (F.col("_slot") == F.col("_profile_slot"))
    df = df.join(profile, same, "left").crossJoin(F.broadcast(threshold))
    amount = F.col("Amount").cast("double")
    n, std = F.col("amount_count"), F.coalesce(F.col("amount_std"), F.lit(0.0))
    # amount > mean + k*std, with the mean kept exact: amount*n - sum > k*std*n.
    excess = (F.col("Amount") * n - F.col("amount_sum")).cast("double")
    r1 = (
        F.col("AccountOriginID").isNotNull()
        & (n >= cfg.outlier_min_count)
        & (excess > F.lit(cfg.outlier_k) * std * n)
    )
    r2 = F.col("is_night") & (amount > F.col("p_night"))
    rules = {
        "rule_R1_amount_outlier": F.coalesce(r1, F.lit(False)),
        "rule_R2_night_high_amount": F.coalesce(r2, F.lit(False)),
        "rule_R3_self_transfer": F.coalesce(F.col("is_self_transfer"), F.lit(False)),
        "rule_R4_burst": F.col("_burst"),
        "rule_R5_drains_balance": drains_balance(F.col("Amount"), F.col("origin_balance"), cfg),
        "rule_R6_inactive_account": F.coalesce(F.col("_inactive"), F.lit(False)),
    }
    weighted = sum((rules[c].cast("int") * F.lit(w) for c, w in zip(RULE_COLUMNS, cfg.weights)), F.lit(0))
    score = F.least(weighted, F.lit(cfg.cap)).cast("int")
    return df.select(
        *tx.columns,
        "origin_balance",
        "origin_status_id",
        *[e.alias(c) for c, e in rules.items()],
        score.alias("fraud_risk_score"),
        (score >= cfg.threshold).cast("int").alias("is_suspected_fraud"),
    )


def rules_fired(cols=RULE_COLUMNS) -> Column:
    """Number of rules that fired (0 to 6)."""
    return sum((F.col(c).cast("int") for c in cols), F.lit(0)).cast("int")


def fired_rule_codes(cols=RULE_COLUMNS, codes=RULE_CODES) -> Column:
    """Codes of the rules that fired, in rule order, joined by ','."""
    return F.concat_ws(",", *[F.when(F.col(c), F.lit(code)) for c, code in zip(cols, codes)])


def rescore(flagged: DataFrame, cfg: RiskConfig) -> DataFrame:
    """Score already-flagged transactions under another weighting."""
    return flagged.withColumn("fraud_risk_score", score_expression(cfg)).withColumn(
        "is_suspected_fraud", (F.col("fraud_risk_score") >= cfg.threshold).cast("int")
    )
