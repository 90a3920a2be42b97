"""Nightly update of the stored scores with a newly delivered batch of lines.

New amounts move the means and the percentile that the rules compare with, and late
rows complete bursts, so any older transaction may change its score. An update
therefore scores the whole table again, but from its stored typed rows: raw lines are
parsed once, when they are delivered. The new table replaces the old one in one step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.keys import keep_first
from ledgerlens.operators.risk import DEFAULT_CONFIG, RiskConfig, fired_rule_codes
from ledgerlens.plans.cleaning import DEFAULT_AS_OF, TRANSACTION_COLUMNS, flag_transactions, parse_transactions
from ledgerlens.plans.scoring import score_transactions
from ledgerlens.sources.sinks import current_version, table_sink


def update_scores(
    batch: DataFrame,
    accounts: DataFrame,
    statuses: DataFrame,
    table: str,
    root: str,
    materialize: Callable[[DataFrame], DataFrame],
    cfg: RiskConfig = DEFAULT_CONFIG,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Bring the stored ``table`` up to date with raw lines and return what changed.

    The first call makes the table. It then equals the scores of all lines delivered so far, whatever
    the batches, and a batch delivered again changes nothing. A stop midway leaves the table as it was.
    ``materialize`` writes the typed rows, which scoring reads several times.
    """
    spark = batch.sparkSession
    rows = parse_transactions(keep_first(batch, ["TransactionID"], ["SourceLine"]))
    path = current_version(spark, table, root)
    before = spark.read.parquet(path) if path else None
    if before is not None:
        rows = keep_first(before.select(*TRANSACTION_COLUMNS).unionByName(rows), ["TransactionID"], ["SourceLine"])
    flagged = score_transactions(materialize(flag_transactions(rows, accounts, as_of)), accounts, statuses, cfg)
    after = spark.read.parquet(table_sink(flagged, table, root))
    return score_changes(after.limit(0) if before is None else before, after)


def score_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Transactions that only ``after`` has or for which another set of rules fires, with both scores."""
    old = before.select(F.col("TransactionID").alias("_id"), fired_rule_codes().alias("fired_before"), F.col("fraud_risk_score").alias("score_before"))
    new = after.select("TransactionID", fired_rule_codes().alias("fired_rules"), "fraud_risk_score", "is_suspected_fraud")
    both = new.join(old, F.col("TransactionID").eqNullSafe(F.col("_id")), "left")
    changed = both.where(~F.col("fired_before").eqNullSafe(F.col("fired_rules")))
    return changed.select("TransactionID", "fired_before", "score_before", "fired_rules", "fraud_risk_score", "is_suspected_fraud")
