"""Stored scores follow the batches that are delivered."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlens import queries
from ledgerlens.operators.risk import fired_rule_codes
from ledgerlens.plans.cleaning import CleanTables
from ledgerlens.plans.score_updates import update_scores
from ledgerlens.sources.raw import RawTables
from ledgerlens.sources.sinks import table_source


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_updated_scores_equal_those_of_the_whole_table(spark, data_root, scratch, data_set):
    data_dir = os.path.join(data_root, data_set)
    raw = RawTables(spark, data_dir)
    accounts = CleanTables(raw).accounts.checkpoint()
    table = f"scored-{uuid.uuid4().hex}"

    def update(batch):
        changes = update_scores(batch, accounts, raw["account_statuses"], table, scratch, lambda df: df.checkpoint())
        rows = table_source(spark, table, scratch).withColumn("fired", fired_rule_codes())
        return {r.TransactionID: r for r in changes.collect()}, {r.TransactionID: r for r in rows.collect()}

    odd_lines = F.col("SourceLine") % 3 == 0  # batches need not follow the order of lines
    new, first = update(raw.bank_transactions.where(odd_lines))
    assert new.keys() == first.keys() and all(r.fired_before is None for r in new.values())
    changes, second = update(raw.bank_transactions.where(~odd_lines))
    whole = {r.TransactionID: r for r in queries.score_transactions(spark, data_dir).withColumn("fired", fired_rule_codes()).collect()}
    assert second == whole
    assert changes.keys() == {i for i, r in whole.items() if i not in first or first[i].fired != r.fired}
    for i, r in changes.items():
        assert (r.fired_rules, r.fraud_risk_score) == (whole[i].fired, whole[i].fraud_risk_score)
        assert (r.fired_before, r.score_before) == ((first[i].fired, first[i].fraud_risk_score) if i in first else (None, None))
    assert update(raw.bank_transactions.where(odd_lines)) == ({}, whole)
