"""Plan shape checks and algebraic properties of the cleaning and scoring plans."""

import os
import re

import pytest

from ledgerlens import queries
from ledgerlens.operators.keys import keep_first
from ledgerlens.plans.cleaning import CleanTables
from ledgerlens.sources.raw import RawTables

PLAN_QUERIES = [
    "clean_transactions", "score_transactions", "vw_fraud_summary", "kpi_monthly_transactions",
    "transaction_gaps", "burst_transactions", "top_risk_per_branch",
    "amount_month_over_month", "amount_p90",
]


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_evaluation_in_plans(spark, small_dir, name):
    plan = _plan(getattr(queries, name)(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scoring_windows_are_partitioned(spark, small_dir):
    c = queries._Context(spark, small_dir)
    plan = c.flagged._jdf.queryExecution().optimizedPlan().toString()
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows and all(spec.strip() for spec in windows)


@pytest.mark.parametrize("name", ["amount_month_over_month", "amount_ytd", "activity_heatmap"])
def test_reports_without_scores_compute_none(spark, small_dir, name):
    plan = getattr(queries, name)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    for scoring in ("stddev", "percentile", "approx", "amount_count", "origin_balance", "_rows_in_window"):
        assert scoring not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(queries.kpi_new_accounts_monthly(spark, small_dir))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert scans and all("Balance" not in cols for cols in scans)


def test_deduplication_is_idempotent(spark, small_dir):
    tx = RawTables(spark, small_dir).bank_transactions
    once = keep_first(tx, ["TransactionID"], ["SourceLine"])
    twice = keep_first(once, ["TransactionID"], ["SourceLine"])
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == tx.select("TransactionID").distinct().count()


def test_scoring_keeps_every_cleaned_row(spark, small_dir):
    c = queries._Context(spark, small_dir)
    clean = CleanTables(RawTables(spark, small_dir)).transactions
    assert c.flagged.count() == clean.count()
    assert c.flagged.select("TransactionID").distinct().count() == clean.count()
