"""Batch jobs: clean and store, score and store, publish views, KPI runs and a
restartable end-to-end refresh.

Every stage reads only the stored output of the stage before, writes its own
outputs as new table versions, and then records a completion marker. A
restarted refresh skips stages whose marker matches the current inputs, so a
stop never leaves partial or doubled outputs behind a completed marker.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import __version__
from ledgerlens.operators.quality import quality_report
from ledgerlens.operators.risk import DEFAULT_CONFIG, RiskConfig
from ledgerlens.plans import kpis, views
from ledgerlens.plans.cleaning import DEFAULT_AS_OF, CleanTables
from ledgerlens.plans.scoring import score_transactions
from ledgerlens.sources.raw import RawTables
from ledgerlens.sources.schemas import LOOKUP_TABLES, RAW_TABLES
from ledgerlens.sources.sinks import csv_sink, current_version, storage_root, table_path, table_sink, table_source

CLEAN_TABLE_NAMES = LOOKUP_TABLES + ("addresses", "branches", "customers", "accounts", "loans", "transactions")
VIEW_NAMES = (
    "vw_fact_transactions", "vw_dim_customer_360", "vw_dim_account", "vw_fact_loans",
    "vw_kpi_monthly_summary", "vw_fraud_summary",
)
STAGES = ("clean", "score", "publish")


def clean_raw_tables(
    spark: SparkSession, data_dir: str, root: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Clean all eleven raw tables, store them and the quality report; return the report."""
    raw = RawTables(spark, data_dir)
    clean = CleanTables(raw, as_of)
    built = {name: clean.lookup(name) for name in LOOKUP_TABLES}
    built.update(
        addresses=clean.addresses, branches=clean.branches, customers=clean.customers,
        accounts=clean.accounts, loans=clean.loans, transactions=clean.transactions,
    )
    for name, df in built.items():
        table_sink(df, name, root)
    stored = {name: table_source(spark, name, root) for name in built}
    raw_tables = {n: raw[n] for n in ("addresses", "branches", "customers", "accounts", "loans", "bank_transactions")}
    report = quality_report(raw_tables, stored, as_of)
    table_sink(report.coalesce(1), "quality_report", root)
    csv_sink(table_source(spark, "quality_report", root), export_path(spark, "quality_report", root))
    return table_source(spark, "quality_report", root)


def export_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    return os.path.join(storage_root(spark, root), "exports", name)


def score_stored_transactions(
    spark: SparkSession, root: str | None = None, cfg: RiskConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Score the stored cleaned transactions and replace ``transactions_flagged``."""
    tx = table_source(spark, "transactions", root)
    accounts = table_source(spark, "accounts", root)
    statuses = table_source(spark, "account_statuses", root)
    table_sink(score_transactions(tx, accounts, statuses, cfg), "transactions_flagged", root)
    return table_source(spark, "transactions_flagged", root)


def build_views(spark: SparkSession, root: str | None = None) -> dict[str, DataFrame]:
    """The six views and the calendar over the stored cleaned and scored tables."""
    def t(name: str) -> DataFrame:
        return table_source(spark, name, root)

    flagged = t("transactions_flagged")
    return {
        "vw_fact_transactions": views.vw_fact_transactions(flagged, t("transaction_types"), t("branches")),
        "vw_dim_customer_360": views.vw_dim_customer_360(t("customers"), t("customer_types"), t("addresses"), t("accounts")),
        "vw_dim_account": views.vw_dim_account(t("accounts"), t("account_types"), t("account_statuses")),
        "vw_fact_loans": views.vw_fact_loans(t("loans"), t("loan_statuses"), t("accounts")),
        "vw_kpi_monthly_summary": views.vw_kpi_monthly_summary(flagged),
        "vw_fraud_summary": views.vw_fraud_summary(flagged, t("branches")),
        "dim_date": views.dim_date(t("transactions")),
    }


def publish_reporting_views(spark: SparkSession, root: str | None = None) -> DataFrame:
    """Store, register and export the six views and ``dim_date``; return their row counts.

    Each object is computed once into storage; the temp view, the CSV export
    and the count all read that stored copy.
    """
    counts = []
    for name, df in build_views(spark, root).items():
        table_sink(df, name, root)
        stored = table_source(spark, name, root)
        if name != "dim_date":
            stored.createOrReplaceTempView(name)
        csv_sink(stored, export_path(spark, name, root), compression="gzip")
        counts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("object_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


KPI_STATEMENTS = (
    "kpi_portfolio_overview", "kpi_balance_by_type_status", "kpi_account_status_share",
    "kpi_loan_portfolio", "kpi_npl_ratio", "kpi_monthly_transactions", "kpi_transactions_by_type",
    "kpi_top_customers", "kpi_branch_performance", "kpi_fraud_rate", "kpi_rule_occurrences",
    "kpi_top_risk_transactions", "kpi_branch_risk", "kpi_customer_segments", "kpi_new_accounts_monthly",
)


def kpi_frames(spark: SparkSession, root: str | None = None) -> dict[str, DataFrame]:
    """The fifteen KPI statements over the stored cleaned and scored tables."""
    def t(name: str) -> DataFrame:
        return table_source(spark, name, root)

    flagged, tx = t("transactions_flagged"), t("transactions")
    return {
        "kpi_portfolio_overview": kpis.kpi_portfolio_overview(t("customers"), t("accounts")),
        "kpi_balance_by_type_status": kpis.kpi_balance_by_type_status(t("accounts"), t("account_types"), t("account_statuses")),
        "kpi_account_status_share": kpis.kpi_account_status_share(t("accounts"), t("account_statuses")),
        "kpi_loan_portfolio": kpis.kpi_loan_portfolio(t("loans"), t("loan_statuses")),
        "kpi_npl_ratio": kpis.kpi_npl_ratio(t("loans"), t("loan_statuses")),
        "kpi_monthly_transactions": kpis.kpi_monthly_transactions(tx),
        "kpi_transactions_by_type": kpis.kpi_transactions_by_type(tx, t("transaction_types")),
        "kpi_top_customers": kpis.kpi_top_customers(t("customers"), t("accounts")),
        "kpi_branch_performance": kpis.kpi_branch_performance(tx, t("branches")),
        "kpi_fraud_rate": kpis.kpi_fraud_rate(flagged),
        "kpi_rule_occurrences": kpis.kpi_rule_occurrences(flagged),
        "kpi_top_risk_transactions": kpis.kpi_top_risk_transactions(flagged),
        "kpi_branch_risk": kpis.kpi_branch_risk(flagged, t("branches")),
        "kpi_customer_segments": kpis.kpi_customer_segments(t("customers"), t("customer_types"), t("accounts")),
        "kpi_new_accounts_monthly": kpis.kpi_new_accounts_monthly(t("accounts")),
    }


def run_kpi_queries(spark: SparkSession, root: str | None = None) -> DataFrame:
    """Run the fifteen KPI statements over stored tables, store and export each
    result, and return (statement, row_count) for the run."""
    counts = []
    for name, df in kpi_frames(spark, root).items():
        table_sink(df.coalesce(1), os.path.join("kpis", name), root)
        stored = table_source(spark, os.path.join("kpis", name), root)
        csv_sink(stored, export_path(spark, os.path.join("kpis", name), root))
        counts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("statement"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------- refresh


STAGE_OUTPUTS = {
    "clean": CLEAN_TABLE_NAMES + ("quality_report",),
    "score": ("transactions_flagged",),
    "publish": VIEW_NAMES + ("dim_date",),
}


def _output_versions(spark: SparkSession, stage: str, root: str | None) -> str:
    """Which versions of its tables a stage stands for: any job that replaces one makes the marker stale."""
    return json.dumps({name: current_version(spark, name, root) for name in STAGE_OUTPUTS[stage]})


def _read_marker(spark: SparkSession, stage: str, root: str | None) -> tuple[str, str] | None:
    if current_version(spark, f"stage_markers/{stage}", root) is None:
        return None
    row = table_source(spark, f"stage_markers/{stage}", root).first()
    return row["fingerprint"], row["outputs"]


def _write_marker(spark: SparkSession, stage: str, fingerprint: str, outputs: str, root: str | None) -> None:
    marker = spark.createDataFrame([(fingerprint, outputs)], "fingerprint string, outputs string")
    table_sink(marker.coalesce(1), f"stage_markers/{stage}", root)


def input_files(spark: SparkSession, data_dir: str, names: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Path, size and age of every file of the named raw tables."""
    file = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
    tables = [spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).select(*file).distinct() for name in names]
    return reduce(DataFrame.unionByName, tables)


def input_fingerprint(spark: SparkSession, data_dir: str, as_of: dt.datetime, cfg: RiskConfig) -> str:
    """Identity of a refresh: name, size and age of every input file, run date, rule configuration and library version."""
    state = input_files(spark, data_dir).agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
    return json.dumps(
        {"files": [str(x) for x in state], "as_of": as_of.isoformat(), "cfg": repr(cfg), "version": __version__}, sort_keys=True
    )


def refresh_all(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
    cfg: RiskConfig = DEFAULT_CONFIG,
    force: bool = False,
) -> DataFrame:
    """Clean, score and publish in order, each stage reading the stored output of
    the one before; return the published branch risk summary.

    Completed stages of an earlier run with the same inputs are skipped, so a
    restart resumes after the last complete stage. A stage that runs marks all
    later stages pending first.
    """
    run_stages(spark, data_dir, root, as_of, cfg, force)
    return table_source(spark, "vw_fraud_summary", root)


def run_stages(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
    cfg: RiskConfig = DEFAULT_CONFIG,
    force: bool = False,
    stages: Sequence[str] = STAGES,
) -> None:
    """Run the first ``stages`` of a refresh, as far as they are not complete for these inputs."""
    fp = input_fingerprint(spark, data_dir, as_of, cfg)
    runners = {
        "clean": lambda: clean_raw_tables(spark, data_dir, root, as_of),
        "score": lambda: score_stored_transactions(spark, root, cfg),
        "publish": lambda: publish_reporting_views(spark, root),
    }
    rerun = force
    for i, stage in enumerate(stages):
        if not rerun and _read_marker(spark, stage, root) == (fp, _output_versions(spark, stage, root)):
            continue
        rerun = True
        for later in STAGES[i:]:
            _write_marker(spark, later, fp, "", root)
        runners[stage]()
        _write_marker(spark, stage, fp, _output_versions(spark, stage, root), root)


__all__ = [
    "CLEAN_TABLE_NAMES",
    "KPI_STATEMENTS",
    "VIEW_NAMES",
    "build_views",
    "clean_raw_tables",
    "kpi_frames",
    "publish_reporting_views",
    "refresh_all",
    "run_kpi_queries",
    "run_stages",
    "score_stored_transactions",
    "table_path",
]
