"""Named queries: one ``(spark, data_dir) -> DataFrame`` function per report or job.

``data_dir`` is a folder holding one Parquet file per raw table
(``<data_dir>/<table>.parquet``). Every query reads the raw tables and derives
everything else with Spark, so its work grows with the data. Jobs that store
outputs write under the storage root (see ``ledgerlens.sources.sinks``), in a
sub-folder named after ``data_dir``.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import __version__
from ledgerlens.operators import quality
from ledgerlens.operators.quality import reference_checks
from ledgerlens.operators.risk import EQUAL_WEIGHTS_CONFIG
from ledgerlens.plans import behavior, cleaning, history, jobs, kpis, measures, periods, scoring, star, views
from ledgerlens.plans.cleaning import CleanTables
from ledgerlens.sources.raw import RawTables
from ledgerlens.sources.schemas import RAW_TABLES
from ledgerlens.sources.sinks import current_version, storage_root, table_sink, table_source
from ledgerlens.session import checkpoint_dir


# Columns of transactions that neither a risk rule nor a learned score reads.
UNSCORED = ("AccountDestinationID", "TransactionTypeID", "Description", "SourceLine", "is_future_date", "origin_orphan", "destination_orphan")


class _Context:
    """Raw, cleaned, scored and view DataFrames of one data set, built lazily.

    ``unread`` names columns that the query does not use, so shared tables are neither shuffled nor stored with them.
    """

    def __init__(self, spark: SparkSession, data_dir: str, unread: Sequence[str] = ()):
        self.spark = spark
        self.data_dir = data_dir
        self.raw = RawTables(spark, data_dir)
        self.clean = CleanTables(self.raw, materialize=lambda df: materialize(spark, data_dir, df.drop(*unread)))
        self._cache: dict[str, DataFrame] = {}

    def lookup(self, name: str) -> DataFrame:
        return self.raw[name]

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def flagged(self) -> DataFrame:
        return self._memo("flagged", lambda: scoring.score_transactions(
            self.clean.shared_transactions, self.clean.shared_accounts, self.lookup("account_statuses")))

    @property
    def fact(self) -> DataFrame:
        return self._memo("fact", lambda: views.vw_fact_transactions(
            self.flagged, self.lookup("transaction_types"), self.clean.branches))

    @property
    def placed(self) -> DataFrame:
        """The rows of ``fact`` without scores."""
        return self._memo("placed", lambda: views.placed_transactions(
            self.clean.shared_transactions, self.lookup("transaction_types"), self.clean.branches))

    @property
    def customer_360(self) -> DataFrame:
        return self._memo("c360", lambda: views.vw_dim_customer_360(
            self.clean.customers, self.lookup("customer_types"), self.clean.addresses, self.clean.accounts))

    @property
    def dim_account(self) -> DataFrame:
        return self._memo("dim_account", lambda: views.vw_dim_account(
            self.clean.accounts, self.lookup("account_types"), self.lookup("account_statuses")))

    @property
    def fact_loans(self) -> DataFrame:
        return self._memo("fact_loans", lambda: views.vw_fact_loans(
            self.clean.loans, self.lookup("loan_statuses"), self.clean.accounts))

    @property
    def account_states(self) -> DataFrame:
        return self._memo("account_states", lambda: history.account_state_history(history.account_changes(self.raw["account_changes"])))

    @property
    def dim_date(self) -> DataFrame:
        return self._memo("dim_date", lambda: views.dim_date(self.clean.shared_transactions))


def materialize(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    """Write a shared intermediate once to the checkpoint folder and cut its lineage.

    It is stored by columns, so every plan that reads it takes only those it needs.
    """
    path = os.path.join(checkpoint_dir(spark, run_root(spark, data_dir)), f"shared-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_root(spark: SparkSession, data_dir: str) -> str:
    """Storage folder for the stored outputs of jobs over ``data_dir``, named after the whole path."""
    path = os.path.normpath(data_dir)
    label = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(path)) or "data"
    label = f"{label}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    return os.path.join(storage_root(spark), "runs", label)


# ------------------------------------------------------------------ audits


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.date_parse_audit(RawTables(spark, data_dir))


def amount_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.amount_parse_audit(RawTables(spark, data_dir))


def ingest_transactions_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed with parse-failure flags; the invalid counts are stored as a side report."""
    typed = cleaning.ingest_transactions_typed(RawTables(spark, data_dir).bank_transactions)
    table_sink(cleaning.invalid_value_counts(typed).coalesce(1), "ingest_invalid_counts", run_root(spark, data_dir))
    return typed


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return quality.null_profile({name: raw[name] for name in RAW_TABLES})


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return quality.duplicate_profile({name: raw[name] for name in RAW_TABLES})


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Context(spark, data_dir)
    cl = c.clean

    def lookup(name: str, key: str) -> tuple[str, str, DataFrame]:
        return name, key, c.lookup(name)

    checks = [
        reference_checks(cl.branches, "branches", {"AddressID": ("addresses", "AddressID", cl.addresses)}),
        reference_checks(cl.customers, "customers", {
            "AddressID": ("addresses", "AddressID", cl.addresses),
            "CustomerTypeID": lookup("customer_types", "CustomerTypeID"),
        }),
        reference_checks(cl.shared_accounts, "accounts", {
            "CustomerID": ("customers", "CustomerID", "is_orphan_customer"),
            "AccountTypeID": lookup("account_types", "AccountTypeID"),
            "AccountStatusID": lookup("account_statuses", "AccountStatusID"),
        }),
        reference_checks(cl.loans, "loans", {
            "AccountID": ("accounts", "AccountID", "is_orphan_account"),
            "LoanStatusID": lookup("loan_statuses", "LoanStatusID"),
        }),
        reference_checks(cl.transactions, "bank_transactions", {
            "AccountOriginID": ("accounts", "AccountID", "origin_orphan"),
            "AccountDestinationID": ("accounts", "AccountID", "destination_orphan"),
            "TransactionTypeID": lookup("transaction_types", "TransactionTypeID"),
            "BranchID": ("branches", "BranchID", cl.branches),
        }),
    ]
    return reduce(DataFrame.unionByName, checks)


def quality_issue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Context(spark, data_dir)
    tables = ("addresses", "branches", "customers", "accounts", "loans")
    raw = {name: c.raw[name] for name in tables} | {"transactions": c.raw["bank_transactions"]}
    clean = {name: getattr(c.clean, name) for name in ("addresses", "branches", "customers", "loans")}
    clean |= {"accounts": c.clean.shared_accounts, "transactions": c.clean.shared_transactions}
    return quality.quality_issue_rows(raw, clean, c.clean.as_of)


# ---------------------------------------------------------------- cleaning


def clean_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _Context(spark, data_dir).clean.branches


def clean_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _Context(spark, data_dir).clean.addresses


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _Context(spark, data_dir).clean.customers


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _Context(spark, data_dir).clean.accounts


def clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _Context(spark, data_dir).clean.loans


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _Context(spark, data_dir).clean.transactions


# ----------------------------------------------------------------- scoring


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and store ``transactions_flagged`` (replacing it); return the stored table."""
    c = _Context(spark, data_dir)
    root = run_root(spark, data_dir)
    table_sink(c.flagged, "transactions_flagged", root)
    return table_source(spark, "transactions_flagged", root)


def account_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.amount_stats_report(_Context(spark, data_dir).clean.transactions)


def amount_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.amount_p90(_Context(spark, data_dir).clean.transactions)


def transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.transaction_gaps(_Context(spark, data_dir).clean.shared_transactions)


def burst_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.burst_transactions(_Context(spark, data_dir).clean.shared_transactions)


def score_custom_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_with_config(_Context(spark, data_dir).flagged, EQUAL_WEIGHTS_CONFIG)


def suspect_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.suspect_review_queue(_Context(spark, data_dir).flagged)


def account_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store ``account_state_history`` (replacing it), with a report of the changes left out; return the stored table."""
    c = _Context(spark, data_dir)
    root = run_root(spark, data_dir)
    changes = history.account_changes(c.raw["account_changes"])
    table_sink(history.unplaced_changes(changes).coalesce(1), "account_changes_left_out", root)
    table_sink(c.account_states, "account_state_history", root)
    return table_source(spark, "account_state_history", root)


def score_transactions_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Context(spark, data_dir, unread=(*UNSCORED, "BranchID"))
    # Stored once, since the states are read both as rows and summed up by half-year.
    states = materialize(spark, data_dir, c.account_states)
    return history.score_transactions_at_time(c.flagged, states, c.lookup("account_statuses"))


def portfolio_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Context(spark, data_dir)
    return history.portfolio_month_end(c.account_states, c.lookup("account_statuses"))


# ------------------------------------------------------------------- views


def vw_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _Context(spark, data_dir).fact


def vw_dim_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    return _Context(spark, data_dir).customer_360


def vw_dim_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return _Context(spark, data_dir).dim_account


def vw_fact_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _Context(spark, data_dir).fact_loans


def vw_kpi_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.vw_kpi_monthly_summary(_Context(spark, data_dir).flagged)


def vw_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Context(spark, data_dir)
    return views.vw_fraud_summary(c.flagged, c.clean.branches)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar, store it as table ``dim_date`` (replacing it) and return it."""
    root = run_root(spark, data_dir)
    table_sink(_Context(spark, data_dir).dim_date, "dim_date", root)
    return table_source(spark, "dim_date", root)


# -------------------------------------------------------------------- KPIs


def kpi_portfolio_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Context(spark, data_dir)
    return kpis.kpi_portfolio_overview(c.clean.customers, c.clean.accounts)


def kpi_balance_by_type_status(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Context(spark, data_dir)
    return kpis.kpi_balance_by_type_status(c.clean.accounts, c.lookup("account_types"), c.lookup("account_statuses"))


def kpi_account_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Context(spark, data_dir)
    return kpis.kpi_account_status_share(c.clean.accounts, c.lookup("account_statuses"))


def kpi_loan_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Context(spark, data_dir)
    return kpis.kpi_loan_portfolio(c.clean.loans, c.lookup("loan_statuses"))


def kpi_npl_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Context(spark, data_dir)
    return kpis.kpi_npl_ratio(c.clean.loans, c.lookup("loan_statuses"))


def kpi_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Context(spark, data_dir)
    return kpis.kpi_customer_segments(c.clean.customers, c.lookup("customer_types"), c.clean.accounts)


def kpi_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Context(spark, data_dir)
    return kpis.kpi_top_customers(c.clean.customers, c.clean.accounts)


def kpi_new_accounts_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_new_accounts_monthly(_Context(spark, data_dir).clean.accounts)


def kpi_monthly_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_monthly_transactions(_Context(spark, data_dir).clean.transactions)


def kpi_transactions_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Context(spark, data_dir)
    return kpis.kpi_transactions_by_type(c.clean.transactions, c.lookup("transaction_types"))


def kpi_branch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Context(spark, data_dir)
    return kpis.kpi_branch_performance(c.clean.transactions, c.clean.branches)


def kpi_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_fraud_rate(_Context(spark, data_dir).flagged)


def kpi_rule_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_rule_occurrences(_Context(spark, data_dir).flagged)


def kpi_top_risk_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_top_risk_transactions(_Context(spark, data_dir).flagged)


def kpi_branch_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Context(spark, data_dir)
    return kpis.kpi_branch_risk(c.flagged, c.clean.branches)


def loan_portfolio_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Context(spark, data_dir)
    return kpis.loan_portfolio_by_vintage(c.clean.loans, c.lookup("loan_statuses"))


# ---------------------------------------------------------------- measures


def balance_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Context(spark, data_dir)
    return measures.balance_measures(c.dim_account, c.customer_360)


def loan_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.loan_measures(_Context(spark, data_dir).fact_loans)


def transaction_measures_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.transaction_measures_by_month(_Context(spark, data_dir).fact)


def amount_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Context(spark, data_dir)
    return measures.amount_month_over_month(c.placed, c.dim_date)


def amount_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Context(spark, data_dir)
    return measures.amount_ytd(c.placed, c.dim_date)


def slice_by_branch_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.slice_by_branch_type(_Context(spark, data_dir).fact)


def slice_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Context(spark, data_dir)
    return measures.slice_by_customer_type(c.fact, c.dim_account, c.customer_360)


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.activity_heatmap(_Context(spark, data_dir).placed)


def customer_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.customer_geography(_Context(spark, data_dir).customer_360)


def fraud_rate_band_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.fraud_rate_band_by_branch(_Context(spark, data_dir).fact)


def branch_monthly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.branch_monthly_fraud_trend(_Context(spark, data_dir).fact)


def top_risk_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.top_risk_per_branch(_Context(spark, data_dir).fact)


def star_measures_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _Context(spark, data_dir)
    return star.measures_by_attribute(c.customer_360, c.dim_account, c.fact, c.fact_loans)


# --------------------------------------------------------------- analytics


def activity_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one summary per day and branch as ``daily_activity`` (replacing it), and answer every period from it."""
    root = run_root(spark, data_dir)
    table_sink(periods.daily_activity(_Context(spark, data_dir).clean.transactions), "daily_activity", root)
    return periods.activity_by_period(table_source(spark, "daily_activity", root))


def pass_through_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior.pass_through_payments(_Context(spark, data_dir).clean.shared_transactions)


def transaction_behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return behavior.transaction_behavior_features(_Context(spark, data_dir).clean.shared_transactions)


# -------------------------------------------------------------------- jobs


def clean_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.clean_raw_tables(spark, data_dir, run_root(spark, data_dir))


def publish_reporting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and score (stored) as needed, then publish the views and the calendar."""
    root = run_root(spark, data_dir)
    jobs.run_stages(spark, data_dir, root, stages=("clean", "score"))
    return jobs.publish_reporting_views(spark, root)


def run_kpi_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and score (stored) as needed, then run and store the fifteen KPI statements."""
    root = run_root(spark, data_dir)
    jobs.refresh_all(spark, data_dir, root)
    return jobs.run_kpi_queries(spark, root)


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.refresh_all(spark, data_dir, run_root(spark, data_dir))


# --------------------------------------------------------------- streaming


def _stream_dirs(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """(output folder, progress folder) of a streaming job over ``data_dir``.

    Progress is kept inside the output folder, so outputs and progress always
    belong together (removing one removes both). The job goes on from them when files were only
    added to the feed. Once a file that it has read is gone or changed, or the accounts are, or
    the library has another version, it starts afresh in a new folder.
    """
    root, log = run_root(spark, data_dir), f"stream_inputs/{name}-v{__version__}"
    files = jobs.input_files(spark, data_dir, ["bank_transactions", "accounts", "customers"])
    folder = None
    if current_version(spark, log, root):
        seen = table_source(spark, log, root)
        if not seen.select(files.columns).exceptAll(files).limit(1).count():
            folder = seen.first()["state"]
    folder = folder or os.path.join(root, "streams", f"{name}-{uuid.uuid4().hex}")
    table_sink(files.withColumn("state", F.lit(folder)).coalesce(1), log, root)
    return folder, os.path.join(folder, "_progress")


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlens.streaming.transactions import raw_transaction_stream

    table = os.path.join(data_dir, "bank_transactions.parquet")
    if spark.read.parquet(table).inputFiles()[0].endswith("/bank_transactions.parquet"):
        return raw_transaction_stream(spark, data_dir, file_glob="bank_transactions.parquet")
    return raw_transaction_stream(spark, table)


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlens.streaming import transactions as st

    root, ckpt = _stream_dirs(spark, data_dir, "clean_transactions")
    accounts = CleanTables(RawTables(spark, data_dir)).accounts
    return st.stream_clean_transactions(spark, _feed(spark, data_dir), accounts, os.path.join(root, "store"), ckpt)


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlens.streaming import transactions as st

    root, ckpt = _stream_dirs(spark, data_dir, "burst_alerts")
    accounts = CleanTables(RawTables(spark, data_dir)).accounts
    return st.stream_burst_alerts(spark, _feed(spark, data_dir), accounts, root, ckpt)


def stream_monthly_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlens.streaming import transactions as st

    root, ckpt = _stream_dirs(spark, data_dir, "monthly_transactions")
    accounts = CleanTables(RawTables(spark, data_dir)).accounts
    return st.stream_monthly_transactions(spark, _feed(spark, data_dir), accounts, root, ckpt)


# ------------------------------------------------------------------ models


def fraud_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlens.plans import models

    return models.fraud_anomaly_model(_Context(spark, data_dir).clean.shared_transactions, materialize=lambda df: materialize(spark, data_dir, df))


def transaction_anomaly_top_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlens.plans import models

    def stored(df: DataFrame) -> DataFrame:
        return materialize(spark, data_dir, df)

    c = _Context(spark, data_dir, unread=UNSCORED)
    return models.transaction_anomaly_top_cases(c.flagged, models.fraud_anomaly_model(c.clean.shared_transactions, materialize=stored), stored)


def loan_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlens.plans import models

    c = _Context(spark, data_dir)
    return models.loan_default_model(
        c.clean.loans, c.lookup("loan_statuses"), c.clean.shared_accounts, c.clean.shared_transactions
    )
