"""Streaming jobs equal their batch counterparts; stored jobs are restartable and idempotent."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import normalized_rows
from ledgerlens import queries
from ledgerlens.plans import jobs
from ledgerlens.plans.cleaning import CleanTables
from ledgerlens.plans.upsert import cleaned_transactions_store, upsert_transactions
from ledgerlens.sources.raw import RawTables
from ledgerlens.streaming import transactions as st


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def feed_dir(spark, small_dir):
    """The raw feed cut into four files by SourceLine range, to force several micro-batches."""
    out = tempfile.mkdtemp(prefix="feed-")
    raw = RawTables(spark, small_dir).bank_transactions
    cuts = [0, 800, 1600, 2400, 10**12]
    for i in range(4):
        part = raw.filter((F.col("SourceLine") > cuts[i]) & (F.col("SourceLine") <= cuts[i + 1]))
        part.coalesce(1).write.parquet(os.path.join(out, f"part{i}"))
        # Move the single data file up so the feed is one flat folder of files.
    flat = tempfile.mkdtemp(prefix="flat-")
    for i in range(4):
        d = os.path.join(out, f"part{i}")
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.link(os.path.join(d, f), os.path.join(flat, f"feed{i}.parquet"))
    return flat


def _rows(df):
    return normalized_rows([r.asDict() for r in df.collect()], df.columns)


def test_stream_clean_equals_batch_and_survives_restart(spark, small_dir, feed_dir):
    accounts = CleanTables(RawTables(spark, small_dir)).accounts
    root = tempfile.mkdtemp(prefix="stream-")
    stream = st.raw_transaction_stream(spark, feed_dir, max_files_per_trigger=1)
    first = st.stream_clean_transactions(spark, stream, accounts, os.path.join(root, "out"), os.path.join(root, "ckpt"))
    expected = _rows(queries.clean_transactions(spark, small_dir))
    assert _rows(first) == expected
    stream = st.raw_transaction_stream(spark, feed_dir, max_files_per_trigger=1)
    again = st.stream_clean_transactions(spark, stream, accounts, os.path.join(root, "out"), os.path.join(root, "ckpt"))
    assert _rows(again) == expected


def test_stream_bursts_and_months_equal_batch(spark, small_dir, feed_dir):
    accounts = CleanTables(RawTables(spark, small_dir)).accounts
    root = tempfile.mkdtemp(prefix="stream-")
    alerts = st.stream_burst_alerts(
        spark, st.raw_transaction_stream(spark, feed_dir, max_files_per_trigger=1), accounts,
        os.path.join(root, "b"), os.path.join(root, "bc"),
    )
    assert _rows(alerts) == _rows(queries.burst_transactions(spark, small_dir))
    months = st.stream_monthly_transactions(
        spark, st.raw_transaction_stream(spark, feed_dir, max_files_per_trigger=1), accounts,
        os.path.join(root, "m"), os.path.join(root, "mc"),
    )
    assert _rows(months) == _rows(queries.kpi_monthly_transactions(spark, small_dir))


def test_rows_replaced_by_an_earlier_line_are_recounted(spark, small_dir):
    """Lines made up for the test: the second file delivers earlier lines, which move payments to other accounts and months."""
    accounts = CleanTables(RawTables(spark, small_dir)).accounts
    feed = tempfile.mkdtemp(prefix="late-")
    columns = "TransactionID long, AccountOriginID long, AccountDestinationID long, TransactionTypeID long, Amount string, TransactionDate string, BranchID long, Description string, SourceLine long"
    burst = [(i, 1, 2, 1, "10", f"2024-05-01 10:{i:02d}:00", 1, "x", 100 + i) for i in range(8)] + [(50, 1, 2, 1, "7", "2024-02-01", 1, "x", 150)]
    moved = [(3, 9, 2, 1, "10", "2024-06-01 10:00:00", 1, "x", 1), (7, 1, 2, 1, "10", "soon", 1, "x", 2), (50, 1, 2, 1, "7", "2024-06-02", 1, "x", 3)]
    for name, rows in (("a", burst), ("b", moved)):
        part = os.path.join(tempfile.mkdtemp(prefix="part-"), name)
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(part)
        os.link(next(e.path for e in os.scandir(part) if e.name.endswith(".parquet")), os.path.join(feed, f"{name}.parquet"))
        root = os.path.join(feed, "_out")
        alerts = st.stream_burst_alerts(spark, st.raw_transaction_stream(spark, feed), accounts, os.path.join(root, "b"), os.path.join(root, "bc"))
        months = st.stream_monthly_transactions(spark, st.raw_transaction_stream(spark, feed), accounts, os.path.join(root, "m"), os.path.join(root, "mc"))
        found = {r.TransactionID for r in alerts.collect()}, {r.mois: r.nb_transactions for r in months.collect()}
        assert found == {"a": ({5, 6, 7}, {"2024-05": 8, "2024-02": 1}), "b": ({6}, {"2024-05": 6, "2024-06": 2})}[name]


def test_streams_follow_a_replaced_extract(spark, small_dir):
    data = tempfile.mkdtemp(prefix="extract-")
    raw = RawTables(spark, small_dir)
    for name in ("accounts", "customers"):
        raw[name].write.parquet(os.path.join(data, f"{name}.parquet"))
    for rows in (raw.bank_transactions, raw.bank_transactions.filter("SourceLine <= 1500")):
        rows.write.mode("overwrite").parquet(os.path.join(data, "bank_transactions.parquet"))
        for name, batch in (("stream_monthly_transactions", "kpi_monthly_transactions"), ("stream_clean_transactions", "clean_transactions")):
            assert _rows(getattr(queries, name)(spark, data)) == _rows(getattr(queries, batch)(spark, data))
        folder = queries._stream_dirs(spark, data, "monthly_transactions")
        assert queries._stream_dirs(spark, data, "monthly_transactions") == folder  # unchanged files: progress is kept


def test_upsert_equals_full_clean_whatever_the_split(spark, small_dir):
    raw = RawTables(spark, small_dir)
    accounts = CleanTables(raw).accounts
    store = cleaned_transactions_store(spark, tempfile.mkdtemp(prefix="upsert-"))
    tx = raw.bank_transactions
    late_first = tx.filter(F.col("SourceLine") > 2000)
    early = tx.filter(F.col("SourceLine") <= 2000)
    upsert_transactions(store, late_first, accounts)
    upsert_transactions(store, early, accounts)
    version = upsert_transactions(store, early, accounts)  # the same batch twice
    assert version == 3
    assert _rows(store.read()) == _rows(queries.clean_transactions(spark, small_dir))


def test_refresh_is_restartable_and_idempotent(spark, small_dir):
    root = tempfile.mkdtemp(prefix="refresh-")
    jobs.clean_raw_tables(spark, small_dir, root)  # as if stopped after the first stage
    first = _rows(jobs.refresh_all(spark, small_dir, root))
    assert first == _rows(queries.vw_fraud_summary(spark, small_dir))
    assert _rows(jobs.refresh_all(spark, small_dir, root)) == first
    report = jobs.table_source(spark, "quality_report", root)
    assert report.count() == 26
    views = {r["object_name"]: r["row_count"] for r in jobs.publish_reporting_views(spark, root).collect()}
    assert set(views) == set(jobs.VIEW_NAMES) | {"dim_date"}
    exported = spark.read.option("header", True).csv(os.path.join(root, "exports", "vw_fraud_summary"))
    assert exported.count() == views["vw_fraud_summary"]
    assert all(f.endswith(".csv.gz") for f in os.listdir(os.path.join(root, "exports", "vw_fact_transactions")) if f.startswith("part-"))


def test_streams_equal_batch_when_lines_arrive_out_of_order(spark, small_dir, feed_dir):
    """Later lines arrive first, so earlier lines replace winners in later micro-batches."""
    import shutil
    import time

    reversed_dir = tempfile.mkdtemp(prefix="reversed-")
    now = time.time()
    for i in range(4):
        target = os.path.join(reversed_dir, f"feed{i}.parquet")
        shutil.copy(os.path.join(feed_dir, f"feed{i}.parquet"), target)
        os.utime(target, (now - 100 * i, now - 100 * i))  # feed3 is the oldest, so it is read first
    accounts = CleanTables(RawTables(spark, small_dir)).accounts
    root = tempfile.mkdtemp(prefix="stream-")

    def feed():
        return st.raw_transaction_stream(spark, reversed_dir, max_files_per_trigger=1)

    cleaned = st.stream_clean_transactions(spark, feed(), accounts, os.path.join(root, "c"), os.path.join(root, "cc"))
    assert _rows(cleaned) == _rows(queries.clean_transactions(spark, small_dir))
    alerts = st.stream_burst_alerts(spark, feed(), accounts, os.path.join(root, "b"), os.path.join(root, "bc"))
    assert _rows(alerts) == _rows(queries.burst_transactions(spark, small_dir))
    months = st.stream_monthly_transactions(spark, feed(), accounts, os.path.join(root, "m"), os.path.join(root, "mc"))
    assert _rows(months) == _rows(queries.kpi_monthly_transactions(spark, small_dir))


def test_publishing_builds_each_view_once(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "run_root", lambda *_: str(tmp_path))
    counts = queries.publish_reporting_views(spark, small_dir)
    assert {r["object_name"] for r in counts.collect()} == set(jobs.VIEW_NAMES) | {"dim_date"}
    versions = [d for d in os.listdir(tmp_path / "tables" / "vw_fact_transactions") if d != "_versions"]
    assert len(versions) == 1
