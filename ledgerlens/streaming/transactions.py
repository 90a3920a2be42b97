"""Streaming ingest, burst alerts and monthly KPIs over the raw transaction feed.

The feed is a folder of Parquet files of raw transaction lines, read as a
stream in arrival order. Each micro-batch is cleaned and merged by
``TransactionID`` into a keyed store (lowest ``SourceLine`` wins), so
repeated lines never yield a second row and late lines are never dropped.
Outputs that depend on other rows (burst counts, monthly totals) are
recomputed only for the accounts, hours or months a batch touches and merged
into their own keyed stores. Every merge is idempotent and commits in one
step, and stream progress is checkpointed, so a restart neither loses nor
repeats rows.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month_key
from ledgerlens.functions.rounding import round_mean, round_money
from ledgerlens.operators.bursts import MICROS_PER_MINUTE, epoch_micros, rows_in_trailing_window
from ledgerlens.plans.cleaning import DEFAULT_AS_OF
from ledgerlens.plans.upsert import clean_batch, cleaned_transactions_store
from ledgerlens.sources.keyed_store import KeyedStore
from ledgerlens.sources.schemas import RAW_SCHEMAS


def raw_transaction_stream(
    spark: SparkSession, feed_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw transaction lines of ``feed_dir`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS["bank_transactions"]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)


def _progress_location(spark: SparkSession, base: str, has_output: bool) -> str:
    """The stream progress folder under ``base``.

    A pointer file names the current progress folder. When the job's outputs
    are still empty, progress starts afresh in a new folder: nothing was
    stored yet, so nothing is repeated, and progress can never claim work
    whose output is missing. Otherwise the named folder is resumed.
    """
    pointer = os.path.join(base, "current")
    name = None
    if has_output:
        try:
            first = spark.read.text(pointer).first()
            name = first[0] if first else None
        except AnalysisException:
            name = None
    if not name:
        name = f"run-{uuid.uuid4().hex}"
        spark.createDataFrame([(name,)], "value string").coalesce(1).write.mode("overwrite").text(pointer)
    return os.path.join(base, name)


def _run(stream: DataFrame, handler, checkpoint: str, name: str, has_output: bool) -> None:
    location = _progress_location(stream.sparkSession, checkpoint, has_output)
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _touched_keys(store: KeyedStore, cleaned: DataFrame, keys: Callable[[DataFrame], DataFrame], path: str) -> DataFrame:
    """The ``keys`` of a batch's rows, and of the stored rows that they will replace.

    An earlier line can move a transaction to another account or month; what it leaves must be recounted
    too. The keys are kept in ``path`` before the merge, since a repeated batch no longer finds the replaced rows.
    """
    found, stored = keys(cleaned), store.read()
    if stored is not None:
        found = found.unionByName(keys(stored.join(cleaned.select("TransactionID"), "TransactionID", "left_semi")))
    found.distinct().write.mode("append").parquet(path)
    return cleaned.sparkSession.read.parquet(path).distinct()


def stream_clean_transactions(
    spark: SparkSession, stream: DataFrame, accounts: DataFrame, store_path: str, checkpoint: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Keep the cleaned transactions table current from a raw-line stream; return it once drained."""
    store = cleaned_transactions_store(spark, store_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.merge(clean_batch(batch, accounts, as_of))

    _run(stream, handle, checkpoint, "clean_transactions_stream", store.read() is not None)
    current = store.read()
    if current is None:
        return spark.createDataFrame([], clean_batch(stream.sparkSession.createDataFrame([], stream.schema), accounts, as_of).schema)
    return current


def stream_burst_alerts(
    spark: SparkSession, stream: DataFrame, accounts: DataFrame, root: str, checkpoint: str,
    minutes: int = 60, max_count: int = 5,
) -> DataFrame:
    """Alerts for transactions completing a burst, updated as lines arrive.

    For each batch, the accounts and hour buckets it touches are recounted
    over the stored cleaned rows (with one bucket of look-back), and every
    recounted row's count is merged into the alert store, newest count winning.
    The result lists rows whose latest count exceeds ``max_count``.
    """
    store = cleaned_transactions_store(spark, os.path.join(root, "clean"))
    alerts = KeyedStore(spark, os.path.join(root, "alerts"), key="TransactionID", order_by=[F.col("batch_id").desc()])
    width = minutes * MICROS_PER_MINUTE

    def bucket(ts_col: str):
        return F.floor(epoch_micros(ts_col) / F.lit(width))

    def hours(rows: DataFrame) -> DataFrame:
        dated = rows.filter(F.col("AccountOriginID").isNotNull() & F.col("TransactionDate").isNotNull())
        return dated.select("AccountOriginID", bucket("TransactionDate").alias("b"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_batch(batch, accounts)
        placed = F.col("AccountOriginID").isNotNull() & F.col("TransactionDate").isNotNull()
        columns = ["TransactionID", "AccountOriginID", "TransactionDate"]
        if store.read() is None:
            # Every stored row is new, so all are counted and no former count needs replacing.
            store.merge(cleaned)
            counted = rows_in_trailing_window(store.read().filter(placed).select(*columns), minutes=minutes, out="rows_in_hour")
            alerts.merge(counted.withColumn("batch_id", F.lit(batch_id).cast("long")))
            return
        touched = _touched_keys(store, cleaned, hours, os.path.join(root, "touched", str(batch_id)))
        store.merge(cleaned)
        # A new row changes counts in its own bucket and the next one; counting
        # those needs the bucket before them as context.
        affected = touched.select("AccountOriginID", F.explode(F.array(F.col("b"), F.col("b") + 1)).alias("b")).distinct()
        context = affected.select("AccountOriginID", F.explode(F.array(F.col("b") - 1, F.col("b"))).alias("b")).distinct()
        rows = store.read().select(*columns).filter(placed).withColumn("b", bucket("TransactionDate"))
        window_rows = rows.join(context, ["AccountOriginID", "b"], "left_semi")
        counted = rows_in_trailing_window(window_rows.drop("b"), minutes=minutes, out="rows_in_hour")
        counted = counted.withColumn("b", bucket("TransactionDate")).join(affected, ["AccountOriginID", "b"], "left_semi")
        # A row that has lost its account or time is in no window any more; an empty count replaces its former one.
        lost = store.read().filter(~placed).join(batch.select("TransactionID"), "TransactionID", "left_semi")
        lost = lost.select(*columns, F.lit(None).cast("long").alias("rows_in_hour"))
        alerts.merge(counted.select(*lost.columns).unionByName(lost).withColumn("batch_id", F.lit(batch_id).cast("long")))

    _run(stream, handle, checkpoint, "burst_alerts_stream", store.read() is not None)
    current = alerts.read()
    if current is None:
        return spark.createDataFrame([], "TransactionID long, AccountOriginID long, TransactionDate timestamp_ntz, rows_in_hour long")
    return current.filter(F.col("rows_in_hour") > max_count).select(
        "TransactionID", "AccountOriginID", "TransactionDate", "rows_in_hour"
    )


def stream_monthly_transactions(
    spark: SparkSession, stream: DataFrame, accounts: DataFrame, root: str, checkpoint: str
) -> DataFrame:
    """Monthly transaction KPIs kept current as lines arrive.

    Each batch is merged into the cleaned store; the months it touches are
    re-aggregated from the store and replace their previous figures.
    """
    store = cleaned_transactions_store(spark, os.path.join(root, "clean"))
    months = KeyedStore(spark, os.path.join(root, "months"), key="mois", order_by=[F.col("batch_id").desc()], buckets=4)

    def month_of(rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("TransactionDate").isNotNull()).select(month_key("TransactionDate").alias("mois"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_batch(batch, accounts)
        touched = _touched_keys(store, cleaned, month_of, os.path.join(root, "touched", str(batch_id)))
        store.merge(cleaned)
        dated = store.read().filter(F.col("TransactionDate").isNotNull()).withColumn("mois", month_key("TransactionDate"))
        # A month that lost its last row gets a count of 0, which replaces its former figures.
        agg = touched.join(dated, "mois", "left").groupBy("mois").agg(
            F.count("TransactionID").alias("nb_transactions"), F.sum("Amount").alias("_sum"), F.count("Amount").alias("_n")
        )
        out = agg.select(
            "mois", "nb_transactions",
            round_money(F.col("_sum")).alias("montant_total"),
            round_mean(F.col("_sum"), F.col("_n")).alias("montant_moyen"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        months.merge(out)

    _run(stream, handle, checkpoint, "monthly_transactions_stream", store.read() is not None)
    current = months.read()
    if current is None:
        return spark.createDataFrame(
            [], "mois string, nb_transactions long, montant_total decimal(38,2), montant_moyen decimal(38,2)"
        )
    return current.filter(F.col("nb_transactions") > 0).select("mois", "nb_transactions", "montant_total", "montant_moyen")
