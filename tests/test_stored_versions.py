import os
import shutil
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens import queries
from ledgerlens.functions.dates import parse_mixed_dates
from ledgerlens.operators.bursts import rows_in_trailing_window
from ledgerlens.plans import jobs
from ledgerlens.sources.sinks import table_sink, table_source


def test_a_reader_keeps_its_version_while_the_table_is_replaced(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    table_sink(spark.range(10), "numbers", root)
    reading = table_source(spark, "numbers", root)
    table_sink(spark.range(3), "numbers", root)
    assert reading.count() == 10 and table_source(spark, "numbers", root).count() == 3
    with pytest.raises(FileNotFoundError):
        table_source(spark, "other", root)


def test_refresh_notices_a_new_extract_under_the_same_name_and_replaced_tables(spark, data_root):
    folder, root = tempfile.mkdtemp(prefix="extract-"), tempfile.mkdtemp(prefix="refresh-")
    shutil.copytree(f"{data_root}/sf0.001", folder, dirs_exist_ok=True)
    before = jobs.refresh_all(spark, folder, root).agg(F.sum("NbTransactions")).first()[0]
    version = jobs.current_version(spark, "transactions", root)
    jobs.refresh_all(spark, folder, root)
    assert jobs.current_version(spark, "transactions", root) == version  # nothing changed, nothing ran
    extract = f"{folder}/bank_transactions.parquet"
    lines = pq.read_table(extract)
    os.chmod(extract, 0o644)
    pq.write_table(lines.slice(0, len(lines) // 6), extract)
    after = jobs.refresh_all(spark, folder, root).agg(F.sum("NbTransactions")).first()[0]
    assert after < before / 3
    table_sink(table_source(spark, "transactions", root).limit(0), "transactions", root)
    assert jobs.refresh_all(spark, folder, root).agg(F.sum("NbTransactions")).first()[0] == after


def test_data_sets_with_one_folder_name_are_kept_apart(spark):
    assert queries.run_root(spark, "/a/g") != queries.run_root(spark, "/b/g")
    assert queries.run_root(spark, "/a/g/") == queries.run_root(spark, "/a/g")


def test_a_stream_reads_a_table_of_part_files(spark, data_root):
    folder = tempfile.mkdtemp(prefix="parts-")
    for name in os.listdir(f"{data_root}/sf0.001"):
        if not name.startswith("bank_transactions"):
            os.symlink(f"{data_root}/sf0.001/{name}", f"{folder}/{name}")
    spark.read.parquet(f"{data_root}/sf0.001/bank_transactions.parquet").repartition(3).write.parquet(f"{folder}/bank_transactions.parquet")
    found = {tuple(r) for r in queries.stream_monthly_transactions(spark, folder).collect()}
    assert found == {tuple(r) for r in queries.kpi_monthly_transactions(spark, folder).collect()} and len(found) > 12


def test_a_trailing_line_end_is_not_a_date(spark):
    rows = spark.createDataFrame([("03/04/2021",), ("03/04/2021\n",), ("2021-03-04\n",), ("March 04, 2021\n",)], "d string")
    assert [r.p is not None for r in rows.select(parse_mixed_dates("d").alias("p")).collect()] == [True, False, False, False]


def test_a_busy_hour_costs_in_proportion(spark):
    def seconds(n):
        hour = spark.range(n).select(F.lit(1).alias("AccountOriginID"), F.col("id").alias("TransactionID"), F.timestamp_seconds(F.floor(F.col("id") * 3599 / n)).cast("timestamp_ntz").alias("TransactionDate"))
        began = time.perf_counter()
        assert rows_in_trailing_window(hour).agg(F.max("rows_in_hour")).first()[0] == n
        return time.perf_counter() - began

    seconds(1000)
    assert seconds(80_000) < 10 * seconds(20_000)
