"""CSV and table sinks round-trip raw and cleaned rows without loss."""

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from compare import normalized_rows
from ledgerlens.sources import RAW_TABLES, RawTables, csv_sink, read_raw_csv, table_sink, table_source


def _rows(df):
    return normalized_rows([r.asDict() for r in df.collect()], df.columns)


def test_csv_round_trip_of_every_raw_table(spark, data_root):
    raw = RawTables(spark, os.path.join(data_root, "sf0.001"))
    out = tempfile.mkdtemp(prefix="csv-")
    for name in RAW_TABLES:
        path = csv_sink(raw[name], os.path.join(out, name))
        back = read_raw_csv(spark, path, name)
        assert back.columns == raw[name].columns
        # An empty text and a null are the same empty field in a CSV file.
        expected = raw[name].select(*[
            F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in raw[name].schema.fields
        ])
        assert _rows(back) == _rows(expected), name


def test_table_sink_replaces_and_reads_back(spark, data_root):
    raw = RawTables(spark, os.path.join(data_root, "sf0.001"))
    root = tempfile.mkdtemp(prefix="tables-")
    table_sink(raw.branches, "branches", root)
    table_sink(raw.branches, "branches", root)  # a rerun replaces, never appends
    assert _rows(table_source(spark, "branches", root)) == _rows(raw.branches)
