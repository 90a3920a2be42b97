"""The single rows behind the data-quality report."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens import queries


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_rows_add_up_to_the_report(spark, data_root, data_set):
    data_dir = os.path.join(data_root, data_set)
    rows = queries.quality_issue_rows(spark, data_dir).groupBy("table", "issue").agg(F.sum("row_count").alias("count"))
    report = queries.clean_raw_tables(spark, data_dir).where("count > 0")
    assert {tuple(r) for r in rows.collect()} == {tuple(r) for r in report.collect()}
