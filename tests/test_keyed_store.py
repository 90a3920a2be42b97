import pytest
from pyspark.sql import functions as F

from ledgerlens.sources.keyed_store import KeyedStore


def test_a_store_opens_only_with_the_bucket_count_it_was_written_with(spark, tmp_path):
    path = str(tmp_path / "store")
    KeyedStore(spark, path, "k", ["line"], buckets=2).merge(spark.createDataFrame([(1, 2), (5, 1)], "k long, line long"))
    later = spark.createDataFrame([(1, 1), (9, 3)], "k long, line long")
    with pytest.raises(ValueError, match="2 buckets"):
        KeyedStore(spark, path, "k", ["line"], buckets=8).merge(later)
    again = KeyedStore(spark, path, "k", ["line"], buckets=2)
    again.merge(later)
    assert {tuple(r) for r in again.read().select("k", "line").collect()} == {(1, 1), (5, 1), (9, 3)}


def test_more_tasks_than_buckets_write_a_merge(spark, tmp_path):
    merge_small = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge_small, "false")
    try:
        store = KeyedStore(spark, str(tmp_path / "store"), "k", ["line"], buckets=2)
        store.merge(spark.range(1000).selectExpr("id k", "id line"))
    finally:
        spark.conf.set(merge_small, "true")
    assert store.read().count() == 1000 and len(store.read().inputFiles()) > 2


def test_first_merge_computes_its_batch_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def key(i: int) -> int:
        computed.add(1)
        return i

    batch = spark.range(40).select(F.udf(key, "long")("id").alias("k"), F.col("id").alias("line"))
    store = KeyedStore(spark, str(tmp_path / "store"), key="k", order_by=["line"], buckets=4)
    assert store.merge(batch) == 1
    assert computed.value == 40
    assert sorted(r["k"] for r in store.read().collect()) == list(range(40))


def test_empty_first_merge_makes_no_version(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "store"), key="id", order_by=["id"], buckets=4)
    assert store.merge(spark.range(0)) == 0
    assert store.read() is None
