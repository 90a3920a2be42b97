"""From raw documents to packed training sequences, one stored table after another.

Each stage takes what the one before it kept. Its result is written as Parquet to
the folder that the cluster shares and read again, so a lost executor or a stop
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import decontamination, near_duplicates, packing, quality, repeated_passages
from ledgerlens.llm.storage import stored


def fit_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return docs.where(quality.passes(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, less the passages that occur more than once."""
    return repeated_passages.trimmed(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.uncontaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality rules", fit_for_training),
    ("near duplicates", distinct_documents),
    ("repeated passages", without_repeated_passages),
    ("benchmark passages", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; returns the result of the last."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
