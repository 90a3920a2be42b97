"""Readers for the raw extracts, always with a declared schema."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.schemas import RAW_SCHEMAS


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema.

    Only the declared columns are read, so Parquet column pruning and filter
    push-down apply to every later projection.
    """
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_raw_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headed CSV extract as text with the table's declared schema.

    Every column is read as text first, so no value is lost to type inference,
    and keys are then cast to ``bigint``. Padding is kept. An empty field,
    quoted or not, reads as null (a CSV file cannot tell an empty text from a
    missing one; both are missing under the cleaning rules). Other missing
    tokens stay as text and are handled by the cleaning rules.
    """
    schema = RAW_SCHEMAS[name]
    text = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(", ".join(f"`{f.name}` string" for f in schema.fields))
        .csv(path)
    )
    return text.select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    )


@dataclass
class RawTables:
    """Lazily read raw tables of one data set folder; each table is read once per instance."""

    spark: SparkSession
    data_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        return self[name]
