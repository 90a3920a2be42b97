"""Table, CSV and JDBC sinks and sources.

Stored tables are Parquet folders under a storage root. The root is taken,
in order, from an explicit argument, the ``spark.ledgerlens.storageRoot`` session
setting, or ``<spark.sql.warehouse.dir>/ledgerlens``; on a cluster point it at
shared storage.

Every write goes to a new folder; a small log entry then names it as the table's
current version. Readers look the version up once and keep it, so a job that
replaces a table neither disturbs those reading it nor leaves half a table when
it stops. Earlier versions stay on disk until someone removes them.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORAGE_ROOT_CONF = "spark.ledgerlens.storageRoot"


def storage_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder that holds stored tables, exports and job markers."""
    if root:
        return root
    configured = spark.conf.get(STORAGE_ROOT_CONF, None)
    if configured:
        return configured
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "ledgerlens")


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """The folder with all versions of a stored table."""
    return os.path.join(storage_root(spark, root), "tables", name)


def current_version(spark: SparkSession, name: str, root: str | None = None) -> str | None:
    """The folder with the newest finished version of a stored table, or None before the first write."""
    try:
        log = spark.read.schema("written long, path string").json(os.path.join(table_path(spark, name, root), "_versions"))
    except AnalysisException:
        return None
    return log.agg(F.max_by("path", "written")).first()[0]


def table_sink(
    df: DataFrame,
    name: str,
    root: str | None = None,
    jdbc: dict | None = None,
    partition_by: tuple[str, ...] = (),
) -> str:
    """Replace stored table ``name`` with ``df`` (Parquet, or a JDBC table when ``jdbc`` is given)."""
    if jdbc is not None:
        jdbc_sink(df, name, jdbc)
        return name
    table = table_path(df.sparkSession, name, root)
    path = os.path.join(table, uuid.uuid4().hex)
    writer = df.write.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    entry = df.sparkSession.range(1).select(F.lit(time.time_ns()).alias("written"), F.lit(path).alias("path"))
    entry.coalesce(1).write.mode("append").json(os.path.join(table, "_versions"))
    return path


def table_source(
    spark: SparkSession, name: str, root: str | None = None, jdbc: dict | None = None
) -> DataFrame:
    """Read a stored table back with its stored (typed) schema."""
    if jdbc is not None:
        return jdbc_source(spark, name, jdbc)
    path = current_version(spark, name, root)
    if path is None:
        raise FileNotFoundError(f"no stored table {name} in {table_path(spark, name, root)}")
    return spark.read.parquet(path)


def csv_sink(df: DataFrame, path: str, compression: str = "none") -> str:
    """Write a headed CSV folder, replacing any earlier export at ``path``. Readers of Spark also take it compressed."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("compression", compression)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )
    return path


def jdbc_sink(df: DataFrame, name: str, options: dict) -> None:
    """Replace a database table over JDBC. ``options`` holds ``url`` and driver settings."""
    df.write.mode("overwrite").format("jdbc").options(dbtable=name, **options).save()


def jdbc_source(spark: SparkSession, name: str, options: dict) -> DataFrame:
    """Read a database table over JDBC; pass ``partitionColumn``, ``lowerBound``,
    ``upperBound`` and ``numPartitions`` in ``options`` for a parallel read."""
    return spark.read.format("jdbc").options(dbtable=name, **options).load()
