"""Session defaults and the checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and splits
# skewed partitions at run time; a UTC session keeps any zoned conversion
# stable (all event times are time-zone-free timestamp_ntz).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback_root: str | None = None) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none (as in local tests), one is set under
    ``fallback_root``, which must then be given.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not fallback_root:
            raise ValueError("spark.checkpoint.dir is not set and no fallback folder was given")
        configured = os.path.join(fallback_root, "_checkpoints")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured
