"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Parquet timestamps as microseconds let min/max statistics skip row groups
# for high-water-mark filters on _loaded_at.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's stored tables, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/salesflow/{purpose}-{uuid.uuid4().hex}"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Turn on adaptive execution with skew-join splitting and INT64 timestamps."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
