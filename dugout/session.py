"""Spark session settings and the shared storage folder.

Every job computes in UTC with ANSI mode on. Tables a job writes go below
the shared folder the cluster names in ``spark.checkpoint.dir``; a fresh
sub-folder is taken per run so that concurrent runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # A task holds what it sorts or groups, and a megabyte of box scores in a file is
    # over a hundred thousand rows. So scans and shuffles are cut into small parts; shuffles begin
    # with many, of which adaptive execution merges small ones. Up to 200 parts (Spark's
    # bypassMergeThreshold) a task writes rows straight to their part; for more it would first
    # hold all rows of its row group, which no scan can cut, and spill them.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A task writes so many partitions side by side before it has to sort its rows by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "dugout",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_settings(spark)
    return spark


def apply_session_settings(spark: SparkSession) -> None:
    """Set the SQL options the jobs depend on on an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        if key == "spark.ui.enabled":
            continue
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running dugout jobs")
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/dugout/{name}-{uuid.uuid4().hex[:12]}"
