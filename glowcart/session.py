"""Session settings and shared storage locations.

The engine expects a UTC session (lake days and hour buckets are UTC) and adaptive query execution,
which coalesces small shuffles, splits skewed join partitions and turns joins into broadcasts at run
time when one side proves small.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "glowcart", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the engine relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` as the cluster sets it; a session without it cannot cut
    lineage reliably, so this fails instead of falling back to a machine-local folder.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint root for one run's intermediate output."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, path: str | None = None):
    """Materialise ``df`` as Parquet in the shared checkpoint folder and return a DataFrame reading it.

    Unlike ``DataFrame.checkpoint``, which runs the plan a second time to write the checkpoint
    unless the input is cached, writing a table computes the plan once. The table survives lost
    executors, and the returned plan starts at a plain file scan. ``path`` defaults to a fresh
    folder under the checkpoint root.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "lineage")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
