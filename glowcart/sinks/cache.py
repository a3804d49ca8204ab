"""Cache snapshots of ranked recommendation lists: one JSON entry per user, versioned.

A snapshot lives in ``<root>/version=<v>``. Spark writes the ``_SUCCESS`` marker only after every
entry is committed, and readers take the version whose marker is the latest, so a failed publish
leaves the previous version in use. Version names may be anything.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.sinks import files

KEY_PREFIX = "rec:"


def cache_entries(recs: DataFrame, version: str) -> DataFrame:
    """key 'rec:<user_id>', value a JSON array of {rank, item_id, score} in rank order, and version.

    A user's list holds at most k rows, so gathering it into one array is bounded.
    """
    entries = F.array_sort(F.collect_list(F.struct("rank", "item_id", "score")))
    return (recs.groupBy("user_id").agg(entries.alias("_l"))
            .select(F.concat(F.lit(KEY_PREFIX), F.col("user_id").cast("string")).alias("key"),
                    F.to_json("_l").alias("value"), F.lit(version).alias("version")))


def publish_cache(recs: DataFrame, root: str, version: str,
                  writer: Callable[[Iterable[tuple[str, str]]], None] | None = None) -> DataFrame:
    """Write the snapshot of ``recs`` as version ``version`` and return it as read back.

    Rerunning a version replaces it with the same content. ``writer``, when given, receives each
    partition's (key, value) pairs on the executors; it must set keys (not append), so a retried
    task writes the same values again.
    """
    path = f"{root.rstrip('/')}/version={version}"
    cache_entries(recs, version).write.mode("overwrite").parquet(path)
    snapshot = recs.sparkSession.read.parquet(path)
    if writer is not None:
        snapshot.select("key", "value").foreachPartition(lambda rows: writer((r["key"], r["value"]) for r in rows))
    return snapshot


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The version published last, or None. Of versions published in the same instant, the one whose
    name is longer, then greater, counts as the later one."""
    done = []
    for name in files.list_dirs(spark, root):
        published = files.modified(spark, f"{root}/{name}/_SUCCESS") if name.startswith("version=") else None
        if published is not None:
            done.append((published, len(name), name.removeprefix("version=")))
    return max(done)[-1] if done else None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    version = latest_version(spark, root)
    return None if version is None else spark.read.parquet(f"{root.rstrip('/')}/version={version}")


def erase_members(spark: SparkSession, root: str, members: DataFrame,
                  remover: Callable[[Iterable[str]], None] | None = None) -> str | None:
    """Publish the latest snapshot again without the entries of ``members`` (user_id), and return its version.

    ``remover``, when given, first gets the keys to delete from a live cache, on the executors; deleting a key twice
    must do no harm. Nothing is published if the snapshot has no such entry.
    """
    entries = read_latest(spark, root)
    if entries is None:
        return None
    keys = members.select(F.concat(F.lit(KEY_PREFIX), F.col("user_id").cast("string")).alias("key"))
    gone = entries.join(keys, "key", "left_semi")
    if gone.isEmpty():
        return latest_version(spark, root)
    if remover is not None:
        gone.select("key").foreachPartition(lambda rows: remover(r["key"] for r in rows))
    version = f"{latest_version(spark, root)}-{uuid.uuid4().hex[:8]}"
    entries.join(keys, "key", "left_anti").select("key", "value", F.lit(version).alias("version")) \
        .write.parquet(f"{root.rstrip('/')}/version={version}")
    return version


def entries_to_lists(entries: DataFrame) -> DataFrame:
    """Expand cache entries back to (user_id, item_id, score, rank) rows."""
    parsed = F.from_json("value", "array<struct<rank:int,item_id:bigint,score:double>>")
    return (entries.select(F.substring("key", len(KEY_PREFIX) + 1, 1 << 30).cast("bigint").alias("user_id"),
                           F.explode(parsed).alias("_e"))
            .select("user_id", "_e.item_id", "_e.score", "_e.rank"))
