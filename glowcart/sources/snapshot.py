"""Copy a dimension table from the operational database into the cluster in parallel key ranges.

The key span [min, max] is cut into ``ranges`` half-open stripes. The first stripe also takes
keys below its upper edge and null keys, the last takes every key from its lower edge up, so each
source row falls in exactly one stripe whatever the bounds. Against a database the stripes become
the ``predicates`` of ``spark.read.jdbc``, one task (and one database query) each; against a
table already readable by Spark they become filters pushed into the scan. The copy is written as
a Parquet dimension table and read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_ranges(key: str, lower: int, upper: int, ranges: int) -> list[str]:
    """SQL predicates covering every value of ``key`` (nulls included) in ``ranges`` stripes."""
    ranges = max(1, int(ranges))
    if upper <= lower or ranges == 1:
        return ["1 = 1"]
    span = upper - lower
    edges = [lower + (span * i) // ranges for i in range(1, ranges)]
    edges = sorted(set(e for e in edges if lower < e <= upper))
    if not edges:
        return ["1 = 1"]
    preds = [f"{key} < {edges[0]} OR {key} IS NULL"]
    preds += [f"{key} >= {lo} AND {key} < {hi}" for lo, hi in zip(edges, edges[1:])]
    preds.append(f"{key} >= {edges[-1]}")
    return preds


def _bounds(df: DataFrame, key: str) -> tuple[int | None, int | None]:
    row = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    return row["lo"], row["hi"]


def read_in_ranges(source: DataFrame, key: str, ranges: int) -> DataFrame:
    """``source`` read as the union of its key stripes (each stripe is its own pushed-down scan)."""
    lo, hi = _bounds(source, key)
    if lo is None:
        return source
    parts = [source.where(p) for p in key_ranges(key, int(lo), int(hi), ranges)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_jdbc_in_ranges(spark: SparkSession, url: str, table: str, key: str, ranges: int,
                        properties: dict | None = None) -> DataFrame:
    """A database table read by ``ranges`` parallel queries, one per key stripe."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT min({key}) AS lo, max({key}) AS hi FROM {table}) b",
                             properties=props).first()
    if bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, predicates=key_ranges(key, int(bounds["lo"]), int(bounds["hi"]), ranges),
                           properties=props)


def snapshot_dimension(source: DataFrame, path: str) -> DataFrame:
    """Write the ranged read ``source`` as the dimension table at ``path`` and read it back."""
    source.write.mode("overwrite").parquet(path)
    return source.sparkSession.read.parquet(path)


# The snapshot of the members table is the table itself, row for row.
SNAPSHOT_MEMBERS_SQL = "SELECT * FROM members"
