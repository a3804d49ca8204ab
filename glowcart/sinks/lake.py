"""Upkeep of the event lake: few large files a day, and days written anew without losing what lands meanwhile.

Streams land files in ``<lake>/day=YYYY-MM-DD``, and those are never touched here. To change a day, its rows are
written to a folder of their own under ``<lake>/_rewritten``. Then a new version of the lake's day table is
written, which names each rewritten day's folder and the landed files that it replaces. :func:`read_lake` takes the
newest version that Spark has finished, so a run that stops at any point changes nothing and can be repeated.
Files that land in the meantime aren't in the table yet, so they are read beside the rewritten ones.

Replaced files stay in place until the owner of the storage removes them; :func:`replaced_files` lists them. One
run at a time may rewrite days of a lake.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.functions.plan import broadcast_if_bounded
from glowcart.session import cut_lineage
from glowcart.sinks import files

TARGET_BYTES = 128 << 20
DAYS_SCHEMA = "day date, folder string, landed array<string>"


def _days_table(spark: SparkSession, lake: str) -> tuple[int, DataFrame]:
    """Number and rows of the newest finished version of the day table; 0 and no rows before the first."""
    root = f"{lake}/_days"
    done = [int(n.removeprefix("version=")) for n in files.list_dirs(spark, root) if files.exists(spark, f"{root}/{n}/_SUCCESS")]
    if not done:
        return 0, spark.createDataFrame([], DAYS_SCHEMA)
    return max(done), spark.read.schema(DAYS_SCHEMA).parquet(f"{root}/version={max(done)}")


def _listed(spark: SparkSession, *paths: str) -> DataFrame:
    """(day, name, path, bytes) of the data files below ``paths``; no file is opened."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    return listed.select(F.regexp_extract("path", r"/_?day=([^/]+)/[^/]+$", 1).try_cast("date").alias("day"),
                         F.substring_index("path", "/", -1).alias("name"), "path", F.col("length").alias("bytes"))


def _fresh(spark: SparkSession, lake: str, days: DataFrame) -> DataFrame:
    """Landed files that no rewritten day replaces."""
    replaced = days.select("day", F.explode("landed").alias("name"))
    return _listed(spark, lake).join(replaced, ["day", "name"], "left_anti")


def _read(spark: SparkSession, lake: str, folders: list[str], fresh: list[str]) -> DataFrame | None:
    """Rows of rewritten ``folders`` and of ``fresh`` landed files."""
    parts = []
    if fresh:
        parts.append(spark.read.option("basePath", lake).parquet(*fresh).withColumn("day", F.col("day").cast("date")))
    if folders:
        parts.append(spark.read.parquet(*[f"{lake}/{f}" for f in folders]))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]) if parts else None


def read_lake(spark: SparkSession, lake: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The lake's rows as they now stand, of all days or of those from ``start`` until before ``end``.

    The driver gets one folder name per rewritten day, and the names of files landed since.
    """
    lake = lake.rstrip("/")

    def of_days(rows: DataFrame) -> DataFrame:
        rows = rows if start is None else rows.where(F.col("day") >= F.lit(start).cast("date"))
        return rows if end is None else rows.where(F.col("day") < F.lit(end).cast("date"))

    version, days = _days_table(spark, lake)
    if not version:
        return of_days(spark.read.parquet(lake))
    folders = [r.folder for r in of_days(days).where(F.col("folder").isNotNull()).select("folder").collect()]
    rows = _read(spark, lake, folders, [r.path for r in of_days(_fresh(spark, lake, days)).select("path").collect()])
    return spark.read.parquet(lake).limit(0) if rows is None else rows


def _current_files(spark: SparkSession, lake: str, days: DataFrame) -> DataFrame:
    """(day, name, path, bytes, folder) of every file that readers now use; ``folder`` is null for landed files."""
    fresh = _fresh(spark, lake, days).withColumn("folder", F.lit(None).cast("string"))
    folders = [r.folder for r in days.where(F.col("folder").isNotNull()).select("folder").collect()]
    if not folders:
        return fresh
    rewritten = _listed(spark, *[f"{lake}/{f}" for f in folders])
    return fresh.unionByName(rewritten.withColumn("folder", F.regexp_extract("path", r"/(_rewritten/[^/]+/[^/]+)/[^/]+$", 1)))


def rewrite_days(spark: SparkSession, lake: str, which: Callable[[DataFrame], DataFrame],
                 change: Callable[[DataFrame], DataFrame] = lambda rows: rows, target_bytes: int = TARGET_BYTES) -> list[dt.date]:
    """Write days of the lake anew in files of about ``target_bytes``, and return those days.

    ``which`` gets the files in use (day, name, path, bytes, folder) and returns the days to write as a ``day`` column.
    ``change`` turns their rows into the new ones. It must keep the columns, and ``day`` in each row.
    """
    lake = lake.rstrip("/")
    version, days = _days_table(spark, lake)
    # Written out: exactly the files listed here are read and replaced, whatever lands meanwhile.
    current = cut_lineage(_current_files(spark, lake, days))
    todo = cut_lineage(current.join(which(current).distinct(), "day", "left_semi"))
    sizes = todo.groupBy("day").agg(F.sum("bytes").alias("bytes")).orderBy("day").collect()   # one row a day
    if not sizes:
        return []
    paths = [r.path for r in todo.where(F.col("folder").isNull()).select("path").collect()]
    folders = [r.folder for r in todo.where(F.col("folder").isNotNull()).select("folder").distinct().collect()]
    rows = change(_read(spark, lake, folders, paths))

    # Each file is one task's work: a day's rows are dealt to its files by their hash.
    counts, first, total = [], 0, 0
    for r in sizes:
        first, total = total, total + max(1, -(-r.bytes // target_bytes))
        counts.append((r.day, first, total - first))
    counts = spark.createDataFrame(counts, "day date, _first int, _files int")
    hashed = [f.name for f in rows.schema.fields if f.dataType.typeName() != "map"]
    place = F.col("_first") + F.pmod(F.xxhash64(*hashed), F.col("_files")).cast("int")
    run = f"_rewritten/{uuid.uuid4().hex[:12]}"
    (rows.join(F.broadcast(counts), "day").select(*rows.columns, F.col("day").alias("_day"), place.alias("_place"))
     .repartitionById(total, "_place").drop("_place").write.partitionBy("_day").parquet(f"{lake}/{run}"))

    written = set(files.list_dirs(spark, f"{lake}/{run}"))   # a day of which no row is left has no folder
    folder_of = [(r.day, f"{run}/_day={r.day}" if f"_day={r.day}" in written else None) for r in sizes]
    landed = todo.where(F.col("folder").isNull()).select("day", "name").union(days.select("day", F.explode("landed")))
    landed = landed.groupBy("day").agg(F.collect_list("name").alias("landed"))
    changed = spark.createDataFrame(folder_of, "day date, folder string").join(landed, "day", "left")
    kept = days.join(changed.select("day"), "day", "left_anti")
    kept.unionByName(changed.select("day", "folder", F.coalesce("landed", F.array().cast("array<string>")).alias("landed"))) \
        .write.mode("overwrite").parquet(f"{lake}/_days/version={version + 1}")
    return [r.day for r in sizes]


def compact_days(spark: SparkSession, lake: str, target_bytes: int = TARGET_BYTES) -> list[dt.date]:
    """Merge the files of each day that lies in more files than it needs, or in much too large ones.

    Days without newly landed files are left as they are, so a second run changes nothing. Returns the merged days.
    """
    def scattered(current: DataFrame) -> DataFrame:
        by_day = current.groupBy("day").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"), F.count_if(F.col("folder").isNull()).alias("fresh"))
        needed = F.greatest(F.lit(1), F.ceil(F.col("bytes") / target_bytes))
        return by_day.where((F.col("fresh") > 0) & ((F.col("n") > needed) | (2 * F.col("n") < needed))).select("day")
    return rewrite_days(spark, lake, scattered, target_bytes=target_bytes)


def erase_rows(spark: SparkSession, lake: str, keys: DataFrame, target_bytes: int = TARGET_BYTES) -> list[dt.date]:
    """Drop all rows whose key is among ``keys`` (one column), writing anew only the days that hold one of them."""
    key = keys.columns[0]
    keys = cut_lineage(keys.where(F.col(key).isNotNull()).distinct())
    keys = broadcast_if_bounded(keys, keys.count())
    affected = read_lake(spark, lake).join(keys, key, "left_semi").select("day")
    return rewrite_days(spark, lake, lambda _: affected, lambda rows: rows.join(keys, key, "left_anti"), target_bytes)


def replaced_files(spark: SparkSession, lake: str) -> DataFrame:
    """(path, bytes) of files that readers no longer use, for the owner of the storage to remove."""
    lake = lake.rstrip("/")
    _, days = _days_table(spark, lake)
    every = _listed(spark, lake)
    if files.exists(spark, f"{lake}/_rewritten"):
        every = every.union(_listed(spark, f"{lake}/_rewritten"))
    return every.select("path", "bytes").join(_current_files(spark, lake, days).select("path"), "path", "left_anti")
