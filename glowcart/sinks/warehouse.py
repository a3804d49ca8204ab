"""Warehouse loading: whole-day replacement of partitioned tables and the daily lake-to-warehouse job.

A warehouse table is a folder of ``day=YYYY-MM-DD`` partitions. Loading a day overwrites exactly
that day's folder, so a rerun replaces the earlier load, an empty input leaves the day empty,
and other days are never touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.operators import events as ev, mart
from glowcart.session import cut_lineage
from glowcart.sinks.lake import read_lake

FACTS_TABLE = "facts"
MART_TABLE = "mart"


def _day(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def day_partition(table_path: str, day) -> str:
    return f"{table_path.rstrip('/')}/day={_day(day).isoformat()}"


def load_warehouse_day(rows: DataFrame, table_path: str, day) -> None:
    """Replace day ``day`` of the table at ``table_path`` with ``rows`` (which must all be of that day).

    The write targets the day's own folder in overwrite mode: Spark clears the folder and commits
    the new files, and an empty input commits an empty folder, so the day then reads as empty.
    """
    d = _day(day)
    rows.where(F.col("day") == F.lit(d)).drop("day").write.mode("overwrite").parquet(day_partition(table_path, d))


def replace_table(rows: DataFrame, table_path: str) -> None:
    """Replace the whole table with ``rows``, in one folder per ``day``.

    Rows of a day are brought together, so a day has few files, but large days are split over several tasks.
    """
    rows.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(table_path)


def read_warehouse(spark: SparkSession, table_path: str, schema: str | None = None) -> DataFrame:
    """The whole warehouse table, with ``day`` recovered from the partition folders."""
    reader = spark.read.option("basePath", table_path)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(table_path)


def read_warehouse_day(spark: SparkSession, table_path: str, day, schema: str | None = None) -> DataFrame:
    """One day of a warehouse table; the ``day`` filter prunes every other partition."""
    return read_warehouse(spark, table_path, schema).where(F.col("day") == F.lit(_day(day)))


MART_SCHEMA = ("level string, category string, brand string, views bigint, clicks bigint, purchases bigint, "
               "buyers bigint, revenue decimal(28,2), day date")


def events_of_day(day_rows: DataFrame, everything: DataFrame, day: dt.date) -> DataFrame:
    """The deduplicated events of ``day``, from its rows and all rows of the lake.

    An event's earliest landed copy decides, wherever it lies. Other days are only searched for the day's event ids (a
    semi-join, which runtime filters turn into a narrow scan of the id column).
    """
    copies = everything.where(F.col("day") != F.lit(day)).join(day_rows.select("event_id").distinct(), "event_id", "left_semi")
    return ev.dedupe_events(day_rows.unionByName(copies)).where(F.col("day") == F.lit(day))


def daily_batch(spark: SparkSession, lake: str | DataFrame, members: DataFrame, products: DataFrame,
                warehouse: str, day) -> DataFrame:
    """Run the day's batch: scan day D of the lake, deduplicate, enrich, aggregate, and replace D.

    Deduplication is the lake-wide one: an event of D whose earliest landed copy lies on another
    day is not counted on D.

    ``lake`` is the lake folder (partitioned by day) or an event DataFrame; day D is read in full,
    other days only for copies of its events.
    The enriched facts and the mart rows of D are both written as whole-day replacements, so the
    job can be rerun for any day in any order. Returns day D of the mart as stored.
    """
    d = _day(day)
    if isinstance(lake, str):
        events = read_lake(spark, lake, d, d + dt.timedelta(days=1))
        everything = read_lake(spark, lake)
    else:
        events = lake.where(F.col("day") == F.lit(d))
        everything = lake
    facts = ev.enrich_events(events_of_day(events, everything, d), members, products).persist()
    try:
        load_warehouse_day(facts, f"{warehouse}/{FACTS_TABLE}", d)
        load_warehouse_day(mart.daily_mart(facts), f"{warehouse}/{MART_TABLE}", d)
    finally:
        facts.unpersist()
    return read_warehouse_day(spark, f"{warehouse}/{MART_TABLE}", d, MART_SCHEMA).select(*mart.MART_COLUMNS)


def backfill_days(spark: SparkSession, lake: str | DataFrame, members: DataFrame, products: DataFrame,
                  warehouse: str, days) -> list[dt.date]:
    """Rerun the daily batch for all listed days at once, and replace them in the warehouse.

    Each day gets what :func:`daily_batch` would write for it, from one pass over the lake.
    """
    days = sorted({_day(d) for d in days})   # at most one entry per calendar day
    events = read_lake(spark, lake) if isinstance(lake, str) else lake
    listed = F.col("day").isin(days)
    rows = events.where(listed)
    copies = events.where(~listed).join(rows.select("event_id"), "event_id", "left_semi")
    kept = ev.dedupe_events(rows.unionByName(copies)).where(listed)
    facts = cut_lineage(ev.enrich_events(kept, members, products))
    _replace_days(facts, f"{warehouse}/{FACTS_TABLE}", days)
    _replace_days(mart.daily_mart(facts), f"{warehouse}/{MART_TABLE}", days)
    return days


def _replace_days(rows: DataFrame, table_path: str, days: list[dt.date]) -> None:
    rows = cut_lineage(rows)
    rows.repartition("day").write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("day").parquet(table_path)
    filled = {r.day for r in rows.select("day").distinct().collect()}
    for day in days:
        if day not in filled:   # Spark leaves days without new rows as they were
            load_warehouse_day(rows, table_path, day)
