"""An interaction table kept up to date day by day, which always equals the table built from all merged days.

A version ``v=<n>`` of the store holds the table (``weights``) and the merged days (``days``) with the folder of
each day's own share in it. Merging a day again replaces its share, so rows that landed late are counted and
unchanged days stay as they were. An event with copies on several days counts once, for the copy that landed
first. ``days`` is written last and makes a version valid, so a stopped merge leaves the version before it in use.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.functions.columns import event_weight
from glowcart.operators import events as ev
from glowcart.sinks import files

INTERACTION_SCHEMA = "user_id bigint, item_id bigint, weight bigint"
SHARE_SCHEMA = f"day date, {INTERACTION_SCHEMA}"


def _newest(spark: SparkSession, store: str) -> int | None:
    return max((int(n[2:]) for n in files.list_dirs(spark, store) if n.startswith("v=")
                and files.exists(spark, f"{store}/{n}/days/_SUCCESS")), default=None)


def _shares(spark: SparkSession, store: str) -> dict[dt.date, str | None]:
    """Each merged day with the folder of its share of the table; None for a day without interactions."""
    version = _newest(spark, store)
    if version is None:
        return {}
    return {r.day: r.folder for r in spark.read.schema("day date, folder string").parquet(f"{store}/v={version}/days").collect()}


def merged_days(spark: SparkSession, store: str) -> set[dt.date]:
    return set(_shares(spark, store))


def current(spark: SparkSession, store: str) -> DataFrame:
    """The table in its newest finished version (empty before the first)."""
    version = _newest(spark, store)
    if version is None:
        return spark.createDataFrame([], INTERACTION_SCHEMA)
    return spark.read.schema(INTERACTION_SCHEMA).parquet(f"{store}/v={version}/weights")


def _on(days: Iterable[dt.date]):
    return F.col("day").isin(list(days))


def _commit(spark: SparkSession, store: str, weights: DataFrame, shares: dict[dt.date, str | None]) -> None:
    version = _newest(spark, store)
    path = f"{store}/v={0 if version is None else version + 1}"
    weights.write.mode("overwrite").parquet(f"{path}/weights")
    spark.createDataFrame(sorted(shares.items()), "day date, folder string").write.mode("overwrite").parquet(f"{path}/days")


def _write_shares(spark: SparkSession, store: str, shares: DataFrame, days: Iterable[dt.date]) -> dict[dt.date, str | None]:
    """Write (day, user_id, item_id, weight) rows into a folder for each day."""
    run = f"shares/{uuid.uuid4().hex[:12]}"
    shares.withColumn("of", F.col("day")).write.partitionBy("of").parquet(f"{store}/{run}")
    written = set(files.list_dirs(spark, f"{store}/{run}"))
    return {d: f"{run}/of={d}" if f"of={d}" in written else None for d in days}


def _read_shares(spark: SparkSession, store: str, folders: Iterable[str | None]) -> DataFrame:
    paths = [f"{store}/{f}" for f in folders if f]
    return spark.read.schema(SHARE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], SHARE_SCHEMA)


def merge_days(spark: SparkSession, store: str, events: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """Bring the shares of ``days`` up to date with the lake's ``events`` and return the table after it.

    A copy on another merged day may win over one of these days, or lose to it. Days that share an event with
    ``days`` are therefore brought up to date with them. Finding them reads only the event ids of other days.
    """
    shares, days = _shares(spark, store), set(days)
    if not days:
        return current(spark, store)
    others = set(shares) - days
    if others:
        ids = events.where(_on(days)).select("event_id")
        days |= {r.day for r in events.where(_on(others)).join(ids, "event_id", "left_semi").select("day").distinct().collect()}
    rows = events.where(_on(days))
    if set(shares) - days:
        rows = rows.union(events.where(_on(set(shares) - days)).join(rows.select("event_id"), "event_id", "left_semi").select(*events.columns))
    counted = ev.dedupe_events(rows).where(_on(days) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    new = (counted.select("day", "user_id", "item_id", event_weight("event_type").alias("weight")).where(F.col("weight").isNotNull())
           .groupBy("day", "user_id", "item_id").agg(F.sum("weight").alias("weight")))
    written = _write_shares(spark, store, new, days)
    gone = _read_shares(spark, store, [shares.get(d) for d in days]).withColumn("weight", -F.col("weight"))
    table = current(spark, store).union(_read_shares(spark, store, written.values()).union(gone).drop("day"))
    table = table.groupBy("user_id", "item_id").agg(F.sum("weight").alias("weight")).where(F.col("weight") != 0)
    _commit(spark, store, table, shares | written)
    return current(spark, store)


def merge_day(spark: SparkSession, store: str, events: DataFrame, day) -> DataFrame:
    """Merge one day. A new store starts with all days before it."""
    day = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    if _newest(spark, store) is None:
        before = events.where(F.col("day") < F.lit(day)).select("day").distinct().collect()   # one row a day
        merge_days(spark, store, events, [r.day for r in before])
    return merge_days(spark, store, events, [day])


def erase_members(spark: SparkSession, store: str, members: DataFrame) -> None:
    """Write a version without the users in ``members`` (user_id); does nothing if the table has none of them."""
    members = members.select("user_id")
    shares = _shares(spark, store)
    if current(spark, store).join(members, "user_id", "left_semi").isEmpty():
        return
    left = _read_shares(spark, store, shares.values()).join(members, "user_id", "left_anti").select("day", "user_id", "item_id", "weight")
    written = _write_shares(spark, store, left, shares)
    _commit(spark, store, current(spark, store).join(members, "user_id", "left_anti"), written)
