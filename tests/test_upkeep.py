"""Stored data under upkeep: no row is lost or doubled, also when a run stops half way or rows land late."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from data_folder import data_root
from glowcart.operators import events as ev, members as mb, recommend as rc
from glowcart.plans import pipelines, upkeep
from glowcart.sinks import cache, interaction_store as store, lake as lake_files
from glowcart.sources.tables import read_table
from sqlcheck import assert_same, rows_of_spark


def land(events, lake, files=3):
    events.repartition(files).write.mode("append").partitionBy("day").parquet(lake)


def same_rows(left, right):
    return rows_of_spark(left.select(*ev.LAKE_COLUMNS)) == rows_of_spark(right.select(*ev.LAKE_COLUMNS))


def test_compaction_keeps_rows_and_merges_files(spark, scratch):
    events, lake = read_table(spark, f"{data_root()}/odd", "lake_events"), f"{scratch}/lake"
    land(events, lake)
    days = lake_files.compact_days(spark, lake)
    assert len(days) == events.select("day").distinct().count()
    compacted = lake_files.read_lake(spark, lake)
    assert same_rows(compacted, events)
    assert len(compacted.inputFiles()) == len(days)
    assert lake_files.compact_days(spark, lake) == []

    # Rows that land in a merged day are read at once, and merged by the next run.
    late = events.where(F.col("day") == F.lit(days[0]))
    land(late, lake, 2)
    assert same_rows(lake_files.read_lake(spark, lake), events.union(late))
    assert lake_files.compact_days(spark, lake) == [days[0]]
    compacted = lake_files.read_lake(spark, lake)
    assert same_rows(compacted, events.union(late)) and len(compacted.inputFiles()) == len(days)
    assert same_rows(lake_files.read_lake(spark, lake, days[0], days[1]), late.union(late))

    # Nothing in use is among the replaced files.
    replaced = {r.path.removeprefix("file:").lstrip("/") for r in lake_files.replaced_files(spark, lake).collect()}
    assert replaced and not replaced & {p.removeprefix("file:").lstrip("/") for p in compacted.inputFiles()}


def test_large_day_gets_several_files(spark, scratch):
    events, lake = read_table(spark, f"{data_root()}/sf0.001", "lake_events"), f"{scratch}/lake"
    land(events.withColumn("day", F.lit(dt.date(2026, 3, 1))), lake, 12)
    lake_files.compact_days(spark, lake, target_bytes=40_000)
    compacted = lake_files.read_lake(spark, lake)
    assert 2 <= len(compacted.inputFiles()) < 12 and compacted.count() == events.count()


def test_stopped_rewrite_changes_nothing(spark, scratch):
    events, lake = read_table(spark, f"{data_root()}/sf0.001", "lake_events"), f"{scratch}/lake"
    land(events, lake)
    lake_files.compact_days(spark, lake)
    # As a run leaves it that stops before Spark has finished the new day table.
    os.makedirs(f"{lake}/_days/version=2")
    read_table(spark, f"{data_root()}/sf0.001", "lake_events").limit(5).write.parquet(f"{lake}/_rewritten/stopped/_day=2026-03-01")
    assert same_rows(lake_files.read_lake(spark, lake), events)
    land(events, lake)
    lake_files.compact_days(spark, lake)
    assert same_rows(lake_files.read_lake(spark, lake), events.union(events))


def test_closed_accounts_leave_all_stores(spark, small_dir, scratch):
    events, changes = read_table(spark, small_dir, "lake_events"), read_table(spark, small_dir, "member_changes")
    lake, table, lists = f"{scratch}/lake", f"{scratch}/interactions", f"{scratch}/lists"
    land(events, lake)
    days = [r.day for r in events.select("day").distinct().collect()]
    interactions = store.merge_days(spark, table, events, days)
    closed = {r.user_id for r in mb.closed_accounts(changes).collect()}
    some = {r.user_id for r in interactions.select("user_id").distinct().collect()} - closed
    # Made up for the test: an account that has interactions and a published list is closed too.
    gone = min(some)
    changes = changes.union(changes.limit(1).withColumns({"change_id": F.lit(1 << 60), "user_id": F.lit(gone), "op": F.lit("delete")}))
    closed.add(gone)
    recs = interactions.select("user_id", "item_id", F.lit(1.0).alias("score"), F.lit(1).alias("rank")).dropDuplicates(["user_id"])
    cache.publish_cache(recs, lists, "1")

    kept = events.where(F.col("user_id").isNull() | ~F.col("user_id").isin(list(closed)))
    for _ in range(2):
        assert same_rows(upkeep.erase_closed_accounts(spark, changes, lake, table, lists), kept)
        assert rows_of_spark(store.current(spark, table)) == rows_of_spark(interactions.where(~F.col("user_id").isin(list(closed))))
        assert {r.user_id for r in cache.entries_to_lists(cache.read_latest(spark, lists)).collect()} == some - {gone}
        versions = [len(glob.glob(p)) for p in (f"{lake}/_days/version=*", f"{table}/v=*", f"{lists}/version=*")]
    assert versions == [1, 2, 2]   # the second run wrote nothing
    # Merging a day after the erasure starts from what is left.
    assert rows_of_spark(store.merge_day(spark, table, lake_files.read_lake(spark, lake), days[0])) == rows_of_spark(
        rc.build_interactions(ev.dedupe_events(kept)))


def test_interactions_equal_a_full_build(spark, scratch):
    def full(rows):
        return rows_of_spark(rc.build_interactions(ev.dedupe_events(rows)))
    events, table = read_table(spark, f"{data_root()}/odd", "lake_events").where("day < '2026-03-06'").persist(), f"{scratch}/store"
    day = [dt.date(2026, 3, d) for d in range(1, 6)]
    late = (F.col("day") == F.lit(day[1])) & (F.pmod("event_id", F.lit(3)) == 0)
    first = events.where(~late)
    assert rows_of_spark(store.merge_day(spark, table, first, day[2])) == full(first.where(F.col("day") <= F.lit(day[2])))
    # A day that the first version already held, unchanged and then with rows that landed late.
    assert rows_of_spark(store.merge_day(spark, table, first, day[0])) == full(first.where(F.col("day") <= F.lit(day[2])))
    assert rows_of_spark(store.merge_day(spark, table, events, day[1])) == full(events.where(F.col("day") <= F.lit(day[2])))
    # A run that stopped after the table and before the list of days.
    events.limit(3).select("user_id", "item_id", F.lit(1).cast("long").alias("weight")).write.parquet(f"{table}/v=9/weights")
    # An event of the third day has a copy on the fourth that landed before it and wins.
    moved = first.where((F.col("day") == F.lit(day[2])) & (F.col("event_type") == "view") & F.col("user_id").isNotNull()).limit(1)
    moved = moved.withColumns({"day": F.lit(day[3]), "received_at": F.lit("2026-01-01").cast("timestamp"), "event_type": F.lit("purchase")})
    events = events.union(moved)
    assert rows_of_spark(store.merge_day(spark, table, events, day[3])) == full(events.where(F.col("day") <= F.lit(day[3])))
    assert store.merged_days(spark, table) == set(day[:4])


def test_member_history_agrees_with_the_merged_members(spark):
    for folder in ("sf0.001", "odd"):
        folder = f"{data_root()}/{folder}"
        history = pipelines.member_history(spark, folder)
        assert_same(history, folder, mb.MEMBER_HISTORY_SQL)
        merged = mb.merge_member_changes(read_table(spark, folder, "members"), read_table(spark, folder, "member_changes"))
        columns = ["user_id", *mb.CHANGED_COLUMNS]
        assert rows_of_spark(history.where("valid_to IS NULL").select(columns)) == rows_of_spark(merged.select(columns))
