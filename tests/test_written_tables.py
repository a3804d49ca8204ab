"""What jobs leave behind in the tables they write, read back."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from data_folder import data_root
from glowcart.operators import events as ev, paths
from glowcart.plans import monitoring, pipelines
from glowcart.sinks import  warehouse
from glowcart.sources.tables import read_table
from sqlcheck import assert_same, rows_of_spark


def test_backfill_replaces_days_as_the_daily_batch_would(spark, small_dir, scratch):
    lake, members, products = (read_table(spark, small_dir, t) for t in ("lake_events", "members", "products"))
    late = [r.day for r in pipelines.backfill_late_days(spark, small_dir, out=f"{scratch}/all").collect()]
    for day in sorted(late)[:2]:
        batch = warehouse.daily_batch(spark, lake, members, products, f"{scratch}/one", day)
        again = warehouse.read_warehouse_day(spark, f"{scratch}/all/mart", day, warehouse.MART_SCHEMA).select(*batch.columns)
        assert batch.count() and rows_of_spark(batch) == rows_of_spark(again)
    # A listed day without rows is emptied, others stay.
    other, gone = sorted(late)[0], sorted(late)[1]
    warehouse.backfill_days(spark, lake.where(F.col("day") != F.lit(gone)), members, products, f"{scratch}/all", [gone])
    days = {r.day for r in spark.read.parquet(f"{scratch}/all/mart").select("day").distinct().collect()}
    assert gone not in days and other in days


def test_rejected_messages_and_unparsed_lines_are_kept(spark, small_dir, scratch):
    checked = monitoring.checked_bus_messages(spark, small_dir, f"{scratch}/messages")
    rejected = spark.read.parquet(f"{scratch}/messages/rejected")
    assert rejected.count() == checked.where("reason IS NOT NULL").count() > 0
    assert {"payload", "reason", "arrived_at"} <= set(rejected.columns)
    unparsed = monitoring.parsed_service_logs(spark, small_dir, f"{scratch}/logs").where("kind = 'unparsed'").count()
    kept = spark.read.parquet(f"{scratch}/logs/quarantine")
    assert kept.count() == unparsed > 0 and kept.where("line IS NULL").isEmpty()


@pytest.mark.parametrize("whole,head", [(20, 8), (0, 1)])
def test_item_paths_whatever_is_compared_first(spark, monkeypatch, whole, head):
    monkeypatch.setattr(paths, "WHOLE_PATHS", whole)
    monkeypatch.setattr(paths, "HEAD", head)
    folder = f"{data_root()}/odd"
    assert_same(paths.session_item_paths(ev.dedupe_events(read_table(spark, folder, "lake_events"))), folder, paths.SESSION_ITEM_PATHS_SQL)


def test_item_paths_of_a_very_long_session(spark):
    start = dt.datetime(2026, 3, 1)
    # One session of repeated views with a purchase after every fifth event, and two short ones that agree.
    rows = [("long", i, "purchase" if i % 5 == 4 else "view", i // 2 % 7) for i in range(600)]
    rows += [(s, 1000 + i, t, item) for s in ("a", "b") for i, (t, item) in enumerate([("purchase", 1), ("view", 1), ("view", None), ("view", 1), ("view", 2), ("purchase", 2)])]
    events = spark.createDataFrame([(s, i, start + dt.timedelta(seconds=i), t, item) for s, i, t, item in rows],
                                   "session_id string, event_id long, ts timestamp, event_type string, item_id long")
    counts, seen = {}, {}
    for session, _, kind, item in rows:
        trail = seen.setdefault(session, [])
        if item is None:
            continue
        if kind == "view" and trail[-1:] != [item]:
            trail.append(item)
        if kind == "purchase" and trail:
            path = (*trail, item)
            counts[path] = counts.get(path, 0) + 1
    ranked = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:5]
    got = paths.session_item_paths(events, 5).orderBy("rank").collect()
    assert [(tuple(r.path), r.purchases, r.views) for r in got] == [(p, n, len(p) - 1) for p, n in ranked]
    assert got[0].purchases == 2 and got[0].share == 2 / sum(counts.values())
