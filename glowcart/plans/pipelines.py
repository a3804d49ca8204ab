"""Jobs that write: the daily warehouse batch, day loads, the interaction store and the cache.

Each job takes ``(spark, folder)``, reads the shop's tables from ``folder``, writes its outputs to
a fresh folder under the session's shared checkpoint folder (``spark.checkpoint.dir``) unless
an output folder is given, and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.operators import baskets, events as ev, mart, members, personal_data, recommend as rc, retention, sales, searches
from glowcart.session import checkpoint_root, cut_lineage, scratch_path
from glowcart.sinks import cache, delivery, interaction_store, warehouse
from glowcart.sources import snapshot
from glowcart.sources.tables import read_table


def _lake(spark, folder):
    return read_table(spark, folder, "lake_events")


def _last_day(lake: DataFrame) -> dt.date | None:
    return lake.agg(F.max("day")).first()[0]


def warehouse_day_batch(spark: SparkSession, folder: str, day=None, out: str | None = None) -> DataFrame:
    """Run the daily batch for ``day`` (the lake's last day by default) and return that day's mart."""
    lake = _lake(spark, folder)
    day = day or _last_day(lake)
    out = out or scratch_path(spark, "warehouse")
    return warehouse.daily_batch(spark, lake, read_table(spark, folder, "members"),
                                 read_table(spark, folder, "products"), out, day)


def warehouse_day_load(spark: SparkSession, folder: str, day=None, out: str | None = None) -> DataFrame:
    """Load the mart rows of ``day`` into a warehouse table twice (a rerun) and read the day back."""
    lake = _lake(spark, folder)
    day = day or _last_day(lake)
    out = out or scratch_path(spark, "warehouse-mart")
    events = warehouse.events_of_day(lake.where(F.col("day") == F.lit(day)), lake, day)
    facts = ev.enrich_events(events, read_table(spark, folder, "members"), read_table(spark, folder, "products"))
    rows = cut_lineage(mart.daily_mart(facts))
    warehouse.load_warehouse_day(rows, out, day)
    warehouse.load_warehouse_day(rows, out, day)
    return warehouse.read_warehouse_day(spark, out, day, warehouse.MART_SCHEMA).select(*mart.MART_COLUMNS)


def merged_interactions(spark: SparkSession, folder: str, day=None, store: str | None = None) -> DataFrame:
    """Interaction table after merging ``day`` (the lake's last day by default) into the store.

    A new store starts from every day before ``day``.
    """
    lake = _lake(spark, folder)
    day = day or _last_day(lake)
    store = store or scratch_path(spark, "interactions")
    return interaction_store.merge_day(spark, store, lake, day)


def affinity_cache_snapshot(spark: SparkSession, folder: str, version: str = "1", root: str | None = None,
                            writer=None) -> DataFrame:
    """Publish the brand-affinity lists as cache version ``version`` and return the snapshot."""
    lake = _lake(spark, folder)
    lists = rc.recommend_affinity(rc.build_interactions(ev.dedupe_events(lake)), read_table(spark, folder, "products"),
                                  rc.purchased_pairs(lake))
    root = root or scratch_path(spark, "cache")
    return cache.publish_cache(lists, root, version, writer)


def backfill_late_days(spark: SparkSession, folder: str, as_of=None, out: str | None = None) -> DataFrame:
    """Rerun the daily batch for every day with rows that landed after its batch; returns those days with their late rows.

    Rows landed until ``as_of`` count, all by default. ``out`` is the warehouse whose days are replaced.
    """
    lake = _lake(spark, folder)
    if as_of is None:
        as_of = lake.agg(F.max("received_at")).first()[0] or dt.datetime(1970, 1, 1)
    late = cut_lineage(ev.late_days(lake, as_of))
    days = [r["day"] for r in late.select("day").collect()]
    if days:
        warehouse.backfill_days(spark, lake, read_table(spark, folder, "members"), read_table(spark, folder, "products"),
                                out or scratch_path(spark, "warehouse"), days)
    return late


def repeat_purchase_rates(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write per month and category the share of buyers who buy there again within 30 days, and return it."""
    purchases = retention.all_purchases(read_table(spark, folder, "purchase_history"), ev.dedupe_events(_lake(spark, folder)))
    rates = retention.repeat_purchase_rate(purchases, read_table(spark, folder, "products"))
    return cut_lineage(rates, out or scratch_path(spark, "repeat-purchases"))


def replenishment_lists(spark: SparkSession, folder: str, start="2026-03-31", days: int = 7) -> DataFrame:
    """Products that members will probably run out of within ``days`` days from ``start``."""
    purchases = retention.all_purchases(read_table(spark, folder, "purchase_history"), ev.dedupe_events(_lake(spark, folder)))
    return retention.recommend_replenishment(cut_lineage(purchases), read_table(spark, folder, "members"),
                                             read_table(spark, folder, "products"), start, days)


def sales_fact_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load every purchase into the warehouse table at ``out``, one folder per day, and return the table as stored."""
    purchases = sales.every_purchase(read_table(spark, folder, "purchase_history"), ev.dedupe_events(_lake(spark, folder)))
    versions = members.member_history(read_table(spark, folder, "members"), read_table(spark, folder, "member_changes"))
    facts = sales.sales_facts(cut_lineage(purchases), versions, read_table(spark, folder, "products"))
    out = out or scratch_path(spark, "sales-facts")
    warehouse.replace_table(facts.withColumn("day", F.to_date("purchased_at")), out)
    return warehouse.read_warehouse(spark, out, sales.SALES_SCHEMA).select(*sales.SALES_COLUMNS)


def search_term_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Which search terms lead to clicks and purchases."""
    return searches.search_outcomes(cut_lineage(searches.search_steps(ev.dedupe_events(_lake(spark, folder)))))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Rules for additions to a filled cart, from the orders before the lake."""
    return baskets.basket_rules(read_table(spark, folder, "purchase_history"))


def member_data_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Every table and log that names a member, for access requests and to check erasures."""
    names = [*personal_data.ID_TABLES, *personal_data.TEXT_TABLES]
    return personal_data.locate_members({name: read_table(spark, folder, name) for name in names})


def merged_members(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the member table as it is after all change records, and return it."""
    merged = members.merge_member_changes(read_table(spark, folder, "members"), read_table(spark, folder, "member_changes"))
    return cut_lineage(merged, out or scratch_path(spark, "members"))


def dimension_snapshot(spark: SparkSession, folder: str, table: str = "members", key: str = "user_id",
                       ranges: int = 8, out: str | None = None) -> DataFrame:
    """Copy the ``table`` dimension in ``ranges`` parallel key stripes and write it as a snapshot."""
    source = snapshot.read_in_ranges(read_table(spark, folder, table), key, ranges)
    return snapshot.snapshot_dimension(source, out or scratch_path(spark, f"dimension-{table}"))


def member_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the dated history of all members' attributes as a warehouse dimension, and return it."""
    history = members.member_history(read_table(spark, folder, "members"), read_table(spark, folder, "member_changes"))
    return cut_lineage(history, out or scratch_path(spark, "member-history"))


def lake_delivery(spark: SparkSession, folder: str, receiver=None, chunk_rows: int = 500) -> DataFrame:
    """Send the deduplicated lake events to a receiver in chunks and return the stored delivery log.

    By default the receiver drops chunk files into a fresh folder under the checkpoint root, which
    must then be a folder mounted on every worker. The log is written once, so reading the result
    again never sends twice.
    """
    if receiver is None:
        root = checkpoint_root(spark)
        local = root[len("file:"):] if root.startswith("file:") else root
        if "://" in local:
            raise ValueError("pass a receiver: the checkpoint root is not a mounted folder")
        receiver = delivery.FolderReceiver(f"{local}/delivered-{uuid.uuid4().hex[:12]}")
    log = delivery.deliver_with_retry(cut_lineage(ev.dedupe_events(_lake(spark, folder))), receiver, chunk_rows)
    return cut_lineage(log, scratch_path(spark, "delivery-log"))
