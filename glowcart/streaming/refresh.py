"""Recommendation lists kept fresh between training runs, from what members looked at last.

Spark's state store remembers each member's latest products and all that they bought. Both are built up in a way
that no order of arrival can change: each product keeps its latest time, and a product that falls behind ten others
can only return with a later event. Late, repeated and replayed rows therefore need no special care. Members whose
memory changed get a new list, made by joins with the table of similar products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from glowcart.functions.columns import EVENT_WEIGHTS, top_per_group
from glowcart.functions.plan import broadcast_if_bounded
from glowcart.sinks import cache

RECENT_ITEMS = 10

# Members are dealt to this many groups by their hash, so that one call updates hundreds of them at once.
MEMBER_GROUPS = 4096
MEMORY_SCHEMA = "user_id array<long>, item_id array<long>, at array<long>, buyer array<long>, bought array<long>"
CHANGED_SCHEMA = "user_id long, recent array<long>, bought array<long>"


def _remember(keep: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    def update(_group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        stored = state.get if state.exists else ([],) * 5
        before = pd.DataFrame(dict(zip(("user_id", "item_id", "at"), stored[:3])), dtype="int64")
        bought_before = pd.DataFrame(dict(zip(("user_id", "item_id"), stored[3:])), dtype="int64")
        latest, bought = before, bought_before
        for rows in batches:
            latest = pd.concat([latest, rows[["user_id", "item_id", "at"]]]).sort_values(["user_id", "at", "item_id"], ascending=[True, False, True])
            latest = latest.drop_duplicates(["user_id", "item_id"]).groupby("user_id").head(keep)
            bought = pd.concat([bought, rows.loc[rows["bought"], ["user_id", "item_id"]]]).drop_duplicates()
        differs = [pd.concat(pair).drop_duplicates(keep=False)["user_id"] for pair in ((before, latest), (bought_before, bought))]
        changed = pd.concat(differs).unique()
        if len(changed):
            bought = bought.sort_values(["user_id", "item_id"])
            state.update(tuple(c.tolist() for c in (latest["user_id"], latest["item_id"], latest["at"], bought["user_id"], bought["item_id"])))
            lists = pd.DataFrame({name: rows[rows["user_id"].isin(changed)].groupby("user_id")["item_id"].agg(list)
                                  for name, rows in (("recent", latest), ("bought", bought))}, index=pd.Index(changed, name="user_id"))
            lists["bought"] = [x if isinstance(x, list) else [] for x in lists["bought"]]
            yield lists.reset_index()
    return update


def recent_items(events: DataFrame, keep: int = RECENT_ITEMS) -> DataFrame:
    """(user_id, recent, bought) of each member whose latest products or purchases changed in a micro-batch.

    ``recent`` are the ``keep`` distinct products with the latest view, click or purchase, the lower id first among
    equally late ones. Rows without a member or a product are ignored.
    """
    used = events.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("event_type").isin(list(EVENT_WEIGHTS)))
    group = F.pmod(F.xxhash64("user_id"), F.lit(MEMBER_GROUPS)).alias("_group")
    rows = used.select(group, "user_id", "item_id", F.unix_micros("ts").alias("at"), (F.col("event_type") == "purchase").alias("bought"))
    return rows.groupBy("_group").applyInPandasWithState(_remember(keep), CHANGED_SCHEMA, MEMORY_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def lists_from_recent(changed: DataFrame, similar: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, item_id, score, rank): the ``k`` products most similar to a member's recent ones together.

    ``similar`` has (item_id, neighbour_id, similarity). Recent products and those bought before are left out.
    Similarities are summed as decimals, so that their order doesn't matter.
    """
    recent = changed.select("user_id", F.explode("recent").alias("item_id"))
    scored = (recent.join(similar, "item_id").groupBy("user_id", F.col("neighbour_id").alias("item_id"))
              .agg(F.round(F.sum(F.col("similarity").cast("decimal(18,9)")), 6).cast("double").alias("score")))
    known = changed.select("user_id", F.explode(F.array_union("recent", "bought")).alias("item_id"))
    ranked = top_per_group(scored.join(known, ["user_id", "item_id"], "left_anti"), ["user_id"], [F.col("score").desc(), F.col("item_id").asc()], k)
    return ranked.select("user_id", "item_id", "score", F.col("rank").cast("int"))


def list_updater(similar: DataFrame, root: str, k: int = 10,
                 writer: Callable[[Iterable[tuple[str, str]]], None] | None = None) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler that writes the cache entries of members whose memory changed to ``<root>/batch=<id>``.

    A member without candidates gets an empty list, which replaces an older one. A batch that is run again writes the same
    entries to the same place. ``writer`` can pass them on to a live cache, as in :func:`glowcart.sinks.cache.publish_cache`.
    """
    similar = broadcast_if_bounded(similar, similar.count())

    def handle(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        try:
            entries = cache.cache_entries(lists_from_recent(changed, similar, k), str(batch_id)).select("key", "value")
            keys = changed.select(F.concat(F.lit(cache.KEY_PREFIX), F.col("user_id").cast("string")).alias("key"))
            path = f"{root}/batch={batch_id}"
            keys.join(entries, "key", "left").select("key", F.coalesce("value", F.lit("[]")).alias("value")).write.mode("overwrite").parquet(path)
            if writer is not None:
                changed.sparkSession.read.parquet(path).foreachPartition(lambda rows: writer((r["key"], r["value"]) for r in rows))
        finally:
            changed.unpersist()
    return handle


def current_lists(spark: SparkSession, root: str) -> DataFrame:
    """The lists (user_id, item_id, score, rank) as the latest update of each member left them."""
    updates = spark.read.parquet(root)
    return cache.entries_to_lists(updates.groupBy("key").agg(F.max_by("value", "batch").alias("value")))


# Lists from a finished lake table; {similar} is a statement that gives item_id, neighbour_id and similarity.
REFRESHED_LISTS_SQL = """
WITH u AS (SELECT user_id, item_id, max(ts) AS latest, bool_or(event_type = 'purchase') AS bought FROM lake_events
           WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND event_type IN ('view', 'click', 'purchase') GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY latest DESC, item_id) <= 10 AS recent FROM u),
c AS (SELECT r.user_id, s.neighbour_id AS item_id, round(sum(s.similarity::DECIMAL(18, 9)), 6)::DOUBLE AS score
      FROM r JOIN ({similar}) s ON s.item_id = r.item_id WHERE r.recent GROUP BY ALL),
k AS (SELECT c.* FROM c WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = c.user_id AND r.item_id = c.item_id AND (r.recent OR r.bought)))
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank FROM k) WHERE rank <= 10
"""
