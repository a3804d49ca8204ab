"""Item paths: what members viewed in a session before they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glowcart import sql_common
from glowcart.functions.plan import broadcast_if_bounded
from glowcart.session import cut_lineage

# Paths that may be put together whole for the final ranking, for each path asked for.
WHOLE_PATHS = 20
HEAD = 8


def _session_steps(events: DataFrame) -> DataFrame:
    """Views and purchases of products with ``steps``, the views so far without repetitions in a row, and ``trail``, their digest."""
    rows = events.where(F.col("item_id").isNotNull() & F.col("event_type").isin("view", "purchase"))
    in_order = Window.partitionBy("session_id").orderBy("ts", "event_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    viewed = F.when(F.col("event_type") == "view", F.col("item_id"))
    last = F.last(viewed, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.select("session_id", "ts", "event_id", "event_type", "item_id", (viewed.isNotNull() & ~viewed.eqNullSafe(last)).alias("new"))
    rows = rows.withColumn("steps", F.count_if("new").over(so_far).cast("int"))
    # Items are hashed with their places, so paths of the same items in another order differ. Two hashes make 128 bits.
    marks = [F.bit_xor(F.when(F.col("new"), F.xxhash64(F.lit(salt), "steps", "item_id")).otherwise(F.lit(0))).over(so_far) for salt in (1, 2)]
    return rows.withColumn("trail", F.struct(marks[0].alias("a"), marks[1].alias("b")))


def _beginnings(paths: DataFrame, steps: DataFrame, length: int | None) -> DataFrame:
    """Add ``head`` to each path: its first ``length`` items, or all."""
    wanted = paths if length is None else paths.withColumn("n", F.least("views", F.lit(length)))
    wanted = wanted.select("path_id", "session_id", F.col("views" if length is None else "n").alias("n"))
    viewed = steps.where("new" if length is None else F.col("new") & (F.col("steps") <= length)).select("session_id", "steps", F.col("item_id").alias("item"))
    heads = (wanted.join(viewed, "session_id").where(F.col("steps") <= F.col("n")).groupBy("path_id")
             .agg(F.array_sort(F.collect_list(F.struct("steps", "item"))).alias("seen")))
    whole = F.concat(F.transform("seen", lambda s: s["item"]), F.array("item_id"))
    return paths.join(heads, "path_id").withColumn("head", whole if length is None else F.slice(whole, 1, length)).drop("seen")


def session_item_paths(events: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent paths: rank, path, views, purchases and their share of all purchases that have a path.

    A purchase's path is the products viewed before it in its session, a product seen several times in a row once,
    and the product bought. ``events`` are deduplicated. Equally frequent paths are ranked by their items.

    Paths are counted by a digest, so long sessions don't multiply into long arrays. Most paths are equally rare; which
    of them rank first is decided by their first items, and by more of them as long as too many agree.
    """
    steps = cut_lineage(_session_steps(events))
    bought = steps.where((F.col("event_type") == "purchase") & (F.col("steps") > 0))
    paths = bought.groupBy(F.col("steps").alias("views"), "trail", "item_id").agg(F.count("*").alias("purchases"), F.min("session_id").alias("session_id"))
    paths = cut_lineage(paths.withColumn("path_id", F.struct("views", "trail", "item_id")))
    total = paths.agg(F.sum("purchases")).first()[0]

    last = paths.orderBy(F.col("purchases").desc()).select("purchases").limit(k).agg(F.min("purchases")).first()[0]
    left = paths.where(F.col("purchases") >= F.lit(last))
    length = HEAD
    while left.count() > WHOLE_PATHS * k:
        left = cut_lineage(_beginnings(left, steps, length))
        order = F.struct((-F.col("purchases")).alias("p"), "head")
        end = left.select(order.alias("at")).orderBy("at").limit(k).agg(F.max("at").alias("at"))
        kept = left.join(F.broadcast(end)).where(order <= F.col("at")).drop("at", "head")
        if left.agg(F.max("views")).first()[0] < length:
            left = kept
            break   # these are whole paths already
        left, length = cut_lineage(kept), 4 * length
    ranked = _beginnings(broadcast_if_bounded(left, WHOLE_PATHS * k), steps, None).orderBy(F.col("purchases").desc(), "head").limit(k)
    by_rank = Window.orderBy(F.col("purchases").desc(), "head")   # over k rows
    return ranked.select(F.row_number().over(by_rank).alias("rank"), F.col("head").alias("path"), "views", "purchases",
                         (F.col("purchases") / F.lit(total)).alias("share"))


SESSION_ITEM_PATHS_SQL = f"""
WITH d AS ({sql_common.DEDUPED_EVENTS}),
v AS (SELECT session_id, ts, event_id, item_id, lag(item_id) OVER (PARTITION BY session_id ORDER BY ts, event_id) AS before
      FROM d WHERE event_type = 'view' AND item_id IS NOT NULL),
p AS (SELECT b.event_id, list(v.item_id ORDER BY v.ts, v.event_id) || [any_value(b.item_id)] AS path
      FROM d b JOIN v ON v.session_id = b.session_id AND (v.ts, v.event_id) < (b.ts, b.event_id) AND v.item_id IS DISTINCT FROM v.before
      WHERE b.event_type = 'purchase' AND b.item_id IS NOT NULL GROUP BY b.event_id),
c AS (SELECT path, count(*) AS purchases FROM p GROUP BY path)
SELECT row_number() OVER (ORDER BY purchases DESC, path)::INT AS rank, path, (len(path) - 1)::INT AS views, purchases::BIGINT AS purchases,
  purchases / (SELECT count(*) FROM p) AS share
FROM c ORDER BY rank LIMIT 100
"""
