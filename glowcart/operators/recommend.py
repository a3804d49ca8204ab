"""Model-free recommendation: interactions, popularity, brand affinity and list completion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowcart.functions.columns import clean_text, event_weight, top_per_group
from glowcart import sql_common
from glowcart.functions.plan import broadcast_if_bounded, literal_array


def build_interactions(events: DataFrame) -> DataFrame:
    """Summed implicit feedback per (user, item): view 1, click 2, purchase 5.

    ``events`` should be deduplicated. The key includes the user, so the partial aggregation and
    the shuffle spread even a bestseller's rows across all tasks.
    """
    weighted = (events.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
                .select("user_id", "item_id", event_weight("event_type").alias("w"))
                .where(F.col("w").isNotNull()))
    return weighted.groupBy("user_id", "item_id").agg(F.sum("w").cast("bigint").alias("weight"))


def purchased_pairs(events: DataFrame) -> DataFrame:
    """Distinct (user, item) pairs with any purchase row."""
    return (events.where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull()
                         & F.col("item_id").isNotNull())
            .select("user_id", "item_id").distinct())


def item_scores(interactions: DataFrame) -> DataFrame:
    """Total interaction weight per item."""
    return interactions.groupBy("item_id").agg(F.sum("weight").cast("bigint").alias("score"))


def popular_items(interactions: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` items with the largest total weight, ties by item id, ranked from 1.

    The cut is a distributed top-n (each task keeps its best ``n``), so only ``n`` rows per task
    reach the final merge.
    """
    top = item_scores(interactions).orderBy(F.col("score").desc(), F.col("item_id").asc()).limit(n)
    return top_per_group(top.withColumn("_all", F.lit(0)), ["_all"],
                         [F.col("score").desc(), F.col("item_id").asc()], None) \
        .select("item_id", "score", F.col("rank").cast("int"))


def popular_list(interactions: DataFrame, n: int = 100) -> list[tuple[int, int, int]]:
    """The popular list as (item_id, score, rank) tuples; its length is bounded by ``n``."""
    return [(r.item_id, r.score, r.rank) for r in popular_items(interactions, n).orderBy("rank").collect()]


def exclude_purchased(candidates: DataFrame, purchases: DataFrame) -> DataFrame:
    """Candidates minus the (user, item) pairs the user bought; one anti-join on both keys."""
    return candidates.join(purchases, ["user_id", "item_id"], "left_anti")


def popular_candidates(users: DataFrame, popular: list[tuple[int, int, int]]) -> DataFrame:
    """Every user paired with each popular item and its rank.

    The popular list is short and bounded, so it is inlined as a literal array and exploded next
    to each user row: no join and no shuffle.
    """
    items = F.array(*[F.struct(F.lit(i).cast("bigint").alias("item_id"), F.lit(r).cast("int").alias("rank"))
                      for i, _, r in popular]) if popular else \
        F.array().cast("array<struct<item_id:bigint,rank:int>>")
    return users.select("user_id", F.explode(items).alias("p")).select("user_id", "p.item_id", "p.rank")


def recommend_affinity(interactions: DataFrame, products: DataFrame, purchases: DataFrame, k: int = 10,
                       brands_per_user: int = 5, items_per_brand: int = 50) -> DataFrame:
    """Personal top ``k``: the most popular items of each user's favourite brands, minus purchases.

    Per user the five heaviest brands are kept, per brand the fifty heaviest items; a candidate is
    a kept item of a kept brand, scored by the product of the two sums. The brand-item table is
    bounded by ``items_per_brand`` times the number of brands, a catalogue figure, so it is
    broadcast to the user side: a hot brand never lands in a single join task.
    """
    brands = products.select("item_id", clean_text("brand").alias("brand")).where(F.col("brand").isNotNull())
    weighted = interactions.join(brands, "item_id")
    user_brands = weighted.groupBy("user_id", "brand").agg(F.sum("weight").alias("brand_weight"))
    top_brands = top_per_group(user_brands, ["user_id"],
                               [F.col("brand_weight").desc(), F.col("brand").asc()], brands_per_user).drop("rank")
    item_totals = weighted.groupBy("item_id", "brand").agg(F.sum("weight").alias("item_weight"))
    top_items = top_per_group(item_totals, ["brand"],
                              [F.col("item_weight").desc(), F.col("item_id").asc()], items_per_brand).drop("rank")
    n_brands = brands.select("brand").distinct().count()
    top_items = broadcast_if_bounded(top_items, items_per_brand * n_brands)
    candidates = (top_brands.join(top_items, "brand")
                  .select("user_id", "item_id", (F.col("brand_weight") * F.col("item_weight")).cast("bigint").alias("score")))
    kept = exclude_purchased(candidates, purchases)
    return top_per_group(kept, ["user_id"], [F.col("score").desc(), F.col("item_id").asc()], k) \
        .select("user_id", "item_id", "score", F.col("rank").cast("int"))


def fill_cold_start(personal: DataFrame, members: DataFrame, popular: list[tuple[int, int, int]],
                    purchases: DataFrame, k: int = 10) -> DataFrame:
    """A list of ``k`` for every member: personal picks first, then unbought popular items.

    The popular list is a constant of bounded length. Each member needs only the few of its items that they
    bought, gathered as one array, so one row per member is joined instead of one per member and popular item.
    """
    fallback = literal_array([item for item, _, _ in sorted(popular, key=lambda p: p[2])], "bigint")
    bought = (purchases.where(F.array_contains(fallback, F.col("item_id")))
              .groupBy("user_id").agg(F.collect_set("item_id").alias("_bought")))
    picks = (top_per_group(personal.select("user_id", "item_id", F.col("rank").alias("_pos")), ["user_id"], [F.col("_pos").asc()], k)
             .groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("rank", "item_id"))).alias("_picks")))
    lists = (members.select("user_id").distinct().join(picks, "user_id", "left").join(bought, "user_id", "left")
             .withColumn("_mine", F.coalesce(F.col("_picks.item_id"), F.array().cast("array<bigint>"))))
    fill = F.array_except(fallback, F.concat("_mine", F.coalesce("_bought", F.array().cast("array<bigint>"))))
    return (lists.select("user_id", F.size("_mine").alias("_own"), F.posexplode(F.slice(F.concat("_mine", fill), 1, k)).alias("_at", "item_id"))
            .select("user_id", "item_id", (F.col("_at") + 1).alias("rank"),
                    F.when(F.col("_at") < F.col("_own"), "personal").otherwise("popular").alias("origin")))


BUILD_INTERACTIONS_SQL = sql_common.INTERACTIONS

POPULAR_ITEMS_SQL = sql_common.POPULAR

EXCLUDE_PURCHASED_SQL = f"""
WITH u AS (SELECT DISTINCT user_id FROM ({sql_common.INTERACTIONS})),
c AS (SELECT u.user_id, p.item_id, p.rank FROM u, ({sql_common.POPULAR}) p)
SELECT * FROM c WHERE NOT EXISTS (
  SELECT 1 FROM ({sql_common.PURCHASES}) b WHERE b.user_id = c.user_id AND b.item_id = c.item_id)
"""

RECOMMEND_AFFINITY_SQL = sql_common.AFFINITY

FILL_COLD_START_SQL = f"""
WITH a AS ({sql_common.AFFINITY}),
p AS ({sql_common.POPULAR}),
mine AS (SELECT a.user_id, a.item_id, 0 AS src, a.rank AS pos FROM a JOIN members m USING (user_id)),
fill AS (SELECT m.user_id, p.item_id, 1 AS src, p.rank AS pos FROM members m, p
         WHERE NOT EXISTS (SELECT 1 FROM ({sql_common.PURCHASES}) b WHERE b.user_id = m.user_id AND b.item_id = p.item_id)
           AND NOT EXISTS (SELECT 1 FROM mine WHERE mine.user_id = m.user_id AND mine.item_id = p.item_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY src, pos) AS rank FROM (SELECT * FROM mine UNION ALL SELECT * FROM fill))
SELECT user_id, item_id, rank::INTEGER AS rank, CASE src WHEN 0 THEN 'personal' ELSE 'popular' END AS origin
FROM r WHERE rank <= 10
"""

PUBLISH_CACHE_SQL = f"""
SELECT 'rec:' || user_id::VARCHAR AS key,
  '[' || string_agg('{{"rank":' || rank || ',"item_id":' || item_id || ',"score":' || score || '}}', ',' ORDER BY rank) || ']' AS value,
  '1' AS version
FROM ({sql_common.AFFINITY}) GROUP BY user_id
"""
