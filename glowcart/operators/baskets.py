"""Basket analysis: products bought together in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowcart.session import cut_lineage


def basket_rules(lines: DataFrame, least_baskets: int = 2, one_in: int = 10_000) -> DataFrame:
    """Rules "who buys ``antecedent`` also buys ``item_id``" from sets of two or three products in one order.

    A set counts if at least ``least_baskets`` orders, and one in ``one_in`` of all, hold all of it. Sets grow from frequent
    smaller ones: only products that are frequent themselves are paired, and only frequent pairs are extended to
    triples, so large orders don't produce every combination. Each set gives one row per product in it.
    """
    baskets = cut_lineage(lines.select("order_id", "item_id").distinct())
    total = baskets.select("order_id").distinct().count()
    enough = (F.col("baskets") >= least_baskets) & (F.col("baskets") * one_in >= total)

    single = baskets.groupBy("item_id").agg(F.count("*").alias("baskets"))
    often = baskets.join(single.where(enough).select("item_id"), "item_id", "left_semi")
    left, right = (often.select("order_id", F.col("item_id").alias(name)) for name in ("a", "b"))
    pairs_held = left.join(right, "order_id").where(F.col("a") < F.col("b"))
    pairs = cut_lineage(pairs_held.groupBy("a", "b").agg(F.count("*").alias("baskets")).where(enough))

    held = cut_lineage(pairs_held.join(pairs, ["a", "b"], "left_semi"))
    wider = held.join(held.withColumnRenamed("b", "c"), ["order_id", "a"]).where(F.col("b") < F.col("c"))
    inner = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"))
    triples = (wider.join(inner, ["b", "c"], "left_semi")
               .groupBy("a", "b", "c").agg(F.count("*").alias("baskets")).where(enough))

    sets = pairs.select(F.array("a", "b").alias("items"), "baskets").union(triples.select(F.array("a", "b", "c"), "baskets"))
    rules = (sets.select("items", "baskets", F.explode("items").alias("item_id"))
             .withColumn("antecedent", F.array_remove("items", F.col("item_id"))))
    holding = (single.select(F.array("item_id").alias("antecedent"), F.col("baskets").alias("_holding"))
               .union(pairs.select(F.array("a", "b"), "baskets")))
    item = single.select("item_id", F.col("baskets").alias("_with_item"))
    confidence = F.col("baskets") / F.col("_holding")
    return rules.join(holding, "antecedent").join(item, "item_id").select(
        "antecedent", "item_id", "baskets", confidence.alias("confidence"),
        (confidence * total / F.col("_with_item")).alias("lift"))


BASKET_RULES_SQL = """
WITH b AS (SELECT DISTINCT order_id, item_id FROM purchase_history),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
s AS (
  SELECT [item_id] AS items, count(*) AS baskets FROM b GROUP BY 1
  UNION ALL
  SELECT [x.item_id, y.item_id], count(*) FROM b x JOIN b y ON x.order_id = y.order_id AND x.item_id < y.item_id GROUP BY 1
  UNION ALL
  SELECT [x.item_id, y.item_id, z.item_id], count(*) FROM b x JOIN b y ON x.order_id = y.order_id AND x.item_id < y.item_id
    JOIN b z ON z.order_id = y.order_id AND y.item_id < z.item_id GROUP BY 1),
r AS (SELECT items, baskets, unnest(items) AS item_id FROM s, n WHERE len(items) > 1 AND baskets >= 2 AND baskets * 10000 >= n)
SELECT a.items AS antecedent, r.item_id, r.baskets::BIGINT AS baskets, r.baskets / a.baskets AS confidence,
  r.baskets / a.baskets * n / i.baskets AS lift
FROM r JOIN s a ON a.items = list_filter(r.items, lambda x: x <> r.item_id) JOIN s i ON i.items = [r.item_id], n
"""
