"""Sales facts: every purchase with the product it was for and the grade and region its buyer held at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowcart import sql_common
from glowcart.functions.carry import carry_latest
from glowcart.functions.columns import clean_text
from glowcart.operators.members import MEMBER_HISTORY_SQL

SALES_COLUMNS = ["source", "purchase_id", "purchased_at", "user_id", "item_id", "qty", "amount", "category", "brand",
                 "grade", "region"]
SALES_SCHEMA = ("source string, purchase_id bigint, purchased_at timestamp, user_id bigint, item_id bigint, qty int, "
                "amount decimal(18,2), category string, brand string, grade string, region string, day date")
DAY_SECONDS = 86_400


def every_purchase(history: DataFrame, events: DataFrame) -> DataFrame:
    """All purchases in one shape: order lines from before the lake, and purchase events among deduplicated ``events``."""
    facts = ["user_id", "item_id", "qty", "amount"]
    earlier = history.dropDuplicates(["line_id"]).select(
        F.lit("history").alias("source"), F.col("line_id").alias("purchase_id"), "purchased_at", *facts)
    recent = events.where(F.col("event_type") == "purchase").select(
        F.lit("lake").alias("source"), F.col("event_id").alias("purchase_id"), F.col("ts").alias("purchased_at"), *facts)
    return earlier.unionByName(recent)


def sales_facts(purchases: DataFrame, member_versions: DataFrame, products: DataFrame) -> DataFrame:
    """Each purchase once, with its product's category and brand and its buyer's grade and region at that time.

    ``member_versions`` is the dated history of :func:`glowcart.operators.members.member_history`. Versions and purchases
    are put in one order per member, and each purchase takes the version begun last, unless that is over. No
    purchase is ever joined with several versions, so none can be doubled, even if versions overlap; of repeated
    products one row counts. Buyers and products that are unknown leave their columns null.
    """
    version = F.struct("valid_to", clean_text("grade").alias("grade"), "region")
    starts = member_versions.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("valid_from").alias("purchased_at"), version.alias("_version"))
    known = F.col("user_id").isNotNull()
    in_order = purchases.where(known).unionByName(starts, allowMissingColumns=True)
    held = (carry_latest(in_order, "user_id", ["purchased_at"], F.col("_version"), "_held", DAY_SECONDS)
            .where(F.col("source").isNotNull()).drop("_version"))
    holds = F.col("_held.valid_to").isNull() | (F.col("purchased_at") < F.col("_held.valid_to"))
    held = held.withColumns({c: F.when(holds, F.col(f"_held.{c}")) for c in ("grade", "region")}).drop("_held")
    product = F.min(F.struct("category", clean_text("brand").alias("brand"))).alias("_product")
    catalogue = products.groupBy("item_id").agg(product).select("item_id", "_product.*")
    return (held.unionByName(purchases.where(~known), allowMissingColumns=True)
            .join(catalogue, "item_id", "left").select(*SALES_COLUMNS))


SALES_FACTS_SQL = f"""
WITH p AS (
  SELECT 'history' AS source, line_id AS purchase_id, purchased_at, user_id, item_id, qty, amount
  FROM (SELECT DISTINCT ON (line_id) * FROM purchase_history)
  UNION ALL
  SELECT 'lake', event_id, ts, user_id, item_id, qty, amount FROM ({sql_common.DEDUPED_EVENTS}) WHERE event_type = 'purchase')
SELECT p.*, q.category, lower(trim(q.brand)) AS brand, lower(trim(h.grade)) AS grade, h.region
FROM p LEFT JOIN products q USING (item_id) LEFT JOIN ({MEMBER_HISTORY_SQL}) h
  ON h.user_id = p.user_id AND h.valid_from <= p.purchased_at AND (h.valid_to IS NULL OR p.purchased_at < h.valid_to)
"""
