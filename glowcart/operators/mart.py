"""The daily warehouse mart: views, clicks, purchases, buyers and revenue with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MART_COLUMNS = ["day", "level", "category", "brand", "views", "clicks", "purchases", "buyers", "revenue"]


def daily_mart(facts: DataFrame) -> DataFrame:
    """Measures per (day, category, brand) with category and day subtotals in one pass.

    ``facts`` are deduplicated, enriched events. Grouping sets expand each fact into its three
    levels inside the same aggregation, so the facts are scanned and shuffled once; a null category
    or brand is kept apart from the subtotal rows by the grouping id.
    """
    counted = facts.where(F.col("event_type").isin("view", "click", "purchase")) \
        .select("day", "category", "brand", "event_type", "user_id", "amount")
    purchase = F.col("event_type") == "purchase"
    agg = (counted.groupingSets([["day", "category", "brand"], ["day", "category"], ["day"]],
                                "day", "category", "brand")
           .agg(F.grouping_id().alias("_gid"),
                F.count_if(F.col("event_type") == "view").alias("views"),
                F.count_if(F.col("event_type") == "click").alias("clicks"),
                F.count_if(purchase).alias("purchases"),
                F.count_distinct(F.when(purchase, F.col("user_id"))).alias("buyers"),
                F.sum(F.when(purchase, F.col("amount"))).alias("revenue")))
    level = F.when(F.col("_gid") == 0, "brand").when(F.col("_gid") == 1, "category").otherwise("day")
    return agg.select(
        "day", level.alias("level"), "category", "brand",
        F.col("views").cast("bigint"), F.col("clicks").cast("bigint"), F.col("purchases").cast("bigint"),
        F.col("buyers").cast("bigint"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))


DAILY_MART_SQL = """
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS FIRST, ts NULLS FIRST,
      user_id NULLS FIRST, session_id NULLS FIRST, event_type NULLS FIRST, item_id NULLS FIRST,
      qty NULLS FIRST, amount NULLS FIRST, device NULLS FIRST) AS rn
    FROM lake_events) WHERE rn = 1),
f AS (
  SELECT d.day, d.event_type, d.user_id, d.amount, p.category, lower(trim(p.brand)) AS brand
  FROM d LEFT JOIN products p ON d.item_id = p.item_id
  WHERE d.event_type IN ('view', 'click', 'purchase'))
SELECT day,
  CASE grouping(day, category, brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'day' END AS level,
  category, brand,
  count(*) FILTER (WHERE event_type = 'view')::BIGINT AS views,
  count(*) FILTER (WHERE event_type = 'click')::BIGINT AS clicks,
  count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
  count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase')::BIGINT AS buyers,
  coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0)::DECIMAL(28,2) AS revenue
FROM f GROUP BY GROUPING SETS ((day, category, brand), (day, category), (day))
"""

DAILY_BATCH_SQL = f"SELECT * FROM ({DAILY_MART_SQL}) WHERE day = (SELECT max(day) FROM lake_events)"

LOAD_WAREHOUSE_DAY_SQL = DAILY_BATCH_SQL
