"""Retention: who buys in a category again, and who is about to run out of a product."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glowcart import sql_common


def all_purchases(history: DataFrame, events: DataFrame) -> DataFrame:
    """(user_id, item_id, day) of purchases from before the lake and of those in deduplicated ``events``; guests are left out."""
    earlier = history.dropDuplicates(["line_id"]).select("user_id", "item_id", F.to_date("purchased_at").alias("day"))
    recent = events.where(F.col("event_type") == "purchase").select("user_id", "item_id", F.to_date("ts").alias("day"))
    return earlier.union(recent).where(F.col("user_id").isNotNull())


def repeat_purchase_rate(purchases: DataFrame, products: DataFrame, within_days: int = 30) -> DataFrame:
    """Per month and category: buyers, those who bought in the category again, and their share.

    A purchase counts as a repeat if it is on a later day, at most ``within_days`` after the buyer's first in that
    month. The next day with a purchase decides that, so purchases are never paired: they are reduced to
    one row per buyer, category and day before any sort. Unknown products form the category null.
    """
    days = (purchases.join(products.select("item_id", "category"), "item_id", "left")
            .select("user_id", "category", "day").distinct().withColumn("month", F.trunc("day", "month").cast("date")))
    in_order = Window.partitionBy("user_id", "category").orderBy("day")
    days = days.withColumns({"before": F.lag("month").over(in_order), "next": F.lead("day").over(in_order)})
    first = days.where(F.col("before").isNull() | (F.col("before") != F.col("month")))
    return (first.groupBy("month", "category")
            .agg(F.count("*").alias("buyers"), F.count_if(F.datediff("next", "day") <= within_days).alias("repeat_buyers"))
            .withColumn("rate", F.col("repeat_buyers") / F.col("buyers")))


def recommend_replenishment(purchases: DataFrame, members: DataFrame, products: DataFrame, start: dt.date | str,
                            days: int = 7, least_gaps: int = 5) -> DataFrame:
    """Active products that members will probably have used up within ``days`` days from ``start``.

    A product lasts as long as the median time between a buyer's consecutive purchase days of it, over all buyers.
    Products with fewer than ``least_gaps`` such times are left out. Gaps are counted per length first, so a
    bestseller's median comes from a few hundred counts. Purchases on or after ``start`` don't count.
    """
    first = F.lit(start).cast("date")
    bought = purchases.where(F.col("item_id").isNotNull() & (F.col("day") < first)).distinct()
    in_order = Window.partitionBy("user_id", "item_id").orderBy("day")
    gaps = (bought.withColumn("gap", F.datediff("day", F.lag("day").over(in_order))).where(F.col("gap").isNotNull())
            .groupBy("item_id", "gap").agg(F.count("*").alias("n")))
    lasts = (gaps.groupBy("item_id").agg(F.percentile("gap", 0.5, F.col("n")).alias("interval_days"), F.sum("n").alias("gaps"))
             .where(F.col("gaps") >= least_gaps).join(products.where("is_active").select("item_id"), "item_id", "left_semi"))
    due = (bought.groupBy("user_id", "item_id").agg(F.max("day").alias("last_bought"))
           .join(lasts, "item_id").withColumn("due_on", F.date_add("last_bought", F.ceil("interval_days").cast("int"))))
    return (due.where((F.col("due_on") >= first) & (F.col("due_on") < F.date_add(first, days)))
            .join(members.select("user_id"), "user_id", "left_semi")
            .select("user_id", "item_id", "last_bought", "interval_days", "due_on"))


_PURCHASE_DAYS_SQL = f"""
  SELECT user_id, item_id, CAST(purchased_at AT TIME ZONE 'UTC' AS DATE) AS day FROM (SELECT DISTINCT ON (line_id) * FROM purchase_history)
  UNION ALL
  SELECT user_id, item_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) FROM ({sql_common.DEDUPED_EVENTS}) WHERE event_type = 'purchase'
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH p AS ({_PURCHASE_DAYS_SQL}),
c AS (SELECT p.user_id, p.day, q.category FROM p LEFT JOIN products q USING (item_id) WHERE p.user_id IS NOT NULL),
f AS (SELECT date_trunc('month', day)::DATE AS month, category, user_id, min(day) AS first FROM c GROUP BY ALL),
r AS (SELECT f.*, EXISTS (SELECT 1 FROM c WHERE c.user_id = f.user_id AND c.category IS NOT DISTINCT FROM f.category
                          AND c.day > f.first AND c.day <= f.first + 30) AS again FROM f)
SELECT month, category, count(*)::BIGINT AS buyers, count(*) FILTER (WHERE again)::BIGINT AS repeat_buyers,
  count(*) FILTER (WHERE again) / count(*) AS rate
FROM r GROUP BY 1, 2
"""

REPLENISHMENT_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM ({_PURCHASE_DAYS_SQL}) WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND day < DATE '2026-03-31'),
g AS (SELECT item_id, day - lag(day) OVER (PARTITION BY user_id, item_id ORDER BY day) AS gap FROM p),
i AS (SELECT item_id, quantile_cont(gap::DOUBLE, 0.5) AS interval_days FROM g GROUP BY 1 HAVING count(gap) >= 5),
d AS (SELECT user_id, item_id, max(day) AS last_bought FROM p GROUP BY 1, 2)
SELECT user_id, item_id, last_bought, interval_days, last_bought + ceil(interval_days)::INTEGER AS due_on
FROM d JOIN i USING (item_id)
WHERE last_bought + ceil(interval_days)::INTEGER BETWEEN DATE '2026-03-31' AND DATE '2026-04-06'
  AND user_id IN (SELECT user_id FROM members) AND item_id IN (SELECT item_id FROM products WHERE is_active)
"""
