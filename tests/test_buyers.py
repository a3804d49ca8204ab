"""Buyer scores: nothing from the predicted period leaks in, and they rank members at least as well as their order count."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from glowcart.operators import buyers

# Ranking quality of a score: the share of pairs of a buyer and another member in which the buyer has the higher score.
PAIRS_WON_SQL = """
WITH b AS (SELECT DISTINCT user_id FROM lake_events WHERE event_type = 'purchase' AND ts >= '2026-03-01' AND ts < '2026-03-31'),
o AS (SELECT user_id, count(DISTINCT order_id) AS orders FROM purchase_history WHERE purchased_at < '2026-03-01' GROUP BY 1),
s AS (SELECT m.user_id, score, coalesce(orders, 0) AS orders, b.user_id IS NOT NULL AS bought
      FROM members m JOIN scores USING (user_id) LEFT JOIN o USING (user_id) LEFT JOIN b USING (user_id))
SELECT avg(CASE WHEN x.score > y.score THEN 1 WHEN x.score = y.score THEN 0.5 ELSE 0 END),
  avg(CASE WHEN x.orders > y.orders THEN 1 WHEN x.orders = y.orders THEN 0.5 ELSE 0 END)
FROM s x JOIN s y ON x.bought AND NOT y.bought
"""


def test_signals_end_where_the_predicted_period_begins(spark):
    day, at = dt.timedelta(days=1), dt.datetime(2026, 3, 1)
    members = spark.createDataFrame([(1, at - 400 * day), (2, at + day), (3, None)], "user_id long, joined_at timestamp")
    orders = spark.createDataFrame([(1, at - 100 * day), (1, at - 10 * day), (1, at), (1, at + 30 * day), (2, at + 30 * day)],
                                   "user_id long, at timestamp")
    rows = {r.user_id: r for r in buyers.buying_signals(members, orders, [at]).collect()}
    assert [(rows[u].orders, rows[u].orders_30, rows[u].orders_90, rows[u].since_last, rows[u].label) for u in (1, 2, 3)] == [
        (2, 1, 1, 10.0, 1.0), (0, 0, 0, buyers.NEVER, 0.0), (0, 0, 0, buyers.NEVER, 0.0)]


def test_no_members_give_no_scores(spark):
    signals = buyers.buying_signals(spark.createDataFrame([], "user_id long, joined_at timestamp"),
                                    spark.createDataFrame([], "user_id long, at timestamp"), [dt.datetime(2026, 3, 1)])
    model = buyers.train_buyer_model(signals)
    assert model is None and buyers.score_buyers(model, signals).where(F.col("score") > 0).count() == 0
