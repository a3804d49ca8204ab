"""Reference SQL fragments shared by the per-query reference statements (DuckDB dialect).

The statements state what the queries return over tables registered under their own names;
tests compare each Spark query with its statement.
"""

DEDUPED_EVENTS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS FIRST, ts NULLS FIRST,
    user_id NULLS FIRST, session_id NULLS FIRST, event_type NULLS FIRST, item_id NULLS FIRST,
    qty NULLS FIRST, amount NULLS FIRST, device NULLS FIRST) AS rn
  FROM lake_events) WHERE rn = 1
"""

INTERACTIONS = f"""
SELECT user_id, item_id, sum(CASE event_type WHEN 'view' THEN 1 WHEN 'click' THEN 2 WHEN 'purchase' THEN 5 END)::BIGINT AS weight
FROM ({DEDUPED_EVENTS})
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND event_type IN ('view', 'click', 'purchase')
GROUP BY 1, 2
"""

POPULAR = f"""
SELECT item_id, score, rank FROM (
  SELECT item_id, sum(weight)::BIGINT AS score,
         row_number() OVER (ORDER BY sum(weight) DESC, item_id)::INTEGER AS rank
  FROM ({INTERACTIONS}) GROUP BY item_id) WHERE rank <= 100
"""

PURCHASES = """
SELECT DISTINCT user_id, item_id FROM lake_events
WHERE event_type = 'purchase' AND user_id IS NOT NULL AND item_id IS NOT NULL
"""

AFFINITY = f"""
WITH i AS ({INTERACTIONS}),
b AS (SELECT item_id, lower(trim(brand)) AS brand FROM products WHERE brand IS NOT NULL),
w AS (SELECT i.user_id, i.item_id, i.weight, b.brand FROM i JOIN b USING (item_id)),
ub AS (SELECT user_id, brand, sum(weight) AS bw,
         row_number() OVER (PARTITION BY user_id ORDER BY sum(weight) DESC, brand) AS r
       FROM w GROUP BY 1, 2),
bi AS (SELECT item_id, brand, sum(weight) AS iw,
         row_number() OVER (PARTITION BY brand ORDER BY sum(weight) DESC, item_id) AS r
       FROM w GROUP BY 1, 2),
c AS (SELECT ub.user_id, bi.item_id, (ub.bw * bi.iw)::BIGINT AS score
      FROM ub JOIN bi ON ub.brand = bi.brand WHERE ub.r <= 5 AND bi.r <= 50),
k AS (SELECT * FROM c WHERE NOT EXISTS (
        SELECT 1 FROM ({PURCHASES}) p WHERE p.user_id = c.user_id AND p.item_id = c.item_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM k)
SELECT user_id, item_id, score, rank::INTEGER AS rank FROM r WHERE rank <= 10
"""
