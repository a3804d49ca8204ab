"""Audience and engagement reports over the event lake: active members, funnels and experiments."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glowcart.functions.columns import clean_text, top_per_group


def _local_day(tz: str):
    if tz.upper() == "UTC":
        return F.to_date("ts")
    return F.to_date(F.from_utc_timestamp("ts", tz))


def daily_active_users(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct members with any event per day of ``tz``; guests do not count.

    The aggregate keys on (day, user) first, so the partial aggregation removes repeats before the
    shuffle and a hot day is spread over all tasks.
    """
    return (events.where(F.col("user_id").isNotNull())
            .select(_local_day(tz).alias("day"), "user_id")
            .groupBy("day").agg(F.count_distinct("user_id").alias("users")))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT user_id)::BIGINT AS users
FROM lake_events WHERE user_id IS NOT NULL GROUP BY 1
"""


def approx_daily_active_users(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Daily distinct members estimated with mergeable HyperLogLog sketches.

    Each task keeps one sketch of at most 2^lg_k registers per day, whatever the day's volume;
    lg_k = 14 gives a relative standard error near 0.8%, so estimates stay well within 5%.
    """
    sketches = (events.where(F.col("user_id").isNotNull())
                .groupBy(F.to_date("ts").alias("day"))
                .agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch")))
    return sketches.select("day", F.hll_sketch_estimate("sketch").cast("bigint").alias("users"))


def peak_active_users(events: DataFrame, width_seconds: int = 3600) -> DataFrame:
    """Each UTC day's window with the most distinct members, and its share of the day's DAU."""
    from glowcart.functions.columns import bucket_start

    members = events.where(F.col("user_id").isNotNull()).select(
        F.to_date("ts").alias("day"), bucket_start("ts", width_seconds).alias("start"), "user_id")
    per_window = members.groupBy("day", "start").agg(F.count_distinct("user_id").alias("users"))
    peak = top_per_group(per_window, ["day"], [F.col("users").desc(), F.col("start").asc()], 1).drop("rank")
    dau = members.groupBy("day").agg(F.count_distinct("user_id").alias("dau"))
    return (peak.join(dau, "day")
            .select("day", "start", "users", (F.col("users") / F.col("dau")).alias("share")))


PEAK_ACTIVE_USERS_SQL = """
WITH m AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
                  date_trunc('hour', ts AT TIME ZONE 'UTC') AS start, user_id
           FROM lake_events WHERE user_id IS NOT NULL),
w AS (SELECT day, start, count(DISTINCT user_id) AS users FROM m GROUP BY 1, 2),
p AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY users DESC, start) AS rn FROM w),
d AS (SELECT day, count(DISTINCT user_id) AS dau FROM m GROUP BY 1)
SELECT p.day, p.start, p.users::BIGINT AS users, p.users / d.dau AS share
FROM p JOIN d USING (day) WHERE rn = 1
"""


def active_user_stickiness(events: DataFrame, window_days: int = 30) -> DataFrame:
    """Daily active, trailing ``window_days``-day active members and their ratio.

    Every (user, day) pair is fanned out to the ``window_days`` days whose trailing window holds
    it; the fan-out is a fixed factor, and distinct users are then counted per day with partial
    aggregation. Only days with member activity are reported.
    """
    user_days = (events.where(F.col("user_id").isNotNull())
                 .select(F.to_date("ts").alias("active_day"), "user_id").distinct())
    active_days = user_days.select(F.col("active_day").alias("day")).distinct()
    dau = user_days.groupBy(F.col("active_day").alias("day")).agg(F.count(F.lit(1)).alias("dau"))
    spread = user_days.select(
        "user_id", F.explode(F.sequence(F.col("active_day"), F.date_add("active_day", window_days - 1))).alias("day"))
    mau = (spread.join(active_days, "day", "left_semi")
           .groupBy("day").agg(F.count_distinct("user_id").alias("mau")))
    return (dau.join(mau, "day")
            .select("day", F.col("dau").cast("bigint"), F.col("mau").cast("bigint"),
                    (F.col("dau") / F.col("mau")).alias("stickiness")))


ACTIVE_USER_STICKINESS_SQL = """
WITH ud AS (SELECT DISTINCT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS d, user_id FROM lake_events WHERE user_id IS NOT NULL),
days AS (SELECT DISTINCT d FROM ud)
SELECT days.d AS day,
  (SELECT count(DISTINCT user_id) FROM ud WHERE ud.d = days.d)::BIGINT AS dau,
  (SELECT count(DISTINCT user_id) FROM ud WHERE ud.d BETWEEN days.d - INTERVAL 29 DAY AND days.d)::BIGINT AS mau,
  (SELECT count(DISTINCT user_id) FROM ud WHERE ud.d = days.d)
   / (SELECT count(DISTINCT user_id) FROM ud WHERE ud.d BETWEEN days.d - INTERVAL 29 DAY AND days.d) AS stickiness
FROM days
"""


def top_values(events: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent search texts per day, trimmed and lower-cased, top ``k`` per day."""
    value = clean_text(F.col("props").getItem("query"))
    counts = (events.where(F.col("event_type") == "search")
              .select("day", value.alias("value"))
              .where(F.col("value").isNotNull() & (F.col("value") != ""))
              .groupBy("day", "value").agg(F.count(F.lit(1)).alias("events")))
    return top_per_group(counts, ["day"], [F.col("events").desc(), F.col("value").asc()], k) \
        .withColumn("rank", F.col("rank").cast("int"))


TOP_VALUES_SQL = """
WITH v AS (SELECT day, lower(trim(props['query'])) AS value FROM lake_events WHERE event_type = 'search'),
c AS (SELECT day, value, count(*)::BIGINT AS events FROM v WHERE value IS NOT NULL AND value <> '' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY events DESC, value COLLATE "C") AS rank FROM c)
SELECT day, value, events, rank::INTEGER AS rank FROM r WHERE rank <= 10
"""


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Per day (of each session's first event): sessions and those that viewed, carted and bought.

    Sessions are reduced to one row with type flags first (one shuffle on session), then counted
    per day; the session aggregate is partial, so a long session never gathers in one task.
    """
    sessions = (events.groupBy("session_id")
                .agg(F.min("ts").alias("first_ts"),
                     F.max(F.when(F.col("event_type") == "view", 1).otherwise(0)).alias("v"),
                     F.max(F.when(F.col("event_type") == "cart", 1).otherwise(0)).alias("c"),
                     F.max(F.when(F.col("event_type") == "purchase", 1).otherwise(0)).alias("p")))
    daily = (sessions.groupBy(F.to_date("first_ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("sessions"), F.sum("v").cast("bigint").alias("view_sessions"),
                  F.sum("c").cast("bigint").alias("cart_sessions"), F.sum("p").cast("bigint").alias("purchase_sessions")))
    return daily.select(
        "day", "sessions", "view_sessions", "cart_sessions", "purchase_sessions",
        F.when(F.col("view_sessions") > 0, F.col("cart_sessions") / F.col("view_sessions")).alias("view_to_cart"),
        F.when(F.col("cart_sessions") > 0, F.col("purchase_sessions") / F.col("cart_sessions")).alias("cart_to_purchase"))


def member_activity_summary(events: DataFrame, members: DataFrame) -> DataFrame:
    """One profile per member: event and purchase counts, revenue, first and last activity.

    Events are aggregated per user before the join, so the join sees one row per active member.
    """
    activity = (events.where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("events"),
                     F.count_if(F.col("event_type") == "purchase").alias("purchases"),
                     F.sum(F.when(F.col("event_type") == "purchase", F.col("amount"))).alias("revenue"),
                     F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")))
    return (members.select("user_id", clean_text("grade").alias("grade"))
            .join(activity, "user_id", "left")
            .select("user_id", "grade",
                    F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                    F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
                    F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("revenue"),
                    "first_seen", "last_seen"))


def rec_referral_report(events: DataFrame) -> DataFrame:
    """Clicks, carts, purchases and buyers per day and recommendation slot position."""
    pos_text = F.trim(F.col("props").getItem("pos"))
    rec = (events.where((F.col("props").getItem("ref") == "rec") & pos_text.rlike(r"^[0-9]+$"))
           .select("day", F.col("props").getItem("pos").cast("int").alias("pos"), "event_type", "user_id"))
    return (rec.groupBy("day", "pos")
            .agg(F.count_if(F.col("event_type") == "click").alias("clicks"),
                 F.count_if(F.col("event_type") == "cart").alias("carts"),
                 F.count_if(F.col("event_type") == "purchase").alias("purchases"),
                 F.count_distinct(F.when(F.col("event_type") == "purchase", F.col("user_id"))).alias("buyers")))


def experiment_comparison(events: DataFrame) -> DataFrame:
    """Sessions, buying sessions and conversion per experiment arm.

    A session's arm comes from its earliest event carrying one; ``min_by`` with a struct key is a
    partial aggregate, so no session is ever gathered whole.
    """
    arm = F.col("props").getItem("exp")
    sessions = (events.groupBy("session_id")
                .agg(F.min_by(F.when(arm.isNotNull(), arm),
                              F.when(arm.isNotNull(), F.struct("ts", "event_id"))).alias("arm"),
                     F.max(F.when(F.col("event_type") == "purchase", 1).otherwise(0)).alias("bought")))
    return (sessions.where(F.col("arm").isNotNull())
            .groupBy("arm")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("bought").cast("bigint").alias("buying_sessions"))
            .withColumn("conversion", F.col("buying_sessions") / F.col("sessions")))


def build_audience(events: DataFrame, members: DataFrame, products: DataFrame, grades: Iterable[str],
                   category: str, end, days: int = 7) -> DataFrame:
    """Opted-in members of the given grades who bought in ``category`` within ``days`` before ``end``."""
    grades = [g.strip().lower() for g in grades]
    end_ts = F.lit(end).cast("timestamp")
    start_ts = F.timestamp_micros(F.unix_micros(end_ts) - F.lit(days * 86_400_000_000))
    items = products.where(F.col("category") == category).select("item_id")
    buys = (events.where((F.col("event_type") == "purchase") & (F.col("ts") >= start_ts) & (F.col("ts") < end_ts))
            .select("user_id", "item_id", "event_id", "ts")
            .join(items, "item_id", "left_semi"))
    eligible = members.where((F.col("marketing_opt_in") == F.lit(True)) & clean_text("grade").isin(grades)) \
        .select("user_id")
    return (buys.join(eligible, "user_id", "left_semi")
            .groupBy("user_id")
            .agg(F.count_distinct("event_id").alias("purchases"), F.max("ts").alias("last_purchase_at")))


CONVERSION_FUNNEL_SQL = """
WITH d AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS FIRST, ts NULLS FIRST,
      user_id NULLS FIRST, session_id NULLS FIRST, event_type NULLS FIRST, item_id NULLS FIRST,
      qty NULLS FIRST, amount NULLS FIRST, device NULLS FIRST) AS rn FROM lake_events) WHERE rn = 1),
s AS (SELECT session_id, CAST(min(ts) AT TIME ZONE 'UTC' AS DATE) AS day,
        max(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS v,
        max(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) AS c,
        max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS p
      FROM d GROUP BY session_id)
SELECT day, count(*)::BIGINT AS sessions, sum(v)::BIGINT AS view_sessions, sum(c)::BIGINT AS cart_sessions,
  sum(p)::BIGINT AS purchase_sessions,
  CASE WHEN sum(v) > 0 THEN sum(c) / sum(v) END AS view_to_cart,
  CASE WHEN sum(c) > 0 THEN sum(p) / sum(c) END AS cart_to_purchase
FROM s GROUP BY day
"""

MEMBER_ACTIVITY_SUMMARY_SQL = """
WITH d AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS FIRST, ts NULLS FIRST,
      user_id NULLS FIRST, session_id NULLS FIRST, event_type NULLS FIRST, item_id NULLS FIRST,
      qty NULLS FIRST, amount NULLS FIRST, device NULLS FIRST) AS rn FROM lake_events) WHERE rn = 1),
a AS (SELECT user_id, count(*) AS events, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
        sum(amount) FILTER (WHERE event_type = 'purchase') AS revenue, min(ts) AS first_seen, max(ts) AS last_seen
      FROM d WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT m.user_id, lower(trim(m.grade)) AS grade, coalesce(a.events, 0)::BIGINT AS events,
  coalesce(a.purchases, 0)::BIGINT AS purchases, coalesce(a.revenue, 0)::DECIMAL(28,2) AS revenue,
  a.first_seen, a.last_seen
FROM members m LEFT JOIN a USING (user_id)
"""

REC_REFERRAL_REPORT_SQL = """
WITH d AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS FIRST, ts NULLS FIRST,
      user_id NULLS FIRST, session_id NULLS FIRST, event_type NULLS FIRST, item_id NULLS FIRST,
      qty NULLS FIRST, amount NULLS FIRST, device NULLS FIRST) AS rn FROM lake_events) WHERE rn = 1),
r AS (SELECT day, CAST(trim(props['pos']) AS INTEGER) AS pos, event_type, user_id FROM d
      WHERE props['ref'] = 'rec' AND regexp_full_match(trim(props['pos']), '[0-9]+'))
SELECT day, pos, count(*) FILTER (WHERE event_type = 'click')::BIGINT AS clicks,
  count(*) FILTER (WHERE event_type = 'cart')::BIGINT AS carts,
  count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
  count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase')::BIGINT AS buyers
FROM r GROUP BY day, pos
"""

EXPERIMENT_COMPARISON_SQL = """
WITH d AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS FIRST, ts NULLS FIRST,
      user_id NULLS FIRST, session_id NULLS FIRST, event_type NULLS FIRST, item_id NULLS FIRST,
      qty NULLS FIRST, amount NULLS FIRST, device NULLS FIRST) AS rn FROM lake_events) WHERE rn = 1),
a AS (SELECT session_id, props['exp'] AS arm,
        row_number() OVER (PARTITION BY session_id ORDER BY ts, event_id) AS rn
      FROM d WHERE props['exp'] IS NOT NULL),
b AS (SELECT session_id, max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS bought FROM d GROUP BY 1)
SELECT arm, count(*)::BIGINT AS sessions, sum(bought)::BIGINT AS buying_sessions, sum(bought) / count(*) AS conversion
FROM a JOIN b USING (session_id) WHERE rn = 1 GROUP BY arm
"""

BUILD_AUDIENCE_SQL = """
SELECT e.user_id, count(DISTINCT e.event_id)::BIGINT AS purchases, max(e.ts) AS last_purchase_at
FROM lake_events e
JOIN members m ON m.user_id = e.user_id
JOIN products p ON p.item_id = e.item_id
WHERE e.event_type = 'purchase' AND p.category = 'skincare'
  AND e.ts >= TIMESTAMPTZ '2026-03-24 00:00:00+00' AND e.ts < TIMESTAMPTZ '2026-03-31 00:00:00+00'
  AND m.marketing_opt_in AND lower(trim(m.grade)) IN ('gold', 'vip')
GROUP BY e.user_id
"""
