"""Behaviour-event preparation: deduplication, enrichment, selection and per-member ordering."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glowcart.functions.columns import clean_text

LAKE_COLUMNS = ["event_id", "ts", "user_id", "session_id", "event_type", "item_id", "qty", "amount",
                "device", "props", "received_at", "day"]

# Tie-break order among copies of one event: earliest landing first, then the event's own fields.
DEDUPE_ORDER = ["received_at", "ts", "user_id", "session_id", "event_type", "item_id", "qty", "amount", "device"]


def dedupe_events(events: DataFrame) -> DataFrame:
    """Keep one row per ``event_id``: the earliest landed copy, ties broken by the event's fields.

    One shuffle on ``event_id``; the ``row_number() = 1`` filter becomes a partial group limit, so
    each map task already forwards a single copy per event id. Running it on its own output is a
    no-op because every event id is then unique.
    """
    w = Window.partitionBy("event_id").orderBy(*[F.col(c).asc_nulls_first() for c in DEDUPE_ORDER])
    return (events.withColumn("_copy", F.row_number().over(w))
            .where(F.col("_copy") == 1)
            .drop("_copy"))


DEDUPE_EVENTS_SQL = """
SELECT event_id, ts, user_id, session_id, event_type, item_id, qty, amount, device, props, received_at, day
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS FIRST, ts NULLS FIRST,
    user_id NULLS FIRST, session_id NULLS FIRST, event_type NULLS FIRST, item_id NULLS FIRST,
    qty NULLS FIRST, amount NULLS FIRST, device NULLS FIRST) AS rn
  FROM lake_events) WHERE rn = 1
"""


def member_attributes(members: DataFrame) -> DataFrame:
    """Member columns used to enrich events, with grade and skin type normalised."""
    return members.select("user_id", clean_text("grade").alias("grade"),
                          clean_text("skin_type").alias("skin_type"), "region")


def product_attributes(products: DataFrame) -> DataFrame:
    """Product columns used to enrich events, with brand normalised."""
    return products.select("item_id", clean_text("brand").alias("brand"), "category", "price")


def enrich_events(events: DataFrame, members: DataFrame, products: DataFrame) -> DataFrame:
    """Attach member and product attributes to every event, keeping events that match neither.

    Both dimensions are keyed uniquely, so left joins never multiply events. Spark broadcasts a
    dimension when its pruned size is under the broadcast threshold and otherwise shuffles; with
    adaptive execution a hot key (a bestseller) is split across tasks.
    """
    ev = events.select("event_id", "ts", "day", "user_id", "event_type", "item_id", "amount")
    return (ev.join(member_attributes(members), "user_id", "left")
            .join(product_attributes(products), "item_id", "left")
            .select("event_id", "ts", "day", "user_id", "event_type", "item_id", "amount",
                    "grade", "skin_type", "region", "brand", "category", "price"))


ENRICH_EVENTS_SQL = """
SELECT e.event_id, e.ts, e.day, e.user_id, e.event_type, e.item_id, e.amount,
  lower(trim(m.grade)) AS grade, lower(trim(m.skin_type)) AS skin_type, m.region,
  lower(trim(p.brand)) AS brand, p.category, p.price
FROM lake_events e LEFT JOIN members m ON e.user_id = m.user_id
LEFT JOIN products p ON e.item_id = p.item_id
"""


def filter_logs(events: DataFrame, start, end, user_id: int | None = None,
                event_types: Iterable[str] | None = None, predicate: Column | None = None) -> DataFrame:
    """Rows with ``start <= ts < end`` that match the member, the event types and any extra predicate.

    The conditions are plain comparisons, so the Parquet scan receives them as pushed filters.
    """
    cond = (F.col("ts") >= F.lit(start).cast("timestamp")) & (F.col("ts") < F.lit(end).cast("timestamp"))
    if user_id is not None:
        cond = cond & (F.col("user_id") == F.lit(user_id))
    if event_types is not None:
        cond = cond & F.col("event_type").isin(list(event_types))
    if predicate is not None:
        cond = cond & predicate
    return events.where(cond)


# Width of the time slices that split one key's events, so a very busy key spreads over many tasks.
SLICE_MICROS = 60 * 1_000_000


def _slice(ts: str = "ts") -> F.Column:
    return F.floor(F.unix_micros(ts) / F.lit(SLICE_MICROS)).cast("bigint")


def order_by_key(events: DataFrame, key: str = "user_id") -> DataFrame:
    """Number each key's events from 1 in ``(ts, event_id)`` order; events without a key are left out.

    Input is expected to be deduplicated. The numbering never sorts a whole key in one task: rows
    are grouped by (key, one-minute slice), each slice's row count becomes the offset of the
    slices after it (a running sum over the small table of slice counts), and rows are numbered
    within their slice and shifted by its offset. A key holding a third of all events is spread
    over as many tasks as it has busy minutes.
    """
    rows = events.where(F.col(key).isNotNull()).select("event_id", key, "ts", _slice().alias("_slice"))
    within = Window.partitionBy(key, "_slice").orderBy("ts", "event_id")
    # Counts come from the same windowed rows, so both branches share one shuffle of the input.
    numbered = (rows.withColumn("_rn", F.row_number().over(within))
                .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key, "_slice"))))
    before = Window.partitionBy(key).orderBy(F.col("_slice").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (numbered.where(F.col("_rn") == 1)
               .select(key, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    return (numbered.join(offsets, [key, "_slice"])
            .select("event_id", key, "ts", (F.col("_offset") + F.col("_rn")).cast("bigint").alias("seq")))


ORDER_BY_KEY_SQL = f"""
WITH d AS ({DEDUPE_EVENTS_SQL})
SELECT event_id, user_id, ts, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id)::BIGINT AS seq
FROM d WHERE user_id IS NOT NULL
"""


def sessionize_events(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each member's events into sessions at gaps longer than ``gap_minutes``.

    Like :func:`order_by_key`, the work is sliced by (member, minute), so no task sorts a whole
    member. Within a slice, ``lag`` marks the rows that open a session. The first row of a slice
    compares with the last event of the member's previous busy slice, taken from a per-slice
    summary. A running sum of the summary's session starts gives each slice's session offset.
    Sessions are then summed by (member, session number) with partial aggregation.
    """
    gap = gap_minutes * 60 * 1_000_000
    rows = (events.where(F.col("user_id").isNotNull())
            .select("user_id", "ts", "event_id", "event_type", _slice().alias("_slice")))
    within = Window.partitionBy("user_id", "_slice").orderBy("ts", "event_id")
    def is_gap(later: str, earlier: str) -> F.Column:
        return F.col(earlier).isNull() | ((F.unix_micros(later) - F.unix_micros(earlier)) > gap)

    # _inner: 1 or 0 for rows after the first of their slice, null for the first row.
    marked = rows.withColumn("_prev", F.lag("ts").over(within))
    marked = marked.withColumn("_inner", F.when(F.col("_prev").isNotNull(), is_gap("ts", "_prev").cast("int")))
    summary = (marked.groupBy("user_id", "_slice")
               .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"),
                    F.sum(F.coalesce("_inner", F.lit(0))).alias("_starts_inside")))
    by_slice = Window.partitionBy("user_id").orderBy(F.col("_slice").asc_nulls_first())
    summary = summary.withColumn("_prev_last", F.lag("_last").over(by_slice))
    summary = summary.withColumn("_opens", is_gap("_first", "_prev_last").cast("int"))
    starts = F.col("_opens") + F.col("_starts_inside")
    summary = summary.select("user_id", "_slice", "_opens",
                             F.coalesce(F.sum(starts).over(by_slice.rowsBetween(Window.unboundedPreceding, -1)),
                                        F.lit(0)).alias("_base"))
    numbered = (marked.join(summary, ["user_id", "_slice"])
                .withColumn("_new", F.coalesce("_inner", F.col("_opens")))
                .withColumn("_session", F.col("_base") + F.sum("_new").over(
                    within.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy("user_id", "_session")
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("event_type") == "purchase").alias("purchases"))
            .drop("_session"))


SESSIONIZE_EVENTS_SQL = f"""
WITH d AS ({DEDUPE_EVENTS_SQL}),
m AS (SELECT user_id, ts, event_type, event_id,
        CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) IS NULL
               OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) > INTERVAL 30 MINUTE
             THEN 1 ELSE 0 END AS new_session
      FROM d WHERE user_id IS NOT NULL),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY ts, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM m)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS events,
  count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases
FROM s GROUP BY user_id, sid
"""


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Rows and distinct events per lake day and landing-delay bucket."""
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    minute, hour, day = 60_000_000, 3_600_000_000, 86_400_000_000
    bucket = (F.when(delay < 0, "negative").when(delay < minute, "under_1m")
              .when(delay < hour, "under_1h").when(delay < day, "under_1d").otherwise("later"))
    return (events.select("day", "event_id", bucket.alias("bucket"))
            .groupBy("day", "bucket")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("event_id").alias("events")))


LATE_ARRIVAL_REPORT_SQL = """
SELECT day, bucket, count(*)::BIGINT AS rows, count(DISTINCT event_id)::BIGINT AS events
FROM (SELECT day, event_id, CASE
    WHEN received_at < ts THEN 'negative'
    WHEN received_at - ts < INTERVAL 1 MINUTE THEN 'under_1m'
    WHEN received_at - ts < INTERVAL 1 HOUR THEN 'under_1h'
    WHEN received_at - ts < INTERVAL 1 DAY THEN 'under_1d'
    ELSE 'later' END AS bucket FROM lake_events)
GROUP BY day, bucket
"""


def late_days(events: DataFrame, as_of, batch_delay_hours: int = 25) -> DataFrame:
    """Days with rows that landed after the day's batch ran (at day + ``batch_delay_hours``).

    Only rows landed by ``as_of`` count. Output: day, late_rows, late_events.
    """
    batch_time = F.timestamp_micros(F.unix_micros(F.col("day").cast("timestamp"))
                                    + F.lit(batch_delay_hours * 3_600_000_000))
    return (events.where(F.col("received_at") <= F.lit(as_of).cast("timestamp"))
            .where(F.col("received_at") > batch_time)
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("late_rows"), F.count_distinct("event_id").alias("late_events")))


FILTER_LOGS_SQL = """
WITH u AS (SELECT user_id FROM lake_events WHERE user_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT * FROM lake_events
WHERE ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-15 00:00:00+00'
  AND user_id = (SELECT user_id FROM u) AND event_type IN ('click', 'view')
"""

SCAN_DAYS_SQL = "SELECT * FROM lake_events WHERE day >= DATE '2026-03-08' AND day < DATE '2026-03-15'"

LATE_DAY_BACKFILL_SQL = """
SELECT day, count(*)::BIGINT AS late_rows, count(DISTINCT event_id)::BIGINT AS late_events
FROM lake_events
WHERE received_at <= (SELECT max(received_at) FROM lake_events)
  AND received_at > CAST(day AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 25 HOUR
GROUP BY day
"""
