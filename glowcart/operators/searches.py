"""Shop search: which terms lead to clicks and purchases, and which lead nowhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowcart import sql_common
from glowcart.functions.carry import carry_latest
from glowcart.functions.columns import clean_text


def search_steps(events: DataFrame) -> DataFrame:
    """The searches, clicks and purchases among deduplicated ``events``, with only what their outcome depends on."""
    term = F.when(F.col("event_type") == "search", clean_text(F.try_element_at("props", F.lit("query"))))
    return events.where(F.col("event_type").isin("search", "click", "purchase")).select(
        "session_id", "ts", "event_id", "event_type", term.alias("term"))


def search_outcomes(steps: DataFrame) -> DataFrame:
    """Per search term: its searches, and how many were followed by a click or a purchase.

    Clicks and purchases count for the last search before them in their session, in (ts, event_id) order. A search
    without a term has no row, but ends the search before it. Takes the rows of :func:`search_steps`.
    """
    search = F.when(F.col("event_type") == "search", F.col("event_id"))
    following = carry_latest(steps, "session_id", ["ts", "event_id"], search, "search_id").where(F.col("search_id").isNotNull())
    per_search = following.groupBy("search_id").agg(
        F.max("term").alias("term"), F.bool_or(F.col("event_type") == "click").alias("clicked"),
        F.bool_or(F.col("event_type") == "purchase").alias("bought"))
    return (per_search.where(F.col("term") != "").groupBy("term")
            .agg(F.count("*").alias("searches"), F.count_if("clicked").alias("clicked"), F.count_if("bought").alias("bought"))
            .withColumns({"click_share": F.col("clicked") / F.col("searches"), "buy_share": F.col("bought") / F.col("searches")}))


SEARCH_OUTCOMES_SQL = f"""
WITH e AS ({sql_common.DEDUPED_EVENTS}),
s AS (SELECT session_id, ts, event_id, lower(trim(props['query'])) AS term,
        lead((ts, event_id)) OVER (PARTITION BY session_id ORDER BY ts, event_id) AS next
      FROM e WHERE event_type = 'search'),
o AS (SELECT s.event_id, s.term, coalesce(bool_or(e.event_type = 'click'), false) AS clicked,
        coalesce(bool_or(e.event_type = 'purchase'), false) AS bought
      FROM s LEFT JOIN e ON e.session_id = s.session_id AND (e.ts, e.event_id) > (s.ts, s.event_id)
        AND (s.next IS NULL OR (e.ts, e.event_id) < s.next)
      GROUP BY 1, 2)
SELECT term, count(*)::BIGINT AS searches, count(*) FILTER (WHERE clicked)::BIGINT AS clicked,
  count(*) FILTER (WHERE bought)::BIGINT AS bought, count(*) FILTER (WHERE clicked) / count(*) AS click_share,
  count(*) FILTER (WHERE bought) / count(*) AS buy_share
FROM o WHERE term <> '' GROUP BY 1
"""
