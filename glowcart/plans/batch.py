"""Batch report and recommendation jobs over a folder of the shop's tables.

Each job has the signature ``(spark, folder) -> DataFrame``: it reads the tables it needs from
``folder`` and composes the operators; nothing runs until the caller triggers an action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.operators import audience, events as ev, mart, paths, recommend
from glowcart.sources.tables import read_table


def _lake(spark, folder):
    return read_table(spark, folder, "lake_events")


def _deduped(spark, folder):
    return ev.dedupe_events(_lake(spark, folder))


def _interactions(spark, folder):
    return recommend.build_interactions(_deduped(spark, folder))


def dedupe_lake_events(spark: SparkSession, folder: str) -> DataFrame:
    return _deduped(spark, folder)


def enrich_lake_events(spark: SparkSession, folder: str) -> DataFrame:
    return ev.enrich_events(_lake(spark, folder), read_table(spark, folder, "members"),
                            read_table(spark, folder, "products"))


def order_lake_events_by_member(spark: SparkSession, folder: str) -> DataFrame:
    return ev.order_by_key(_deduped(spark, folder), "user_id")


def sessionize_lake_events(spark: SparkSession, folder: str) -> DataFrame:
    return ev.sessionize_events(_deduped(spark, folder))


def lake_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return ev.late_arrival_report(_lake(spark, folder))


def member_clicks_in_period(spark: SparkSession, folder: str, user_id: int | None = None,
                            start="2026-03-01 00:00:00", end="2026-03-15 00:00:00",
                            event_types=("click", "view")) -> DataFrame:
    """One member's clicks and views in a half-open period (the busiest member by default)."""
    lake = _lake(spark, folder)
    if user_id is None:
        top = (lake.where(F.col("user_id").isNotNull()).groupBy("user_id").count()
               .orderBy(F.col("count").desc(), F.col("user_id").asc()).limit(1).collect())
        user_id = top[0]["user_id"] if top else -1
    return ev.filter_logs(lake, start, end, user_id, event_types)


def lake_days_in_range(spark: SparkSession, folder: str, start="2026-03-08", end="2026-03-15") -> DataFrame:
    from glowcart.sources.tables import scan_days, table_path
    return scan_days(spark, table_path(folder, "lake_events"), start, end)


def daily_active_members(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    return audience.daily_active_users(_lake(spark, folder), tz)


def approx_daily_active_members(spark: SparkSession, folder: str) -> DataFrame:
    return audience.approx_daily_active_users(_lake(spark, folder))


def peak_hour_members(spark: SparkSession, folder: str) -> DataFrame:
    return audience.peak_active_users(_lake(spark, folder))


def member_stickiness(spark: SparkSession, folder: str) -> DataFrame:
    return audience.active_user_stickiness(_lake(spark, folder))


def top_search_texts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return audience.top_values(_lake(spark, folder), k)


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return audience.conversion_funnel(_deduped(spark, folder))


def member_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return audience.member_activity_summary(_deduped(spark, folder), read_table(spark, folder, "members"))


def recommendation_referrals(spark: SparkSession, folder: str) -> DataFrame:
    return audience.rec_referral_report(_deduped(spark, folder))


def experiment_arms(spark: SparkSession, folder: str) -> DataFrame:
    return audience.experiment_comparison(_deduped(spark, folder))


def campaign_audience(spark: SparkSession, folder: str, grades=("gold", "vip"), category: str = "skincare",
                      end="2026-03-31 00:00:00", days: int = 7) -> DataFrame:
    return audience.build_audience(_lake(spark, folder), read_table(spark, folder, "members"),
                                   read_table(spark, folder, "products"), grades, category, end, days)


def category_brand_mart(spark: SparkSession, folder: str) -> DataFrame:
    facts = ev.enrich_events(_deduped(spark, folder), read_table(spark, folder, "members"),
                             read_table(spark, folder, "products"))
    return mart.daily_mart(facts)


def member_item_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return _interactions(spark, folder)


def popular_products(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return recommend.popular_items(_interactions(spark, folder), n)


def popular_unbought_candidates(spark: SparkSession, folder: str) -> DataFrame:
    inter = _interactions(spark, folder)
    popular = recommend.popular_list(inter, 100)
    users = inter.select("user_id").distinct()
    return recommend.exclude_purchased(recommend.popular_candidates(users, popular),
                                       recommend.purchased_pairs(_lake(spark, folder)))


def brand_affinity_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship list: each member's next ten products from their favourite brands."""
    return recommend.recommend_affinity(_interactions(spark, folder), read_table(spark, folder, "products"),
                                        recommend.purchased_pairs(_lake(spark, folder)))


def full_member_lists(spark: SparkSession, folder: str) -> DataFrame:
    inter = _interactions(spark, folder)
    purchases = recommend.purchased_pairs(_lake(spark, folder))
    personal = recommend.recommend_affinity(inter, read_table(spark, folder, "products"), purchases)
    return recommend.fill_cold_start(personal, read_table(spark, folder, "members"),
                                     recommend.popular_list(inter, 100), purchases)


def frequent_item_paths(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return paths.session_item_paths(_deduped(spark, folder), k)
