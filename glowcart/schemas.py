"""Declared schemas of the shop's tables, used wherever a reader must not infer one (streams)."""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType, MapType,
    StringType, StructField, StructType, TimestampType,
)

MONEY = DecimalType(18, 2)

BUS_MESSAGES = StructType([
    StructField("seq_no", LongType()), StructField("stream", StringType()),
    StructField("shard", IntegerType()), StructField("msg_key", StringType()),
    StructField("payload", StringType()), StructField("arrived_at", TimestampType()),
])

LAKE_EVENTS = StructType([
    StructField("event_id", LongType()), StructField("ts", TimestampType()),
    StructField("user_id", LongType()), StructField("session_id", StringType()),
    StructField("event_type", StringType()), StructField("item_id", LongType()),
    StructField("qty", IntegerType()), StructField("amount", MONEY),
    StructField("device", StringType()), StructField("props", MapType(StringType(), StringType())),
    StructField("received_at", TimestampType()), StructField("day", DateType()),
])

MEMBERS = StructType([
    StructField("user_id", LongType()), StructField("nickname", StringType()),
    StructField("joined_at", TimestampType()), StructField("grade", StringType()),
    StructField("gender", StringType()), StructField("birth_year", IntegerType()),
    StructField("skin_type", StringType()), StructField("skin_concerns", ArrayType(StringType())),
    StructField("region", StringType()), StructField("marketing_opt_in", BooleanType()),
    StructField("updated_at", TimestampType()),
])

MEMBER_CHANGES = StructType([
    StructField("change_id", LongType()), StructField("user_id", LongType()),
    StructField("op", StringType()), StructField("changed_at", TimestampType()),
    StructField("grade", StringType()), StructField("skin_type", StringType()),
    StructField("region", StringType()), StructField("marketing_opt_in", BooleanType()),
])

PRODUCTS = StructType([
    StructField("item_id", LongType()), StructField("sku", StringType()),
    StructField("name", StringType()), StructField("brand", StringType()),
    StructField("category", StringType()), StructField("subcategory", StringType()),
    StructField("price", MONEY), StructField("sale_price", MONEY),
    StructField("launched_at", TimestampType()), StructField("tags", ArrayType(StringType())),
    StructField("description", StringType()), StructField("is_active", BooleanType()),
])

ACCESS_LOGS = StructType([
    StructField("log_id", LongType()), StructField("ts", TimestampType()),
    StructField("host", StringType()), StructField("service", StringType()),
    StructField("level", StringType()), StructField("trace_id", StringType()),
    StructField("line", StringType()),
])

METRIC_SAMPLES = StructType([
    StructField("series", StringType()), StructField("instance", StringType()),
    StructField("kind", StringType()), StructField("ts", TimestampType()),
    StructField("value", DoubleType()),
])

LOAD_REQUESTS = StructType([
    StructField("run_id", LongType()), StructField("ts", TimestampType()),
    StructField("vu", IntegerType()), StructField("iteration", LongType()),
    StructField("method", StringType()), StructField("url", StringType()),
    StructField("name", StringType()), StructField("status", IntegerType()),
    StructField("duration_ms", DoubleType()), StructField("failed", BooleanType()),
    StructField("bytes_received", LongType()),
])

SEARCH_REQUESTS = StructType([
    StructField("query_id", LongType()), StructField("issued_at", TimestampType()),
    StructField("text", StringType()), StructField("match_mode", StringType()),
    StructField("k", IntegerType()),
])

TABLES = {
    "bus_messages": BUS_MESSAGES, "lake_events": LAKE_EVENTS, "members": MEMBERS,
    "member_changes": MEMBER_CHANGES, "products": PRODUCTS, "access_logs": ACCESS_LOGS,
    "metric_samples": METRIC_SAMPLES, "load_requests": LOAD_REQUESTS,
    "search_requests": SEARCH_REQUESTS,
}
