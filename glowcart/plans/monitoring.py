"""Jobs over bus messages, service logs, monitoring samples and load-test results.

Each job has the signature ``(spark, folder) -> DataFrame`` and reads the shop's tables from
``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.functions.plan import dealt_by_key
from glowcart.operators import logs as lg, messages as msg, metrics as mt
from glowcart.session import scratch_path
from glowcart.sources.tables import read_table


def decoded_bus_messages(spark: SparkSession, folder: str) -> DataFrame:
    return msg.parse_events(read_table(spark, folder, "bus_messages"))


def checked_bus_messages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write valid messages to ``valid`` and rejected ones to ``rejected`` below ``out``, and return both with the reason."""
    out = out or scratch_path(spark, "checked-messages")
    msg.write_checked(msg.check_messages(read_table(spark, folder, "bus_messages")), f"{out}/valid", f"{out}/rejected")
    columns = ["seq_no", "stream", "event_id"]
    valid = spark.read.parquet(f"{out}/valid").select(*columns, F.lit(None).cast("string").alias("reason"))
    return valid.union(spark.read.parquet(f"{out}/rejected").select(*columns, "reason"))


def bus_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    return msg.quarantine_report(read_table(spark, folder, "bus_messages"))


def parsed_service_logs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write parsed lines to ``parsed`` and raw lines that no pattern fits to ``quarantine`` below ``out``; return all as parsed."""
    logs, out = read_table(spark, folder, "access_logs"), out or scratch_path(spark, "service-logs")
    lg.write_parsed_logs(logs, f"{out}/parsed", f"{out}/quarantine")
    fields = spark.read.parquet(f"{out}/parsed")
    unparsed = spark.read.parquet(f"{out}/quarantine").drop("line").withColumn("kind", F.lit("unparsed"))
    return fields.unionByName(unparsed, allowMissingColumns=True)


def service_log_index(spark: SparkSession, folder: str) -> DataFrame:
    return lg.index_logs(dealt_by_key(read_table(spark, folder, "access_logs"), "log_id"))


def dashboard_log_search(spark: SparkSession, folder: str) -> DataFrame:
    postings = service_log_index(spark, folder)
    return lg.search_logs(postings, read_table(spark, folder, "search_requests"))


def hourly_service_errors(spark: SparkSession, folder: str) -> DataFrame:
    return lg.service_error_rate(read_table(spark, folder, "access_logs"))


def hourly_log_histogram(spark: SparkSession, folder: str, width_seconds: int = 3600) -> DataFrame:
    return lg.log_histogram(read_table(spark, folder, "access_logs"), width_seconds)


def hourly_metric_rollup(spark: SparkSession, folder: str, width_seconds: int = 3600) -> DataFrame:
    return mt.metric_rollup(read_table(spark, folder, "metric_samples"), width_seconds)


def counter_rates(spark: SparkSession, folder: str) -> DataFrame:
    return mt.counter_rate(read_table(spark, folder, "metric_samples"))


def load_test_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return mt.load_test_summary(read_table(spark, folder, "load_requests"))


def load_test_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return mt.approx_latency_percentiles(read_table(spark, folder, "load_requests"))


def first_two_runs_compared(spark: SparkSession, folder: str, run_a: int | None = None,
                            run_b: int | None = None) -> DataFrame:
    """Compare two runs; by default the two earliest run ids (baseline first)."""
    requests = read_table(spark, folder, "load_requests")
    if run_a is None or run_b is None:
        runs = [r[0] for r in requests.select("run_id").distinct().orderBy("run_id").limit(2).collect()]
        runs += [None] * (2 - len(runs))
        run_a, run_b = runs[0] if run_a is None else run_a, runs[1] if run_b is None else run_b
    return mt.compare_load_runs(requests, run_a, run_b)


def endpoint_slo_report(spark: SparkSession, folder: str, threshold_ms: float = 200.0) -> DataFrame:
    return mt.endpoint_slo(read_table(spark, folder, "load_requests"), threshold_ms)


def service_log_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return lg.log_patterns(read_table(spark, folder, "access_logs"))


def load_test_capacity(spark: SparkSession, folder: str, peak_users: int = 280_000) -> DataFrame:
    """Each load test against the request rate that ``peak_users`` members at once would need."""
    needed = lg.peak_request_rate(read_table(spark, folder, "access_logs"), peak_users)
    return mt.capacity_check(read_table(spark, folder, "load_requests"), needed)
