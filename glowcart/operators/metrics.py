"""Monitoring series and load-test results: rollups, counter rates, latency summaries and SLOs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glowcart.functions.columns import bucket_start
from glowcart.operators.logs import PARSE_ACCESS_LOGS_SQL


def usable_samples(samples: DataFrame) -> DataFrame:
    """Samples with a real value: null and NaN values are dropped."""
    return samples.where(F.col("value").isNotNull() & ~F.isnan("value"))


def metric_rollup(samples: DataFrame, width_seconds: int = 3600) -> DataFrame:
    """Count, min, max, mean and last value per series, instance and epoch-aligned bucket.

    ``last`` is the value at the greatest ts (greatest value on ties), taken as the maximum of a
    (ts, value) struct, so the whole rollup is one partial aggregation.
    """
    s = usable_samples(samples).select("series", "instance", "ts", "value",
                                       bucket_start("ts", width_seconds).alias("start"))
    return (s.groupBy("series", "instance", "start")
            .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
                 F.avg("value").alias("mean"), F.max(F.struct("ts", "value")).getField("value").alias("last")))


def counter_rate(samples: DataFrame) -> DataFrame:
    """Per-second increase of each counter between consecutive samples; a drop counts as a restart.

    Samples sharing a timestamp collapse to their greatest value first (a partial aggregation),
    then one sorted pass per series and instance computes the rate with ``lag``.
    """
    points = (usable_samples(samples).where(F.col("kind") == "counter")
              .groupBy("series", "instance", "ts").agg(F.max("value").alias("value")))
    w = Window.partitionBy("series", "instance").orderBy("ts")
    prev_v, prev_t = F.lag("value").over(w), F.lag("ts").over(w)
    delta = F.col("value") - F.col("_pv")
    increase = F.when(delta < 0, F.col("value")).otherwise(delta)
    seconds = (F.unix_micros("ts") - F.unix_micros("_pt")) / F.lit(1_000_000.0)
    return (points.select("series", "instance", "ts", "value", prev_v.alias("_pv"), prev_t.alias("_pt"))
            .select("series", "instance", "ts", F.when(F.col("_pv").isNotNull(), increase / seconds).alias("rate")))


def request_failed() -> Column:
    """A request failed when flagged so, or, without a flag, on a timeout (status 0) or status 400+."""
    return F.coalesce(F.col("failed"), (F.col("status") == 0) | (F.col("status") >= 400))


def load_test_summary(requests: DataFrame, width_seconds: int = 60) -> DataFrame:
    """Requests, throughput, error rate and interpolated p50/p95/p99 latency per run, endpoint and minute."""
    r = requests.select("run_id", F.col("name").alias("endpoint"), bucket_start("ts", width_seconds).alias("start"),
                        "duration_ms", request_failed().alias("_failed"))
    agg = (r.groupBy("run_id", "endpoint", "start")
           .agg(F.count(F.lit(1)).alias("requests"), F.count_if("_failed").alias("_errors"),
                F.percentile("duration_ms", [0.5, 0.95, 0.99]).alias("_p")))
    return agg.select("run_id", "endpoint", "start", "requests",
                      (F.col("requests") / F.lit(float(width_seconds))).alias("rps"),
                      (F.col("_errors") / F.col("requests")).alias("error_rate"),
                      F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99"))


def approx_latency_percentiles(requests: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact request counts and approximate p50/p95/p99 latency per run and endpoint.

    ``percentile_approx`` keeps a mergeable quantile summary per group whose rank error is at most
    1/``accuracy`` of the group size, however many requests the group has.
    """
    agg = (requests.groupBy("run_id", F.col("name").alias("endpoint"))
           .agg(F.count(F.lit(1)).alias("requests"),
                F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy).alias("_p")))
    return agg.select("run_id", "endpoint", "requests",
                      F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99"))


def compare_load_runs(requests: DataFrame, run_a: int, run_b: int) -> DataFrame:
    """Whole-run p95 latency and error rate of two runs per named endpoint present in both, with the change."""
    per_run = (requests.where(F.col("run_id").isin(run_a, run_b) & F.col("name").isNotNull())
               .groupBy("run_id", F.col("name").alias("endpoint"))
               .agg(F.percentile("duration_ms", 0.95).alias("p95"),
                    (F.count_if(request_failed()) / F.count(F.lit(1))).alias("error_rate")))
    a = per_run.where(F.col("run_id") == run_a).select("endpoint", F.col("p95").alias("p95_a"),
                                                       F.col("error_rate").alias("error_rate_a"))
    b = per_run.where(F.col("run_id") == run_b).select("endpoint", F.col("p95").alias("p95_b"),
                                                       F.col("error_rate").alias("error_rate_b"))
    return a.join(b, "endpoint").select(
        "endpoint", "p95_a", "p95_b",
        F.when(F.col("p95_a") != 0, F.col("p95_b") / F.col("p95_a") - 1).alias("p95_change"),
        "error_rate_a", "error_rate_b")


def endpoint_slo(requests: DataFrame, threshold_ms: float = 200.0) -> DataFrame:
    """Requests, good requests (not failed and within the latency objective) and their share."""
    good = ~request_failed() & (F.col("duration_ms") <= F.lit(threshold_ms))
    return (requests.groupBy("run_id", F.col("name").alias("endpoint"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(good).alias("good"))
            .withColumn("good_share", F.col("good") / F.col("requests")))


def capacity_check(requests: DataFrame, needed: DataFrame) -> DataFrame:
    """Per load test: the most requests a second over any minute, the run's error rate, and how much of the need that covers.

    ``needed`` is the single row of :func:`glowcart.operators.logs.peak_request_rate`.
    """
    minutes = requests.groupBy("run_id", bucket_start("ts", 60)).agg(
        F.count("*").alias("requests"), F.count_if(request_failed()).alias("errors"))
    runs = minutes.groupBy("run_id").agg((F.max("requests") / 60).alias("tested_rps"),
                                         (F.sum("errors") / F.sum("requests")).alias("error_rate"))
    return (runs.withColumn("needed_rps", needed.scalar())
            .withColumn("coverage", F.col("tested_rps") / F.col("needed_rps")))


# DuckDB's isnan() misses NaNs with the sign bit set, so usable values are also checked by their text.
_USABLE_VALUE_SQL = "value IS NOT NULL AND NOT isnan(value) AND lower(value::VARCHAR) NOT LIKE '%nan%'"

METRIC_ROLLUP_SQL = f"""
SELECT series, instance, date_trunc('hour', ts AT TIME ZONE 'UTC') AS start, count(*)::BIGINT AS n,
  min(value) AS min, max(value) AS max, avg(value) AS mean, arg_max(value, (ts, value)) AS last
FROM metric_samples WHERE {_USABLE_VALUE_SQL} GROUP BY 1, 2, 3
"""

COUNTER_RATE_SQL = f"""
WITH p AS (SELECT series, instance, ts, max(value) AS value FROM metric_samples
           WHERE kind = 'counter' AND {_USABLE_VALUE_SQL} GROUP BY 1, 2, 3),
l AS (SELECT *, lag(value) OVER w AS pv, lag(ts) OVER w AS pt FROM p
      WINDOW w AS (PARTITION BY series, instance ORDER BY ts))
SELECT series, instance, ts,
  CASE WHEN pv IS NOT NULL THEN (CASE WHEN value - pv < 0 THEN value ELSE value - pv END)
       / ((epoch_us(ts) - epoch_us(pt)) / 1000000.0) END AS rate
FROM l
"""

_FAILED_SQL = "coalesce(failed, status = 0 OR status >= 400)"

LOAD_TEST_SUMMARY_SQL = f"""
SELECT run_id, name AS endpoint, time_bucket(INTERVAL 1 MINUTE, ts AT TIME ZONE 'UTC') AS start,
  count(*)::BIGINT AS requests, count(*) / 60.0 AS rps,
  count(*) FILTER (WHERE {_FAILED_SQL}) / count(*) AS error_rate,
  quantile_cont(duration_ms, 0.5) AS p50, quantile_cont(duration_ms, 0.95) AS p95, quantile_cont(duration_ms, 0.99) AS p99
FROM load_requests GROUP BY 1, 2, 3
"""

CAPACITY_CHECK_SQL = f"""
WITH a AS (SELECT DISTINCT log_id, date_trunc('hour', line_time) AS hour, user_id FROM ({PARSE_ACCESS_LOGS_SQL})
           WHERE kind = 'access' AND line_time IS NOT NULL),
h AS (SELECT hour, count(*) AS lines, count(DISTINCT user_id) AS users FROM a GROUP BY 1 ORDER BY users DESC, hour LIMIT 1),
m AS (SELECT run_id, epoch_us(ts) // 60000000 AS minute, count(*) AS n, count(*) FILTER (WHERE {_FAILED_SQL}) AS failed
      FROM load_requests GROUP BY 1, 2),
r AS (SELECT run_id, max(n) / 60 AS tested_rps, sum(failed) / sum(n) AS error_rate FROM m GROUP BY 1),
q AS (SELECT (SELECT 280000 * lines / users / 3600 FROM h WHERE users > 0) AS needed_rps)
SELECT run_id, tested_rps, error_rate, needed_rps, tested_rps / needed_rps AS coverage FROM r, q
"""

ENDPOINT_SLO_SQL = f"""
SELECT run_id, name AS endpoint, count(*)::BIGINT AS requests,
  count(*) FILTER (WHERE NOT {_FAILED_SQL} AND duration_ms <= 200)::BIGINT AS good,
  good / requests AS good_share
FROM load_requests GROUP BY 1, 2
"""

COMPARE_LOAD_RUNS_SQL = f"""
WITH runs AS (SELECT min(run_id) AS a, (SELECT min(run_id) FROM load_requests WHERE run_id > (SELECT min(run_id) FROM load_requests)) AS b
              FROM load_requests),
p AS (SELECT run_id, name AS endpoint, quantile_cont(duration_ms, 0.95) AS p95,
        count(*) FILTER (WHERE {_FAILED_SQL}) / count(*) AS er
      FROM load_requests WHERE name IS NOT NULL GROUP BY 1, 2)
SELECT pa.endpoint, pa.p95 AS p95_a, pb.p95 AS p95_b,
  CASE WHEN pa.p95 <> 0 THEN pb.p95 / pa.p95 - 1 END AS p95_change, pa.er AS error_rate_a, pb.er AS error_rate_b
FROM p pa JOIN p pb ON pa.endpoint = pb.endpoint, runs
WHERE pa.run_id = runs.a AND pb.run_id = runs.b
"""
