"""Jobs without one fixed answer, checked against brute force or against the laws their output keeps."""

from __future__ import annotations

import json

import duckdb
import pytest
from glowcart.plans import batch, monitoring, pipelines
from glowcart.sources import snapshot
from glowcart.sources.tables import read_table


def _pdf(df):
    return df.toPandas()


def test_approx_daily_active_users_within_bound(spark, small_dir):
    exact = {r["day"]: r["users"] for r in batch.daily_active_members(spark, small_dir).collect()}
    approx = {r["day"]: r["users"] for r in batch.approx_daily_active_members(spark, small_dir).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= max(1, 0.05 * n)


def test_approx_latency_percentiles_rank_error(spark, small_dir):
    got = _pdf(monitoring.load_test_percentiles(spark, small_dir))
    con = duckdb.connect()
    req = con.execute(f"SELECT run_id, name, duration_ms FROM read_parquet('{small_dir}/load_requests.parquet')").df()
    for row in got.itertuples():
        same_name = req.name.isna() if row.endpoint is None else req.name == row.endpoint
        durations = sorted(req[(req.run_id == row.run_id) & same_name].duration_ms)
        assert row.requests == len(durations)
        for q, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            rank = sum(d <= value for d in durations)
            assert abs(rank / len(durations) - q) <= 1 / 1000 + 1 / len(durations)


def test_key_ranges_cover_every_key_once(spark):
    rows = [(None,), (-5,), (0,), (1,), (9,), (10,), (11,), (99,), (100,)]
    df = spark.createDataFrame(rows, "k long")
    for ranges in (1, 2, 3, 7, 50, 500):
        got = snapshot.read_in_ranges(df, "k", ranges).collect()
        assert sorted((r["k"] is None, r["k"] or 0) for r in got) == sorted((v is None, v or 0) for (v,) in rows)


def test_dimension_snapshot_copies_products(spark, small_dir, scratch):
    got = pipelines.dimension_snapshot(spark, small_dir, "products", "item_id", 5, f"{scratch}/products")
    want = read_table(spark, small_dir, "products")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def flaky_receiver(folder: str, failures: int):
    """Made up for the test: fails the first ``failures`` tries of every chunk, then accepts.

    A closure rather than a class, so it travels to the executors by value.
    """
    def receive(chunk_id: str, text: str) -> None:
        import os
        os.makedirs(folder, exist_ok=True)
        marker = os.path.join(folder, chunk_id + ".tries")
        tries = int(open(marker).read()) if os.path.exists(marker) else 0
        with open(marker, "w") as f:
            f.write(str(tries + 1))
        if tries < failures:
            raise ConnectionError("receiver unavailable")
        with open(os.path.join(folder, chunk_id + ".jsonl"), "w") as f:
            f.write(text)
    return receive


def test_sliced_ordering_and_sessions_match_brute_force(spark):
    import datetime as dt

    from glowcart.operators import events as ev
    t0 = dt.datetime(2026, 3, 1, 10, 0, 0)
    gaps_us = [0, 0, 1, 59_999_999, 60_000_000, 30 * 60_000_000, 30 * 60_000_000 + 1, 5, 61 * 60_000_000, 0]
    rows, ts, eid = [], t0, 1000
    # One busy member with equal timestamps, gaps of exactly 30 minutes and just over, and slice edges.
    for i in range(200):
        ts = ts + dt.timedelta(microseconds=gaps_us[i % len(gaps_us)])
        rows.append((eid - i, 7, ts, "purchase" if i % 13 == 0 else "view"))
    rows += [(1, 8, t0, "view"), (2, None, t0, "view"), (3, 8, t0 + dt.timedelta(hours=1), "view")]
    df = spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp, event_type string")
    import pandas as pd
    p = pd.DataFrame(rows, columns=["event_id", "user_id", "ts", "event_type"]).dropna(subset=["user_id"])
    p = p.sort_values(["user_id", "ts", "event_id"])
    p["seq"] = p.groupby("user_id").cumcount() + 1
    got = {r["event_id"]: r["seq"] for r in ev.order_by_key(df).collect()}
    assert got == dict(zip(p.event_id, p.seq))
    gap = pd.Timedelta(minutes=30)
    p["new"] = (p.groupby("user_id").ts.diff().isna()) | (p.groupby("user_id").ts.diff() > gap)
    p["sid"] = p.groupby("user_id")["new"].cumsum()
    want = sorted((int(u), a, b, int(n), int(k)) for (u, _), a, b, n, k in zip(
        p.groupby(["user_id", "sid"]).groups, p.groupby(["user_id", "sid"]).ts.min(), p.groupby(["user_id", "sid"]).ts.max(),
        p.groupby(["user_id", "sid"]).size(), p.groupby(["user_id", "sid"]).event_type.apply(lambda s: (s == "purchase").sum())))
    got_s = sorted((r["user_id"], pd.Timestamp(r["session_start"]), pd.Timestamp(r["session_end"]), r["events"], r["purchases"])
                   for r in ev.sessionize_events(df).collect())
    assert got_s == want
