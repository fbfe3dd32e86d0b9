"""Approximate aggregates stay within their stated error bounds."""

import math

import duckdb

from loadscope.plans import approx
from tests.compare import duckdb_for


def test_load_percentile_ranks(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    con = duckdb_for(data_dir)
    rows = approx.load_percentiles_hourly(spark, data_dir).collect()
    assert rows
    for r in rows:
        vals = sorted(v for (v,) in con.execute(
            "SELECT load_avg_1m FROM (SELECT DISTINCT source, hostname, timestamp, load_avg_1m FROM snapshots) "
            "WHERE source = ? AND epoch_us(timestamp) // 3600000000 = ?",
            [r.source, int(r.hour.replace(tzinfo=None).timestamp()) // 3600]).fetchall())
        n = len(vals)
        assert n == r.snapshot_count and r.max_load == vals[-1]
        assert r.p50 <= r.p95 <= r.p99 <= r.max_load
        for q, v in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            first, last = vals.index(v) + 1, n - vals[::-1].index(v)
            assert first - 0.01 * n <= math.ceil(q * n) <= last + 0.01 * n


def test_distinct_queries_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = dict(duckdb_for(data_dir).execute(
        "SELECT source, count(DISTINCT q.query_preview) FROM "
        "(SELECT source, unnest(queries) AS q FROM (SELECT DISTINCT * FROM snapshots)) GROUP BY source").fetchall())
    for r in approx.approx_distinct_queries(spark, data_dir).collect():
        assert abs(r.distinct_queries - exact[r.source]) <= 0.05 * exact[r.source]


def test_heavy_applications(spark, data_root):
    data_dir = f"{data_root}/odd"
    counts = duckdb_for(data_dir).execute(
        "SELECT source, q.application_name, count(*) FROM (SELECT source, unnest(queries) AS q FROM "
        "(SELECT DISTINCT * FROM snapshots)) WHERE q.application_name IS NOT NULL GROUP BY ALL").fetchall()
    totals = {}
    for s, _, c in counts:
        totals[s] = totals.get(s, 0) + c
    got = {(r.source, r.application_name): r for r in approx.heavy_applications_approx(spark, data_dir).collect()}
    for s, a, c in counts:
        if c >= 0.05 * totals[s]:
            assert (s, a) in got
        if (s, a) in got:
            assert c >= 0.04 * totals[s]
            assert c - 0.01 * totals[s] <= got[(s, a)].estimated_sessions <= c
            assert got[(s, a)].total_sessions == totals[s]


def test_duckdb_available():
    assert duckdb.sql("SELECT 1").fetchall() == [(1,)]


def test_query_duration_percentile_ranks(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    con = duckdb_for(data_dir)
    exact = {}
    for source, app, d in con.execute(
            "SELECT source, q.application_name, q.query_duration_sec FROM "
            "(SELECT source, unnest(queries) AS q FROM (SELECT DISTINCT * FROM snapshots)) "
            "WHERE q.application_name IS NOT NULL AND q.query_duration_sec IS NOT NULL").fetchall():
        exact.setdefault((source, app), []).append(d)
    rows = approx.query_duration_percentiles(spark, data_dir).collect()
    assert {(r.source, r.application_name) for r in rows} == set(exact)
    for r in rows:
        vals = sorted(exact[(r.source, r.application_name)])
        n = len(vals)
        assert n == r.session_count
        assert r.p50 <= r.p95 <= r.p99 <= vals[-1]
        for q, v in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            first, last = vals.index(v) + 1, n - vals[::-1].index(v)
            assert first - 0.01 * n <= math.ceil(q * n) <= last + 0.01 * n
