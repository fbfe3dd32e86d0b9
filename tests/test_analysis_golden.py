"""Searches, rankings and diagnosis on five hand-built snapshots around midnight."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadscope import schema as S
from loadscope.operators import incidents, metrics, search
from loadscope.operators.snapshots import snapshot_sessions
from loadscope.sources.snapshot_log import snapshot_log_lines
from loadscope.streaming.feeds import load_alert_feed

DAY1 = dt.datetime(2024, 1, 1)
DAY2 = dt.datetime(2024, 1, 2)
SNAPS = {
    "s1": (DAY1.replace(hour=23, minute=59, second=50), 10.0, []),
    "s2": (DAY1.replace(hour=23, minute=59, second=55), 30.0, [("etl", "IO", 60.0)]),
    "s3": (DAY2, 62.0, [("etl", "IO", 65.0), ("api", "Lock", 3.0), ("api", "Lock", 2.0), ("api", "Lock", 1.0),
                        ("api", "CPU", 0.5)]),
    "s4": (DAY2.replace(second=59, microsecond=999000), 50.0, [("etl", "CPU", 60.01)]),
    "s5": (DAY2.replace(minute=1), 8.0, [("etl-long", "CPU", None)]),
}


@pytest.fixture(scope="module")
def snaps(spark):
    rows = []
    for ts, load, sessions in SNAPS.values():
        queries = [(i, "u", app, "local", 1.0, None, dur, "active", wait, "x", "SELECT 1", "client backend")
                   for i, (app, wait, dur) in enumerate(sessions)]
        rows.append((ts, "db-0", "postgresql-replica", "production", "activity_0", "PostgreSQL activity snapshot",
                     load, load, load, len(queries), queries))
    df = spark.createDataFrame(rows, S.SNAPSHOT)
    # The same snapshot shipped twice must count once everywhere.
    return df.unionByName(df.where(F.col("load_avg_1m") == 62.0))


def names(df):
    lookup = {v[0]: k for k, v in SNAPS.items()}
    return sorted(lookup[r.timestamp] for r in df.select("timestamp").distinct().collect())


def test_time_range_includes_both_ends(snaps):
    assert names(search.time_range(snaps, DAY1.replace(hour=23, minute=59, second=55), DAY2)) == ["s2", "s3"]


def test_extract_keeps_the_whole_end_minute(spark, snaps):
    reqs = spark.createDataFrame([(1, 1, "activity_0", "spike", " 2024-01-01T23:59 ", "2024-01-02T00:00")],
                                 S.INCIDENT_REQUEST)
    assert names(incidents.extract_incident_interval(reqs, snaps)) == ["s1", "s2", "s3", "s4"]


def test_bad_requests_are_rejected(spark, snaps):
    reqs = spark.createDataFrame([
        (1, 1, "activity_0", "normal", "2024-01-02T00:01", "2024-01-02T00:00"),
        (2, 1, "activity_0", "spike", "2024-01-02 00:00", "2024-01-02T00:01"),
        (3, 2, "activity_0", "spike", "2024-02-30T00:00", "2024-03-01T00:00"),
    ], S.INCIDENT_REQUEST)
    assert incidents.extract_incident_interval(reqs, snaps).count() == 0
    problems = {r.request_id: r.problem for r in incidents.request_validity(reqs).collect()}
    assert problems == {1: "end before start", 2: "bad start minute", 3: "bad start minute"}


def test_thresholds_are_strict(snaps):
    assert names(search.load_above(snaps, 30)) == ["s3", "s4"]
    assert names(search.has_long_query(snaps, 60)) == ["s3", "s4"]


def test_wait_type_and_prefix(snaps):
    assert names(search.has_wait_type(snaps, "Lock")) == ["s3"]
    assert names(search.has_application(snaps, "etl")) == ["s2", "s3", "s4", "s5"]


def test_lock_waits_snapshot_and_session_scope(snaps):
    etl_snaps = search.lock_waits(snaps.where(F.exists("queries", lambda q: q.application_name == "etl")))
    assert names(etl_snaps) == ["s3"]
    assert search.lock_wait_sessions(snaps, application="etl").count() == 0
    assert search.lock_wait_sessions(snaps, application="api").count() == 3


def test_stats_and_severity(spark, snaps):
    stats = metrics.load_stats(snaps).collect()[0]
    assert (stats.snapshot_count, stats.min_load, stats.max_load, stats.avg_load) == (5, 8.0, 62.0, 32.0)
    rules = spark.createDataFrame([("load_avg_1m", 30.0, 50.0, 1), ("active_query_count", 50.0, 100.0, 0)],
                                  S.SEVERITY_RULE)
    sev = {r.load_avg_1m: r.load_severity for r in metrics.snapshot_severity(snaps, rules).collect()}
    assert sev == {10.0: "ok", 30.0: "ok", 62.0: "critical", 50.0: "warning", 8.0: "ok"}


MIDNIGHT = [DAY1.replace(hour=23, minute=59), DAY2, DAY2.replace(minute=1)]


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame([("load_avg_1m", 30.0, 50.0, 1), ("active_query_count", 50.0, 100.0, 0)], S.SEVERITY_RULE)


def picked(df, *columns):
    return [tuple(row) for row in df.select(*columns).collect()]


def test_source_and_session_count_filters_are_exact_and_strict(snaps):
    assert names(search.for_source(snaps, "activity_0")) == ["s1", "s2", "s3", "s4", "s5"]
    assert names(search.for_source(snaps, "activity_")) == []
    assert names(search.query_count_above(snaps, 1)) == ["s3"]
    assert names(search.query_count_above(snaps, 5)) == []


def test_event_lists_are_newest_first(snaps):
    events = picked(search.high_load_events(snaps, 0), "timestamp", "load_avg_1m", "active_query_count")
    assert events == [(SNAPS[s][0], SNAPS[s][1], len(SNAPS[s][2])) for s in ("s5", "s4", "s3", "s2")]
    queries = picked(search.long_running_queries(snaps, 60.0), "timestamp", "application_names", "query_durations", "wait_event_types")
    assert queries == [
        (SNAPS["s4"][0], ["etl"], [60.01], ["CPU"]),
        (SNAPS["s3"][0], ["etl", "api", "api", "api", "api"], [65.0, 3.0, 2.0, 1.0, 0.5], ["IO", "Lock", "Lock", "Lock", "CPU"]),
    ]


def test_minute_charts_and_their_legend(snaps):
    assert sorted(picked(metrics.load_timeseries(snaps), "bucket_start", "avg_load", "snapshot_count")) == list(zip(MIDNIGHT, [20.0, 56.0, 8.0], [2, 2, 1], strict=True))
    assert sorted(picked(metrics.query_count_timeseries(snaps), "bucket_start", "avg_query_count")) == list(zip(MIDNIGHT, [0.5, 3.0, 1.0], strict=True))
    assert picked(metrics.load_series_legend(snaps), "avg_of_buckets", "max_of_buckets", "last_value", "bucket_count") == [(28.0, 56.0, 8.0, 3)]


def test_tiles_round_after_judging_the_mean(snaps, rules):
    assert picked(metrics.current_load_tile(snaps, rules), "avg_load", "display_value", "severity") == [(32.0, 32.0, "warning")]
    assert picked(metrics.current_query_count_tile(snaps, rules), "avg_query_count", "display_value", "severity") == [(1.6, 2.0, "ok")]


def test_recent_peaks_leave_out_the_start_of_the_span(snaps):
    last = SNAPS["s5"][0]
    assert picked(metrics.peak_load_last_hour(snaps), "as_of", "peak_load") == [(last, 62.0)]
    assert picked(metrics.peak_load_last_hour(snaps, lookback_seconds=60), "as_of", "peak_load") == [(last, 50.0)]
    assert picked(metrics.peak_query_count_last_hour(snaps, lookback_seconds=61), "as_of", "peak_query_count") == [(last, 5)]


def test_a_spike_against_a_normal_period(spark, snaps):
    requests = [(1, 7, "activity_0", "normal", "2024-01-01T23:59", "2024-01-01T23:59"), (2, 7, "activity_0", "spike", "2024-01-02T00:00", "2024-01-02T00:00")]
    compared = incidents.compare_spike_to_normal(spark.createDataFrame(requests, S.INCIDENT_REQUEST), snaps)
    found = {(r.facet, r.facet_value): (r.normal_value, r.spike_value, r.difference, r.ratio) for r in compared.collect()}
    assert found == {
        ("load", None): (20.0, 56.0, 36.0, 2.8),
        ("sessions", None): (0.5, 3.0, 2.5, 6.0),
        ("application", "etl"): (0.5, 1.0, 0.5, 2.0),
        ("application", "api"): (0.0, 2.0, 2.0, None),
        ("wait_event_type", "IO"): (0.5, 0.5, 0.0, 1.0),
        ("wait_event_type", "Lock"): (0.0, 1.5, 1.5, None),
        ("wait_event_type", "CPU"): (0.0, 1.0, 1.0, None),
    }


def test_load_alerts_name_the_severity(snaps, rules):
    lines = snapshot_log_lines(snaps).select(F.lit("/f").alias("file_path"), F.lit(1).cast("long").alias("line_no"), F.current_timestamp().alias("arrived_at"), F.col("line").alias("value"))
    alerts = sorted(picked(load_alert_feed(lines, rules), "load_avg_1m", "severity"))
    assert alerts == [(50.0, "warning"), (62.0, "critical")]


def test_sessions_of_a_snapshot_keep_their_places(snaps):
    found = picked(snapshot_sessions(snaps, ["application_name"]).where(F.col("timestamp") == SNAPS["s3"][0]), "position", "application_name")
    assert sorted(found) == [(0, "etl"), (1, "api"), (2, "api"), (3, "api"), (4, "api")]
