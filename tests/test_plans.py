"""Physical plans: filters reach the scan, only needed fields are read, no Python."""

import pytest
from pyspark.sql import functions as F

from loadscope.operators.incidents import extract_incident_interval
from loadscope.plans import analysis, dashboard, incidents, search
from loadscope.schema import INCIDENT_REQUEST


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_filter_is_pushed_to_the_scan(spark, small):
    plan = _plan(search.high_load_snapshots(spark, small))
    assert "PushedFilters: [IsNotNull(load_avg_1m), GreaterThan(load_avg_1m,30.0)]" in plan
    assert "queries" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_facet_ranking_reads_one_session_field(spark, small):
    plan = _plan(dashboard.top_applications(spark, small))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "application_name" in schema and "query_preview" not in schema and "wait_event" not in schema


def test_count_only_queries_never_read_sessions(spark, small):
    plan = _plan(dashboard.query_count_timeseries(spark, small))
    assert "queries" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("job", [
    dashboard.top_applications, analysis.burst_attribution, analysis.load_anomalies, analysis.burst_episodes,
    analysis.query_shapes_in_bursts,
])
def test_no_python_evaluation(spark, small, job):
    plan = _plan(job(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_dashboard_refresh_matches_each_widget_job(spark, small, scratch):
    got = dashboard.dashboard_refresh(spark, small, folder=f"{scratch}/widgets")

    def widget(name, *cols):
        return sorted(tuple(r) for r in got.where(F.col("widget") == name).select(*cols).collect())

    def job(df, *cols):
        return sorted(tuple(r) for r in df.select(*cols).collect())

    assert widget("load_timeseries", "source", "ts", "value") == job(
        dashboard.load_timeseries(spark, small), "source", "bucket_start", "avg_load")
    assert widget("current_load", "source", "value", "detail") == job(
        dashboard.current_load_tile(spark, small), "source", "avg_load", "severity")
    assert widget("top_applications", "source", "label", "value") == job(
        dashboard.top_applications(spark, small), "source", "application_name",
        F.col("snapshot_count").cast("double"))
    assert widget("high_load_events", "source", "ts", "label", "value") == job(
        dashboard.high_load_events(spark, small), "source", "timestamp", "hostname",
        F.col("active_query_count").cast("double"))
    assert widget("peak_load_last_hour", "source", "ts", "value") == job(
        dashboard.peak_load_last_hour(spark, small), "source", "as_of", "peak_load")


@pytest.mark.parametrize("job", [
    incidents.extract_incident_interval, incidents.extract_quick_stats, incidents.incident_spike_summary, incidents.compare_spike_to_normal,
])
def test_request_times_are_pushed_to_the_scan(spark, small, job):
    scans = [line for line in _plan(job(spark, small)).splitlines() if "load_avg_1m" in line and "PushedFilters" in line]
    assert scans and all("GreaterThanOrEqual(timestamp" in line and "LessThan(timestamp" in line for line in scans)


def test_no_valid_request_gives_no_rows(spark, small):
    requests = spark.createDataFrame([(1, 1, "s0", "spike", "2026-03-02T00:05", "2026-03-02T00:01")], INCIDENT_REQUEST)
    assert extract_incident_interval(requests, spark.read.parquet(f"{small}/snapshots.parquet")).count() == 0
