"""The dashboard's ten widgets, per source, over the snapshot log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadscope.operators import metrics, rankings, search
from loadscope.plans.sql_parts import DISTINCT_HEADER, bucket, display_round, facet_ranking, severity, utc
from loadscope.sources.tables import read_table


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshots")


def load_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widget 1: mean one-minute load per one-minute bucket."""
    return metrics.load_timeseries(_snapshots(spark, data_dir))


def query_count_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widget 2: mean captured sessions per snapshot per one-minute bucket."""
    return metrics.query_count_timeseries(_snapshots(spark, data_dir))


def current_load_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widget 3: mean load over the input, display value and severity."""
    return metrics.current_load_tile(_snapshots(spark, data_dir), read_table(spark, data_dir, "severity_rules"))


def current_query_count_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widget 4: mean sessions per snapshot, display value and severity."""
    return metrics.current_query_count_tile(_snapshots(spark, data_dir), read_table(spark, data_dir, "severity_rules"))


def peak_load_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widget 5: highest load in the hour up to each source's latest snapshot."""
    return metrics.peak_load_last_hour(_snapshots(spark, data_dir))


def peak_query_count_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widget 6: highest session count in the hour up to each source's latest snapshot."""
    return metrics.peak_query_count_last_hour(_snapshots(spark, data_dir))


def top_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widget 7: the ten applications seen in the most snapshots."""
    return rankings.top_applications(_snapshots(spark, data_dir))


def top_wait_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widget 8: the ten wait types seen in the most snapshots."""
    return rankings.top_wait_event_types(_snapshots(spark, data_dir))


def high_load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widget 9: snapshots with more than 50 sessions, newest first."""
    return search.high_load_events(_snapshots(spark, data_dir))


def long_running_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widget 10: snapshots holding a query older than 60 s, with every session's fields."""
    rows = search.long_running_query_rows(_snapshots(spark, data_dir)).distinct()
    return rows.orderBy(rows["timestamp"].desc(), rows["hostname"].asc())


def load_series_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widget 1's legend: average, maximum and last bucket mean."""
    return metrics.load_series_legend(_snapshots(spark, data_dir))


# Reference SQL: what each widget returns, over the tables as views.

LOAD_BY_MINUTE_SQL = f"""
WITH s AS ({DISTINCT_HEADER})
SELECT source, {bucket("timestamp", 60)} AS bucket_start, avg(load_avg_1m) AS avg_load, count(*) AS snapshot_count
FROM s GROUP BY ALL
"""

QUERY_COUNT_BY_MINUTE_SQL = f"""
WITH s AS ({DISTINCT_HEADER})
SELECT source, {bucket("timestamp", 60)} AS bucket_start, avg(active_query_count) AS avg_query_count,
       count(*) AS snapshot_count
FROM s GROUP BY ALL
"""


def _tile_sql(metric: str, out: str) -> str:
    return f"""
WITH s AS ({DISTINCT_HEADER}),
m AS (SELECT source, avg({metric}) AS {out}, '{metric}' AS rule_metric FROM s GROUP BY source)
SELECT source, {out}, {display_round(out, "r.display_decimals")} AS display_value,
       {severity(out, "r.warning", "r.critical")} AS severity
FROM m JOIN severity_rules r ON r.metric = m.rule_metric
"""


MEAN_LOAD_TILE_SQL = _tile_sql("load_avg_1m", "avg_load")
MEAN_QUERY_COUNT_TILE_SQL = _tile_sql("active_query_count", "avg_query_count")


def _peak_sql(metric: str, out: str, extra: str = "") -> str:
    return f"""
WITH s AS ({DISTINCT_HEADER}),
l AS (SELECT source, max(timestamp) AS as_of FROM s GROUP BY source)
SELECT s.source, {utc("l.as_of")} AS as_of, max(s.{metric}) AS {out}{extra}
FROM s JOIN l ON s.source = l.source
WHERE s.timestamp > l.as_of - INTERVAL 1 HOUR AND s.timestamp <= l.as_of
GROUP BY s.source, l.as_of
"""


PEAK_LOAD_LAST_HOUR_SQL = _peak_sql(
    "load_avg_1m", "peak_load", ", CAST(round(CAST(max(s.load_avg_1m) AS DECIMAL(38,10)), 1) AS DOUBLE) AS display_value"
)
PEAK_QUERY_COUNT_LAST_HOUR_SQL = _peak_sql("active_query_count", "peak_query_count")

APPLICATIONS_BY_SNAPSHOTS_SQL = facet_ranking(
    "application_name", "snapshot_count DESC, session_count DESC, v ASC")
WAIT_TYPES_BY_SNAPSHOTS_SQL = facet_ranking(
    "wait_event_type", "snapshot_count DESC, session_count DESC, v ASC")

BUSY_MOMENTS_SQL = f"""
SELECT DISTINCT {utc("timestamp")} AS timestamp, source, hostname, load_avg_1m, active_query_count
FROM snapshots WHERE active_query_count > 50
"""

LONG_QUERY_EVENTS_SQL = f"""
SELECT DISTINCT {utc("timestamp")} AS timestamp, source, hostname,
       [q.application_name FOR q IN queries] AS application_names,
       [q.query_duration_sec FOR q IN queries] AS query_durations,
       [q.wait_event_type FOR q IN queries] AS wait_event_types
FROM snapshots
WHERE len(list_filter(queries, lambda q: q.query_duration_sec > 60)) > 0
"""

LOAD_LEGEND_SQL = f"""
WITH b AS ({LOAD_BY_MINUTE_SQL})
SELECT source, avg(avg_load) AS avg_of_buckets, max(avg_load) AS max_of_buckets,
       arg_max(avg_load, bucket_start) AS last_value, count(*) AS bucket_count
FROM b GROUP BY source
"""


def dashboard_refresh(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                      folder: str | None = None) -> DataFrame:
    """All ten widgets for every source over one time range, in one job.

    The snapshot log is scanned once: the range is applied at the scan, the
    columns the widgets read are deduplicated and written as a table under
    the checkpoint folder, and every widget reads that table.  The result is
    one long table: ``widget, source, ts, label, value, detail``.
    """
    from loadscope.plans.refresh import refresh_widgets

    return refresh_widgets(spark, _snapshots(spark, data_dir), read_table(spark, data_dir, "severity_rules"),
                           start, end, folder)
