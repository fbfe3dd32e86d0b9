"""The search recipes used to find and drill into a spike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadscope.operators import search, snapshots as snap_ops
from loadscope.plans.sql_parts import SESSIONS, utc
from loadscope.sources.tables import read_table

DEFAULT_SOURCE = "dbmon_pga_000_00"
DEFAULT_RANGE = ("2026-03-01T23:55:00Z", "2026-03-02T00:05:00Z")


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshots")


def snapshots_for_source(spark: SparkSession, data_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """One host's snapshots by exact source tag."""
    return search.for_source(_snapshots(spark, data_dir), source)


def snapshots_in_range(spark: SparkSession, data_dir: str, start: str = DEFAULT_RANGE[0], end: str = DEFAULT_RANGE[1]) -> DataFrame:
    """All snapshots in a time range, both ends included."""
    return search.time_range(_snapshots(spark, data_dir), start, end)


def high_load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots with one-minute load above 30."""
    return search.load_above(_snapshots(spark, data_dir), 30.0)


def busy_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots with more than 50 captured sessions."""
    return search.query_count_above(_snapshots(spark, data_dir), 50)


def snapshots_with_long_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots holding a query older than 60 seconds."""
    return search.has_long_query(_snapshots(spark, data_dir), 60.0)


def snapshots_with_wait_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots where some session waits on a Lock."""
    return search.has_wait_type(_snapshots(spark, data_dir), "Lock")


def snapshots_with_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots where an application name starts with 'stats-rollup'."""
    return search.has_application(_snapshots(spark, data_dir), "stats-rollup")


def lock_waits_snapshot_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots showing a Lock wait and a named application."""
    return search.lock_waits(_snapshots(spark, data_dir))


def lock_waits_session_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Individual sessions waiting on a Lock, with their application."""
    return search.lock_wait_sessions(_snapshots(spark, data_dir))


def long_running_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Individual sessions whose query has run longer than 60 seconds."""
    return search.long_running_sessions(_snapshots(spark, data_dir), 60.0)


def idle_in_transaction_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions idle in a transaction open longer than 60 seconds."""
    return search.idle_in_transaction_holders(_snapshots(spark, data_dir), 60.0)


def snapshot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured session as its own row, with its place in the snapshot."""
    return snap_ops.snapshot_sessions(_snapshots(spark, data_dir))


# Reference SQL for the searches, over the tables as views.

_HEADER = f"source, hostname, {utc('timestamp')} AS timestamp, load_avg_1m, active_query_count"

ONE_SOURCE_SQL = f"SELECT DISTINCT {_HEADER} FROM snapshots WHERE source = '{DEFAULT_SOURCE}'"

TIME_RANGE_SQL = f"""
SELECT DISTINCT {_HEADER} FROM snapshots
WHERE timestamp BETWEEN TIMESTAMPTZ '2026-03-01 23:55:00+00' AND TIMESTAMPTZ '2026-03-02 00:05:00+00'
"""

LOAD_ABOVE_30_SQL = f"SELECT DISTINCT {_HEADER} FROM snapshots WHERE load_avg_1m > 30"

MORE_THAN_50_SESSIONS_SQL = f"SELECT DISTINCT {_HEADER} FROM snapshots WHERE active_query_count > 50"

LONG_QUERY_SNAPSHOTS_SQL = f"""
SELECT DISTINCT {_HEADER}, list_max([q.query_duration_sec FOR q IN queries]) AS max_query_duration_sec
FROM snapshots WHERE len(list_filter(queries, lambda q: q.query_duration_sec > 60)) > 0
"""

LOCK_WAIT_SNAPSHOTS_SQL = f"""
SELECT DISTINCT {_HEADER},
       CAST(len(list_filter(queries, lambda q: q.wait_event_type = 'Lock')) AS INTEGER) AS matching_sessions
FROM snapshots WHERE len(list_filter(queries, lambda q: q.wait_event_type = 'Lock')) > 0
"""

APPLICATION_PREFIX_SNAPSHOTS_SQL = f"""
SELECT DISTINCT {_HEADER},
       CAST(len(list_filter(queries, lambda q: starts_with(q.application_name, 'stats-rollup'))) AS INTEGER) AS matching_sessions
FROM snapshots WHERE len(list_filter(queries, lambda q: starts_with(q.application_name, 'stats-rollup'))) > 0
"""

LOCK_AND_APPLICATION_SNAPSHOTS_SQL = f"""
SELECT DISTINCT {_HEADER},
       CAST(len(list_filter(queries, lambda q: q.wait_event_type = 'Lock')) AS INTEGER) AS lock_sessions
FROM snapshots
WHERE len(list_filter(queries, lambda q: q.wait_event_type = 'Lock')) > 0
  AND len(list_filter(queries, lambda q: q.application_name IS NOT NULL)) > 0
"""

LOCK_WAIT_SESSIONS_SQL = f"""
WITH e AS ({SESSIONS})
SELECT source, hostname, {utc('timestamp')} AS timestamp, position, q.pid AS pid, q.application_name AS application_name,
       q.wait_event AS wait_event, q.query_duration_sec AS query_duration_sec, q.query_preview AS query_preview
FROM e WHERE q.wait_event_type = 'Lock' AND q.application_name IS NOT NULL
"""

LONG_RUNNING_SESSIONS_SQL = f"""
WITH e AS ({SESSIONS})
SELECT source, hostname, {utc('timestamp')} AS timestamp, position, q.pid AS pid, q.application_name AS application_name,
       q.query_duration_sec AS query_duration_sec, q.wait_event_type AS wait_event_type, q.query_preview AS query_preview
FROM e WHERE q.query_duration_sec > 60
"""

IDLE_TRANSACTION_HOLDERS_SQL = f"""
WITH e AS ({SESSIONS})
SELECT source, hostname, {utc('timestamp')} AS timestamp, position, q.pid AS pid, q.usename AS usename,
       q.application_name AS application_name, q.state AS state, q.transaction_duration_sec AS transaction_duration_sec
FROM e WHERE q.state IN ('idle in transaction', 'idle in transaction (aborted)') AND q.transaction_duration_sec > 60
"""

ALL_SESSIONS_SQL = f"""
WITH e AS ({SESSIONS})
SELECT source, hostname, {utc('timestamp')} AS timestamp, position, q.pid AS pid, q.usename AS usename,
       q.application_name AS application_name, q.client_addr AS client_addr, q.backend_uptime_sec AS backend_uptime_sec,
       q.transaction_duration_sec AS transaction_duration_sec, q.query_duration_sec AS query_duration_sec,
       q.state AS state, q.wait_event_type AS wait_event_type, q.wait_event AS wait_event,
       q.query_preview AS query_preview, q.backend_type AS backend_type
FROM e
"""
