"""Searches over the snapshot log: the recipes used to find a spike.

Snapshot-level searches test the session array inside each row, so they
need no shuffle until the final removal of repeated snapshots, which runs on
the few narrow rows that matched.  Session-level searches explode only the
session fields they report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.operators.snapshots import (
    HEADER,
    any_matching,
    count_matching,
    snapshot_sessions,
)


def for_source(snapshots: DataFrame, source: str) -> DataFrame:
    """One host's snapshots, by its exact source tag (no wildcard)."""
    return snapshots.where(F.col("source") == F.lit(source)).select(*HEADER).distinct()


def time_range(snapshots: DataFrame, start, end) -> DataFrame:
    """Snapshots with ``start <= timestamp <= end``; both ends included."""
    start_ts = F.to_timestamp(F.lit(start)) if isinstance(start, str) else F.lit(start)
    end_ts = F.to_timestamp(F.lit(end)) if isinstance(end, str) else F.lit(end)
    return snapshots.where(F.col("timestamp").between(start_ts, end_ts)).select(*HEADER).distinct()


def load_above(snapshots: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Snapshots whose one-minute load is strictly above ``threshold``."""
    return snapshots.where(F.col("load_avg_1m") > F.lit(float(threshold))).select(*HEADER).distinct()


def query_count_above(snapshots: DataFrame, n: int = 50) -> DataFrame:
    """Snapshots with strictly more than ``n`` captured sessions."""
    return snapshots.where(F.col("active_query_count") > F.lit(int(n))).select(*HEADER).distinct()


def high_load_events(snapshots: DataFrame, n: int = 50) -> DataFrame:
    """The busy-moments event list: snapshots with more than ``n`` sessions, newest first.

    The filter is on the session count, not on load.
    """
    events = query_count_above(snapshots, n)
    return events.select("timestamp", "source", "hostname", "load_avg_1m", "active_query_count").orderBy(
        F.col("timestamp").desc(), F.col("hostname").asc()
    )


def has_long_query(snapshots: DataFrame, seconds: float = 60.0) -> DataFrame:
    """Snapshots holding a query older than ``seconds``, with the longest age."""
    durations = F.col("queries.query_duration_sec")
    limit = F.lit(float(seconds))
    return (
        snapshots.where(F.coalesce(F.exists(durations, lambda d: d > limit), F.lit(False)))
        .select(*HEADER, F.array_max(durations).alias("max_query_duration_sec"))
        .distinct()
    )


def has_wait_type(snapshots: DataFrame, wait_type: str = "Lock") -> DataFrame:
    """Snapshots where some session waits on ``wait_type`` (exact, case-sensitive)."""
    per_row = snapshots.select(*HEADER, F.col("queries.wait_event_type").alias("waits"))
    hits = count_matching("waits", lambda w: w == F.lit(wait_type))
    return per_row.select(*HEADER, hits.alias("matching_sessions")).where("matching_sessions > 0").distinct()


def has_application(snapshots: DataFrame, prefix: str = "stats-rollup") -> DataFrame:
    """Snapshots where some application name starts with ``prefix``.

    A trailing-wildcard search: case-sensitive, no trimming, null names never
    match.
    """
    per_row = snapshots.select(*HEADER, F.col("queries.application_name").alias("apps"))
    hits = count_matching("apps", lambda a: a.startswith(F.lit(prefix)))
    return per_row.select(*HEADER, hits.alias("matching_sessions")).where("matching_sessions > 0").distinct()


def lock_waits(snapshots: DataFrame, wait_type: str = "Lock") -> DataFrame:
    """Snapshots with a ``Lock`` wait and, in any session, a named application.

    Snapshot scope: the two conditions may be met by different sessions.  An
    empty application name counts as present.
    """
    per_row = snapshots.select(
        *HEADER,
        F.col("queries.wait_event_type").alias("waits"),
        F.col("queries.application_name").alias("apps"),
    )
    locked = count_matching("waits", lambda w: w == F.lit(wait_type))
    named = any_matching("apps", lambda a: a.isNotNull())
    return (
        per_row.where(named)
        .select(*HEADER, locked.alias("lock_sessions"))
        .where("lock_sessions > 0")
        .distinct()
    )


def lock_wait_sessions(snapshots: DataFrame, application: str | None = None, wait_type: str = "Lock") -> DataFrame:
    """Sessions waiting on a lock with a named application (session scope)."""
    fields = ["pid", "application_name", "wait_event_type", "wait_event", "query_duration_sec", "query_preview"]
    sessions = snapshot_sessions(snapshots, fields)
    cond = (F.col("wait_event_type") == F.lit(wait_type)) & F.col("application_name").isNotNull()
    if application is not None:
        cond = cond & (F.col("application_name") == F.lit(application))
    return sessions.where(cond).select(
        "source", "hostname", "timestamp", "position", "pid", "application_name", "wait_event",
        "query_duration_sec", "query_preview",
    )


def long_running_sessions(snapshots: DataFrame, seconds: float = 60.0) -> DataFrame:
    """Each session whose query has run strictly longer than ``seconds``."""
    fields = ["pid", "application_name", "query_duration_sec", "wait_event_type", "query_preview"]
    sessions = snapshot_sessions(snapshots, fields)
    return sessions.where(F.col("query_duration_sec") > F.lit(float(seconds)))


def long_running_queries(snapshots: DataFrame, seconds: float = 60.0) -> DataFrame:
    """The long-running-query event list, newest first.

    One row per snapshot holding a query older than ``seconds``; the lists
    show every session of that snapshot in array order, shorter ones too.
    """
    return long_running_query_rows(snapshots, seconds).distinct().orderBy(F.col("timestamp").desc(), F.col("hostname").asc())


def long_running_query_rows(snapshots: DataFrame, seconds: float = 60.0, keys: list[str] | None = None) -> DataFrame:
    """Rows of the long-running-query list without ordering or deduplication.

    ``keys`` are extra columns carried through, such as a log line's place.
    """
    keys = keys or []
    durations = F.col("queries.query_duration_sec")
    limit = F.lit(float(seconds))
    rows = snapshots.where(F.coalesce(F.exists(durations, lambda d: d > limit), F.lit(False)))
    return rows.select(
        *keys,
        "timestamp",
        "source",
        "hostname",
        F.col("queries.application_name").alias("application_names"),
        durations.alias("query_durations"),
        F.col("queries.wait_event_type").alias("wait_event_types"),
    )


IDLE_IN_TRANSACTION = ["idle in transaction", "idle in transaction (aborted)"]


def idle_in_transaction_holders(snapshots: DataFrame, seconds: float = 60.0) -> DataFrame:
    """Sessions idle inside a transaction open longer than ``seconds``."""
    fields = ["pid", "usename", "application_name", "state", "transaction_duration_sec"]
    sessions = snapshot_sessions(snapshots, fields)
    return sessions.where(
        F.col("state").isin(*IDLE_IN_TRANSACTION) & (F.col("transaction_duration_sec") > F.lit(float(seconds)))
    )
