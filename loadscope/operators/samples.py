"""Health and workload views computed straight from raw samples.

Snapshots keep only non-idle client sessions.  The raw session rows also show
idle connections, new connections and how long one execution stayed visible,
and both raw tables show how late rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.functions.time import epoch_floor
from loadscope.operators.capture import (
    CLIENT_BACKEND,
    SAMPLE_KEY,
    SESSION_KEY,
    first_received,
    parse_load_samples,
)

IDLE_IN_TRANSACTION_STATES = ["idle in transaction", "idle in transaction (aborted)"]


def client_rows(session_samples: DataFrame) -> DataFrame:
    """Client backend rows other than the collector's own session."""
    return session_samples.where(
        (F.col("backend_type") == CLIENT_BACKEND) & (F.col("pid") != F.col("collector_pid"))
    )


def connection_state_counts(session_samples: DataFrame) -> DataFrame:
    """Per sample: client connections by state, and how many wait on a lock."""
    cols = ["hostname", "sampled_at", "pid", "received_at", "collector_pid", "backend_type", "state", "wait_event_type"]
    unique = first_received(session_samples.select(*cols), SESSION_KEY)
    clients = client_rows(unique)
    state = F.col("state")
    return clients.groupBy(*SAMPLE_KEY).agg(
        F.count("*").alias("connections"),
        F.count_if(state == "idle").alias("idle"),
        F.count_if(state == "active").alias("active"),
        F.count_if(state.isin(*IDLE_IN_TRANSACTION_STATES)).alias("idle_in_transaction"),
        F.count_if(state.isNotNull() & ~state.isin("idle", "active", *IDLE_IN_TRANSACTION_STATES)).alias("other_state"),
        F.count_if(state.isNull()).alias("null_state"),
        F.count_if(F.col("wait_event_type") == "Lock").alias("lock_waiting"),
    )


def connection_storms(session_samples: DataFrame) -> DataFrame:
    """New client connections per host and UTC minute of their start.

    A connection is a distinct ``(hostname, pid, backend_start)``; every
    state counts.  ``applications`` counts distinct non-null application
    names on the rows of the minute's connections.
    """
    rows = client_rows(session_samples).where(F.col("backend_start").isNotNull()).select(
        "hostname", "pid", "backend_start", "application_name"
    )
    per_conn_app = rows.distinct().withColumn("minute", epoch_floor("backend_start", 60))
    return per_conn_app.groupBy("hostname", "minute").agg(
        F.count_distinct("pid", "backend_start").alias("new_connections"),
        F.count_distinct("application_name").alias("applications"),
    )


def observed_query_runtimes(session_samples: DataFrame) -> DataFrame:
    """How long each query execution was seen running across consecutive samples.

    An execution is ``(hostname, pid, query_start)`` among active client
    sessions; its observed runtime runs from its start to the last sample
    that saw it.  Name and text come from that last sample.
    """
    cols = ["hostname", "sampled_at", "pid", "received_at", "collector_pid", "backend_type", "state",
            "query_start", "application_name", "query"]
    # Filter first: a redelivered copy may have the state that the first copy lost.
    running = client_rows(session_samples.select(*cols)).where((F.col("state") == "active") & F.col("query_start").isNotNull())
    active = first_received(running, SESSION_KEY)
    runs = active.groupBy("hostname", "pid", "query_start").agg(
        F.min("sampled_at").alias("first_seen"),
        F.max("sampled_at").alias("last_seen"),
        F.count("*").alias("sample_count"),
        F.max_by(F.struct("application_name", "query"), "sampled_at").alias("_last"),
    )
    return runs.select(
        "hostname", "pid", "query_start", "first_seen", "last_seen", "sample_count",
        ((F.unix_micros("last_seen") - F.unix_micros("query_start")) / F.lit(1_000_000.0)).alias("observed_runtime_sec"),
        F.col("_last.application_name").alias("application_name"),
        F.col("_last.query").alias("query"),
    )


def arrival_lag(df: DataFrame, table_name: str, key: list[str], late_after_seconds: float) -> DataFrame:
    lag = (F.unix_micros("received_at") - F.unix_micros("sampled_at")) / F.lit(1_000_000.0)
    per_key = df.select(*key, "received_at", lag.alias("_lag")).groupBy(*key).agg(
        F.count("*").alias("_rows"),
        F.count_if(F.col("_lag") > F.lit(float(late_after_seconds))).alias("_late"),
        F.max("_lag").alias("_max"),
    )
    # A sample instant is one (hostname, sampled_at); session keys add pid.
    per_instant = per_key.groupBy("hostname", "sampled_at").agg(
        F.sum("_rows").alias("_rows"), F.sum("_late").alias("_late"), F.max("_max").alias("_max"),
        F.count("*").alias("_keys"),
    )
    return per_instant.groupBy("hostname").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_late").alias("late_rows"),
        F.max("_max").alias("max_lag_sec"),
        F.count("*").alias("distinct_instants"),
        (F.sum("_rows") - F.sum("_keys")).alias("redelivered_rows"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def sample_arrival_lag(session_samples: DataFrame, load_samples: DataFrame, late_after_seconds: float = 60.0) -> DataFrame:
    """Per table and host: rows, late rows, worst lag, instants and redeliveries."""
    sessions = arrival_lag(session_samples, "session_samples", SESSION_KEY, late_after_seconds)
    loads = arrival_lag(load_samples, "load_samples", SAMPLE_KEY, late_after_seconds)
    return sessions.unionByName(loads).select(
        "table_name", "hostname", F.col("rows").cast("long").alias("rows"),
        F.col("late_rows").cast("long").alias("late_rows"), "max_lag_sec",
        F.col("distinct_instants").cast("long").alias("distinct_instants"),
        F.col("redelivered_rows").cast("long").alias("redelivered_rows"),
    )


def sessions_without_load(session_samples: DataFrame, load_samples: DataFrame) -> DataFrame:
    """Sample instants with session rows but no valid load line: capture drops them."""
    instants = session_samples.groupBy(*SAMPLE_KEY).agg(F.count("*").alias("session_rows"))
    valid = parse_load_samples(load_samples).where("is_valid").select(*SAMPLE_KEY)
    return instants.join(valid, SAMPLE_KEY, "left_anti")
