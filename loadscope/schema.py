"""Schemas of the raw samples, the snapshot log and its line form.

Readers always pass these explicit types instead of inferring them, so a
missing or mistyped field shows up as a null (or a flagged line), never as a
silently different schema.
"""

import datetime as dt

from pyspark.sql import types as T

#: Where counts of seconds and hours begin, in UTC.
EPOCH = dt.datetime(1970, 1, 1)

# Fields of one captured session, in the order the collector writes them.
SESSION_FIELDS = [
    "pid",
    "usename",
    "application_name",
    "client_addr",
    "backend_uptime_sec",
    "transaction_duration_sec",
    "query_duration_sec",
    "state",
    "wait_event_type",
    "wait_event",
    "query_preview",
    "backend_type",
]

SESSION = T.StructType(
    [
        T.StructField("pid", T.IntegerType()),
        T.StructField("usename", T.StringType()),
        T.StructField("application_name", T.StringType()),
        T.StructField("client_addr", T.StringType()),
        T.StructField("backend_uptime_sec", T.DoubleType()),
        T.StructField("transaction_duration_sec", T.DoubleType()),
        T.StructField("query_duration_sec", T.DoubleType()),
        T.StructField("state", T.StringType()),
        T.StructField("wait_event_type", T.StringType()),
        T.StructField("wait_event", T.StringType()),
        T.StructField("query_preview", T.StringType()),
        T.StructField("backend_type", T.StringType()),
    ]
)

# Envelope fields of one snapshot, in the order the collector writes them.
SNAPSHOT_FIELDS = [
    "timestamp",
    "hostname",
    "service",
    "env",
    "source",
    "message",
    "load_avg_1m",
    "load_avg_5m",
    "load_avg_15m",
    "active_query_count",
    "queries",
]

SNAPSHOT = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("env", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("load_avg_1m", T.DoubleType()),
        T.StructField("load_avg_5m", T.DoubleType()),
        T.StructField("load_avg_15m", T.DoubleType()),
        T.StructField("active_query_count", T.IntegerType()),
        T.StructField("queries", T.ArrayType(SESSION)),
    ]
)

# The same envelope with every top-level field read as raw JSON text.  Used to
# tell a missing field from one of the wrong type when validating log lines.
SNAPSHOT_AS_TEXT = T.StructType(
    [T.StructField(name, T.StringType()) for name in SNAPSHOT_FIELDS]
)

# One raw row of the session view, as sampled on a host.
RAW_SESSION = T.StructType(
    [
        T.StructField("hostname", T.StringType()),
        T.StructField("sampled_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("collector_pid", T.IntegerType()),
        T.StructField("pid", T.IntegerType()),
        T.StructField("usename", T.StringType()),
        T.StructField("application_name", T.StringType()),
        T.StructField("client_addr", T.StringType()),
        T.StructField("backend_start", T.TimestampType()),
        T.StructField("xact_start", T.TimestampType()),
        T.StructField("query_start", T.TimestampType()),
        T.StructField("state", T.StringType()),
        T.StructField("wait_event_type", T.StringType()),
        T.StructField("wait_event", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("backend_type", T.StringType()),
    ]
)

# One raw kernel load line of a host at a sampling instant.
LOAD_LINE = T.StructType(
    [
        T.StructField("hostname", T.StringType()),
        T.StructField("sampled_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("loadavg", T.StringType()),
    ]
)

# One line of a rotated snapshot log file.
SNAPSHOT_LINE = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

SEVERITY_RULE = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("warning", T.DoubleType()),
        T.StructField("critical", T.DoubleType()),
        T.StructField("display_decimals", T.IntegerType()),
    ]
)

INCIDENT_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("incident_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("start_minute", T.StringType()),
        T.StructField("end_minute", T.StringType()),
    ]
)

LOG_SOURCE = T.StructType(
    [
        T.StructField("log_path", T.StringType()),
        T.StructField("hostname", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("sourcecategory", T.StringType()),
    ]
)
