"""Streaming capture: snapshots from streams of raw session rows and load lines.

Both streams are tagged and unioned, watermarked on ``sampled_at`` and
grouped once by the sample key, so no stream-stream join is needed.  A
sample is emitted when the watermark passes it; rows later than the
lateness allowance are dropped.  Inside each group, redelivered session rows
are reduced to the earliest received copy and load lines to the earliest
valid one, with the same rules as batch capture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope import schema as S
from loadscope.functions.loadavg import parse_loadavg
from loadscope.functions.sessions import NO_CLIENT_ADDR, NO_WAIT_EVENT, NO_WAIT_EVENT_TYPE, query_preview
from loadscope.functions.time import elapsed_seconds, truncate_to_millis
from loadscope.operators.capture import (
    CLIENT_BACKEND,
    DEFAULT_ENV,
    DEFAULT_SERVICE,
    DEFAULT_SOURCE_PREFIX,
    SNAPSHOT_MESSAGE,
    source_tag,
)

_RAW_FIELDS = [f.name for f in S.RAW_SESSION.fields if f.name not in ("hostname", "sampled_at", "received_at", "pid")]


def _null_count(prefix: str) -> F.Column:
    return sum((F.col(f"{prefix}.{c}").isNull().cast("int") for c in _RAW_FIELDS), F.lit(0))


def capture_stream(
    sessions: DataFrame,
    loads: DataFrame,
    lateness: str = "1 minute",
    service: str = DEFAULT_SERVICE,
    env: str = DEFAULT_ENV,
    source_prefix: str = DEFAULT_SOURCE_PREFIX,
) -> DataFrame:
    """Snapshots built continuously from session and load streams."""
    s = sessions.withColumn("query", query_preview("query")).select(
        "hostname", "sampled_at",
        F.struct("pid", "received_at", *_RAW_FIELDS).alias("row"),
        F.lit(None).cast("struct<received_at:timestamp,loadavg:string>").alias("load"),
    )
    lo = loads.select(
        "hostname", "sampled_at",
        F.lit(None).cast(s.schema["row"].dataType).alias("row"),
        F.struct("received_at", "loadavg").alias("load"),
    )
    rows = s.unionByName(lo).withWatermark("sampled_at", lateness)
    grouped = rows.groupBy("hostname", "sampled_at").agg(
        F.collect_list(F.when(F.col("row").isNotNull(), F.struct(
            F.col("row.pid").alias("pid"), F.col("row.received_at").alias("received_at"),
            _null_count("row").alias("nulls"), F.col("row").alias("row")))).alias("rows"),
        F.collect_list("load").alias("loads"),
    )
    return snapshots_from_groups(grouped, service, env, source_prefix)


def snapshots_from_groups(grouped: DataFrame, service: str, env: str, source_prefix: str) -> DataFrame:
    """Builds snapshot rows from per-sample arrays of raw sessions and load lines."""
    # Sorted in a step of its own: inside the lambda below it would be sorted again for each element.
    grouped = grouped.withColumn("rows", F.array_sort("rows"))
    ordered = F.col("rows")
    first_copies = F.filter(
        ordered, lambda r, i: F.coalesce(F.get(ordered, i - 1)["pid"] != r["pid"], F.lit(True))
    )
    kept = F.filter(first_copies, lambda r: (r["pid"] != r["row"]["collector_pid"])
                    & (r["row"]["backend_type"] == CLIENT_BACKEND) & (r["row"]["state"] != "idle"))
    parsed_loads = F.transform(F.col("loads"), lambda x: F.struct(
        x["received_at"].alias("received_at"), parse_loadavg(x["loadavg"]).alias("p")))
    valid_loads = F.filter(parsed_loads, lambda x: x["p"]["is_valid"])
    load = F.array_min(valid_loads)["p"]
    with_parts = grouped.select("hostname", "sampled_at", kept.alias("_kept"), load.alias("_load"))
    exploded_ok = with_parts.where(F.col("_load").isNotNull())
    sessions = F.transform(F.col("_kept"), lambda r: F.struct(
        r["row"]["query_start"].isNull().alias("no_start"),
        r["row"]["query_start"].alias("query_start"),
        r["pid"].alias("pid"),
        _session_of(r).alias("session"),
    ))
    queries = F.transform(F.array_sort(sessions), lambda x: x["session"])
    return exploded_ok.select(
        truncate_to_millis("sampled_at").alias("timestamp"),
        "hostname",
        F.lit(service).alias("service"),
        F.lit(env).alias("env"),
        source_tag(F.col("hostname"), source_prefix).alias("source"),
        F.lit(SNAPSHOT_MESSAGE).alias("message"),
        F.col("_load.load_avg_1m").alias("load_avg_1m"),
        F.col("_load.load_avg_5m").alias("load_avg_5m"),
        F.col("_load.load_avg_15m").alias("load_avg_15m"),
        F.size(queries).cast("int").alias("active_query_count"),
        queries.alias("queries"),
    )


def _session_of(r) -> F.Column:
    """The twelve snapshot session fields of one raw row held in a group's array."""
    row = r["row"]
    now = F.col("sampled_at")
    return F.struct(
        r["pid"].alias("pid"),
        row["usename"].alias("usename"),
        row["application_name"].alias("application_name"),
        F.coalesce(row["client_addr"], F.lit(NO_CLIENT_ADDR)).alias("client_addr"),
        elapsed_seconds(now, row["backend_start"]).alias("backend_uptime_sec"),
        elapsed_seconds(now, row["xact_start"]).alias("transaction_duration_sec"),
        elapsed_seconds(now, row["query_start"]).alias("query_duration_sec"),
        row["state"].alias("state"),
        F.coalesce(row["wait_event_type"], F.lit(NO_WAIT_EVENT_TYPE)).alias("wait_event_type"),
        F.coalesce(row["wait_event"], F.lit(NO_WAIT_EVENT)).alias("wait_event"),
        row["query"].alias("query_preview"),
        row["backend_type"].alias("backend_type"),
    )
