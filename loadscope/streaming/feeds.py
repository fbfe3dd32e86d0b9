"""Stateless live feeds from the log-line stream: event lists and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.functions.display import severity
from loadscope.operators.metrics import with_rule
from loadscope.operators.search import long_running_query_rows
from loadscope.sources.snapshot_log import attach_log_source, ingest_snapshot_log

LINE_KEY = ["file_path", "line_no"]


def log_line_feed(lines: DataFrame) -> DataFrame:
    """Lines of followed log files in the form of stored ones: a file has no line numbers, and a line arrives when it is read."""
    return lines.select("file_path", F.lit(None).cast("long").alias("line_no"), F.current_timestamp().alias("arrived_at"), "value")


def tagged_snapshot_feed(lines: DataFrame, log_sources: DataFrame) -> DataFrame:
    """Valid lines as typed snapshots, with the tags that the log agent's configuration gives their folder.

    Like the agent, it takes only files in a configured folder.
    """
    return attach_log_source(ingest_snapshot_log(lines), log_sources)


def high_load_event_feed(lines: DataFrame, n: int = 50) -> DataFrame:
    """Valid lines with more than ``n`` sessions; late and repeated lines are kept."""
    snaps = ingest_snapshot_log(lines)
    return snaps.where(F.col("active_query_count") > F.lit(int(n))).select(
        *LINE_KEY, "timestamp", "source", "hostname", "load_avg_1m", "active_query_count"
    )


def long_running_query_feed(lines: DataFrame, seconds: float = 60.0) -> DataFrame:
    """Valid lines holding a query older than ``seconds``, with every session's fields."""
    return long_running_query_rows(ingest_snapshot_log(lines), seconds, keys=LINE_KEY)


def load_alert_feed(lines: DataFrame, rules: DataFrame, metric: str = "load_avg_1m") -> DataFrame:
    """An alert per valid line whose load is above the warning threshold, with its severity.

    The rule of one metric is a single row, joined to the stream by broadcast.
    """
    snaps = with_rule(ingest_snapshot_log(lines), rules, metric)
    alerts = snaps.where(F.col("load_avg_1m") > F.col("warning"))
    return alerts.select(
        *LINE_KEY, "timestamp", "source", "hostname", "load_avg_1m",
        severity(F.col("load_avg_1m"), F.col("warning"), F.col("critical")).alias("severity"),
    )
