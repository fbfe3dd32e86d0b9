"""One job that refreshes every dashboard widget from a single scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.operators import metrics, rankings, search
from loadscope.operators.snapshots import session_field_arrays
from loadscope.session import job_folder

# Columns the ten widgets read, besides the snapshot key.
WIDGET_COLUMNS = ["source", "hostname", "timestamp", "load_avg_1m", "active_query_count"]
WIDGET_SESSION_FIELDS = ["application_name", "wait_event_type", "query_duration_sec"]


def shared_snapshots(spark: SparkSession, snapshots: DataFrame, start, end, folder: str) -> DataFrame:
    """Distinct in-range snapshots with the widget columns, written once and read back."""
    rows = snapshots
    if start is not None:
        rows = rows.where(F.col("timestamp") >= F.to_timestamp(F.lit(start)))
    if end is not None:
        rows = rows.where(F.col("timestamp") <= F.to_timestamp(F.lit(end)))
    narrow = rows.select(*WIDGET_COLUMNS, *session_field_arrays(WIDGET_SESSION_FIELDS)).distinct()
    narrow = narrow.select(*WIDGET_COLUMNS, F.arrays_zip(*WIDGET_SESSION_FIELDS).alias("queries"))
    narrow.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def _long(df: DataFrame, widget: str, ts=None, label=None, value=None, detail=None) -> DataFrame:
    def lit_or(c, t):
        return F.lit(None).cast(t) if c is None else (F.col(c) if isinstance(c, str) else c).cast(t)

    return df.select(
        F.lit(widget).alias("widget"), F.col("source"), lit_or(ts, "timestamp").alias("ts"),
        lit_or(label, "string").alias("label"), lit_or(value, "double").alias("value"),
        lit_or(detail, "string").alias("detail"),
    )


def refresh_widgets(spark: SparkSession, snapshots: DataFrame, rules: DataFrame, start=None, end=None,
                    folder: str | None = None) -> DataFrame:
    snaps = shared_snapshots(spark, snapshots, start, end, folder or job_folder(spark, "dashboard"))
    parts = [
        _long(metrics.load_timeseries(snaps), "load_timeseries", "bucket_start", value="avg_load"),
        _long(metrics.query_count_timeseries(snaps), "query_count_timeseries", "bucket_start", value="avg_query_count"),
        _long(metrics.current_load_tile(snaps, rules), "current_load", value="avg_load", detail="severity"),
        _long(metrics.current_query_count_tile(snaps, rules), "current_query_count", value="avg_query_count",
              detail="severity"),
        _long(metrics.peak_load_last_hour(snaps), "peak_load_last_hour", "as_of", value="peak_load"),
        _long(metrics.peak_query_count_last_hour(snaps), "peak_query_count_last_hour", "as_of", value="peak_query_count"),
        _long(rankings.top_applications(snaps), "top_applications", label="application_name", value="snapshot_count",
              detail=F.col("rank")),
        _long(rankings.top_wait_event_types(snaps), "top_wait_event_types", label="wait_event_type",
              value="snapshot_count", detail=F.col("rank")),
        _long(search.query_count_above(snaps, 50), "high_load_events", "timestamp", label="hostname",
              value="active_query_count"),
        _long(search.long_running_query_rows(snaps).distinct(), "long_running_queries", "timestamp", label="hostname",
              detail=F.to_json(F.struct("application_names", "query_durations", "wait_event_types"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
