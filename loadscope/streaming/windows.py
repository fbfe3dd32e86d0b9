"""Watermarked time windows over the stream of snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LATENESS = "1 minute"


def deduplicated(snapshots: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Snapshots with a watermark, each ``(hostname, timestamp)`` once.

    A snapshot shipped twice within the lateness allowance counts once; data
    later than the allowance is dropped by the window that follows.
    """
    return snapshots.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(["hostname", "timestamp"])


def minute_timeseries(snapshots: DataFrame, lateness: str = DEFAULT_LATENESS, bucket: str = "1 minute") -> DataFrame:
    """Per source and bucket: mean load, mean sessions and the snapshot count."""
    snaps = deduplicated(snapshots, lateness)
    agg = snaps.groupBy("source", F.window("timestamp", bucket)).agg(
        F.avg("load_avg_1m").alias("avg_load"),
        F.avg("active_query_count").alias("avg_query_count"),
        F.count("*").alias("snapshot_count"),
    )
    return agg.select("source", F.col("window.start").alias("bucket_start"), "avg_load", "avg_query_count",
                      "snapshot_count")


def sliding_peaks(snapshots: DataFrame, lateness: str = DEFAULT_LATENESS, length: str = "1 hour",
                  slide: str = "5 minutes") -> DataFrame:
    """Per source, peak load and peak sessions over sliding windows."""
    snaps = deduplicated(snapshots, lateness)
    agg = snaps.groupBy("source", F.window("timestamp", length, slide)).agg(
        F.max("load_avg_1m").alias("peak_load"),
        F.max("active_query_count").alias("peak_query_count"),
        F.count("*").alias("snapshot_count"),
    )
    return agg.select("source", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "peak_load", "peak_query_count", "snapshot_count")
