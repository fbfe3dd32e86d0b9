"""Streaming jobs over the tables of a data folder.

Each job reads its table as a stream, runs until everything present is
processed (``availableNow``) into a parquet sink with a checkpoint, and
returns the sink's contents.  Given the same ``folder`` again, a job goes on
where it stopped and adds only what is new; without one it starts afresh
under ``spark.checkpoint.dir``.  Run the functions of ``loadscope.streaming`` with a
processing-time trigger to keep them live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadscope.session import job_folder
from loadscope.sources.snapshot_log import drop_empty_lines, ingest_snapshot_log
from loadscope.sources.tables import read_table
from loadscope.streaming import feeds, windows
from loadscope.streaming.capture import capture_stream
from loadscope.streaming.current import LastHourPeaks, current_rows, save_changes
from loadscope.streaming.growing_files import read_growing_files
from loadscope.streaming.replay import replay
from loadscope.streaming.run import run_batches, run_to_parquet
from loadscope.streaming.sources import read_line_stream, read_load_stream, read_session_stream


def _run(spark: SparkSession, df: DataFrame, job: str, folder: str | None) -> DataFrame:
    folder = folder or job_folder(spark, job)
    run_to_parquet(df, f"{folder}/sink", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/sink")


def _lines(spark, data_dir):
    return read_line_stream(spark, f"{data_dir}/snapshot_lines.parquet*")


def ingest_log_files(spark, log_folder: str, log_sources: DataFrame, folder: str | None = None) -> DataFrame:
    """Store the snapshots of log files with their agent tags; a later call adds new files and new lines of old ones."""
    return _run(spark, feeds.tagged_snapshot_feed(feeds.log_line_feed(read_growing_files(spark, log_folder)), log_sources), "log-files", folder)


def follow_log_files(spark, log_folder: str, folder: str | None = None) -> DataFrame:
    """Store every finished, non-empty line of log files that keep growing; a later call adds the new lines."""
    return _run(spark, drop_empty_lines(read_growing_files(spark, log_folder)), "log-lines", folder)


def stream_tagged_snapshots(spark, data_dir, folder: str | None = None):
    """Every valid log line as a typed snapshot with its host's agent tags, stored as it arrives."""
    tagged = feeds.tagged_snapshot_feed(_lines(spark, data_dir), read_table(spark, data_dir, "log_sources"))
    return _run(spark, tagged, "tagged-snapshots", folder)


def stream_high_load_events(spark, data_dir, folder: str | None = None):
    """The busy-moments event list, kept live from the log-line stream."""
    return _run(spark, feeds.high_load_event_feed(_lines(spark, data_dir)), "high-load-events", folder)


def stream_long_running_queries(spark, data_dir, folder: str | None = None):
    """The long-running-query event list, kept live from the log-line stream."""
    return _run(spark, feeds.long_running_query_feed(_lines(spark, data_dir)), "long-running-queries", folder)


def stream_load_alerts(spark, data_dir, folder: str | None = None):
    """An alert row for each logged snapshot whose load passes the warning threshold."""
    rules = read_table(spark, data_dir, "severity_rules")
    return _run(spark, feeds.load_alert_feed(_lines(spark, data_dir), rules), "load-alerts", folder)


def stream_minute_timeseries(spark, data_dir, folder: str | None = None):
    """Per-source one-minute load and session means, each snapshot once, data later than a minute dropped.

    The lines are replayed in the order in which they arrived.
    """
    folder = folder or job_folder(spark, "minute-timeseries")

    def start(lines):
        series = windows.minute_timeseries(ingest_snapshot_log(lines))
        return run_to_parquet(series, f"{folder}/sink", f"{folder}/checkpoint", available_now=False, processing_time="0 seconds")

    replay(read_table(spark, data_dir, "snapshot_lines"), f"{folder}/lines", start)
    return spark.read.parquet(f"{folder}/sink")


def stream_hourly_peaks(spark, data_dir, folder: str | None = None):
    """Peak load and sessions per source over one-hour windows sliding every five minutes, open windows included."""
    folder = folder or job_folder(spark, "hourly-peaks")
    peaks = windows.sliding_peaks(ingest_snapshot_log(_lines(spark, data_dir)))
    run_batches(peaks, save_changes(f"{folder}/sink"), f"{folder}/checkpoint", output_mode="update")
    return current_rows(spark, f"{folder}/sink", ["source", "window_start", "window_end"])


def stream_last_hour_peaks(spark, data_dir, folder: str | None = None):
    """Per source, peak load and sessions in the hour up to its latest logged snapshot, however late its lines arrive."""
    folder = folder or job_folder(spark, "last-hour-peaks")
    peaks = LastHourPeaks(f"{folder}/sink")
    run_batches(ingest_snapshot_log(_lines(spark, data_dir)), peaks.save, f"{folder}/checkpoint")
    return peaks.read(spark)


def stream_capture_snapshots(spark, data_dir, folder: str | None = None):
    """Snapshots built continuously from the raw session and load streams."""
    sessions = read_session_stream(spark, f"{data_dir}/session_samples.parquet*")
    loads = read_load_stream(spark, f"{data_dir}/load_samples.parquet*")
    return _run(spark, capture_stream(sessions, loads), "capture", folder)
