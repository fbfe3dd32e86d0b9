"""Joining the saved slices of a host into continuous extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadscope import schema as S
from loadscope.functions.time import epoch_floor
from loadscope.operators.metrics import exact_mean
from loadscope.session import stored
from loadscope.sources.extracts import parse_json_array, write_json_arrays
from loadscope.sources.snapshot_log import ingest_snapshot_log

EXTRACT = ["hostname", "start_minute"]


def slice_snapshots(extracts: DataFrame) -> DataFrame:
    """Snapshots of all files that are one JSON array, each element judged like a log line."""
    elements = extracts.select("file_name", F.posexplode_outer(parse_json_array("value", "string")).alias("position", "value"))
    return ingest_snapshot_log(elements)


def joined_slices(slices: DataFrame) -> DataFrame:
    """Add ``start_minute``: the first minute of the unbroken run of covered minutes that each slice is part of."""
    earlier = Window.partitionBy("hostname").orderBy("first_minute", "last_minute", "file_name")
    covered = F.max("last_minute").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    breaks = covered.isNull() | (F.unix_seconds("first_minute") - F.unix_seconds(covered) > 60)
    marked = slices.withColumn("begins", F.when(breaks, F.col("first_minute")))
    return marked.withColumn("start_minute", F.max("begins").over(earlier)).drop("begins")


def join_extract_slices(extracts: DataFrame, root: str) -> DataFrame:
    """Join slices that share or touch a minute, write each joined extract, and return its statistics.

    A slice is one file's snapshots of one host, and covers all minutes from
    its first snapshot to its last.  Of snapshots with equal host and time the
    one in the first file counts, then the earliest in its array.

    ``root/arrays`` gets one JSON array per joined extract in time order, and
    ``root/rejected`` the names of files that are not one JSON array.
    """
    found = stored(slice_snapshots(extracts).withColumn("minute", epoch_floor("timestamp", 60)), "slice-snapshots")
    slices = found.groupBy("file_name", "hostname").agg(F.min("minute").alias("first_minute"), F.max("minute").alias("last_minute"))
    slices = stored(joined_slices(slices), "joined-slices")

    rest = [f for f in S.SNAPSHOT_FIELDS if f not in ("hostname", "timestamp")]
    placed = found.join(slices.select("file_name", "hostname", "start_minute"), ["file_name", "hostname"])
    once = placed.groupBy("hostname", "timestamp", "start_minute").agg(F.min_by(F.struct(*rest), F.struct("file_name", "position")).alias("s"))
    snaps = stored(once.select(*EXTRACT, "timestamp", "s.*"), "joined-snapshots")
    stats = snaps.groupBy(*EXTRACT).agg(
        F.count("*").alias("snapshot_count"),
        F.min("load_avg_1m").alias("min_load"),
        F.max("load_avg_1m").alias("max_load"),
        exact_mean(F.col("load_avg_1m"), F.count("*")).alias("avg_load"),
    )
    counts = slices.groupBy(*EXTRACT).agg(F.max("last_minute").alias("end_minute"), F.count("*").alias("slice_count"))

    named = snaps.withColumns({"host": F.col("hostname"), "start": F.date_format("start_minute", "yyyyMMdd'T'HHmm")})
    write_json_arrays(named, ["host", "start"], f"{root}/arrays")
    extracts.where(parse_json_array("value", "string").isNull()).select("file_name").write.text(f"{root}/rejected")
    return counts.join(stats, EXTRACT).select(*EXTRACT, "end_minute", "slice_count", "snapshot_count", "min_load", "max_load", "avg_load")
