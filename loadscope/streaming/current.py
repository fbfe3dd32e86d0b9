"""Sinks that hold one current row for each key while a stream runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.session import delete_folder, finished_folders


def save_changes(sink: str):
    """A batch writer that appends changed rows with the number of their batch."""

    def save(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch)).write.mode("append").parquet(sink)

    return save


def current_rows(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The latest row of every key; a batch written again after a restart changes nothing."""
    changes = spark.read.parquet(sink)
    rest = [c for c in changes.columns if c not in (*keys, "batch")]
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("row")).select(*keys, "row.*")


RECENT = "source string, timestamp timestamp, load_avg_1m double, active_query_count int"


class LastHourPeaks:
    """The highest load and session count of each source in the hour up to its latest snapshot.

    Every batch leaves a new version of two small tables: the recent snapshots
    of each source (at most one row for each instant in the hour) and its
    peaks.  A version follows from the one before and its batch alone, so a
    batch that runs again after a failure gives the same one.
    """

    def __init__(self, folder: str, lookback_seconds: int = 3600):
        self.folder, self.lookback, self.made = folder, lookback_seconds, []

    def save(self, snapshots: DataFrame, batch: int) -> None:
        spark = snapshots.sparkSession
        before = self._latest(spark, "recent", below=batch)
        new = snapshots.select("source", "timestamp", "load_avg_1m", "active_query_count")
        rows = new.union(spark.read.schema(RECENT).parquet(before)) if before else new
        per_instant = rows.groupBy("source", "timestamp").agg(F.max("load_avg_1m").alias("load_avg_1m"), F.max("active_query_count").alias("active_query_count"))
        latest = rows.groupBy(F.col("source").alias("of")).agg(F.max("timestamp").alias("as_of"))
        since = F.unix_micros("as_of") - self.lookback * 1_000_000
        recent = per_instant.join(latest, F.col("source").eqNullSafe(F.col("of"))).where(F.unix_micros("timestamp") > since)
        version = f"{batch:012d}-{uuid.uuid4().hex}"
        recent.select(*per_instant.columns).write.parquet(f"{self.folder}/recent/{version}")
        peaks = spark.read.schema(RECENT).parquet(f"{self.folder}/recent/{version}").groupBy("source")
        peaks = peaks.agg(F.max("timestamp").alias("as_of"), F.max("load_avg_1m").alias("peak_load"), F.max("active_query_count").alias("peak_query_count"))
        peaks.write.parquet(f"{self.folder}/peaks/{version}")
        self.made.append(version)
        for old in self.made[:-2]:  # readers may still be at the version before this one
            for table in ("recent", "peaks"):
                delete_folder(spark, f"{self.folder}/{table}/{old}")
        self.made = self.made[-2:]

    def _latest(self, spark: SparkSession, table: str, below: int | None = None) -> str | None:
        versions = finished_folders(spark, f"{self.folder}/{table}/*")
        return max((v for v in versions if below is None or int(v.rsplit("/", 1)[1][:12]) < below), default=None)

    def read(self, spark: SparkSession) -> DataFrame:
        """The peaks as of the last finished batch."""
        return spark.read.parquet(self._latest(spark, "peaks"))
