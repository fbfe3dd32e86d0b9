"""An archive of the snapshot log: every snapshot once, by UTC hour and source, with a summary of each hour.

Log lines can be archived in any order and division, and again.  A run adds
only what the archive lacks.  If a later run brings another copy of a snapshot
that takes precedence, both are stored and readers take the preferred one.  So
no stored file is ever changed, and a run that broke off is simply repeated.

``root/snapshots`` has a folder for each hour and source, so reading some
minutes or the latest peaks opens only the hours they touch.  ``root/hours``
has a summary of the hours that each run touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadscope import schema as S
from loadscope.functions.time import epoch_floor
from loadscope.operators.metrics import exact_mean
from loadscope.session import finished_folders, stored
from loadscope.sources.snapshot_log import ingest_snapshot_log, minute_bounds

#: Of copies of one snapshot, the one with the smallest of these counts.
PRECEDENCE = ["arrived_at", "file_path", "line_no"]
_LINE_FIELDS = [f for f in S.SNAPSHOT_LINE.fields if f.name in PRECEDENCE]
STORED = T.StructType([*S.SNAPSHOT.fields, *_LINE_FIELDS, T.StructField("hour_key", T.LongType()), T.StructField("source_tag", T.StringType())])
HOURS = """hour_key long, source string, snapshot_count long, first_time timestamp, last_time timestamp,
           avg_load double, peak_load double, peak_query_count int, run int"""


def hour_key(time: str = "timestamp") -> Column:
    """Whole hours since the epoch."""
    return F.floor(F.unix_seconds(time) / 3600)


def _preferred(rows: DataFrame) -> DataFrame:
    """One row for each host and time: the copy that takes precedence."""
    rest = [c for c in rows.columns if c not in ("hostname", "timestamp")]
    best = F.min_by(F.struct(*rest), F.struct(*PRECEDENCE)).alias("best")
    return rows.groupBy("hostname", "timestamp").agg(best).select("hostname", "timestamp", "best.*")


def _stored_rows(spark: SparkSession, root: str, hours: Column) -> DataFrame:
    """Stored rows of the hours that meet a condition on ``hour_key``; other folders aren't opened."""
    if not finished_folders(spark, f"{root}/snapshots"):
        return spark.createDataFrame([], STORED).where(F.lit(False))  # so the planner sees that it's empty and drops joins with it
    return spark.read.schema(STORED).parquet(f"{root}/snapshots").where(hours)


def archive_lines(lines: DataFrame, root: str) -> None:
    """Add the snapshots of valid log lines to the archive at ``root``, which may be new."""
    spark = lines.sparkSession
    valid = ingest_snapshot_log(lines).select(*S.SNAPSHOT_FIELDS, *PRECEDENCE).withColumn("hour_key", hour_key())
    new = stored(_preferred(valid), "archive-input")
    touched = F.col("hour_key").isin([row[0] for row in new.select("hour_key").distinct().collect()])

    known = _stored_rows(spark, root, touched).select("hostname", "timestamp", F.struct(*PRECEDENCE).alias("known"))
    held = known.groupBy("hostname", "timestamp").agg(F.min("known").alias("known"))
    lacking = new.join(held, ["hostname", "timestamp"], "left").where(F.col("known").isNull() | (F.struct(*PRECEDENCE) < F.col("known")))
    divided = lacking.drop("known").withColumn("source_tag", F.coalesce("source", F.lit(""))).hint("rebalance", "hour_key", "source_tag")
    divided.write.mode("append").partitionBy("hour_key", "source_tag").parquet(f"{root}/snapshots")

    runs = finished_folders(spark, f"{root}/hours/run=*")
    run = 1 + max((int(r.rsplit("=", 1)[1]) for r in runs), default=0)
    measures = _stored_rows(spark, root, touched).select(
        "hostname", "timestamp", "hour_key", "source", "load_avg_1m", "active_query_count", *PRECEDENCE
    )
    summary = _preferred(measures).groupBy("hour_key", "source").agg(
        F.count("*").alias("snapshot_count"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        exact_mean(F.col("load_avg_1m"), F.count("*")).alias("avg_load"),
        F.max("load_avg_1m").alias("peak_load"),
        F.max("active_query_count").alias("peak_query_count"),
    )
    summary.write.mode("overwrite").parquet(f"{root}/hours/run={run}")


def archived_hours(spark: SparkSession, root: str) -> DataFrame:
    """A row for each source and hour with its snapshot count, first and last time, mean and peak load, and most sessions."""
    runs = finished_folders(spark, f"{root}/hours/run=*")
    hours = spark.read.schema(HOURS).option("basePath", f"{root}/hours").parquet(*runs)
    latest = hours.groupBy("hour_key").agg(F.max("run").alias("run"))
    current = hours.join(latest, ["hour_key", "run"])
    start = F.timestamp_seconds(F.col("hour_key") * 3600).alias("hour_start")
    return current.select("source", start, "snapshot_count", "first_time", "last_time", "avg_load", "peak_load", "peak_query_count")


def read_archived_interval(spark: SparkSession, root: str, start_minute: str, end_minute: str, source: str | None = None) -> DataFrame:
    """Snapshots of whole UTC minutes (``YYYY-MM-DDTHH:MM``, the end minute included), of one source if given."""
    start, end = (int((t - S.EPOCH).total_seconds()) for t in minute_bounds(start_minute, end_minute))
    rows = _preferred(_stored_rows(spark, root, F.col("hour_key").between(start // 3600, (end - 1) // 3600)).drop("source_tag"))
    seconds = F.unix_seconds("timestamp")
    inside = (seconds >= start) & (seconds < end)
    return rows.where(inside if source is None else inside & (F.col("source") == source)).select(*S.SNAPSHOT_FIELDS)


def archived_peaks(spark: SparkSession, root: str, lookback_seconds: int = 3600) -> DataFrame:
    """``source, as_of, peak_load, peak_query_count`` over the span up to each source's latest snapshot.

    Hours that lie wholly in the span come from the summaries; only the hour
    in which it begins is read.
    """
    hours = archived_hours(spark, root)
    after = F.timestamp_micros(F.unix_micros("as_of") - lookback_seconds * 1_000_000).alias("after")
    spans = stored(hours.groupBy(F.col("source").alias("of")).agg(F.max("last_time").alias("as_of")).select("of", "as_of", after), "spans")
    same = F.col("source").eqNullSafe(F.col("of"))
    peaks = ["peak_load", "peak_query_count"]
    whole = hours.join(spans, same).where(F.col("hour_start") > F.col("after")).select("source", "as_of", *peaks)
    begun = [row[0] for row in spans.select(hour_key("after")).distinct().collect()]
    rows = _preferred(_stored_rows(spark, root, F.col("hour_key").isin(begun)).drop("source_tag", "queries"))
    edge = rows.join(spans, same).where((F.col("timestamp") > F.col("after")) & (epoch_floor("timestamp", 3600) <= F.col("after")))
    edge = edge.select("source", "as_of", F.col("load_avg_1m").alias("peak_load"), F.col("active_query_count").alias("peak_query_count"))
    return whole.union(edge).groupBy("source", "as_of").agg(*(F.max(p).alias(p) for p in peaks))
