"""Approximate aggregates for long histories.

Percentiles use Spark's mergeable quantile sketch (``percentile_approx``)
and distinct counts its HyperLogLog++ sketch (``approx_count_distinct``);
both aggregate map-side into fixed-size buffers, so a source holding most of
the data costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.functions.time import epoch_floor
from loadscope.operators.snapshots import distinct_snapshots, snapshot_sessions

QUANTILES = [0.5, 0.95, 0.99]
# Sketch accuracy: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of distinct-count estimates.
DISTINCT_RSD = 0.01


def _percentiles(value: str, prefix: str = "p") -> list:
    sketch = F.percentile_approx(value, QUANTILES, PERCENTILE_ACCURACY)
    return [sketch, [f"{prefix}{int(q * 100)}" for q in QUANTILES]]


def load_percentiles_hourly(snapshots: DataFrame) -> DataFrame:
    """Per source and UTC hour: approximate median, p95 and p99 of load, exact count and max."""
    snaps = distinct_snapshots(snapshots, "load_avg_1m")
    sketch, names = _percentiles("load_avg_1m")
    agg = snaps.groupBy("source", epoch_floor("timestamp", 3600).alias("hour")).agg(
        F.count("*").alias("snapshot_count"), sketch.alias("_q"), F.max("load_avg_1m").alias("max_load")
    )
    return agg.select("source", "hour", "snapshot_count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)],
                      "max_load")


def query_duration_percentiles(snapshots: DataFrame) -> DataFrame:
    """Per source and application: approximate median, p95 and p99 of query age."""
    sessions = snapshot_sessions(snapshots, ["application_name", "query_duration_sec"])
    known = sessions.where(F.col("query_duration_sec").isNotNull() & F.col("application_name").isNotNull())
    sketch, names = _percentiles("query_duration_sec")
    agg = known.groupBy("source", "application_name").agg(F.count("*").alias("session_count"), sketch.alias("_q"))
    return agg.select("source", "application_name", "session_count",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_queries(snapshots: DataFrame) -> DataFrame:
    """Per source: exact session count and an estimate of distinct query texts."""
    sessions = snapshot_sessions(snapshots, ["query_preview"])
    texts = sessions.where(F.col("query_preview").isNotNull())
    return texts.groupBy("source").agg(
        F.count("*").alias("session_count"),
        F.approx_count_distinct("query_preview", DISTINCT_RSD).alias("distinct_queries"),
    )


def heavy_applications(snapshots: DataFrame, share: float = 0.05) -> DataFrame:
    """Applications holding at least ``share`` of a source's captured sessions.

    Counts per (source, application) are combined map-side, so each task
    ships one small row per pair it saw; the counts are exact, which is the
    tightest answer the estimate allows.
    """
    snaps = distinct_snapshots(snapshots, F.col("queries.application_name").alias("_apps"))
    apps = snaps.select("source", F.explode("_apps").alias("application_name")).where(
        F.col("application_name").isNotNull()
    )
    per_app = apps.groupBy("source", "application_name").agg(F.count("*").alias("estimated_sessions"))
    totals = per_app.groupBy("source").agg(F.sum("estimated_sessions").alias("total_sessions"))
    joined = per_app.join(totals, "source")
    return joined.where(F.col("estimated_sessions") >= F.lit(float(share)) * F.col("total_sessions")).select(
        "source", "application_name", "estimated_sessions", F.col("total_sessions").cast("long").alias("total_sessions")
    )
