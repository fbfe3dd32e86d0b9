"""Aggregates over snapshots: dashboard charts, tiles and fleet summaries.

Aggregations group by ``source`` and a time key and run as partial (map-side)
and final aggregation, so the shuffle carries one small row per group and
task.  Repeated snapshots are removed first, on the two or three columns the
aggregate reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.functions.display import display_value, severity
from loadscope.functions.time import epoch_floor, utc_date, utc_hour_of_day
from loadscope.operators.snapshots import SNAPSHOT_KEY, distinct_snapshots, in_spans

DEFAULT_BUCKET_SECONDS = 60


def exact_mean(value: Column, count: Column) -> Column:
    """Mean as an exact decimal sum divided by the count.

    Summing doubles in a different order can change the last digit; a decimal
    sum cannot, so reruns and repartitioned runs agree bit for bit.
    """
    return (F.sum(value.cast("decimal(38,10)")).cast("double") / count)


def load_timeseries(snapshots: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Mean one-minute load per source and epoch-aligned bucket.

    Buckets are half-open ``[bucket_start, bucket_start + bucket)`` in UTC;
    buckets without snapshots are omitted.
    """
    snaps = distinct_snapshots(snapshots, "load_avg_1m")
    bucketed = snaps.withColumn("bucket_start", epoch_floor("timestamp", bucket_seconds))
    return bucketed.groupBy("source", "bucket_start").agg(
        exact_mean(F.col("load_avg_1m"), F.count("*")).alias("avg_load"),
        F.count("*").alias("snapshot_count"),
    )


def query_count_timeseries(snapshots: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Mean captured sessions per snapshot, per source and bucket; empty snapshots count 0."""
    snaps = distinct_snapshots(snapshots, "active_query_count")
    bucketed = snaps.withColumn("bucket_start", epoch_floor("timestamp", bucket_seconds))
    return bucketed.groupBy("source", "bucket_start").agg(
        (F.sum("active_query_count") / F.count("*")).alias("avg_query_count"),
        F.count("*").alias("snapshot_count"),
    )


def series_summary(series: DataFrame, value: str, time_col: str = "bucket_start") -> DataFrame:
    """Legend of a chart: mean, maximum and last value of a per-source series.

    Each bucket weighs the same.  The last value is that of the latest bucket.
    """
    return series.groupBy("source").agg(
        exact_mean(F.col(value), F.count("*")).alias("avg_of_buckets"),
        F.max(value).alias("max_of_buckets"),
        F.max_by(value, time_col).alias("last_value"),
        F.count("*").alias("bucket_count"),
    )


def load_series_legend(snapshots: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The load chart's legend: average, maximum and last bucket mean."""
    return series_summary(load_timeseries(snapshots, bucket_seconds), "avg_load")


def with_rule(df: DataFrame, rules: DataFrame, metric: str, **renames: str) -> DataFrame:
    """Attaches the severity rule of ``metric`` to every row of ``df``.

    Metric names are unique in the rule table, so the filtered side is at
    most one row and is broadcast; the join is an equi-join on the metric
    name.  ``renames`` maps rule columns to new names.
    """
    key = f"_rule_metric_{metric}"
    picked = rules.where(F.col("metric") == metric).select(
        F.col("metric").alias(key),
        *[F.col(c).alias(renames.get(c, c)) for c in ("warning", "critical", "display_decimals")],
    )
    return df.withColumn(key, F.lit(metric)).join(F.broadcast(picked), key).drop(key)


def metric_tile(snapshots: DataFrame, rules: DataFrame, metric: str, out: str) -> DataFrame:
    """A "current value" tile: mean of ``metric`` per source, display value, severity.

    Severity is judged on the unrounded mean; the rule table is a handful of
    rows, so it is broadcast.
    """
    snaps = distinct_snapshots(snapshots, metric)
    means = snaps.groupBy("source").agg(exact_mean(F.col(metric), F.count("*")).alias(out))
    tiled = with_rule(means, rules, metric)
    return tiled.select(
        "source",
        out,
        display_value(F.col(out), F.col("display_decimals")).alias("display_value"),
        severity(F.col(out), F.col("warning"), F.col("critical")).alias("severity"),
    )


def current_load_tile(snapshots: DataFrame, rules: DataFrame) -> DataFrame:
    return metric_tile(snapshots, rules, "load_avg_1m", "avg_load")


def current_query_count_tile(snapshots: DataFrame, rules: DataFrame) -> DataFrame:
    tile = metric_tile(snapshots, rules, "active_query_count", "avg_query_count")
    return tile


def peak_in_lookback(snapshots: DataFrame, metric: str, out: str, lookback_seconds: int = 3600) -> DataFrame:
    """Maximum of ``metric`` per source over ``(as_of - lookback, as_of]``.

    ``as_of`` is the source's latest snapshot.  A maximum is the same with or
    without repeated snapshots, so repeats are not removed.
    """
    snaps = snapshots.select("source", "timestamp", metric)
    latest = snaps.groupBy("source").agg(F.max("timestamp").alias("span_end"))
    after = F.timestamp_micros(F.unix_micros("span_end") - int(lookback_seconds * 1_000_000) + 1)
    recent = in_spans(snaps, latest.withColumn("span_start", after))
    return recent.groupBy("source", F.col("span_end").alias("as_of")).agg(F.max(metric).alias(out))


def peak_load_last_hour(snapshots: DataFrame, lookback_seconds: int = 3600, decimals: int = 1) -> DataFrame:
    peaks = peak_in_lookback(snapshots, "load_avg_1m", "peak_load", lookback_seconds)
    return peaks.withColumn("display_value", display_value(F.col("peak_load"), decimals))


def peak_query_count_last_hour(snapshots: DataFrame, lookback_seconds: int = 3600) -> DataFrame:
    return peak_in_lookback(snapshots, "active_query_count", "peak_query_count", lookback_seconds)


def load_stats(snapshots: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Count and unweighted min, max and mean one-minute load of a set of snapshots."""
    group = group or []
    snaps = distinct_snapshots(snapshots, *group, "load_avg_1m") if group else distinct_snapshots(snapshots, "load_avg_1m")
    return snaps.groupBy(*group).agg(
        F.count("*").alias("snapshot_count"),
        F.min("load_avg_1m").alias("min_load"),
        F.max("load_avg_1m").alias("max_load"),
        exact_mean(F.col("load_avg_1m"), F.count("*")).alias("avg_load"),
    )


def fleet_load_overview(snapshots: DataFrame, high_load: float = 30.0) -> DataFrame:
    """One summary row per source: coverage, load, sessions and empty snapshots."""
    snaps = distinct_snapshots(snapshots, "load_avg_1m", "active_query_count")
    return snaps.groupBy("source").agg(
        F.count("*").alias("snapshot_count"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        exact_mean(F.col("load_avg_1m"), F.count("*")).alias("avg_load"),
        F.max("load_avg_1m").alias("max_load"),
        F.max("active_query_count").alias("max_query_count"),
        F.count_if(F.col("active_query_count") == 0).alias("empty_snapshots"),
        F.count_if(F.col("load_avg_1m") > F.lit(float(high_load))).alias("high_load_snapshots"),
    )


def hourly_load_profile(snapshots: DataFrame) -> DataFrame:
    """Typical and peak load and sessions per source and UTC hour of day, all dates pooled."""
    snaps = distinct_snapshots(snapshots, "load_avg_1m", "active_query_count")
    return snaps.groupBy("source", utc_hour_of_day("timestamp").alias("hour_of_day")).agg(
        F.count("*").alias("snapshot_count"),
        exact_mean(F.col("load_avg_1m"), F.count("*")).alias("avg_load"),
        F.max("load_avg_1m").alias("max_load"),
        (F.sum("active_query_count") / F.count("*")).alias("avg_query_count"),
    )


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation; null for fewer than two points or a constant side."""
    n = F.count(F.when(x.isNotNull() & y.isNotNull(), 1))
    c = F.corr(x, y)
    return F.when((n >= 2) & ~F.isnan(c), c)


def load_vs_sessions_correlation(snapshots: DataFrame) -> DataFrame:
    """How strongly load follows the captured session count, per source."""
    snaps = distinct_snapshots(snapshots, "load_avg_1m", "active_query_count")
    return snaps.groupBy("source").agg(
        F.count("*").alias("snapshot_count"),
        pearson(F.col("load_avg_1m"), F.col("active_query_count").cast("double")).alias("correlation"),
    )


def snapshot_severity(snapshots: DataFrame, rules: DataFrame) -> DataFrame:
    """Load and session-count severity of every snapshot by the dashboard thresholds."""
    snaps = distinct_snapshots(snapshots, "load_avg_1m", "active_query_count")
    rated = with_rule(snaps, rules, "load_avg_1m", warning="lw", critical="lc", display_decimals="ld")
    rated = with_rule(rated, rules, "active_query_count", warning="cw", critical="cc", display_decimals="cd")
    return rated.select(
        "source", "hostname", "timestamp", "load_avg_1m", "active_query_count",
        severity(F.col("load_avg_1m"), F.col("lw"), F.col("lc")).alias("load_severity"),
        severity(F.col("active_query_count"), F.col("cw"), F.col("cc")).alias("count_severity"),
    )


def snapshot_count_consistency(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose stored session count differs from the length of their array."""
    sized = snapshots.select(
        "hostname", "timestamp", "active_query_count", F.size("queries").cast("int").alias("array_size")
    )
    return sized.where(~F.col("active_query_count").eqNullSafe(F.col("array_size"))).distinct()


def duplicate_snapshot_report(snapshots: DataFrame) -> DataFrame:
    """Snapshots stored more than once, with their number of copies."""
    return (
        snapshots.groupBy(*SNAPSHOT_KEY)
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
    )


def coverage_by_day(snapshots: DataFrame) -> DataFrame:
    """Snapshot count and first and last time per host and UTC day."""
    snaps = snapshots.select("hostname", "timestamp").distinct()
    return snaps.groupBy("hostname", utc_date("timestamp").alias("day")).agg(
        F.count("*").alias("snapshot_count"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
