"""Jobs built on approximate aggregates, for long histories."""

from __future__ import annotations

from loadscope.operators import approx
from loadscope.sources.tables import read_table


def load_percentiles_hourly(spark, data_dir):
    """Approximate median, p95 and p99 of load per source and UTC hour."""
    return approx.load_percentiles_hourly(read_table(spark, data_dir, "snapshots"))


def query_duration_percentiles(spark, data_dir):
    """Approximate median, p95 and p99 of query age per source and application."""
    return approx.query_duration_percentiles(read_table(spark, data_dir, "snapshots"))


def approx_distinct_queries(spark, data_dir):
    """Approximate number of distinct query texts per source."""
    return approx.approx_distinct_queries(read_table(spark, data_dir, "snapshots"))


def heavy_applications_approx(spark, data_dir):
    """Applications holding at least 5% of a source's sessions."""
    return approx.heavy_applications(read_table(spark, data_dir, "snapshots"))
