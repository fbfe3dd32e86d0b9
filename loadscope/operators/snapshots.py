"""Core access paths over the snapshot log.

The landed log may hold the same snapshot more than once (a re-shipped
line); copies are equal in every field.  Every result here is computed over
distinct ``(hostname, timestamp)`` snapshots.  Deduplication runs on the
narrowest projection a query needs, as an aggregation whose map side already
merges copies, so a snapshot repeated many times never crowds one task and
wide fields such as query text are only moved when a query reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope import schema as S
from loadscope.functions.time import epoch_floor
from loadscope.session import stored

SNAPSHOT_KEY = ["hostname", "timestamp"]
HEADER = ["source", "hostname", "timestamp", "load_avg_1m", "active_query_count"]


def _named(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distinct_snapshots(snapshots: DataFrame, *columns) -> DataFrame:
    """Distinct snapshots projected to ``source, hostname, timestamp`` and ``columns``.

    ``columns`` are names or aliased expressions such as
    ``F.col("queries.application_name").alias("apps")``; a nested field path
    reads only that field of the session array from parquet.
    """
    named = {c for c in columns if isinstance(c, str)}
    base = [c for c in ("source", "hostname", "timestamp") if c not in named]
    return snapshots.select(*base, *[_named(c) for c in columns]).distinct()


def in_spans(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Rows of each source from ``span_start`` to ``span_end``, both included.

    ``spans`` has one row per source.  It is stored first, so the history is
    not shuffled where the spans are small enough to broadcast.  Where they
    are not, the join is on source and hour, which spreads a large source.
    """
    hours = F.sequence(epoch_floor("span_start", 3600), epoch_floor("span_end", 3600), F.make_dt_interval(hours=F.lit(1)))
    hourly = stored(spans.select("source", "span_start", "span_end", F.explode(hours).alias("_hour")), "spans")
    joined = rows.withColumn("_hour", epoch_floor("timestamp", 3600)).join(hourly, ["source", "_hour"])
    return joined.where(F.col("timestamp").between(F.col("span_start"), F.col("span_end"))).drop("_hour")


def session_field_arrays(fields: list[str]) -> list[Column]:
    """Per-snapshot arrays of the given session fields, named after them."""
    return [F.col(f"queries.{f}").alias(f) for f in fields]


def snapshot_sessions(snapshots: DataFrame, fields: list[str] | None = None, header: list[str] | None = None) -> DataFrame:
    """One row per captured session, with its 0-based ``position`` in the snapshot.

    ``fields`` limits the session fields read (all twelve by default); the
    header columns of the snapshot are repeated on each row.  Empty snapshots
    give no rows; repeated snapshots count once.
    """
    fields = list(fields or S.SESSION_FIELDS)
    header = list(header or ["source", "hostname", "timestamp"])
    arrays = snapshots.select(*header, *session_field_arrays(fields))
    zipped = F.arrays_zip(*[F.col(f) for f in fields])
    exploded = arrays.select(*header, F.posexplode(zipped).alias("position", "s"))
    # Copies go last, so a filter on the sessions runs before the shuffle and only what it keeps is moved.
    return exploded.select(*header, F.col("position").cast("int").alias("position"),
                           *[F.col(f"s.{f}").alias(f) for f in fields]).distinct()


def count_matching(array_col: str, predicate) -> Column:
    """Number of elements of a per-snapshot field array meeting ``predicate``."""
    return F.size(F.filter(F.col(array_col), predicate)).cast("int")


def any_matching(array_col: str, predicate) -> Column:
    """True when some element meets ``predicate``; false, never null, otherwise."""
    return F.coalesce(F.exists(F.col(array_col), predicate), F.lit(False))
