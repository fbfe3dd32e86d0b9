"""The JSON snapshot log: validating, ingesting and writing log lines.

The collector appends one compact JSON object per line to hourly log files.
Lines can be blank, truncated or carry a field of the wrong type, so the log
is read as text and every line is judged on its own instead of failing a
whole file.  Valid lines become typed snapshot rows; the writer produces the
same one-line form, with null fields kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadscope import schema as S
from loadscope.functions.time import utc_date

# Fields a line must carry, non-null, to count as a snapshot.
REQUIRED_FIELDS = ["timestamp", "hostname", "load_avg_1m", "active_query_count", "queries"]

# ISO-8601 date and time.  The collector writes a zone; a time without one is in UTC.
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})?$"

# How the writer spells times: UTC with milliseconds and a Z.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
}

# Envelope fields that must be JSON strings.
TEXT_FIELDS = ["timestamp", "hostname", "service", "env", "source", "message"]

# Envelope fields that must be JSON numbers.  The JSON reader also takes the string "NaN" for one.
NUMBER_FIELDS = ["load_avg_1m", "load_avg_5m", "load_avg_15m", "active_query_count"]


def json_value_kind(text: Column, field: str) -> Column:
    """First character of the value of top-level key ``field`` (``"`` for a string).

    Spark's JSON reader turns any value into text when the schema asks for a
    string, so whether ``hostname`` was a string or a number is read off the
    line itself.  Session objects share no key with the envelope, and keys
    inside query text are escaped, so the first unescaped match is the
    envelope's.
    """
    return F.regexp_extract(text, r'(?<!\\)"' + field + r'"\s*:\s*(.)', 1)


def is_one_value(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value.

    The JSON reader stops at the end of the first value and overlooks what
    follows.  So the text is put where any further value or junk breaks the
    JSON around it: before another key, and alone in an array.
    """
    before_key = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), "end int")["end"]
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<timestamp: string>>")
    return before_key.isNotNull() & (F.size(alone) == 1)


# The typed envelope with the time read as text, so it can be checked first.
_TYPED = T.StructType(
    [T.StructField("timestamp", T.StringType())] + [f for f in S.SNAPSHOT.fields if f.name != "timestamp"]
)


def parse_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``is_valid``, ``reason`` and a typed ``snapshot`` struct to each line.

    Checks run in order and the first failure is the reason: ``blank`` (only
    white space), ``not_json`` (not one JSON object), ``missing_field`` (a
    required field absent or null) and ``bad_type`` (a field of the wrong
    type, or a time that is not ISO-8601 text).  ``snapshot`` is set only for
    valid lines.
    """
    text = F.col(value)
    raw = F.from_json(text, S.SNAPSHOT_AS_TEXT)
    typed = F.from_json(text, _TYPED)
    parsed = lines.withColumn("_raw", raw).withColumn("_typed", typed)
    missing = None
    for f in REQUIRED_FIELDS:
        cond = F.col(f"_raw.{f}").isNull()
        missing = cond if missing is None else (missing | cond)
    wrong_type = None
    for f in S.SNAPSHOT_FIELDS:
        if f == "timestamp":
            continue
        cond = F.col(f"_raw.{f}").isNotNull() & F.col(f"_typed.{f}").isNull()
        wrong_type = cond if wrong_type is None else (wrong_type | cond)
    for f in TEXT_FIELDS:
        cond = F.col(f"_raw.{f}").isNotNull() & (json_value_kind(text, f) != F.lit('"'))
        wrong_type = wrong_type | cond
    for f in NUMBER_FIELDS:
        wrong_type = wrong_type | (F.col(f"_raw.{f}").isNotNull() & (json_value_kind(text, f) == F.lit('"')))
    ts_text = F.col("_raw.timestamp")
    zoned = F.when(ts_text.rlike(r"T[0-9:.]+$"), F.concat(ts_text, F.lit("Z"))).otherwise(ts_text)
    ts = F.when(ts_text.rlike(ISO_TIMESTAMP), zoned.try_cast("timestamp"))
    bad_time = ts_text.isNotNull() & ts.isNull()
    reason = (
        F.when(text.rlike(r"^\s*$"), F.lit("blank"))
        .when(F.json_object_keys(text).isNull() | ~F.coalesce(is_one_value(text), F.lit(False)), F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .when(wrong_type | bad_time, F.lit("bad_type"))
    )
    snapshot = F.struct(ts.alias("timestamp"), *[F.col(f"_typed.{f}").alias(f) for f in S.SNAPSHOT_FIELDS[1:]])
    with_reason = parsed.withColumn("reason", reason)
    return with_reason.select(
        *lines.columns,
        F.col("reason").isNull().alias("is_valid"),
        "reason",
        F.when(F.col("reason").isNull(), snapshot).alias("snapshot"),
    )


def drop_empty_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines other than the empty string; whitespace-only lines stay, to be reported."""
    return lines.where(F.col(value) != "")


def validate_log_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty log line with ``is_valid`` and the reason it fails."""
    return parse_lines(drop_empty_lines(lines)).select("file_path", "line_no", "is_valid", "reason")


def ingest_snapshot_log(lines: DataFrame) -> DataFrame:
    """Valid log lines as typed snapshots, with their file, line number and arrival.

    Late and repeated lines are kept, so that later jobs can count or remove
    them as they need.
    """
    parsed = parse_lines(drop_empty_lines(lines))
    keep = [c for c in lines.columns if c != "value"]
    # A filter on validity would be pushed below the parse and repeat the JSON
    # parse for every field it tests.  ``snapshot`` is null on invalid lines,
    # so unnesting a one-element array without nulls keeps exactly the valid
    # lines, with one parse per line.
    return parsed.select(*keep, F.inline(F.array_compact(F.array("snapshot"))))


def read_log_text(spark: SparkSession, paths) -> DataFrame:
    """Raw lines of snapshot log files as ``file_path, line_no, arrived_at, value``.

    Plain text files carry no arrival time or line number, so ``arrived_at``
    is the file's modification time and ``line_no`` is null.
    """
    text = spark.read.text(paths)
    return text.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value"),
    )


def read_snapshot_log(spark: SparkSession, paths) -> DataFrame:
    """Valid snapshots of JSON log files (one object per line), typed."""
    return ingest_snapshot_log(read_log_text(spark, paths)).drop("file_path", "line_no", "arrived_at")


def snapshot_json(snapshots: DataFrame) -> Column:
    """One compact JSON object per snapshot, keys in log order, nulls written as null."""
    envelope = F.struct(*[F.col(f) for f in S.SNAPSHOT_FIELDS])
    return F.to_json(envelope, JSON_WRITE_OPTIONS)


def snapshot_log_lines(snapshots: DataFrame) -> DataFrame:
    """Distinct snapshots as log lines: ``hostname, timestamp, line``."""
    snaps = snapshots.select(*S.SNAPSHOT_FIELDS).distinct()
    return snaps.select("hostname", "timestamp", snapshot_json(snaps).alias("line"), "source")


def append_snapshot_log(lines: DataFrame, root: str) -> None:
    """Appends lines as text files under ``root/source=<tag>/date=<UTC date>/``, a source's hour in one file."""
    hourly = lines.repartition("source", F.floor(F.unix_seconds("timestamp") / 3600))
    out = hourly.select(F.col("line").alias("value"), "source", utc_date("timestamp").cast("string").alias("date"))
    out.write.mode("append").partitionBy("source", "date").text(root)


def minute_bounds(start_minute: str, end_minute: str) -> tuple[dt.datetime, dt.datetime]:
    """``[start, end)`` in UTC for two ``YYYY-MM-DDTHH:MM`` minutes, the end minute included whole."""
    start = dt.datetime.strptime(start_minute.strip(), "%Y-%m-%dT%H:%M")
    end = dt.datetime.strptime(end_minute.strip(), "%Y-%m-%dT%H:%M") + dt.timedelta(minutes=1)
    if end <= start:
        raise ValueError(f"end minute {end_minute!r} is before start minute {start_minute!r}")
    return start, end


def read_log_interval(
    spark: SparkSession, root: str, start_minute: str, end_minute: str, source: str | None = None
) -> DataFrame:
    """Valid snapshots of a log written by ``append_snapshot_log`` in a span of whole UTC minutes.

    The log is addressed by its ``source=`` and ``date=`` folders: the filter
    on those partition columns is applied while listing files, so only the
    days the span touches (and only one source, when given) are read.  The
    exact bounds are applied to the parsed times, so the whole end minute is
    included and a day folder's other hours are dropped.
    """
    start, end = minute_bounds(start_minute, end_minute)
    days = F.col("date").between(start.date().isoformat(), (end - dt.timedelta(microseconds=1)).date().isoformat())
    folders = days if source is None else days & (F.col("source") == source)
    raw = spark.read.schema("value string, source string, date string").text(root).where(folders)
    lines = raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value"),
    )
    snaps = ingest_snapshot_log(lines).drop("file_path", "line_no", "arrived_at")
    epoch = dt.datetime(1970, 1, 1)
    start_us, end_us = ((t - epoch) // dt.timedelta(microseconds=1) for t in (start, end))
    us = F.unix_micros("timestamp")
    in_span = (us >= F.lit(start_us)) & (us < F.lit(end_us))
    return snaps.where(in_span if source is None else in_span & (F.col("source") == source))


def late_line_report(lines: DataFrame, late_after_seconds: float = 60.0) -> DataFrame:
    """Per log file: valid lines, lines later than ``late_after_seconds`` and the worst delay."""
    valid = ingest_snapshot_log(lines)
    delay = (F.unix_micros("arrived_at") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return valid.withColumn("_delay", delay).groupBy("file_path").agg(
        F.count("*").alias("valid_lines"),
        F.count_if(F.col("_delay") > F.lit(float(late_after_seconds))).alias("late_lines"),
        F.max("_delay").alias("max_delay_sec"),
    )


def directory_prefixes(path: Column) -> Column:
    """Every directory prefix of a path, each ending with ``/``."""
    parts = F.split(path, "/")
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda i: F.concat(F.array_join(F.slice(parts, F.lit(1), i), "/"), F.lit("/")),
    )


def attach_log_source(lines: DataFrame, log_sources: DataFrame) -> DataFrame:
    """Lines with the agent configuration whose ``log_path`` is a prefix of their file.

    Configured paths are directories, so the join is an equi-join on each
    directory prefix of the file path rather than a prefix test against every
    configured path.
    """
    prefixed = lines.withColumn("_dir", F.explode(directory_prefixes(F.col("file_path"))))
    cfg = log_sources.select(
        F.col("log_path").alias("_dir"), "log_path", F.col("hostname").alias("config_hostname"),
        F.col("source").alias("config_source"), F.col("service").alias("config_service"), "sourcecategory",
    )
    return prefixed.join(cfg, "_dir").drop("_dir")


def source_tag_drift(lines: DataFrame, log_sources: DataFrame) -> DataFrame:
    """Hosts whose agent tags lines with a source other than the one inside the lines."""
    valid = ingest_snapshot_log(lines).select("file_path", F.col("source").alias("written_source"))
    tagged = attach_log_source(valid.groupBy("file_path", "written_source").agg(F.count("*").alias("n")), log_sources)
    drift = tagged.where(~F.col("written_source").eqNullSafe(F.col("config_source")))
    return drift.groupBy("log_path", F.col("config_hostname").alias("hostname"), "config_source", "written_source").agg(
        F.sum("n").alias("line_count")
    )
