"""Jobs over the snapshot log files and saved extracts."""

from __future__ import annotations

from pyspark.sql import functions as F

from loadscope.operators import joined_extracts
from loadscope.session import job_folder
from loadscope.sources import extracts, snapshot_archive, snapshot_log
from loadscope.sources.tables import read_table


def validate_log_lines(spark, data_dir):
    """Every non-empty log line, valid or not, with the reason."""
    return snapshot_log.validate_log_lines(read_table(spark, data_dir, "snapshot_lines"))


def ingest_snapshot_log(spark, data_dir):
    """The valid log lines as typed snapshots with file, line and arrival."""
    return snapshot_log.ingest_snapshot_log(read_table(spark, data_dir, "snapshot_lines"))


def late_line_report(spark, data_dir):
    """Per log file, how many valid lines arrived late and by how much."""
    return snapshot_log.late_line_report(read_table(spark, data_dir, "snapshot_lines"))


def source_tag_drift(spark, data_dir):
    """Hosts whose agent tag differs from the source written in their lines."""
    return snapshot_log.source_tag_drift(read_table(spark, data_dir, "snapshot_lines"),
                                         read_table(spark, data_dir, "log_sources"))


def write_snapshot_log(spark, data_dir, root: str | None = None):
    """Writes distinct snapshots as one-line JSON under a folder per source and date.

    Returns the lines as written, read back from the files, with the host and
    time parsed from each line.
    """
    root = root or job_folder(spark, "snapshot-log")
    lines = snapshot_log.snapshot_log_lines(read_table(spark, data_dir, "snapshots"))
    snapshot_log.append_snapshot_log(lines, root)
    written = spark.read.schema("value string, source string, date string").text(root)
    # Taken out of the parsed line one by one, each field would parse it again.
    keys = F.inline(F.array(F.from_json("value", "hostname string, timestamp string")))
    parsed = written.select(keys, F.col("value").alias("line"))
    return parsed.withColumn("timestamp", F.col("timestamp").try_cast("timestamp"))


def archive_snapshot_log(spark, data_dir, root: str | None = None):
    """Archive the log's snapshots by source and hour and return a summary of each; given an existing ``root``, add what it lacks."""
    root = root or job_folder(spark, "snapshot-archive")
    snapshot_archive.archive_lines(read_table(spark, data_dir, "snapshot_lines"), root)
    return snapshot_archive.archived_hours(spark, root)


def export_extract_arrays(spark, data_dir, root: str | None = None):
    """Writes one JSON array file per source and UTC hour and returns them."""
    root = root or job_folder(spark, "extract-arrays")
    extracts.export_json_arrays(read_table(spark, data_dir, "snapshots"), root)
    return extracts.read_exported_arrays(spark, root)


def extract_file_snapshots(spark, data_dir):
    """Snapshots of the valid saved extract documents."""
    return extracts.extract_snapshots(read_table(spark, data_dir, "extract_files"))


def extract_file_check(spark, data_dir):
    """Each saved extract document: whether it is a valid JSON array and its size."""
    return extracts.read_extract_documents(read_table(spark, data_dir, "extract_files")).drop("_snaps")


def join_extract_slices(spark, data_dir, root: str | None = None):
    """Each host's saved extracts joined into continuous ones, with their load statistics."""
    return joined_extracts.join_extract_slices(read_table(spark, data_dir, "extract_files"), root or job_folder(spark, "joined-extracts"))


# Reference SQL for the log-line jobs, over the tables as views.

_ISO = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})"
_REQUIRED = ["timestamp", "hostname", "load_avg_1m", "active_query_count", "queries"]
_MISSING = " OR ".join(f"coalesce(json_type(value, '$.{f}'), 'NULL') = 'NULL'" for f in _REQUIRED)
_TEXT = ["timestamp", "hostname", "service", "env", "source", "message"]


def _present_not(field: str, kinds: str) -> str:
    return f"(coalesce(json_type(value, '$.{field}'), 'NULL') <> 'NULL' AND json_type(value, '$.{field}') NOT IN ({kinds}))"


_BAD_TYPE = " OR ".join(
    [_present_not(f, "'VARCHAR'") for f in _TEXT]
    + [_present_not(f, "'DOUBLE', 'BIGINT', 'UBIGINT'") for f in ("load_avg_1m", "load_avg_5m", "load_avg_15m")]
    + [_present_not("active_query_count", "'BIGINT', 'UBIGINT'"), _present_not("queries", "'ARRAY'")]
    + ["(json_type(value, '$.active_query_count') IN ('BIGINT', 'UBIGINT') AND NOT "
       "(TRY_CAST(json_extract_string(value, '$.active_query_count') AS INTEGER) IS NOT NULL))"]
    + [f"(json_type(value, '$.timestamp') = 'VARCHAR' AND NOT coalesce(regexp_full_match("
       f"json_extract_string(value, '$.timestamp'), '{_ISO}') AND "
       f"TRY_CAST(json_extract_string(value, '$.timestamp') AS TIMESTAMPTZ) IS NOT NULL, FALSE))"]
)

_CHECKED = f"""
SELECT *, CASE
  WHEN regexp_full_match(value, '\\s*') THEN 'blank'
  WHEN NOT coalesce(json_valid(value), FALSE) OR json_type(value) <> 'OBJECT' THEN 'not_json'
  WHEN {_MISSING} THEN 'missing_field'
  WHEN {_BAD_TYPE} THEN 'bad_type'
END AS reason
FROM snapshot_lines WHERE value <> ''
"""

LINE_CHECK_SQL = f"SELECT file_path, line_no, reason IS NULL AS is_valid, reason FROM ({_CHECKED})"

_VALID_LINES = f"""
SELECT file_path, line_no, arrived_at, value,
       CAST(json_extract_string(value, '$.timestamp') AS TIMESTAMPTZ) AS ts,
       json_extract_string(value, '$.source') AS written_source
FROM ({_CHECKED}) WHERE reason IS NULL
"""

LATE_LINES_PER_FILE_SQL = f"""
SELECT file_path, count(*) AS valid_lines,
       count(*) FILTER (WHERE (epoch_us(arrived_at) - epoch_us(ts)) / 1e6 > 60) AS late_lines,
       max((epoch_us(arrived_at) - epoch_us(ts)) / 1e6) AS max_delay_sec
FROM ({_VALID_LINES}) GROUP BY file_path
"""

SOURCE_TAG_MISMATCH_SQL = f"""
SELECT c.log_path, c.hostname, c.source AS config_source, l.written_source, count(*) AS line_count
FROM ({_VALID_LINES}) l JOIN log_sources c ON starts_with(l.file_path, c.log_path)
WHERE l.written_source IS DISTINCT FROM c.source
GROUP BY ALL
"""

_TYPED_LINE = (
    "json_transform(value, '{\"timestamp\": \"VARCHAR\", \"source\": \"VARCHAR\", \"hostname\": \"VARCHAR\", "
    "\"load_avg_1m\": \"DOUBLE\", \"active_query_count\": \"INTEGER\", \"queries\": [{\"application_name\": \"VARCHAR\", "
    "\"query_duration_sec\": \"DOUBLE\", \"wait_event_type\": \"VARCHAR\"}]}')"
)
_VALID_TYPED = f"""
SELECT file_path, line_no, t.*, CAST(t.timestamp AS TIMESTAMPTZ) AS ts
FROM (SELECT file_path, line_no, {_TYPED_LINE} AS t FROM ({_CHECKED}) WHERE reason IS NULL)
"""

LINE_BUSY_EVENTS_SQL = f"""
SELECT file_path, line_no, timezone('UTC', ts) AS timestamp, source, hostname, load_avg_1m, active_query_count
FROM ({_VALID_TYPED}) WHERE active_query_count > 50
"""

LINE_LONG_QUERY_EVENTS_SQL = f"""
SELECT file_path, line_no, timezone('UTC', ts) AS timestamp, source, hostname,
       [q.application_name FOR q IN queries] AS application_names,
       [q.query_duration_sec FOR q IN queries] AS query_durations,
       [q.wait_event_type FOR q IN queries] AS wait_event_types
FROM ({_VALID_TYPED}) WHERE len(list_filter(queries, lambda q: q.query_duration_sec > 60)) > 0
"""

LINE_LOAD_ALERTS_SQL = f"""
SELECT file_path, line_no, timezone('UTC', ts) AS timestamp, source, hostname, load_avg_1m,
       CASE WHEN load_avg_1m > r.critical THEN 'critical' ELSE 'warning' END AS severity
FROM (SELECT *, 'load_avg_1m' AS rule_metric FROM ({_VALID_TYPED})) v
JOIN severity_rules r ON r.metric = v.rule_metric
WHERE load_avg_1m > r.warning
"""
