"""Log lines: validation reasons, ingest, JSON round trips and tag drift."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from loadscope import schema as S
from loadscope.plans.log import write_snapshot_log
from loadscope.sources import extracts, snapshot_log

T = dt.datetime(2024, 1, 1, 12, 0, 0, 123000)

# A made-up snapshot line in the collector's wire format.
GOOD = json.dumps({
    "timestamp": "2024-01-01T12:00:00.123Z", "hostname": "db-0", "service": "postgresql-replica",
    "env": "production", "source": "activity_0", "message": "PostgreSQL activity snapshot",
    "load_avg_1m": 31.5, "load_avg_5m": 12.25, "load_avg_15m": 8.0, "active_query_count": 1,
    "queries": [{"pid": 11, "usename": "reader", "application_name": "api", "client_addr": "local",
                 "backend_uptime_sec": 600.0, "transaction_duration_sec": None, "query_duration_sec": 1.01,
                 "state": "active", "wait_event_type": "CPU", "wait_event": "running",
                 "query_preview": "SELECT 'a \"quoted\" line\nwith 2024-01-01T11:59 inside'", "backend_type": "client backend"}],
}, separators=(",", ":"))


def _lines(spark, values, path="/logs/db-0/snapshots-2024010112.log"):
    rows = [(path, i + 1, T, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, S.SNAPSHOT_LINE)


def test_reasons(spark):
    values = [
        GOOD, "", "  \t", GOOD[:40], "{}", GOOD.replace('"load_avg_1m":31.5', '"load_avg_1m":"bad"'),
        GOOD.replace('"hostname":"db-0",', ""), GOOD.replace('"hostname":"db-0"', '"hostname":7'),
        GOOD.replace("2024-01-01T12:00:00.123Z", "yesterday"), "[1, 2]", GOOD.replace('"queries":[', '"queries":null,"x":['),
    ]
    got = {r.line_no: r.reason for r in snapshot_log.validate_log_lines(_lines(spark, values)).collect()}
    assert got == {1: None, 3: "blank", 4: "not_json", 5: "missing_field", 6: "bad_type", 7: "missing_field",
                   8: "bad_type", 9: "bad_type", 10: "not_json", 11: "missing_field"}


def test_ingest_types_the_line(spark):
    snap = snapshot_log.ingest_snapshot_log(_lines(spark, [GOOD])).collect()[0]
    assert snap.timestamp == T and snap.load_avg_1m == 31.5
    assert snap.queries[0].transaction_duration_sec is None
    assert "\n" in snap.queries[0].query_preview


def test_write_round_trip(spark, scratch):
    snaps = snapshot_log.ingest_snapshot_log(_lines(spark, [GOOD, GOOD])).select(*S.SNAPSHOT_FIELDS)
    lines = snapshot_log.snapshot_log_lines(snaps)
    rows = lines.collect()
    assert len(rows) == 1
    line = rows[0].line
    assert "\n" not in line and '"transaction_duration_sec":null' in line
    assert list(json.loads(line).keys()) == S.SNAPSHOT_FIELDS
    assert line.startswith('{"timestamp":"2024-01-01T12:00:00.123Z"')
    snapshot_log.append_snapshot_log(lines, scratch + "/log")
    assert os.path.isdir(scratch + "/log/source=activity_0/date=2024-01-01")
    back = spark.read.text(scratch + "/log").select(F.from_json("value", S.SNAPSHOT, {"timeZone": "UTC"}).alias("s"))
    assert back.select("s.*").collect() == snaps.distinct().collect()


def test_written_lines_are_parsed_once(spark, scratch):
    # Made-up snapshots: a repeated one, and some without a host, time or source.
    rows = [(T, "db-0", "a"), (T, "db-0", "a"), (T, None, "a"), (None, "db-0", "a"), (T, "db-\u00e9\n", None)]
    snaps = spark.createDataFrame([(t, h, None, None, s, None, None, None, None, None, None) for t, h, s in rows], S.SNAPSHOT)
    snaps.write.parquet(scratch + "/snapshots.parquet")
    written = write_snapshot_log(spark, scratch, scratch + "/log")
    assert written._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    found = written.collect()
    assert {(r.timestamp, r.hostname) for r in found} == {(t, h) for t, h, _ in rows} and len(found) == 4
    assert all(json.loads(r.line)["hostname"] == r.hostname for r in found)


def test_export_arrays_round_trip(spark, scratch):
    base = snapshot_log.ingest_snapshot_log(_lines(spark, [GOOD])).select(*S.SNAPSHOT_FIELDS)
    later = base.withColumn("timestamp", F.col("timestamp") + F.expr("INTERVAL 5 SECONDS"))
    other_hour = base.withColumn("timestamp", F.col("timestamp") + F.expr("INTERVAL 1 HOUR"))
    snaps = base.unionByName(later).unionByName(other_hour).unionByName(base)
    extracts.export_json_arrays(snaps, scratch + "/x")
    files = extracts.read_exported_arrays(spark, scratch + "/x").orderBy("hour_start").collect()
    assert [f.snapshot_count for f in files] == [2, 1]
    first = json.loads(files[0].value)
    assert [e["timestamp"] for e in first] == ["2024-01-01T12:00:00.123Z", "2024-01-01T12:00:05.123Z"]
    parsed = extracts.read_json_array_files(spark, scratch + "/x").count()
    assert parsed == 3


def test_exported_snapshots_become_json_once(spark, scratch, monkeypatch):
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(line):
        made.add(1)
        return line

    monkeypatch.setattr(extracts, "snapshot_json", lambda snaps: counted(snapshot_log.snapshot_json(snaps)))
    base = snapshot_log.ingest_snapshot_log(_lines(spark, [GOOD])).select(*S.SNAPSHOT_FIELDS)
    snaps = spark.range(50).join(base).withColumn("timestamp", F.timestamp_seconds("id"))
    extracts.export_json_arrays(snaps, scratch + "/x")
    assert made.value == 50
    assert extracts.read_exported_arrays(spark, scratch + "/x").collect()[0].snapshot_count == 50


def test_export_of_odd_snapshots(spark, scratch):
    # Made-up snapshots: some without a source or time, which no array holds, and some without a host or sessions.
    rows = [(T, "db-0", "a"), (T, None, "a"), (T, "db-0", "a"), (T, "db-0", None), (None, "db-0", "a"), (T, "db-\u00e9\n]", "")]
    snaps = spark.createDataFrame([(t, h, None, None, s, None, None, None, None, None, None) for t, h, s in rows], S.SNAPSHOT)
    extracts.export_json_arrays(snaps, scratch + "/x")
    found = {r.source: (r.snapshot_count, [e["hostname"] for e in json.loads(r.value)]) for r in extracts.read_exported_arrays(spark, scratch + "/x").collect()}
    assert found == {"a": (2, [None, "db-0"]), "": (1, ["db-\u00e9\n]"])}


def test_extract_documents(spark):
    # Made-up extract files: a valid one, an empty array and one with a trailing comma.
    docs = spark.createDataFrame([("a.json", "[\n" + GOOD + "\n]"), ("b.json", "[\n]"),
                                  ("c.json", "[\n" + GOOD + ",\n]")], "file_name string, value string")
    checked = {r.file_name: (r.is_valid, r.snapshot_count) for r in extracts.read_extract_documents(docs).collect()}
    assert checked["a.json"] == (True, 1) and checked["b.json"] == (True, 0) and checked["c.json"][0] is False
    assert extracts.extract_snapshots(docs).count() == 1


def test_source_tag_drift(spark):
    lines = _lines(spark, [GOOD, GOOD, GOOD.replace("activity_0", "activity_9")]).unionByName(
        _lines(spark, [GOOD], path="/logs/db-1/snapshots-2024010112.log"))
    # Made-up agent configuration: db-0's agent tags a source its lines do not carry.
    cfg = spark.createDataFrame([("/logs/db-0/", "db-0", "activity_x", "postgresql-replica", "database"),
                                 ("/logs/db-1/", "db-1", "activity_0", "postgresql-replica", "database")],
                                S.LOG_SOURCE)
    got = {(r.hostname, r.written_source): r.line_count for r in snapshot_log.source_tag_drift(lines, cfg).collect()}
    assert got == {("db-0", "activity_0"): 2, ("db-0", "activity_9"): 1}


def test_late_lines(spark):
    rows = [("/f", 1, T + dt.timedelta(seconds=30), GOOD), ("/f", 2, T + dt.timedelta(seconds=90), GOOD),
            ("/f", 3, T, "")]
    rep = snapshot_log.late_line_report(spark.createDataFrame(rows, S.SNAPSHOT_LINE)).collect()[0]
    assert (rep.valid_lines, rep.late_lines, rep.max_delay_sec) == (2, 1, 90.0)


def test_read_log_interval_prunes_days_and_keeps_whole_end_minute(spark, scratch):
    base = snapshot_log.ingest_snapshot_log(_lines(spark, [GOOD])).select(*S.SNAPSHOT_FIELDS)
    shifts = {"end_of_range": "INTERVAL 59 SECONDS", "past_end": "INTERVAL 60 SECONDS",
              "next_day": "INTERVAL 1 DAY", "before": "INTERVAL -1 SECONDS"}
    snaps = base
    for shift in shifts.values():
        snaps = snaps.unionByName(base.withColumn("timestamp", F.col("timestamp") + F.expr(shift)))
    other = base.withColumn("source", F.lit("activity_1"))
    root = scratch + "/log"
    snapshot_log.append_snapshot_log(snapshot_log.snapshot_log_lines(snaps.unionByName(other)), root)
    got = snapshot_log.read_log_interval(spark, root, "2024-01-01T12:00", "2024-01-01T12:00", "activity_0")
    assert sorted(r.timestamp for r in got.collect()) == [T, T + dt.timedelta(seconds=59)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "date" in plan
    both = snapshot_log.read_log_interval(spark, root, "2024-01-01T12:00", "2024-01-02T12:00")
    assert both.count() == 5


def test_union_extracts_keeps_repeats(spark):
    one = snapshot_log.ingest_snapshot_log(_lines(spark, [GOOD])).select(*S.SNAPSHOT_FIELDS)
    assert extracts.union_extracts(one, one, one.select(*reversed(one.columns))).count() == 3
