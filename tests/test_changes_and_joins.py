"""Hand-written cases: shape changes by day, shapes in bursts, joined extracts, lock blockers and tagged log files."""

import datetime as dt
import json
import os

import pytest

from loadscope import schema as S
from loadscope.operators.culprits import burst_culprits
from loadscope.operators.joined_extracts import join_extract_slices
from loadscope.operators.shape_changes import daily_query_shape_changes
from loadscope.plans.streams import ingest_log_files
from loadscope.sources.extracts import export_json_arrays, read_exported_arrays, read_json_array_files

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def _snapshot(time, queries, load=40.0, host="db-0"):
    sessions = [(i, "app", "api", "local", 1.0, None, 2.0 + i, "active", "CPU", "running", q, "client backend") for i, q in enumerate(queries)]
    return (time, host, "pg", "test", "s0", "snapshot", load, load, load, len(queries), sessions)


def test_shape_changes_skip_days_without_capture_and_count_copies_once(spark):
    day = dt.timedelta(days=1)
    first = _snapshot(T0, ["SELECT 1", "select  2", "COMMIT", None])
    rows = [first, first, _snapshot(T0 + dt.timedelta(seconds=5), []), _snapshot(T0 + 3 * day, ["COMMIT", "VACUUM"]), _snapshot(T0 + 4 * day, ["select 3"])]
    got = daily_query_shape_changes(spark.createDataFrame(rows, S.SNAPSHOT)).collect()
    table = {(r.day.day, r["shape"]): (r.previous_day.day, r.session_rate, r.previous_rate, r.change, r.is_new) for r in got}
    assert len(got) == len(table)
    assert table == {
        (4, "select ?"): (1, 0.0, 1.0, -1.0, False),
        (4, "commit"): (1, 1.0, 0.5, 0.5, False),
        (4, "vacuum"): (1, 1.0, 0.0, 1.0, True),
        (5, "select ?"): (4, 1.0, 0.0, 1.0, False),
        (5, "commit"): (4, 0.0, 1.0, -1.0, False),
        (5, "vacuum"): (4, 0.0, 1.0, -1.0, False),
    }


def _line(minute, second=0, load=1.0, host="db-0"):
    """A made-up log line."""
    time = f"2024-01-01T12:{minute:02}:{second:02}.000Z"
    return {"timestamp": time, "hostname": host, "source": "s0", "load_avg_1m": load, "active_query_count": 0, "queries": []}


def test_slices_that_touch_are_joined(spark, scratch):
    files = {
        "a": [_line(0), _line(2, load=3.0)],
        "b": [_line(2, load=99.0), _line(3, 30, load=5.0)],  # shares a minute with a, and repeats a snapshot
        "c": [_line(4, load=7.0), {"hostname": "db-0"}],  # next minute; one element is no snapshot
        "d": [_line(6, load=2.0), _line(6, host="db-1", load=4.0)],
        "e": [],
    }
    rows = [(name, json.dumps(value)) for name, value in files.items()] + [("f", json.dumps([_line(5)]) + " junk"), ("g", json.dumps(_line(5)))]
    got = join_extract_slices(spark.createDataFrame(rows, "file_name string, value string"), f"{scratch}/out")
    table = sorted((r.hostname, r.start_minute.minute, r.end_minute.minute, r.slice_count, *r[4:]) for r in got.collect())
    assert table == [("db-0", 0, 4, 3, 4, 1.0, 7.0, 4.0), ("db-0", 6, 6, 1, 1, 2.0, 2.0, 2.0), ("db-1", 6, 6, 1, 1, 4.0, 4.0, 4.0)]
    arrays = [json.loads(r.value) for r in spark.read.text(f"{scratch}/out/arrays", wholetext=True).collect()]
    assert sorted([s["load_avg_1m"] for s in a] for a in arrays) == [[1.0, 3.0, 5.0, 7.0], [2.0], [4.0]]
    assert sorted(r.value for r in spark.read.text(f"{scratch}/out/rejected").collect()) == ["f", "g"]


def test_new_log_files_are_added_with_their_tags(spark, scratch):
    config = spark.createDataFrame([(f"{scratch}/logs/db-0/", "db-0", "tag-0", "pg", "database")], S.LOG_SOURCE)
    os.makedirs(f"{scratch}/logs/db-0")
    for hour, lines in enumerate([[_line(0), _line(1)], [_line(2)]]):
        with open(f"{scratch}/logs/db-0/{hour}.log", "w") as f:
            f.writelines(json.dumps(line) + "\n" for line in [*lines, "not a snapshot"])
        stored = ingest_log_files(spark, f"{scratch}/logs", config, f"{scratch}/job")
        assert stored.count() == 2 + hour
    assert {(r.source, r.config_source) for r in stored.collect()} == {("s0", "tag-0")}


def test_slices_with_wild_times_and_elements_that_are_text(spark, scratch):
    far = _line(0, load=2.0) | {"timestamp": "9999-12-31T23:59:59.000Z"}
    files = {
        "a": json.dumps([_line(0), far, json.dumps(_line(1, load=50.0)), 7, None, [_line(2)]]),  # text that holds a snapshot is none
        "b": json.dumps([_line(3)]) + ',"x":1',
        "c": json.dumps([_line(9)]) + ',"end":1}',
    }
    got = join_extract_slices(spark.createDataFrame(list(files.items()), "file_name string, value string"), f"{scratch}/out").collect()
    assert [(r.start_minute, r.end_minute.year, r.slice_count, r.snapshot_count, r.max_load) for r in got] == [(T0, 9999, 1, 2, 2.0)]
    assert sorted(r.value for r in spark.read.text(f"{scratch}/out/rejected").collect()) == ["b", "c"]


@pytest.fixture()
def no_merging(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_an_export_is_one_array_over_many_files(spark, scratch, no_merging):
    times = [T0 + dt.timedelta(seconds=5 * i) for i in range(600)]
    rows = [_snapshot(t, ["a\nb"], host=h) for t in times for h in ("db-1", "db-0")]
    tagged = [(*r[:4], tag, *r[5:]) for tag in ("007", "", "s/1 %") for r in (rows if tag == "007" else rows[:1])]
    export_json_arrays(spark.createDataFrame(tagged + tagged[:9], S.SNAPSHOT), f"{scratch}/x")
    assert len([f for _, _, names in os.walk(f"{scratch}/x/source_tag=007") for f in names if f.endswith(".txt")]) > 1
    found = {r.source: json.loads(r.value) for r in read_exported_arrays(spark, f"{scratch}/x").collect()}
    assert set(found) == {"007", "", "s/1 %"}
    stamps = [(e["timestamp"], e["hostname"]) for e in found["007"]]
    assert len(stamps) == 1200 and stamps == sorted(stamps)
    assert read_json_array_files(spark, f"{scratch}/x").count() == 1202


def test_the_culprit_grew_most(spark):
    def snapshot(second, load, sessions, host="db-0"):
        queries = [(i, "app", app, "local", 1.0, None, 2.0, "active", wait, "x", q, "client backend") for i, (app, wait, q) in enumerate(sessions)]
        return (T0 + dt.timedelta(seconds=second), host, "pg", "test", "s0", "snapshot", load, load, load, len(queries), queries)

    steady, new = ("web", "CPU", "select 1"), [("etl", "IO", "COPY 1"), ("etl", "Lock", "copy 2"), ("etl", "IO", None)]
    rows = [
        snapshot(-301, 1.0, new * 9),  # before the lead-up
        snapshot(-10, 1.0, [steady] * 4), snapshot(-5, 1.0, []),
        snapshot(0, 40.0, [steady] * 5 + new), snapshot(5, 50.0, [steady] * 3 + [(None, "CPU", "x")] * 9),
        snapshot(0, 31.0, [(None, "CPU", "x")], "db-1"),
        snapshot(0, 99.0, [("b", None, None), ("a", None, None)], "db-2"),
    ]
    found = burst_culprits(spark.createDataFrame([*rows, rows[3]], S.SNAPSHOT)).orderBy("hostname").collect()
    assert [tuple(r)[3:] for r in found] == [
        (50.0, "web", 4.0, 2.0, "CPU", "select ?"),
        (31.0, None, None, None, None, None),
        (99.0, "a", 0.5 * 2, 0.0, None, None),
    ]
