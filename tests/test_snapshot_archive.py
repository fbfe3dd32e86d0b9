"""The snapshot archive against the log it was made from.  The extra log lines are made up."""

import datetime as dt
import json
import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from loadscope import schema as S
from loadscope.sources.snapshot_archive import archive_lines, archived_hours, archived_peaks, read_archived_interval
from loadscope.sources.snapshot_log import ingest_snapshot_log
from loadscope.sources.tables import read_table

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def _row(part, number, second, load, host="db-0", source="s0", arrived=0):
    time = T0 + dt.timedelta(seconds=second)
    line = {"timestamp": f"{time.isoformat()}.000Z", "hostname": host, "source": source, "load_avg_1m": load, "active_query_count": second % 7, "queries": []}
    return (f"/{part}", number, T0 + dt.timedelta(seconds=arrived), json.dumps(line))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    found = [_row(rng.randrange(3), i, 60 * rng.randrange(240), rng.randrange(90) / 2, rng.choice(["db-0", "db-1"]), rng.choice(["s0", "", None]), rng.randrange(9)) for i in range(500)]
    return [*found, ("/0", 900, T0, ""), ("/0", 901, T0, "{}")]


def expected(rows):
    """The preferred copy of every snapshot, as host, time, source, load and sessions."""
    best = {}
    for path, number, arrived, line in rows:
        if len(line) > 2:
            snap = json.loads(line)
            key = snap["hostname"], dt.datetime.fromisoformat(snap["timestamp"][:-1])
            best[key] = min(best.get(key, ((dt.datetime.max,),)), ((arrived, path, number), snap["source"], snap["load_avg_1m"], snap["active_query_count"]))
    return [(*key, *rest) for key, (_, *rest) in best.items()]


def test_any_division_of_the_lines_gives_the_same_archive(spark, scratch, rows):
    shuffled = rows.copy()
    random.Random(1).shuffle(shuffled)
    for part in (shuffled[:200], shuffled[150:160], [], shuffled[160:]):
        archive_lines(spark.createDataFrame(part, S.SNAPSHOT_LINE), f"{scratch}/parts")
    archive_lines(spark.createDataFrame(rows, S.SNAPSHOT_LINE), f"{scratch}/whole")
    snaps, hours = expected(rows), {}
    for host, time, source, load, sessions in snaps:
        hours.setdefault((source, time.replace(minute=0)), []).append((time, load, sessions))
    table = {}
    for key, own in hours.items():
        times, loads, sessions = zip(*own, strict=True)
        table[key] = (len(own), min(times), max(times), pytest.approx(sum(loads) / len(own)), max(loads), max(sessions))
    for root in ("parts", "whole"):
        found = archived_hours(spark, f"{scratch}/{root}").collect()
        assert {(r.source, r.hour_start): tuple(r)[2:] for r in found} == table and len(found) == len(table)
    cut = read_archived_interval(spark, f"{scratch}/parts", "2024-01-01T12:30", "2024-01-01T14:10")
    inside = [s[:4] for s in snaps if dt.timedelta(minutes=30) <= s[1] - T0 < dt.timedelta(minutes=131)]
    assert sorted(map(str, inside)) == sorted(str((r.hostname, r.timestamp, r.source, r.load_avg_1m)) for r in cut.collect())
    assert re.search(r"PartitionFilters: \[[^]]*hour_key", cut._jdf.queryExecution().executedPlan().toString())


def test_peaks_of_the_last_hour(spark, scratch, rows):
    archive_lines(spark.createDataFrame(rows, S.SNAPSHOT_LINE), scratch)
    table = {}
    for source in ("s0", "", None):
        own = [s for s in expected(rows) if s[2] == source]
        last = max(s[1] for s in own)
        hour = [s for s in own if s[1] > last - dt.timedelta(hours=1)]
        table[source] = (last, max(s[3] for s in hour), max(s[4] for s in hour))
    assert {r.source: tuple(r)[1:] for r in archived_peaks(spark, scratch).collect()} == table


def test_archive_holds_the_sample_log_once(spark, small, scratch):
    lines = read_table(spark, small, "snapshot_lines")
    for _ in range(2):
        archive_lines(lines, scratch)
    assert spark.read.parquet(f"{scratch}/snapshots").count() == ingest_snapshot_log(lines).select("hostname", "timestamp").distinct().count()


def test_whole_snapshots_are_moved_only_to_archive_them(spark, scratch, rows, monkeypatch):
    plans, write = {}, DataFrameWriter.parquet

    def noted(writer, path, *args, **options):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    archive_lines(spark.createDataFrame(rows[:50], S.SNAPSHOT_LINE), scratch)
    assert "Join" not in plans[f"{scratch}/snapshots"]  # a new archive holds nothing to compare with
    assert "queries" not in plans[f"{scratch}/hours/run=1"]
    archive_lines(spark.createDataFrame(rows[25:], S.SNAPSHOT_LINE), scratch)
    assert "Join" in plans[f"{scratch}/snapshots"]
    assert sum(r.snapshot_count for r in archived_hours(spark, scratch).collect()) == len(expected(rows))
