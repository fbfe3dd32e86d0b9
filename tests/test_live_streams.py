"""Streams as they run live: late lines, open windows, files that grow and restarts.  All log lines are made up."""

import datetime as dt
import io
import json
import os
import random

import pytest

from loadscope import schema as S
from loadscope.plans.streams import follow_log_files, stream_hourly_peaks, stream_last_hour_peaks, stream_minute_timeseries
from loadscope.streaming.growing_files import GrowingFilesReader, finished_lines

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def _line(second, load, count=0, source="s0"):
    time = T0 + dt.timedelta(seconds=second)
    return json.dumps({"timestamp": f"{time.isoformat()}.000Z", "hostname": "db-0", "source": source, "load_avg_1m": load, "active_query_count": count, "queries": []})


def _land(spark, folder, part, rows):
    """Add ``(arrival second, line)`` rows to the table of log lines."""
    rows = [(f"/{part}", i, T0 + dt.timedelta(seconds=at), line) for i, (at, line) in enumerate(rows)]
    spark.createDataFrame(rows, S.SNAPSHOT_LINE).coalesce(1).write.mode("append").parquet(f"{folder}/snapshot_lines.parquet")


def test_minute_series_drops_what_arrives_after_its_minute_closed(spark, scratch):
    on_time = [(s, _line(s, 10.0)) for s in range(0, 300, 20)]
    late = [(290, _line(5, 99.0)), (45, _line(35, 40.0)), (46, _line(35, 40.0))]  # far too late; a little late, and repeated
    _land(spark, scratch, 1, [*late, *on_time])
    series = {r.bucket_start: (r.snapshot_count, r.avg_load) for r in stream_minute_timeseries(spark, scratch).collect()}
    assert series[T0] == (4, 17.5)
    assert series[T0 + dt.timedelta(minutes=1)] == (3, 10.0)


def test_minute_series_of_nothing(spark, scratch):
    _land(spark, scratch, 1, [])
    assert stream_minute_timeseries(spark, scratch).count() == 0


def test_open_windows_show_their_peak_so_far(spark, scratch):
    _land(spark, scratch, 1, [(0, _line(0, 5.0, 7))])
    first = stream_hourly_peaks(spark, scratch, f"{scratch}/job").collect()
    assert len(first) == 12 and {(r.peak_load, r.peak_query_count) for r in first} == {(5.0, 7)}
    _land(spark, scratch, 2, [(60, _line(60, 8.0, 2))])
    second = stream_hourly_peaks(spark, scratch, f"{scratch}/job").collect()
    assert len(second) == 12 and {(r.peak_load, r.peak_query_count) for r in second} == {(8.0, 7)}


def test_last_hour_peaks_in_any_order_and_over_restarts(spark, scratch):
    rng = random.Random(5)
    lines = [(rng.randrange(0, 9000), rng.randrange(100) / 1.0, rng.randrange(90), rng.choice(["s0", "s1", None])) for _ in range(400)]
    lines += [(9000, 1.0, 1, "s0"), (5400, 500.0, 500, "s0"), (5401, 200.0, 3, "s0")]  # the hour is open at its start
    rng.shuffle(lines)
    for part in range(3):
        _land(spark, scratch, part, [(0, _line(*line)) for line in lines[part::3] + lines[:5]])
        peaks = stream_last_hour_peaks(spark, scratch, f"{scratch}/job").collect()
        seen = [line for p in range(part + 1) for line in lines[p::3]] + lines[:5]
        expected = {}
        for source in {s for *_, s in seen}:
            own = [line for line in seen if line[3] == source]
            last = max(second for second, *_ in own)
            hour = [line for line in own if line[0] > last - 3600]
            expected[source] = (T0 + dt.timedelta(seconds=last), max(h[1] for h in hour), max(h[2] for h in hour))
        assert {r.source: tuple(r)[1:] for r in peaks} == expected and len(peaks) == len(expected)


def test_growing_files_are_read_line_by_line_once(spark, scratch):
    folder = f"{scratch}/logs/db-0"
    parts = [b"one\n\ntwo\r\nhal", b"f\n", b"", "ß x\n  \nun".encode(), b"finished"]
    seen = []
    os.makedirs(folder)
    for part in parts:
        with open(f"{folder}/snapshots.log", "ab") as file:
            file.write(part)
        found = sorted((r.byte_offset, r.value) for r in follow_log_files(spark, f"{scratch}/logs", f"{scratch}/job").collect())
        seen.append([value for _, value in found])
    assert seen[0] == ["one", "two\r"]
    assert seen[1] == seen[2] == ["one", "two\r", "half"]
    assert seen[3] == seen[4] == ["one", "two\r", "half", "ß x", "  "]
    assert [offset for offset, _ in found] == [0, 5, 10, 15, 22]


@pytest.mark.parametrize("block", [1, 3, 1 << 20])
def test_any_cut_into_ranges_gives_each_line_once(block):
    rng = random.Random(block)
    data = "".join(rng.choice(["a", "\n", "é", "long line ", "\r"]) for _ in range(400)).encode()
    expected, at = [], 0
    for line in data.split(b"\n")[:-1]:
        expected.append((at, line.decode()))
        at += len(line) + 1
    for _ in range(20):
        cuts = [0, *sorted(rng.choices(range(len(data)), k=5)), len(data)]
        found = []
        for begin, end in zip(cuts, cuts[1:], strict=False):
            for offsets, lines in finished_lines(io.BytesIO(data), begin, end, block):
                found += zip(offsets, lines, strict=True)
        assert found == expected


def test_a_file_that_was_started_anew_is_read_from_its_beginning():
    reader = GrowingFilesReader({"path": "/logs"})
    (part,) = reader.partitions({"/logs/a": 100, "/logs/b": 7}, {"/logs/a": 40, "/logs/b": 7})
    assert (part.path, part.begin, part.end) == ("/logs/a", 0, 40)
