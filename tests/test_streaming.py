"""Streams against batch: restarts, repeats, late rows and closed windows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from loadscope import schema as S
from loadscope.sources.snapshot_log import ingest_snapshot_log
from loadscope.sources.tables import read_table
from loadscope.streaming import feeds, windows
from loadscope.streaming.run import run_to_parquet
from loadscope.streaming.sources import read_line_stream


def test_feed_survives_restart(spark, small, scratch):
    lines = read_table(spark, small, "snapshot_lines")
    first_hour = lines.where(F.col("file_path").endswith("23.log"))
    lines_dir, sink, ckpt = f"{scratch}/lines", f"{scratch}/sink", f"{scratch}/ckpt"
    first_hour.write.parquet(f"{lines_dir}/part=1")
    feed = feeds.high_load_event_feed(read_line_stream(spark, lines_dir + "/*"), n=5)
    run_to_parquet(feed, sink, ckpt)
    after_first = spark.read.parquet(sink).count()
    lines.exceptAll(first_hour).write.parquet(f"{lines_dir}/part=2")
    feed = feeds.high_load_event_feed(read_line_stream(spark, lines_dir + "/*"), n=5)
    run_to_parquet(feed, sink, ckpt)
    got = spark.read.parquet(sink)
    expect = feeds.high_load_event_feed(lines, n=5)
    assert 0 < after_first < got.count()
    assert sorted(got.collect()) == sorted(expect.select(*got.columns).collect())


def _line(ts, load, n=1):
    # A made-up snapshot line.
    return json.dumps({"timestamp": ts.strftime("%Y-%m-%dT%H:%M:%S.000Z"), "hostname": "db-0", "service": "s",
                       "env": "e", "source": "activity_0", "message": "m", "load_avg_1m": load, "load_avg_5m": 0.0,
                       "load_avg_15m": 0.0, "active_query_count": 0, "queries": []})


def test_minute_windows_count_each_snapshot_once_and_drop_late_data(spark, scratch):
    t0 = dt.datetime(2024, 1, 1, 12, 0, 0)
    batch1 = [("/f1", i, t0, _line(t0 + dt.timedelta(seconds=5 * i), 10.0 + i)) for i in range(12)]
    late = t0 + dt.timedelta(seconds=20)
    batch2 = [("/f2", 1, t0, _line(t0 + dt.timedelta(seconds=5), 11.0)),          # repeat of a counted snapshot
              ("/f2", 2, t0, _line(t0 + dt.timedelta(minutes=3), 50.0))]          # moves the watermark on
    batch3 = [("/f3", 1, t0, _line(late, 99.0)),                                 # far too late: dropped
              ("/f3", 2, t0, _line(t0 + dt.timedelta(minutes=5), 50.0))]
    folder, sink, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    for i, rows in enumerate([batch1, batch2, batch3]):
        spark.createDataFrame(rows, S.SNAPSHOT_LINE).coalesce(1).write.parquet(f"{folder}/b{i}")
        stream = ingest_snapshot_log(read_line_stream(spark, folder + "/*"))
        run_to_parquet(windows.minute_timeseries(stream), sink, ckpt)
    got = {r.bucket_start: (r.snapshot_count, r.avg_load) for r in spark.read.parquet(sink).collect()}
    assert got[t0] == (12, sum(10.0 + i for i in range(12)) / 12)


def test_hourly_peaks_match_batch_windows(spark, small, scratch):
    stream = ingest_snapshot_log(read_line_stream(spark, small, "snapshot_lines.parquet"))
    run_to_parquet(windows.sliding_peaks(stream), f"{scratch}/peaks", f"{scratch}/ck")
    streamed = spark.read.parquet(f"{scratch}/peaks")
    snaps = ingest_snapshot_log(read_table(spark, small, "snapshot_lines")).dropDuplicates(["hostname", "timestamp"])
    batch = snaps.groupBy("source", F.window("timestamp", "1 hour", "5 minutes")).agg(
        F.max("load_avg_1m").alias("peak_load"), F.max("active_query_count").alias("peak_query_count"),
        F.count("*").alias("snapshot_count"),
    ).select("source", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
             "peak_load", "peak_query_count", "snapshot_count")
    got = {tuple(r) for r in streamed.collect()}
    expect = {tuple(r) for r in batch.select(*streamed.columns).collect()}
    assert got and got <= expect
    # Every window that closed before the watermark (newest time less one minute) was emitted.
    newest = snaps.agg(F.max("timestamp")).first()[0]
    closed = {r for r in expect if r[2] <= newest - dt.timedelta(minutes=1)}
    assert closed <= got
