"""Results checked against rows written out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from loadscope import schema as S
from loadscope.functions.display import display_value
from loadscope.operators.models import burst_risk_model
from loadscope.operators.samples import observed_query_runtimes
from loadscope.operators.search import long_running_sessions
from loadscope.plans import streams
from loadscope.sources.extracts import read_extract_documents
from loadscope.sources.snapshot_log import validate_log_lines

# Log lines made up for the test, some of them deliberately broken.
LINE = {
    "timestamp": "2026-03-01T00:00:00.000Z", "hostname": "h1", "service": "s", "env": "e", "source": "a", "message": "m",
    "load_avg_1m": 1.5, "load_avg_5m": 1.0, "load_avg_15m": 1.0, "active_query_count": 0, "queries": [],
}
GOOD = json.dumps(LINE, separators=(",", ":"))


def _changed(**fields) -> str:
    return json.dumps(LINE | fields, separators=(",", ":"))


@pytest.mark.parametrize(
    ("line", "reason"),
    [
        (GOOD, None),
        (GOOD + "  ", None),
        (GOOD + GOOD, "not_json"),
        (GOOD + "," + GOOD, "not_json"),
        (GOOD + " done", "not_json"),
        (GOOD[:-5], "not_json"),
        (_changed(load_avg_1m="NaN"), "bad_type"),
        (_changed(timestamp="2026-03-01T00:00:00"), None),
        (_changed(timestamp="yesterday"), "bad_type"),
    ],
)
def test_a_line_is_one_typed_object(spark, line, reason):
    lines = spark.createDataFrame([("f", 1, dt.datetime(2026, 3, 1), line)], S.SNAPSHOT_LINE)
    assert validate_log_lines(lines).first()["reason"] == reason


def test_an_extract_is_one_array(spark):
    texts = {"one": f"[{GOOD}]", "none": "[]", "junk": f"[{GOOD}] junk", "two": "[][]", "object": GOOD, "comma": f"[{GOOD},]"}
    docs = read_extract_documents(spark.createDataFrame(list(texts.items()), "file_name string, value string"))
    assert {r.file_name for r in docs.where("is_valid").collect()} == {"one", "none"}


def test_a_redelivered_row_keeps_its_execution(spark, small):
    row = spark.read.parquet(f"{small}/session_samples.parquet").where("state = 'active' and pid <> collector_pid and backend_type = 'client backend'")
    row = row.where("query_start is not null").limit(1)
    earlier = row.withColumns({"state": F.lit(None).cast("string"), "received_at": F.col("received_at") - F.expr("interval 1 minute")})
    assert observed_query_runtimes(earlier.union(row)).count() == 1


def test_any_number_of_decimals_gives_a_value(spark):
    rules = spark.createDataFrame([(1.25, 1), (1.25, None)], "v double, d int")
    assert [r[0] for r in rules.select(display_value("v", F.col("d"))).collect()] == [1.3, None]
    odd = spark.createDataFrame([(1234.56789012345678, 12), (1250.0, -2), (0.1, 40)], "v double, d int")
    assert [r[0] for r in odd.select(display_value("v", F.col("d"))).collect()] == [1234.567890123457, 1300.0, 0.1]


def test_every_application_gets_a_weight(spark, small):
    names = F.transform(F.sequence(F.lit(1), F.lit(300)), lambda i: F.concat(F.lit("app"), i.cast("string")))
    session = spark.read.parquet(f"{small}/snapshots.parquet").schema["queries"].dataType.elementType
    sessions = F.transform(names, lambda n: F.struct(*[(n if f.name == "application_name" else F.lit(None).cast(f.dataType)).alias(f.name) for f in session]))
    snapshots = spark.range(200).select(
        F.lit("s").alias("source"), F.lit("h").alias("hostname"), F.timestamp_seconds(F.col("id") * 60).alias("timestamp"),
        F.when(F.col("id") % 2 == 0, 40.0).otherwise(1.0).alias("load_avg_1m"), F.lit(300).alias("active_query_count"), sessions.alias("queries"),
    )
    assert burst_risk_model(snapshots).where("feature_kind = 'application'").count() == 300


def test_session_filters_run_before_the_shuffle(spark, small):
    plan = long_running_sessions(spark.read.parquet(f"{small}/snapshots.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "> 60.0" in plan[plan.index("Exchange") :]  # a plan lists its last step first


def test_streams_read_folders_and_go_on_where_they_stopped(spark, small, scratch):
    lines = spark.read.parquet(f"{small}/snapshot_lines.parquet")
    whole = {tuple(map(str, r)) for r in streams.stream_high_load_events(spark, small).collect()}
    lines.repartition(3).write.parquet(f"{scratch}/snapshot_lines.parquet")
    first = streams.stream_high_load_events(spark, scratch, f"{scratch}/job")
    assert {tuple(map(str, r)) for r in first.collect()} == whole
    before = first.count()
    assert streams.stream_high_load_events(spark, scratch, f"{scratch}/job").count() == before
    lines.write.mode("append").parquet(f"{scratch}/snapshot_lines.parquet")
    assert streams.stream_high_load_events(spark, scratch, f"{scratch}/job").count() == 2 * before
