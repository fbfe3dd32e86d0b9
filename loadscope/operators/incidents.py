"""Incident study: extraction requests, interval extracts and period comparison.

A request names a source and a range of whole UTC minutes.  Matching
snapshots to requests is a range join; joined on ``source`` alone it would
pair every snapshot of a busy source with every request of it.  Instead each
request is expanded into the UTC hours it touches and joined on
``(source, hour)``, then the exact minute bounds are applied, so candidate
pairs are limited to the hours a request actually covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.functions.time import epoch_floor, parse_utc_minute
from loadscope.operators.diagnose import attribute

REQUEST_COLUMNS = ["request_id", "incident_id", "period", "source"]


def request_validity(requests: DataFrame) -> DataFrame:
    """Every request with its parsed bounds, ``is_valid`` and a ``problem`` text.

    A request is valid when both minutes are ``YYYY-MM-DDTHH:MM`` UTC text
    (white space around them is ignored) and the end is not before the start.
    """
    start = parse_utc_minute("start_minute")
    end = parse_utc_minute("end_minute")
    checked = requests.select(*REQUEST_COLUMNS, "start_minute", "end_minute",
                              start.alias("start_ts"), end.alias("end_ts"))
    problem = (
        F.when(F.col("start_ts").isNull(), F.lit("bad start minute"))
        .when(F.col("end_ts").isNull(), F.lit("bad end minute"))
        .when(F.col("end_ts") < F.col("start_ts"), F.lit("end before start"))
    )
    return checked.withColumn("problem", problem).withColumn("is_valid", F.col("problem").isNull())


def valid_requests(requests: DataFrame) -> DataFrame:
    """Valid requests with ``start_ts`` and ``end_excl`` (end minute plus one minute)."""
    v = request_validity(requests).where("is_valid")
    return v.select(*REQUEST_COLUMNS, "start_ts",
                    (F.col("end_ts") + F.make_dt_interval(mins=F.lit(1))).alias("end_excl"))


def select_interval(requests: DataFrame, snapshots: DataFrame, *columns) -> DataFrame:
    """One row per valid request and distinct snapshot of its source in its range.

    ``columns`` are extra snapshot columns or expressions to carry along.
    """
    reqs = valid_requests(requests)
    # The requests' overall bounds are constants, so they reach the scan and skip the rest of the history.
    first, last = reqs.agg(F.min(F.unix_micros("start_ts")), F.max(F.unix_micros("end_excl"))).first()
    after, before = (F.timestamp_micros(F.lit(micros).cast("long")) for micros in (first, last))
    hours = reqs.select(
        *REQUEST_COLUMNS, "start_ts", "end_excl",
        F.explode(F.sequence(epoch_floor("start_ts", 3600),
                             epoch_floor(F.col("end_excl") - F.make_dt_interval(secs=F.lit(1)), 3600),
                             F.make_dt_interval(hours=F.lit(1)))).alias("_hour"),
    )
    # Only the source-hours some request covers are kept before repeats are
    # removed, so the dedupe shuffles those hours rather than the whole log.
    touched = hours.select("source", "_hour").distinct()
    inside = snapshots.where((F.col("timestamp") >= after) & (F.col("timestamp") < before))
    rows = inside.select("source", "hostname", "timestamp", *columns).withColumn("_hour", epoch_floor("timestamp", 3600))
    snaps = rows.join(touched, ["source", "_hour"], "left_semi").distinct()
    joined = hours.join(snaps, ["source", "_hour"]).where(
        (F.col("timestamp") >= F.col("start_ts")) & (F.col("timestamp") < F.col("end_excl"))
    )
    return joined.drop("_hour", "start_ts", "end_excl")


def extract_incident_interval(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each valid request's snapshots over its whole minutes, end minute included."""
    rows = select_interval(requests, snapshots, "load_avg_1m", "active_query_count")
    return rows.select("request_id", "incident_id", "period", "source", "hostname", "timestamp",
                       "load_avg_1m", "active_query_count")


def extract_quick_stats(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Snapshot count and unweighted min, max and mean load of each valid request."""
    rows = select_interval(requests, snapshots, "load_avg_1m")
    stats = rows.groupBy("request_id").agg(
        F.count("*").alias("snapshot_count"),
        F.min("load_avg_1m").alias("min_load"),
        F.max("load_avg_1m").alias("max_load"),
        (F.sum(F.col("load_avg_1m").cast("decimal(38,10)")).cast("double") / F.count("*")).alias("avg_load"),
    )
    reqs = valid_requests(requests).select("request_id", "incident_id", "period")
    out = reqs.join(stats, "request_id", "left")
    return out.select("request_id", "incident_id", "period",
                      F.coalesce("snapshot_count", F.lit(0)).cast("long").alias("snapshot_count"),
                      "min_load", "max_load", "avg_load")


def incident_spike_summary(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For each valid spike request: the peak moment and the top application and wait type."""
    spikes = requests.where(F.col("period") == "spike")
    rows = select_interval(
        spikes, snapshots, "load_avg_1m", "active_query_count",
        F.col("queries.application_name").alias("_apps"), F.col("queries.wait_event_type").alias("_waits"),
    )
    order = F.struct((-F.col("load_avg_1m")).alias("l"), F.col("timestamp").alias("t"), F.col("hostname").alias("h"))
    peaks = rows.groupBy("request_id").agg(
        F.count("*").alias("snapshot_count"),
        F.min_by(F.struct("timestamp", "load_avg_1m", "active_query_count"), order).alias("_p"),
    )
    sessions = rows.select("request_id", F.explode(F.arrays_zip("_apps", "_waits")).alias("s")).select(
        "request_id", F.col("s._apps").alias("application_name"), F.col("s._waits").alias("wait_event_type")
    )
    tops = attribute(sessions, ["request_id"])
    reqs = valid_requests(spikes).select("request_id", "incident_id", "source")
    out = reqs.join(peaks, "request_id", "left").join(tops, "request_id", "left")
    return out.select(
        "request_id", "incident_id", "source",
        F.coalesce("snapshot_count", F.lit(0)).cast("long").alias("snapshot_count"),
        F.col("_p.timestamp").alias("peak_time"),
        F.col("_p.load_avg_1m").alias("peak_load"),
        F.col("_p.active_query_count").alias("peak_query_count"),
        "top_application",
        F.coalesce("top_application_sessions", F.lit(0)).cast("long").alias("top_application_sessions"),
        "top_wait_event_type",
        F.coalesce("top_wait_sessions", F.lit(0)).cast("long").alias("top_wait_sessions"),
    )


def compare_spike_to_normal(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare each incident's spike period with its normal period.

    Facets: mean load, mean sessions per snapshot, and mean sessions per
    snapshot for each application and each wait type seen in either period
    (empty snapshots count in the denominator).  Only incidents with exactly
    one valid normal and one valid spike request are compared.
    """
    valid = valid_requests(requests)
    paired = valid.groupBy("incident_id").agg(
        F.count_if(F.col("period") == "normal").alias("_normal"),
        F.count_if(F.col("period") == "spike").alias("_spike"),
    ).where("_normal = 1 AND _spike = 1").select("incident_id")
    chosen = requests.join(paired, "incident_id", "left_semi").where(F.col("period").isin("normal", "spike"))
    rows = select_interval(
        chosen, snapshots, "load_avg_1m", "active_query_count",
        F.col("queries.application_name").alias("_apps"), F.col("queries.wait_event_type").alias("_waits"),
    )
    counts = rows.groupBy("incident_id").agg(
        F.count_if(F.col("period") == "normal").alias("n_normal"),
        F.count_if(F.col("period") == "spike").alias("n_spike"),
        *[
            (F.sum(F.when(F.col("period") == p, F.col("load_avg_1m").cast("decimal(38,10)"))).cast("double")
             / F.count_if(F.col("period") == p)).alias(f"load_{p}")
            for p in ("normal", "spike")
        ],
        *[
            (F.sum(F.when(F.col("period") == p, F.col("active_query_count"))) / F.count_if(F.col("period") == p)).alias(
                f"sessions_{p}")
            for p in ("normal", "spike")
        ],
    )
    per_incident = paired.join(counts, "incident_id", "left").select(
        "incident_id",
        F.coalesce("n_normal", F.lit(0)).alias("n_normal"),
        F.coalesce("n_spike", F.lit(0)).alias("n_spike"),
        "load_normal", "load_spike", "sessions_normal", "sessions_spike",
    )

    def facet_sessions(field: str, facet: str) -> DataFrame:
        vals = rows.select("incident_id", "period", F.explode(f"_{field}").alias("facet_value"))
        return vals.groupBy("incident_id", "facet_value").agg(
            F.count_if(F.col("period") == "normal").alias("s_normal"),
            F.count_if(F.col("period") == "spike").alias("s_spike"),
        ).withColumn("facet", F.lit(facet))

    facets = facet_sessions("apps", "application").unionByName(facet_sessions("waits", "wait_event_type"))
    facets = facets.join(per_incident.select("incident_id", "n_normal", "n_spike"), "incident_id")
    facet_rows = facets.select(
        "incident_id", "facet", "facet_value",
        F.when(F.col("n_normal") > 0, F.col("s_normal") / F.col("n_normal")).alias("normal_value"),
        F.when(F.col("n_spike") > 0, F.col("s_spike") / F.col("n_spike")).alias("spike_value"),
    )
    scalar = per_incident.select(
        "incident_id",
        F.explode(F.array(
            F.struct(F.lit("load").alias("facet"), F.col("load_normal").alias("normal_value"),
                     F.col("load_spike").alias("spike_value")),
            F.struct(F.lit("sessions").alias("facet"), F.col("sessions_normal").cast("double").alias("normal_value"),
                     F.col("sessions_spike").cast("double").alias("spike_value")),
        )).alias("f"),
    ).select("incident_id", "f.facet", F.lit(None).cast("string").alias("facet_value"), "f.normal_value", "f.spike_value")
    wide = facet_rows.unionByName(scalar)
    return wide.select(
        "incident_id", "facet", "facet_value",
        F.col("normal_value").cast("double").alias("normal_value"),
        F.col("spike_value").cast("double").alias("spike_value"),
        (F.col("spike_value") - F.col("normal_value")).cast("double").alias("difference"),
        F.when(F.col("normal_value") != 0, F.col("spike_value") / F.col("normal_value")).cast("double").alias("ratio"),
    )
