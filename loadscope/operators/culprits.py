"""Which application grew most when a load burst began."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadscope.functions.shapes import query_shape
from loadscope.functions.time import epoch_floor
from loadscope.operators.diagnose import burst_episodes
from loadscope.session import stored

BURST = ["hostname", "start_time"]


def _commonest(sessions: DataFrame, field: str) -> DataFrame:
    """The value of ``field`` that most of a burst's sessions have; of equals, the smallest."""
    counts = sessions.where(F.col(field).isNotNull()).groupBy(*BURST, field).agg(F.count("*").alias("n"))
    return counts.groupBy(*BURST).agg(F.min(F.struct(-F.col("n"), field))[field].alias(field))


def burst_culprits(snapshots: DataFrame, threshold: float = 30.0, lead_up_seconds: int = 300) -> DataFrame:
    """For every load burst, the application whose sessions grew most against the minutes before.

    Rates are sessions per snapshot, empty snapshots included: in the burst,
    and in the host's snapshots at normal load up to ``lead_up_seconds``
    before it (0 without any).  The main wait type and query shape are those
    of the application's sessions in the burst.  A burst without a named
    application has nulls.
    """
    bursts = stored(burst_episodes(snapshots, threshold).select(*BURST, "end_time", "peak_load"), "bursts")
    begin = F.timestamp_micros(F.unix_micros("start_time") - lead_up_seconds * 1_000_000)
    hours = F.sequence(epoch_floor(begin, 3600), epoch_floor("end_time", 3600), F.make_dt_interval(hours=F.lit(1)))
    spans = bursts.select("*", begin.alias("begin"), F.explode(hours).alias("hour"))

    fields = [F.col(f"queries.{f}").alias(f) for f in ("application_name", "wait_event_type", "query_preview")]
    rows = snapshots.select("hostname", "timestamp", "load_avg_1m", *fields, epoch_floor("timestamp", 3600).alias("hour"))
    near = rows.join(spans, ["hostname", "hour"]).where(F.col("timestamp").between(F.col("begin"), F.col("end_time")))
    in_burst = F.col("timestamp") >= F.col("start_time")
    near = near.where(in_burst | (F.col("load_avg_1m") <= threshold)).withColumn("in_burst", in_burst).drop("hour", "begin", "end_time", "peak_load").distinct()
    near = stored(near, "burst-snapshots")

    sizes = near.groupBy(*BURST).agg(F.count_if("in_burst").alias("bursting"), F.count_if(~F.col("in_burst")).alias("before"))
    sessions = near.select(*BURST, "in_burst", F.inline(F.arrays_zip("application_name", "wait_event_type", "query_preview")))
    named = sessions.where(F.col("application_name").isNotNull()).groupBy(*BURST, "application_name").agg(
        F.count_if("in_burst").alias("now"), F.count_if(~F.col("in_burst")).alias("then")
    )
    # Within a burst, growth compares exactly as whole numbers: both rates times both snapshot counts.
    growth = F.col("now") * F.greatest("before", F.lit(1)) - F.col("then") * F.col("bursting")
    order = Window.partitionBy(*BURST).orderBy(F.desc(growth), "application_name")
    top = named.where("now > 0").join(sizes, BURST).withColumn("rank", F.row_number().over(order)).where("rank = 1")
    rates = [(F.col("now") / F.col("bursting")).alias("burst_rate"), F.coalesce(F.try_divide("then", "before"), F.lit(0.0)).alias("lead_up_rate")]
    top = top.select(*BURST, "application_name", *rates)

    own = sessions.where("in_burst").join(top.select(*BURST, "application_name"), [*BURST, "application_name"])
    own = own.withColumn("query_shape", query_shape("query_preview"))
    found = bursts.join(top, BURST, "left").join(_commonest(own, "wait_event_type"), BURST, "left").join(_commonest(own, "query_shape"), BURST, "left")
    return found.select(*BURST, "end_time", "peak_load", "application_name", "burst_rate", "lead_up_rate", "wait_event_type", "query_shape")
