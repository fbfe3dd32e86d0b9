"""Day-to-day changes of the workload by query shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadscope.functions.shapes import query_shape
from loadscope.functions.time import utc_date


def shape_counts(snapshots: DataFrame) -> DataFrame:
    """Sessions per source, UTC day and query shape, each snapshot once.

    Every session sets the bit of its place in the snapshot, so copies of a
    snapshot change nothing, and sessions of one shape merge before the
    shuffle instead of moving their text one by one.
    """
    sessions = snapshots.select("source", "hostname", "timestamp", F.posexplode("queries.query_preview").alias("position", "query"))
    shaped = sessions.where(F.col("query").isNotNull()).withColumn("shape", query_shape("query"))
    in_snapshot = shaped.groupBy("source", "hostname", "timestamp", "shape", F.floor(F.col("position") / 64).alias("part")).agg(
        F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("places")
    )
    return in_snapshot.groupBy("source", utc_date("timestamp").alias("day"), "shape").agg(F.sum(F.bit_count("places")).alias("sessions"))


def daily_query_shape_changes(snapshots: DataFrame) -> DataFrame:
    """Sessions per snapshot of each query shape, against the source's previous captured day.

    A row for each shape seen on a day or on the one captured before it.  A
    source's first day has nothing to compare with and gives no rows.
    """
    days = snapshots.select("source", "hostname", "timestamp").distinct().groupBy("source", utc_date("timestamp").alias("day")).count()
    by_day = Window.partitionBy("source").orderBy("day")
    days = days.withColumns({"previous_day": F.lag("day").over(by_day), "next_day": F.lead("day").over(by_day)})
    rates = shape_counts(snapshots).join(days, ["source", "day"]).withColumns(
        {"rate": F.col("sessions") / F.col("count"), "first_day": F.min("day").over(Window.partitionBy("source", "shape"))}
    )
    none = F.lit(0.0)
    today = rates.select("source", "shape", "first_day", "day", "previous_day", F.col("rate").alias("now"), none.alias("before"))
    day_after = rates.select("source", "shape", "first_day", F.col("next_day").alias("day"), F.col("day").alias("previous_day"), none, "rate")
    both = today.union(day_after).where("day is not null and previous_day is not null")
    changes = both.groupBy("source", "shape", "first_day", "day", "previous_day").agg(
        F.sum("now").alias("session_rate"), F.sum("before").alias("previous_rate")
    )
    return changes.select(
        "source", "day", "shape", "previous_day", "session_rate", "previous_rate",
        (F.col("session_rate") - F.col("previous_rate")).alias("change"),
        (F.col("first_day") == F.col("day")).alias("is_new"),
    )
