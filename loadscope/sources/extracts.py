"""Interval extracts: snapshots saved as JSON array documents.

An extract is one JSON array of snapshot objects, one element per line.  The
ordinary text writer writes it: each element is a row, and the array's
brackets and commas are part of the rows.  Rows are dealt to tasks by ranges
of their order, so an array of any length is spread over part files; read in
the order of their names, they are one JSON array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadscope import schema as S
from loadscope.functions.time import epoch_floor
from loadscope.session import stored
from loadscope.sources.snapshot_log import ingest_snapshot_log, snapshot_json

HOUR_SECONDS = 3600


def write_json_arrays(snapshots: DataFrame, group: list[str], root: str) -> None:
    """Write the snapshots of each ``group`` as one JSON array, by time and host, in a folder per group.

    ``snapshots`` has no repeats.  ``group`` are columns beside the snapshot's
    own fields; they name the folders.
    """
    order = F.struct("timestamp", "hostname")
    ends = stored(snapshots.groupBy(*group).agg(F.min(order).alias("_first"), F.max(order).alias("_last")), "array-ends")
    rows = snapshots.select(*group, *S.SNAPSHOT_FIELDS).join(ends, group)
    marked = rows.withColumns({"_opens": order == F.col("_first"), "_closes": order == F.col("_last")}).drop("_first", "_last")
    ordered = marked.repartitionByRange(*group, order).sortWithinPartitions(*group, order)
    # Spark runs all that comes before the ranges twice, first to choose them, so rows become JSON after that.
    value = F.concat(F.when(F.col("_opens"), "[").otherwise(","), snapshot_json(ordered), F.when(F.col("_closes"), "]").otherwise(""))
    ordered.select(*group, value.alias("value")).write.mode("overwrite").partitionBy(*group).text(root)


def read_json_arrays(spark: SparkSession, root: str, group: str) -> DataFrame:
    """The arrays below ``root``, each put together from its part files: the columns of ``group`` (as DDL) and ``value``."""
    parts = spark.read.schema(f"value string, {group}").text(root, wholetext=True)
    keys = [c for c in parts.columns if c != "value"]
    texts = F.array_sort(F.collect_list(F.struct(F.col("_metadata.file_name").alias("name"), "value")))
    joined = parts.select(*keys, "value", "_metadata").groupBy(*keys).agg(texts.alias("parts"))
    whole = joined.select(*keys, F.array_join(F.col("parts.value"), "").alias("value"))
    return whole.withColumn("value", F.left("value", F.length("value") - 1))  # without the newline at the end


#: Stands for an empty source in a folder name, which cannot be empty.
EMPTY_SOURCE = '""'


def export_json_arrays(snapshots: DataFrame, root: str) -> None:
    """Write one JSON array per source and UTC hour under ``root/source_tag=/hour_key=/``; repeated snapshots count once.

    ``hour_key`` is hours since the epoch.
    """
    snaps = snapshots.select(*S.SNAPSHOT_FIELDS).distinct()
    hour = F.unix_seconds(epoch_floor("timestamp", HOUR_SECONDS)) / HOUR_SECONDS
    tag = F.when(F.col("source") == "", EMPTY_SOURCE).otherwise(F.col("source"))
    write_json_arrays(snaps.withColumns({"source_tag": tag, "hour_key": hour.cast("long")}), ["source_tag", "hour_key"], root)


def read_exported_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Exported arrays as ``source, hour_start, snapshot_count, value``."""
    arrays = read_json_arrays(spark, root, "source_tag string, hour_key long")
    return arrays.select(
        F.when(F.col("source_tag") == EMPTY_SOURCE, "").otherwise(F.col("source_tag")).alias("source"),
        F.timestamp_seconds(F.col("hour_key") * HOUR_SECONDS).alias("hour_start"),
        F.json_array_length("value").cast("long").alias("snapshot_count"),
        "value",
    )


def parse_json_array(text, element: str | T.DataType = S.SNAPSHOT) -> "F.Column":
    """The elements of one JSON array text, as snapshots or another type; null when the text is anything but one valid array.

    The JSON reader would take a bare object for an array and overlook text
    after the end.  As the value of a key with another key behind it, the
    array has to be one and has to end; alone in an outer array, it has to be
    the only value.  As ``"string"``, elements that are not objects are null.
    """
    col = F.col(text) if isinstance(text, str) else text
    as_text = element == "string"
    framed = T.StructType([T.StructField("array", T.ArrayType(T.StringType() if as_text else element)), T.StructField("end", T.IntegerType())])
    parsed = F.from_json(F.concat(F.lit('{"array":'), col, F.lit(',"end":1}')), framed, {"timeZone": "UTC", "mode": "PERMISSIVE"})
    alone = F.from_json(F.concat(F.lit("["), col, F.lit("]")), "array<array<variant>>")

    def elements(both):
        if not as_text:
            return both["parsed"]["array"]
        objects = F.transform(both["alone"][0], lambda e: F.schema_of_variant(e).startswith("OBJECT"))
        return F.zip_with(both["parsed"]["array"], objects, lambda value, is_object: F.when(is_object, value))

    strict = F.filter(F.array(F.struct(parsed.alias("parsed"), alone.alias("alone"))), lambda b: b["parsed"]["end"].isNotNull() & (F.size(b["alone"]) == 1))
    return F.get(F.transform(strict, elements), 0)


def read_extract_documents(extracts: DataFrame) -> DataFrame:
    """Saved extract documents (``file_name, value``) with validity and element count."""
    parsed = extracts.select("file_name", parse_json_array("value").alias("_snaps"))
    return parsed.select(
        "file_name",
        F.col("_snaps").isNotNull().alias("is_valid"),
        F.size("_snaps").alias("snapshot_count"),
        "_snaps",
    )


def extract_snapshots(extracts: DataFrame) -> DataFrame:
    """Snapshots of the valid extract documents, one row per element, with its file."""
    # Any filter on the parsed array, including the non-empty test the
    # optimizer infers for ``posexplode``, is pushed below the parse and parses
    # the document again.  ``posexplode_outer`` infers none; its one null row
    # for an invalid or empty document is dropped after unnesting instead.
    docs = read_extract_documents(extracts)
    elements = docs.select("file_name", F.posexplode_outer("_snaps").alias("position", "s"))
    return elements.where(F.col("position").isNotNull()).select("file_name", "position", "s.*")


def union_extracts(*slices: DataFrame) -> DataFrame:
    """Concatenates extract slices (for example, one per log file or hour) by column name.

    Repeated snapshots are kept: a snapshot present in two slices appears
    twice, as it does when slice files are joined together.
    """
    if not slices:
        raise ValueError("union_extracts needs at least one slice")
    out = slices[0]
    for part in slices[1:]:
        out = out.unionByName(part)
    return out


def read_json_array_files(spark: SparkSession, paths) -> DataFrame:
    """Valid snapshots of array files that hold one element per line, as exports and saved extracts do.

    Each line is read on its own, so part files of one array are read in parallel.
    """
    brackets = r"^\s*[\[,]\s*|\s*[\],]\s*$"
    return ingest_snapshot_log(spark.read.text(paths).select(F.regexp_replace("value", brackets, "").alias("value")))
