"""Fixity audit of web archives: Merkle trees over WARC records find where two copies differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.llm.tables import written

#: Each tree node covers this many nodes of the level below.
FAN_OUT = 16


def warc_record(url: Column, record_id: Column, body: Column) -> Column:
    """A WARC 1.1 resource record with an HTML body, as bytes.  Nulls count as empty."""
    content = F.coalesce(body, F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "),
        F.coalesce(url, F.lit("")),
        F.lit("\r\nWARC-Record-ID: <urn:record:"),
        F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(content).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return F.concat(head.cast("binary"), content, F.lit("\r\n\r\n").cast("binary"))


def record_hashes(records: DataFrame) -> DataFrame:
    """The leaves of each file's tree.

    ``records`` has ``file``, ``place`` (0 for the file's first record),
    ``offset`` and ``record`` (bytes).  A leaf hashes the record together with
    its range of bytes, so moved records differ too.  A null record counts as
    an empty one.
    """
    length = F.coalesce(F.octet_length("record"), F.lit(0)).cast("long")
    leaf = F.sha2(F.concat(F.concat_ws("-", "offset", length, F.lit("")).cast("binary"), F.coalesce("record", F.lit("").cast("binary"))), 256)
    return records.select("file", "place", "offset", length.alias("length"), leaf.alias("hash"))


def _parents(nodes: DataFrame) -> DataFrame:
    """One level up: each node hashes its children's hashes in order."""
    children = F.array_sort(F.collect_list(F.struct("place", "hash")))
    return nodes.groupBy("file", F.floor(F.col("place") / FAN_OUT).alias("place")).agg(F.sha2(F.to_json(children), 256).alias("hash"))


def audit_copies(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Find the records in which two copies of an archive differ.

    Both sides are record tables as in ``record_hashes``.  Returns a row for
    each differing record: ``file``, ``place``, the ``offset`` and ``length``
    in each copy (null where it is missing), and ``finding``: ``changed``,
    ``moved`` (same place in order, other offset), ``missing`` or ``added``.

    The roots are compared first; each further level compares only the
    children of nodes that differ.  A node never gathers more than ``FAN_OUT``
    children, so files of any length are spread over all tasks.
    """
    leaves = [written(record_hashes(side.where("file is not null and place is not null")), "record-hashes") for side in (original, replica)]
    last = reduce(max, (side.agg(F.coalesce(F.max("place"), F.lit(0))).first()[0] for side in leaves))
    levels = [leaves]
    while last:
        levels.append([written(_parents(side), "tree-level") for side in levels[-1]])
        last //= FAN_OUT
    differing = None
    for left, right in reversed(levels):
        a, b = (side.select("file", "place", F.col("hash").alias(name)) for side, name in ((left, "hash_a"), (right, "hash_b")))
        if differing is not None:
            above = [F.col("file"), F.floor(F.col("place") / FAN_OUT).alias("above")]
            a, b = (side.withColumn("above", above[1]).join(differing, ["file", "above"], "left_semi").drop("above") for side in (a, b))
        mismatch = a.join(b, ["file", "place"], "full").where(~F.col("hash_a").eqNullSafe(F.col("hash_b")))
        places = mismatch.select("file", "place").distinct()
        differing = places.withColumnRenamed("place", "above")
    ranges = [
        side.select("file", "place", F.col("offset").alias(f"offset{end}"), F.col("length").alias(f"length{end}"))
        for side, end in ((leaves[0], ""), (leaves[1], "_in_replica"))
    ]
    finding = (
        F.when(F.col("length_in_replica").isNull(), "missing")
        .when(F.col("length").isNull(), "added")
        .when(F.col("offset") != F.col("offset_in_replica"), "moved")
        .otherwise("changed")
    )
    return places.join(ranges[0], ["file", "place"], "left").join(ranges[1], ["file", "place"], "left").withColumn("finding", finding)
