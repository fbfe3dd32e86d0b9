"""Exact duplicates by Grace hashing: partition by hash until each bucket's table fits in memory."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.llm.tables import written

#: Distinct text, in characters, that one bucket's table holds.
TABLE_CHARS = 32 << 20
#: Rows that leave a task together: fewer where they carry their texts.
ROWS_OUT, TEXTS_OUT = 20_000, 1000

RECORDS = "text string, ids array<long>"
SEATED = "row long, text string, first long, n long, keep_id long, keep_row long, group_size long"


def single_spaced(text: Column) -> Column:
    """``text`` with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _in_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def _merge_copies(table_chars: int):
    """Merge equal texts of one input partition, so a text with very many copies leaves each task once or a few times."""

    def rows(table: dict[str, list[int | None]]) -> Iterator[pa.RecordBatch]:
        texts = list(table)
        for i in range(0, len(texts), TEXTS_OUT):
            ids = [sorted(table[t], key=_in_order) for t in texts[i : i + TEXTS_OUT]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts[i : i + TEXTS_OUT], pa.string()), pa.array(ids, pa.list_(pa.int64()))], ["text", "ids"]
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[str, list[int | None]] = {}
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if text in table:
                    table[text].append(doc_id)
                else:
                    table[text] = [doc_id]
                    held += len(text)
            if held > table_chars:
                yield from rows(table)
                table, held = {}, 0
        yield from rows(table)

    return merge


def _seat(table_chars: int):
    """Group a bucket's records in one open-addressing table (a dict), which compares whole texts.

    Records whose text finds no room are passed on with their text.  A text is
    either in the table, with all its records, or not at all.
    """
    schema = pa.schema(
        [("row", pa.int64()), ("text", pa.string()), *((c, pa.int64()) for c in ("first", "n", "keep_id", "keep_row", "group_size"))]
    )

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[str, int] = {}
        best: list[tuple[tuple[bool, int], int]] = []  # of each group: its least id and that record's row
        sizes: list[int] = []
        rows: list[int] = []
        groups: list[int] = []
        held = 0
        for batch in batches:
            left = []
            for i, (row, text, first, n) in enumerate(zip(*(batch.column(k).to_pylist() for k in range(4)), strict=True)):
                group = table.get(text)
                if group is None:
                    if held and held + len(text) > table_chars:
                        left.append(i)
                        continue
                    group = table[text] = len(best)
                    held += len(text)
                    best.append((_in_order(first), row))
                    sizes.append(0)
                best[group] = min(best[group], (_in_order(first), row))
                sizes[group] += n
                rows.append(row)
                groups.append(group)
            if left:
                rest = batch.take(pa.array(left))
                yield pa.RecordBatch.from_arrays([*rest.columns, *(pa.nulls(len(left), pa.int64()),) * 3], schema=schema)
        for i in range(0, len(rows), ROWS_OUT):
            own = groups[i : i + ROWS_OUT]
            none = pa.nulls(len(own), pa.int64())
            keep_ids = [None if best[g][0][0] else best[g][0][1] for g in own]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(rows[i : i + ROWS_OUT], pa.int64()),
                    pa.nulls(len(own), pa.string()),
                    none,
                    none,
                    pa.array(keep_ids, pa.int64()),
                    pa.array([best[g][1] for g in own], pa.int64()),
                    pa.array([sizes[g] for g in own], pa.int64()),
                ],
                schema=schema,
            )

    return seat


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_chars: int = TABLE_CHARS) -> DataFrame:
    """Group the rows of ``docs`` whose texts are equal but for the length and kind of their white space.

    Returns a row for each row of ``docs``: ``doc_id``, ``keep_id`` (smallest
    id of the group), ``group_size``, ``kept`` (true for one row of each group)
    and ``text_sha256`` of the single-spaced text.

    Records go to buckets by a hash of their text.  Where a bucket holds more
    than ``table_chars`` distinct characters, its rest is dealt out anew by
    another hash, level by level, until every record has been compared.

    A null text counts as empty.  Null ids come after all others: ``keep_id``
    is null only where the whole group has none.  Of rows that repeat both id
    and text, one is kept.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), single_spaced(F.col(text_col)).alias("text"))
    records = texts.mapInArrow(_merge_copies(table_chars), RECORDS)
    records = written(
        records.select(F.monotonically_increasing_id().alias("row"), "text", "ids", F.sha2("text", 256).alias("text_sha256")),
        "text-records",
    )
    room = F.sum(F.least(F.length("text"), F.lit(table_chars)))  # a text longer than a table has one to itself
    n_left, chars = records.agg(F.count("*"), room).first()
    left = records.select("row", "text", F.element_at("ids", 1).alias("first"), F.size("ids").cast("long").alias("n"))
    levels: list[DataFrame] = []
    while not levels or n_left:
        buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-2 * (chars or 0) // table_chars))
        dealt = left.repartition(buckets, F.xxhash64(F.lit(len(levels)), "text"))
        level = written(dealt.mapInArrow(_seat(table_chars), SEATED), "text-buckets")
        levels.append(level.where("text is null"))
        left = level.where("text is not null").select("row", "text", "first", "n")
        n_left, chars = left.agg(F.count("*"), room).first()
    groups = reduce(DataFrame.union, levels).select("row", "keep_id", "keep_row", "group_size")
    return (
        records.select("row", "text_sha256", F.posexplode("ids").alias("place", "doc_id"))
        .join(groups, "row")
        .select("doc_id", "keep_id", "group_size", ((F.col("row") == F.col("keep_row")) & (F.col("place") == 0)).alias("kept"), "text_sha256")
    )
