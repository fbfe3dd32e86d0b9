"""Conversation turns in order, and checksums over long ordered lists."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.llm.tables import written

#: SHA-256 of the empty string.
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, place`` of all rows, stored in order; ``place`` grows along it.

    A conversation's rows go by turn (null first), then role and text (the
    first 64 characters decide, after them a checksum); null roles and texts
    become empty.  Ranges of that order are the unit of work, so a
    conversation with very many rows, equal ones too, spans several.
    """
    rows = conversations.select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")), F.monotonically_increasing_id().alias("_row")
    )
    order = ["conv_id", "turn", "role", F.left("text", F.lit(64)), F.xxhash64("text"), "_row"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    return written(placed.drop("_row"), "ordered-turns")


def joined_digests(rows: DataFrame, key: str, order: list[str], value: str, separator: str) -> DataFrame:
    """``key, sha256``: the digest of each key's values in ``order``, joined by ``separator``.

    SHA-256 reads its input from front to back, so a key's rows pass through
    one task; they stream through it and are never held together.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done, begin = [], 0
            runs = pc.run_end_encode(batch.column(0))
            for name, end in zip(runs.values, runs.run_ends.to_pylist(), strict=True):
                text = separator.join(batch.column(1).slice(begin, end - begin).to_pylist())
                if current and current[0] == name:
                    current[1].update((separator + text).encode())
                else:
                    done += [current] if current else []
                    current = (name, hashlib.sha256(text.encode()))
                begin = end
            yield finished(done)
        yield finished([current] if current else [])

    def finished(groups: list) -> pa.RecordBatch:
        keys = pa.array([name.as_py() for name, _ in groups], key_type)
        return pa.RecordBatch.from_arrays([keys, pa.array([h.hexdigest() for _, h in groups], pa.string())], [key, "sha256"])

    kind = rows.schema[key].dataType
    key_type = pa.int64() if kind.simpleString() == "bigint" else pa.string()
    stream = rows.repartition(key).sortWithinPartitions(key, *order).select(key, value)
    return stream.mapInArrow(digests, f"`{key}` {kind.simpleString()}, sha256 string")
