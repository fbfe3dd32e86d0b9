"""Near-duplicate documents by circulant MinHash, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.llm.components import connected_components, star_links
from loadscope.llm.tables import written
from loadscope.llm.word_arrays import mix, shingle_sets

#: 20 bands of 4 signature coordinates: two sets with a similarity of 0.8 share no band once in 38,000 pairs.
BANDS, ROWS = 20, 4
#: The second permutation reorders this many slots; the first spreads shingles over them.
SLOTS = 1 << 20
#: Bits that mark which documents share a bucket.  The marks take at most 8 MB however many documents there are;
#: they only spare the others the second pass, so full marks cost time but no result.
MARKS = 1 << 26
#: A larger bucket is compared in parts of about this many documents.
PART_DOCS = 1024
#: So many sets leave a task together.
SETS_OUT = 1000


@cache
def _shifted_permutation() -> np.ndarray:
    """Row s holds the permutation's values from slot s on: the value of s under each circular shift."""
    order = np.random.default_rng(7).permutation(SLOTS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.append(order, order[: BANDS * ROWS - 1]), BANDS * ROWS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """All MinHash coordinates of a non-empty set from two permutations.

    The first permutation (the shingle hash itself) gives each shingle a slot;
    coordinate k is the least value of the second permutation, shifted
    circularly by k, over the set's slots.
    """
    slots = (shingles >> np.uint64(44)).astype(np.int64)
    rows = _shifted_permutation()
    return np.min([rows[slots[i : i + 8192]].min(axis=0) for i in range(0, len(slots), 8192)], axis=0)


def _band_values(signatures: np.ndarray) -> np.ndarray:
    value = np.zeros((len(signatures), BANDS), dtype=np.uint64)
    for k in range(ROWS):
        value = mix(value + signatures[:, k::ROWS].astype(np.uint64) + np.uint64(1))
    return value.view(np.int64)


def _sketches(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, key_a, key_b, signatures = [], [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                size.append(len(shingles))
                key_a.append(shingles.sum(dtype=np.uint64))
                key_b.append(mix(shingles).sum(dtype=np.uint64))
                if len(shingles):
                    signatures.append(signature(shingles))
            size = np.array(size, dtype=np.int64)
            values = _band_values(np.array(signatures, dtype=np.uint32).reshape(-1, BANDS * ROWS))
            ends = np.append(0, np.cumsum(np.where(size > 0, BANDS, 0))).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
            keys = [pa.array(np.array(k, dtype=np.uint64).view(np.int64)) for k in (key_a, key_b)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size), *keys, bands], ["id", "n_shingles", "key_a", "key_b", "bands"])

    return sketch


def _marks(ids: DataFrame) -> np.ndarray:
    """A bitmap with the bit of every id set."""
    place = _mark("id") + 1
    rows = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    marks = np.zeros((MARKS // 32768, 4096), dtype=np.uint8)
    for part, bits in rows.collect():
        marks[part - 1] = np.frombuffer(bits, dtype=np.uint8)
    return marks.ravel()


def _mark(id_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(MARKS))


def _marked_sets(width: int, marks: np.ndarray):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((marks[mark >> 3] >> (mark & 7).astype(np.uint8)) & 1 == 1))
            for i in range(0, len(batch), SETS_OUT):
                some = batch.slice(i, SETS_OUT)
                packed = pa.array([s.tobytes() for s in shingle_sets(some.column(1), width)], pa.binary())
                yield pa.RecordBatch.from_arrays([some.column(0), packed], ["id", "shingles"])

    return sets


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1  # an element of one set only is in no intersection
    column, n = (np.cumsum(common) - 1)[element], int(common.sum())
    keep = common[element]
    owner, column = owner[keep], column[keep]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared, step = np.zeros((len(sets), len(sets)), dtype=np.int64), max(1, (1 << 23) // len(sets))
    for first in range(0, n, step):
        a, b = np.searchsorted(column, [first, first + step])
        member = np.zeros((len(sets), min(step, n - first)), dtype=np.float32)
        member[owner[a:b], column[a:b] - first] = 1
        shared += (member @ member.T).astype(np.int64)
    return shared


def _verified_links(percent: int):
    def links(bucket: pa.Table) -> pa.Table:
        ids = bucket["id"].to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in bucket["shingles"].to_pylist()]
        sizes, shared = np.array([len(s) for s in sets]), shared_counts(sets)
        left, right = np.nonzero(np.triu(100 * shared >= percent * (sizes[:, None] + sizes - shared), 1))
        a, b = star_links(len(ids), left, right)
        return pa.table({"a": pa.array(ids[a], pa.int64()), "b": pa.array(ids[b], pa.int64())})

    return links


def _links(parts: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The links inside each part of a bucket (``band``, ``value``, ``deal``, ``part``), each pair compared on full sets."""
    marked = texts.withColumn("mark", _mark("id"))
    sets = marked.mapInArrow(_marked_sets(width, _marks(parts)), "id long, shingles binary")
    return parts.join(sets, "id").groupBy("band", "value", "deal", "part").applyInArrow(_verified_links(percent), "a long, b long")


def _strays(dealt: DataFrame, groups: DataFrame) -> DataFrame:
    """What is left to compare in buckets of several parts, as parts for ``_links``.

    Two documents of one group need no link between them.  So only those
    outside the bucket's largest group, its strays, still meet the others:
    each part of the strays is joined by each part of the whole bucket.
    """
    bucket = ["band", "value"]
    members = dealt.where("parts > 1 and deal = 0").join(groups.withColumnRenamed("node", "id"), "id", "left")
    members = members.withColumn("component", F.coalesce("component", "id"))
    sizes = members.groupBy(*bucket, "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy(*bucket).agg(F.max_by("component", F.struct("n", "component")).alias("largest"), (F.sum("n") - F.max("n")).alias("strays"))
    members = members.join(largest.where("strays > 0"), bucket).withColumn("stray_parts", F.ceil(F.col("strays") / PART_DOCS).cast("int"))

    def all_parts(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    own = F.pmod(F.xxhash64(F.lit(2), "id"), F.col("stray_parts")).cast("int")
    asking = members.where("component <> largest").select("id", *bucket, own.alias("deal"), all_parts("parts").alias("part"))
    asked = members.select("id", *bucket, all_parts("stray_parts").alias("deal"), "part")
    return asking.union(asked).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by ``percent`` or more.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (the row has that id).

    Texts with the same set stand behind one of them.  The others share a
    bucket when a band of their signatures agrees; buckets with the same
    members count once, and inside each bucket pairs are compared on full
    sets.  A bucket yields only the links that hold its groups together, never
    all pairs.

    A large bucket is dealt into parts twice, by two hashes, and compared
    within each part.  That joins a large group of similar texts as a whole,
    so the work grows with its size and not with the square of it; what is
    still outside the bucket's largest group then meets all others.

    Texts that are null or hold no word link with nothing.  A row without id
    links with nothing, has no component and is kept.  Rows that share an id
    are one document with several texts: it has the links of all of them.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = written(
        texts.mapInArrow(_sketches(width), "id long, n_shingles long, key_a long, key_b long, bands array<long>"), "sketches"
    )
    texts = texts.where("id is not null")
    with_set = sketches.where("n_shingles > 0 and id is not null")
    same_set = with_set.groupBy("n_shingles", "key_a", "key_b", "bands").agg(F.min("id").alias("first"))
    copies = with_set.join(same_set.drop("bands"), ["n_shingles", "key_a", "key_b"]).where("id > first")

    members = same_set.select(F.col("first").alias("id"), F.posexplode("bands").alias("band", "value"))
    buckets = members.groupBy("band", "value").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("who")).where("n > 1")
    buckets = buckets.groupBy("n", "who").agg(F.min(F.struct("band", "value")).alias("bucket")).select("n", "bucket.*")
    deals = F.when(F.col("parts") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    dealt = (
        members.join(buckets, ["band", "value"])
        .withColumn("parts", F.ceil(F.col("n") / PART_DOCS).cast("int"))
        .select("id", "band", "value", "parts", F.explode(deals).alias("deal"))
        .withColumn("part", F.pmod(F.xxhash64("deal", "id"), "parts").cast("int"))
    )
    dealt = written(dealt, "candidates")
    groups = connected_components(_links(dealt, texts, width, percent).union(copies.select("id", "first")))
    if not dealt.where("parts > 1").isEmpty():
        strays = written(_strays(dealt, groups), "strays")
        if not strays.isEmpty():
            groups = connected_components(_links(strays, texts, width, percent).union(groups))

    least = F.coalesce("component", "id")
    return sketches.join(groups, sketches.id == groups.node, "left").select(
        F.col("id").alias("doc_id"), "n_shingles", least.alias("component_id"), F.coalesce(least == F.col("id"), F.lit(True)).alias("kept")
    )
