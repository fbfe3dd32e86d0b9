"""Near-duplicate vectors by an epsilon grid order join."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadscope.llm.components import connected_components, star_links
from loadscope.llm.tables import written

#: The grid lies on this many principal axes.
AXES = 8
#: A sequence interval holds this many vectors at most, and its parent this many intervals.
BLOCK_VECTORS, FAN_OUT = 4096, 8
#: Rows of a block that are multiplied at once.
STRIP = 512

BLOCKS = "block long, ids binary, copies binary, vectors binary, low array<double>, high array<double>"


def _usable(vector: Column) -> Column:
    """The vector has only finite numbers, and not only zeros."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows:
            x = _unit(_matrix(batch.column(0)))
            total = x.T @ x if total is None else total + x.T @ x
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])


def principal_axes(vectors: DataFrame, vector_col: str) -> np.ndarray:
    """The leading eigenvectors of all unit vectors' second moments, which Spark sums (one number for each two components)."""
    moments = vectors.select(vector_col).mapInArrow(_moments, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    values = np.zeros(len(moments))
    for place, value in moments:
        values[place] = value
    size = int(len(values) ** 0.5)
    return np.linalg.eigh(values.reshape(size, size))[1][:, ::-1][:, :AXES]


def _cells(axes: np.ndarray, reach: float):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = _unit(_matrix(batch.column(2))) @ axes
                cells = np.floor(at / reach).astype(np.int32)
                columns = [pa.array(list(cells), pa.list_(pa.int32())), pa.array(list(at), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], ["id", "copies", "vector", "cell", "at"])

    return place


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, waiting, n = TaskContext.get().partitionId() << 33, [], 0

    def block(rows: pa.Table) -> pa.RecordBatch:
        at = _matrix(rows["at"].combine_chunks())
        packed = [rows[c].to_numpy().astype(np.int64).tobytes() for c in ("id", "copies")]
        packed.append(rows["vector"].combine_chunks().flatten().to_numpy().tobytes())
        box = [pa.array([edge.tolist()], pa.list_(pa.float64())) for edge in (at.min(axis=0), at.max(axis=0))]
        columns = [pa.array([number]), *(pa.array([p], pa.binary()) for p in packed), *box]
        return pa.RecordBatch.from_arrays(columns, ["block", "ids", "copies", "vectors", "low", "high"])

    for batch in batches:
        waiting.append(batch)
        n += batch.num_rows
        while n >= BLOCK_VECTORS:
            rows = pa.Table.from_batches(waiting)
            yield block(rows.slice(0, BLOCK_VECTORS))
            number, waiting, n = number + 1, rows.slice(BLOCK_VECTORS).to_batches(), n - BLOCK_VECTORS
    if n:
        yield block(pa.Table.from_batches(waiting))


def _near_intervals(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks (``a <= b``) that may hold vectors within ``reach``.

    Starts with the whole sequence joined with itself and splits both sides
    again and again.  A pair is dropped as soon as the boxes around its
    intervals are farther apart than ``reach``, with all that lies below it.
    """
    edges = [f"{side}{k}" for side in ("low", "high") for k in range(AXES)]
    corners = [F.get(side, F.lit(k)).alias(f"{side}{k}") for side in ("low", "high") for k in range(AXES)]
    numbered = blocks.select((F.row_number().over(Window.orderBy("block")) - 1).alias("i"), "block", *corners)
    levels = [written(numbered, "intervals")]
    size = levels[0].count()
    while size > 1:
        size = -(-size // FAN_OUT)
        box = [(F.min if e.startswith("low") else F.max)(e).alias(e) for e in edges]
        levels.append(levels[-1].groupBy(F.floor(F.col("i") / FAN_OUT).alias("i")).agg(*box))
    pairs = levels[-1].select(F.col("i").alias("a"), F.col("i").alias("b"))
    for level in reversed(levels[:-1]):
        left, right = (level.select(*(F.col(c).alias(f"{side}_{c}") for c in ["i", *edges])) for side in ("l", "r"))
        gaps = [F.greatest(F.lit(0.0), F.col(f"l_low{k}") - F.col(f"r_high{k}"), F.col(f"r_low{k}") - F.col(f"l_high{k}")) for k in range(AXES)]
        apart = sum((F.coalesce(g, F.lit(0.0)) ** 2 for g in gaps), F.lit(0.0))
        pairs = (
            pairs.join(left, F.floor(F.col("l_i") / FAN_OUT) == F.col("a"))
            .join(right, (F.floor(F.col("r_i") / FAN_OUT) == F.col("b")) & (F.col("l_i") <= F.col("r_i")) & (apart <= reach**2 + 1e-9))
            .select(F.col("l_i").alias("a"), F.col("r_i").alias("b"))
        )
    names = levels[0].select("i", "block")
    return pairs.join(names.toDF("a", "block_a"), "a").join(names.toDF("b", "block_b"), "b").select("block_a", "block_b")


def _compare(cosine: float, kind: str):
    def compare(pair: pa.Table) -> pa.Table:
        def side(i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            ids, copies = (np.frombuffer(pair[c][i].as_buffer(), dtype=np.int64) for c in ("ids", "copies"))
            return ids, copies, _unit(np.frombuffer(pair["vectors"][i].as_buffer(), dtype=kind).astype(np.float64).reshape(len(ids), -1))

        ids, copies, x = side(0)
        other_ids, other_copies, y = side(pair.num_rows - 1)
        same = pair.num_rows == 1
        links, lefts, rights = np.zeros(len(ids) + len(other_ids), dtype=np.int64), [], []
        for first in range(0, len(x), STRIP):
            near = x[first : first + STRIP] @ y.T >= cosine
            if same:
                near[np.arange(len(near)), first + np.arange(len(near))] = False
            left, right = np.nonzero(near)
            lefts.append(left + first)
            rights.append(right + len(ids))
        left, right = np.concatenate(lefts), np.concatenate(rights)
        np.add.at(links, left, other_copies[right - len(ids)])
        if same:
            right -= len(ids)
        else:
            np.add.at(links, right, copies[left])
        all_ids, to = np.append(ids, other_ids), np.arange(len(links))
        linked, root = star_links(len(links), left, right)
        to[linked] = root
        found = np.flatnonzero(links)
        return pa.table({"id": all_ids[found], "links": links[found], "to": all_ids[to[found]]})

    return compare


def _linked(distinct: DataFrame, cosine: float, kind: str) -> DataFrame:
    """How many vectors each of these (all of one length) is linked with, and links that hold its group together."""
    reach, n = float(np.sqrt(2 - 2 * cosine)), distinct.count()
    axes = principal_axes(distinct, "vector") if n else np.zeros((1, 1))
    schema = T.StructType([*distinct.schema, T.StructField("cell", T.ArrayType(T.IntegerType())), T.StructField("at", T.ArrayType(T.DoubleType()))])
    placed = distinct.mapInArrow(_cells(axes, reach), schema)
    ordered = placed.repartitionByRange(max(1, -(-n // BLOCK_VECTORS)), "cell", "id").sortWithinPartitions("cell", "id")
    blocks = written(ordered.mapInArrow(_pack_blocks, BLOCKS), "vector-blocks")
    pairs = _near_intervals(blocks, reach)
    sides = pairs.withColumn("block", F.explode(F.array_distinct(F.array("block_a", "block_b"))))
    compared = sides.join(blocks.select("block", "ids", "copies", "vectors"), "block").groupBy("block_a", "block_b")
    return written(compared.applyInArrow(_compare(cosine, kind), "id long, links long, to long"), "vector-links")


def similar_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link all vectors whose cosine is at least ``cosine`` (above 0), computed in double precision.

    Returns a row for each row of ``vectors``: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest id reachable over
    links) and ``kept`` (the row has that id).

    Unit vectors are sorted by the cells of a grid on their principal axes, as
    wide as the distance that the cosine allows, and cut into intervals; see
    ``_near_intervals`` for the join.  Equal vectors stand behind one of them.

    Vectors of different lengths are never alike; each length present (one for
    each embedding model) is joined on its own.  Vectors that are null, hold a
    null, infinite or not-a-number component or only zeros link with nothing,
    as do rows without id.  Rows that share an id share a component.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    kind = "float32" if rows.schema["vector"].dataType.elementType.typeName() == "float" else "float64"
    if kind == "float64":
        rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
    usable = rows.where(F.col("id").isNotNull() & _usable(F.col("vector")))
    distinct = written(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).select("id", "copies", "vector"), "vectors")
    lengths = sorted(row[0] for row in distinct.select(F.size("vector")).distinct().collect())
    links = reduce(DataFrame.union, [_linked(distinct.where(F.size("vector") == length), cosine, kind) for length in lengths or [0]])

    direct = links.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    copies = usable.join(distinct.select("vector", F.col("id").alias("first"), "copies"), "vector")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("to").alias("b")).union(copies.select("id", "first")))
    keyed = rows.join(distinct.select("vector", F.col("id").alias("first"), "copies"), "vector", "left").join(direct, "first", "left")
    own = F.when(F.col("id").isNotNull(), F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))).otherwise(0)
    least = F.coalesce("component", "id")
    return keyed.join(groups, keyed.id == groups.node, "left").select(
        F.col("id").alias("vec_id"), own.alias("n_links"), least.alias("component_id"), F.coalesce(least == F.col("id"), F.lit(True)).alias("kept")
    )
