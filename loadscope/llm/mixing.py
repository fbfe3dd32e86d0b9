"""Mixing of text sources to target weights by Pfair scheduling."""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadscope.llm.tables import unused

#: Each source is cut into blocks of this many bytes of text.
BLOCK_BYTES = 1 << 16
#: Weights are rounded to whole blocks in a period of this many, or of ten for each source if that is more.
PERIOD = 1000
#: About this many rows of a source are put in order together.
ROWS_PER_PART = 10_000


class Phase(NamedTuple):
    """A source's slots while the same sources last: for its blocks from ``first`` on, again in each period after ``offset``."""

    first: int
    offset: int
    period: int
    slots: np.ndarray


def one_period(quotas: Mapping[str, int]) -> dict[str, np.ndarray]:
    """The slots of each source in a period that holds every quota.

    A source's k-th of n blocks is released at ``k * period / n`` (rounded
    down) and due at ``(k + 1) * period / n`` (rounded up).  Of the released
    blocks, the one with the earliest deadline gets each slot.  As the quotas
    fill the period, every block meets its deadline, so after any number of
    slots each source is less than one block from its exact share.
    """
    period = sum(quotas.values())
    slots: dict[str, list[int]] = {s: [] for s in quotas}
    releases: list[list[tuple[int, int, str]]] = [[] for _ in range(period)]
    for order, (source, n) in enumerate(quotas.items()):
        for k in range(n):
            releases[k * period // n].append((-(-(k + 1) * period // n), order, source))
    ready: list[tuple[int, int, str]] = []
    for slot in range(period):
        for block in releases[slot]:
            heappush(ready, block)
        slots[heappop(ready)[2]].append(slot)
    return {s: np.array(v) for s, v in slots.items()}


def whole_quotas(weights: Mapping[str, float], period: int) -> dict[str, int]:
    """Weights as whole numbers, at least 1, that sum to ``period`` (largest remainders are rounded up)."""
    spare, total = period - len(weights), sum(weights.values())
    exact = {s: w / total * spare for s, w in weights.items()}
    quotas = {s: 1 + int(x) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: int(exact[s]) - exact[s])[: period - sum(quotas.values())]:
        quotas[s] += 1
    return quotas


def schedule(blocks: Mapping[str, int], weights: Mapping[str, float]) -> dict[str, list[Phase]]:
    """When each source's blocks come in the mix.

    All sources keep their weights until the first is used up; the others then
    go on in the same proportions, and so on to the last, so each block comes
    exactly once.
    """
    left, done, offset = dict(blocks), dict.fromkeys(blocks, 0), 0
    phases: dict[str, list[Phase]] = {s: [] for s in blocks}
    while left:
        slots = one_period(whole_quotas({s: weights[s] for s in left}, max(PERIOD, 10 * len(left))))
        period = sum(map(len, slots.values()))
        length = min((n - 1) // len(slots[s]) * period + int(slots[s][(n - 1) % len(slots[s])]) + 1 for s, n in left.items())
        for s in list(left):
            phases[s].append(Phase(done[s], offset, period, slots[s]))
            used = length // period * len(slots[s]) + int(np.searchsorted(slots[s], length % period))
            done[s] += used
            left[s] -= used
            if not left[s]:
                del left[s]
        offset += length
    return phases


def _slots(phases: list[Phase], blocks: np.ndarray) -> np.ndarray:
    """The slot of each of a source's blocks."""
    out = np.zeros(len(blocks), dtype=np.int64)
    for phase in phases:
        later = np.flatnonzero(blocks >= phase.first)
        periods, place = np.divmod(blocks[later] - phase.first, len(phase.slots))
        out[later] = phase.offset + periods * phase.period + phase.slots[place]
    return out


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    block_bytes: int = BLOCK_BYTES,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Give every document its place in a mix that holds the sources in proportion to ``weights``.

    Adds ``mix_slot`` and ``mix_offset`` to ``docs`` (in place of any columns of
    these names); sorted by both, the documents are in the order of the mix.  No document is left out or
    repeated: the weights hold until a source is used up, and the others then
    go on in the same proportions.  The unit is the byte of text, so a source
    of long documents gets no more than one of short ones.

    A source without weight gets that of its size to the power 0.7, relative
    to the other sources, which lifts small sources; with ``weights`` None this
    holds for all.  A null source counts as the source with the empty name,
    and a null text as empty.  Rows that share an id keep their own places.

    The schedule has one entry for each source and slot of a period, whatever
    the size of the data.  A source's documents are dealt into parts by a hash
    and put in order within each part, so a large source is spread like any.
    """
    source, size, order, part, begin, end, part_size = unused(docs, "source", "size", "order", "part", "begin", "end", "part_size")
    length = F.octet_length(F.coalesce(F.col(text_col), F.lit(""))) + 1
    keys = {source: F.coalesce(F.col(source_col), F.lit("")), size: length.cast("long"), order: F.xxhash64(id_col, F.length(text_col))}
    sized = docs.withColumns(keys)
    rows = sized.count()
    sized = sized.withColumn(part, F.pmod(order, F.lit(max(1, rows // ROWS_PER_PART))))
    part_sizes = sized.groupBy(source, part).agg(F.sum(size).alias(part_size))
    earlier = Window.partitionBy(source).orderBy(part)
    begins = part_sizes.select(source, part, (F.sum(part_size).over(earlier) - F.col(part_size)).alias(begin))
    totals = {s: n for s, n in part_sizes.groupBy(source).agg(F.sum(part_size)).collect()}
    natural = {s: n**0.7 for s, n in totals.items()}
    given = {s: w for s, w in (weights or {}).items() if w > 0 and s in totals}
    scale = sum(given.values()) / sum(natural[s] for s in given) if given else 1.0
    phases = schedule({s: -(-n // block_bytes) for s, n in totals.items()}, {s: given.get(s, scale * natural[s]) for s in totals})

    @F.pandas_udf("long")
    def slot(source: pd.Series, block: pd.Series) -> pd.Series:
        out = pd.Series(0, index=block.index, dtype="int64")
        for name, own in block.groupby(source):
            out[own.index] = _slots(phases[name], own.to_numpy())
        return out

    within = Window.partitionBy(source, part).orderBy(order, id_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = sized.withColumn(end, F.sum(size).over(within)).join(begins, [source, part])
    at = F.col(begin) + F.col(end) - F.col(size)
    places = {"mix_slot": slot(source, F.floor(at / block_bytes)), "mix_offset": at % block_bytes}
    return placed.withColumns(places).select(*(c for c in docs.columns if c not in places), *places)
