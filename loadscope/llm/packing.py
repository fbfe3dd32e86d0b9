"""Packing of documents into training sequences by minimum bin slack."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.llm.tokens import TextEncoder, tokenizer_file

#: Document ends wait until this many are there to choose from; packing then goes on until half are left.
WAITING_PIECES = 8192
ROWS_OUT = 4096

PIECES = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


def fullest_window(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that they fill ``capacity`` as closely as possible.

    ``counts[n]`` says how many pieces of length n there are.  The longest is
    always taken.  Bit s of ``reached`` is set when some choice of pieces sums
    to s; each step adds a few pieces of one length by a shift, and the steps
    are walked back to find how many were used.
    """
    lengths = np.flatnonzero(counts)[::-1].tolist()
    longest = lengths[0]
    reached, window = 1 << longest, (1 << (capacity + 1)) - 1
    steps: list[tuple[int, int, int]] = []
    for length in lengths:
        left, take = int(counts[length]) - (length == longest), 1
        left = min(left, (capacity - longest) // length)
        while left and not reached >> capacity:
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= (reached << (take * length)) & window
            left, take = left - take, 2 * take
        if reached >> capacity:
            break
    total = reached.bit_length() - 1
    chosen = {longest: 1}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= take * length
    return chosen


class _Packer:
    """The pieces of one partition that wait for a window, and the rows of those that have one."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        self.waiting: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Cut a document into full windows and an end that waits for company."""
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            self._place([(doc_id, start, ids[start : start + self.capacity], len(ids))])
        if whole < len(ids):
            self._wait((doc_id, whole, ids[whole:].copy(), len(ids)))

    def _wait(self, piece: tuple) -> None:
        self.counts[len(piece[2])] += 1
        self.waiting.setdefault(len(piece[2]), []).append(piece)

    def _take(self, length: int) -> tuple:
        self.counts[length] -= 1
        return self.waiting[length].pop()

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), doc_tokens, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def fill(self, leave: int) -> None:
        """Fill windows until at most ``leave`` pieces wait.

        Where no choice of pieces fills a window, one more piece is cut to
        close it.  Only the last window of all can then fall short; its tokens
        go to sequences whose lengths are powers of two, which need no padding.
        """
        while (n := int(self.counts.sum())) > leave:
            pieces = [self._take(length) for length, times in fullest_window(self.counts, self.capacity).items() for _ in range(times)]
            slack = self.capacity - sum(len(p[2]) for p in pieces)
            if slack and n > len(pieces):
                doc_id, start, ids, doc_tokens = self._take(int(np.flatnonzero(self.counts)[-1]))
                pieces.append((doc_id, start, ids[:slack], doc_tokens))
                self._wait((doc_id, start + slack, ids[slack:], doc_tokens))
                slack = 0
            if slack:
                self._place_short(pieces)
            else:
                self._place(pieces)

    def _place_short(self, pieces: list[tuple]) -> None:
        left = sum(len(p[2]) for p in pieces)
        while left:
            room, window = 1 << (left.bit_length() - 1), []
            left -= room
            while room:
                doc_id, start, ids, doc_tokens = pieces.pop(0)
                window.append((doc_id, start, ids[:room], doc_tokens))
                if len(ids) > room:
                    pieces.insert(0, (doc_id, start + room, ids[room:], doc_tokens))
                room -= len(window[-1][2])
            self._place(window)

    def batches(self, least: int) -> Iterator[pa.RecordBatch]:
        if len(self.rows) >= least and self.rows:
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*self.rows, strict=True), types, strict=True)]
            self.rows = []
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``capacity`` tokens.

    Each document is its token ids and then ``end_id``, so one with a null or
    empty text is one token long.  Returns a row for each piece of a document:
    where it starts in the document, its ids (``token_ids``, little-endian
    unsigned 32-bit), the document's length, and its sequence and offset
    there.  Null and repeated ids are packed like any others.

    Each task packs the documents of its own partition, in one pass: nothing
    is shuffled, and a task that runs again packs its documents anew.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer_path))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)
        texts, end = TextEncoder(tokenizer.value), np.array([end_id], dtype=np.uint32)
        for batch in batches:
            doc_ids, done = batch.column(0).to_pylist(), 0
            for numbers, starts in texts.runs(batch.column(1)):
                ids = texts.ids(numbers)
                for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                    packer.add(doc_ids[done], np.concatenate([ids[a:b], end]))
                    done += 1
                if packer.counts.sum() > WAITING_PIECES:
                    packer.fill(WAITING_PIECES // 2)
                yield from packer.batches(ROWS_OUT)
        packer.fill(0)
        yield from packer.batches(0)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(pack, PIECES)
