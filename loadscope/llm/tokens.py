"""Token counts and token ids of whole texts under a public byte-level BPE tokenizer.

Texts are encoded in batches of about equal bytes and cut at places where the
tokenizer always begins a new token, so the pieces' tokens are the text's
tokens.  Each distinct piece goes through the tokenizer once; prose repeats
most of its pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadscope.llm.word_arrays import span_hashes, text_bytes, text_runs

#: An encoder starts anew when it remembers more pieces or tokens than this.
REMEMBERED_PIECES = 1_000_000
REMEMBERED_TOKENS = 6_000_000
SLOTS = 1 << 21
PIECES_AT_ONCE = 2048

_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[list(b".,;:!?")] = True
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[0x21:0x7F] = True
#: Lead bytes of the two-byte letters from U+00C0 to U+07FF, none of which is white space.
_TWO_BYTE = np.zeros(256, dtype=bool)
_TWO_BYTE[0xC3:0xE0] = True


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Mask of the bytes where a piece may begin.

    These are a single space or line feed between two visible characters, and
    a stop right after an ASCII letter.  The tokenizer's pattern never puts
    the characters on both sides of such a place into one token.
    """
    cuts = np.zeros(len(data), dtype=bool)
    if len(data) > 2:
        before, here, after = data[:-2], data[1:-1], data[2:]
        ends_visible = _VISIBLE[before]
        ends_visible[1:] |= (before[1:] >= 0x80) & _TWO_BYTE[before[:-1]]
        blank = (here == 0x20) | (here == 0x0A)
        cuts[1:-1] = blank & ends_visible & (_VISIBLE[after] | _TWO_BYTE[after])
    cuts[1:] |= _STOP[data[1:]] & _ASCII_LETTER[data[:-1]]
    return cuts


class TextEncoder:
    """Encodes texts piece by piece and remembers the tokens of the pieces it has seen.

    Pieces are known by a 64-bit hash.  Most are found in one look at a table
    of slots; those whose slot was taken are in a dict.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and each thread would hold memory of its own
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._forget()

    def _forget(self) -> None:
        self._slots = np.zeros(SLOTS, dtype=np.uint64)
        self._slot_numbers = np.zeros(SLOTS, dtype=np.int32)
        self._others: dict[int, int] = {}
        self._ids = np.zeros(0, dtype=np.uint32)
        self.starts = np.zeros(1, dtype=np.int64)

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces and how many each has, in batches that keep the tokenizer's own objects few."""
        ids, counts = [], []
        for i in range(0, len(pieces), PIECES_AT_ONCE):
            encoded = self._tokenizer.encode_batch_fast(pieces[i : i + PIECES_AT_ONCE], add_special_tokens=False)
            ids.append(np.fromiter(chain.from_iterable(e.ids for e in encoded), dtype=np.uint32))
            counts.append(np.fromiter(map(len, encoded), dtype=np.int64))
        return np.concatenate(ids), np.concatenate(counts)

    def _numbers(self, hashes: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Each piece's number in the memory; new pieces are encoded in one batch."""
        slots = (hashes % SLOTS).astype(np.int64)
        numbers = self._slot_numbers[slots]
        missing = np.flatnonzero(self._slots[slots] != hashes)
        distinct, place, again = np.unique(hashes[missing], return_index=True, return_inverse=True)
        known = np.fromiter((self._others.get(h, -1) for h in distinct.tolist()), dtype=np.int32, count=len(distinct))
        new = np.flatnonzero(known < 0)
        if len(new):
            raw, at = data.tobytes(), missing[place[new]]
            spans = zip(offsets[at].tolist(), offsets[at + 1].tolist(), strict=True)
            encoded = self._encode([raw[a:b].decode() for a, b in spans])
            known[new] = np.arange(len(self.starts) - 1, len(self.starts) - 1 + len(new))
            self._ids = np.append(self._ids, encoded[0])
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(encoded[1]))
            free = new[self._slots[slots[at]] == 0]
            own = (distinct[free] % SLOTS).astype(np.int64)
            self._slots[own], self._slot_numbers[own] = distinct[free], known[free]
            seated = self._slots[(distinct[new] % SLOTS).astype(np.int64)] == distinct[new]
            self._others.update(zip(distinct[new[~seated]].tolist(), known[new[~seated]].tolist(), strict=True))
        numbers[missing] = known[again]
        return numbers

    def runs(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one run of texts after the other: its pieces' numbers, and the token offset at which each text begins."""
        raw, at = text_bytes(texts)
        for first, end in text_runs(at):
            if len(self.starts) > REMEMBERED_PIECES or len(self._ids) > REMEMBERED_TOKENS:
                self._forget()
            data, edges = raw[at[first] : at[end]], at[first : end + 1] - at[first]
            cuts = safe_cuts(data)
            cuts[edges[:-1][edges[:-1] < len(data)]] = True
            begins = np.flatnonzero(cuts)
            offsets = np.append(begins, len(data))
            numbers = self._numbers(span_hashes(data, begins, offsets[1:], fold_case=False), data, offsets)
            tokens = np.append(0, np.cumsum(self.starts[numbers + 1] - self.starts[numbers]))
            yield numbers, tokens[np.searchsorted(begins, edges)]

    def ids(self, numbers: np.ndarray) -> np.ndarray:
        """The token ids of pieces, one after the other."""
        begins, counts = self.starts[numbers], self.starts[numbers + 1] - self.starts[numbers]
        shift = begins - np.append(0, np.cumsum(counts)[:-1]) if len(numbers) else begins
        return self._ids[np.arange(counts.sum()) + np.repeat(shift, counts)]


def tokenizer_file(path: str | None = None) -> str:
    """The content of a tokenizer file; by default the 50,000-token byte-level BPE in ``$TOKENIZER_DIR``.

    The driver reads the file (about 2 MB) and sends it to the tasks, so executors need no copy.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def token_counts(
    docs: DataFrame, tokenizer_path: str | None = None, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of each whole text, and whether it has more than ``limit`` tokens.

    A row for each row of ``docs``, null and repeated ids included; a null text counts as empty.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer.value)
        for batch in batches:
            counts = [np.diff(tokens) for _, tokens in encoder.runs(batch.column(2))]
            n_tokens = pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *counts]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), n_tokens], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
