"""Words, word hashes and shingle sets of many texts at once, in numpy.

A batch of texts is one run of UTF-8 bytes.  Word borders come from a mask
over those bytes, and a word's 64-bit hash from running sums over them, so no
step loops over single words.  ASCII capitals count as small letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space and the controls from tab to carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

#: A batch is cut into runs of about this many bytes, which keeps work arrays small.
RUN_BYTES = 1 << 20

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES[LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers: dict[str, np.ndarray] = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


class Words(NamedTuple):
    """The words of some texts: a hash for each word, and where each text's words begin."""

    first_text: int
    hashes: np.ndarray
    #: One more entry than texts; text i has the words from starts[i] to starts[i + 1].
    starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct hashes, a place where each stands, and for each given hash its number among them.

    Numpy sorts plain numbers many times faster than it finds their order.  So
    the lowest bits of each hash give way to its place, and the few hashes that
    differ in those bits alone are put right afterwards.
    """
    bits = np.uint64(len(hashes).bit_length())
    places = np.arange(len(hashes), dtype=np.uint64)
    order = np.sort((hashes >> bits << bits) | places) & ((np.uint64(1) << bits) - np.uint64(1))
    order = order.astype(np.int64)
    found = hashes[order]
    top = found >> bits
    for at in np.flatnonzero((top[1:] == top[:-1]) & (found[1:] != found[:-1])):
        begin, end = np.searchsorted(top, top[at]), np.searchsorted(top, top[at], side="right")
        order[begin:end] = order[begin:end][np.argsort(hashes[order[begin:end]], kind="stable")]
        found[begin:end] = hashes[order[begin:end]]
    new = np.append(True, found[1:] != found[:-1])[: len(found)]
    number = np.empty(len(hashes), dtype=np.int64)
    number[order] = np.cumsum(new) - 1
    return found[new], order[new], number


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw, at if len(at) else np.zeros(1, dtype=np.int64)


def text_runs(at: np.ndarray, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Neighbouring texts ``(first, end)`` that together hold about ``run_bytes`` bytes; a longer text stands alone."""
    first, n = 0, len(at) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(at, at[first] + run_bytes, side="right")) - 1)
        yield first, min(end, n)
        first = min(end, n)


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(n + n // 4, _BASE if kind == "up" else _INVERSE, dtype=np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, from running sums over ``data``."""
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * _power("up", len(data)), out=sums[1:])
    return mix((sums[ends] - sums[begins]) * _power("down", len(data))[begins])


def words_of(texts: pa.Array) -> Iterator[Words]:
    """Hashes of all words, for one run of texts after the other."""
    raw, at = text_bytes(texts)
    for first, end in text_runs(at):
        data, edges = raw[at[first] : at[end]], at[first : end + 1] - at[first]
        n = len(data)
        if not n:
            yield Words(first, np.zeros(0, dtype=np.uint64), np.zeros(end - first + 1, dtype=np.int64))
            continue
        space = SPACE[data]
        before = np.ones(n + 1, dtype=bool)  # a word can begin here: text start or after a separator
        before[1:] = space
        before[edges] = True
        begins = np.flatnonzero(before[:-1] & ~space)
        after = np.ones(n + 1, dtype=bool)
        after[:-1] = space
        after[edges] = True
        ends = np.flatnonzero(after[1:] & ~space) + 1
        yield Words(first, span_hashes(data, begins, ends), np.searchsorted(begins, edges))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's set of distinct ``width``-word shingles, as sorted 64-bit hashes.

    A text with fewer words has its whole sequence as the only shingle; one
    without words has the empty set.
    """
    places = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for words in words_of(texts):
        h, starts = words.hashes, words.starts
        whole = max(0, len(h) - width + 1)
        rolled = np.zeros(whole, dtype=np.uint64)
        for k in range(width):
            rolled += h[k : k + whole] * places[k]
        rolled = mix(rolled)
        for i in range(len(starts) - 1):
            a, b = starts[i], starts[i + 1]
            if b - a >= width:
                found = np.sort(rolled[a : b - width + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif b > a:
                yield mix(np.atleast_1d((h[a:b] * places[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)))
            else:
                yield np.zeros(0, dtype=np.uint64)
