"""How likely texts are under what the corpus teaches: a hierarchical Pitman-Yor model and plain token counts.

The Pitman-Yor model has a restaurant for each word, whose dishes are the words
that follow it.  A new table there orders from a restaurant that all share, and
a new table in that one orders a word that is spelled byte by byte, so unseen
pairs and unseen words have a chance too.  Spelling has a restaurant for each context, the two bytes before;
contexts that end in the same byte share a parent, and the parents share a
root.  There are at most 65,536 such contexts, however large the corpus is, so
the learned spelling table is bounded; counts of words and pairs stay distributed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.llm.tables import written, written_to
from loadscope.llm.word_arrays import LOWER, SPACE, distinct, mix, text_bytes, text_runs, words_of
from loadscope.session import delete_folder

DISCOUNT, STRENGTH = 0.5, 1.0
#: Seatings drawn before any counts, and those whose predictions are averaged.
BURN_IN, SAMPLES = 4, 6
#: Passes over the word restaurant; its total of tables settles at once, as most words have few.
WORD_SWEEPS = 2
#: Passes over the restaurants of single words.  The first has one table for each pair; the next seats the guests by what it found.
PAIR_SWEEPS = 2
#: Seatings of each word pair whose tables are averaged.
PAIR_SAMPLES = 2
#: About this many words or word pairs are counted together.
BUCKET_PAIRS = 1 << 21

END = 0x0A
_SYMBOLS = np.where(SPACE, 0x20, LOWER).astype(np.uint32)
#: Texts of about this many bytes form a block, whose distinct words are looked up together.
BLOCK_BYTES = 16 << 20


class ByteModel(NamedTuple):
    """log10 probabilities of the next byte: one row for each known context, found through ``row_of``."""

    row_of: np.ndarray
    log_probs: np.ndarray


def _marked(text_col: str) -> Column:
    """The text with a space and the end mark behind it."""
    return F.concat(F.coalesce(F.col(text_col), F.lit("")), F.lit(" \n"))


def _steps(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some texts at a time: the context of each byte, and the byte."""
    raw, at = text_bytes(texts)
    for first, end in text_runs(at):
        data, ends = raw[at[first] : at[end]], at[first + 1 : end + 1] - at[first] - 1
        keep = ~SPACE[data]
        keep[1:] |= keep[:-1].copy()  # one space after each word
        keep[ends] = True
        symbols = _SYMBOLS[data]
        symbols[ends] = END
        begins = np.append(0, np.cumsum(keep)[ends])
        symbols = symbols[keep]
        near = np.append(np.uint32(0x20), symbols[:-1])
        near[begins[:-1]] = 0x20
        far = np.append(np.uint32(0x20), near[:-1])
        far[near == 0x20] = 0x20  # what came before a word plays no part in its spelling
        yield ((far << 8) | near).astype(np.int64), symbols.astype(np.int64)


def _count_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 24, dtype=np.uint32)
    for batch in batches:
        for context, symbol in _steps(batch.column(0)):
            np.add.at(counts, (context << 8) | symbol, np.uint32(1))
    seen = np.flatnonzero(counts)
    columns = [(seen >> 8) & 255, seen >> 16, seen & 255, counts[seen].astype(np.int64)]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["near", "far", "symbol", "n"])


def _tables(n: np.ndarray, new_weight: np.ndarray, draw: Callable) -> np.ndarray:
    """Seat ``n`` customers of each dish one after the other and count their tables.

    ``draw`` gets numbers of customers, their chance to open a table and the
    places of their dishes, and draws how many do.

    A customer opens a table with a chance of ``new_weight`` against the seated
    customers less the discount of each table.  Once many are seated the chance
    hardly moves, so a sixteenth as many are then seated in one draw.
    """
    tables, seated = np.ones_like(n), 1
    dishes = np.flatnonzero(n > 1)
    guests, opened, weight = n[dishes], np.ones(len(dishes)), new_weight[dishes]
    while len(dishes):
        party = max(1, seated // 16)
        opened += draw(np.minimum(party, guests - seated), weight / (weight + seated - DISCOUNT * opened), dishes)
        seated += party
        more = guests > seated
        tables[dishes[~more]] = opened[~more]
        dishes, guests, opened, weight = dishes[more], guests[more], opened[more], weight[more]
    return tables


def _drawn_by(rng: np.random.Generator) -> Callable:
    return lambda party, chance, _: rng.binomial(party, chance)


def _seatings(root: np.ndarray):
    """Gibbs sampling of all restaurants whose contexts end in one byte, given the root's distribution."""

    def sample(counts: pa.Table) -> pa.Table:
        near = counts["near"][0].as_py()
        far, symbol, n = (counts[c].to_numpy() for c in ("far", "symbol", "n"))
        rng = np.random.default_rng(near)
        guests = np.bincount(far, weights=n, minlength=256)
        tables, parent = np.ones_like(n), root
        total, total_parent = np.zeros((256, 256)), np.zeros(256)
        for sweep in range(BURN_IN + SAMPLES):
            of_context = np.bincount(far, weights=tables, minlength=256)
            tables = _tables(n, (STRENGTH + DISCOUNT * of_context[far]) * parent[symbol], _drawn_by(rng))
            sent_up = np.bincount(symbol, weights=tables, minlength=256).astype(np.int64)
            served = np.flatnonzero(sent_up)
            parent_tables = np.zeros(256)
            parent_tables[served] = _tables(sent_up[served], (STRENGTH + DISCOUNT * len(served)) * root[served], _drawn_by(rng))
            new = STRENGTH + DISCOUNT * parent_tables.sum()
            parent = (sent_up - DISCOUNT * parent_tables + new * root) / (STRENGTH + sent_up.sum())
            if sweep >= BURN_IN:
                of_context = np.bincount(far, weights=tables, minlength=256)
                probs = (STRENGTH + DISCOUNT * of_context)[:, None] * parent
                probs[far, symbol] += n - DISCOUNT * tables
                total += probs / (STRENGTH + guests)[:, None]
                total_parent += parent
        known = np.flatnonzero(guests)
        rows = np.log10(np.vstack([total[known], total_parent]) / SAMPLES).astype(np.float32)
        return pa.table(
            {"context": pa.array([*((known << 8) | near).tolist(), -1 - near], pa.int32()), "log_probs": pa.array([r.tobytes() for r in rows], pa.binary())}
        )

    return sample


def learn_bytes(docs: DataFrame, text_col: str = "text") -> ByteModel:
    """Learn the Pitman-Yor model from all whole texts of ``docs``.

    Counts are summed by Spark; each group of restaurants with a common parent
    is sampled in a task of its own.  The driver receives at most 65,793 rows
    of a kilobyte.
    """
    counts = docs.select(_marked(text_col)).mapInArrow(_count_steps, "near long, far long, symbol long, n long")
    counts = written(counts.groupBy("near", "far", "symbol").agg(F.sum("n").alias("n")), "byte-counts")
    followed = np.zeros(256)
    for symbol, contexts in counts.select("near", "symbol").distinct().groupBy("symbol").count().collect():
        followed[symbol] = contexts  # the root seats one guest for each parent that serves the dish
    root = (followed + STRENGTH / 256) / (followed.sum() + STRENGTH)
    rows = counts.groupBy("near").applyInArrow(_seatings(root), "context int, log_probs binary").collect()
    table = np.vstack([np.log10(root).astype(np.float32), *(np.frombuffer(r.log_probs, dtype=np.float32) for r in rows)])
    row_of = np.zeros(1 << 16, dtype=np.int32)
    for i, row in enumerate(rows, 1):
        if row.context < 0:
            same_parent = row_of[-1 - row.context :: 256]
            same_parent[same_parent == 0] = i
    for i, row in enumerate(rows, 1):
        if row.context >= 0:
            row_of[row.context] = i
    return ByteModel(row_of, table)


BLOCKS = """block long, doc_ids array<long>, held_out array<boolean>, ends array<long>, words binary,
    hashes array<long>, counts array<long>, spelling array<float>"""
WORD_START = 0x2020
#: The end of a text counts as a word with this hash, which puts it first among a block's words.
END_HASH = np.uint64(0)


def _blocks(model):
    """Pack texts into blocks: each text's words as places in the block's list of distinct words, with their spelling scores."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_model: ByteModel = model.value
        end_spelling = byte_model.log_probs[byte_model.row_of[WORD_START], END]
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            _, at = text_bytes(batch.column(2))
            for first, end in text_runs(at, BLOCK_BYTES):
                part = batch.slice(first, end - first)
                spelling = []
                for context, symbol in _steps(part.column(2)):
                    sums = np.append(0, np.cumsum(byte_model.log_probs[byte_model.row_of[context], symbol], dtype=np.float64))
                    begins, spaces = np.flatnonzero((context == WORD_START) & (symbol != END)), np.flatnonzero(symbol == 0x20)
                    spelling.append((sums[spaces + 1] - sums[begins]).astype(np.float32))
                runs = list(words_of(part.column(2)))
                ends = np.cumsum(np.concatenate([np.diff(r.starts) for r in runs]))
                held = part.column(1).to_numpy(zero_copy_only=False)
                all_hashes = np.insert(np.concatenate([r.hashes for r in runs]), ends, END_HASH)
                all_spelling = np.insert(np.concatenate(spelling), ends, end_spelling)
                ends += np.arange(1, len(ends) + 1)
                hashes, where, place = distinct(all_hashes)
                counts = np.bincount(place[_learned(held, ends)], minlength=len(hashes))
                packed = pa.compress(place.astype(np.int32).tobytes(), "zstd", asbytes=True)
                lists = [part.column(0), part.column(1), pa.array(ends), pa.array([packed], pa.binary())]
                lists += [pa.array(hashes.view(np.int64)), pa.array(counts), pa.array(all_spelling[where])]
                one = [c if i == 3 else pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for i, c in enumerate(lists)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), *one], ["block", "doc_ids", "held_out", "ends", "words", "hashes", "counts", "spelling"]
                )
                number += 1

    return pack


def _learned(held_out: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which words of a block belong to texts that are learned from."""
    return np.repeat(~held_out, np.diff(ends, prepend=0))


class Pairs(NamedTuple):
    """The distinct pairs of neighbours in a block, sorted by hash; before a text's first word stands the end of another."""

    hashes: np.ndarray
    #: Places of both words in the block's list.
    before: np.ndarray
    word: np.ndarray
    #: For each word of the block, the pair that it closes.
    closed: np.ndarray


def _pairs(packed: bytes, n_words: int, hashes: np.ndarray) -> Pairs:
    words = np.frombuffer(pa.decompress(packed, 4 * n_words, "zstd", asbytes=True), dtype=np.int32)
    before, hashes = np.append(np.int32(0), words[:-1]), hashes.view(np.uint64)
    found, where, closed = distinct(mix(hashes * np.uint64(0x9E3779B97F4A7C15))[before] + hashes[words])
    return Pairs(found, before[where], words[where], closed)


def _packed(values: np.ndarray) -> bytes:
    """Numbers in few bytes: their first bytes, then their second ones, and so on, compressed."""
    return pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, n: int, kind: type = np.uint64) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, width * n, "zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()


def _spans(hashes: np.ndarray, buckets: int) -> list[tuple[int, int, int]]:
    """Sorted hashes by bucket, each a range of all hashes: the bucket, and where its hashes begin and end."""
    numbers, begins = np.unique(hashes // np.uint64(2**64 // buckets + 1), return_index=True)
    return list(zip(numbers.tolist(), begins.tolist(), [*begins[1:].tolist(), len(hashes)], strict=True))


#: What blocks and buckets send each other: values of ``size`` neighbouring hashes of one block, all in one order.
LETTERS = "bucket long, block long, kind string, size long, a binary, b binary, c binary"


def _letters(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    names = [field.split()[0] for field in LETTERS.split(", ")]
    return pa.table([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)


def _read(letters: pa.Table, kind: str, field: str, dtype: type = np.uint64) -> np.ndarray:
    """A field of all letters of one kind, by bucket and block."""
    rows = letters.filter(pc.equal(letters["kind"], kind)).sort_by([("bucket", "ascending"), ("block", "ascending")])
    parts = [_unpacked(v, n, dtype) for v, n in zip(rows[field].to_pylist(), rows["size"].to_pylist(), strict=True)]
    return np.concatenate([np.zeros(0, dtype), *parts])


def _ask(buckets: int):
    """Send each block's distinct words, with their spelling, and its pairs to the buckets of their hashes, with their counts in learned texts."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, held_out, ends, words, hashes, counts, spelling in zip(*batch.columns, strict=True):
                number, ends, hashes = block.as_py(), ends.values.to_numpy(), hashes.values.to_numpy()
                pairs = _pairs(words.as_py(), int(ends[-1]), hashes)
                learned = _learned(held_out.values.to_numpy(zero_copy_only=False), ends)
                of_pairs = np.bincount(pairs.closed[learned], minlength=len(pairs.hashes))
                counts, spelling = counts.values.to_numpy(), spelling.values.to_numpy()
                for kind, sent, n in (("pairs", pairs.hashes, of_pairs), ("words", hashes.view(np.uint64), counts)):
                    rows = []
                    for bucket, a, b in _spans(sent, buckets):
                        steps = np.diff(sent[a:b], prepend=np.uint64(0))
                        rows.append((bucket, number, kind, b - a, _packed(steps), _packed(n[a:b]), _packed(spelling[a:b]) if kind == "words" else None))
                    yield from _letters(rows).to_batches()

    return ask


def _hashes(letters: pa.Table, kind: str) -> tuple[pa.Table, np.ndarray]:
    """The letters of one kind by block, and all their hashes."""
    rows = letters.filter(pc.equal(letters["kind"], kind)).sort_by("block")
    parts = [np.cumsum(_unpacked(h, n)) for h, n in zip(rows["a"].to_pylist(), rows["size"].to_pylist(), strict=True)]
    return rows, np.concatenate([np.zeros(0, np.uint64), *parts])


def _answers(rows: pa.Table, kind: str, *values: np.ndarray) -> pa.Table:
    """Send values of all hashes in ``rows`` back to their blocks."""
    cuts = np.cumsum(rows["size"].to_numpy())[:-1]
    columns = [[_packed(part) for part in np.split(v, cuts)] for v in values]
    columns += [[None] * rows.num_rows] * (3 - len(values))
    return _letters(list(zip(rows["bucket"].to_pylist(), rows["block"].to_pylist(), [kind] * rows.num_rows, rows["size"].to_pylist(), *columns, strict=True)))


def _count_pairs(asked: pa.Table) -> pa.Table:
    """Answer each block with twice the total count of each of its pairs, and one more for one block of those that hold the pair."""
    rows, hashes = _hashes(asked, "pairs")
    _, first, place = distinct(hashes)
    totals = 2 * np.bincount(place, weights=_read(rows, "pairs", "b")).astype(np.int64)[place]
    totals[first] += 1
    return _answers(rows, "pairs", totals)


class Corpus(NamedTuple):
    """Totals over the learned texts; each text's end counts as a word."""

    tokens: int
    types: int
    #: Guests and tables of the shared restaurant.
    served: int
    tables: float


WORDS = "bucket long, size long, hashes binary, n binary, spelling binary, opened binary, served binary"


def _sum_words(asked: pa.Table, reported: pa.Table) -> pa.Table:
    """The distinct words of a bucket: their counts, the tables in their own restaurants, and those that order them elsewhere."""
    rows, hashes = _hashes(asked, "words")
    found, first, place = distinct(hashes)
    n, opened, served = (
        np.bincount(place, weights=values, minlength=len(found))
        for values in (_read(rows, "words", "b"), _read(reported, "tables", "a", np.float32), _read(reported, "tables", "b", np.float32))
    )
    spelling = _read(rows, "words", "c", np.float32)[first]
    columns = [np.diff(found, prepend=np.uint64(0)), n.astype(np.uint64), spelling, opened.astype(np.float32), np.rint(served).astype(np.uint64)]
    fields = [field.split()[0] for field in WORDS.split(", ")]
    return pa.table([asked["bucket"][:1], pa.array([len(found)]), *(pa.array([_packed(c)], pa.binary()) for c in columns)], fields)


def _seat_words(bucket: int, served: np.ndarray, spelling: np.ndarray, all_tables: float) -> np.ndarray:
    """The tables of each word in the shared restaurant, averaged over seatings; words without guests have none."""
    rng, weight = np.random.default_rng(bucket), (STRENGTH + DISCOUNT * all_tables) * 10.0 ** np.maximum(spelling, -300)
    tables = sum(_tables(served, weight, _drawn_by(rng)) for _ in range(SAMPLES)) / SAMPLES
    return np.where(served > 0, tables, 0.0)


def _word_totals(all_tables: float | None):
    """Sums over the words of each bucket, with the tables of a new seating; at first each word has one."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n, served = (_unpacked(row[c], row["size"]).astype(np.int64) for c in ("n", "served"))
                seats = served > 0 if all_tables is None else _seat_words(row["bucket"], served, _unpacked(row["spelling"], row["size"], np.float32), all_tables)
                sums = [int(n.sum()), int((n > 0).sum()), int(served.sum()), float(seats.sum())]
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in sums], list(Corpus._fields))

    return add_up


def _seated(words: DataFrame) -> tuple[Corpus, float]:
    """Totals after the last seating of the shared restaurant, and its tables before, from which each bucket repeats that seating."""
    before, corpus = None, None
    for _ in range(WORD_SWEEPS + 1):
        before = corpus.tables if corpus else None
        sums = words.mapInArrow(_word_totals(before), "tokens long, types long, served long, tables double")
        corpus = Corpus(*sums.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in Corpus._fields)).first())
    return corpus, before or 0.0


def _tell_words(kind: str, corpus: Corpus, tables_before: float):
    """Answer each block with its words' counts, tables in their own restaurants, and log10 probability in the shared one."""

    def tell(asked: pa.Table, words: pa.Table) -> pa.Table:
        rows, hashes = _hashes(asked, "words")
        (word,) = words.to_pylist()
        size = word["size"]
        n, served = (_unpacked(word[c], size).astype(np.int64) for c in ("n", "served"))
        spelling, opened = (_unpacked(word[c], size, np.float32) for c in ("spelling", "opened"))
        seats = served - DISCOUNT * _seat_words(word["bucket"], served, spelling, tables_before)
        seats += (STRENGTH + DISCOUNT * corpus.tables) * 10.0 ** spelling.astype(np.float64)
        chance = np.log10(np.maximum(seats, 1e-300) / (STRENGTH + corpus.served)).astype(np.float32)
        place = np.searchsorted(np.cumsum(_unpacked(word["hashes"], size)), hashes)
        return _answers(rows, kind, n[place], opened[place], chance[place])

    return tell


def _even_draw(keys: np.ndarray, sample: int):
    """Binomial draws that depend on nothing but each dish's key, so all blocks seat a pair alike.

    A draw inverts the distribution at a number made from the key; parties in
    which many are expected to open a table follow the normal curve.
    """
    rng = np.random.default_rng(sample)  # only turns the keys into new numbers at each step

    def uniform(at: np.ndarray) -> np.ndarray:
        return (keys[at] * (rng.integers(1 << 63, dtype=np.uint64) * np.uint64(2) + np.uint64(1)) >> np.uint64(11)) * 2.0**-53

    def draw(party: np.ndarray, chance: np.ndarray, at: np.ndarray) -> np.ndarray:
        if party.max() == 1:
            return uniform(at) < chance
        left, odds = uniform(at), chance / np.maximum(1 - chance, 1e-12)
        share, found = (1 - chance) ** party, np.zeros(len(at), dtype=np.int64)
        many = party * chance * (1 - chance) > 25
        open_draws = np.flatnonzero((left >= share) & ~many)
        while len(open_draws):
            left[open_draws] -= share[open_draws]
            k = found[open_draws]
            share[open_draws] *= (party[open_draws] - k) / (k + 1) * odds[open_draws]
            found[open_draws] = k + 1
            open_draws = open_draws[(left[open_draws] >= share[open_draws]) & (found[open_draws] < party[open_draws])]
        if many.any():
            m, p = party[many], chance[many]
            normal = np.sqrt(-2 * np.log(np.maximum(left[many], 1e-300))) * np.cos(2 * np.pi * uniform(at[many]))
            found[many] = np.clip(np.rint(m * p + normal * np.sqrt(m * p * (1 - p))), 0, m)
        return found

    return draw


def _pair_seats(blocks: pa.Table, letters: pa.Table, opened: np.ndarray, chance: np.ndarray) -> tuple[Pairs, np.ndarray, np.ndarray, np.ndarray]:
    """A block's pairs, their total counts, their tables, and whether this block is the one to report them.

    The tables are drawn from what the words of the block had before: the
    tables in their own restaurants and their chance in the shared one.  All
    blocks that hold a pair draw the same number.
    """
    n_words = blocks["ends"][0].values[-1].as_py()
    pairs = _pairs(blocks["words"][0].as_py(), n_words, blocks["hashes"][0].values.to_numpy())
    totals = _read(letters, "pairs", "a")
    n, reports = (totals >> np.uint64(1)).astype(np.int64), (totals & np.uint64(1)).astype(bool)
    tables = (n > 0).astype(np.float64)
    several = np.flatnonzero((n > 1) & np.isfinite(chance[pairs.word]))
    if len(several):
        weight = (STRENGTH + DISCOUNT * opened[pairs.before[several]]) * 10.0 ** chance[pairs.word[several]]
        draws = [_even_draw(pairs.hashes[several], sample) for sample in range(PAIR_SAMPLES)]
        tables[several] = sum(_tables(n[several], weight, draw) for draw in draws) / PAIR_SAMPLES
    return pairs, n, tables, reports


def _known(letters: pa.Table, kind: str, opened: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the buckets told of each word of a block: count, own tables and chance; the values given stand for unlearned words."""
    n = _read(letters, kind, "a", np.int64)
    if not len(n):
        return np.zeros(len(opened)), opened, chance
    told = (_read(letters, kind, c, np.float32).astype(np.float64) for c in ("b", "c"))
    return n, *(np.where(n > 0, value, rest) for value, rest in zip(told, (opened, chance), strict=True))


def _open_tables(before: str, buckets: int):
    """For each word of a block: the tables in its own restaurant, and those that order it elsewhere, of the pairs reported here."""

    def seat(blocks: pa.Table, letters: pa.Table) -> pa.Table:
        hashes = blocks["hashes"][0].values.to_numpy().view(np.uint64)
        none = np.zeros(len(hashes))
        _, opened, chance = _known(letters, before, none, none - np.inf)
        pairs, _, tables, reports = _pair_seats(blocks, letters, opened, chance)
        own, elsewhere = (np.bincount(p[reports], weights=tables[reports], minlength=len(none)).astype(np.float32) for p in (pairs.before, pairs.word))
        number = blocks["block"][0].as_py()
        return _letters([(bucket, number, "tables", b - a, _packed(own[a:b]), _packed(elsewhere[a:b]), None) for bucket, a, b in _spans(hashes, buckets)])

    return seat


def _word_scores(corpus: Corpus, before: str, last: str):
    """Sum each text's token scores in a block, given what the corpus knows of the block's distinct words and pairs."""
    whole = np.log10(corpus.tokens + 0.1 * (corpus.types + 1))
    new = np.log10((STRENGTH + DISCOUNT * corpus.tables) / (STRENGTH + corpus.served))

    def score(blocks: pa.Table, letters: pa.Table) -> pa.Table:
        ends, spelling = (blocks[c][0].values.to_numpy() for c in ("ends", "spelling"))
        none = np.zeros(len(spelling))
        counts, opened, chance = _known(letters, last, none, new + spelling)
        pairs, n, tables, _ = _pair_seats(blocks, letters, *_known(letters, before, none, none - np.inf)[1:])
        ordered = np.log10(STRENGTH + DISCOUNT * opened)[pairs.before] + chance[pairs.word]
        seated = np.log10(np.where(n > 0, n - DISCOUNT * tables, 1.0) + 10.0**ordered)
        of_pair = np.where(n > 0, seated, ordered) - np.log10(STRENGTH + counts)[pairs.before]
        begins, n_tokens = np.append(0, ends[:-1]), np.diff(ends, prepend=0)

        def total(values: np.ndarray) -> np.ndarray:
            sums = np.append(0, np.cumsum(values[pairs.closed]))
            return sums[ends] - sums[begins]

        return pa.table(
            {
                "doc_id": blocks["doc_ids"][0].values,
                "held_out": blocks["held_out"][0].values,
                "n_tokens": n_tokens,
                "n_known": total((counts > 0)[pairs.word]),
                "train_tokens": np.full(len(ends), corpus.tokens),
                "base_score": total(np.log10(counts + 0.1)[pairs.word]) - n_tokens * whole,
                "score": total(of_pair),
            }
        )

    return score


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text under models learned from the rows where ``held_out`` is false.

    Returns a row for each row of ``docs``: ``n_tokens`` (words and the end of
    the text), ``n_known`` (tokens that the learned texts hold),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed token
    counts), ``score`` (log10 probability under the Pitman-Yor model, each
    word given the one before) and ``perplexity`` (of that model, for each
    token).  A null text counts as empty; null and repeated ids are scored
    like any others.

    Counts never leave Spark's shuffles: each block of texts asks for those of
    its own distinct words and pairs only.  Both travel as sorted hashes, many
    to a row, and are answered in the same order.  Tables between the steps go
    as soon as they have been used.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    model = spark.sparkContext.broadcast(learn_bytes(rows.where("not held_out")))
    blocks = written(rows.withColumn("text", _marked("text")).mapInArrow(_blocks(model), BLOCKS), "text-blocks")

    n_tokens = blocks.agg(F.coalesce(F.sum(F.element_at("ends", -1)), F.lit(0))).first()[0]
    buckets = n_tokens // BUCKET_PAIRS + 2
    asked = blocks.select("block", "held_out", "ends", "words", "hashes", "counts", "spelling").mapInArrow(_ask(buckets), LETTERS)
    asked, asked_folder = written_to(asked, "questions")
    told = written(asked.where("kind = 'pairs'").groupBy("bucket").applyInArrow(_count_pairs, LETTERS), "pair-counts")
    words_asked, words_folder = written_to(asked.where("kind = 'words'"), "word-questions")
    delete_folder(spark, asked_folder)

    texts, by_bucket = blocks.groupBy("block"), words_asked.groupBy("bucket")
    for sweep in range(1, PAIR_SWEEPS + 1):
        opened = texts.cogroup(told.groupBy("block")).applyInArrow(_open_tables(f"sweep {sweep - 1}", buckets), LETTERS)
        words, folder = written_to(by_bucket.cogroup(opened.groupBy("bucket")).applyInArrow(_sum_words, WORDS), "word-tables")
        corpus, before = _seated(words)
        answers = by_bucket.cogroup(words.groupBy("bucket")).applyInArrow(_tell_words(f"sweep {sweep}", corpus, before), LETTERS)
        told = told.union(written(answers, "word-answers"))
        delete_folder(spark, folder)
    delete_folder(spark, words_folder)

    scored = texts.cogroup(told.groupBy("block")).applyInArrow(
        _word_scores(corpus, f"sweep {PAIR_SWEEPS - 1}", f"sweep {PAIR_SWEEPS}"),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
