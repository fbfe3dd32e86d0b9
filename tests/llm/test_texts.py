"""Tokens, packing, languages, licenses, mixing and scores on small rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadscope.llm.archives import audit_copies
from loadscope.llm.language_model import score_texts
from loadscope.llm.languages import learn_languages, predict_languages
from loadscope.llm.licenses import scan_licenses
from loadscope.llm.mixing import mix_sources, one_period, schedule, whole_quotas
from loadscope.llm.packing import fullest_window, pack_documents
from loadscope.llm.tokens import TextEncoder, token_counts, tokenizer_file
from loadscope.llm.word_arrays import distinct

ODD = [None, "", " ", "a", "<|endoftext|>", "two  spaces\n\n and <|endoftext|>　more", "x" * 50_000, "Ünïcode, ça va?", "same", "same"]
DOCS = "doc_id long, text string, source string, length long, start long"  # the last two clash with result names


@pytest.fixture()
def odd_docs(spark):
    return spark.createDataFrame([(i if i != 3 else None, t, None, 0, 0) for i, t in enumerate(ODD)], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(tokenizer_file())


def test_pieces_have_the_tokens_of_the_text(tokenizer):
    parts = ["a", "B", "é", " ", " ", "  ", "\n", "\t", ".", ",", "!", "'s", "1", "$", "<|endoftext|>", "<|", " ", "　", "語", "😀", "\r\n", "д"]
    rng = random.Random(4)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)]
    encoder, found = TextEncoder(tokenizer_file()), []
    for numbers, starts in encoder.runs(pa.array(texts)):
        ids = encoder.ids(numbers)
        found += [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)]
    assert found == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_distinct_hashes():
    rng = np.random.default_rng(6)
    near = np.uint64(7 << 40) + rng.integers(0, 40, 300, dtype=np.uint64)  # they differ in their lowest bits alone
    for hashes in (rng.integers(0, 1 << 63, 5000, dtype=np.uint64) * np.uint64(2), near, np.append(near, near + np.uint64(1 << 50)), near[:1], near[:0]):
        found, where, number = distinct(hashes)
        assert np.array_equal(found, np.unique(hashes))
        assert np.array_equal(hashes[where], found) and np.array_equal(found[number], hashes)


def test_token_counts(odd_docs, tokenizer):
    found = token_counts(odd_docs, limit=2).collect()
    expected = [(len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for t in ODD]
    assert [(r.n_bytes, r.n_tokens) for r in found] == expected
    assert [r.over_limit for r in found] == [n > 2 for _, n in expected]


def test_fullest_window():
    rng = np.random.default_rng(5)
    for _ in range(200):
        counts = np.bincount(rng.integers(1, 30, rng.integers(1, 9)), minlength=41)
        chosen = fullest_window(counts, 40)
        sums = {int(np.flatnonzero(counts)[-1])}
        left = counts.copy()
        left[next(iter(sums))] -= 1
        for length in np.repeat(np.arange(41), left):
            sums |= {s + int(length) for s in sums if s + length <= 40}
        assert all(n <= counts[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(sums)


def test_packing_is_a_round_trip(spark, odd_docs, tokenizer):
    rows = pack_documents(odd_docs, capacity=64).collect()
    documents, sequences = {}, {}
    for r in rows:
        documents.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, np.frombuffer(r.token_ids, dtype=np.uint32).tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    packed = sorted(i for pieces in documents.values() for _, ids in pieces for i in ids)
    assert packed == sorted(i for t in ODD for i in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0])
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces[:-1])]).tolist()
        total = sum(n for _, n in pieces)
        assert total <= 64 and total & (total - 1) == 0


# Sentences of invented words, made up for the test, with letters typical of each language.
SYLLABLES = {"en": "th ing ould ew sh wh ck", "de": "sch ung ei ü ch tz ä", "fr": "eau é è oi ç qu ai", "es": "ción ñ ll ado í ue os"}


def _sentence(lang, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(30))


def test_languages_on_held_out_texts(spark):
    rng = random.Random(6)
    rows = [(i, _sentence(lang, rng), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(docs.where("doc_id % 3 <> 1"))
    found = predict_languages(docs.where("doc_id % 3 = 1").withColumnRenamed("lang", "truth"), model).collect()
    assert np.mean([r.truth == r.lang_pred for r in found]) >= 0.95
    assert all(0 <= r.score <= 1 for r in found)
    silent = spark.createDataFrame([(None,), ("",), ("12 34 !",)], "text string")
    assert [(r.lang_pred, r.score) for r in predict_languages(silent, model).collect()] == [("und", 0.0)] * 3
    nothing = learn_languages(docs.where("false"))
    assert {r.lang_pred for r in predict_languages(docs, nothing).collect()} == {"und"}


def test_license_phrases_and_suppression(spark):
    texts = {
        "MIT License. The mit-license!": ([(0, "mit"), (3, "mit")], {"mit"}),
        "Licensed under the Apache License, Version 2.0": ([(3, "apache")], {"apache-2.0"}),
        "GNU Lesser General Public License": ([(2, "gpl")], {"lgpl"}),
        "permit license": ([], set()),
        "SPDX-License-Identifier: MPL-2.0": ([], {"mpl"}),
        "": ([], set()),
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in scan_licenses(docs).collect():
        assert [(p.start, p.label) for p in r.phrases] == texts[r.text][0]
        assert {d.label for d in r.detections} == texts[r.text][1], r.text
        assert r.n_words == len(re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", r.text))
    assert scan_licenses(spark.createDataFrame([(None,)], "text string")).first().n_words == 0


def test_sources_stay_within_a_block_of_their_share():
    quotas = whole_quotas({"a": 0.6, "b": 0.25, "c": 0.1, "d": 0.05}, 1000)
    owner = np.empty(1000, dtype=object)
    for source, slots in one_period(quotas).items():
        owner[slots] = source
    for source, n in quotas.items():
        got = np.cumsum(owner == source)
        assert np.abs(got - n * np.arange(1, 1001) / 1000).max() < 1
    assert set(schedule({"a": 3, "b": 1}, {"a": 1.0, "b": 1.0})) == {"a", "b"}


def test_mixing_keeps_every_row(spark, odd_docs):
    docs = odd_docs.union(spark.range(300).select("id", F.lit("some text"), F.concat(F.lit("s"), F.col("id") % 3), F.lit(0), F.lit(0)))
    mixed = mix_sources(docs, {"s0": 2.0, "s1": 1.0}, block_bytes=100)
    assert mixed.drop("mix_slot", "mix_offset").exceptAll(docs).isEmpty() and mixed.count() == docs.count()
    assert mixed.groupBy("mix_slot").agg(F.count_distinct("source").alias("n")).where("n > 1").isEmpty()
    assert mix_sources(docs.where("false")).count() == 0


def test_scores(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choices(["The", "cat", "sat", "on", "mats", f"rare{i}"], k=rng.randint(0, 30)))) for i in range(60)] + [(60, None), (None, "cat \n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = F.col("doc_id") % 10 == 0
    found = score_texts(docs, held).collect()
    tokens = {i: [*(t or "").lower().split(), "\n"] for i, t in rows}
    counts = Counter(w for i, ws in tokens.items() if i is None or i % 10 for w in ws)
    total, types = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    for r in found:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in words))
        assert r.score < 0
    likely = score_texts(spark.createDataFrame([*rows, (70, "the cat sat"), (80, "zq xkcd vvv")], "doc_id long, text string"), held)
    by_id = {r.doc_id: r.perplexity for r in likely.collect()}
    assert by_id[70] < by_id[80]
    assert score_texts(docs.where("false"), held).count() == 0


def test_word_order_counts_in_scores(spark):
    # Sentences made up for the test; the last two rows hold the same words in the usual order and out of it.
    rng = random.Random(8)
    parts = [["the", "a"], ["cat", "dog", "bird"], ["sat", "slept"], ["on", "under"], ["my", "your"], ["mat", "bed", "roof"]]
    texts = [" ".join(rng.choice(p) for _ in range(3) for p in parts) for _ in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (100, "the cat sat on my mat"), (101, "mat my on sat cat the")], "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") >= 100).collect()}
    assert found[100].base_score == pytest.approx(found[101].base_score)
    assert found[100].perplexity < found[101].perplexity / 5


def test_damaged_records_are_found(spark):
    # Archive records made up for the test, some of them deliberately changed, moved, lost or added.
    first = [(f, p, 10 * p, f"{f}{p}".encode()) for f in "ab" for p in range(40)] + [("b", 40, 400, None)]
    second = {(f, p): (o, r) for f, p, o, r in first}
    second["a", 3] = (30, b"changed")
    second["a", 39] = (391, b"a39")
    del second["b", 17]
    second["b", 41] = (410, b"new")
    schema = "file string, place long, offset long, record binary"
    copies = spark.createDataFrame(first, schema), spark.createDataFrame([(*k, *v) for k, v in second.items()], schema)
    found = {(r.file, r.place): r.finding for r in audit_copies(*copies).collect()}
    assert found == {("a", 3): "changed", ("a", 39): "moved", ("b", 17): "missing", ("b", 41): "added"}
    assert not audit_copies(copies[0], copies[0]).collect()
    assert not audit_copies(copies[0].where("false"), copies[0].where("false")).collect()


def test_mix_keeps_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([(i, "text " * i, "s", i, -i, i, i) for i in range(9)], "doc_id long, text string, source string, _size long, part_begin long, __part long, _begin long")
    mixed = mix_sources(docs, block_bytes=8)
    assert sorted(map(tuple, mixed.select(*docs.columns).collect())) == sorted(map(tuple, docs.collect()))
