"""Grouping of equal and similar texts and vectors, against brute force on small rows."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest

from loadscope.llm import near_duplicates as similar
from loadscope.llm.components import connected_components
from loadscope.llm.embeddings import similar_vectors
from loadscope.llm.exact_duplicates import exact_duplicates
from loadscope.llm.near_duplicates import PART_DOCS, near_duplicates

DOCS = "doc_id long, text string, id string, row long"  # the last two clash with names used inside


def _smallest(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS)


def _shingles(text, width):
    words = [w for w in re.split("[\x20\x09-\x0d]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) if w]
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if len(words) >= width else {tuple(words)} if words else set()


def test_components(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 140)]
    links = chain + [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)] + [(7, 7), (600, 601), (601, 600)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: c for i, c in _smallest({x for link in links for x in link}, links).items() if i != c}


@pytest.mark.parametrize("table_chars", [1 << 20, 40])
def test_equal_texts(spark, table_chars):
    texts = ["a b", "a  b", "a\tb", "a b ", None, "", " ", "é", "É", "x" * 100_000, "x" * 100_000, "last"]
    rows = [(i, t) for i, t in enumerate(texts * 3, 10)] + [(10, "a b"), (10, "a b"), (None, "a b"), (None, "alone"), (11, "other")]
    found = exact_duplicates(_docs(spark, rows), table_chars=table_chars).collect()
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", t or ""), []).append(i)
    expected = [
        (str(i), str(min((x for x in ids if x is not None), default=None)), len(ids), hashlib.sha256(t.encode()).hexdigest())
        for t, ids in groups.items()
        for i in ids
    ]
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == sorted(expected)
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_similar_texts(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(25):
        text = rng.choices(words, k=rng.choice([3, 4, 5, 40, 200]))
        for _ in range(rng.randint(1, 6)):
            copy = list(text)
            for _ in range(rng.randint(0, max(1, len(text) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "w1"), (904, "W1\n")]
    sets = {i: _shingles(t, 5) for i, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = _smallest(sets, links)
    found = near_duplicates(_docs(spark, [*rows, (None, rows[0][1])])).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} == {
        i: (len(s), expected[i], expected[i] == i) for i, s in sets.items()
    }
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]


def test_a_large_group_of_similar_texts(spark):
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*base[: i % 90], f"own{i}", *base[i % 90 :]])) for i in range(PART_DOCS + 300)]
    found = near_duplicates(_docs(spark, rows)).collect()
    assert {r.component_id for r in found} == {0}


def test_strays_of_a_large_bucket(spark, monkeypatch):
    """With parts of four texts, the pairs of smaller groups that are dealt apart are still found."""
    monkeypatch.setattr(similar, "PART_DOCS", 4)
    rng = random.Random(4)
    shared = [f"w{i}" for i in range(100)]
    rows = []
    for _ in range(20):
        text = shared[:80] + [f"own{rng.random()}" for _ in range(20)]  # groups are 67 % alike and share many buckets
        for _ in range(rng.choice([1, 2, 2, 30])):
            copy = list(text)
            copy[rng.randrange(100)] = f"new{rng.random()}"
            rows.append((len(rows), " ".join(copy)))
    rng.shuffle(rows)
    sets = {i: _shingles(t, 5) for i, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = {r.doc_id: r.component_id for r in near_duplicates(_docs(spark, rows)).collect()}
    assert found == _smallest(sets, links)


def test_similar_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 12))
    rows = [(int(i), (base[i % 60] + rng.normal(size=12) * (i % 4) * 0.15).tolist()) for i in range(300)]
    rows += [(400, rows[5][1]), (401, rows[5][1]), (402, (np.array(rows[5][1]) * 1e30).tolist())]
    odd = [(500, None), (501, [0.0] * 12), (502, [float("nan")] * 12), (503, [None] * 12), (504, [float("inf")] * 12), (505, [1.0] * 3), (506, [])]
    shorter = [(600, [1.0, 0.0]), (601, [2.0, 0.1]), (602, [0.0, 1.0]), (603, [3.0] * 13), (604, [1.0] * 13)]
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows + odd + shorter, "vec_id long, embedding array<double>")).collect()}
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    ids = [i for i, _ in rows]
    expected = _smallest(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near), strict=True)])
    assert near.any()
    assert {i: (found[i].n_links, found[i].component_id) for i in ids} == {i: (int(n), expected[i]) for i, n in zip(ids, near.sum(axis=1), strict=True)}
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)
    assert [(found[i].n_links, found[i].component_id) for i, _ in shorter] == [(1, 600), (1, 600), (0, 602), (1, 603), (1, 603)]


def test_empty_tables(spark):
    assert not exact_duplicates(_docs(spark, [])).collect()
    assert not near_duplicates(_docs(spark, [])).collect()
    assert not similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect()
