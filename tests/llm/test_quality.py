"""The quality classifier: its gradient, held-out accuracy and odd rows, on text made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from loadscope.llm.quality import FEATURES, PASSAGE_BYTES, SHAPES, Model, _gradient, _score, learn_quality, passages, predict_quality


def test_every_part_of_a_text_is_in_a_passage():
    texts = [None, "", "a", "word " * 1000, "x" * 3_000_000, "ß" * 700]
    counts = [n for _, begins in passages(pa.array(texts)) for n in np.diff(begins)]
    assert counts == [max(1, -(-len((t or "").encode()) // PASSAGE_BYTES)) for t in texts]


def test_passages_do_not_depend_on_their_neighbours():
    texts = ["One two two.", "THREE!! four", "", "five\n" * 500]
    together = np.vstack([found for found, _ in passages(pa.array(texts))])
    alone = np.vstack([found for t in texts for found, _ in passages(pa.array([t]))])
    assert np.array_equal(together, alone)


def test_gradient_is_the_slope_of_the_loss():
    rng = np.random.default_rng(1)
    model = Model(*(rng.normal(0, 0.5, shape) for shape in SHAPES))
    found, begins, labels = rng.random((6, FEATURES)), np.array([0, 1, 4, 6]), np.array([1, 0, 1])

    def loss(weights):
        chance = 1 / (1 + np.exp(-_score(Model(*weights), found, begins)[0]))
        return -np.mean(np.log(np.where(labels == 1, chance, 1 - chance)))

    for k, slope in enumerate(_gradient(model, found, begins, labels)):
        at = tuple(rng.integers(0, n) for n in SHAPES[k])
        up, down = [w.copy() for w in model], [w.copy() for w in model]
        up[k][at] += 1e-5
        down[k][at] -= 1e-5
        assert np.isclose((loss(up) - loss(down)) / 2e-5, slope[at], atol=1e-7)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    words = ["river", "stone", "quiet", "morning", "walks", "under", "light", "garden"]

    def text(good):
        line = " ".join(rng.choices(words, k=rng.randint(20, 600)))
        return line + "." if good else rng.choice([line.upper() + "!!", line.replace(" ", "### "), " ".join([rng.choice(words)] * 300)])

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0), "clash") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, sample string")
    model = learn_quality(docs.where("doc_id < 400"), docs.select("doc_id", "quality"))
    scored = predict_quality(docs, model).where("doc_id >= 400").collect()
    assert np.mean([(r.quality_score >= 0.3) == (r.quality == 1) for r in scored]) > 0.95
    assert all(r.sample == "clash" for r in scored)
    odd = spark.createDataFrame([(None,), ("",), (" ",), ("y " * 200_000,)], "text string")
    found = [r.quality_score for r in predict_quality(odd, model).collect()]
    assert all(0 <= s <= 1 for s in found) and found[0] == found[1]


def test_without_labels_nothing_is_rejected(spark):
    docs = spark.createDataFrame([(1, "Text."), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 1)], [(1, None), (2, 0)]):
        model = learn_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert [r.quality_score for r in predict_quality(docs, model).collect()] == [1.0, 1.0]
