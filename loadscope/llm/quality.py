"""Text quality by attention over passages, learned from labels of whole documents.

A document is a bag of passages, and only the document has a label.  Every
passage is encoded by its mix of characters and words.  Gated attention
weights say how much each passage counts, and the weighted mean of the
passages gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.llm.word_arrays import SPACE, span_hashes, text_bytes, text_runs

#: About this many labelled documents are learned from.
SAMPLE_SIZE = 4000
PASSAGE_BYTES = 1024
#: Each character belongs to one of 16 classes: those listed, small letters (0), other signs (13), controls (14), non-ASCII (15).
CLASSES = ["", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\t\n\r", ".", ",", "!", "?", "'\"`", "()[]{}<>", "|", "-:;/"]
#: Shares of class pairs, the share of distinct words, and word length.
FEATURES = 16 * 16 + 2
HIDDEN, GATES = 24, 12
FIT_STEPS, LEARNING_RATE, REGULARISATION = 400, 0.01, 1e-3


def _byte_classes() -> np.ndarray:
    classes = np.full(256, 13, dtype=np.int64)
    classes[:32], classes[127], classes[128:] = 14, 14, 15
    classes[ord("a") : ord("z") + 1] = 0
    for k, members in enumerate(CLASSES):
        classes[list(members.encode())] = k
    return classes


_CLASS_OF = _byte_classes()


class Model(NamedTuple):
    """``encode`` makes passages of features, ``look * gate`` gives their attention, ``judge`` scores their weighted mean."""

    encode: np.ndarray
    look: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    judge: np.ndarray


SHAPES = Model((FEATURES + 1, HIDDEN), (HIDDEN, GATES), (HIDDEN, GATES), (GATES,), (HIDDEN + 1,))


def _features(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """A row for each passage, the bytes between two neighbouring ``cuts``."""
    n = len(cuts) - 1
    found = np.zeros((n, FEATURES), dtype=np.float32)
    if not len(data):
        return found
    place = np.repeat(np.arange(n), np.diff(cuts))
    classes, inside = _CLASS_OF[data], place[1:] == place[:-1]
    pairs = (place[:-1] * 256 + classes[:-1] * 16 + classes[1:])[inside]
    found[:, :256] = np.bincount(pairs, minlength=n * 256).reshape(-1, 256)
    found /= np.maximum(found.sum(axis=1, keepdims=True), 1)
    space = SPACE[data]
    begins = np.flatnonzero(~space & np.append(True, space[:-1] | ~inside))
    ends = np.flatnonzero(~space & np.append(space[1:] | ~inside, True)) + 1
    home, hashes = place[begins], span_hashes(data, begins, ends)
    words = np.maximum(np.bincount(home, minlength=n), 1)
    order = np.lexsort((hashes, home))
    new = np.append(True, (np.diff(hashes[order]) != 0) | (np.diff(home[order]) != 0))[: len(order)]
    found[:, 256] = np.bincount(home[order][new], minlength=n) / words
    found[:, 257] = np.minimum(np.bincount(home, ends - begins, minlength=n) / words, 50) / 50
    return found


def passages(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some texts at a time: the features of all their passages, and where each text's begin.

    A text has a passage for each 1,024 bytes or part of them; an empty or
    null text has one without any feature.  Very long texts are read a
    thousand passages at a time.
    """
    raw, at = text_bytes(texts)
    for first, end in text_runs(at):
        edges = at[first : end + 1]
        counts = np.maximum(1, -(-np.diff(edges) // PASSAGE_BYTES))
        begins = np.append(0, np.cumsum(counts))
        cuts = np.repeat(edges[:-1], counts) + (np.arange(begins[-1]) - np.repeat(begins[:-1], counts)) * PASSAGE_BYTES
        cuts = np.append(cuts, edges[-1])
        blocks = [cuts[i : i + 1025] for i in range(0, begins[-1], 1024)]
        yield np.vstack([_features(raw[block[0] : block[-1]], block - block[0]) for block in blocks]), begins


def _score(model: Model, found: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """The logit of every text, and the values on the way there."""
    encoded = np.tanh(found @ model.encode[:-1] + model.encode[-1])
    look, gate = np.tanh(encoded @ model.look), 1 / (1 + np.exp(-encoded @ model.gate))
    attention = (look * gate) @ model.attend
    counts = np.diff(begins)
    weight = np.exp(attention - np.repeat(np.maximum.reduceat(attention, begins[:-1]), counts))
    weight /= np.repeat(np.add.reduceat(weight, begins[:-1]), counts)
    mean = np.add.reduceat(encoded * weight[:, None], begins[:-1])
    return mean @ model.judge[:-1] + model.judge[-1], encoded, look, gate, weight, mean


def _gradient(model: Model, found: np.ndarray, begins: np.ndarray, labels: np.ndarray) -> Model:
    """The slope of the mean log loss in every weight."""
    logit, encoded, look, gate, weight, mean = _score(model, found, begins)
    wrong = (1 / (1 + np.exp(-logit)) - labels) / len(labels)
    counts = np.diff(begins)
    to_mean = np.repeat(wrong, counts)[:, None] * model.judge[:-1]
    to_attention = weight * np.einsum("ij,ij->i", to_mean, encoded - np.repeat(mean, counts, axis=0))
    to_gated = to_attention[:, None] * model.attend
    to_look, to_gate = to_gated * gate * (1 - look**2), to_gated * look * gate * (1 - gate)
    to_encoded = (weight[:, None] * to_mean + to_look @ model.look.T + to_gate @ model.gate.T) * (1 - encoded**2)
    return Model(
        np.vstack([found.T @ to_encoded, to_encoded.sum(axis=0)]),
        encoded.T @ to_look,
        encoded.T @ to_gate,
        (look * gate).T @ to_attention,
        np.append(mean.T @ wrong, wrong.sum()),
    )


def fit(found: np.ndarray, begins: np.ndarray, labels: np.ndarray) -> Model:
    """Learn all weights together by Adam steps over the whole sample."""
    scale = np.maximum(found.std(axis=0), 1e-3)
    scaled, rng = found / scale, np.random.default_rng(7)
    weights = [rng.normal(0, shape[0] ** -0.5, shape) for shape in SHAPES]
    speed, power = [np.zeros(s) for s in SHAPES], [np.zeros(s) for s in SHAPES]
    for step in range(1, FIT_STEPS + 1):
        for k, slope in enumerate(_gradient(Model(*weights), scaled, begins, labels)):
            slope = slope + REGULARISATION * weights[k]
            speed[k] = 0.9 * speed[k] + 0.1 * slope
            power[k] = 0.999 * power[k] + 0.001 * slope**2
            weights[k] = weights[k] - LEARNING_RATE * speed[k] / (1 - 0.9**step) / (np.sqrt(power[k] / (1 - 0.999**step)) + 1e-8)
    weights[0][:-1] /= scale[:, None]
    return Model(*weights)


def learn_quality(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE) -> Model | None:
    """Learn from about ``sample_size`` documents that have a label, all if there are fewer.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1; null counts as no label).  The sample is drawn by a
    hash of the id, its whole texts are encoded where they lie, and one task
    fits the model.  Without both kinds of label there is no model.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for found, begins in passages(batch.column(1)):
                rows = [found[a:b].astype(np.float16).tobytes() for a, b in zip(begins[:-1], begins[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(rows)), pa.array(rows, pa.binary())], ["quality", "passages"])
                at += len(rows)

    def fit_all(sample: pa.Table) -> pa.Table:
        bags = [np.frombuffer(p, dtype=np.float16).reshape(-1, FEATURES) for p in sample["passages"].to_pylist()]
        begins = np.concatenate([[0], np.cumsum([len(b) for b in bags])])
        model = fit(np.vstack(bags).astype(np.float32), begins, sample["quality"].to_numpy())
        return pa.table({"weights": pa.array([np.concatenate([w.ravel() for w in model]).tobytes()], pa.binary())})

    labelled = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("long")).join(docs.select("doc_id"), "doc_id", "left_semi")
    counts = {r["quality"]: r["count"] for r in labelled.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return None
    share = min(1.0, sample_size / sum(counts.values()))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    encoded = docs.select("doc_id", "text").join(drawn, "doc_id").select("quality", "text").mapInArrow(encode, "quality long, passages binary")
    (row,) = encoded.withColumn("sample", F.lit(0)).groupBy("sample").applyInArrow(fit_all, "weights binary").collect()
    sizes = np.cumsum([int(np.prod(shape)) for shape in SHAPES])
    return Model(*(part.reshape(shape) for part, shape in zip(np.split(np.frombuffer(row["weights"]), sizes[:-1]), SHAPES, strict=True)))


def predict_quality(docs: DataFrame, model: Model | None, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """Add ``score_col`` to ``docs``: how likely quality 1 is, from nothing but each row's whole text.

    Null and empty texts are scored alike.  Without a model every score is 1,
    so that nothing is thrown out for want of labels.
    """

    def scores(texts: pa.Array) -> pa.Array:
        logits = [_score(model, found, begins)[0] for found, begins in passages(texts)]
        return pa.array(1 / (1 + np.exp(-np.concatenate([np.zeros(0), *logits]))), pa.float64())

    return docs.withColumn(score_col, F.arrow_udf(scores, "double")(text_col) if model else F.lit(1.0))
