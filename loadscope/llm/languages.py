"""Language identification in two steps: the language family, then the language within it."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadscope.llm.word_arrays import LOWER, text_bytes, text_runs

#: ISO 639-1 codes by family.  A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is fy lb yi",
    "romance": "fr es pt it ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs mk bg",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky tk tt",
    "indo-aryan": "hi bn ur pa gu mr ne si",
    "semitic": "ar he am mt",
    "austronesian": "id ms tl jv mg",
    "baltic": "lt lv",
    "celtic": "ga cy gd br",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

#: Each language's classifiers learn from at most this many texts.
SAMPLE_PER_LANGUAGE = 1000
#: Three-byte sequences are counted in this many hashed features.
FEATURES = 1 << 13
UNDETERMINED = "und"
FIT_STEPS, REGULARISATION = 150, 1e-3

#: Letters stay (capitals as small ones), as do all bytes of non-ASCII characters; the rest counts as a space.
_LETTERS = np.where((np.arange(256) >= 0x80) | ((LOWER >= 0x61) & (LOWER <= 0x7A)), LOWER, 0x20).astype(np.uint32)


class Contest(NamedTuple):
    """A linear classifier between two classes: positive for ``first``."""

    first: str
    second: str
    weights: np.ndarray
    bias: float


class Model(NamedTuple):
    """The learned languages by family, and the contests between families and within each."""

    languages: dict[str, list[str]]
    contests: list[Contest]


def sequence_shares(texts: pa.Array) -> Iterator[np.ndarray]:
    """For some texts at a time, a row each: the share of every feature among the text's three-byte sequences.

    Texts come with a space before and after them, so they hold two bytes or more.
    """
    raw, at = text_bytes(texts)
    for first, end in text_runs(at):
        letters = _LETTERS[raw[at[first] : at[end]]]
        codes = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
        features = ((codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)).astype(np.int64)
        edges = (at[first : end + 1] - at[first]).tolist()
        for i in range(0, end - first, 256):
            spans = list(zip(edges[i : i + 256], edges[i + 1 : i + 257], strict=False))
            counts = np.array([np.bincount(features[a : max(a, b - 2)], minlength=FEATURES) for a, b in spans], dtype=np.float32)
            yield counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _spaced(text_col: str) -> Column:
    return F.concat(F.lit(" "), F.coalesce(F.col(text_col), F.lit("")), F.lit(" "))


def has_letter(text_col: str) -> Column:
    """Whether a text has any letter; false for null."""
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def _sample(labelled: DataFrame, per_language: int) -> tuple[DataFrame, list[str]]:
    """At most ``per_language`` rows of each language, picked by a hash."""
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return labelled, []
    share = reduce(lambda c, x: c.when(F.col("lang") == x[0], min(1.0, 1.5 * per_language / x[1])), counts.items(), F.when(F.lit(False), 0.0))
    picked = labelled.withColumn("draw", F.pmod(F.col("draw"), F.lit(1 << 30)) / (1 << 30)).where(F.col("draw") <= share)
    order = Window.partitionBy("lang").orderBy("draw")
    return picked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language), sorted(counts)


def learn_languages(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id", per_language: int = SAMPLE_PER_LANGUAGE
) -> Model:
    """Fit linear support vector machines, one for each two families and each two languages of a family.

    Rows without a language or a letter are left out.  The whole text of each
    sampled row counts.  The weights, ``FEATURES`` numbers for each
    classifier, are all that reaches the driver.
    """

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for rows in sequence_shares(batch.column(2)):  # passed on a few at a time, which keeps the task small
                row, at = np.nonzero(rows)
                ends = pa.array(np.searchsorted(row, np.arange(len(rows) + 1)), pa.int32())
                columns = [pa.ListArray.from_arrays(ends, pa.array(c)) for c in (at.astype(np.int32), rows[row, at])]
                keys = batch.slice(done, len(rows))
                yield pa.RecordBatch.from_arrays([keys.column(0), keys.column(1), *columns], ["contest", "side", "at", "share"])
                done += len(rows)

    labelled = docs.where(F.col(lang_col).isNotNull() & has_letter(text_col)).select(
        F.col(lang_col).alias("lang"), _spaced(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("draw")
    )
    sample, names = _sample(labelled, per_language)
    languages: dict[str, list[str]] = {}
    for name in names:
        languages.setdefault(FAMILY_OF.get(name, name), []).append(name)
    # The sides of each contest, and how many texts of a language it takes: a family's languages share its part.
    sides = [(a, b, languages[a], languages[b]) for a, b in combinations(languages, 2)]
    sides += [(a, b, [a], [b]) for own in languages.values() for a, b in combinations(own, 2)]
    if not sides:
        return Model(languages, [])
    entries = [
        F.when(F.col("lang").isin(own) & (F.col("rank") <= max(1, per_language // len(own))), F.struct(F.lit(k).alias("contest"), F.lit(sign).alias("side")))
        for k, (_, _, first, second) in enumerate(sides)
        for own, sign in ((first, 1), (second, -1))
    ]
    rows = sample.withColumn("entry", F.explode(F.array_compact(F.array(*entries)))).select("entry.*", "text")
    rows = rows.mapInArrow(shares, "contest int, side int, at array<int>, share array<float>")
    fitted = rows.groupBy("contest").applyInArrow(_fit, "contest int, weights binary, bias double").collect()
    return Model(languages, [Contest(*sides[k][:2], np.frombuffer(weights, dtype=np.float32), bias) for k, weights, bias in sorted(fitted)])


def _fit(rows: pa.Table) -> pa.Table:
    """A linear support vector machine with squared hinge loss, by accelerated gradient steps on the (bounded) sample."""
    side = rows["side"].to_numpy().astype(np.float32)
    x = np.zeros((len(side), FEATURES + 1), dtype=np.float32)
    for i, (at, share) in enumerate(zip(rows["at"], rows["share"], strict=True)):
        x[i, at.values.to_numpy()] = share.values.to_numpy()
    scale = np.sqrt(np.maximum(np.einsum("ij,ij->j", x, x) / len(x) - x.mean(axis=0) ** 2, 1e-12))
    x /= scale * FEATURES**0.5
    x[:, -1] = scale[-1] = 1  # the bias
    share_of_side = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum())).astype(np.float32)
    top = np.ones(FEATURES + 1, dtype=np.float32)
    for _ in range(10):
        top = x.T @ (share_of_side * (x @ top))
        steepest = float(np.linalg.norm(top))
        top /= steepest
    weights, ahead = np.zeros_like(top), np.zeros_like(top)
    for k in range(FIT_STEPS):
        short = np.maximum(0, 1 - side * (x @ ahead))
        step = ahead - (REGULARISATION * ahead - x.T @ (share_of_side * side * short)) / (1.1 * steepest + REGULARISATION)
        ahead, weights = step + k / (k + 3) * (step - weights), step
    plain = weights[:-1] / (scale[:-1] * FEATURES**0.5)
    return pa.table({"contest": rows["contest"][:1], "weights": pa.array([plain.astype(np.float32).tobytes()], pa.binary()), "bias": [float(weights[-1])]})


def _winners(names: list[str], contests: list[Contest], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``margins``, the class with the most won contests (margins decide ties) and its mean chance in them."""
    chance = np.zeros((len(margins), len(names)))
    wins = np.zeros_like(chance)
    for k, contest in enumerate(contests):
        first = 1 / (1 + np.exp(-2 * np.clip(margins[:, k], -20, 20)))
        for name, won in ((contest.first, first), (contest.second, 1 - first)):
            chance[:, names.index(name)] += won
            wins[:, names.index(name)] += won > 0.5
    if not contests:
        return np.zeros(len(margins), dtype=int), np.ones(len(margins))
    chance /= len(names) - 1
    best = np.argmax(wins + chance / 2, axis=1)
    return best, chance[np.arange(len(margins)), best]


def predict_languages(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, from nothing but each row's whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model knows no language.
    """
    families = list(model.languages)
    weights = np.array([c.weights for c in model.contests], dtype=np.float32).reshape(-1, FEATURES).T
    bias = np.array([c.bias for c in model.contests])

    def predict(texts: pa.Array) -> Iterator[tuple[str, float]]:
        for shares in sequence_shares(texts):
            margins = shares @ weights + bias
            between = [k for k, c in enumerate(model.contests) if c.first in model.languages and c.second in model.languages]
            family, sure = _winners(families, [model.contests[k] for k in between], margins[:, between])
            out = np.empty(len(shares), dtype=object)
            for i, name in enumerate(families):
                own, mine = model.languages[name], np.flatnonzero(family == i)
                within = [k for k, c in enumerate(model.contests) if k not in between and c.first in own]
                language, chance = _winners(own, [model.contests[k] for k in within], margins[mine][:, within])
                for row, lang, score in zip(mine, language, chance * sure[mine], strict=True):
                    out[row] = (own[lang], float(score))
            yield from out

    @F.arrow_udf("lang string, score double")
    def language(texts: pa.Array) -> pa.Array:
        found = list(predict(texts))
        return pa.StructArray.from_arrays([pa.array([x[k] for x in found], t) for k, t in ((0, pa.string()), (1, pa.float64()))], ["lang", "score"])

    known = has_letter(text_col) if families else F.lit(False)
    guess = language(_spaced(text_col)) if families else F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return (
        docs.withColumn("_guess", guess)
        .withColumns({"lang_pred": F.when(known, F.col("_guess.lang")).otherwise(UNDETERMINED), "score": F.when(known, F.col("_guess.score")).otherwise(0.0)})
        .drop("_guess")
    )
