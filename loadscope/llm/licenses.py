"""License scans of texts with ordered signature rules, in Spark's own functions only."""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.llm.license_rules import license_hints, license_rules

#: Phrases that always count, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: A character that is part of a word: digits, ASCII letters and everything beyond ASCII.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"

_RULE = "array<struct<priority: int, confidence: double, label: string, keyword: string, pattern: string>>"


def _literal(rules: list[tuple[int, float, str, str, str]]) -> Column:
    keys = ("priority", "confidence", "label", "keyword", "pattern")
    return F.from_json(F.lit(json.dumps([dict(zip(keys, rule, strict=True)) for rule in rules])), _RULE)


def _word_count(words: Column) -> Column:
    """Words in a piece of text where each word has one space behind it."""
    return F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit("")))


def _places(words: Column, rule: Column) -> Column:
    """Where a rule matches: spans of word numbers with the rule's label, in an order fit for suppression.

    ``split`` and ``regexp_extract_all`` cut the text at the same matches, so
    the words in the pieces before a match give its start.
    """
    pattern = F.concat(F.lit("(?<![^ ])(?:"), rule["pattern"], F.lit(") "))
    pieces = F.arrays_zip(F.split(words, pattern).alias("gap"), F.regexp_extract_all(words, pattern, F.lit(0)).alias("match"))

    def add(found: Column, piece: Column) -> Column:
        start = found["at"] + _word_count(piece["gap"])
        end = start + _word_count(piece["match"])
        span = F.struct(
            start.alias("start"), (-end).alias("minus_end"), (-rule["priority"]).alias("rank"), rule["label"].alias("label"), rule["confidence"].alias("confidence")
        )
        return F.struct(end.alias("at"), F.concat(found["spans"], F.array(span)).alias("spans"))

    matches = F.filter(pieces, lambda piece: piece["match"].isNotNull())
    none = F.from_json(F.lit("[]"), "array<struct<start: int, minus_end: int, rank: int, label: string, confidence: double>>")
    return F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda found: found["spans"])


def _detections(words: Column, rules: Column) -> Column:
    """All matches of the rules whose keyword the text holds."""
    likely = F.filter(rules, lambda rule: F.contains(words, rule["keyword"]))
    return F.array_sort(F.flatten(F.transform(likely, lambda rule: _places(words, rule))))


def _resolved(spans: Column) -> Column:
    """Drop each span that lies within another; of equal spans, the one of the highest priority stays.

    The spans come sorted by start, then longest, then highest priority, so a
    span lies within an earlier one exactly if it ends no later than the
    farthest end so far.
    """

    def keep(seen: Column, span: Column) -> Column:
        inside = -span["minus_end"] <= seen["end"]
        return F.struct(
            F.greatest(seen["end"], -span["minus_end"]).alias("end"),
            F.when(inside, seen["kept"]).otherwise(F.concat(seen["kept"], F.array(span))).alias("kept"),
        )

    return F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.slice(spans, 1, 0).alias("kept")), keep, lambda seen: seen["kept"])


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Find license references in each whole text.

    Adds to ``docs``: ``n_words``; ``phrases``, every place of the phrases in
    ``PHRASES``; and ``detections``, what is left of all rules' matches after
    suppression.  Both are arrays of ``start`` and ``end`` (word numbers from
    0, the end excluded), ``label`` and ``confidence``.  A null text counts as
    empty, and a text without hints gets empty arrays unseen by the rules.

    No row is shuffled, so repeated rows and very common licenses cost no more
    than others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spaced = F.concat(F.regexp_replace(text, WORD.replace("[", "[^", 1) + "+", " "), F.lit(" "))
    words = F.ltrim(F.regexp_replace(F.translate(spaced, string.ascii_uppercase, string.ascii_lowercase), " +", " "))
    phrases = _literal([(0, 1.0, label, phrase.split()[0], phrase) for phrase, label in PHRASES.items()])
    marked = docs.withColumns({"n_words": F.regexp_count(text, F.lit(WORD + "+")).cast("long"), "_words": words})
    marked = marked.withColumn("_words", F.when(F.col("_words").rlike(license_hints()), F.col("_words")).otherwise(""))
    found = marked.withColumns({"phrases": _detections(F.col("_words"), phrases), "detections": _detections(F.col("_words"), _literal(license_rules()))})

    def plain(spans: Column) -> Column:
        return F.transform(
            spans, lambda s: F.struct(s["start"].alias("start"), (-s["minus_end"]).alias("end"), s["label"].alias("label"), s["confidence"].alias("confidence"))
        )

    return found.withColumns({"phrases": plain(F.col("phrases")), "detections": plain(_resolved(F.col("detections")))}).drop("_words")
