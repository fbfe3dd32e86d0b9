"""Jobs ``(spark, data_dir) -> DataFrame`` that apply each operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.llm.embeddings import similar_vectors
from loadscope.llm.exact_duplicates import exact_duplicates
from loadscope.llm.language_model import score_texts
from loadscope.llm.languages import learn_languages, predict_languages
from loadscope.llm.licenses import scan_licenses
from loadscope.llm.mixing import mix_sources
from loadscope.llm.near_duplicates import near_duplicates
from loadscope.llm.packing import pack_documents
from loadscope.llm.quality import learn_quality, predict_quality
from loadscope.llm.tokens import token_counts


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(id_col: str, folds: int) -> Column:
    """The fold of a row for held-out tests, from the checksum of its id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which vectors have a cosine of 0.9 or more with others, and the one of each group to keep."""
    return similar_vectors(_table(spark, data_dir, "embeddings"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources."""
    return mix_sources(_table(spark, data_dir, "documents")).select("doc_id", "source", "mix_slot", "mix_offset")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 1,024 tokens."""
    return token_counts(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1,024 tokens, with a checksum of its ids."""
    pieces = pack_documents(_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, as learned from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", F.coalesce(_fold("doc_id", 3) == 1, F.lit(False)))
    return predict_languages(docs, learn_languages(docs.where("not held_out"))).select("doc_id", "held_out", "lang_pred", "score")


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text, and the one of each group to keep."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents share at least 80 % of their four-word shingles, and the one of each group to keep."""
    return near_duplicates(_table(spark, data_dir, "documents"), width=4)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License references in every document: how many and where the plain phrases stand, all labels, and the surest rule's confidence."""
    found = scan_licenses(_table(spark, data_dir, "documents"))
    base, more = F.col("phrases"), F.col("detections")
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).cast("long").alias("first_word"),
        F.array_max(base["start"]).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base["label"])), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base["label"], more["label"])), ",").alias("labels"),
        F.coalesce(F.array_max(more["confidence"]), F.lit(0.0)).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under models learned from nine tenths of them."""
    return score_texts(_table(spark, data_dir, "documents"), _fold("doc_id", 10) == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is, as learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", (_fold("doc_id", 5) == 0).alias("held_out"))
    scored = predict_quality(docs, learn_quality(docs.where("not held_out"), _table(spark, data_dir, "labels")), score_col="score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
