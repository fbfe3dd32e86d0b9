"""A training corpus from raw documents: known languages, no copies, sources in proportion, full sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)``
and its result is written as Parquet before the next one reads it; all but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.llm.exact_duplicates import exact_duplicates, single_spaced
from loadscope.llm.languages import UNDETERMINED, has_letter, learn_languages, predict_languages
from loadscope.llm.mixing import mix_sources
from loadscope.llm.near_duplicates import near_duplicates
from loadscope.llm.packing import pack_documents
from loadscope.llm.tables import written


def aside(docs: DataFrame, *columns: str) -> DataFrame:
    """The given columns, and whole rows as ``doc``; so a step's own columns never replace those of the documents."""
    return docs.select(F.struct(*docs.columns).alias("doc"), *columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any language (no text, or no letter in it), and fill in missing labels.

    Labels stay missing if no document has one to learn from.  Repeated rows
    and ids stay as they are.
    """
    guessed = predict_languages(aside(docs, "text").where(has_letter("text")), learn_languages(docs))
    lang = F.coalesce(F.col("doc")["lang"], F.nullif("lang_pred", F.lit(UNDETERMINED)))
    return guessed.select(*((lang if c == "lang" else F.col("doc")[c]).alias(c) for c in docs.columns))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text: the one with the smallest id, and one row of it.

    Texts are equal if they differ in white space alone; a null text counts as empty.
    """
    kept = exact_duplicates(docs).where("kept").select(F.concat_ws(":", "text_sha256", "doc_id").alias("_key"))
    keyed = aside(docs, F.concat_ws(":", F.sha2(single_spaced(F.col("text")), 256), "doc_id").alias("_key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles: the one with the smallest id.

    Documents without words or without id are in no group and stay.
    """
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in an order in which every stretch holds the sources in proportion; the files keep that order.

    All documents stay; those without a source are a source of their own.
    """
    mixed = mix_sources(aside(docs), source_col="doc.source", id_col="doc.doc_id", text_col="doc.text")
    return mixed.repartitionByRange("mix_slot", "mix_offset").sortWithinPartitions("mix_slot", "mix_offset").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in sequences of 1,024, one row for each piece of a document.

    Spark reads files by size, so the documents are first put back in the
    order in which they were written; sequence numbers then follow the mix.
    """
    written_at = {
        "_part": F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long"),
        "_file": F.col("_metadata.file_name"),
        "_row": F.col("_metadata.row_index"),
    }
    placed = docs.select("doc_id", "text", *(c.alias(name) for name, c in written_at.items()))
    return pack_documents(placed.repartitionByRange(*written_at).sortWithinPartitions(*written_at))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
