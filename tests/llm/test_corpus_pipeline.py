"""Stages of the corpus pipeline on small rows."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, keep_known_languages, pack, run
from loadscope.llm.tables import written


def test_documents_without_labels_stay(spark):
    rows = [(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "quelques mots", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in keep_known_languages(spark, docs, "").collect()) == [1, 4]


def test_sequences_follow_the_order_of_the_files(spark):
    # Later files are larger, so Spark reads them first.  Each document fills a sequence and more.
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), 1500 + 300 * F.col("id")), lambda i: F.hash(i, "id").cast("string")))
    docs = spark.range(24).select(F.col("id").alias("doc_id"), text.alias("text")).repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id")
    full = pack(spark, written(docs, "ordered"), "").where("length = 1024").orderBy("sequence_id")
    order = [r.doc_id for r in full.select("doc_id").collect()]
    assert set(order) == set(range(24)) and order == sorted(order)


#: A documents table with columns whose names the steps use themselves.
DOCS = "doc_id long, text string, lang string, source string, score double, _size long, part_begin long, mix_slot long, doc string, _key string"


@pytest.mark.parametrize("odd_ids", [True, False])
def test_all_stages_keep_whole_rows(spark, odd_ids):
    long_text = " ".join(f"word{i}" for i in range(400))
    texts = [long_text, long_text + " ", long_text + " more", "Other words of another text.", "", None, "123", "Ein anderer Text.", "x" * 100_000]
    rows = [(i, t, None, "s" if i % 2 else None, 0.25, -1, -2, -3, "d", "k") for i, t in enumerate(texts)]
    if odd_ids:
        rows += [rows[3], (None, "No id at all.", "en", "s", 0.25, -1, -2, -3, "d", "k")]
    docs = spark.createDataFrame(rows, DOCS)
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, ""), "stage")
        assert docs.columns == [field.split()[0] for field in DOCS.split(", ")]
    kept = docs.collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == [0, 3, 7, 8]
    assert all(tuple(r)[4:] == (0.25, -1, -2, -3, "d", "k") for r in kept) and len(kept) == 4 + odd_ids
    packed = STAGES[-1][1](spark, docs, "")
    assert packed.select("doc_id").distinct().count() == len(kept)


def test_an_empty_corpus_runs_through(spark, scratch):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch}/documents.parquet")
    assert run(spark, scratch).count() == 0
