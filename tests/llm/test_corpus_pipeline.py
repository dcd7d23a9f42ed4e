"""Filtering stages of the corpus pipeline on small made-up documents, some without an id and with clashing columns."""

from __future__ import annotations

import corpus_pipeline

ITEM = "the quick census of river otters counted forty seven animals near the old stone bridge last winter"
OTHER = "a slow ferry carried nineteen wooden crates of lemons across the grey bay before the market opened"


def test_only_leaking_documents_go(spark, scratch):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, ITEM, "a", 1), (None, OTHER, "b", 2), (None, None, "c", 3), (4, f"So {ITEM}.", "d", 4), (5, OTHER, "e", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, _name int")
    kept = corpus_pipeline.drop_leaks(spark, docs, scratch)
    assert kept.columns == docs.columns and sorted(r["_id"] for r in kept.collect()) == ["b", "c", "e"]


def test_one_of_each_group_of_copies_stays(spark, scratch):
    rows = [(1, OTHER, "a"), (2, OTHER, "b"), (2, OTHER, "b"), (3, ITEM, "c"), (4, None, "d"), (5, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, scratch)
    assert kept.columns == docs.columns and {r["_key"] for r in kept.collect()} >= {"a", "c"} and kept.filter("_key = 'b'").count() == 0
