"""The training-corpus pipeline: from raw documents to packed token sequences.

``STAGES`` lists the stages in order. Each takes the session, the documents
that the stage before kept and the folder of input tables, and returns a
table; all but the last return the columns of the documents. ``run`` applies
them, writing each result as a table that the next stage reads.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souqlens.llm.corpus import NULL_ID, documents, stored
from souqlens.llm.decontamination import find_leaks
from souqlens.llm.line_dedup import dedup_lines
from souqlens.llm.packing import pack_documents
from souqlens.llm.set_join import link_similar
from souqlens.llm.weak_quality import classify_quality


def _id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID))


def drop_junk(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps; those without words go."""
    return classify_quality(docs).filter("kept").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that the document with the largest id keeps for them."""
    clean = dedup_lines(docs).withColumn("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; repeated rows stay once."""
    linked = link_similar(docs.select("doc_id", "text"))
    kept = stored(
        linked.groupBy("component_id", F.when(F.col("n_shingles") == 0, F.col("_id")).alias("_alone"))
        .agg(F.min(F.struct("_id", "_key")).alias("_first"))
        .select("_first._id", "_first._key")
    )
    same = Window.partitionBy("_id", "_key").orderBy("_id")
    return (
        docs.select(F.struct("*").alias("_doc"), _id().alias("_id"), F.xxhash64("text").alias("_key"))
        .join(kept, ["_id", "_key"], "left_semi")
        .withColumn("_copy", F.row_number().over(same))
        .filter("_copy = 1")
        .select("_doc.*")
    )


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item and no edited copy of one."""
    # Named by id and text, as several documents may lack an id.
    name = F.xxhash64("doc_id", "text")
    leaks = find_leaks(docs.select(name.alias("doc_id"), "text"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    gone = stored(leaks.select(F.col("doc_id").alias("_name")).distinct())
    return docs.select(F.struct("*").alias("_doc"), name.alias("_name")).join(gone, "_name", "left_anti").select("_doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of up to 2,048 ids; the tokenizer is read from the folder in TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", drop_junk),
    ("line dedup", drop_shared_lines),
    ("near-duplicate join", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = documents(spark, tables_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
