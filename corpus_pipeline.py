"""Turn a table of raw documents into packed training sequences.

Each stage works on what the one before it kept. Stages are written as Parquet
and read again, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import decontamination, language_id, line_dedup, near_dedup, packing
from churnkit.session import checkpointed


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: those without letters.

    A low score is no reason to drop one, since texts that mix languages have it too.
    """
    found = language_id.identify(docs, language_id.learn(docs))
    kept = found.where(F.col("lang_pred") != language_id.UNDETERMINED)
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi")


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that ten or more documents share."""
    runs = line_dedup.LineRuns(spark)
    runs.add(docs)
    cleaned = line_dedup.without_common_lines(docs, runs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id, and of rows that share it, one."""
    classes = near_dedup.near_duplicates(docs)
    kept = docs.join(classes.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi")
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    single = kept.join(repeated, "doc_id", "left_anti")
    return single.union(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontamination.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences with their token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_identified_languages),
    ("common lines", drop_common_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return docs
