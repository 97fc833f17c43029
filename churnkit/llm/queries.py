"""One job per operator over the tables of a folder: ``(spark, folder)`` to a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import conversation_repair, decontamination, exact_dedup, importance, language_id, line_dedup, near_dedup, near_vectors, packing, secret_scan, toxicity, warc
from churnkit.llm.sampling import held_out, sample_per_label


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_tokens"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from three quarters of the labels."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    # Chosen before the join, so few labels are left that they go to the documents and no text is shuffled for them.
    chosen = sample_per_label(labels, "doc_id", "toxic", toxicity.PER_LABEL)
    scores = toxicity.score(documents, toxicity.learn(documents.join(F.broadcast(chosen), "doc_id")))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, access keys and hexadecimal keys in each document, encoded ones included."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    return found.withColumn("base_sha256", F.sha2("plain_spans", 256)).drop("plain_spans")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt from three quarters of the labelled documents."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    network = language_id.learn(documents.where(~held_out(F.col("doc_id"))))
    return language_id.identify(documents, network).withColumn("held_out", held_out(F.col("doc_id")))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the one that stays of all with the same text."""
    index = exact_dedup.CopyIndex(spark, f"{folder}/documents.parquet")
    index.update()
    return index.decisions()


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines go because ten or more documents share them, and a digest of the rest."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    files = sorted(documents.inputFiles())
    runs = line_dedup.LineRuns(spark)
    for i in range(min(runs.fan_out, len(files))):  # as if the table had arrived in several deliveries
        runs.add(spark.read.parquet(*files[i :: runs.fan_out]))
    cleaned = line_dedup.without_common_lines(documents, runs, min_documents=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near-duplicates, named by its smallest id."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and report what the archives hold."""
    index = warc.write_bundles(table(spark, folder, "pages"))
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in benchmark passages, and of which items."""
    found = decontamination.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    items = F.sort_array(F.transform(F.coalesce("items", F.array().cast("array<long>")), lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are like the benchmark's."""
    return importance.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=10, seed=2024)


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's number of near-duplicates, and the one that stays for its component."""
    found = near_vectors.linked_vectors(table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repair_report(turns: DataFrame, conversations: DataFrame, stretch: int = conversation_repair.STRETCH) -> DataFrame:
    """Faults, cheapest edits and a digest of the mended text for each ``conv_id`` of ``conversations``, those without turns included."""
    repairs, mended = conversation_repair.repair(turns, stretch)
    found = conversations.select("conv_id").distinct().join(repairs, "conv_id", "left")
    found = found.join(conversation_repair.digests(mended), "conv_id", "left")
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return found.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), digest)
