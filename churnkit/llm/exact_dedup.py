"""Drop exact copies from a growing table of documents with Structured Streaming.

The stream's state is kept per text digest on the executors' disks (RocksDB),
saved to the shared checkpoint folder and never expires. It holds the digest,
how many documents have it, the id of the one that stays, and where that one's
content lies: file and row. A digest that occurs again is only a hit: the full
texts behind it are then compared before a document counts as a copy.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.words import ascii_lower
from churnkit.session import checkpoint_dir, checkpointed
from churnkit.storage import ANY_AGE, records, write_part

#: The most bits, as a power of two, of the bitmap that marks repeated digests: 64 MB.
MOST_BITS = 29

#: The session's settings while the stream runs. Preallocated files would cost megabytes per partition.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """What is compared: the text with A-Z lower-cased; null counts as empty."""
    return ascii_lower(F.coalesce(text, F.lit("")))


def digest(text: Column, bits: int = 256) -> Column:
    return F.substring(F.unhex(F.sha2(normalised(text), 256)), 1, bits // 8)


def marked(rows: DataFrame, hits: DataFrame) -> DataFrame:
    """``rows`` with ``marked``, true for every digest in ``hits`` and for about one other in a hundred.

    The digests of ``hits`` set bits in a bitmap that goes to all tasks, so texts that have
    no copy are told apart where they are read and never move. The bitmap takes a hundred bits
    a hit, up to MOST_BITS; beyond that more other rows are marked, and the result stays the same.
    """
    bits = 1 << max(15, min(MOST_BITS, (64 * hits.count()).bit_length()))
    spot = F.pmod(F.xxhash64("digest"), F.lit(bits)) + 1
    bitmap = hits.select(spot.alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("bucket"))
    bitmap = bitmap.agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bitmap"))
    found = rows.withColumn("spot", spot).withColumn("bucket", F.bitmap_bucket_number("spot")).join(F.broadcast(bitmap), "bucket", "left")
    position = F.bitmap_bit_position("spot")
    byte = F.conv(F.hex(F.substring("bitmap", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(byte, int(place % 8)) % 2 = 1")
    found = found.withColumn("byte", byte).withColumn("place", position)
    return found.withColumn("marked", F.coalesce(is_set, F.lit(False))).drop("spot", "bucket", "bitmap", "byte", "place")


class CopyIndex:
    """Digests of all documents that arrived in ``source`` so far, kept below ``folder``.

    ``update`` takes in the files that are new since the last call, also in a
    later application. ``bits`` shortens the digest: more false hits, same result.
    """

    def __init__(self, spark: SparkSession, source: str, folder: str | None = None, bits: int = 256, files_per_batch: int = 1000):
        self.spark, self.source, self.bits, self.files_per_batch = spark, source, bits, files_per_batch
        self.folder = folder or f"{checkpoint_dir(spark).rstrip('/')}/copy-index/{uuid.uuid4().hex}"

    def update(self) -> None:
        known = self.spark.read.parquet(self.source)
        reader = self.spark.readStream.schema(known.select("doc_id", "text").schema)
        folder, _, name = self.source.rstrip("/").rpartition("/")
        if [file.rpartition("/")[2] for file in known.inputFiles()] == [name]:  # a table of one file: streams read folders
            reader = reader.option("pathGlobFilter", name)
        else:
            folder = self.source
        arriving = reader.option("maxFilesPerTrigger", self.files_per_batch).option("maxFileAge", ANY_AGE).parquet(folder)
        kept = F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
        state = arriving.groupBy(digest(F.col("text"), self.bits).alias("digest")).agg(
            F.count("*").alias("documents"), F.max(kept).alias("kept")
        )
        before = {key: self.spark.conf.get(key, None) for key in STATE_STORE}
        for key, value in STATE_STORE.items():
            self.spark.conf.set(key, value)
        try:
            query = (
                state.writeStream.outputMode("update").trigger(availableNow=True)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .foreachBatch(lambda changed, batch: write_part(changed, self.folder, "batch", batch) and None)
                .start()
            )
            query.awaitTermination()
        finally:
            for key, value in before.items():
                self.spark.conf.unset(key) if value is None else self.spark.conf.set(key, value)

    def digests(self) -> DataFrame:
        """The latest state per digest: how many documents have it, and which one stays, with its place."""
        parts = [
            self.spark.read.parquet(r["path"]).withColumn("batch", F.lit(r["number"])) for r in records(self.spark, self.folder)
        ]
        latest = F.max(F.struct("batch", "documents", "kept")).alias("latest")
        return reduce(DataFrame.union, parts).groupBy("digest").agg(latest).select("digest", "latest.documents", "latest.kept")

    def decisions(self) -> DataFrame:
        """For every document so far, whether it stays, and which one stays for it.

        Texts are copies if they are equal after lower-casing A-Z; null counts
        as empty. Of each group the row with the largest ``doc_id`` stays (of
        rows that share it, the last one stored). Returns ``doc_id``,
        ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. An empty
        table gives no rows.
        """
        text = normalised(F.col("text"))
        place = F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
        rows = self.spark.read.parquet(self.source).select(
            place.alias("own"), text.alias("text"), digest(F.col("text"), self.bits).alias("digest")
        )
        hits = checkpointed(self.digests().where("documents > 1"))
        rows = marked(rows, hits)
        # Only texts behind a hit are compared, each with the one that stays.
        hit = checkpointed(rows.where("marked").join(hits, "digest").withColumnRenamed("kept", "keep"))
        staying = hit.where(F.col("own") == F.col("keep")).select("digest", F.col("text").alias("keep_text"))
        # Different texts under one digest: group these by the full texts instead. They are
        # stored before distinct(), whose need for whole digests would keep Spark from splitting a large group.
        mixed = checkpointed(hit.join(staying, "digest").where("text <> keep_text").select("digest")).distinct()
        texts = hit.select("own", "digest", "text").join(mixed, "digest", "left_semi")
        groups = texts.groupBy("digest", "text").agg(F.count("*").alias("documents"), F.max("own").alias("keep"))
        columns = ["own", "documents", "keep", F.sha2("text", 256).alias("text_sha256")]
        regrouped = texts.join(groups, ["digest", "text"]).select(columns)
        alike = hit.join(mixed, "digest", "left_anti").select(columns)
        single = ["own", F.lit(1).cast("long").alias("documents"), F.col("own").alias("keep"), F.sha2("text", 256).alias("text_sha256")]
        alone = rows.where("NOT marked").select(single)
        mistaken = rows.where("marked").select(*single, "digest").join(hits, "digest", "left_anti").drop("digest")
        return alone.union(mistaken).union(alike).union(regrouped).select(
            F.col("own.doc_id").alias("doc_id"),
            F.col("keep.doc_id").alias("keep_id"),
            F.col("documents").alias("group_size"),
            (F.col("keep") == F.col("own")).alias("kept"),
            "text_sha256",
        )
