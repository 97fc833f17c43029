"""Find benchmark passages in training documents.

A benchmark item is a set of windows of consecutive words, and a document
contains a window if all its words occur there in a row. This is a set join
with a containment of one, so a single token of the window is a sufficient
prefix: its rarest shingle in the corpus. Only documents with that shingle, at a
position where the window has room, are compared word by word.

A pass over the documents first finds the places that could lie in a window at
all, judged by bitmaps of the benchmark's shingles whose size is fixed.
Everything after that works on those places and the words around them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.words import shingle_hashes, word_hashes, words
from churnkit.session import checkpointed

SHINGLE = 3
BITMAP_BITS = 22  # 4 million shingle slots, half a megabyte


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct (item_id, words, length): the runs of ``window`` words, or the whole of a shorter item."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = set()
            for item_id, text in zip(batch["item_id"], batch["text"]):
                found = words(text)
                n = min(window, len(found))
                if n:
                    rows |= {(item_id, b" ".join(found[i : i + n]).decode(), n) for i in range(len(found) - n + 1)}
            yield pd.DataFrame(list(rows), columns=["item_id", "words", "length"])

    return benchmark.select("item_id", "text").mapInPandas(cut, "item_id long, words string, length int").distinct()


def with_shingles(rows: DataFrame) -> DataFrame:
    """``rows`` with ``shingles``, the hashes of all shingles in ``words``."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                shingle_hashes(word_hashes(text.encode().split()), SHINGLE).view(np.int64) for text in batch["words"]
            ]
            yield batch.assign(shingles=found)

    return rows.mapInPandas(hashed, ", ".join(f"`{n}` {t}" for n, t in rows.dtypes) + ", shingles array<long>")


def promising(hashes: np.ndarray, bitmaps: dict[int, np.ndarray]) -> Iterator[tuple[int, int, int]]:
    """(window length, position, shingle) wherever a run of known shingles is long enough for a window."""
    for length, bitmap in bitmaps.items():
        if len(hashes) < length:
            continue
        shingles = shingle_hashes(hashes, min(SHINGLE, length))
        known = bitmap[shingles >> np.uint64(64 - BITMAP_BITS)]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]])))
        needed = length - min(SHINGLE, length) + 1
        for start, end in zip(edges[::2], edges[1::2]):
            if end - start >= needed:
                yield from ((length, at, int(shingles[at].view(np.int64))) for at in range(int(start), int(end)))


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` and ``items``.

    A word is hit if it lies in an occurrence of any benchmark window; ``items``
    are the ids of the items that such windows belong to, in no order, or null.
    Null and empty texts have no words and are clean, as is everything for an
    empty benchmark. Items without words match nothing. Rows that share a
    ``doc_id`` are documents of their own.
    """
    windows = checkpointed(with_shingles(benchmark_windows(benchmark, window)))
    slot = F.shiftrightunsigned("shingle", 64 - BITMAP_BITS).alias("slot")
    used = windows.select("length", F.explode("shingles").alias("shingle")).select("length", slot).distinct()
    bitmaps: dict[int, np.ndarray] = {}  # one per window length, so no more than a window has words
    for row in used.groupBy("length").agg(F.collect_list("slot").alias("slots")).toLocalIterator():
        bitmaps[row["length"]] = np.zeros(1 << BITMAP_BITS, bool)
        bitmaps[row["length"]][row["slots"]] = True
    shared = documents.sparkSession.sparkContext.broadcast({k: np.packbits(v) for k, v in bitmaps.items()})

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        maps = {k: np.unpackbits(v).astype(bool) for k, v in shared.value.items()}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = words(text)
                text_id = np.uint64(xxhash.xxh3_64_intdigest(text or "")).astype(np.int64).item()
                rows.append((doc_id, text_id, len(found), None, None, None, None, None))
                for length, at, shingle in promising(word_hashes(found), maps):
                    first = max(0, at - length + 1)
                    around = b" ".join(found[first : at + length]).decode()
                    rows.append((doc_id, text_id, None, length, at, shingle, around, at - first))
            columns = ["doc_id", "text_id", "n_words", "length", "position", "shingle", "around", "own"]
            yield pd.DataFrame(rows, columns=columns, dtype=object)

    schema = "doc_id long, text_id long, n_words long, length int, position long, shingle long, around string, own int"
    read = checkpointed(documents.select("doc_id", "text").mapInPandas(searched, schema))
    places = read.where("n_words is null").drop("n_words")

    # Each window's prefix: its rarest shingle. A window with a shingle that no document has can't occur.
    rarity = places.groupBy("length", "shingle").agg(F.count("*").alias("uses"))
    distinct = windows.select("length", "words", "shingles").distinct()
    tokens = distinct.select("length", "words", F.size("shingles").alias("n"), F.posexplode("shingles").alias("offset", "shingle"))
    prefixes = (
        tokens.join(rarity, ["length", "shingle"])
        .groupBy("length", "words", "n")
        .agg(F.min(F.struct("uses", "shingle", "offset")).alias("rarest"), F.count("*").alias("there"))
        .where("there = n")
        .select("length", "words", "rarest.shingle", "rarest.offset")
    )
    there = F.array_join(F.slice(F.split("around", " "), F.col("own") - F.col("offset") + 1, F.col("length")), " ")
    hits = (
        places.join(prefixes, ["length", "shingle"])
        .where(F.col("own") >= F.col("offset"))
        .where(there == F.col("words"))
        .select("doc_id", "text_id", "words", (F.col("position") - F.col("offset")).alias("first"), "length")
    )
    hits = checkpointed(hits)

    covered = Window.partitionBy("doc_id", "text_id").orderBy("first", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("first") + F.col("length")
    new = hits.select("doc_id", "text_id", F.greatest(F.lit(0), end - F.greatest("first", F.coalesce(F.max(end).over(covered), F.lit(0)))).alias("new"))
    n_hit = new.groupBy("doc_id", "text_id").agg(F.sum("new").alias("n_hit"))
    items = (
        hits.select("doc_id", "text_id", "words").distinct().join(windows.select("words", "item_id"), "words")
        .groupBy("doc_id", "text_id").agg(F.collect_set("item_id").alias("items"))
    )
    found = n_hit.join(items, ["doc_id", "text_id"])
    return (
        read.where("n_words is not null").select("doc_id", "text_id", "n_words").join(found, ["doc_id", "text_id"], "left").drop("text_id")
        .withColumn("n_hit", F.coalesce("n_hit", F.lit(0)))
    )
