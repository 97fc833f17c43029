"""Draw the documents that look most like a target collection.

Words fall into a fixed number of buckets. How much more frequent a bucket is in
the target than in the corpus is its gain, kept in one array that every task looks
words up in; a document's weight is the sum of its words' gains. Adding Gumbel
noise to the weights turns "the highest scores" into a sample without replacement
in which the chance of a document grows with its weight.

The cut-off among the scores is found without sorting them. Every stored partition
names the median of its remaining keys; the median of these medians, weighted by the
remaining sizes, has at least a quarter of the keys on either side, so each pass over
the partitions rules out a guaranteed share. Only the documents drawn are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.functions.ranking import row_numbers
from churnkit.llm.words import words
from churnkit.session import checkpointed

BUCKETS = 10_000
MIN_WORDS = 20
#: So few remaining keys are sorted at once instead of narrowed down further.
FEW = 10_000

Key = tuple[int, int, int]  # place in the order of the draw: highest score, smallest id, first row


def buckets(text: str | None, longest: int = 1, count: int = BUCKETS) -> np.ndarray:
    """The bucket of every run of 1 to ``longest`` consecutive words, repeats included."""
    found = words(text)
    runs = (b" ".join(found[i : i + n]) for n in range(2, longest + 1) for i in range(len(found) - n + 1))
    hashed = [np.fromiter(map(crc32, found), np.int64, len(found)), np.fromiter(map(crc32, runs), np.int64)]
    return np.concatenate(hashed) % count


def bucket_counts(texts: DataFrame, longest: int = 1, count: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(count, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(buckets(text, longest, count), minlength=count)
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": filled, "n": total[filled]})

    sums = texts.select("text").mapInPandas(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(count, np.int64)
    for row in sums.collect():  # at most one row per bucket
        total[row["bucket"]] = row["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed share in target and corpus, rounded down."""
    s_all, t_all, count = int(corpus.sum()), int(target.sum()), len(corpus)
    ratio = lambda s, t: (t + 1) * (s_all + count) / ((s + 1) * (t_all + count))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(seed: int, doc_id: str | None) -> int:
    """Gumbel noise in thousandths, the same for a document in every run."""
    drawn = int(sha256(f"{seed}:{doc_id or ''}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def scored(documents: DataFrame, gain: np.ndarray, seed: int, longest: int = 1) -> DataFrame:
    """Per row: ``doc_id``, its numbers of words and features, ``weight``, and ``score``, the weight with noise."""

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [buckets(text, longest, len(gain)) for text in batch["text"]]
            n_words = [len(words(text)) if longest > 1 else len(f) for text, f in zip(batch["text"], found)]
            weight = [int(gain[f].sum()) for f in found]
            score = [w + noise(seed, i) for w, i in zip(weight, batch["doc_id"])]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "n_words": n_words, "n_features": [len(f) for f in found], "weight": weight, "score": score}
            )

    # As text, since pandas rounds large ids beside a null.
    rows = documents.select(F.col("doc_id").cast("string"), "text")
    found = rows.mapInPandas(weighed, "doc_id string, n_words long, n_features long, weight long, score long")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def _key() -> list[Column]:
    """Columns that order the draw, smallest first; a null id comes last."""
    return [-F.col("score"), F.coalesce("doc_id", F.lit(2**63 - 1)), F.col("row")]


def _before(key: Key) -> Column:
    """Whether a row comes before ``key`` or is it."""
    return F.struct(*_key()) <= F.struct(*[F.lit(k).cast("long") for k in key])


def _medians(keys: DataFrame, pivot: Key | None) -> list[tuple[bool, int, Key]]:
    """For each partition and side of ``pivot``: whether it is the upper side, its number of keys and their median."""

    def halves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = np.concatenate([np.zeros((0, 3), np.int64), *(batch.to_numpy(np.int64) for batch in batches)])
        rows = rows[np.lexsort(rows.T[::-1])]
        cut = 0
        if pivot is not None:  # sorted, so the side of the pivot is a slice
            s, d, r = rows.T
            cut = int(((s < pivot[0]) | (s == pivot[0]) & ((d < pivot[1]) | (d == pivot[1]) & (r <= pivot[2]))).sum())
        sides = [(upper, len(part), *part[(len(part) - 1) // 2].tolist()) for upper, part in ((False, rows[:cut]), (True, rows[cut:])) if len(part)]
        yield pd.DataFrame(sides, columns=["upper", "n", "a", "b", "c"])

    found = keys.mapInPandas(halves, "upper boolean, n long, a long, b long, c long").collect()
    return [(r["upper"], r["n"], (r["a"], r["b"], r["c"])) for r in found]


def weighted_median(medians: list[tuple[int, Key]]) -> Key:
    """The first median at which half of the keys that the medians stand for is reached."""
    half, seen = sum(n for n, _ in medians) / 2, 0
    for n, key in sorted(medians, key=lambda m: m[1]):
        seen += n
        if seen >= half:
            return key
    raise ValueError("no medians")


def cutoff(rows: DataFrame, wanted: int, few: int = FEW) -> Key:
    """The key at place ``wanted`` (from 1) in the order of the draw.

    ``rows`` is a stored table. What reaches the driver is a median or two per
    partition in each pass, and ``few`` keys at the end.
    """
    keys = rows.select(*[k.alias(name) for k, name in zip(_key(), "abc")])
    within = lambda low, high: (
        (F.lit(True) if low is None else F.struct("a", "b", "c") > F.struct(*[F.lit(k).cast("long") for k in low]))
        & (F.lit(True) if high is None else F.struct("a", "b", "c") <= F.struct(*[F.lit(k).cast("long") for k in high]))
    )
    low: Key | None = None
    high: Key | None = None
    sides = _medians(keys, None)
    left = stored = sum(n for _, n, _ in sides)
    while left > few:
        pivot = weighted_median([(n, key) for _, n, key in sides])
        sides = _medians(keys.where(within(low, high)), pivot)
        lower = sum(n for upper, n, _ in sides if not upper)
        if wanted <= lower:
            high, left, sides = pivot, lower, [s for s in sides if not s[0]]
        else:
            low, wanted, left, sides = pivot, wanted - lower, left - lower, [s for s in sides if s[0]]
        if left * 8 < stored:  # later passes read only what is left
            keys, stored = checkpointed(keys.where(within(low, high))), left
    rest = sorted(tuple(r) for r in keys.where(within(low, high)).collect())
    return rest[wanted - 1]


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    seed: int = 2024,
    longest: int = 1,
    count: int = BUCKETS,
    min_words: int = MIN_WORDS,
    few: int = FEW,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those like ``target`` first.

    Returns for every row ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank``: 1, 2, 3 and so on for the documents drawn, by falling score, and null
    for the others. Equal scores go by the smaller ``doc_id``; rows that share one
    count as documents of their own, in stored order, and a null id comes last. Null
    and empty texts have no features, a weight of 0 and are never drawn. An empty
    table gives no rows; an empty target leaves all documents alike but for the share
    of their words. Only ``doc_id`` and ``text`` are read.
    """
    gain = gains(bucket_counts(documents, longest, count), bucket_counts(target, longest, count))
    rows = checkpointed(scored(documents, gain, seed, longest).withColumn("row", F.monotonically_increasing_id()))
    long_enough = F.col("n_words") >= min_words
    wanted = rows.where(long_enough).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return rows.select(*columns, undrawn)
    drawn = long_enough & _before(cutoff(rows.where(long_enough), wanted, few))
    ranked = row_numbers(rows.where(drawn), _key(), "rank")
    return ranked.select(*columns, "rank").union(rows.where(~drawn).select(*columns, undrawn))
