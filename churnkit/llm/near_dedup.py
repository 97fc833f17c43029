"""Group documents whose texts are nearly the same.

Each text is the set of its five-word shingles, and each shingle weighs the same
however often it occurs, since links go by the plain sets. ProbMinHash sketches it:
the elements' arrivals form Poisson processes as fast as their weights, every
register keeps the element that reached it first, and an element is dropped as
soon as its next arrival would come too late for all registers. Two sketches
agree in a register with the probability Jaccard similarity of the sets.

Documents that agree in a whole band of registers share a bucket. They are
compared on their real shingles, and links join them into classes. Buckets are
worked through by leaders instead of by pairs: a leader, first the text that shares
the fullest buckets, is compared with the bucket's members of other classes, unless
their sketches rule a link out. More leaders follow while a bucket still
holds several classes, so every link inside a bucket takes effect, and a large
group of copies costs about one comparison per copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.llm.words import scramble, shingle_hashes, word_hashes, words
from churnkit.session import checkpointed

SHINGLE = 5
BANDS, ROWS = 40, 6  # pairs with similarity 0.8 miss all buckets once in 200,000 cases
PLANES = 4  # bits kept of each register
LONGS = -(-BANDS * ROWS // 64)  # that hold one bit of every register
FINE = 4096  # registers, one bit each, for texts that are alike but not linked yet
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(found: list[bytes]) -> np.ndarray:
    """Distinct shingles of a text's words, in order."""
    return np.unique(shingle_hashes(word_hashes(found), SHINGLE))


def prob_minhash(sets: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """A row of ``registers`` elements for each weighted, non-empty set (elements, weights)."""
    owner = np.repeat(np.arange(len(sets)), [len(s[0]) for s in sets])
    element = np.concatenate([s[0] for s in sets])
    rate = np.concatenate([s[1] for s in sets]).astype(float)
    arrival, state = np.zeros(len(element)), element.copy()
    first = np.full((len(sets), registers), np.inf)
    winner = np.zeros((len(sets), registers), np.uint64)
    flat_first, flat_winner = first.ravel(), winner.ravel()
    latest = np.full(len(sets), np.inf)
    rounds = 0
    while len(element):
        state = scramble(state + _STEP)
        arrival = arrival - np.log(((state >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / rate
        on_time = arrival < latest[owner]
        owner, element, rate, arrival, state = (x[on_time] for x in (owner, element, rate, arrival, state))
        place = owner * registers + (scramble(state) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(flat_first, place, arrival)
        won = flat_first[place] == arrival
        flat_winner[place[won]] = element[won]
        rounds += 1
        if rounds % (1 + registers // 256) == 0:  # only saves work, so not each time where there are many registers
            live = np.unique(owner)
            latest[live] = first[live].max(axis=1)
    return winner


def sketches(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, a digest of the words, the distinct shingles, a key per band, and PLANES bits per register."""

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        salt = scramble(np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP)
        for batch in batches:
            for i in range(0, len(batch), 500):  # bounds the arrays held at once
                part = batch.iloc[i : i + 500]
                found = [words(text) for text in part["text"]]
                # A text without words is known by its characters.
                names = [b" ".join(w) or b"\0" + (text or "").encode() for w, text in zip(found, part["text"])]
                sets = [shingles(w) for w in found]
                keys: list[np.ndarray] = [np.zeros(0, np.int64)] * len(part)
                bits = keys.copy()
                full = [k for k, s in enumerate(sets) if len(s)]
                if full:
                    registers = prob_minhash([(sets[k], np.ones(len(sets[k]))) for k in full], BANDS * ROWS)
                    band = np.broadcast_to(salt, (len(full), BANDS))
                    for row in range(ROWS):
                        band = scramble(band * _STEP + registers[:, row::ROWS])
                    mixed = scramble(registers)[:, None] >> np.arange(PLANES, dtype=np.uint64)[:, None] & np.uint64(1)
                    mixed = np.pad(mixed.astype(bool), ((0, 0), (0, 0), (0, 64 * LONGS - BANDS * ROWS)))
                    packed = np.packbits(mixed.reshape(len(full), -1), axis=1).view(np.int64)
                    for k, own, own_bits in zip(full, band.view(np.int64), packed):
                        keys[k], bits[k] = own, own_bits
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"],
                        "digest": [xxhash.xxh3_128_digest(name) for name in names],
                        "size": [len(s) for s in sets],
                        "bands": keys,
                        "bits": bits,
                    }
                )

    schema = "doc_id long, digest binary, size int, bands array<long>, bits array<long>"
    return documents.select("doc_id", "text").mapInPandas(sketched, schema)


def promising(a: str, b: str, similarity: float, registers: int = BANDS * ROWS, planes: int = PLANES) -> Column:
    """Whether the sketches' bits leave a chance that the texts are alike.

    Registers that disagree show it in one of their bits, but for one in 2 ** planes.
    Five standard deviations more are allowed: one link in three million is lost.
    """
    differ, longs = (1 - similarity) * (1 - 0.5**planes), -(-registers // 64)
    most = differ * registers + 5 * (differ * (1 - differ) * registers) ** 0.5
    unequal = lambda i: F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])
    by_long = [reduce(Column.bitwiseOR, [unequal(plane * longs + i) for plane in range(planes)]) for i in range(longs)]
    different = reduce(Column.__add__, [F.bit_count(x) for x in by_long])
    sizes = F.least(f"{a}.size", f"{b}.size") >= similarity * F.greatest(f"{a}.size", f"{b}.size")
    return sizes & (different <= most)


def fine_sketches(sets: DataFrame) -> DataFrame:
    """Per row of ``shingle_sets`` the last bit of each of FINE registers.

    Members of a group of copies are often a little less alike than a link needs. The
    registers of the first sketch are too few to tell them from linked texts.
    """

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 200):  # bounds the arrays held at once
                part = batch.iloc[i : i + 200]
                elements = [np.frombuffer(s, "<u4").astype(np.uint64) for s in part["shingles"]]
                registers = prob_minhash([(e, np.ones(len(e))) for e in elements], FINE)
                bits = np.packbits((scramble(registers) & np.uint64(1)).astype(bool), axis=1).view(np.int64)
                yield pd.DataFrame({"doc_id": part["doc_id"], "bits": list(bits)})

    return sets.where(F.octet_length("shingles") > 0).mapInPandas(sketched, "doc_id long, bits array<long>")


def shingle_sets(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id`` and its distinct shingles as sorted 32-bit hashes.

    With these the similarity of two texts is off by less than one part in a
    thousand even for texts of 20,000 words.
    """

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique((shingles(words(text)) >> np.uint64(32)).astype("<u4")).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": found})

    return documents.select("doc_id", "text").mapInPandas(listed, "doc_id long, shingles binary")


def links(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets have a Jaccard similarity of at least ``similarity``."""

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alike = []
            for a, b in zip(batch["of_a"], batch["of_b"]):
                a, b = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
                common = len(np.intersect1d(a, b, assume_unique=True))
                alike.append(common >= similarity * (len(a) + len(b) - common))
            yield batch.loc[alike, ["a", "b"]]

    of = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"of_{name}"))
    return pairs.join(of("b"), "b").join(of("a"), "a").mapInPandas(compared, "a long, b long")


def joined_classes(labels: DataFrame, found: DataFrame) -> DataFrame:
    """``labels`` (doc, class) with the classes merged that ``found`` (a, b: documents) links.

    Every class moves to the linked class that comes first in a random order,
    until no link is left between classes. That takes few rounds for any graph.
    """
    of = lambda name: labels.select(F.col("doc").alias(name), F.col("class").alias(f"class_{name}"))
    edges = found.join(of("a"), "a").join(of("b"), "b").select(F.col("class_a").alias("a"), F.col("class_b").alias("b"))
    edges = checkpointed(edges.where("a <> b").distinct())
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(c).alias("order"), F.col(c).alias("class"))
        moves = both.groupBy("a").agg(F.least(F.min(order("b")), F.first(order("a"))).alias("to"))
        moves = checkpointed(moves.select("a", F.col("to.class").alias("to")))
        moved = labels.join(moves, labels["class"] == moves["a"], "left")
        labels = checkpointed(moved.select("doc", F.coalesce("to", "class").alias("class")))
        ends = lambda name: moves.select(F.col("a").alias(name), F.col("to").alias(f"to_{name}"))
        edges = edges.join(ends("a"), "a").join(ends("b"), "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        edges = checkpointed(edges.where("a <> b").distinct())
    return labels


def near_duplicates(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among the documents nearly the same as it, itself included.

    Documents are linked if the Jaccard similarity of their sets of five-word
    shingles is at least ``similarity``; a class holds everything that links
    connect. A text of fewer words is one shingle. Texts without words (null,
    empty, only signs) are alike if their characters are equal; null counts as
    empty. Rows that share a ``doc_id`` are one document with several texts. An
    empty table gives no rows. Only ``doc_id`` and ``text`` are read.
    """
    read = checkpointed(sketches(documents))
    copies = checkpointed(read.groupBy("digest").agg(F.min("doc_id").alias("doc")))
    firsts = read.join(copies.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi")
    buckets = firsts.select(F.explode("bands").alias("key"), F.col("doc_id").alias("doc"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = checkpointed(buckets.join(shared, "key"))
    waiting = met.select("key", "doc")
    # A text that others were copied from has more in common with them than they have with each other,
    # so it shares the fullest buckets. As their leader it settles most of a group at once.
    fullness = met.groupBy(F.col("doc").alias("doc_id")).agg(F.sum("n").alias("fullness"))
    candidates = checkpointed(firsts.join(fullness, "doc_id").select("doc_id", "size", "bits", "fullness"))
    sets = checkpointed(shingle_sets(documents.join(candidates.select("doc_id"), "doc_id", "left_semi")))
    order = F.struct(-F.col("fullness"), F.xxhash64("doc_id")).alias("order")
    known = candidates.select(F.col("doc_id").alias("doc"), F.struct(order, "doc_id", "size", "bits").alias("me"))
    labels = known.select("doc", F.col("doc").alias("class"))

    tried: list[DataFrame] = []
    precision: dict[str, int] = {}
    spread = 2 * documents.sparkSession.sparkContext.defaultParallelism
    leaders = 0  # per bucket; in the first pass each document meets only the foremost leader of all its buckets
    while True:
        members = waiting.join(labels, "doc")
        several = members.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
        members = checkpointed(members.join(several.select("key"), "key", "left_semi"))
        if members.isEmpty():
            break
        if leaders == 1:  # from here on, most pairs are close to the limit
            left = sets.join(members.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi")
            # Little data but much work, so it is spread over the cluster whatever its size.
            finer = fine_sketches(left.repartition(spread)).select(F.col("doc_id").alias("doc"), F.col("bits").alias("finer"))
            known = checkpointed(known.join(finer, "doc").select("doc", F.col("me").withField("bits", F.col("finer")).alias("me")))
            precision = {"registers": FINE, "planes": 1}
        members = members.join(known, "doc")
        if leaders:
            place = F.row_number().over(Window.partitionBy("key").orderBy("me.order", "doc"))
            ranked = checkpointed(members.select("key", "doc", "class", "me", place.alias("place")))
            members = ranked.repartition(spread)
            lead = ranked.where(F.col("place") <= leaders).select("key", F.col("class").alias("other"), F.col("me").alias("lead"))
            waiting = ranked.where(F.col("place") > leaders).select("key", "doc")
        else:
            lead = members.groupBy("key").agg(F.min(F.struct("me", "class")).alias("first"))
            lead = lead.select("key", F.col("first.class").alias("other"), F.col("first.me").alias("lead"))
        met = members.join(lead, "key").where((F.col("class") != F.col("other")) & promising("me", "lead", similarity, **precision))
        if not leaders:
            met = met.groupBy("doc").agg(F.min("lead").alias("lead"))
        pairs = met.select(F.least("doc", "lead.doc_id").alias("a"), F.greatest("doc", "lead.doc_id").alias("b")).distinct()
        if tried:
            pairs = pairs.join(reduce(DataFrame.union, tried), ["a", "b"], "left_anti")
        tried.append(checkpointed(pairs))
        labels = joined_classes(labels, links(tried[-1], sets, similarity))
        leaders = max(1, 64 * leaders)

    groups = copies.join(labels, "doc", "left").select("digest", F.coalesce("class", "doc").alias("class"))
    found = read.select("doc_id", "digest").join(groups, "digest")
    smallest = found.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return found.join(smallest, "class").select("doc_id", "class_id")
