"""Importance resampling against a plain calculation over made-up documents."""

import math
import random
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from churnkit.llm import importance

SCHEMA = "doc_id long, text string, weight string"


def plain(documents, target, percent, seed, count=10_000, min_words=20):
    """The same draw with dictionaries and one sort."""
    found = lambda text: "".join(c if c.isalnum() or ord(c) > 127 else " " for c in (text or "").lower()).split()
    bucket = lambda word: crc32(word.encode()) % count
    s = Counter(bucket(w) for _, text in documents for w in found(text))
    t = Counter(bucket(w) for _, text in target for w in found(text))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + count) / ((s[b] + 1) * (t.total() + count))))
    rows = []
    for doc_id, text in documents:
        h = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(w)) for w in found(text))
        rows.append([doc_id, len(found(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    drawn = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(drawn[: len(drawn) * percent // 100])}
    return sorted((*r, ranks.get(r[0])) for r in rows)


def made_up(n, seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("lorem Ipsum dolor sit amet straße 42 naïve query plan".split()) + str(rng.choice(["", 1, 2, 3]))
    return [(i, rng.choice(["", "\n", "-- "]).join(word() + " " for _ in range(rng.randrange(60)))) for i in range(n)]


@pytest.mark.parametrize("few", [1, 7, 10_000])
def test_equals_a_plain_calculation(spark, few):
    documents = made_up(400, 1) + [(1000, None), (1001, ""), (2**60 + 1, "word " * 30_000)]
    target = made_up(20, 2)
    rows = spark.createDataFrame([(i, text, "clash") for i, text in documents], SCHEMA).repartition(7)
    found = importance.resample(rows, spark.createDataFrame(target, "item_id long, text string"), 30, 5, few=few)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(tuple(r) for r in found.collect()) == plain(documents, target, 30, 5)


def test_repeated_rows_and_missing_ids_are_drawn_one_by_one(spark):
    rows = [(1, "same words " * 20, "")] * 50 + [(None, "same words " * 20, "")] * 2 + [(2**60 + 1, None, "")]
    target = spark.createDataFrame([("other",)], "text string")
    found = importance.resample(spark.createDataFrame(rows, SCHEMA), target, 50, few=3).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 27))
    assert len(found) == 53 and {r["doc_id"] for r in found} == {1, None, 2**60 + 1}


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert importance.resample(nothing, nothing).count() == 0
    some = spark.createDataFrame([(1, "a b " * 20, "")], SCHEMA)
    assert importance.resample(some, nothing, 100).collect()[0]["rank"] == 1


def test_runs_of_words_are_joined_by_one_space():
    expected = [crc32(f) % 97 for f in (b"a", b"b", b"c", b"a b", b"b c")]
    assert importance.buckets("A, b\nC", 2, 97).tolist() == expected
