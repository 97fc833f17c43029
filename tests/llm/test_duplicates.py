"""Exact copies, shared lines and near-duplicates against brute force."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from churnkit.llm.exact_dedup import CopyIndex
from churnkit.llm.line_dedup import LineRuns, without_common_lines
from churnkit.llm.near_dedup import near_duplicates, prob_minhash
from churnkit.llm.words import words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [(1, None), (2, ""), (3, "A b"), (4, "a B"), (5, "É"), (6, "é"), (7, "a b "), (8, "x" * 100_000), (9, "X" * 100_000)]


def copies(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    return {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }


@pytest.mark.parametrize("bits", [256, 8])  # eight bits make different texts meet under one digest
def test_exact_copies_over_several_deliveries(spark, documents, tmp_path, bits):
    source = f"file://{tmp_path}/documents"
    rows = ODD + [(10 + i, f"text {i % 37}") for i in range(300)]
    documents(rows[:100]).repartition(3).write.parquet(source)
    index = CopyIndex(spark, source, bits=bits, files_per_batch=2)
    index.update()
    assert {tuple(r) for r in index.decisions().collect()} == copies(rows[:100])
    documents(rows[100:]).write.mode("append").parquet(source)
    later = CopyIndex(spark, source, index.folder, bits=bits)
    later.update()
    assert {tuple(r) for r in later.decisions().collect()} == copies(rows)


def test_exact_copies_in_files_with_old_times(spark, documents, tmp_path):
    source = tmp_path / "documents"
    documents([(1, "same")]).coalesce(1).write.parquet(f"file://{source}")
    index = CopyIndex(spark, f"file://{source}")
    index.update()
    before = set(source.glob("*.parquet"))
    documents([(2, "same")]).coalesce(1).write.mode("append").parquet(f"file://{source}")
    for file in set(source.glob("*.parquet")) - before:
        os.utime(file, (1_000_000_000, 1_000_000_000))
    index.update()
    assert {tuple(r) for r in index.decisions().collect()} == copies([(1, "same"), (2, "same")])


def test_lines_shared_by_enough_documents_go_everywhere(spark, documents):
    texts = [f"own {i}\n  Shared LINE \t\n\nshared line" + ("\nrare" if i < 3 else "") for i in range(5)]
    rows = list(enumerate(texts)) + [(10, None), (11, ""), (12, "\n"), (13, "É\né"), (13, "É\né"), (14, "rare\n" * 2000)]
    runs = LineRuns(spark, fan_out=2)
    for i in range(3):
        runs.add(documents(rows[i::3]))
    assert [level for level, _ in runs.runs] == [1, 0]
    holders = Counter(key for _, t in rows for key in {x.strip(" \t\n\x0b\f\r").translate(LOWER) for x in (t or "").split("\n")})
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keys = [x.strip(" \t\n\x0b\f\r").translate(LOWER) for x in lines]
        kept = [x for x, key in zip(lines, keys) if not key or holders[key] < 4]
        expected.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    again = LineRuns(spark, runs.folder)
    out = without_common_lines(documents(rows), again, min_documents=4)
    assert sorted(tuple(r) for r in out.select("doc_id", "text", "n_lines", "n_dropped").collect()) == sorted(expected)


def test_many_shared_lines_and_clashing_columns(spark):
    """Time grows with the lines; columns named like the job's own don't disturb it."""
    text = "\n".join(f"line {i}" for i in range(40_000))
    rows = [(i, text + f"\nown {i}", "kept", -1, -1) for i in range(10)] + [(10, "line 1\nalone", "kept", -1, -1), (10, "other\nline 2", "kept", -1, -1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, _doc string, n_lines int, hash int")
    runs = LineRuns(spark)
    runs.add(table)
    out = without_common_lines(table, runs)
    assert out.columns == ["doc_id", "text", "_doc", "hash", "n_lines", "n_dropped"]
    expected = [(i, f"own {i}", "kept", -1, 40_001, 40_000) for i in range(10)] + [(10, "alone", "kept", -1, 2, 1), (10, "other", "kept", -1, 2, 1)]
    assert sorted(map(tuple, out.collect())) == expected
    nothing = table.limit(0)
    assert without_common_lines(nothing, runs).count() == 0


def jaccard(a, b):
    def five(text):
        w = words(text)
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}

    return len(five(a) & five(b)) / len(five(a) | five(b))


def test_near_duplicates_form_the_classes_that_all_pairs_would(documents):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = []
    for group in range(12):  # copies of copies: the ends of a chain are no longer alike
        base = list(rng.choice(vocabulary, 120))
        for _ in range(1 + 3 * group):
            base = list(base)
            base[rng.integers(120)] = "changed"
            rows.append((len(rows), " ".join(base)))
    passage = " ".join(rng.choice(vocabulary, 60))
    rows += [(1000 + i, passage + " " + " ".join(rng.choice(vocabulary, 60))) for i in range(40)]
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for (a, x), (b, y) in combinations(rows, 2):
        if jaccard(x, y) >= 0.8:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(documents(rows)).collect()}
    assert found == {i: root(i) for i in parent}


def test_near_duplicates_are_found_where_a_copy_repeats_a_passage(documents):
    rows = []
    for i in range(0, 40, 2):
        base = " ".join(f"w{i}x{k}" for k in range(304))
        passage = " ".join(f"p{i}x{k}" for k in range(56))
        rows += [(i, base), (i + 1, " ".join([base] + [passage] * 10))]
    assert jaccard(rows[0][1], rows[1][1]) >= 0.8
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(documents(rows)).collect()}
    assert found == {i: i // 2 * 2 for i, _ in rows}


def test_near_duplicates_of_odd_rows(documents):
    rows = [(5, None), (3, ""), (4, "?!"), (6, "one two"), (7, "One, two."), (8, "one"), (9, "a b " * 20_000), (2, "a b " * 20_001)]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(documents(rows)).collect()}
    assert found == {5: 3, 3: 3, 4: 4, 6: 6, 7: 6, 8: 8, 9: 2, 2: 2}
    assert near_duplicates(documents([])).count() == 0


def test_sketches_agree_as_often_as_the_weighted_sets_are_alike():
    rng = np.random.default_rng(2)
    element = np.unique(rng.integers(1, 1 << 63, 300).astype(np.uint64))
    x, y = rng.random(300) * (rng.random(300) < 0.8), rng.random(300) * (rng.random(300) < 0.8)
    sketch = prob_minhash([(element[w > 0], w[w > 0]) for w in (x, y)], 20_000)
    both = (x > 0) & (y > 0)
    expected = sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in np.flatnonzero(both))
    assert (sketch[0] == sketch[1]).mean() == pytest.approx(expected, abs=0.02)
