"""Distributed helpers against brute force on small rows the test builds."""

from __future__ import annotations

import random
from decimal import Decimal as D
from fractions import Fraction

from pyspark.sql import Window
from pyspark.sql import functions as F

from churnkit.functions.numeric import ratio_round_half_away
from churnkit.functions.quantiles import Quantile, exact_percentiles
from churnkit.functions.ranking import dense_ranks, row_numbers


def brute_percentile(values, p: Fraction):
    v = sorted(values)
    if not v:
        return None
    h = p * (len(v) - 1)
    lo = int(h)
    hi = min(lo + 1, len(v) - 1) if h != lo else lo
    return Fraction(v[lo]) + (h - lo) * (Fraction(v[hi]) - Fraction(v[lo]))


def test_exact_percentiles_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g in ("a", "b", "c"):
        n = {"a": 1, "b": 57, "c": 3000}[g]
        for _ in range(n):
            # Many ties and a few negatives, as money with two decimals.
            rows.append((g, D(rng.choice([0, 1, 1, 2, 3, 5, 8]) * 100 + rng.randint(-50, 5000)) / 100))
    rows.append(("b", None))
    df = spark.createDataFrame(rows, "g string, v decimal(18,2)")
    qs = [Quantile("p50", F.col("v"), D("0.5")), Quantile("p95", F.col("v"), D("0.95")), Quantile("p99", F.col("v"), D("0.99"))]
    for partitions in (1, 7):
        got = {r["g"]: r for r in exact_percentiles(df.repartition(partitions), qs, ["g"]).collect()}
        for g in ("a", "b", "c"):
            vals = [Fraction(str(v)) for gg, v in rows if gg == g and v is not None]
            for name, p in (("p50", Fraction(1, 2)), ("p95", Fraction(95, 100)), ("p99", Fraction(99, 100))):
                assert Fraction(str(got[g][name])) == brute_percentile(vals, p), (g, name, partitions)


def test_global_percentile_of_empty_input_is_one_null_row(spark):
    df = spark.createDataFrame([], "v long")
    rows = exact_percentiles(df, [Quantile("p", F.col("v"), D("0.95"))]).collect()
    assert len(rows) == 1 and rows[0]["p"] is None


def test_row_numbers_equal_plain_window(spark):
    rng = random.Random(3)
    rows = [(f"u{i:04d}", rng.choice(["x", "y", "z"]), rng.choice([None, 1.0, 2.0, 2.0, 3.5, 10.0])) for i in range(700)]
    df = spark.createDataFrame(rows, "id string, seg string, score double")
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    got = row_numbers(df, order, "rn", num_partitions=5)
    got = row_numbers(got, order, "rn_seg", partition_by=["seg"], num_partitions=3)
    want = df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).withColumn(
        "rn_seg", F.row_number().over(Window.partitionBy("seg").orderBy(*order))
    )
    assert sorted(map(tuple, got.select("id", "rn", "rn_seg").collect())) == sorted(
        map(tuple, want.select("id", "rn", "rn_seg").collect())
    )


def test_dense_ranks_equal_plain_window(spark):
    rows = [(f"u{i}", float(i % 7)) for i in range(60)]
    df = spark.createDataFrame(rows, "id string, revenue double")
    got = dense_ranks(df, "revenue", "r", num_partitions=4)
    want = df.withColumn("r", F.dense_rank().over(Window.orderBy(F.col("revenue").desc())))
    assert sorted(map(tuple, got.select("id", "r").collect())) == sorted(map(tuple, want.select("id", "r").collect()))


def test_ratio_rounding_is_half_away_from_zero(spark):
    cases = [(1, 2), (-1, 2), (3, 2), (-3, 2), (5, 4), (7, 3), (-7, 3), (0, 5), (1, 0), (25, 10), (-25, 10), (2, -4)]
    df = spark.createDataFrame(cases, "n long, d long")
    got = [r[0] for r in df.select(ratio_round_half_away(F.col("n"), F.col("d"))).collect()]
    want = []
    for n, d in cases:
        if d == 0:
            want.append(None)
            continue
        q = Fraction(n, d)
        mag = int(abs(q) + Fraction(1, 2))
        want.append(D(-mag if q < 0 else mag))
    assert got == want


def test_weighted_percentiles_equal_expanded_rows(spark):
    rng = random.Random(11)
    hist = {}
    for g in ("d1", "d2"):
        for _ in range(400):
            v = D(rng.choice(["0.5", "1.25", "3", "3", "30000", "-2", "0"])) + D(rng.randint(0, 999)) / 1000
            hist[(g, v)] = hist.get((g, v), 0) + rng.randint(1, 5)
    rows = [(g, v, c) for (g, v), c in hist.items()]
    df = spark.createDataFrame(rows, "g string, v decimal(18,3), c long")
    qs = [Quantile("p50", F.col("v"), D("0.5")), Quantile("p95", F.col("v"), D("0.95"))]
    got = {r["g"]: r for r in exact_percentiles(df, qs, ["g"], weight=F.col("c")).collect()}
    for g in ("d1", "d2"):
        expanded = [Fraction(str(v)) for (gg, v, c) in rows if gg == g for _ in range(c)]
        for name, p in (("p50", Fraction(1, 2)), ("p95", Fraction(95, 100))):
            assert Fraction(str(got[g][name])) == brute_percentile(expanded, p), (g, name)


def test_rows_of_a_null_group_are_numbered_too(spark):
    from churnkit.functions.ranking import global_and_group_row_numbers, row_numbers

    df = spark.createDataFrame([(1, "a"), (2, None), (3, None)], "id int, g string")
    assert sorted(r["n"] for r in row_numbers(df, [F.col("id")], "n", ["g"]).collect()) == [1, 1, 2]
    both = global_and_group_row_numbers(df, [F.col("id")], "n", "g", "k").collect()
    assert sorted((r["n"], r["k"]) for r in both) == [(1, 1), (2, 1), (3, 2)]
