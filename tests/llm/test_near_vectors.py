"""Links between embeddings against all pairs."""

import numpy as np
import pytest

from churnkit.llm import near_vectors

SCHEMA = "vec_id long, embedding array<float>, digest string, n_links string"


def all_pairs(vectors, similarity=0.9):
    """Number of links and smallest reachable id per vector, by comparing every pair."""
    ids = np.array([i for i, _ in vectors])
    units = np.array([v for _, v in vectors], np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= similarity
    np.fill_diagonal(linked, False)
    smallest = ids.copy()
    while True:
        lower = np.minimum(smallest, np.where(linked, smallest[None], ids.max()).min(axis=1))
        if (lower == smallest).all():
            return {int(i): (int(n), int(s)) for i, n, s in zip(ids, linked.sum(axis=1), smallest)}
        smallest = lower


def made_up(rng, n, groups, size, spread):
    """Random directions, of which ``groups`` have ``size`` neighbours each."""
    points = rng.standard_normal((n, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    for g in range(groups):
        points[g * size : (g + 1) * size] = points[g * size] + spread * rng.standard_normal((size, 64)) / 8
    return [(int(i) * 3 + 1, v.tolist()) for i, v in zip(rng.permutation(n), points)]


def run(spark, vectors, **options):
    rows = spark.createDataFrame([(i, v, "x", "y") for i, v in vectors], SCHEMA).repartition(5)
    found = near_vectors.linked_vectors(rows, **options)
    assert found.columns == ["vec_id", "n_links", "component_id"]
    return found.collect()


def test_tight_groups_are_found_whole(spark):
    """Near copies with similarities well above the threshold, one group far larger than a task's part."""
    vectors = made_up(np.random.default_rng(1), 1500, 4, 300, 0.2)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in run(spark, vectors, part=64)}
    assert found == all_pairs(vectors)


def test_most_links_near_the_threshold_are_found(spark):
    vectors = made_up(np.random.default_rng(2), 3000, 300, 5, 0.33)
    expected = all_pairs(vectors)
    found = {r["vec_id"]: r["n_links"] for r in run(spark, vectors)}
    assert all(n <= expected[i][0] for i, n in found.items())
    links = sum(n for n, _ in expected.values())
    assert links > 1000 and sum(found.values()) >= 0.97 * links


def test_odd_vectors_link_with_nothing(spark):
    same = [1.0] + [0.0] * 7
    odd = [None, [], [0.0] * 8, [None] + same[1:], [float("nan")] + same[1:], [float("inf")] + same[1:], same[:4]]
    vectors = list(enumerate(odd)) + [(2**60 + i, same) for i in range(3)] + [(50, [3.0] + same[1:]), (51, same), (51, same)]
    found = sorted(tuple(r) for r in run(spark, vectors))
    assert found[:7] == [(i, 0, i) for i in range(7)]
    assert found[7:] == [(50, 5, 50), (51, 5, 50), (51, 5, 50), *[(2**60 + i, 5, 50) for i in range(3)]]


def test_empty_and_unusable_tables(spark):
    assert run(spark, []) == []
    assert [tuple(r) for r in run(spark, [(7, None)])] == [(7, 0, 7)]


@pytest.mark.parametrize("size", [1, 8, 30])
def test_codes_never_rule_out_a_link(size):
    """The distance by lookup is off by no more than the stored vector's distance from its code."""
    rng = np.random.default_rng(3)
    points = near_vectors.units(rng.standard_normal((500, size)))
    index = near_vectors.VectorIndex.learn(points, 10, 0.9)
    home = index.visited(points)[:, 0]
    for place in np.unique(home):
        inside = points[home == place]
        codes, off = index.encode(inside, home[home == place])
        real = np.linalg.norm(points[:50, None] - inside[None], axis=2)
        assert (index.distances(points[:50], place, codes) <= real + off + 1e-3).all()
