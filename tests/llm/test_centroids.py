"""Clustering with loosened bounds against plain k-means on small random vectors."""

import hashlib

import numpy as np
import pytest

from wardstat.llm import centroids as own

VECTORS = "vec_id long, embedding array<float>, cluster string, squared string"


def plain(rows, clusters, rounds, width):
    kept = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v in rows if v and len(v) == width and all(x is not None and np.isfinite(x) for x in v)]
    key = lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest()
    centres = [v for _, v in sorted((r for r in kept if r[0] is not None), key=lambda r: (key(r), r[1]))[:clusters]]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda: [min(range(len(centres)), key=lambda c: (away(v, centres[c]), c)) for _, v in kept]
    for _ in range(rounds):
        at = nearest()
        for c in set(at):
            members = [v for (_, v), a in zip(kept, at) if a == c]
            centres[c] = [sum(x) // len(members) for x in zip(*members)]
    at = nearest()
    distance = [away(v, centres[a]) for (_, v), a in zip(kept, at)]
    inertia = {c: sum(d for d, a in zip(distance, at) if a == c) for c in at}
    sha = {c: hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest() for c in at}
    return [(i, a, d, inertia[a], sum(distance), sha[a]) for (i, _), a, d in zip(kept, at, distance)]


@pytest.mark.parametrize("clusters", [1, 7, 500])
def test_clusters_equal_plain_k_means(spark, clusters):
    rng = np.random.default_rng(clusters)
    around = rng.normal(size=(6, 4))
    rows = [(n, (around[n % 6] + rng.normal(scale=0.4, size=4)).tolist()) for n in range(300)]
    # Odd rows: copies, ties, and vectors that take no part.
    rows += [(n, rows[0][1]) for n in range(300, 400)] + [rows[5], (None, [0.5, 0.5, 0.5, 0.5])]
    rows += [(900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 1.0, 1.0]), (904, [1.0, float("nan"), 1.0, 1.0]), (905, [float("inf"), 1.0, 1.0, 1.0])]
    table = spark.createDataFrame([(i, v, "c", "s") for i, v in rows], VECTORS).repartition(3)
    found = own.cluster_vectors(table, clusters=clusters, rounds=3, seed=2, width=4)
    order = lambda r: (r[0] is not None, r[0] or 0)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(plain(rows, clusters, 3, 4), key=order)


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, None, "c", "s")], VECTORS)
    assert own.cluster_vectors(table, clusters=3, rounds=2, seed=2, width=4).count() == 0


def test_loss_is_safe_and_less_than_the_way():
    rng = np.random.default_rng(1)
    before = rng.normal(size=(20, 5)) * 100
    after = before + rng.normal(size=(20, 5)) * 10
    after[3] = before[3]
    radii = np.linspace(0, 150, 20)
    loss = own.loosening(before, after, radii)
    way = np.linalg.norm(after - before, axis=1)
    for i, radius in enumerate(radii):
        points = rng.normal(size=(3000, 5))
        points = before[i] + points / np.linalg.norm(points, axis=1, keepdims=True) * radius * rng.random((3000, 1)) ** 0.2
        nearer = np.linalg.norm(points[:, None] - before, axis=2) - np.linalg.norm(points[:, None] - after, axis=2)
        assert np.delete(nearer, i, axis=1).max() <= loss[i] + 1e-9
    assert (loss <= way.max() + 2 * own.SLACK).all() and loss[:5].mean() < way.max() * 0.99


def test_settled_vectors_skip_the_scan():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, 8)) * 1000
    vectors = np.floor(np.repeat(centres, 50, axis=0) + rng.normal(size=(250, 8)) * 10)
    cluster, lower = np.zeros(250, np.int64), np.full(250, -np.inf)
    assert own.assign(vectors, cluster, lower, centres)[1] == 250
    lower -= own.loosening(centres, centres + 1, np.full(5, 100.0))[cluster]
    assert own.assign(vectors, cluster, lower, centres + 1)[1] == 0
