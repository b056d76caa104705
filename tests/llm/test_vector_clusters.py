"""Clusters of vectors against plain k-means on whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from dimforge.llm import vector_clusters


def plain_clusters(rows, size, count, rounds, scale):
    usable = lambda v: v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    kept = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v in rows if usable(v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in start[:count]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    assign = lambda: [min((apart(v, c), k) for k, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        nearest = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, nearest, strict=True) if c == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return sorted((i, k, d) for (i, _), (d, k) in zip(kept, assign(), strict=True)), centroids


def test_clusters_equal_plain_k_means(table):
    rnd = random.Random(4)
    vector = lambda: [rnd.gauss(rnd.choice((-1, 1)), 0.3) for _ in range(5)]
    rows = [(i, vector()) for i in range(300)] + [(i, [0.5] * 5) for i in range(300, 360)] + [(7, vector()), (7, vector())]
    rows += [(900, None), (901, []), (902, [0.1] * 4), (903, [0.1, None, 0.1, 0.1, 0.1]), (904, [float("nan")] * 5), (905, [float("-inf")] * 5)]
    vectors = table(rows, "vec_id long, embedding array<float>")
    for few in (rows, rows[:3], rows[-3:]):
        vectors = table(few, "vec_id long, embedding array<float>", f"rows-{len(few)}-{few[0][0]}")
        got, centroids = vector_clusters.cluster_vectors(vectors, "vec_id", "embedding", dimensions=5, clusters=4, rounds=3, scale=100)
        want, expected = plain_clusters(few, 5, 4, 3, 100)
        assert sorted(map(tuple, got.collect())) == want and centroids.tolist() == expected


def test_dictionaries_lose_nothing():
    rnd = np.random.default_rng(1)
    for high in (2, 40, 10_000):
        vectors = np.repeat(rnd.integers(-high, high, (100, 7)), rnd.integers(1, 5, 100), axis=0)
        back = np.zeros_like(vectors)
        for first, distinct, codes in vector_clusters.dictionaries(vectors):
            back[:, first : first + distinct.shape[1]] = distinct[codes]
        assert (back == vectors).all()


def test_digests_of_the_report(spark, table, tmp_path):
    rows = [(i, [0.25 * (i % 3)] * 64) for i in range(30)]
    table(rows, "vec_id long, embedding array<float>", "embeddings")
    got = {r["vec_id"]: r for r in vector_clusters.embedding_clusters(spark, str(tmp_path)).collect()}
    want, centroids = plain_clusters(rows, 64, 8, 10, 1024)
    for i, k, d in want:
        assert (got[i]["cluster"], got[i]["distance"]) == (k, d)
        assert got[i]["cluster_inertia"] == sum(x for _, c, x in want if c == k) and got[i]["inertia"] == sum(x for _, _, x in want)
        assert got[i]["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()
