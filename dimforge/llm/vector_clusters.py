"""Exact k-means over whole-number vectors, computed on dictionary codes.

Components are scaled and rounded down once, so all later arithmetic is on
whole numbers and the outcome does not depend on partitions or their order.
Each batch of vectors is stored as dictionaries: the distinct subvectors of a
block of dimensions, and one code per vector and block. In every round the
distances of the distinct subvectors to the centroids are computed once, and a
vector's distance is the sum of those its codes point to. Neighbouring blocks
are joined where that leaves few distinct subvectors, so copies and vectors
with equal parts cost little; nothing is lost by the encoding.

A batch's dictionaries never leave its row, so rounds need no join and no
shuffle but for the sums: one row per cluster and dimension.

Defined results: vectors of another length, and those with a component that is
null, not finite or at least ``LARGEST`` once scaled, are left out; a repeated
row is a vector of its own; a null id counts as an empty one when the first
centroids are picked; with fewer vectors than clusters there are as many
clusters as vectors, and an empty table gives an empty result. Sums beyond the
range of a long are null.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import read_table, stored

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
#: Scaled components must be smaller, so that distances fit a long.
LARGEST = 2**27

#: A block's first dimension, its distinct subvectors, and a code per vector.
Block = tuple[int, np.ndarray, np.ndarray]


def whole_vectors(vectors: pa.ListArray, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Scaled, rounded-down vectors, and the places of the rows they are from."""
    sized = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(vectors), dimensions), False).to_numpy(zero_copy_only=False))
    values = vectors.take(pa.array(sized)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    scaled = values.reshape(-1, dimensions) * scale
    fits = (np.abs(scaled) < LARGEST).all(axis=1)
    return np.floor(scaled[fits]).astype(np.int64), sized[fits]


def dictionaries(vectors: np.ndarray) -> list[Block]:
    """Encode the vectors; blocks grow while at most half as many subvectors as vectors are distinct."""
    blocks: list[Block] = []
    for d in range(vectors.shape[1]):
        distinct, codes = np.unique(vectors[:, d], return_inverse=True)
        blocks.append((d, distinct[:, None], codes))
    joined = True
    while joined:
        joined, left, blocks = False, blocks, []
        for first, second in zip(left[::2], [*left[1::2], None], strict=False):
            if second is not None:
                pairs, codes = np.unique(first[2] * len(second[1]) + second[2], return_inverse=True)
                if 2 * len(pairs) <= len(codes):
                    one, two = np.divmod(pairs, len(second[1]))
                    blocks.append((first[0], np.hstack([first[1][one], second[1][two]]), codes))
                    joined = True
                    continue
            blocks += [first] if second is None else [first, second]
    return blocks


def nearest(blocks: list[Block], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, the smaller of equals, and the squared distance."""
    distances = np.zeros((len(blocks[0][2]), len(centroids)), np.int64)
    for first, distinct, codes in blocks:
        apart = distinct[:, None, :] - centroids[None, :, first : first + distinct.shape[1]]
        distances += (apart * apart).sum(axis=2)[codes]
    return distances.argmin(axis=1), distances.min(axis=1)


def cluster_sums(blocks: list[Block], clusters: np.ndarray, count: int) -> np.ndarray:
    """Sum of the vectors of each cluster, from how often it has each code."""
    sums = []
    for _, distinct, codes in blocks:
        often = np.bincount(clusters * len(distinct) + codes, minlength=count * len(distinct))
        sums.append(often.reshape(count, -1) @ distinct)
    return np.hstack(sums)


def encode_vectors(vectors: DataFrame, id: str, vector: str, dimensions: int, scale: int) -> DataFrame:
    """One row per batch: its ids, and per block the distinct subvectors and codes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, rows = whole_vectors(batch.column(1), dimensions, scale)
            if not len(whole):
                continue
            blocks = dictionaries(whole)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), batch.column(0).take(pa.array(rows))),
                    pa.array([[b[0] for b in blocks]], pa.list_(pa.int32())),
                    pa.array([[b[1].shape[1] for b in blocks]], pa.list_(pa.int32())),
                    pa.array([[b[1].astype("<i4").tobytes() for b in blocks]], pa.list_(pa.binary())),
                    pa.array([[b[2].astype("<u4").tobytes() for b in blocks]], pa.list_(pa.binary())),
                ],
                names=["ids", "first", "width", "distinct", "codes"],
            )

    kind = dict(vectors.dtypes)[id]
    return vectors.select(id, vector).mapInArrow(
        encode, f"ids array<{kind}>, first array<int>, width array<int>, distinct array<binary>, codes array<binary>"
    )


def batches_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[Block]]]:
    """Ids and blocks of every stored batch of vectors."""
    for batch in batches:
        for i in range(batch.num_rows):
            ids, first, width, distinct, codes = (batch.column(c)[i].values for c in range(5))
            yield ids, [
                (f, np.frombuffer(d, "<i4").reshape(-1, w).astype(np.int64), np.frombuffer(c, "<u4").astype(np.int64))
                for f, w, d, c in zip(*(x.to_pylist() for x in (first, width, distinct, codes)), strict=True)
            ]


def first_centroids(vectors: DataFrame, id: str, vector: str, dimensions: int, scale: int, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; equal ids go by their vectors."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    small = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))), 256)
    picked = vectors.where(small & (F.size(vector) == dimensions)).select(name.alias("name"), whole.alias("whole")).orderBy("name", "whole").limit(clusters)
    return np.array([r["whole"] for r in picked.collect()], np.int64).reshape(-1, dimensions)


def cluster_vectors(
    vectors: DataFrame, id: str, vector: str, *, dimensions: int = DIMENSIONS, clusters: int = CLUSTERS,
    rounds: int = ROUNDS, scale: int = SCALE, seed: int = 3,
) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to a cluster; return ``id``, ``cluster``, ``distance`` and the centroids.

    Each round assigns all vectors to the nearest centroid by squared distance
    and moves every centroid that has vectors to their mean, rounded down.
    """
    centroids = first_centroids(vectors, id, vector, dimensions, scale, clusters, seed)
    encoded = stored(encode_vectors(vectors, id, vector, dimensions, scale), "vector-codes")

    def totals(centroids: np.ndarray) -> DataFrame:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for _, blocks in batches_of_blocks(batches):
                assigned, _ = nearest(blocks, centroids)
                sums += cluster_sums(blocks, assigned, len(centroids))
                sizes += np.bincount(assigned, minlength=len(centroids))
            cluster, dimension = np.indices(sums.shape)
            columns = [cluster.ravel(), dimension.ravel(), sums.ravel(), np.repeat(sizes, dimensions)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["cluster", "dimension", "total", "n"])

        return encoded.mapInArrow(add_up, "cluster long, dimension long, total long, n long")

    for _ in range(rounds if len(centroids) else 0):
        exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
        # One row per cluster and dimension.
        moved = totals(centroids).groupBy("cluster", "dimension").agg(exact("total"), exact("n")).where("n > 0").collect()
        centroids = centroids.copy()
        for r in moved:
            centroids[r["cluster"], r["dimension"]] = int(r["total"]) // int(r["n"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, blocks in batches_of_blocks(batches):
            cluster, distance = nearest(blocks, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], names=[id, "cluster", "distance"])

    kind = dict(vectors.dtypes)[id]
    return encoded.mapInArrow(assign, f"`{id}` {kind}, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with the clusters' inertia and centroids' hashes."""
    assigned, centroids = cluster_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    inertia = {r["cluster"]: int(r["inertia"]) for r in sums}
    as_long = lambda x: x if x < 2**63 else None
    rows = [
        (k, as_long(v), as_long(sum(inertia.values())), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
        for k, v in inertia.items()
    ]
    # At most one row per cluster.
    known = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", *known.columns[1:])
