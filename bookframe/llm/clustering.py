"""Centroid clustering of vectors on a grid of whole numbers.

Components are rounded down to multiples of ``1 / SCALE``, so neighbouring
components take few distinct pairs of values.  Vectors are stored in chunks, each
with one dictionary per pair of dimensions that lists the pairs of values found
there, and every vector as its 32 codes.  Nothing is lost by that.  A round works
out the exact squared distance from each dictionary entry to each centroid once,
and a vector's distance is the sum over its codes.  Only counts and sums of a
chunk's clusters are shuffled, and only the centroids reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure, materialize

SCALE = 64
BLOCK = 2  # dimensions that share a dictionary

CHUNK = "vec_ids array<long>, codes array<int>, entries array<long>, sizes array<int>"

# Squared distances between components below this fit into 64 bits, for up to 128 dimensions.
LARGEST = 1 << 27


def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each batch of ``vec_id`` and ``vector`` as one row: its dictionaries, one
    after the other in ``entries``, their ``sizes``, and the vectors' codes."""
    for batch in batches:
        if not len(batch):
            continue
        grid = np.floor(np.stack(batch["vector"].to_numpy()).astype(np.float64) * SCALE)
        if np.abs(grid).max(initial=0) >= LARGEST:
            raise ValueError(f"a component is {LARGEST // SCALE} or more; distances would not fit into 64 bits")
        grid = grid.astype(np.int64)
        codes, entries = [], []
        for at in range(0, grid.shape[1], BLOCK):
            found, code = np.unique(grid[:, at:at + BLOCK], axis=0, return_inverse=True)
            entries.append(found)
            codes.append(code.reshape(-1))
        yield pd.DataFrame({"vec_ids": [batch["vec_id"].tolist()], "codes": [np.stack(codes, axis=1).ravel()],
                            "entries": [np.concatenate([e.ravel() for e in entries])], "sizes": [[len(e) for e in entries]]})


def dictionaries(chunk, dims: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First dimension, dictionary and every vector's code, for each block of a chunk."""
    codes = np.asarray(chunk.codes).reshape(len(chunk.vec_ids), -1)
    start = 0
    for i, size in enumerate(chunk.sizes):
        width = min(BLOCK, dims - i * BLOCK)
        yield i * BLOCK, np.asarray(chunk.entries[start:start + size * width]).reshape(size, width), codes[:, i]
        start += size * width


def nearest(chunk, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The closest centroid of every vector, the first on ties, and its squared distance."""
    total = np.zeros((len(chunk.vec_ids), len(centroids)), np.int64)
    for at, entries, codes in dictionaries(chunk, centroids.shape[1]):
        gaps = entries[:, None, :] - centroids[None, :, at:at + BLOCK]
        total += (gaps * gaps).sum(axis=2)[codes]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def cluster_sums(chunks: DataFrame, centroids: np.ndarray) -> dict[int, np.ndarray]:
    """For every cluster that is nearest to a vector, the count of its vectors and
    then the sum of each component."""
    k, dims = centroids.shape

    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((k, dims + 1), np.int64)
        for batch in batches:
            for chunk in batch.itertuples():
                cluster, _ = nearest(chunk, centroids)
                sums[:, 0] += np.bincount(cluster, minlength=k)
                for at, entries, codes in dictionaries(chunk, dims):
                    times = np.bincount(cluster * len(entries) + codes, minlength=k * len(entries)).reshape(k, -1)
                    sums[:, at + 1:at + 1 + entries.shape[1]] += times @ entries
        used = np.flatnonzero(sums[:, 0])
        yield pd.DataFrame({"cluster": np.repeat(used, dims + 1), "place": np.tile(np.arange(dims + 1), len(used)),
                            "part": sums[used].ravel()})

    found: dict[int, np.ndarray] = {}
    parts = chunks.mapInPandas(kernel, "cluster int, place int, part long")
    for cluster, place, total in parts.groupBy("cluster", "place").agg(F.sum("part")).collect():
        found.setdefault(cluster, np.zeros(dims + 1, np.int64))[place] = total
    return found


def cluster_vectors(vectors: DataFrame, dims: int = 64, k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance`` (squared, in grid steps), the distance
    summed over the cluster (``cluster_inertia``) and over all (``inertia``), and
    ``centroid_sha256``, a digest of the cluster's centroid.

    ``vectors`` has ``vec_id`` and ``vector``; vectors that are null, have another
    length than ``dims``, or hold a null or non-finite component are left out.
    The first centroids are the ``k`` vectors whose ids have the least seeded hash,
    or all when there are fewer.  Repeated rows are clustered each; a vector without
    an id is clustered but never a first centroid.  Without vectors there are no rows."""
    value = F.col("vector")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", "vector").where((F.size(value) == dims) & finite)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.where(F.col("vec_id").isNotNull()).orderBy(order, "vector").limit(k).select("vector").collect()
    centroids = np.floor(np.array([r[0] for r in first], np.float64).reshape(-1, dims) * SCALE).astype(np.int64)
    if not len(centroids):
        centroids = np.zeros((1, dims), np.int64)
    chunks = materialize(kept.mapInPandas(encode, CHUNK))
    for _ in range(rounds):
        for cluster, sums in cluster_sums(chunks, centroids).items():
            centroids[cluster] = sums[1:] // sums[0]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk in batch.itertuples():
                cluster, distance = nearest(chunk, centroids)
                yield pd.DataFrame({"vec_id": pd.array(chunk.vec_ids, "Int64"), "cluster": cluster, "distance": distance})

    assigned = materialize(chunks.mapInPandas(assign, "vec_id long, cluster int, distance long"))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = vectors.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), digest[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of the corpus's embeddings."""
    configure(spark)
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    return cluster_vectors(table.select("vec_id", F.col("embedding").alias("vector")))
