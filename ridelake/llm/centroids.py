"""k-means clustering of embeddings in whole numbers, searched with a vantage-point tree over the centroids.

Each round the driver builds the tree from the current centroids and broadcasts it.
A node holds one centroid and how far from it the nearest and the farthest centroid of
each branch lie, which bounds a vector's distance to that branch.  Every vector
visits its most promising branch first and stops when no branch can hold a centroid
as near as its best.  Distances are whole numbers, so equal ones are seen as equal
and results do not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import cut

# Scaled components stay within this, so that squared distances over up to 64 components fit a long.
_LARGEST = 1 << 27


@dataclass
class Node:
    """Centroids compared at this node, and its branches as ``(nearest, farthest, node number)`` from the first of them."""

    centroids: np.ndarray
    branches: list[tuple[float, float, int]]


def squared_distances(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to one centroid."""
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def build_tree(centroids: np.ndarray, leaf: int = 4) -> list[Node]:
    """Vantage-point tree over the centroids, its root first; a leaf holds at most ``leaf`` of them."""
    nodes: list[Node] = []

    def grow(members: np.ndarray) -> int:
        at = len(nodes)
        if len(members) <= leaf:
            nodes.append(Node(members, []))
            return at
        nodes.append(Node(members[:1], []))
        rest = members[1:]
        far = np.sqrt(squared_distances(centroids[rest], centroids[members[0]]).astype(float))
        ordered = np.argsort(far, kind="stable")
        for half in np.array_split(ordered, 2):
            nodes[at].branches.append((far[half].min(), far[half].max(), grow(rest[half])))
        return at

    grow(np.arange(len(centroids)))
    return nodes


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray, nodes: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """Number and exact squared distance of each vector's nearest centroid, the smaller number on a tie.

    ``bound`` holds, for every vector and node, the least distance that a centroid
    below that node can have, and infinity for nodes that are closed or unknown.
    """
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    number = np.full(len(vectors), len(centroids))
    bound = np.full((len(vectors), len(nodes)), np.inf)
    bound[:, 0] = 0
    open_rows = np.arange(len(vectors))
    while len(open_rows):
        chosen = bound[open_rows].argmin(axis=1)
        for at in np.unique(chosen):
            rows, node = open_rows[chosen == at], nodes[at]
            bound[rows, at] = np.inf
            for position, centroid in enumerate(node.centroids):
                squares = squared_distances(vectors[rows], centroids[centroid])
                if position == 0:
                    near = np.sqrt(squares.astype(float))
                better = (squares < best[rows]) | ((squares == best[rows]) & (centroid < number[rows]))
                best[rows[better]], number[rows[better]] = squares[better], centroid
            for low, high, child in node.branches:
                bound[rows, child] = np.maximum(0, np.maximum(low - near, near - high))
        # A branch that may hold an equally near centroid is still searched; the slack covers rounded roots.
        radius = np.sqrt(best[open_rows].astype(float))
        least = bound[open_rows].min(axis=1)
        open_rows = open_rows[np.isfinite(least) & (least <= radius + 1e-9 * (radius + least + 1))]
    return number, best


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """``id, vector`` in whole numbers of the rows with ``size`` components, none null or non-finite."""
    vector = F.col(vector_col)
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * scale, F.lit(float(_LARGEST))), F.lit(-float(_LARGEST)))).cast("int"))
    return rows.where((F.size(vector) == size) & ~bad).select(F.col(id_col).alias("id"), whole.alias("vector"))


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), size).astype(np.int64)


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 with the seed, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    picked = vectors.orderBy(digest, "vector").limit(clusters).collect()
    return np.array([row["vector"] for row in picked], np.int64)


def move_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floored mean of its nearest vectors; one without vectors stays.

    Every task adds up its own vectors, so one sum for each task and cluster is shuffled.
    """
    size = centroids.shape[1]
    tree = vectors.sparkSession.sparkContext.broadcast((centroids, build_tree(centroids)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(tree.value[0]), np.zeros(len(tree.value[0]), np.int64)
        for batch in batches:
            own = _matrix(batch, size)
            number, _ = nearest_centroids(own, *tree.value)
            np.add.at(sums, number, own)
            counts += np.bincount(number, minlength=len(counts))
        used = np.nonzero(counts)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         ["cluster", "n", "sums"])

    totals = (vectors.mapInArrow(add, "cluster long, n long, sums array<long>").groupBy("cluster")
              .agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(size)]))
    moved = centroids.copy()
    for row in totals.collect():  # one row for each cluster
        moved[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(size)]
    return moved


def cluster_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 16,
                    rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """``id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every row with a whole vector.

    Components are multiplied by ``scale`` and floored.  ``distance`` is squared, the
    inertias add it up over a cluster and over all rows, and the digest names a cluster's
    final centroid.  Vectors that are null, have another number of components or hold a
    null or non-finite one are left out.  Scaled components beyond 2**27 count as 2**27.
    Equal vectors, repeated rows and null ids stay rows of their own; with fewer
    vectors than ``clusters``, each starts a cluster, and an empty table gives an empty result.
    """
    vectors = cut(whole_vectors(rows, id_col, vector_col, size, scale))
    centroids = first_centroids(vectors, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = move_centroids(vectors, centroids)
    tree = rows.sparkSession.sparkContext.broadcast((centroids, build_tree(centroids)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, squares = nearest_centroids(_matrix(batch, size), *tree.value)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(number.astype(np.int32)), pa.array(squares)],
                                             ["id", "cluster", "distance"])

    key = rows.schema[id_col].dataType.simpleString()
    assigned = cut(vectors.mapInArrow(assign, f"id {key}, cluster int, distance long"))
    sums = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    table = [(cluster, total, sum(sums.values()), digests[cluster]) for cluster, total in sorted(sums.items())]
    named = rows.sparkSession.createDataFrame(table, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(named), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia",
                                                               "centroid_sha256")
