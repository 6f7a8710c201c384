"""Exact nearest neighbours by a block matrix join with 8-bit products.

Queries and candidates are dealt to blocks, and each pair of blocks is one tile.
A tile multiplies 8-bit copies of its vectors.  The lengths of what rounding took
away bound each distance from both sides, so only candidates whose lower bound
reaches the k-th upper bound are computed in double precision.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.vectors import usable_vectors


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers from -127 to 127, their scales, and the lengths of the rounding errors."""
    scale = np.abs(vectors).max(axis=1) / 127
    whole = np.rint(vectors / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(vectors - whole * scale[:, None], axis=1)


def tile_neighbours(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                    k: int) -> list[tuple[int, int, float]]:
    """``query, id, distance`` of each query's k nearest vectors, ties to the smaller id, itself left out."""
    found = []
    whole, scale, error = quantise(vectors)
    # Products of 8-bit numbers add up exactly in single precision for up to 1040 components.
    kind = np.float32 if vectors.shape[1] <= 1_040 else np.float64
    tile, lengths = whole.astype(kind).T, np.einsum("ij,ij->i", whole, whole, dtype=np.float64) * scale ** 2
    for at in range(0, len(queries), 128):
        part = queries[at:at + 128]
        q_whole, q_scale, q_error = quantise(part)
        q_lengths = np.einsum("ij,ij->i", q_whole, q_whole, dtype=np.float64) * q_scale ** 2
        squares = q_lengths[:, None] + lengths - 2 * (q_whole.astype(kind) @ tile) * (q_scale[:, None] * scale)
        near = np.sqrt(np.maximum(squares, 0))
        slack = (q_error[:, None] + error) + 1e-6 * np.sqrt(q_lengths[:, None] + lengths)
        own = query_ids[at:at + 128, None] == ids
        upper = np.where(own, np.inf, near + slack)
        limit = np.partition(upper, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        for row, query in enumerate(query_ids[at:at + 128]):
            left = np.nonzero((near[row] - slack[row] <= limit[row]) & ~own[row])[0]
            exact = np.sqrt(((vectors[left] - part[row]) ** 2).sum(axis=1))
            found += [(int(query), int(i), float(d)) for d, i in heapq.nsmallest(k, zip(exact, ids[left]))]
    return found


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
            query_rows: int = 16_384, candidate_rows: int = 8_192) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k nearest candidates by Euclidean distance.

    All candidates are searched and the result is exact.  A candidate with the
    query's id is the query itself and left out.  Rows with null, zero or
    non-finite vectors take no part, and only vectors of one length are compared.
    Repeated candidate rows count once.
    """
    sides = [usable_vectors(side, id_col, vector_col).withColumn("size", F.size("vector")).dropDuplicates(["id"])
             for side in (queries, candidates)]
    counts = [max(1, side.count()) for side in sides]
    blocks = [-(-count // rows) for count, rows in zip(counts, (query_rows, candidate_rows))]
    own = [F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in blocks]
    all_of = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
    asked = sides[0].select("*", own[0].alias("q"), all_of[1].alias("c"))
    searched = sides[1].select("*", all_of[0].alias("q"), own[1].alias("c"))

    def matrix(table: pa.Table) -> np.ndarray:
        return table["vector"].combine_chunks().values.to_numpy(zero_copy_only=False).reshape(len(table), -1).astype(float)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = tile_neighbours(left["id"].to_numpy(), matrix(left), right["id"].to_numpy(), matrix(right), k
                                ) if len(left) and len(right) else []
        columns = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

    key = ["size", "q", "c"]
    found = asked.groupBy(*key).cogroup(searched.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
