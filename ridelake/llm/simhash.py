"""SimHash near-duplicates: exact search of close fingerprints with vantage-point trees.

Texts become 64-bit fingerprints.  Distinct fingerprints are dealt to shards by
a vantage-point tree: an inner node holds a fingerprint and a radius, and the
Hamming distance to it sends a fingerprint inside or outside.  By the triangle
inequality, only fingerprints within the search distance of the boundary can
have partners on the other side, so just these visit the outer side too.  Each
shard searches itself with a tree of the same kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import cut
from ridelake.operators.graph import linked_groups
from ridelake.operators.joins import join_counted

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles.

    A-Z are lowered, words are parted by ASCII white space, and a bit is set
    when over half of the shingles' XXH64 values have it.  A text with fewer
    words than a shingle is one shingle; without words the value is 0.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    starts, ends = starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), _BLOCK):
        hashes = np.array([digest(joined[s:e], seed) for s, e in
                           zip(starts[at:at + _BLOCK], ends[at:at + _BLOCK])], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(starts)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3) -> DataFrame:
    """``id, text_key, fp`` of every row: a hash of the text, and the fingerprint's 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(fps.view(np.int64))], ["id", "text_key", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, text_key long, fp long")


def vantage_tree(sample: np.ndarray, shards: int, reach: int) -> list[tuple[int, int, int, int]]:
    """Nodes ``(vantage, radius, inside, outside)`` that part a sample into about ``shards`` leaves.

    A child under 0 is the shard ``-child - 1``.  Of a few candidate vantage
    points, a node takes the one with the fewest fingerprints at the boundary.
    """
    nodes: list = []
    leaves = 0

    def grow(part: np.ndarray, want: int) -> int:
        nonlocal leaves
        best = None
        if want > 1 and len(part) > 1:
            for vantage in part[:: max(1, len(part) // 8)][:8]:
                near = np.bitwise_count(part ^ vantage).astype(np.int64)
                radius = int(np.median(near))
                inside, border = near <= radius, (near <= radius) & (near > radius - reach)
                larger = max(inside.sum(), (~inside).sum() + border.sum())
                if (~inside).any() and (best is None or larger < best[0]):
                    best = (larger, vantage, radius, inside)
        if best is None:
            leaves += 1
            return -leaves
        _, vantage, radius, inside = best
        at = len(nodes)
        nodes.append(None)
        nodes[at] = (int(vantage), radius, grow(part[inside], want // 2), grow(part[~inside], want - want // 2))
        return at

    grow(sample, shards)
    return nodes


def route(fps: np.ndarray, nodes: list[tuple[int, int, int, int]], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and shards of all visits that fingerprints make."""
    if not nodes:
        return np.arange(len(fps)), np.zeros(len(fps), np.int64)
    rows, shards, todo = [], [], [(0, np.arange(len(fps)))]
    while todo:
        at, part = todo.pop()
        if at < 0:
            rows.append(part)
            shards.append(np.full(len(part), -at - 1))
            continue
        vantage, radius, inside, outside = nodes[at]
        near = np.bitwise_count(fps[part] ^ np.uint64(vantage)).astype(np.int64)
        todo.append((inside, part[near <= radius]))
        todo.append((outside, part[near > radius - reach]))
    return np.concatenate(rows), np.concatenate(shards)


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees of linked rows; every row points at its root before and after."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root = up


def close_pairs_forest(fps: np.ndarray, reach: int, leaf: int = 512) -> np.ndarray:
    """For each of some distinct fingerprints, the row that stands for its group of linked ones."""
    root, todo = np.arange(len(fps)), [np.arange(len(fps))]
    rng = np.random.default_rng(0)
    while todo:
        part = todo.pop()
        own = fps[part]
        if len(part) > leaf:
            near = np.bitwise_count(own ^ own[rng.integers(len(own))]).astype(np.int64)
            radius = np.median(near)
            inside, outside = part[near <= radius], part[near > radius - reach]
            if max(len(inside), len(outside)) < 0.9 * len(part):
                todo += [inside, outside]
                continue
        step = max(1, (1 << 22) // max(1, len(part)))
        for at in range(0, len(part), step):
            a, b = np.nonzero(np.bitwise_count(own[at:at + step, None] ^ own[None, at:]) <= reach)
            keep = b > a
            root = unite(root, part[at + a[keep]], part[at + b[keep]])
    return root


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                   max_bits: int = 2, shard_rows: int = 8_192, shard_sample: int = 32,
                   max_shards: int = 65_536) -> DataFrame:
    """Groups of documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns ``id, text_key, fp, group, component``: one row per input row, with a
    hash of its text, a fingerprint that names its group and the smallest id that
    links lead to.  Every pair of close fingerprints is found.  Equal
    fingerprints are one point of the search, however many rows share them.
    The tree has a leaf for every ``shard_rows`` distinct fingerprints, ``max_shards``
    at most, and is fitted on about ``shard_sample`` fingerprints for each leaf; both
    bound what the driver holds.  Beyond that number, shards grow by eight bytes a
    fingerprint.  Null ids keep their row and never name a group unless all its ids
    are null; null and empty texts have fingerprint 0 and are linked like any other.
    """
    prints = cut(with_fingerprints(docs, id_col, text_col, shingle))
    points = cut(prints.groupBy("fp").agg(F.min("id").alias("low"), F.count("*").alias("rows")))
    total = points.count()
    shards = int(min(max_shards, -(-total // shard_rows)))
    drawn = F.pmod(F.xxhash64("fp"), F.lit(1 << 40)) < int((1 << 40) * min(1.0, shard_sample * shards / max(1, total)))
    picked = np.sort(points.where(drawn).select("fp").toPandas()["fp"].to_numpy(np.int64))
    nodes = vantage_tree(picked.view(np.uint64), shards, max_bits)

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = batch["fp"].to_numpy(np.int64)
            rows, shard = route(fps.view(np.uint64), nodes, max_bits)
            yield pd.DataFrame({"shard": shard, "fp": fps[rows]})

    def search(group: pd.DataFrame) -> pd.DataFrame:
        fps = group["fp"].to_numpy(np.int64)
        root = close_pairs_forest(fps.view(np.uint64), max_bits)
        linked = root != np.arange(len(fps))
        return pd.DataFrame({"a": fps[linked], "b": fps[root[linked]]})

    links = (points.select("fp").mapInPandas(visits, "shard long, fp long")
             .groupBy("shard").applyInPandas(search, "a long, b long"))
    groups = linked_groups(links).withColumnRenamed("node", "fp")
    rooted = cut(points.join(groups, "fp", "left").withColumn("group", F.coalesce("root", "fp")).drop("root"))
    lows = cut(rooted.groupBy("group").agg(F.min("low").alias("component"), F.count("*").alias("times")))
    # One group, or one fingerprint, may hold a large share of all rows.
    named = cut(join_counted(rooted, lows, ["group"]).select("fp", "group", "component", F.col("rows").alias("times")))
    return join_counted(prints, named, ["fp"]).select("id", "text_key", "fp", "group", "component")


def keep_one_of_each(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` without near-duplicates: of each group, the row with the smallest id stays, one without id only if all are."""
    kept = (groups.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "text_key")).alias("row"))
            .select(F.col("row.id").alias("_id"), F.col("row.text_key").alias("_text")))
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_text"))
    rows = docs.join(kept, same, "left_semi")
    repeated = groups.groupBy("id", "text_key").agg(F.count("*").alias("rows")).where("rows > 1")
    return rows if repeated.isEmpty() else rows.dropDuplicates([id_col, text_col])
