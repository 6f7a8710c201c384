"""Near-duplicate embeddings by hashing to E8 lattice points.

Each of several tables projects the unit vectors to eight random dimensions and
decodes them to the nearest point of the E8 lattice.  Close vectors share a cell
or lie in neighbouring ones, so every vector also probes the neighbouring cells
nearest to it.  Vectors that meet in a cell are compared by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import cut
from ridelake.llm.simhash import unite
from ridelake.llm.vectors import usable_vectors
from ridelake.operators.graph import linked_groups


@lru_cache(maxsize=1)
def neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a cell to its neighbours."""
    pairs = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    halves = [np.array(s) / 2 for s in product((1.0, -1.0), repeat=8) if np.prod(s) > 0]
    return np.array(pairs + halves)


def _even_point(points: np.ndarray) -> np.ndarray:
    """Nearest whole-number points with an even sum."""
    near = np.rint(points)
    rest = points - near
    odd = np.nonzero(near.sum(axis=1) % 2)[0]
    worst = np.abs(rest[odd]).argmax(axis=1)
    near[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return near


def decode(points: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice points: whole or half coordinates with an even sum."""
    whole, half = _even_point(points), _even_point(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


@lru_cache(maxsize=256)
def _axes(seed: int, table: int, size: int) -> np.ndarray:
    """Eight random orthonormal axes of one table."""
    return np.linalg.qr(np.random.default_rng([seed, table, size]).normal(size=(max(8, size), 8)))[0][:size]


def cells(vectors: np.ndarray, tables: int, probes: int, width: float, seed: int = 42) -> np.ndarray:
    """Keys of the cells of unit vectors: rows x tables x (own cell, then the probed ones)."""
    keys = np.empty((len(vectors), tables, 1 + probes), np.int64)
    multipliers = np.random.default_rng(seed).integers(1, 2 ** 62, 9) | 1
    size = vectors.shape[1]
    for table in range(tables):
        points = vectors @ _axes(seed, table, size) * (np.sqrt(size / 8) / width)
        home = decode(points)
        distance = -2 * (points - home) @ neighbours().T + (neighbours() ** 2).sum(axis=1)
        near = np.argsort(distance, axis=1, kind="stable")[:, :probes]
        visited = np.concatenate([home[:, None], home[:, None] + neighbours()[near]], axis=1)
        with np.errstate(over="ignore"):
            keys[:, table] = (2 * visited).astype(np.int64) @ multipliers[:8] + table * multipliers[8]
    return keys


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cell_links(keys: np.ndarray, table: int, cell: int, home: np.ndarray, side: np.ndarray, units: np.ndarray,
               least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of one cell with enough cosine that no other cell or table reports.

    Of two vectors, one has its home in the cell.  A pair belongs to the first
    table where it meets; if both probe each other's homes there, to the home of
    the one with the smaller row.  With two ``side``s, only pairs across count.
    """
    across = side.min() != side.max()
    left = np.nonzero(home & (side == side.min()) if across else home)[0]
    right = np.nonzero(side == side.max())[0]
    tasks = [(left, right)]
    if across:
        tasks.append((np.nonzero(home & (side == side.max()))[0], np.nonzero((side == side.min()) & ~home)[0]))
    for a_rows, b_rows in tasks:
        for at in range(0, len(a_rows), 512):
            part = a_rows[at:at + 512]
            i, j = np.nonzero(units[part] @ units[b_rows].T >= least)
            a, b = part[i], b_rows[j]
            keep = np.where(home[b], a < b, a != b) if not across else np.ones(len(a), bool)
            a, b = a[keep], b[keep]
            mutual = ~home[b] & (keys[a, table, 1:] == keys[b, table, :1]).any(axis=1)
            first = ~(mutual & (keys[a, table, 0] > keys[b, table, 0]))
            for before in range(table):
                met = ((keys[a, before] == keys[b, before, :1]).any(axis=1)
                       | (keys[b, before] == keys[a, before, :1]).any(axis=1))
                first &= ~met
            yield a[first], b[first]


def near_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least: float = 0.93, tables: int = 6, probes: int = 1, width: float = 0.85,
                 block_rows: int = 2_048) -> DataFrame:
    """Links and groups of vectors with one label and a cosine of at least ``least``.

    Returns ``id, n_links, component``, one row per input row: how many others are
    linked directly, and the smallest id that links lead to.  Every reported link
    is exact; with the default tables, over 99 % of pairs at the threshold meet.
    Equal vectors are one point with a count.  Cells with more than ``block_rows``
    visitors are compared block by block in separate tasks.  Null labels and null,
    zero or non-finite vectors link with nothing.
    """
    known = usable_vectors(rows, id_col, vector_col, F.col(label_col).alias("label")).where("label is not null")
    points = cut(known.groupBy("label", "vector").agg(F.min("id").alias("point"), F.count("*").alias("copies")))
    key = points.schema["label"].dataType.simpleString()
    kind = points.schema["vector"].dataType.simpleString()

    def visit(with_vectors: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = pc.list_value_length(batch.column("vector")).to_numpy()
                for size in np.unique(sizes):
                    part = batch.filter(pa.array(sizes == size))
                    vectors = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
                    found = cells(_units(vectors.astype(float)), tables, probes, width)
                    row, table, probe = (x.ravel() for x in np.indices(found.shape))
                    columns = {"label": part.column("label").take(pa.array(row)), "cell": pa.array(found.ravel()),
                               "size": pa.array(np.full(len(row), size, np.int64))}
                    if with_vectors:
                        columns |= {"table": pa.array(table), "home": pa.array(probe == 0)} | {
                            c: part.column(c).take(pa.array(row)) for c in ("point", "copies", "vector")}
                    yield pa.RecordBatch.from_pydict(columns)
        return run

    place = f"label {key}, cell long, size long"
    visits = points.mapInArrow(visit(True), f"{place}, table long, home boolean, point long, copies long, vector {kind}")
    full = (points.select("label", "vector").mapInArrow(visit(False), place).groupBy("label", "cell", "size")
            .agg(F.count("*").alias("n")).where(F.col("n") > block_rows)
            .select("label", "cell", "size", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("point"), F.coalesce("blocks", F.lit(1))).cast("int")
    dealt = (visits.join(cut(full), ["label", "cell", "size"], "left").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("blocks", "other"))

    def compare(group: pa.Table) -> pa.Table:
        size = len(group)
        point, copies, side = (group[c].to_numpy() for c in ("point", "copies", "own"))
        links, root = np.zeros(size, np.int64), np.arange(size)
        home = group["home"].to_numpy()
        split = group["low"][0].as_py() != group["high"][0].as_py()
        if size > 1 and home.any() and (not split or side.min() != side.max()):
            vectors = group["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(size, -1)
            units = _units(vectors.astype(float))
            close = units @ units.T >= least if size <= 64 else None
            if close is not None and close.sum() == size:  # a small cell without any link
                return pa.table({c: pa.array([], pa.int64()) for c in ("point", "links", "root")})
            keys = cells(units, tables, probes, width)
            for a, b in cell_links(keys, group["table"][0].as_py(), group["cell"][0].as_py(), home, side, units, least):
                links += np.bincount(a, copies[b], size).astype(np.int64) + np.bincount(b, copies[a], size).astype(np.int64)
                root = unite(root, a, b)
        linked = links > 0
        return pa.table({"point": point[linked], "links": links[linked], "root": point[root[linked]]})

    found = cut(dealt.groupBy("label", "cell", "size", "low", "high").applyInArrow(compare, "point long, links long, root long"))
    groups = linked_groups(found.select("point", "root"))
    linked = (points.join(found.groupBy("point").agg(F.sum("links").alias("links")), "point", "left")
              .join(groups.withColumnRenamed("node", "point"), "point", "left")
              .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("root", "point").alias("component")))
    alone = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    return alone.join(linked, ["label", "vector"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
