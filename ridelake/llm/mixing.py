"""Mix sources to target weights by pivotal dependent rounding.

Each source gets a target in words and so a rate: the copies of each of its
documents that the mix should hold on average.  The whole part of the rate is
certain; the fraction is a probability that dependent rounding settles.  Two
documents at a time exchange word mass at random until one of them is in or out
for certain, which keeps the expected copies of both and, exactly, their words.
Blocks of documents of similar size do this side by side, each leaves at most
one open document, and the open ones go up a reduction tree that ends with one
small set for each source.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.common import cut

_UNIT = "source string, id {id}, size long, mass long, rows long, base long, share double, extra int"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5,
                   cap: float = 2.0) -> DataFrame:
    """Target words of each source: ``source, source_size, target``.

    ``sizes`` has ``source, source_size``, one row per source.  Sources in order
    of their names by code point, null last, take the weights in turn and share
    ``total`` times all words by them.  No target exceeds ``cap`` times its
    source; what lies above is shared again by weight among the others.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int"))
    ceiling = F.col("source_size") * F.lit(float(cap))
    rows = sizes.select("source", "source_size", turn.alias("weight"), ceiling.alias("ceiling"))
    filled = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    # Filled in this order, the first source that the common level leaves below its ceiling sets the level.
    level = ((F.sum("source_size").over(whole) * F.lit(float(total))
              - F.coalesce(F.sum("ceiling").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
    rows = rows.withColumn("level", level)
    rows = rows.withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("ceiling"), F.col("level")))
                           .over(whole))
    return rows.select("source", "source_size",
                       F.coalesce(F.least("ceiling", F.col("level") * F.col("weight")), F.col("ceiling")).alias("target"))


def settle(mass: np.ndarray, share: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, int]:
    """Pivotal rounding of one block: shares that are 0 or 1 but for the row whose number is returned (or -1).

    The sum of mass times share stays as it is.
    """
    share = share.copy()
    draws, held = rng.random(len(mass)), -1
    for row in range(len(mass)):
        if not 1e-9 < share[row] < 1 - 1e-9:
            share[row] = round(share[row])
            continue
        if held < 0:
            held = row
            continue
        up = min(mass[held] * (1 - share[held]), mass[row] * share[row])
        down = min(mass[held] * share[held], mass[row] * (1 - share[row]))
        moved = up if draws[row] * (up + down) < down else -down
        share[held] += moved / mass[held]
        share[row] -= moved / mass[row]
        still = [r for r in (held, row) if 1e-9 < share[r] < 1 - 1e-9]
        for r in {held, row} - set(still):
            share[r] = round(share[r])
        held = still[0] if still else -1
    return share, held


def settle_last(mass: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Round the few last open documents of a source so that their words come closest to what is due."""
    due, taken = float(mass @ share), np.zeros(len(mass), np.int64)
    for row in np.argsort(-mass, kind="stable"):
        if taken @ mass + mass[row] <= due:
            taken[row] = 1
    while True:
        flips = np.where(taken == 1, -mass, mass)
        left = due - float(taken @ mass)
        both = np.abs(left - flips[:, None] - np.where(np.eye(len(mass), dtype=bool), 0, flips[None, :]))
        a, b = np.unravel_index(np.argmin(both), both.shape)
        if both[a, b] >= abs(left) - 1e-9:
            return taken
        for row in {int(a), int(b)}:
            taken[row] ^= 1


def word_count(text_col: str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5, cap: float = 2.0, seed: int = 42,
        block_rows: int = 10_000) -> DataFrame:
    """Copies of each document in a mix whose sources come to their target words.

    Returns ``source, id, size, rows, source_size, target, copies``: one row for
    each distinct source, id and size, with the number of input rows that share
    them.  Such rows are decided together, so ``rows * copies * size`` words come
    from them.  A null text has size 0; documents of size 0 take the whole part
    of their source's rate.  ``copies`` is at most ``cap`` rounded up.  The
    result depends on the rows and ``seed`` alone, not on their order or files.
    """
    units = cut(docs.select(F.col(source_col).cast("string").alias("source"), F.col(id_col).alias("id"),
                            word_count(text_col).alias("size"))
                .groupBy("source", "id", "size").agg(F.count("*").alias("rows")))
    bands = units.withColumn("mass", F.col("size") * F.col("rows")).withColumn(
        "band", F.length(F.bin("mass")))
    counts = bands.groupBy("source", "band").agg(F.count("*").alias("n"), F.sum("mass").alias("words"))
    targets = cut(source_targets(counts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, total, cap))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    blocks = _beside(counts, targets)
    blocks = blocks.select("source", "band", F.ceil(F.col("n") / block_rows).alias("blocks"), rate.alias("rate"))
    rows = _beside(bands, blocks, "band").select(
        "source", "id", "size", "mass", "rows", F.floor("rate").alias("base"),
        (F.col("rate") - F.floor("rate")).alias("share"), F.lit(0).alias("extra"), "band",
        F.pmod(F.xxhash64("id", "size", F.lit(seed)), F.col("blocks")).alias("block"))

    unit = _UNIT.format(id=docs.schema[id_col].dataType.simpleString())
    columns = [c.split()[0] for c in unit.split(", ")]

    def reduce_block(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["mass", "order"], kind="stable")
        rng = np.random.default_rng([seed, *(int(k) & 0xFFFFFFFF for k in key[1:]), *str(key[0]).encode()])
        share, held = settle(group["mass"].to_numpy(float), group["share"].to_numpy(), rng)
        group["extra"] = share.astype(int)
        group["share"] = np.where(np.arange(len(group)) == held, share, -1.0)
        return group[columns]

    def reduce_last(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["mass", "order"], kind="stable")
        group["extra"] = settle_last(group["mass"].to_numpy(float), group["share"].to_numpy())
        return group[columns]

    order = F.xxhash64("id", "size").alias("order")
    settled = rows.where("mass = 0").select(*columns)
    open_rows, most = rows.where("mass > 0"), blocks.agg(F.max("blocks")).first()[0] or 0
    while most:
        done = cut(open_rows.select("*", order).groupBy("source", "band", "block").applyInPandas(reduce_block, unit))
        settled = settled.union(done.where("share < 0"))
        most = 0 if most == 1 else -(-most // block_rows)
        open_rows = done.where("share >= 0").withColumns({
            "band": F.length(F.bin("mass")), "block": F.pmod(F.xxhash64("id", "size", F.lit(seed + 1)), F.lit(max(1, most)))})
    last = open_rows.select("*", order).groupBy("source").applyInPandas(reduce_last, unit)
    done = settled.union(last).select("source", "id", "size", "rows", (F.col("base") + F.col("extra")).alias("copies"))
    return _beside(done, targets).select("source", "id", "size", "rows", "source_size", "target", "copies")


def repeat_by_mix(docs: DataFrame, copies: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source") -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mix`` decided."""
    chosen = copies.where("copies > 0").select("source", "id", "size", "copies").toDF("_source", "_id", "_size", "_copies")
    same = (F.col(source_col).cast("string").eqNullSafe(F.col("_source")) & F.col(id_col).eqNullSafe(F.col("_id"))
            & (word_count(text_col) == F.col("_size")))
    return (docs.join(chosen, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .drop("_source", "_id", "_size", "_copies", "_copy"))


def _beside(rows: DataFrame, values: DataFrame, *keys: str) -> DataFrame:
    """Join a small table of per-source values, null sources included."""
    values = values.withColumnRenamed("source", "of_source").withColumnsRenamed({k: f"of_{k}" for k in keys})
    same = F.col("source").eqNullSafe(F.col("of_source"))
    for k in keys:
        same &= F.col(k) == F.col(f"of_{k}")
    return rows.join(values, same).drop("of_source", *[f"of_{k}" for k in keys])
