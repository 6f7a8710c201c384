"""Remove repeated runs of lines, found with a suffix array over line ids.

Only lines that occur more than once can lie in a repeated run, so the array
holds the suffixes of such lines, each up to the next unique line.  Prefix
doubling ranks them by their first 1, 2, 4, ... lines: two neighbouring ranks
make a pair, a distributed sort of the distinct pairs gives the next ranks, and
suffixes with a rank of their own drop out.  Suffixes with one rank form an
interval of the array with a common prefix.  Two overlapping ranks name a run of
any length, so intervals are read at exactly the lengths that hold the least
number of words a run must have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import cut
from ridelake.operators.joins import join_counted

_DOC = ["id", "text_key"]


def shortest_runs(lines: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shortest runs with at least ``min_words`` words that start or end at each of a document's lines.

    ``lines`` are the ascending numbers of the document's non-unique lines; a
    gap in them ends a run.  Returns, by position in ``lines``, where each
    stretch without gaps ends, and the first positions and lengths of the runs.
    Together these runs cover just the lines of all longer ones.
    """
    stretch = np.cumsum(np.diff(lines, prepend=lines[0]) > 1)
    low = np.searchsorted(stretch, stretch)
    high = np.searchsorted(stretch, stretch, side="right")
    total = np.concatenate([[0], np.cumsum(words)])
    at = np.arange(len(lines))
    ends = np.searchsorted(total, total[:-1] + min_words)
    forward = ends <= high
    starts = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    backward = (total[1:] >= min_words) & (starts >= low)
    first = np.concatenate([at[forward], starts[backward]])
    length = np.concatenate([ends[forward] - at[forward], at[backward] + 1 - starts[backward]])
    runs = np.unique(np.stack([first, length]), axis=1)
    return high, runs[0], runs[1]


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Runs of lines with at least ``min_words`` words that occurred before: ``id, text_key, spans, firsts``.

    ``spans`` lists first and last line numbers, from 0.  Documents are ordered
    by id and text; the first occurrence of a run is never listed.  Runs may
    overlap and lie in one document.  ``firsts`` lists the first occurrences that
    overlap a later one of the same run, as in a line repeated many times.
    """
    words = F.regexp_count("line", F.lit(r"\S+"))
    lines = cut(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                            F.posexplode(F.split(text_col, "\n")).alias("n", "line"))
                .select("id", "text_key", "n", F.xxhash64("line").alias("line"), words.alias("words")))
    common = cut(lines.groupBy("line").agg(F.count("*").alias("times")).where("times > 1"))
    sequences = (join_counted(lines, common, ["line"]).groupBy(*_DOC)
                 .agg(F.array_sort(F.collect_set(F.struct("n", "line", "words"))).alias("lines"))
                 .where(F.aggregate("lines", F.lit(0), lambda total, x: total + x["words"]) >= min_words)
                 .select(*_DOC, *[F.col(f"lines.{c}").alias(c) for c in ("n", "line", "words")]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, (n, count) in enumerate(zip(batch.column("n"), batch.column("words"))):
                high, first, length = shortest_runs(n.values.to_numpy(), count.values.to_numpy(), min_words)
                if len(first):
                    rows.append((row, high, first, length))
            take = pa.array([r[0] for r in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(take) for c in ("id", "text_key", "n", "line")]
                + [pa.array([r[k] for r in rows], pa.list_(pa.int64())) for k in (1, 2, 3)],
                ["id", "text_key", "n", "rank", "high", "first", "length"])

    key = docs.schema[id_col].dataType.simpleString()
    state = cut(sequences.mapInArrow(find, f"id {key}, text_key long, n array<int>, rank array<long>, high array<long>, "
                                           "first array<long>, length array<long>"))
    longest = state.agg(F.max(F.array_max("length"))).first()[0] or 0
    runs, width = [], 1
    while width <= longest:
        runs.append(state.select(*_DOC, "n", "rank", F.explode(F.arrays_zip("first", "length")).alias("run"))
                    .where(f"run.length >= {width} and run.length < {2 * width}")
                    .selectExpr(*_DOC, "run.length as length", "get(rank, int(run.first)) as head",
                                f"get(rank, int(run.first + run.length - {width})) as tail",
                                "get(n, int(run.first)) as start", "get(n, int(run.first + run.length - 1)) as stop")
                    .where("head is not null and tail is not null"))
        width *= 2
        if width <= longest:
            state = _next_ranks(state, width)
    if not runs:
        return docs.sparkSession.createDataFrame([], f"id {key}, text_key long, spans array<struct<start:int,stop:int>>, firsts array<struct<start:int,stop:int>>")
    found = runs[0]
    for more in runs[1:]:
        found = found.union(more)
    # Each of the unioned tables has as many partitions as a shuffle; together they need no more.
    found = found.coalesce(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    place = F.struct("id", "text_key", "start", "stop")
    interval = ["length", "head", "tail"]
    kept = cut(found.groupBy(*interval).agg(F.min(place).alias("kept"), F.max(place).alias("last"), F.count("*").alias("times"))
               .where("kept < last").drop("last"))
    later = join_counted(found, kept, interval).where(place > F.col("kept"))
    overlaps = F.col("id").eqNullSafe(F.col("kept.id")) & (F.col("text_key") == F.col("kept.text_key")) & (F.col("start") <= F.col("kept.stop"))
    return later.groupBy(*_DOC).agg(F.collect_set(F.struct("start", "stop")).alias("spans"),
                                    F.collect_set(F.when(overlaps, F.struct("kept.start", "kept.stop"))).alias("firsts"))


def _next_ranks(state: DataFrame, width: int) -> DataFrame:
    """Ranks of suffixes by their first ``width`` lines, from those by half as many.

    A suffix that shares its first lines with no other gets no rank.
    """
    half = width // 2
    pairs = (state.select(*_DOC, "rank", "high", F.posexplode("rank").alias("at", "a"))
             .where(f"a is not null and at + {width} <= high[at]")
             .selectExpr(*_DOC, "at", "a", f"rank[at + {half}] as b").where("b is not null"))
    order = (pairs.groupBy("a", "b").agg(F.count("*").alias("times")).where("times > 1")
             .orderBy("a", "b").withColumn("rank", F.monotonically_increasing_id()))
    ranks = (join_counted(pairs, cut(order), ["a", "b"]).groupBy(*_DOC)
             .agg(F.map_from_entries(F.collect_list(F.struct("at", "rank"))).alias("ranks"))
             .withColumnsRenamed({"id": "of_id", "text_key": "of_text"}))
    return cut(state.join(ranks, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_text")))
               .select(*_DOC, "n", F.expr("transform(sequence(0, size(n) - 1), i -> ranks[i])").alias("rank"),
                       "high", "first", "length"))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Documents without the later copies of repeated runs of lines.

    Every run of lines that has at least ``min_words`` words and occurred before,
    in this or another document by order of id, is deleted whole.  Where a run overlaps
    its own first occurrence, as in a line repeated many times, that one stays whole.  Adds
    ``lines_removed``, in place of an earlier column of that name; other columns stay.
    A text that loses all its lines is empty, a null text stays null, and rows with
    equal id and text count as one document and get the same result.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text, found = F.col("row")[text_col], F.col("spans").isNotNull()
    same = F.col("row")[id_col].eqNullSafe(F.col("id")) & (F.xxhash64(text) == F.col("text_key"))
    lines = F.split(text, "\n")

    def within(i, runs):
        return F.exists(runs, lambda run: i.between(run["start"], run["stop"]))

    kept = F.filter(lines, lambda line, i: ~within(i, "spans") | within(i, "firsts"))
    joined = rows.join(repeated_runs(docs, id_col, text_col, min_words), same, "left").select("row", "spans", F.when(found, kept).alias("kept"))
    others = [F.when(found, F.array_join("kept", "\n")).otherwise(text).alias(c) if c == text_col else F.col("row")[c].alias(c)
              for c in docs.columns if c != "lines_removed"]
    return joined.select(*others, F.when(found, F.size(lines) - F.size("kept")).otherwise(0).alias("lines_removed"))
