"""Importance resampling: draw the documents that best resemble a target text collection.

Runs of words are counted in hashed buckets, once over all documents and once
over the target.  How much more frequent a bucket is in the target than in the
documents gives its gain, an array with one number for each bucket scores every
document, and random noise turns taking the highest scores into a weighted draw
without replacement.

The exact order comes from parallel sorting by regular sampling.  Every task sorts
its own scores and gives regularly spaced ones, which together part all scores into
segments of about equal size.  Each segment is exchanged and sorted by itself, and
the counts of the segments before it turn places within it into ranks.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ridelake.llm.common import cut

# Lowers A-Z and turns all other ASCII but a-z and 0-9 into spaces; bytes of other letters stay.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def feature_buckets(text: bytes | None, buckets: int, longest: int = 2) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of every run of 1 to ``longest`` words."""
    words = (text or b"").translate(_WORD_BYTES).split()
    spaced = b"\0 ".join(words).split(b"\0")
    sums = list(map(zlib.crc32, words))
    found = [sums]
    for size in range(1, longest):
        # The checksum of a longer run goes on from that of the run one word shorter.
        sums = list(map(zlib.crc32, spaced[size:], sums))
        found.append(sums)
    return len(words), np.fromiter(chain(*found), np.int64, sum(map(len, found))) % buckets


def count_buckets(docs: DataFrame, text_col: str, buckets: int, longest: int = 2) -> np.ndarray:
    """How many features of all texts lie in each bucket; each task counts its own texts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                total += np.bincount(feature_buckets(text.as_py(), buckets, longest)[1], minlength=buckets)
        used = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    counts = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Whole thousandths of the log ratio of each bucket's smoothed share, target over source."""
    size, all_source, all_target = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_source + size) / ((s + 1.0) * (all_target + size))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def score_documents(docs: DataFrame, gains: np.ndarray, id_col: str, text_col: str, seed: int, longest: int = 2) -> DataFrame:
    """``id, n_words, n_features, weight, score`` of every row.

    ``weight`` is the floored mean gain of a document's features and 0 without
    any.  ``score`` adds Gumbel noise that depends on the seed and the id only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words, found = feature_buckets(text.as_py(), len(gains), longest)
                rows.append((words, len(found), int(gains[found].sum()) // max(1, len(found))))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("noise"), *map(pa.array, columns)],
                                             ["id", "noise", "n_words", "n_features", "weight"])

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    rows = docs.select(F.col(id_col).alias("id"), noise.alias("noise"), F.col(text_col).cast("binary").alias("text"))
    scored = rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, noise long, n_words long, "
                                  "n_features long, weight long")
    return scored.select("id", "n_words", "n_features", "weight", (F.col("weight") + F.col("noise")).alias("score"))


def _comparable(row) -> tuple:
    """A row's values in Spark's ascending order, where null comes first."""
    return tuple((value is not None, value) for value in row)


def rank_first(rows: DataFrame, order: list[str], first: int, segment_rows: int = 500_000, max_samples: int = 100_000) -> DataFrame:
    """``rows`` with ``rank``: 1 to ``first`` in ascending order of some columns, null for all rows after these.

    Rows that are equal in these columns get different ranks.  The driver holds about
    ``max_samples`` sampled rows at most and a count for each segment.  Only segments
    with ranked rows are exchanged.
    """
    local = cut(rows.sortWithinPartitions(*order)).withColumn("place", F.monotonically_increasing_id())
    order, total = [*order, "place"], local.count()
    wanted = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // segment_rows))
    step = max(1, total // max_samples)
    # The lower 33 bits of a place count the rows of its partition, so these samples are regular.
    regular = F.col("place").bitwiseAND((1 << 33) - 1) % step == step // 2
    samples = local.where(regular).select(*order).orderBy(*order).collect()
    bounds = [_comparable(samples[len(samples) * n // wanted]) for n in range(1, min(wanted, len(samples)))]

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Sorted batches with the segment of each row, by binary search for the bounds."""
        segment = 0
        for batch in batches:
            columns = [batch.column(name) for name in order]
            found, at = np.empty(len(batch), np.int64), 0
            while at < len(batch):
                end = len(batch) if segment == len(bounds) else bisect_right(
                    range(len(batch)), bounds[segment], lo=at, key=lambda row: _comparable(c[row].as_py() for c in columns))
                found[at:end] = segment
                at, segment = end, segment + (end < len(batch))
            yield batch, found

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = sum((np.bincount(found, minlength=len(bounds) + 1) for _, found in segments(batches)),
                    np.zeros(len(bounds) + 1, np.int64))
        used = np.nonzero(sizes)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sizes[used])], ["segment", "n"])

    sizes = np.zeros(len(bounds) + 1, np.int64)
    for row in local.mapInArrow(count, "segment long, n long").groupBy("segment").agg(F.sum("n").alias("n")).collect():
        sizes[row["segment"]] = row["n"]
    before = np.cumsum(sizes) - sizes

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in segments(batches):
            yield batch.append_column("before", pa.array(before[found]))

    dealt = local.mapInArrow(deal, StructType([*local.schema, StructField("before", LongType())]))
    within = F.row_number().over(Window.partitionBy("before").orderBy(*order))
    ranked = dealt.where(F.col("before") < first).withColumn("rank", F.col("before") + within)
    rest = dealt.where(F.col("before") >= first).withColumn("rank", F.lit(None).cast("long"))
    return ranked.union(rest).withColumn("rank", F.when(F.col("rank") <= first, F.col("rank"))).drop("place", "before")


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
             percent: int = 25, min_words: int = 20, buckets: int = 10_000, seed: int = 7, segment_rows: int = 500_000) -> DataFrame:
    """``id, n_words, n_features, weight, score, rank`` of every document; ``rank`` is null for those not drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn, by
    highest score and then smallest id.  Words are runs of letters and digits, where
    every character beyond ASCII counts as a letter.  Null and empty texts have no
    words and weight 0, and null ids get the noise of an empty id.  Rows with one id
    are documents of their own with the same noise.  An empty target makes all
    frequent features count against a document.
    """
    gains = bucket_gains(count_buckets(docs, text_col, buckets), count_buckets(target, target_text_col, buckets))
    scored = cut(score_documents(docs, gains, id_col, text_col, seed)
                 .select("*", (F.col("n_words") < min_words).alias("short"), (-F.col("score")).alias("cost")))
    drawn = percent * scored.where("not short").count() // 100
    order = ["short", "cost", "id", "n_features", "weight"]
    return rank_first(scored, order, drawn, segment_rows).drop("short", "cost")
