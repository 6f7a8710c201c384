"""Best-fit packing of tokenised documents into fixed-length training sequences.

Sequence lengths are whole numbers up to the capacity, so a packing is planned
for the counts of each length rather than for single documents.  Pieces longer
than a third of the capacity fit at most twice into a sequence and are matched
greedily, the longest first with the longest partner that fits.  Shorter ones
then go, the longest first, into the tightest gap that takes them.  The plan
says which ranks of which length go where; each piece finds its place by its
own rank.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.common import cut

# The split of byte-level BPE, with possessive repeats so that it never backtracks.
_SPLIT = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def load_encoder(path: str) -> tiktoken.Encoding:
    """Encoder for a byte-level BPE vocabulary stored as a ``tokenizers`` JSON file.

    Its ids equal those of ``Tokenizer.from_file(path).encode(text,
    add_special_tokens=False)``, several times faster.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): rank for token, rank in model["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def tokenised_pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, capacity: int,
                     end_id: int) -> DataFrame:
    """Pieces of all documents with their length, checksum and running number in their task.

    A document is its ids and ``end_id``.  One that exceeds the capacity is cut
    so that all pieces but the first are full.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = load_encoder(tokenizer), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column("text")):
                ids = np.append(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    length = end - start
                    rows.append((row, piece, start, length, zlib.crc32(ids[start:end]), task, seen[length]))
                    seen[length] += 1
            columns = np.array(rows, np.int64).reshape(-1, 7).T
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(columns[0])), *map(pa.array, columns[1:])],
                                             ["id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, piece long, start long, "
                                "length long, ids_crc32 long, task long, nth long")


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Places ``(length, first rank, first sequence, offset)`` for pieces counted by length.

    A place holds until the next first rank of its length; following ranks go
    to following sequences.  The plan has a few places for each length, however
    many pieces there are.
    """
    left = {n: c for n, c in counts.items() if c}
    rank = dict.fromkeys(left, 0)
    places, gaps, open_gaps, sequences = [], {}, [], 0

    def put(length: int, first: int, count: int, offset: int) -> None:
        places.append((length, rank[length], first, offset))
        rank[length] += count
        left[length] -= count

    def free(gap: int, first: int, count: int) -> None:
        if gap and count:
            if not gaps.get(gap):
                gaps[gap] = []
                insort(open_gaps, gap)
            gaps[gap].append((first, count))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        length = large[-1]
        at = bisect_left(large, capacity - length + 1) - 1
        partner = large[at] if at >= 0 else None
        count = left[length] if partner is None else left[length] // 2 if partner == length else min(left[length], left[partner])
        if partner == length and not count:
            at -= 1
            partner, count = (large[at], 1) if at >= 0 else (None, 1)
        put(length, sequences, count, 0)
        if partner is not None:
            put(partner, sequences, count, length)
        free(capacity - length - (partner or 0), sequences, count)
        sequences += count
        large = [n for n in large if left[n]]

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                count = -(-left[length] // (capacity // length))
                free(capacity, sequences, count)
                sequences += count
                continue
            gap = open_gaps[at]
            first, count = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps.pop(at)
            each = min(gap // length, left[length])
            used = min(count, left[length] // each)
            free(gap, first + used, count - used)
            for k in range(each):
                put(length, first, used, capacity - gap + k * length)
            free(gap - each * length, first, used)
    return places


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024,
         end_id: int = 2) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    Returns ``id, piece, start, length, ids_crc32, sequence_id, offset``, one row
    per piece.  Null texts count as empty and have the end token only.  Rows
    with equal or null ids are packed as documents of their own.  The driver
    holds one count for each length.
    """
    pieces = cut(tokenised_pieces(docs, id_col, text_col, tokenizer, capacity, end_id))
    tasks = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = np.array(sorted(plan_packing(counts, capacity)), np.int64).reshape(-1, 4)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = tasks.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    span = 1 << 50
    keys = places[:, 0] * span + places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            own = places[np.searchsorted(keys, batch.column("length").to_numpy() * span + rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(own[:, 2] + rank - own[:, 1]), pa.array(own[:, 3])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = pieces.join(firsts, ["length", "task"]).select(
        "id", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32",
        (F.col("first") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(place, f"id {docs.schema[id_col].dataType.simpleString()}, piece int, start long, "
                                    "length long, ids_crc32 long, sequence_id long, offset long")
