"""Language identification by compression with one dictionary for each language.

Text compresses best after text of its own language.  Each language gets a raw
dictionary of snippets from labelled documents; a text is compressed after every
dictionary and the smallest result names its language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.common import cut

_NO_LETTERS = re.compile(r"[\W\d_]+")
_BLOCK = 8_192  # bytes compressed at a time, so that every part of a long text meets the dictionaries
UNKNOWN = "und"


def letters_only(text: str | None) -> str:
    """Lower-case words parted by single spaces; empty without any letter."""
    return _NO_LETTERS.sub(" ", (text or "").lower()).strip()


def learn_dictionaries(labelled: DataFrame, dictionary_bytes: int = 512 << 10, snippet_chars: int = 300,
                       max_bytes: int = 100 << 20, seed: int = 42) -> dict[str, bytes]:
    """Raw dictionaries by language from ``id, text, lang`` rows; null texts and languages are left out.

    Each language gives one snippet from a random place of as many random documents
    as fill its dictionary.  Where there are so many languages that their dictionaries
    would take more than ``max_bytes`` together, each is smaller.  That bounds what the
    driver gets, whatever the table's size.
    """
    labelled = labelled.where("text is not null and lang is not null")
    known = cut(labelled.groupBy("lang").count())
    dictionary_bytes = min(dictionary_bytes, max_bytes // max(1, known.count()))
    wanted = max(1, dictionary_bytes // snippet_chars)
    start = F.pmod(F.xxhash64("id", F.lit(seed)), F.greatest(F.lit(1), F.length("text") - snippet_chars)) + 1
    # Twice the wanted number are drawn first, so that no task sorts all texts of a frequent language.
    thinned = F.pmod(F.xxhash64("id", F.lit(seed + 2)), F.lit(1 << 40)).cast("double") * F.col("count") < F.lit(2.0 * wanted * (1 << 40))
    draws = labelled.join(F.broadcast(known), "lang").where(thinned).select(
        "lang", F.substring("text", start.cast("int"), F.lit(snippet_chars)).alias("snippet"),
        F.xxhash64("id", F.lit(seed + 1)).alias("draw"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "snippet"))
    picked = draws.withColumn("turn", turn).where(F.col("turn") <= wanted)
    texts: dict[str, list[str]] = {}
    for row in sorted(picked.select("lang", "turn", "snippet").collect()):
        texts.setdefault(row["lang"], []).append(letters_only(row["snippet"]))
    return {lang: " ".join(parts).encode()[-dictionary_bytes:] for lang, parts in texts.items() if any(parts)}


def compressed_sizes(text: str, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Bytes that a whole text takes after each dictionary."""
    data = text.encode("utf-8", "replace")
    blocks = [data[at:at + _BLOCK] for at in range(0, len(data), _BLOCK)]
    return np.array([sum(len(c.compress(b)) for b in blocks) for c in compressors])


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text",
                       level: int = 6, min_margin: float = 0.01) -> DataFrame:
    """``id, lang, score, accepted`` for every row, from its whole text.

    ``score`` is near 1 when the best dictionary saves much more than the others.
    A guess is not ``accepted`` when the second best is less than ``min_margin``
    of the size behind.  Null texts, texts without a letter and, when nothing was
    learned, all texts are ``und`` with score 0.
    """
    names = sorted(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = []
        for name in names:
            words = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level)
            compressors.append(zstandard.ZstdCompressor(level=level, dict_data=words, write_content_size=False))
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                plain = letters_only(text.as_py())
                if not names or not any(map(str.isalpha, plain)):
                    rows.append((UNKNOWN, 0.0, False))
                    continue
                sizes = compressed_sizes(plain, compressors)
                best, *others = np.sort(sizes)
                score = 1 / np.exp2(-0.5 * (sizes - best)).sum()
                rows.append((names[int(sizes.argmin())], float(score),
                             not others or bool(others[0] - best >= min_margin * best)))
            lang, score, accepted = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())],
                ["id", "lang", "score", "accepted"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, lang string, score double, accepted boolean")
