"""Find secrets in text: fixed patterns, and strings that look random to character models.

Two Markov models of neighbouring characters are trained from labelled samples,
one from random strings and one from ordinary identifiers and words.  A long
token is a secret when the first explains it clearly better than the second;
how clearly is set on random strings and on the ordinary long tokens of the texts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_INNER = [bool(re.fullmatch("[A-Za-z0-9+/_=-]", chr(c), re.ASCII)) for c in range(256)]
# Translation tables: every character outside words becomes a space; those of words stay or all become an x.
_WORDS = bytes(c if inner else ord(" ") for c, inner in enumerate(_INNER))
_MARKS = bytes(ord("x") if inner else ord(" ") for inner in _INNER)
_LONG = re.compile(b"x" * 16 + b"x*")
KINDS = ("assign", "access", "hex", "random")
# Alphabets of keys and passwords that programs make.
_ALPHABETS = ("0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "abcdefghijklmnopqrstuvwxyz0123456789",
              "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")


def long_tokens(text: str) -> list[tuple[int, int]]:
    """``start, end`` of all tokens of 16 characters or more.

    A fixed run of marks is found several times faster than a run of any of many characters.
    """
    return [m.span() for m in _LONG.finditer(text.encode("ascii", "replace").translate(_MARKS))]


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of all matches of the fixed patterns, in order."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for start, end in long_tokens(text) for m in _HEX.finditer(text, start, end)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def count_pairs(strings: list[str]) -> np.ndarray:
    """How often each ASCII character follows each other one."""
    counts = np.zeros((128, 128))
    for string in strings:
        codes = np.frombuffer(string.encode("ascii", "replace"), np.uint8)
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    return counts


def count_word_pairs(text: str) -> np.ndarray:
    """How often each character follows each other one in the words of 4 to 15 characters, joined by spaces."""
    codes = np.frombuffer(b" " + text.encode("ascii", "replace").translate(_WORDS), np.uint8)
    word = np.cumsum(codes == ord(" "))  # the number of each character's word, which includes the space before it
    size = np.bincount(word) - 1
    codes = codes[((size >= 4) & (size < 16))[word]][1:].astype(np.int64)
    return np.bincount(codes[:-1] * 128 + codes[1:], minlength=128 * 128).reshape(128, 128)


def random_strings(count: int = 4_000, length: int = 32, seed: int = 42) -> list[str]:
    """Random strings over the usual alphabets of keys, as labelled samples of that class."""
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list(_ALPHABETS[n % len(_ALPHABETS)]), length)) for n in range(count)]


def train_ratio(docs: DataFrame, text_col: str = "text", seed: int = 42) -> np.ndarray:
    """Log-likelihood ratio of each pair of characters, random strings over ordinary identifiers.

    Ordinary identifiers and real keys come from every text: what a fixed pattern
    matches is labelled random, every shorter word ordinary.  Long tokens, which
    the models are to judge, have no label and train neither.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, 128, 128))
        for batch in batches:
            for text in batch.column("text").to_pylist():
                spans = pattern_spans(text)
                found[1] += count_pairs([re.split("[:=\"' ]", text[s:e])[-1] for s, e, _ in spans]) if spans else 0
                gaps = zip([0, *accumulate((end for _, end, _ in spans), max)], [*(start for start, _, _ in spans), len(text)])
                found[0] += count_word_pairs(" ".join([text[end:start] for end, start in gaps]))
        kind, a, b = np.nonzero(found)
        yield pa.RecordBatch.from_arrays([*map(pa.array, (kind, a, b, found[kind, a, b]))], ["kind", "a", "b", "n"])

    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
    pairs = texts.mapInArrow(count, "kind long, a long, b long, n double").groupBy("kind", "a", "b").agg(F.sum("n").alias("n"))
    counts = np.stack([np.zeros((128, 128)), count_pairs(random_strings(seed=seed))])
    for row in pairs.collect():  # at most two tables of 128 x 128
        counts[row["kind"], row["a"], row["b"]] += row["n"]
    inner = np.array(_INNER[:128])
    single = (counts.sum(axis=1, keepdims=True) + 0.5) * inner  # rare pairs fall back on how frequent the second character is
    smooth = counts * inner + 10 * single / single.sum(axis=2, keepdims=True)
    likely = np.log(np.where(inner, smooth, 1) / smooth.sum(axis=2, keepdims=True))
    return likely[1] - likely[0]


def mean_ratio(token: str, ratio: np.ndarray) -> float:
    """How much better the random model explains a token, for each pair of its characters."""
    codes = np.frombuffer(token.encode("ascii"), np.uint8)
    return float(ratio[codes[:-1], codes[1:]].mean())


def _random_spans(text: str, ratio: np.ndarray, known: list[tuple[int, int, str]], least: float) -> list[tuple[int, int, str]]:
    """Long tokens whose mean ratio reaches ``least`` and that no known span touches; rules such as ``=====`` are none."""
    starts, reached = [s for s, _, _ in known], [0, *accumulate((e for _, e, _ in known), max)]
    return [(start, end, "random") for start, end in long_tokens(text)
            if reached[bisect_left(starts, end)] <= start
            and re.search("[A-Za-z0-9]", text[start:end]) and mean_ratio(text[start:end], ratio) >= least]


def fit_least(docs: DataFrame, ratio: np.ndarray, text_col: str = "text", seed: int = 42, lowest: float = 1.0) -> float:
    """The mean ratio, ``lowest`` or more, that best parts random strings from ordinary long tokens.

    Ordinary are the long tokens that several different texts hold and no fixed
    pattern matches, as keys seldom recur.  They are far more frequent than keys,
    so a share of them taken for keys weighs ten times a share of keys missed.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[str, str]] = []
            for text, digest in zip(batch.column("text").to_pylist(), batch.column("digest").to_pylist()):
                found += {(text[s:e], digest) for s, e, _ in _random_spans(text, ratio, pattern_spans(text), -np.inf)}
            tenths = [int(np.floor(10 * mean_ratio(token, ratio))) for token, _ in found]
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array(tenths, pa.int64()), pa.array([f[1] for f in found], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["token", "tenth", "digest"])

    # Copies of a text count once; their digests tell them apart without a shuffle of the texts.
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"), F.md5(text_col).alias("digest"))
    holders = texts.mapInArrow(score, "token string, tenth long, digest string").distinct()
    tokens = holders.groupBy("token", "tenth").count().where("count > 1")
    scored = tokens.groupBy("tenth").agg(F.sum("count").alias("n")).collect()
    tenths, counts = np.array([(r["tenth"], r["n"]) for r in scored] or [(-100, 1)]).T
    keys = np.array([mean_ratio(k, ratio) for k in random_strings(length=16, seed=seed + 1)])
    steps = np.arange(round(10 * lowest), 101)
    costs = [(keys < t / 10).mean() + 10 * counts[tenths >= t].sum() / counts.sum() for t in steps]
    return float(steps[int(np.argmin(costs))] / 10)


def find_secrets(docs: DataFrame, ratio: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                 least: float = 1.0) -> DataFrame:
    """``id, spans`` for every row: ``start, end, kind`` of all secrets in its whole text, in order.

    Places count code points and ends are exclusive.  Spans of the fixed patterns
    may overlap each other; a ``random`` span touches none of them.  Null and
    empty texts have no spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                known = pattern_spans(text)
                spans = sorted(known + _random_spans(text, ratio, known, least), key=lambda s: (s[0], KINDS.index(s[2])))
                rows.append([dict(zip(("start", "end", "kind"), s)) for s in spans])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, kind)], ["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    key = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"id {key}, spans array<struct<start: bigint, end: bigint, kind: string>>")
