"""Toxicity scores from gradient-boosted trees over dense text features.

A lexicon of abusive words and word beginnings is learned from labelled texts
and joined with a short general list.  Texts are reduced to a dozen numbers:
lexicon densities, how close lexicon words stand to a second-person pronoun,
capitals, punctuation and obfuscation.  Boosted trees score these, and isotonic
regression on rows that the trees did not see turns scores into probabilities.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ridelake.llm.common import cut

# Abusive words of general use, by language.
SEED_LEXICON = (
    "idiot stupid moron loser scum worthless pathetic disgusting trash clown dumb bastard "
    "dummkopf trottel abschaum arschloch versager "
    "connard imbécile crétin ordure salaud "
    "estúpido imbécil idiota escoria cabrón").split()
# Second-person pronouns, by language.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos "
    "tú ti usted ustedes vosotros vuestro tus".split())
# Letters that digits and signs stand for in disguised words.
_DISGUISE = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i",
                           "*": None, ".": None, "-": None, "_": None})
_EDGES = ".,;:!?\"'()[]{}<>«»„“”…¡¿"
_STEMS = (4, 5, 6)
_FEATURES = 14
# Log odds from which a word counts as a mark of toxic texts, after one standard error is taken off.
_LEAST_ODDS = 2.7


def _units(word: str) -> list[str]:
    """A word as the lexicon knows it: whole, and its beginnings marked by a star."""
    return [word, *(word[:n] + "*" for n in _STEMS if len(word) > n)]


def text_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """Dense features of a whole text; all are 0 for a null or empty one."""
    text = text or ""
    tokens = text.split()
    if not tokens:
        return [0.0] * _FEATURES
    hits, strengths, second, disguised, hidden, shouted = [], [], [], 0, 0, 0
    for at, token in enumerate(tokens):
        word = token.strip(_EDGES)
        if not word:
            continue
        if not word.isalpha() and any(map(str.isalpha, word)):
            plain = word.lower().translate(_DISGUISE)
            disguised += 1
            hidden += plain in lexicon
            word = plain
        elif len(word) > 2 and word.isupper():
            shouted += 1
        word = word.lower()
        if word in SECOND_PERSON:
            second.append(at)
        strength = lexicon.get(word, 0.0)
        for n in _STEMS:
            if len(word) > n and (stem := lexicon.get(word[:n] + "*", 0.0)) > strength:
                strength = stem
        if strength:
            hits.append(at)
            strengths.append(strength)
    near = 0
    if hits and second:
        others = np.array(second)
        right = np.searchsorted(others, hits)
        gap = np.minimum(np.abs(others[np.minimum(right, len(others) - 1)] - hits),
                         np.abs(others[np.maximum(right - 1, 0)] - hits))
        near = int((gap <= 4).sum())
    count, letters = len(tokens), max(1, len(text))
    strong = sum(s > 4 for s in strengths)
    signs = text.count("!") + text.count("?")
    return [math.log1p(count), len(hits) / count, math.log1p(len(hits)), strong / count, math.log1p(strong),
            max(strengths, default=0.0), sum(strengths) / count, near / count, math.log1p(near), len(second) / count,
            shouted / count, signs / letters, disguised / count, math.log1p(hidden)]


def _with_features(rows: DataFrame, lexicons: list[dict[str, float]], text: str, keep_text: bool = False) -> DataFrame:
    """Add ``features`` of the column ``text``, which goes unless it is to be kept.

    A row uses the lexicon of its ``part``, or the last one without such a column.
    """
    kept = [f for f in rows.schema if keep_text or f.name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").to_pylist() if "part" in batch.schema.names else [-1] * len(batch)
            found = [text_features(t.as_py(), lexicons[p]) for t, p in zip(batch.column(text), parts)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(found, pa.list_(pa.float64()))],
                                             [*(f.name for f in kept), "features"])

    schema = StructType([*kept, StructField("features", ArrayType(DoubleType()))])
    return rows.mapInArrow(run, schema).withColumn("features", array_to_vector("features"))


def learn_lexicon(rows: DataFrame, parts: int, max_units: int = 2_000, min_texts: int = 4) -> list[dict[str, float]]:
    """Words and word beginnings that mark toxic texts, with their cautious log odds.

    ``rows`` has ``text, label, part``.  Returns one lexicon for each part, learned
    from all the others, and last the one learned from all parts.  A unit needs
    ``min_texts`` toxic texts and odds well above chance; at most ``max_units``
    come to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text, label, part in zip(*(batch.column(c).to_pylist() for c in ("text", "label", "part"))):
                words = {w.strip(_EDGES).lower() for w in (text or "").split()}
                seen.update((u, part, label) for u in {u for w in words for u in _units(w)})
        units, part, label = zip(*seen) if seen else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(units, pa.string()), pa.array(part, pa.int64()), pa.array(label, pa.int64()),
                                          pa.array(seen.values(), pa.int64())], ["unit", "part", "label", "n"])

    cells = [(part, label) for label in (0, 1) for part in range(parts)]
    sums = [F.sum(F.when((F.col("part") == p) & (F.col("label") == t), F.col("n")).otherwise(0)).alias(f"n{t}_{p}")
            for p, t in cells]
    texts = {(r["part"], r["label"]): r["count"] for r in rows.groupBy("part", "label").count().collect()}
    totals = np.array([texts.get(c, 0) for c in cells]).reshape(2, parts)

    def odds(toxic, clean, toxic_texts, clean_texts, log, root):
        toxic, clean = toxic + 0.5, clean + 0.5
        return log(toxic / (toxic_texts + 1)) - log(clean / (clean_texts + 1)) - root(1 / toxic + 1 / clean)

    toxic, clean = [sum((F.col(f"n{t}_{p}") for p in range(parts)), F.lit(0)) for t in (1, 0)]
    found = (rows.select("text", "label", "part").mapInArrow(count, "unit string, part long, label long, n long")
             .groupBy("unit").agg(*sums).where((toxic >= min_texts) & (F.col("unit") != ""))
             .withColumn("odds", odds(toxic, clean, int(totals[1].sum()), int(totals[0].sum()), F.log, F.sqrt))
             .where(f"odds > {_LEAST_ODDS}").orderBy(F.desc("odds"), "unit").limit(max_units).collect())
    lexicons = []
    for left_out in range(parts + 1):
        used = [p for p in range(parts) if p != left_out]
        lexicon = dict.fromkeys(SEED_LEXICON, 5.0)
        for row in found:
            toxic, clean = [sum(row[f"n{t}_{p}"] for p in used) for t in (1, 0)]
            strength = odds(toxic, clean, totals[1][used].sum(), totals[0][used].sum(), math.log, math.sqrt)
            if toxic >= min_texts - 1 and strength > _LEAST_ODDS:
                lexicon[row["unit"]] = float(strength)
        lexicons.append(lexicon)
    return lexicons


@dataclass
class ToxicityModel:
    """A lexicon, boosted trees and the calibration from raw to final scores.

    Without both labels to learn from, ``trees`` is None and all texts get ``prior``.
    """

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    steps: list[tuple[float, float]]
    prior: float


def draw_rows(rows: DataFrame, max_rows: int, seed: int = 42) -> DataFrame:
    """About ``max_rows`` rows at most, picked by hash of their ``id``; the same ids whatever the rows' order."""
    share = min(1.0, max_rows / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) < 1_000_000 * share)


def fit_toxicity(labelled: DataFrame, max_rows: int = 20_000, trees: int = 20, seed: int = 42) -> ToxicityModel:
    """Learn from ``id, text, label`` rows with labels 0 and 1; others are left out.

    Learning uses about ``max_rows`` rows at most, drawn by hash of the id, in six
    parts.  The features of a part come from a lexicon that the other parts gave,
    and the last part, which the trees do not see, calibrates them.
    """
    rows = labelled.where("label in (0, 1)").select("id", "text", F.col("label").cast("int").alias("label"))
    rows = cut(draw_rows(rows, max_rows, seed).withColumn("part", F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.lit(6))))
    lexicons = learn_lexicon(rows, 6)
    prior = rows.agg(F.avg("label")).first()[0] or 0.0
    frame = cut(_with_features(rows.select("id", "label", "part", "text"), lexicons, "text").coalesce(4))
    for fitted, checked in (("part < 5", "part = 5"), ("true", "true")):
        if all(frame.where(c).select("label").distinct().count() == 2 for c in (fitted, checked)):
            model = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=3, stepSize=0.3, seed=seed,
                                  minInstancesPerNode=3).fit(frame.where(fitted))
            scored = model.transform(frame.where(checked)).select(
                "label", vector_to_array(F.col("probability"))[1].alias("raw"))
            curve = IsotonicRegression(labelCol="label", featuresCol="raw").fit(scored)
            return ToxicityModel(lexicons[-1], model, list(zip(curve.boundaries.toArray().tolist(),
                                                          curve.predictions.toArray().tolist())), prior)
    return ToxicityModel(lexicons[-1], None, [], prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``score``: the calibrated probability that a row's whole text is toxic.

    A hundredth of the score is the trees' own probability, which orders texts
    that calibration puts on one level.  Null and empty texts get the score of a
    text without any feature.
    """
    inner = {c: f"_{at}" for at, c in enumerate(keep)}  # so that no name clashes with the model's own columns
    if model.trees is None:
        return docs.select(*keep, F.lit(float(model.prior)).alias("score"))
    text = inner.get(text_col, "_text")
    rows = docs.select(*[F.col(c).alias(n) for c, n in inner.items()], *[F.col(text_col).alias(text)] * (text == "_text"))
    frame = _with_features(rows, [model.lexicon], text, keep_text=text_col in keep)
    raw = model.trees.transform(frame).withColumn("raw", vector_to_array(F.col("probability"))[1])
    xs, ys = [F.array(*[F.lit(float(s[k])) for s in model.steps]) for k in (0, 1)]
    right = F.size(F.filter(xs, lambda x: x < F.col("raw")))
    left = F.greatest(right - 1, F.lit(0))
    right = F.least(right, F.lit(len(model.steps) - 1))
    x0, x1, y0, y1 = F.get(xs, left), F.get(xs, right), F.get(ys, left), F.get(ys, right)
    share = F.when(x1 > x0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (F.col("raw") - x0) / (x1 - x0)))).otherwise(0.0)
    return raw.select(*[F.col(n).alias(c) for c, n in inner.items()],
                      (0.99 * (y0 + share * (y1 - y0)) + 0.01 * F.col("raw")).alias("score"))
