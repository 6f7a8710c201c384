"""Importance resampling against a brute-force version.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from ridelake.llm import importance

DOCS = "doc_id long, text string, score string"
WORDS = "river Stone cloud maple Äther engine paper 窗户 silver x1 garden".split()


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in found]


def brute_force(docs, target):
    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([d[1] for d in docs], target))
    total, wanted = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (total + 10_000) / ((s[b] + 1) * (wanted + 10_000)))) for b in s}
    rows = []
    for doc_id, text, _ in docs:
        words, found = features(text)
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        rows.append((doc_id, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    order = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    ranks = {r[0]: n for n, r in enumerate(order[:25 * len(order) // 100], 1)}
    return Counter((r[0], *r[2:], ranks.get(r[0])) for r in rows)


def made_docs():
    rng = random.Random(5)
    docs = [(n, ",\t".join(rng.choices(WORDS, k=rng.randrange(60))), "extra") for n in range(400)]
    return docs + [(500, None, None), (501, "", ""), (502, "... !!!", ""), (503, "long " * 200_000, ""), (None, "no id " * 20, "")]


def test_scores_and_ranks_equal_brute_force(spark):
    docs, target = made_docs(), ["River stone, cloud", None, "river Stone x1"]
    found = importance.resample(spark.createDataFrame(docs, DOCS).repartition(7),
                                spark.createDataFrame([(t,) for t in target], "text string"), segment_rows=20)
    rows = found.select("id", "n_features", "weight", "score", "rank").collect()
    assert Counter(map(tuple, rows)) == brute_force(docs, target)


def test_ranks_are_exact_with_ties_and_a_frequent_row(spark):
    rows = spark.range(3_000).select((F.col("id") % 7).alias("cost"), F.when(F.col("id") % 3 > 0, F.col("id")).alias("id"))
    found = importance.rank_first(rows, ["cost", "id"], 2_500, segment_rows=50, max_samples=300).collect()
    ranked = sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])
    assert len(found) == 3_000 and [r["rank"] for r in ranked] == list(range(1, 2_501))
    keys = sorted((r["cost"], r["id"] is not None, r["id"] or 0) for r in found)
    assert [(r["cost"], r["id"] is not None, r["id"] or 0) for r in ranked] == keys[:2_500]


def test_no_documents_and_no_target(spark):
    none = spark.createDataFrame([], DOCS)
    assert importance.resample(none, none).count() == 0
    rows = importance.resample(spark.createDataFrame(made_docs()[:40], DOCS), none).collect()
    assert len(rows) == 40 and all(r["weight"] <= 0 for r in rows)
