"""SimHash groups over several shards against a comparison of all pairs.  All texts are made up."""

from __future__ import annotations

import random

import xxhash

from ridelake.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    if not words:
        return 0
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def made_up_texts():
    rng = random.Random(9)
    vocabulary = [f"w{n}" for n in range(500)]
    texts = []
    for _ in range(150):
        words = rng.choices(vocabulary, k=rng.randrange(3, 300))
        texts += [" ".join(words), " ".join(words[:-1] + ["END"])]
    return texts + ["One text that very many documents share"] * 200 + [None, "", " \t", "a", "A", "b c"]


def test_groups_over_many_shards_equal_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["id"]: r for r in simhash.simhash_groups(docs, shard_rows=20).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert {i: r["fp"] % 2 ** 64 for i, r in found.items()} == dict(enumerate(prints))
    component = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            low = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
            changed |= low < component[i]
            component[i] = min(low, component[i])
    assert {i: r["component"] for i, r in found.items()} == dict(enumerate(component))
    assert len(set(component)) < len(set(prints))  # some groups hold different fingerprints


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "same text here", "x"), (2, "same text here", "y"), (2, "same text here", "y"), (None, "same text here", "z"),
            (3, None, None), (4, "", "w"), (5, "an entirely different sentence", "v"), (5, "an entirely different sentence", "v")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    kept = simhash.keep_one_of_each(docs, simhash.simhash_groups(docs))
    assert kept.columns == docs.columns
    assert sorted(tuple(r)[:2] for r in kept.where("text is not null and text <> ''").collect()) == [
        (1, "same text here"), (5, "an entirely different sentence")]
    assert kept.where("text is null or text = ''").count() == 1
