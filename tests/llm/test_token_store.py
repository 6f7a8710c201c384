"""The token store: exact round trips, keyed access and its hash.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelake.llm import token_store

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENIZER = tokenizers.Tokenizer.from_file(PATH)
DOCS = "doc_id long, text string, start string"


@settings(max_examples=1_000, deadline=None)
@given(st.text(st.one_of(st.sampled_from("aZ'stlvedm \n\t1!\u00e9\u0301\u0130\u03a3\u1e9e\u2028"), st.characters(codec="utf-8"))),
       st.sampled_from(["", "<|endoftext|>", "it's 'tis ''s"]))
def test_ids_equal_those_of_the_tokenizer(text, more):
    text += more + text
    expected = TOKENIZER.encode(text, add_special_tokens=False).ids
    assert token_store.load_encoder(PATH).encode(text).tolist() == expected


@pytest.mark.parametrize("keys", [0, 1, 2, 1_000, 50_000])
def test_hash_gives_every_key_a_place_of_its_own(keys):
    h1, h2 = np.random.default_rng(keys).integers(0, 2 ** 64, (2, keys), np.uint64)
    levels, bits = token_store.build_hash(h1, h2)
    places = token_store.find_places(h1, h2, levels, bits, np.cumsum(bits) - bits)
    assert sorted(places) == list(range(keys))


def made_docs():
    rng = random.Random(3)
    docs = [(n * 3, " ".join(rng.choices(["Taxi", "<|endoftext|>", "naïve", "12,5", "\n", "über"], k=rng.randrange(30))), "x")
            for n in range(500)]
    return docs + [(-5, None, None), (7_000, "", ""), (8_000, "wide " * 100_000, ""), (None, "no id", ""), (9, "twice", ""), (9, "twice", "")]


def test_every_document_is_read_back(spark, scratch_dir):
    docs = made_docs()
    frame = spark.createDataFrame(docs, DOCS).repartition(6)
    store = token_store.write_tokens(frame, f"{scratch_dir}/ids", PATH, shard_bytes=2_000)
    assert len(store.files) > 3
    encode = TOKENIZER.encode
    expected = sorted(((n, [*encode(text or "", add_special_tokens=False).ids, 2]) for n, text, _ in docs),
                      key=lambda r: (r[0] is not None, r[0] or 0))
    found = sorted(store.read(frame).collect(), key=lambda r: r["start"])
    assert [r["id"] for r in found] == [n for n, _ in expected]
    ids = [np.frombuffer(r["ids"], "<u4").tolist() for r in found]
    sizes = np.array([len(i) for i in ids])
    assert [r["start"] for r in found] == (np.cumsum(sizes) - sizes).tolist() and [r["n_ids"] for r in found] == sizes.tolist()
    # The two rows with key 9 of different text may lie in either order.
    assert sorted(zip([str(r["id"]) for r in found], ids)) == sorted((str(n), i) for n, i in expected)


def test_single_keys_and_unknown_keys(spark, scratch_dir):
    docs = made_docs()
    store = token_store.write_tokens(spark.createDataFrame(docs, DOCS), f"{scratch_dir}/ids", PATH, shard_bytes=2_000)
    encode = TOKENIZER.encode
    assert [i.tolist() for i in store.get(12)] == [[*encode(docs[4][1], add_special_tokens=False).ids, 2]]
    assert len(store.get(9)) == 3 and store.get(None)[0].tolist() == [*encode("no id", add_special_tokens=False).ids, 2]
    assert not any(store.get(key) for key in [1, 2, 10_000, -9])
    assert store.read(spark.createDataFrame([(1,), (6,), (6,)], "doc_id long")).count() == 1


def test_text_keys_and_an_empty_table(spark, scratch_dir):
    rows = spark.createDataFrame([("b", "two"), ("a", "one"), ("ü", "three"), ("", "none")], "doc_id string, text string")
    store = token_store.write_tokens(rows, f"{scratch_dir}/text", PATH, shard_bytes=4)
    assert [r["id"] for r in sorted(store.read(rows).collect(), key=lambda r: r["start"])] == ["", "a", "b", "ü"]
    none = spark.createDataFrame([], DOCS)
    assert token_store.write_tokens(none, f"{scratch_dir}/none", PATH).read(none).count() == 0
    assert token_store.TokenStore(f"{scratch_dir}/none").shards_of(pa.array([1]))[0].tolist() == []
