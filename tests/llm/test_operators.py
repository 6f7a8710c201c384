"""Corpus operators against brute-force versions and odd rows.  All texts, keys and pages are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm import (language, lattice, line_dedup, mixing, nearest, packing, secret_scan, simhash, toxicity, wrappers)

DOCS = "doc_id long, text string, source string, lang string"
WORDS = "river stone cloud maple engine paper window silver garden market winter letter".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    shared = prose(1, 60)
    rows = [(n, prose(100 + n, 20 + n) + "\n" + (shared if n % 3 == 0 else "own"), f"s{n % 3}", "en") for n in range(12)]
    rows += [(20, None, None, None), (21, "", "s0", None), (22, rows[1][1], "s1", "en"), (22, rows[1][1], "s1", "en"),
             (None, "no id", "s2", "en"), (23, "!!! 123", "s0", "en")]
    return spark.createDataFrame(rows, DOCS).cache()


def test_line_runs_stay_once(docs):
    out = {r.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    shared = prose(1, 60)
    assert [n for n in range(12) if shared in out[n].text] == [0]
    assert out[3].lines_removed == 1 and out[1].lines_removed == 0 and out[20].text is None
    assert line_dedup.dedup_lines(docs).count() == docs.count()


def test_groups_equal_all_pairs_of_fingerprints(docs):
    rows = simhash.simhash_groups(docs).collect()
    assert len(rows) == docs.count()
    group = {r.id: r.component for r in rows}
    assert group[22] == group[1] == 1 and group[20] == group[21] == 20
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2 ** 63, 300, np.uint64)
    fps = np.unique(np.concatenate([base, base ^ np.uint64(1), base[:99] ^ np.uint64(6), base[:50] ^ np.uint64(0xF0)]))
    root = simhash.close_pairs_forest(fps, 2, leaf=32)
    near = np.bitwise_count(fps[:, None] ^ fps) <= 2
    expected = np.arange(len(fps))
    for _ in range(9):
        expected = np.where(near, expected, len(fps)).min(axis=1)
    assert (root == expected).all()


def test_packing_is_gapless_and_full(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack(docs, path, capacity=64).collect()
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 64 and len(ends) <= 1.1 * sum(ends.values()) / 64 + 1


def test_encoder_equals_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own, other = packing.load_encoder(path), Tokenizer.from_file(path)
    for text in ("", "  two  spaces \n\n end ", "it's Ünïcode 1234 ²Ⅷ 漢字 \x1c\x85　x", "a<|endoftext|>b", "tail   "):
        assert own.encode(text, allowed_special="all") == other.encode(text, add_special_tokens=False).ids


def test_mix_meets_its_targets(docs):
    rows = mixing.mix(docs).collect()
    assert sum(r.rows for r in rows) == docs.count() and max(r.copies for r in rows) <= 2
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        largest = max(r.size * r.rows for r in own)
        assert abs(sum(r.copies * r.size * r.rows for r in own) - own[0].target) <= largest
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))


def test_toxicity_finds_held_out_insults(spark):
    rows = [(n, prose(n, 30) + (" you idiot" if n % 4 == 0 else ""), int(n % 4 == 0)) for n in range(160)]
    table = spark.createDataFrame(rows, "id long, text string, label int")
    model = toxicity.fit_toxicity(table.where("id < 120"), trees=3)
    scored = toxicity.score_toxicity(table.where("id >= 120"), model, keep=("id", "label"))
    assert scored.where((F.col("score") >= 0.5) != (F.col("label") == 1)).count() == 0


def test_languages_of_odd_texts(spark):
    german = "der hund und die katze gehen nicht auf das feld weil es regnet "
    english = "the dog and the cat do not walk to the field because of the rain "
    rows = [(n, t * 3, lang) for n in range(20) for t, lang in ((german, "de"), (english, "en"))]
    learned = language.learn_dictionaries(spark.createDataFrame(rows, "id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "die katze und der hund"), (2, "the cat and the dog"), (3, None), (4, "12 !")],
                                  "doc_id long, text string")
    got = {r.id: r.lang for r in language.identify_languages(asked, learned).collect()}
    assert got == {1: "de", 2: "en", 3: "und", 4: "und"}


def test_every_labelled_language_is_learned(spark):
    rows = [(n, prose(n, 100), f"l{n}") for n in range(230)]
    table = spark.createDataFrame(rows, "id long, text string, lang string")
    learned = language.learn_dictionaries(table)
    assert set(learned) == {lang for _, _, lang in rows}
    small = language.learn_dictionaries(table, max_bytes=230 * 100)
    assert set(small) == set(learned) and sum(map(len, small.values())) <= 230 * 100


def test_secret_patterns_and_random_strings(spark):
    key = "q7Zp4XkB9vTn2LwR8sYd6HfJ3mC5"
    table = spark.createDataFrame([(1, f"é password = abc123 and {key}"), (2, prose(5, 200)), (3, None)], "doc_id long, text string")
    found = {r.id: [(s.kind, s.start, s.end) for s in r.spans]
             for r in secret_scan.find_secrets(table, secret_scan.train_ratio(table)).collect()}
    assert found == {1: [("assign", 2, 19), ("random", 24, 24 + len(key))], 2: [], 3: []}


def test_random_keys_of_letters_only(spark):
    # Made-up keys without a digit, among long ordinary words, numbers and rules.
    keys = ["qZpXkBvTnLwRsYdHfJmC", "QKZJXWVBPYGHFQTZ"]
    words = ["riverstonecloudmaple", "garden-market-winter", "silver/window/letter", "====================", "2024202320222021"]
    rows = [(n, f"{prose(n, 50)} {' '.join(words)}") for n in range(40)] + [(90 + n, f"see {k} here") for n, k in enumerate(keys)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    ratio = secret_scan.train_ratio(table)
    found = secret_scan.find_secrets(table, ratio, least=secret_scan.fit_least(table, ratio)).where("size(spans) > 0").collect()
    assert {r.id: [(s.start, s.end) for s in r.spans] for r in found} == {90 + n: [(4, 4 + len(k))] for n, k in enumerate(keys)}


def test_vectors_against_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.2, base[:5]])
    rows = [(n, v.tolist(), n % 60 % 2) for n, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, base[0].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.arange(len(vectors)) % 60 % 2
    close = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    got = {r.id: r for r in lattice.near_vectors(table).collect()}
    assert len(got) == len(rows) and all(got[n].n_links == 0 for n in (900, 901, 902, 903))
    assert sum(got[n].n_links for n in range(len(vectors))) >= 0.95 * (close.sum() - len(vectors))
    near = nearest.nearest(table.where("vec_id = 3"), table, k=5, candidate_rows=16).orderBy("rank").collect()
    full = np.concatenate([vectors, base[:1]])
    ids = np.array([*range(len(vectors)), 903])
    distance = np.sqrt(((full - vectors[3]) ** 2).sum(axis=1))
    order = [i for i in np.lexsort((ids, distance)) if ids[i] != 3][:5]
    assert [r.vec_id for r in near] == ids[order].tolist()
    assert np.allclose([r.score for r in near], distance[order], atol=1e-12)


def test_page_text_leaves_furniture_out(spark):
    page = ("<html><head><title>t</title></head><body><nav><a href=x>Home</a></nav><div class='ad'>Buy</div><article><h1>Head {0}</h1>"
            "<p>One &amp; <b>two</b>\n {0}<p>Three</article><div class='comments'><p>Nice {0}</div><footer>End</footer></body>")
    rows = [(n, f"http://a.example/{n}", page.format(n)) for n in range(6)] + [(7, None, None), (8, "x", "plain < text")]
    got = {r.id: r.text for r in wrappers.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {n: f"Head {n}\n\nOne & two {n}\n\nThree" for n in range(6)} | {7: "", 8: "plain < text"}


def wrapped_texts(sources):
    wrapper = wrappers.infer_wrapper(sources)
    return [wrappers.main_text(s, wrapper, re.compile(wrapper.pattern)) for s in sources]


@pytest.mark.parametrize("region", ["article", "div"])
def test_standing_paragraphs_and_copies_lose_no_own_text(region):
    own = [prose(n, 30) for n in range(8)]
    page = f"<body><{region}><p>{{}}</p><p>Free to share</p><p>No advice</p></{region}></body>"
    standing = "\n\nFree to share\n\nNo advice" if region == "article" else ""
    assert wrapped_texts([page.format(t) for t in own]) == [t + standing for t in own]
    copies = [own[0]] * 9 + own[1:4]
    assert [t.split("\n\n")[0] for t in wrapped_texts([page.format(t) for t in copies])] == copies


def test_slots_select_the_text_of_pages_with_ids_of_their_own():
    page = "<body><div id=post-{0} class=text><p>{1}</p></div>{2}</body>"
    quote = "<article><p>Quoted</p></article>"
    sources = [page.format(n, prose(n, 30), quote if n == 3 else "") for n in range(8)]
    wrapper = wrappers.infer_wrapper(sources)
    new = page.format(99, "Own text", quote)
    assert re.fullmatch(wrapper.pattern, wrapper.stream(wrappers.read_page(new)))
    assert wrappers.main_text(new, wrapper, re.compile(wrapper.pattern)) == "Own text\n\nQuoted"


@pytest.mark.parametrize("source, text", [
    ("<body class='single right-sidebar'><article class='post comments-open'><header class='entry-header'><h1 class='header'>Head</h1>"
     "</header><p>One</p><div class='comment-list'>Nice</div></article><div class='widget left'>Buy</div></body>", "Head\n\nOne"),
    ("<article><p>One <a class='share'>Share</a> two<p>Three</p><span class=ad>Buy <span>now</span> or never</span>Four<p>Five</article>",
     "One two\n\nThree\n\nFour\n\nFive"),
    ("<article><p>One <a class='share'>Share<p>Two</p>Three<a class='related'><div>More</a>Four</article>", "One\n\nTwo\n\nThree\n\nFour"),
    ("<html><head><meta charset=utf-8><title>t</title>\n<body><p>One</p></body></html>", "One"),
    ("<head><title>t</title><link rel=x>One <b>two</b>", "One two"),
    ("<article><div class='header'><h2>Head</h2></div><p>One</article>", "Head\n\nOne"),
    ("<body class='search'><div class='content no-sidebar'>One</div><div id=site-footer>End</div></body>", "One"),
])
def test_furniture_of_odd_pages(source, text):
    assert wrappers.main_text(source, None, None) == text


@pytest.mark.parametrize("run", [
    line_dedup.dedup_lines, simhash.simhash_groups, mixing.mix,
    lambda d: packing.pack(d, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
    lambda d: secret_scan.find_secrets(d, secret_scan.train_ratio(d)),
    lambda d: language.identify_languages(d, {}),
], ids=["lines", "simhash", "mix", "pack", "secrets", "language"])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], DOCS)).count() == 0
