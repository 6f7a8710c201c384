"""Line dedup against a brute-force version.  All lines are made up for the tests."""

from __future__ import annotations

import random

import pytest

from ridelake.llm import line_dedup

DOCS = "doc_id long, text string, _runs string, spans int, lines_removed int"


def brute_force(texts: dict[int, str], min_words: int) -> dict[int, str]:
    """Texts without later occurrences of runs, found by comparing all stretches of lines."""
    lines = {n: text.split("\n") for n, text in texts.items()}
    places: dict[tuple, list] = {}
    for n in sorted(lines):
        for start in range(len(lines[n])):
            for stop in range(start, len(lines[n])):
                run = tuple(lines[n][start:stop + 1])
                words = [len(line.split()) for line in run]
                # Only runs that are too short without their first or their last line; longer ones consist of these.
                if sum(words) >= min_words and (sum(words[1:]) < min_words or sum(words[:-1]) < min_words):
                    places.setdefault(run, []).append((n, start, stop))
    gone, firsts = set(), set()
    for (n, start, stop), *later in places.values():
        for m, a, b in later:
            gone |= {(m, i) for i in range(a, b + 1)}
            if m == n and a <= stop:
                firsts |= {(n, i) for i in range(start, stop + 1)}
    return {n: "\n".join(line for i, line in enumerate(lines[n]) if (n, i) not in gone - firsts) for n in lines}


@pytest.mark.parametrize("seed", range(3))
def test_equals_brute_force_with_overlaps(spark, seed):
    rng = random.Random(seed)
    kinds = ["one", "two words", "three words here", "", "a longer line of six words"][:3 + seed]
    texts = {n: "\n".join(rng.choices(kinds, k=rng.randrange(1, 25))) for n in range(40)}
    found = line_dedup.dedup_lines(spark.createDataFrame([(n, t, "x", 1, 9) for n, t in texts.items()], DOCS), min_words=12).collect()
    assert {r["doc_id"]: r["text"] for r in found} == brute_force(texts, 12)
    assert {(r["_runs"], r["spans"]) for r in found} == {("x", 1)}
    assert all(r["lines_removed"] == len(texts[r["doc_id"]].split("\n")) - len(r["text"].split("\n")) for r in found if r["text"])


def test_first_copy_of_a_repeated_line_stays_whole(spark):
    line = "ten words stand in this one line for the test"
    rows = [(1, "\n".join([line] * 8), None, None, None), (2, "\n".join([line] * 6) + "\nown", None, None, None),
            (3, "\n".join(f"{line} {n}" for n in range(20_000)), None, None, None)]
    found = {r["doc_id"]: r for r in line_dedup.dedup_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[1]["text"] == "\n".join([line] * 5) and found[2]["text"] == "own" and found[3]["text"] == rows[2][1]


def test_no_documents(spark):
    assert line_dedup.dedup_lines(spark.createDataFrame([], DOCS)).count() == 0
