"""Spelling variants against a comparison of all pairs of words. All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from eventlens.llm import spelling

PICK = random.Random(4)
WORDS = ["".join(PICK.choice("abn") for _ in range(PICK.randint(4, 9))) for _ in range(3000)]
WORDS += ["straße"] * 9 + ["strasse"] * 9 + ["strase"] * 4 + ["Éclair"] * 3 + ["éclair"] * 7 + ["𝒳yzzy", "xyzzy", "yzzyy"] * 3
WORDS += ["x" * 5000] * 8 + ["x" * 5001] * 4 + ["x" * 4000 + "y" + "x" * 999] * 3 + ["", "a", None]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    lead = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[lead + (len(a) == len(b)):] == b[lead + 1:]


def expected_groups(words, letters, count, times):
    n = {w: k for w, k in Counter(words).items() if w and len(w) >= letters and k >= count}
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= times * n[w]}

    def root(word):
        return root(form[word]) if word in form else word
    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("limits", [(5, 3, 2), (1, 1, 3)])
def test_groups_equal_those_of_all_pairs(spark, limits):
    frame = spark.createDataFrame([(w, 1) for w in WORDS], "word string, n int")
    found = [tuple(r) for r in spelling.group_variants(frame, *limits).collect()]
    assert len(found) == len(set(found)) and set(found) == expected_groups(WORDS, *limits)


@pytest.mark.parametrize("block_words", [3, 40])
def test_crowded_buckets_lose_and_repeat_no_pair(spark, block_words):
    words = sorted({w for w in WORDS if w})
    frame = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    found = [(r["word"], r["near"], r["n"]) for r in spelling.near_words(frame, block_words).collect()]
    assert Counter(found) == Counter((a, b, i) for a in words for i, b in enumerate(words)
                                     if abs(len(a) - len(b)) < 2 and one_edit(a, b))


def test_words_are_runs_of_latin_letters(spark):
    texts = [None, "", "12 --", "Don't STOP\nÉtÉ x2y ÿ×naïve", "q" * 100_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert Counter(r["word"] for r in spelling.words_of(frame).collect()) == Counter(
        ["don", "t", "stop", "ÉtÉ", "x", "y", "ÿ×naïve", "q" * 100_000])


def test_chains_lead_to_the_last_word_and_empty_tables_give_none(spark):
    links = spark.createDataFrame([(str(i), str(i + 1)) for i in range(20)], "word string, form string")
    assert {r["root"] for r in spelling.follow(links).collect()} == {"20"}
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0
