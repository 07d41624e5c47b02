"""Secret scans. All credentials below are made up for the tests."""

from __future__ import annotations

import math
import re
from itertools import product

import pytest

from eventlens.llm import secrets

WORDS = {"password": 10.0, "summer": 12.0, "required": 11.0, "sum": 13.0, "merit": 15.0, "horse": 13.0, "the": 5.0}
COST = secrets.GuessCost(WORDS)


@pytest.mark.parametrize("value", ["summerit", "Thesumm3r", "password1", "xthe", "2019sum", "SUMMER", "", "é!a"])
def test_cost_is_the_least_over_all_ways_to_cut_a_value(value):
    cost = secrets.GuessCost(WORDS, turn=math.inf)  # without repeats and walks
    single = cost.bits(value[:1] + value[1:]) if not value else math.log2(sum(
        n for n, kind in ((10, "[0-9]"), (26, "[a-z]"), (26, "[A-Z]"), (33, "!"), (100, "é")) if re.search(kind, value)))

    def part(text):
        low = text.lower()
        known = cost.word(text, low, low.translate(secrets.LOOKALIKES)) if len(text) > 2 else math.inf
        return min(known, single if len(text) == 1 else math.inf, math.log2(200) if re.fullmatch(r"(19|20)\d\d", text) else math.inf)
    ways = []
    for cuts in product([False, True], repeat=max(0, len(value) - 1)):
        at = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(value)]
        ways.append(sum(part(value[a:b]) for a, b in zip(at, at[1:]) if b > a))
    assert cost.bits(value) == pytest.approx(min(ways))


def test_patterns_cost_less_than_random_characters():
    easy = ["P4ssw0rd", "Summer2019!", "qwertyuiop", "aaaaaaaaaaaa", "abcabcabcabc", "12.03.1987", "19870312", "required"]
    assert all(COST.bits(v) < 30 for v in easy)
    assert all(COST.bits(v) > 45 for v in ["xK9#mQ2$", "04dbebab91ab85687d33", "thehorsesummerpasswordmerit"])


def test_only_values_of_credentials_that_are_hard_to_guess_are_added():
    texts = {"The password is xK9#mQ2$vL7p.": "xK9#mQ2$vL7p", "Authorization: Bearer abcDEF123ghiJKL456": "abcDEF123ghiJKL456",
             "postgres://bob:s3cr3tZq81x@host/db": "s3cr3tZq81x", 'mot de passe : "le9Zk!x02 pq"': "le9Zk!x02 pq",
             "the password is required": None, "order xK9#mQ2$vL7p": None, "pwd: aaaaaaaaaaaaaa": None}
    for text, value in texts.items():
        found = [text[start:end] for kind, start, end, _ in secrets.find_secrets(text, COST) if kind == "guess"]
        assert found == ([value] if value else [])


def plain_search(text):
    """Every fixed pattern as a plain search whose short matches are dropped afterwards."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_fixed_patterns_in_whole_and_odd_texts(spark):
    key, number = "AKIA" + "Q7" * 8, "0a1b" * 6
    texts = [None, "", f"token={number}", f"𝒳 é API_KEY : '{number}' {key} AKIAAKIA{key}", f'secret: token": abcdefg {key[:-1]}',
             "ſecret = abcdefgh", "x " * 200_000 + f"Passwd='{number}", number * 1000, "password=" * 40, f"a{number[:-2]} {number}g"]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] * 2, "doc_id long, text string, findings int")
    rows = secrets.scan_documents(frame, WORDS).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        found = [(f["start"], secrets.KINDS.index(f["kind"]), f["end"]) for f in row["findings"] if f["kind"] != "guess"]
        assert found == plain_search(texts[row["doc_id"]] or "")
    assert secrets.scan_documents(frame.limit(0), {}).count() == 0


def test_dictionary_holds_usual_words_only(spark):
    frame = spark.createDataFrame([(1, "the horse " * 50 + "rare it"), (2, None)], "doc_id long, text string")
    assert secrets.learn_dictionary(frame, 40) == pytest.approx({"the": math.log2(102 / 50), "horse": math.log2(102 / 50)})
    assert secrets.learn_dictionary(frame.limit(0)) == {}
