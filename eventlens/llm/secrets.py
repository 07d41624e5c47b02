"""Secrets in texts: known token shapes, and credentials that are hard to guess.

Fixed patterns find assignments, access keys and long hexadecimal strings. A
credential in any other form is judged by what it would cost to guess: the value
after words such as "password is" is cut into dictionary words, dates, repeats,
keyboard walks and characters tried one by one, in the way that takes the fewest
guesses. "Password: required" costs little and is no secret; a random value is.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.shared import slices, stored, table, text_or_empty
from eventlens.llm.spelling import words_of

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile("[0-9a-f]{24,}")
#: What names a credential, in four languages, what links it to its value, and the value.
CREDENTIAL = re.compile(r"""
    (?: (?: pass(?:word|wd|phrase|code|wort)? | pwd | secret | token | credentials? | (?:api|access|private|auth)[ _-]?key
          | kennwort | contraseña | clave | mot\ de\ passe )
        ["'`]? \s{0,3} (?: [:=]>? | \b(?:is|ist|est|es|lautet)\b ) \s{0,3}
      | \b bearer \s
      | ://[^\s:/@]{1,64}: (?=[^\s/@]{1,256}@) )
    (?: "(?P<double>[^"\n]{6,})" | '(?P<single>[^'\n]{6,})' | (?P<bare>[^\s"'`<>@]{6,}) )""", re.IGNORECASE | re.VERBOSE)
#: One of these is part of every match above.
HINTS = ("pass", "pwd", "secret", "token", "credential", "key", "kennwort", "contraseña", "clave", "bearer", "://")
KINDS = ("assign", "access", "hex", "guess")
FINDINGS = "array<struct<kind:string,start:int,end:int,bits:double>>"

DATE = re.compile(r"""(?:19|20)\d\d
    | (?:19|20)?\d\d (?P<s>[-/.]?) (?:0\d|1[0-2]) (?P=s) (?:[0-2]\d|3[01])
    | (?:[0-2]\d|3[01]) (?P<t>[-/.]?) (?:0\d|1[0-2]) (?P=t) (?:19|20)?\d\d""", re.VERBOSE)
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
STEPS = frozenset(pair for row in KEY_ROWS for a, b in zip(row, row[1:]) for pair in (a + b, b + a))
SHARE = 1 << 18  # a dictionary word is at least one in so many words, so there are at most as many


class GuessCost:
    """Bits of guessing that a value takes, if its guesser knows how often each word is used.

    ``words`` gives the bits of each dictionary word. A repeat or a walk costs
    ``turn`` bits when it begins and little for each further character.
    """

    def __init__(self, words: dict[str, float], turn: float = 3.0, longest_period: int = 8):
        self.words, self.turn, self.periods = words, turn, range(1, longest_period + 1)
        self.longest = max(map(len, words), default=0)
        self.bits = lru_cache(maxsize=50_000)(self._bits)

    def word(self, typed: str, low: str, plain: str) -> float:
        """Bits of one dictionary word, with its capitals and look-alike digits; infinite for other text."""
        bits, swaps = self.words.get(low), 0
        if bits is None:
            bits, swaps = self.words.get(plain, math.inf), sum(a != b for a, b in zip(low, plain))
        capitals = 0 if typed == low else 1 if typed[1:] == low[1:] or typed.isupper() else len(typed)
        return bits + swaps + capitals

    def _bits(self, value: str) -> float:
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in value)
        plain = low.translate(LOOKALIKES)
        classes = ((10, r"[0-9]"), (26, r"[a-z]"), (26, r"[A-Z]"), (33, r"[!-/:-@\[-`{-~ ]"), (100, r"[^ -~]"))
        single = math.log2(sum(size for size, found in classes if re.search(found, value)) or 1)
        best, walk, repeats = [0.0], math.inf, dict.fromkeys(self.periods, math.inf)
        for end in range(1, len(value) + 1):
            at, before = end - 1, best[-1]
            walk = min(walk, before + self.turn) + 1 if at and low[at - 1:end] in STEPS else math.inf
            cost = min(before + single, walk)
            for period in self.periods:
                again = at >= period and value[at] == value[at - period]
                repeats[period] = min(repeats[period], before + self.turn) + 0.25 if again else math.inf
                cost = min(cost, repeats[period])
            for size in range(3, min(self.longest, end) + 1):
                if low[end - size:end] in self.words or plain[end - size:end] in self.words:
                    part = slice(end - size, end)
                    cost = min(cost, best[end - size] + self.word(value[part], low[part], plain[part]))
            if value[at].isdigit():
                for size in (4, 6, 8, 10):
                    if size <= end and DATE.fullmatch(value, end - size, end):
                        cost = min(cost, best[end - size] + math.log2(200 if size == 4 else 200 * 366))
            best.append(cost)
        return best[-1]


def find_secrets(text: str, cost: GuessCost, min_bits: float = 40.0) -> list[tuple[str, int, int, float | None]]:
    """``(kind, start, end, bits)`` of every finding, by start and then kind.

    Places count code points; ends are exclusive. Only findings of the kind
    ``guess`` have bits; they cover the value alone.
    """
    low, found = text.lower(), []
    if any(hint in low for hint in HINTS):
        found += [("assign", *m.span(), None) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
        for match in CREDENTIAL.finditer(text):
            value = match[match.lastgroup]
            start = match.start(match.lastgroup)
            if match.lastgroup == "bare":
                value = value.rstrip(".,;:!?)]}")
            bits = cost.bits(value)
            if bits >= min_bits:
                found.append(("guess", start, start + len(value), bits))
    found += [("access", *m.span(), None) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span(), None) for m in HEXADECIMAL.finditer(text)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def learn_dictionary(documents: DataFrame, share: int = SHARE) -> dict[str, float]:
    """Bits of each word of three letters or more that makes up at least one in ``share`` of all words.

    There cannot be more than ``share`` such words, however many documents there are.
    """
    counted = stored(words_of(documents).groupBy("word").agg(F.count("*").alias("n")), "word-counts")
    total = counted.agg(F.sum("n")).first()[0] or 0
    usual = counted.where((F.length("word") >= 3) & (F.col("n") * share >= total))
    return {word: math.log2(total / n) for word, n in usual.select("word", "n").toLocalIterator()}


def scan_documents(documents: DataFrame, dictionary: dict[str, float], min_bits: float = 40.0) -> DataFrame:
    """``doc_id`` and the ``findings`` of every whole text, as ``find_secrets`` gives them.

    Null and empty texts have none; repeated rows each give a row; columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cost = GuessCost(dictionary)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("bits", pa.float64())]))
        for batch in slices(batches):
            found = [[dict(zip(("kind", "start", "end", "bits"), f)) for f in find_secrets(text, cost, min_bits)]
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "findings"])

    return documents.select("doc_id", text_or_empty().alias("text")).mapInArrow(scan, f"doc_id long, findings {FINDINGS}")


def _count(kind: str) -> Column:
    return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _spans(findings: str | Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def scan_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents, counted by pattern and as places in the text."""
    documents = table(spark, folder, "documents")
    fixed = F.filter("findings", lambda f: f["kind"] != "guess")
    return scan_documents(documents, learn_dictionary(documents)).select(
        "doc_id", *map(_count, KINDS), F.sha2(_spans(fixed), 256).alias("base_sha256"), _spans("findings").alias("spans"))
