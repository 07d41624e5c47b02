"""Toxicity by a weighted finite-state grammar over clauses.

Small transducers read a clause's words in turn. The first weighs insults and
threats, the next ones raise a match that is aimed at somebody, lower one that is
negated, and lower one that is reported speech. A text's score follows from the
clauses that matched; words outside a match do not count. Grammar words are
listed here in four languages; insults and their weights are learned from
labelled texts.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.shared import id_remainder, slices, stored, table, text_or_empty

# Words the grammar knows, in English, German, French and Spanish.
THREATS = frozenset("""kill hurt destroy beat stab shoot töten umbringen verletzen schlagen tuer tuerai frapper
    blesser matar mataré golpear herir""".split())
TARGETS = frozenset("you your yours du dich dir euch ihr tu toi te vous votre tú ti usted ustedes".split())
NEGATIONS = frozenset("not never no isn't aren't nicht nie kein keine ne pas jamais nunca".split())
REPORTS = frozenset("""said says wrote quoted called claimed sagte sagt schrieb zitierte dit écrit cité appelé
    dijo dice escribió citó""".split())

find_words = regex.compile(r"[\p{L}\p{N}_]+(?:'\p{L}+)?").findall
split_clauses = regex.compile(r"[.!?;:\n]+").split
STEM = 4  # fewest letters of a stem
PASSAGE = 5  # words that two texts share when one copies the other


@dataclass(frozen=True)
class Transducer:
    """Scales the weights of matches that stand within ``reach`` words after a trigger word.

    Its state is the number of words for which the trigger still holds.
    """
    triggers: frozenset
    factor: float
    reach: int

    def __call__(self, words: list[str], weights: list[float]) -> list[float]:
        holds, out = 0, []
        for word, weight in zip(words, weights):
            out.append(weight * self.factor if holds else weight)
            holds = self.reach if word in self.triggers else max(0, holds - 1)
        return out


#: Applied in this order to a clause's weights.
MODIFIERS = (Transducer(TARGETS, 1.25, 6), Transducer(NEGATIONS, 0.3, 3), Transducer(REPORTS, 0.3, 12))
#: A word of this weight is about a hundred times as frequent in toxic texts; it is not there by chance.
CERTAIN = 4.5


@dataclass(frozen=True)
class Grammar:
    """Weights are log-likelihood ratios; the two priors are log-odds of a toxic text.

    A stem stands for all words that begin with it. Texts of more than
    ``usual_words`` hold some matches by chance, so uncertain ones weigh less there.
    """
    insults: dict[str, float]
    prior: float
    prior_without_match: float
    threat: float = 4.0
    stems: dict[str, float] = field(default_factory=dict)
    usual_words: float = math.inf

    @cached_property
    def _heads(self) -> set[str]:
        return {stem[:STEM] for stem in self.stems}

    def weight(self, word: str) -> float:
        """The weight of an insult, as a whole word or by its shortest stem; else 0."""
        if word in self.insults or word[:STEM] not in self._heads:
            return self.insults.get(word, 0.0)
        return next((self.stems[word[:n]] for n in range(STEM, len(word) + 1) if word[:n] in self.stems), 0.0)

    def score(self, text: str) -> tuple[float, int]:
        """Probability that the text is toxic, and the number of clauses that matched.

        Every clause ends in a state: an insult or threat, or one that is only
        denied or reported. Of the latter the strongest counts, however many there are.
        """
        text = text.lower()
        present = set(find_words(text))
        if not (any(map(self.weight, present)) or (present & THREATS and present & TARGETS)):
            return _logistic(self.prior_without_match), 0
        best: dict[str, float] = {}
        matched = length = softened = 0
        for clause in split_clauses(text):
            words = find_words(clause)
            length += len(words)
            aimed = not TARGETS.isdisjoint(words)
            weights = [self.weight(w) or (self.threat if aimed and w in THREATS else 0.0) for w in words]
            if any(weights):
                matched += 1
                plain = weights
                for modify in MODIFIERS:
                    weights = modify(words, weights)
                for word, before, weight in zip(words, plain, weights):
                    if weight < before:
                        softened = max(softened, weight)
                    elif weight > best.get(word, 0.0):
                        best[word] = weight
        if not matched:
            return _logistic(self.prior_without_match), 0
        chance = math.log(max(1.0, length / self.usual_words))
        total = sum(weight if weight >= CERTAIN else max(0.0, weight - chance) for weight in [*best.values(), softened])
        return _logistic(self.prior + total), matched


def _logistic(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def passages(words: list[str], label: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the whole text and of a quarter of its five-word passages, and where these start.

    The passages' own hashes choose them, so copies of a text choose the same ones
    and an edit changes only those around it.
    """
    whole = np.frombuffer(blake2b(" ".join(words).encode(), digest_size=8).digest(), np.uint64)
    codes = np.array([zlib.crc32(word.encode()) for word in words], np.uint64)
    hashes = np.zeros(max(0, len(words) - PASSAGE + 1), np.uint64)
    for k in range(PASSAGE if len(hashes) else 0):
        hashes = (hashes ^ codes[k: k + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    starts = np.flatnonzero(hashes >> np.uint64(62) == 0)
    return (np.append(whole, hashes[starts]) ^ np.uint64(label)).view(np.int64), starts


@dataclass(frozen=True)
class Copies:
    """Passages that several texts of one label hold, in order, and the first row that holds each."""
    passages: np.ndarray
    owners: np.ndarray

    def new_words(self, words: list[str], label: int, row: int) -> set[str] | None:
        """Words outside passages copied from an earlier row; None if most of the text is copied."""
        if not len(self.passages):
            return set(words)
        hashes, starts = passages(words, label)
        at = np.minimum(np.searchsorted(self.passages, hashes), len(self.passages) - 1)
        copied = (self.passages[at] == hashes) & (self.owners[at] != row)
        if copied[0] or 2 * copied[1:].sum() > len(starts):
            return None
        kept, end = list(words), 0
        for start, drop in zip(starts, copied[1:]):
            if drop:  # from the last copied passage on, if none of the text's own lies between
                first = end or start
                end = start + PASSAGE
                kept[first:end] = [""] * (end - first)
            else:
                end = 0
        return set(kept) - {""}


def find_copies(sample: DataFrame) -> Copies:
    """Passages that occur in more than one ``row`` of the same ``label``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes = [np.unique(passages(words, label)[0]) for words, label in zip(
                (find_words(t.lower()) for t in batch.column("text").to_pylist()), batch.column("label").to_pylist())]
            rows = np.repeat(batch.column("row").to_numpy(), [len(h) for h in hashes])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(hashes)), pa.array(rows)], ["passage", "row"])

    shared = (sample.mapInArrow(cut, "passage long, row long").groupBy("passage")
              .agg(F.min("row").alias("owner"), F.count("*").alias("n")).where("n > 1")
              .select("passage", "owner").toArrow())
    found, owners = (shared.column(c).to_numpy() for c in ("passage", "owner"))
    order = np.argsort(found)
    return Copies(found[order], owners[order])


def even_shares(sizes: dict[str, int], total: int) -> dict[str, float]:
    """The share to take of each group, so that small groups stay whole and large ones give equally many."""
    shares, left = {}, total
    for done, (group, size) in enumerate(sorted(sizes.items(), key=lambda item: item[1])):
        taken = min(size, left / (len(sizes) - done))
        shares[group], left = taken / size, left - taken
    return shares


def sample_by_wording(documents: DataFrame, labels: DataFrame, max_rows: int, groups: int = 100) -> DataFrame:
    """About ``max_rows`` labelled texts as ``text`` and ``label``, spread over groups of like wording.

    A text's most frequent word, nearly always a function word, tells its language
    well enough to keep the texts of rare languages. Toxic and clean texts of a
    group are taken at the same rate. Ids labelled more than once are toxic if any label says so.
    """
    def wording(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tops = [Counter(find_words(t.lower())).most_common(1) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([top[0][0] if top else "" for top in tops], pa.string())],
                ["doc_id", "wording"])

    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("label")))
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    if known.count() > max_rows:
        found = texts.mapInArrow(wording, "doc_id long, wording string")
        known = stored(known.join(found.groupBy("doc_id").agg(F.min("wording").alias("wording")), "doc_id"), "wordings")
        sizes = {r["wording"]: r["count"] for r in known.groupBy("wording").count().orderBy(
            F.desc("count"), "wording").limit(groups).collect()}
        rest = known.count() - sum(sizes.values())
        shares = even_shares(sizes | ({None: rest} if rest else {}), max_rows)
        others = shares.pop(None, 0.0)
        rates = known.sparkSession.createDataFrame(list(shares.items()) or [("", 0.0)], "wording string, share double")
        known = F.broadcast(known.join(F.broadcast(rates), "wording", "left").where(
            F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.coalesce("share", F.lit(others)) * 1_000_000)
            .select("doc_id", "label"))
    return texts.join(known, "doc_id").select("text", "label")


def choose_stems(evidence: dict[str, float], counts: dict[str, tuple[int, int]]) -> set[str]:
    """The shortest beginnings that pool the evidence of several endings.

    Keys are beginnings of words, and whole words with a blank behind. One that
    adds no text to a longer one is left out, and so is one whose evidence is
    thinned by harmless words: it must have 80% of the best among the longer ones.
    """
    best, repeated = dict(evidence), set()
    for state in evidence:
        for n in range(STEM, len(state)):
            if state[:n] in best:
                best[state[:n]] = max(best[state[:n]], evidence[state])
        if counts.get(state[:-1]) == counts[state]:
            repeated.add(state[:-1])
    fit = {s for s in evidence if s not in repeated and evidence[s] >= 0.8 * best[s]}
    return {s for s in fit if not any(s[:n] in fit for n in range(STEM, len(s)))}


def learn_grammar(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000, certainty: float = 3.0) -> Grammar:
    """Insults are the words and stems that stand in toxic texts more often than chance allows.

    At most about ``max_rows`` labelled texts are used. Copies are no further
    evidence: of a passage that several texts hold, only the first counts, and a
    text that is mostly copied does not count. The evidence of a word or stem must
    exceed the logarithm of the number tested by ``certainty``, so that rare words
    of a large vocabulary do not get in by luck. Without toxic texts no word is an insult.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            states = list(seen[0].keys() | seen[1].keys())
            return pa.RecordBatch.from_arrays(
                [pa.array(states, pa.string()), *(pa.array([seen[k][s] for s in states], pa.int64()) for k in (1, 0))],
                ["state", "toxic", "clean"])

        seen = {0: Counter(), 1: Counter()}
        for batch in slices(batches):
            for text, label, row in zip(*(batch.column(c).to_pylist() for c in ("text", "label", "row"))):
                words = find_words(text.lower())
                new = copies.new_words(words, label, row)
                if new is not None:
                    seen[label].update({w[:n] for w in new for n in range(STEM, len(w) + 1)})
                    seen[label].update(w + " " for w in new)
                    seen[label][""] += 1  # texts
                    seen[label][" "] += len(words)
            if len(seen[0]) + len(seen[1]) > 500_000:
                yield flush()
                seen = {0: Counter(), 1: Counter()}
        yield flush()

    sample = stored(sample_by_wording(documents, labels, max_rows).withColumn(
        "row", F.monotonically_increasing_id()), "toxicity-sample")
    copies = find_copies(sample)
    counts = (sample.mapInArrow(count, "state string, toxic long, clean long")
              .groupBy("state").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))).persist()
    totals = {r["state"]: r for r in counts.where("state in ('', ' ')").collect()}
    toxic, clean = (totals[""]["toxic"], totals[""]["clean"]) if totals else (0, 0)
    usual = totals[" "]["clean"] / clean if clean else 0
    share = (toxic + 0.5) / (toxic + clean + 1)
    tested = counts.where("toxic + clean > 1").count()
    part = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    evidence = (F.col("toxic") * F.log(part / share)
                + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - part) / (1 - share))).otherwise(0.0))
    rows = {r["state"]: r for r in counts.where(~F.col("state").isin("", " ") & (F.col("toxic") > 0) & (part > share)).where(
        evidence > math.log(tested + 1) + certainty).withColumn("evidence", evidence).collect()}
    counts.unpersist()
    chosen = choose_stems({s: r["evidence"] for s, r in rows.items()},
                          {s: (r["toxic"], r["clean"]) for s, r in rows.items()})
    weights = {s: math.log((rows[s]["toxic"] + 0.5) / (toxic + 1)) - math.log((rows[s]["clean"] + 0.5) / (clean + 1))
               for s in chosen}
    return Grammar({s[:-1]: w for s, w in weights.items() if s[-1] == " "}, math.log(share / (1 - share)), math.log(0.02),
                   stems={s: w for s, w in weights.items() if s[-1] != " "}, usual_words=usual or math.inf)


def score_texts(documents: DataFrame, grammar: Grammar) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and the ``matched_clauses`` of every whole text.

    A null, empty or unmatched text gets the low score of texts without a match.
    Repeated rows each give a row.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores, matched = zip(*map(grammar.score, batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(matched, pa.int32())],
                                             ["doc_id", "score", "matched_clauses"])

    return documents.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        score, "doc_id long, score double, matched_clauses int")


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = id_remainder("doc_id", 3) == 1
    grammar = learn_grammar(documents, labels.where(~held_out))
    return score_texts(documents, grammar).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "matched_clauses")
