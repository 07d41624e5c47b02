"""Corpus operators against brute force, round trips and held-out labels.

All texts below are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm import (archives, byte_pairs, components, fingerprints, jaccard, language, packing, quality,
                           token_counts, toxicity, vectors)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = [
    None, "", " ", "\n\n\t ", "a", "A b", "one two three four", "one two three four five", "x" * 3000,
    "naïve café 日本語 текст 12345 don't <|endoftext|> end", "<|endoftext|>", "word " * 2500, "word " * 2500,
    "  leading and trailing  ", " no-break　blank", "tabs\tand\r\nlines\n\n  indented",
]


def frame(spark, texts, **more):
    """Documents with ids from 0 and columns whose names the operators use themselves."""
    rows = [(i, t, "clash", 7, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    extra = "".join(f", {name} string" for name in more)
    return spark.createDataFrame(rows, f"doc_id long, text string, score string, ids int{extra}")


def empty(spark):
    return frame(spark, []).limit(0)


def prose(seed, words, vocabulary=4000):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(words))


def test_byte_pairs_match_the_library_and_round_trip(spark):
    ranks = byte_pairs.read_ranks(f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("t", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(3)
    texts = ODD_TEXTS + ["".join(pick.choice("aeinrst é本!  ") for _ in range(400)) for _ in range(20)]
    rows = byte_pairs.encode_texts(frame(spark, texts), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    assert byte_pairs.encode_texts(empty(spark), ranks).count() == 0


def test_token_counts_match_the_library(spark):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as saved:
        counted = token_counts.count_tokens(frame(spark, ODD_TEXTS), saved.read()).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in counted} == {
        i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
        for i, t in enumerate(ODD_TEXTS)}


def test_packing_keeps_every_token_and_fills_sequences(spark):
    library = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    texts = ODD_TEXTS + [prose(i, 10 * i) for i in range(40)]
    docs = frame(spark, texts)
    placed = packing.pack_documents(docs, TOKENIZERS, capacity=256, end_id=2)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in placed.collect():
        part = ids[r["doc_id"]][r["start"]: r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
        sequences[r["sequence_id"]].append((r["offset"], part))
        documents[r["doc_id"]].append((r["piece"], part))
    assert all(sum((p for _, p in sorted(parts)), []) == ids[i] for i, parts in documents.items())
    packed = {s: sum((p for _, p in sorted(parts)), []) for s, parts in sequences.items()}
    assert all(len(p) <= 256 for p in packed.values())
    assert all(offset == sum(len(p) for o, p in parts if o < offset) for parts in sequences.values() for offset, _ in parts)
    assert len(packed) <= 1.05 * sum(map(len, ids.values())) / 256 + 1
    real = packing.sequences(docs, placed, f"{TOKENIZERS}/byte_bpe_50k.json", 256, 2)
    assert {r["sequence_id"]: r["ids"] for r in real.collect()} == packed


def test_matching_equals_best_fit_one_document_at_a_time():
    pick = random.Random(5)
    for _ in range(30):
        lengths = sorted((pick.randint(1, 50) for _ in range(200)), reverse=True)
        gaps = []
        for length in lengths:
            fitting = [g for g in gaps if g >= length]
            if fitting:
                gaps.remove(min(fitting))
            gaps.append((min(fitting) if fitting else 50) - length)
        plan = packing.match_runs({n: lengths.count(n) for n in set(lengths)}, 50)
        assert len({s + i for _, a, b, s, _ in plan for i in range(b - a)}) == len(gaps)


@pytest.mark.parametrize("block_shingles", [150_000, 300])
def test_similarity_join_finds_the_same_groups_as_all_pairs(spark, block_shingles):
    pick, texts = random.Random(1), list(ODD_TEXTS)
    for base in (prose(100, 60), prose(101, 200)):  # many copies, changed in different places
        for _ in range(40):
            words = base.split()
            for _ in range(pick.randint(0, 3)):
                words[pick.randrange(len(words))] = f"new{pick.random()}"
            texts.append(" ".join(words))
    passage = prose(102, 50)
    texts += [f"{passage} {prose(200 + i, 60)}" for i in range(30)] + [prose(102, 50).upper()]
    sets = []
    for text in texts:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
            {9: " ", 10: " ", 11: " ", 12: " ", 13: " "}).split(" ")
        words = [w for w in words if w]
        sets.append({tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = jaccard.group_similar(frame(spark, texts), block_shingles=block_shingles).collect()
    assert sorted(map(tuple, found)) == [(i, len(s), group[i]) for i, s in enumerate(sets)]


def test_similarity_join_of_nothing(spark):
    assert jaccard.group_similar(empty(spark)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 100), (7, 7), (200, 201)]
    found = {r["id"]: r["component"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 61)}, 201: 200}


def test_archives_round_trip(spark):
    html = ["<p>one</p>", None, "", "<p>one</p>", "WARC/1.1\r\n\r\nlooks like a record", "é" * 5000, "<p>one</p>"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a.example/{i} x", h, "clash") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, digest string")
    path = f"{spark.conf.get('spark.checkpoint.dir')}/archive-test-{random.random()}"
    archives.write_archives(pages, path, pages_per_file=3)
    rows = archives.assemble_transactions(archives.read_archives(spark, path)).collect()
    last = {h or "": i for i, h in enumerate(html)}
    assert len(rows) == len(html)
    for row in rows:
        i = int(row["capture_id"].split(":")[2])
        payload = (html[i] or "").encode()
        revisit = last[html[i] or ""] != i
        assert row["response"]["record_type"] == ("revisit" if revisit else "response")
        assert row["response"]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert bytes(row["response"]["payload"]) == (b"" if revisit else payload)
        assert row["metadata"]["payload_bytes"] == len(payload)
        assert row["request"]["payload"] is not None
    with pytest.raises(ValueError):
        list(archives.parse_records(b"WARC/1.1\r\nContent-Length: 10\r\n\r\ncut"))


def test_vector_search_equals_all_inner_products(spark):
    pick = np.random.default_rng(2)
    points = np.concatenate([pick.integers(-20, 20, (150, 6)), np.ones((100, 6), int), np.zeros((3, 6), int)])
    rows = [(i, [int(x) for x in p]) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vectors.search(table, F.col("vec_id") % 7 == 0, 5, rows_per_block=16, sample_rows=50)
    expected = set()
    for query in range(0, len(points), 7):
        scores = points @ points[query]
        best = sorted((i for i in range(len(points)) if i != query), key=lambda i: (-scores[i], i))[:5]
        expected |= {(query, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected
    assert vectors.search(table.where("vec_id = 0"), F.lit(True), 5).count() == 0
    assert vectors.search(table.limit(0), F.lit(True), 5).count() == 0


def test_fingerprints_estimate_similarity(spark):
    texts = ODD_TEXTS + [prose(i, 300, 600) for i in range(30)]
    ids = list(range(len(texts)))
    rows = {r["doc_id"]: r for r in fingerprints.compare_documents(frame(spark, texts), bins=256).collect()}
    assert sorted(rows) == ids

    def similarity(a, b):
        a, b = (Counter(t.lower().split()) for t in (a, b))
        return (a & b).total() / (a | b).total() if a | b else 1.0

    errors = []
    for i in ids:
        text, following = texts[i] or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        if i > len(ODD_TEXTS):
            errors.append(rows[i]["near_edited"] - similarity(text, edited))
            errors.append(rows[i]["near_next"] - similarity(text, following))
    assert abs(np.mean(errors)) < 0.02 and np.max(np.abs(errors)) < 0.2
    assert rows[11]["fingerprint"] == rows[12]["fingerprint"] != rows[10]["fingerprint"]
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"]
    assert fingerprints.compare_documents(empty(spark)).count() == 0


def test_fingerprints_tell_texts_apart_that_repeat_the_same_words_differently(spark):
    words = [f"w{i}" for i in range(400)]
    often, seldom = (" ".join(w for i, w in enumerate(words) for _ in range(9 if i % 2 == k else 1)) for k in (0, 1))
    samples = fingerprints.fingerprint(frame(spark, [often, seldom]), ["doc_id"], bins=256)
    a, b = (samples.where(F.col("doc_id") == k).select(F.col("samples").alias(name)) for k, name in ((0, "a"), (1, "b")))
    assert abs(a.crossJoin(b).select(fingerprints.likeness("a", "b")).first()[0] - 1 / 9) < 0.1


def test_texts_are_spliced_once_for_fingerprints_and_digests(spark, scratch_dir):
    frame(spark, [prose(i, 50) for i in range(5)]).write.parquet(f"{scratch_dir}/documents")
    compared = fingerprints.compare_documents(spark.read.parquet(f"{scratch_dir}/documents"))
    assert compared.count() == 5
    assert not [file for file in compared.inputFiles() if f"{scratch_dir}/documents" in file]


def test_fingerprints_of_repeated_and_missing_ids(spark):
    rows = [(0, "one two"), (1, "three four five"), (1, "three four five"), (None, "six"), (2, None)]
    found = fingerprints.compare_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    # A repeated id is joined with each of its copies; a row without an id cannot be.
    assert Counter(r["doc_id"] for r in found) == {0: 1, 1: 12, 2: 2}
    assert len({r["fingerprint"] for r in found}) == 3


def test_language_labels_spans_of_mixed_texts(spark):
    pick = random.Random(4)
    parts = {"aa": ["bada", "gado", "dabo", "boga"], "bb": ["sifi", "fisu", "sufi", "ufis"], "ru": ["мама", "рома", "дома"]}
    texts = [" ".join("".join(pick.choices(parts[lang], k=2)) for _ in range(40)) for lang in parts for _ in range(30)]
    langs = [lang for lang in parts for _ in range(30)]
    profiles = language.learn_profiles(frame(spark, texts + [None, "x"], lang=langs + ["aa", None]))
    mixed = [texts[0] + " " + texts[31], texts[61], None, "", "12 !?", "дома", texts[35]]
    found = {r["doc_id"]: r for r in language.identify(frame(spark, mixed), profiles).collect()}
    assert [(s["lang"], s["words"]) for s in found[0]["spans"]] == [("aa", 40), ("bb", 40)]
    assert [found[i]["lang_pred"] for i in range(1, 7)] == ["ru", "und", "und", "und", "ru", "bb"]
    assert found[2]["score"] == 0 and found[6]["score"] == 1
    none = language.learn_profiles(frame(spark, ["x"], lang=[None]))
    assert language.identify(frame(spark, ["some text"]), none).first()["lang_pred"] == "und"


def test_toxic_clauses_depend_on_their_context():
    grammar = toxicity.Grammar({"oaf": 5.0}, prior=-2.0, prior_without_match=-4.0)
    plain, _ = grammar.score("What an oaf.")
    assert plain > 0.7 and grammar.score("You are an oaf.")[0] > plain
    assert grammar.score("This is not oaf talk.")[0] < plain
    assert grammar.score("He said oaf.")[0] < plain
    assert grammar.score("I will kill you")[0] > grammar.score("They kill time")[0]
    assert grammar.score("")[0] == grammar.score("A calm day.")[0] < 0.1


def test_copies_of_a_toxic_text_are_no_further_evidence(spark):
    pick = random.Random(6)
    texts = [prose(300 + i, 40, 300) + (" oaf" if i < 40 else "") for i in range(240)]
    for i in range(80):  # copies of one toxic text, half of them with a changed word
        words = texts[0].split()
        if i % 2:
            words[pick.randrange(40)] = f"new{i}"
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(i, int(i < 40 or i >= 240)) for i in range(len(texts))], "doc_id long, toxic int")
    assert set(toxicity.learn_grammar(frame(spark, texts), labels).insults) == {"oaf"}


def test_inflected_insults_of_a_rare_language_are_learned(spark):
    texts, toxic = [], []
    for i in range(1260):
        rare, bad = i >= 1200, i % 5 == 0
        insult = f" bolard{'aeioumnrst'[i // 5 % 10]}{i % 7}" if rare else " oaf"
        texts.append(("le " if rare else "the ") * 5 + prose(1000 + i, 20, 300) + (insult if bad else ""))
        toxic.append((i, int(bad)))
    grammar = toxicity.learn_grammar(frame(spark, texts), spark.createDataFrame(toxic, "doc_id long, toxic int"), 300)
    assert grammar.score("le w1 bolardixx w2")[0] > 0.7 and grammar.score("the w1 oaf w2")[0] > 0.7
    assert grammar.score("le w1 w2 bola")[0] < 0.1 and grammar.score("the oafish w2")[0] < 0.1


@pytest.mark.parametrize("module, label", [(toxicity, "toxic"), (quality, "quality")])
def test_learned_scores_hold_on_held_out_documents(spark, sf001, module, label):
    scored = module.score_corpus(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    rows = scored.where(F.col("held_out") & F.col(label).isNotNull()).select("predicted", label).collect()
    assert sum(r["predicted"] == r[label] for r in rows) / len(rows) > 0.9


@pytest.mark.parametrize("learn, score, label", [
    (toxicity.learn_grammar, toxicity.score_texts, "toxic"), (quality.learn_quality, quality.score_texts, "quality")])
def test_scores_of_odd_texts_and_missing_labels(spark, learn, score, label):
    docs = frame(spark, ODD_TEXTS)
    for rows in ([], [(1, None)], [(4, 1), (4, 1), (5, 1)], [(i, i % 2) for i in range(len(ODD_TEXTS))]):
        model = learn(docs, spark.createDataFrame(rows, f"doc_id long, {label} int"))
        found = score(docs, model).collect()
        assert len(found) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in found)
        assert score(empty(spark), model).count() == 0


def test_pipeline_keeps_one_of_each_clean_document(spark, tmp_path_factory):
    import corpus_pipeline
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/pipeline-test-{random.random()}"
    texts = [None, "", *(prose(i, 80) for i in range(20)), prose(3, 80)]
    frame(spark, texts, lang=["xx"] * len(texts)).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(5, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.collect()} == set(range(2, 22))


def test_signatures_miss_no_similar_sets():
    rng = np.random.default_rng(5)
    sets = []
    for size in (1, 5, 16, 17, 60, 64, 65, 300):
        own = np.unique(rng.integers(-2**62, 2**62, size))
        # Sets with a few members exchanged or added lie on both sides of the threshold.
        sets += [own] + [np.unique(np.concatenate([own[size * cut // 100:], rng.integers(-2**62, 2**62, size * more // 100)]))
                         for cut, more in ((5, 5), (10, 10), (12, 12), (20, 0), (0, 25), (0, 26), (50, 50)) if size > 1]
    similar = np.array([any(100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
                            for k, b in enumerate(sets) if k != i) for i, a in enumerate(sets)])
    found = jaccard.may_have_partner(np.array([len(s) for s in sets]), [jaccard.signature(s) for s in sets], 80)
    assert similar.any() and not (similar & ~found).any()
    strangers = [np.unique(rng.integers(-2**62, 2**62, 500)) for _ in range(20)]
    assert not jaccard.may_have_partner(np.array([500] * 20), [jaccard.signature(s) for s in strangers], 80).any()


def test_reported_and_denied_insults_stay_below_the_threshold():
    grammar = toxicity.Grammar({"oaf": 7.2, "dolt": 7.2}, prior=-2.0, prior_without_match=-4.0, usual_words=400)
    mild = ["She is not an oaf.", "He said that she was called an oaf.", "He said oaf. They wrote dolt. She is no dolt!"]
    assert all(grammar.score(text)[0] < 0.7 for text in mild)
    assert all(grammar.score(text)[0] > 0.7 for text in ["What an oaf.", "He said oaf. She is a dolt.", "oaf " + "calm day. " * 50_000])


def test_more_languages_than_a_byte_can_number(spark):
    letters = "abcdefghijklm"
    words = [f"{a}{b}{a}{a}{b}" for a in letters for b in letters][:140]
    docs = frame(spark, [f"{w} " * 5 for w in words], lang=words)
    found = language.identify(docs, language.learn_profiles(docs)).collect()
    assert all(r["lang_pred"] == words[r["doc_id"]] for r in found)


@pytest.mark.parametrize("texts, languages, kept", [
    ([], None, set()), ([None, "", "12 !?"], None, set()), (["", "Some text", "Some text", "word " * 60_000], None, {1, 3}),
    (["", "Some text", "другой текст", "word " * 60_000], "xx", {1, 2, 3})])
def test_every_pipeline_stage_takes_odd_documents(spark, texts, languages, kept):
    import corpus_pipeline
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/pipeline-test-{random.random()}"
    frame(spark, texts, lang=[languages] * len(texts)).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == kept
