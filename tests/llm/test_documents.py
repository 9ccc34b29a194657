"""Jobs on documents against plain Python versions of the same rules."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter
from itertools import combinations
from re import _parser

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from feedstream.llm import contamination, licences, lines, near_copies, quality, repeats

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def test_repeated_passages(docs, texts):
    own = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[p : p + 35]) for w in own for p in range(len(w) - 34))
    expected = {}
    for i, w in enumerate(own):
        hit = {q for p in range(len(w) - 34) if seen[tuple(w[p : p + 35])] > 1 for q in range(p, p + 35)}
        expected[i] = (len(w), len(hit), b" ".join(x for p, x in enumerate(w) if p not in hit).decode())
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(docs).collect()}
    assert found == expected


def test_near_copies(docs, texts):
    sets = []
    for t in texts:
        w = (t or "").translate(LOWER).encode().split()
        sets.append(set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set())
    parent = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(parent[a], parent[b]), min(parent[a], parent[b])
            parent = [new if p == old else p for p in parent]
    found = near_copies.near_copies(docs, shingle=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), parent[i], parent[i] == i) for i, s in enumerate(sets)}


def test_a_large_group_is_not_compared_with_all_that_resemble_it(spark, monkeypatch):
    """Made up for the test: copies of one text with a few words replaced, and others with too many for most links."""
    rng = np.random.default_rng(5)
    said = []
    for i in range(600):
        w = [f"w{p}" for p in range(100)]
        for p in rng.choice(100, rng.integers(0, 5) if i < 400 else rng.integers(6, 12), replace=False):
            w[p] = f"x{rng.integers(3000)}"
        said.append(" ".join(w))
    sets = [set(zip(t.split(), t.split()[1:])) for t in said]
    parent = list(range(600))
    for a, b in combinations(range(600), 2):
        if parent[a] != parent[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(parent[a], parent[b]), min(parent[a], parent[b])
            parent = [new if p == old else p for p in parent]
    compared, confirmed = [], near_copies._confirmed
    monkeypatch.setattr(near_copies, "_confirmed", lambda pairs, *rest: compared.append(pairs.count()) or confirmed(pairs, *rest))
    found = near_copies.near_copies(spark.createDataFrame(list(enumerate(said)), "doc_id long, text string"), shingle=2)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(parent))
    assert len(set(parent)) > 50 and sum(compared) < 30 * 600


def test_texts_without_an_id_do_not_part_near_copies(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = spark.createDataFrame([(None, text), (5, text), (9, f"{text} more"), (None, text)], "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id, r.kept) for r in near_copies.near_copies(rows).collect()), key=str)
    assert found == [(5, 5, True), (9, 5, False), (None, None, True), (None, None, True)]


def test_texts_that_share_an_id_keep_all_their_links(spark):
    say = lambda word: " ".join(f"{word}{i}" for i in range(60))
    near = lambda word: say(word).replace(f"{word}59", "other")
    # The first id stands for two sets, and each has a near copy.
    rows = [(1, say("a")), (1, say("b")), (2, near("a")), (3, near("b")), (4, say("b")), (5, say("c")), (6, near("c")), (6, say("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_copies.near_copies(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 1), (5, 5), (6, 5), (6, 5)]


def test_likelihood_estimates_overlap():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    r = near_copies.sketches([pool[:2000], pool[500:2500], pool[2000:]])
    guess = near_copies.likely_overlap(r[[0, 0]], r[[1, 2]], np.array([2000, 2000]), np.array([2000, 1000]))
    assert abs(guess[0] - 0.6) < 0.15 and guess[1] < 0.05
    assert (np.maximum(r[0], r[2]) == near_copies.sketches([pool])[0]).all()


@pytest.mark.parametrize("short", [False, True])
def test_benchmark_passages(spark, docs, texts, short):
    items = [(1, " ".join(texts[41].split()[10:50])), (2, texts[3]), (None, texts[2]), (4, None), (5, "...")]
    items += [(6, "ONE"), (7, " ".join(texts[5].split()[:4]))] if short else []
    windows = {}
    for i, t in items:
        w = words(t)
        n = min(13, len(w))
        for p in range(len(w) - n + 1) if n and i is not None else ():
            windows.setdefault(tuple(w[p : p + n]), set()).add(str(i))
    expected = {}
    for i, t in enumerate(texts):
        w, hit, found = words(t), set(), set()
        for n in {len(k) for k in windows}:
            for p in range(len(w) - n + 1):
                if (k := tuple(w[p : p + n])) in windows:
                    hit |= set(range(p, p + n))
                    found |= windows[k]
        expected[i] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    got = contamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got} == expected


def test_repeated_lines(spark):
    long = "this line is long enough to be compared with others"
    made = [f"{long}\nshort", f"first\n{long}", f"{long}s\nshort\n{long[:9]}{long[10:]}", f"x{long}x", None, ""]
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    marked = lines.with_repeated_lines(rows)
    assert [r.repeated_lines for r in marked.orderBy("doc_id").collect()] == [[], [1], [0, 1, 2], [0], [], []]
    left = marked.select("doc_id", lines.without_lines(F.col("text"), F.col("repeated_lines")).alias("t")).orderBy("doc_id")
    assert [r.t for r in left.collect()] == [made[0], "first", "", "", None, ""]


def test_longer_lines_may_differ_by_more(spark):
    import random

    rng = random.Random(5)
    made = []  # made up for the test: random lines, each followed by a copy with random changes
    for size in [40, 49, 51, 75, 92, 100, 122, 130, 171, 228, 300, 700]:
        for _ in range(6):
            base = rng.choices("abcdefgé ", k=size)
            made.append("".join(base))
            for _ in range(rng.randint(1, round(size**0.5) + 3)):
                at = rng.randrange(len(base))
                base[at : at + rng.randint(0, 1)] = rng.choices("xyz", k=rng.randint(0, 1))
            made.append("".join(base))
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    pairs = rows.toDF("i", "a").join(rows.toDF("j", "b"), F.expr("i < j")).select("j", F.levenshtein("a", "b").alias("edits"), F.least(F.length("a"), F.length("b")).alias("n"))
    near = {r.j for r in pairs.collect() if r.n >= 40 and r.edits <= (int(min(r.n / 10, r.n**0.5)) - 1) // 2 * 2 + 1}
    assert 20 < len(near) < 70
    assert {r.doc_id for r in lines.repeated_lines(rows).collect()} == near
    assert {r.doc_id for r in lines.repeated_lines(rows, in_tasks=True).collect()} == near


def test_lines_of_similar_length_are_compared_in_groups(spark, monkeypatch):
    """Only lines are dealt, never their substrings, and a crowded length is split."""
    import random

    rng = random.Random(3)
    made = []  # made up for the test: random lines, half of them copies with a few characters added
    for i in range(300):
        made.append("".join(rng.choices("abcdefgé ", k=rng.randint(60, 400))))
        made.append(made[-1][:30] + "x" * (i % 4) + made[-1][30:])
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    monkeypatch.setattr(lines, "GROUP_CHARS", 2000)
    assert {r.doc_id for r in lines.repeated_lines(rows, in_tasks=True).collect()} == set(range(1, 600, 2))
    sized = rows.select("doc_id", F.col("text").alias("line"), F.length("text").alias("length"), F.xxhash64("text").alias("a"))
    monkeypatch.undo()
    dealt = lines._by_length(sized, sized)
    assert dealt.where("mine").count() == 600 and dealt.count() < 1800


@pytest.mark.parametrize("edits", [1, 2])
def test_edit_distance(spark, edits):
    import random

    rng = random.Random(edits)
    rows = [tuple("".join(rng.choices("abé😀", k=rng.randint(0, 7))) for _ in "ab") for _ in range(800)]
    pairs = spark.createDataFrame(rows, "a string, b string")
    assert pairs.where(lines.within_edits(F.col("a"), F.col("b"), edits) != (F.levenshtein("a", "b") <= edits)).count() == 0


def test_licence_statements(spark):
    said = [
        "Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: MIT", "MIT license, mit LICENSE", None, "",
        "GNU General Public License", "mitlicense",
    ]
    rows = spark.createDataFrame(list(enumerate(said)), "doc_id long, text string")
    found = {r.doc_id: r for r in licences.licence_statements(rows).collect()}
    assert [[tuple(p) for p in found[i].phrases] for i in range(7)] == [[(3, "apache")], [], [(0, "mit"), (2, "mit")], [], [], [(1, "gpl")], []]
    assert [sorted({s.label for s in found[i].statements}) for i in range(7)] == [["apache"], ["mit"], ["mit"], [], [], ["gpl"], []]
    assert len(licences.signatures()) > 200


def test_licences_are_found_by_their_own_words(spark):
    said = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "zlib": "2. Altered source versions must be plainly marked as such, and must not be misrepresented",
        "unlicense": "This is free and unencumbered software released into the public domain.",
        "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public",
        "none": "He hereby granted the redistribution of altered copies; verbatim quotes endorse nothing",
    }
    rows = spark.createDataFrame([(i, f"Words before. {text} words after") for i, text in enumerate(said.values())], "doc_id long, text string")
    found = {r.doc_id: {s.label for s in r.statements} for r in licences.licence_statements(rows).collect()}
    assert [found[i] for i in range(7)] == [{label} - {"none"} for label in said]


def test_base_phrases_equal_a_plain_count(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    found = {r.doc_id: (r.n_words, sorted(map(tuple, r.phrases))) for r in licences.licence_statements(docs).collect()}
    for doc_id, text in docs.collect():
        words = WORD.findall((text or "").translate(LOWER))
        places = [(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        assert found[doc_id] == (len(words), sorted(places))


def spellings(pattern):
    """All texts that a pattern of groups, alternatives and optional parts stands for."""
    def read(parts):
        out = [""]
        for op, value in parts:
            name = str(op)
            if name == "LITERAL":
                own = [chr(value)]
            elif name == "IN":
                own = [chr(v) for _, v in value]
            elif name == "BRANCH":
                own = [t for branch in value[1] for t in read(branch)]
            elif name == "SUBPATTERN":
                own = read(value[3])
            else:
                assert name == "MAX_REPEAT" and value[:2] == (0, 1)
                own = ["", *read(value[2])]
            out = [a + b for a in out for b in own]
        return out

    return read(_parser.parse(pattern))


def test_every_licence_spelling_is_found(spark):
    named = [(label, text) for label, _, pattern in licences.NAMES for text in spellings(pattern)]
    assert ("sspl", "server side public") in named and ("mit", "expat") in named
    rows = spark.createDataFrame([(i, f"{text} license") for i, (_, text) in enumerate(named)], "doc_id long, text string")
    found = {r.doc_id: {s.label for s in r.statements} for r in licences.licence_statements(rows).collect()}
    assert [n for i, n in enumerate(named) if n[0] not in found[i]] == []


def test_quality_on_held_out_labels(spark, docs):
    import random

    rng = random.Random(3)
    plain = [f"word{i}" for i in range(200)]
    rows, labels = [], []
    for i in range(900):
        text = rng.choices(plain, k=80)
        bad = i % 3 == 0
        if bad:
            text[rng.randrange(80)] = rng.choice(["nasty", "vile"])
        rows.append((i, " ".join(text), "en", "a"))
        if i < 600:
            labels.append((i, 1, int(bad)))
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    scored = {r.doc_id: r.score for r in quality.score_documents(made, known).collect()}
    right = sum((scored[i] >= 0.5) == (i % 3 != 0) for i in range(600, 900))
    assert right >= 290
    unlabelled = quality.score_documents(docs, known.limit(0))
    assert {r.score for r in unlabelled.where("trim(text, ' \t\n') = '' or text is null").collect()} == {0.0}
    assert unlabelled.columns[: len(docs.columns)] == docs.columns


def test_quality_learns_from_all_unlabelled_documents(spark):
    """A rare word that no labelled document has is learned from pages that are surely good."""
    say = lambda i: f"word{i % 7} word{i % 11} " + ("rare" if i > 1000 and i % 333 == 0 else "often") * (i % 2)
    rows = [(i, say(i), "en", "ab"[i % 2]) for i in range(40_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(20)
    labels = spark.createDataFrame([(i, 1, 1 - i % 2) for i in range(1000)], "doc_id long, quality int, toxic int")
    model = quality.fit(docs, labels, ["lang", "source"])
    assert model.words[quality.word_features("rare")[0]] > 0


def test_views_teach_each_other(spark):
    """With few labels, a page's source tells what words mean, and words tell what sources are worth."""
    import random

    rng = random.Random(6)
    rows = []
    for i in range(6000):
        good = i % 2
        rows.append((i, " ".join([f"{'good' if good else 'bad'}{'abcdef'[rng.randrange(6)]}", *rng.choices(["plain", "common", "usual"], k=5)]), "en", f"{'well' if good else 'ill'}{rng.randrange(6)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(320)], "doc_id long, quality int, toxic int")
    features = quality._saved_features(docs, labels, ["lang", "source"])
    words, pages = quality._read(features.where("good is not null").orderBy("doc_id").toArrow())
    held_out = quality._read(features.where("good is null").orderBy("doc_id").toArrow())
    others = features.where("good is null").select("words", "page")
    good = np.arange(320) % 2
    right = []
    for rounds in (0, 3):
        model = quality.Model(pages)
        kept = model.learn(words, pages, good, others, rounds)
        right.append([((score >= 0.5) == np.arange(5680) % 2).mean() for score in model.score(*held_out)])
    assert any(k[0] for k in kept) and any(k[1] for k in kept)
    assert all(after >= before - 0.002 for before, after in zip(*right)) and right[1][0] > right[0][0]


def test_co_training_is_no_worse_than_labels_alone(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0
    right = []
    for rounds in (0, 2):
        scores = quality.document_scores(docs, labels.where(~held_out), rounds=rounds)
        told = scores.join(labels.where(held_out), "doc_id")
        good = (F.col("quality") == 1) & (F.col("toxic") == 0)
        right.append(told.agg(F.avg(((F.col("score") >= 0.5) == good).cast("int"))).first()[0])
    assert right[1] >= right[0] - 0.005 and right[1] > 0.93, right


def test_word_features_are_packed_exactly():
    for words in ([], [0], [65535, 65536], [5, 70_000, 262_143], list(range(100))):
        assert quality._unpacked(quality._packed(np.array(words, np.int32))).tolist() == words


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([], "item_id long, text string")
    assert repeats.remove_repeats(none).count() == near_copies.near_copies(none).count() == lines.with_repeated_lines(none).count() == 0
    assert contamination.contamination(docs, items).where("n_hit > 0 or contaminated").count() == 0


def test_only_indexed_lines_are_held_while_others_pass():
    schema = pa.schema({"a": pa.int64(), "b": pa.int32(), "doc_id": pa.int64(), "version": pa.int64(), "n": pa.int32(), "line": pa.string(), "mine": pa.bool_()})
    read = []

    def batches():
        for i in range(5):
            read.append(i)
            line = "a line that stands in many documents with few changes" + "!" * (i > 0)
            yield pa.RecordBatch.from_pylist([{"a": i, "b": 0, "doc_id": i, "version": 0, "n": 0, "line": line, "mine": i == 0}], schema)

    found = lines._candidates(40)(batches())
    assert next(found).column("a").to_pylist() == [1] and read == [0, 1]
    assert [a for batch in found for a in batch.column("a").to_pylist()] == [2, 3, 4]


def test_comparing_lines_takes_little_memory():
    rng = np.random.default_rng(3)
    made = ["".join(map(chr, row)) for row in rng.integers(97, 123, (30_000, 120))]  # made up for the test: random lines
    n = len(made)
    columns = {"a": np.arange(n), "b": np.zeros(n, np.int32), "doc_id": np.arange(n), "version": np.zeros(n, np.int64), "n": np.zeros(n, np.int32)}
    batch = pa.RecordBatch.from_pydict(columns | {"line": made, "mine": np.arange(n) < n // 2})
    tracemalloc.start()
    try:
        assert list(lines._candidates(40)(iter([batch]))) == []
        assert tracemalloc.get_traced_memory()[1] < 70_000_000
    finally:
        tracemalloc.stop()
