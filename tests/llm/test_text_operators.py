"""Corpus operators on small made-up texts, against brute-force versions."""

import collections
import random
import re

import numpy as np
import pytest

from maitred.llm import (decontamination, licences, near_duplicates, quality_classifier,
                         quality_rules, substring_dedup)
from maitred.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, kept string"


def made_up(seed: int, n: int = 120) -> list[tuple]:
    """Made-up documents: random words, copies, near copies, shared passages, odd rows."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choices("abcdeéñ", k=rnd.randint(1, 5))) for _ in range(400)]
    shared = rnd.choices(words, k=50)
    texts = []
    for k in range(n):
        if k % 3 == 1:
            text = rnd.choice(texts)[:]
            for _ in range(k % 5):
                text[rnd.randrange(len(text))] = rnd.choice(words)
        else:
            text = rnd.choices(words, k=rnd.randint(3, 150))
            if k % 4 == 0:
                text += shared
        texts.append(text)
    rows = [(k, rnd.choice([" ", "\n", "  "]).join(t), "en", "x") for k, t in enumerate(texts)]
    odd = [None, "", " \t\n", "one", "One", "a b", "x " * 300, "  \x1c z", "ab\r\nab\r\nab"]
    return rows + [(n + k, t, None, None) for k, t in enumerate(odd)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(5), SCHEMA)


def shingle_sets(rows, size):
    out = {}
    for r in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or ""))
        out[r[0]] = ({tuple(w[i:i + size]) for i in range(len(w) - size + 1)}
                     or ({tuple(w)} if w else set()))
    return out


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, size):
    sets = shingle_sets(docs.collect(), size)
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                n = len(sets[a] & sets[b])
                if n and 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[g] == g for g in group.values()):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in near_duplicates.near_duplicates(docs, size).collect()}
    assert got == {d: (len(s), group[d], group[d] == d) for d, s in sets.items()}
    left = near_duplicates.drop_near_duplicates(docs, size)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {d for d in sets if group[d] == d}


@pytest.mark.parametrize("size", [8, 35])
def test_repeated_passages_equal_brute_force(docs, size):
    texts = {r.doc_id: WORD.findall(r.text or "") for r in docs.collect()}
    seen = collections.Counter(tuple(w[i:i + size]) for w in texts.values()
                               for i in range(len(w) - size + 1))
    want = {}
    for d, w in texts.items():
        gone = {j for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1
                for j in range(i, i + size)}
        want[d] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text)
           for r in substring_dedup.remove_repeated_passages(docs, size).collect()}
    assert got == want


def test_equal_rows_without_id_are_documents_of_their_own(spark):
    text = " ".join(map(str, range(40)))
    rows = substring_dedup.remove_repeated_passages(
        spark.createDataFrame([(None, text), (None, text)], "doc_id bigint, text string")).collect()
    assert [r.n_removed for r in rows] == [40, 40]


def test_index_counts_weighted_windows():
    rnd = np.random.default_rng(1)
    for size in (3, 5, 8):
        base = rnd.integers(1, 6, 50)
        pieces = [np.append(base[a:a + 20], rnd.integers(1, 6, 3)) for a in rnd.integers(0, 30, 9)]
        weights = rnd.integers(1, 3, 9)
        length = np.array([len(p) for p in pieces])
        end = np.cumsum(length + 1) - 1
        symbols = np.concatenate([np.append(p, 0) for p in pieces])
        seen = collections.Counter()
        for p, w in zip(pieces, weights):
            for i in range(len(p) - size + 1):
                seen[tuple(p[i:i + size])] += w
        index = FMIndex(symbols, np.repeat(weights, length + 1), size)
        got = index.repeated_windows(end - length, end, size)
        want = np.zeros(len(symbols), bool)
        for p, e in zip(pieces, end):
            for i in range(len(p) - size + 1):
                want[e - len(p) + i] = seen[tuple(p[i:i + size])] > 1
        assert (got == want).all()


def test_quality_counts_equal_a_plain_count(docs):
    field = quality_rules.LineField(np.eye(quality_rules.N_FEATURES)[0], np.zeros((2, 2)))
    got = {r.doc_id: r for r in quality_rules.judge_documents(docs, field).collect()}
    for doc_id, text, *_ in docs.collect():
        w, lines, copies = WORD.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            if WORD.search(line):
                copies += line in lines
                lines.add(line)
        seen = collections.Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        twice = {j for i in range(len(w) - 7) if seen[tuple(w[i:i + 8])] > 1
                 for j in range(i, i + 8)}
        r = got[doc_id]
        failed = len(w) < 20 or 100 * len(twice) > 30 * len(w)
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), copies, len(twice))
        assert (r.base_failed, r.kept) == (failed, not failed)
    assert quality_rules.keep_good_documents(docs, field).columns == docs.columns


def labelled(spark):
    """Made-up documents: plain sentences are good, runs of symbols are bad."""
    rnd = random.Random(2)
    word = lambda: "".join(rnd.choices("abcdefgh", k=rnd.randint(2, 8)))
    line = lambda junk: " ".join(word() + "###" * junk for _ in range(12)) + "."
    rows = [(k, "\n".join(line(k % 3 == 0) for _ in range(4)), int(k % 3 != 0)) for k in range(300)]
    both = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    return both.select("doc_id", "text"), both.select("doc_id", "quality")


def test_classifier_and_line_labels_find_junk(spark):
    docs, labels = labelled(spark)
    truth = {r.doc_id: r.quality for r in labels.collect()}
    scored = quality_classifier.classify_quality(docs, labels).where("held_out").collect()
    assert len(scored) > 30 and all(r.predicted == truth[r.doc_id] for r in scored)
    kept = quality_rules.keep_good_documents(docs, quality_rules.train_field(docs, labels))
    assert {r.doc_id for r in kept.collect()} == {d for d, q in truth.items() if q}


def test_classifiers_without_labels_or_rows(spark, docs):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    scores = quality_classifier.classify_quality(docs, none).collect()
    assert len(scores) == docs.count() and {r.score for r in scores} == {0.5}
    empty = docs.where("false")
    assert quality_classifier.classify_quality(empty, none).isEmpty()
    assert near_duplicates.near_duplicates(empty).isEmpty()
    assert substring_dedup.remove_repeated_passages(empty).isEmpty()
    assert quality_rules.keep_good_documents(empty, quality_rules.train_field(empty, none)).isEmpty()


def test_leaks_are_found_and_clean_documents_left(spark, docs):
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choices("klmnopqr", k=5))
    items = [(k, " ".join(word() for _ in range(rnd.randint(15, 50)))) for k in range(20)]
    changed = items[3][1].split()
    changed[5] = "other"
    rows = docs.collect()
    leaks = [(1000 + k, f"{rows[k].text} {t.upper()}. {rows[k + 1].text}", "en", None)
             for k, (_, t) in enumerate(items[:10])] + [(2000, " ".join(changed), "en", None)]
    every = docs.union(spark.createDataFrame(leaks, SCHEMA))
    benchmark = spark.createDataFrame(items + [(99, None)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id)
             for r in decontamination.benchmark_leaks(every, benchmark).collect()}
    assert found == {(1000 + k, k) for k in range(10)} | {(2000, 3)}
    clean = decontamination.drop_leaked_documents(every, benchmark)
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in rows}
    assert decontamination.benchmark_leaks(every, benchmark.where("false")).isEmpty()


def planted_passages(spark, n_items, n_docs, places, sizes=(15, 60)):
    """Made-up documents and benchmark items of the same common and rare words; ``places``
    tells which items stand in a document."""
    rnd = np.random.default_rng(8)
    words = np.array(["".join(rnd.choice(list("abcdefgh"), 6)) for _ in range(20000)])
    draw = lambda n: list(words[(20000 * rnd.random(n) ** 2).astype(int)])
    items = [draw(rnd.integers(*sizes)) for _ in range(n_items)]
    rows = []
    for k in range(n_docs):
        text = draw(40)
        for item in places(k):
            text += items[item] + draw(60)
        rows.append((k, " ".join(text)))
    return (spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4),
            spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)],
                                  "item_id bigint, text string"))


def leaks_in(docs, items):
    return {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, items).collect()}


def test_every_item_of_a_large_benchmark_is_found(spark):
    docs, items = planted_passages(spark, 2000, 2100, lambda k: [k] if k < 2000 else [])
    assert leaks_in(docs, items) >= {(k, k) for k in range(2000)}


def test_an_item_in_a_third_of_all_documents_is_found(spark):
    docs, items = planted_passages(
        spark, 20, 1500, lambda k: [0] if k % 3 == 0 else [k // 3 % 20] if k % 30 == 1 else [])
    assert leaks_in(docs, items) >= {(k, 0) for k in range(0, 1500, 3)} | {
        (k, k // 3 % 20) for k in range(1, 1500, 30)}


def test_items_of_any_length_are_found(spark):
    for size in (6, 8, 10, 30, 300, 800):
        docs, items = planted_passages(spark, 100, 400, lambda k: [k] if k < 100 else [],
                                       (size, size + 1))
        found = leaks_in(docs, items)
        assert len(found & {(k, k) for k in range(100)}) >= 95, size
        assert len(found) <= 105, size


def test_licences_are_told_apart(spark, docs):
    rows = [(1, "some words\nReleased under the MIT License.\nmore"), (2, "Licensed under CC BY-NC 4.0."),
            (3, "All rights reserved."), (4, None), (5, "the terms of trade and public work"),
            (6, "licensed under the apache license version 2.0")]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id bigint, text string"),
                                   licences.train_notices(docs)).collect()
    assert {r.doc_id: r.licence for r in found} == {
        1: "MIT", 2: "CC BY-NC", 3: "unknown", 4: "none", 5: "none", 6: "Apache"}
    assert [n.line for n in found[0].notices] == [1]


def test_other_licences_and_wrapped_headers_are_found(spark, docs):
    rows = [(1, "This program is made available under the Eclipse Public License 2.0"),
            (2, "Distributed under the Boost Software License, Version 1.0."),
            (3, "SPDX-License-Identifier: ISC"),
            (4, "# Redistribution and use in source and binary forms, with or without\n"
                "# modification, are permitted provided that the following conditions\n# are met:"),
            (5, "This program is free software: you can redistribute it and/or modify\n"
                "it under the terms of the GNU General Public License as published by\n"
                "the Free Software Foundation, either version 3 of the License, or"),
            (6, "the program is subject to change\nand the source of this work is free")]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id bigint, text string"),
                                   licences.train_notices(docs)).collect()
    assert {r.doc_id: r.licence for r in found} == {
        1: "unknown", 2: "unknown", 3: "unknown", 4: "BSD", 5: "GPL", 6: "none"}


def test_blocks_of_a_family_find_every_link_between_components(spark, monkeypatch):
    import numpy as np

    from maitred.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 1500)
    draw = np.random.default_rng(5)
    sets = [np.unique(np.where(draw.random(40) < draw.random() / 3, draw.integers(100, 999, 40),
                               np.arange(40))).astype(np.uint64) for _ in range(60)]
    part = [0] * 20 + list(range(20, 60))
    rows = [(1, part[k], k, len(x), bytearray(x.tobytes())) for k, x in enumerate(sets)]
    members = spark.createDataFrame(
        rows, "family bigint, part bigint, doc_id bigint, n_shingles bigint, codes binary")
    found = {frozenset((part[r.a], part[r.b]))
             for r in near_duplicates.family_links(members, 80).collect()}
    want = {frozenset((part[a], part[b])) for a in range(60) for b in range(a)
            if part[a] != part[b] and 100 * len(np.intersect1d(sets[a], sets[b]))
            >= 80 * len(np.union1d(sets[a], sets[b]))}
    assert want and found == want
