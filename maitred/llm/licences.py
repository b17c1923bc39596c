"""Licence notices in documents, by a trained paragraph classifier.

A paragraph is a line of a text, or neighbouring lines that all hold words of notices, as
in a wrapped header.  A logistic regression over word n-grams tells the
licence families, licence statements of no known family and ordinary text apart.  It is
trained on varied copies of the notices below, on pieces of them out of order and on a bounded sample of the corpus's own
paragraphs; a penalty keeps few n-grams, so most paragraphs of a corpus touch none.  A
temperature fitted on held-out copies calibrates the probabilities.  A family is reported
only if the paragraph also holds most word pairs of one of its notices; other licence
statements are ``unknown``.

Null and empty texts have no licence.  Case and punctuation don't count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maitred.llm.text_stats import Lines
from maitred.llm.words import PLAIN, Texts, Vocabulary, gram_codes, map_texts, narrow

#: Common short notices of licence families.
NOTICES = {
    "Apache": ["Licensed under the Apache License, Version 2.0",
               "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"],
    "BSD": ["Use of this source code is governed by a BSD-style license",
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3",
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation"],
    "LGPL": ["Licensed under the GNU Lesser General Public License"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC BY": ["Licensed under CC BY 4.0",
              "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC BY-SA": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons "
                 "Attribution-ShareAlike 4.0 International License"],
    "CC BY-NC": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons "
                 "Attribution-NonCommercial 4.0 International License"],
    "unknown": ["All rights reserved", "Licensed under the terms of the vendor agreement",
                "This document is released under a custom license of its author",
                "Use of this content is subject to the license terms of the publisher",
                "This program is made available under the Public License",
                "Distributed under the Software License, Version 1.0",
                "SPDX-License-Identifier"],
}
CLASSES = ["none", *NOTICES]
COPIES = 40
SAMPLE_PARAGRAPHS = 4000
GRAM_SIZES = (1, 2, 3)
COMMON_SHARE = 0.02
MIN_SIMILARITY = 0.6
#: Beginnings of words that tell of a licence by themselves.
TELLING = ("licen", "spdx", "rights", "reserved", "permi", "redistrib", "gnu", "cc", "by-",
           "apache", "mit", "bsd", "mozilla", "creative", "attribution", "http")


def line_grams(texts: Texts, lines: Lines, vocabulary: Vocabulary,
               paragraph: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(line, term) for every known n-gram inside a line, or inside a paragraph if each
    line's is given."""
    codes = texts.codes()
    line_of = np.repeat(np.arange(len(lines.start)) if paragraph is None else paragraph,
                        lines.n_words)
    found = []
    for size in GRAM_SIZES:
        at, term = vocabulary.find(gram_codes(codes, size))
        inside = line_of[at] == line_of[at + size - 1]
        found.append((line_of[at][inside], term[inside]))
    return tuple(np.concatenate(x) for x in zip(*found))


def all_grams(text: str) -> np.ndarray:
    codes = Texts(pa.array([text]), PLAIN).codes()
    return np.concatenate([gram_codes(codes, size) for size in GRAM_SIZES])


def word_pairs(text: str) -> set[int]:
    codes = Texts(pa.array([text]), PLAIN).codes()
    return set(gram_codes(codes, 2).tolist())


@dataclass
class NoticeModel:
    vocabulary: Vocabulary
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def chances(self, line: np.ndarray, term: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Class probabilities of lines, from their n-grams."""
        sums = np.stack([np.bincount(line, w[term], len(n_words)) for w in self.weights], axis=1)
        logits = (sums / np.sqrt(np.clip(n_words, 1, 40))[:, None] + self.bias) / self.temperature
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def varied_notices(seed: int = 3) -> list[tuple[str, str]]:
    """(family, text): notices with words left out and other words around them."""
    random, rows = np.random.default_rng(seed), []
    for family, notices in NOTICES.items():
        for notice in notices:
            words = notice.split()
            for copy in range(COPIES):
                kept = [w for w in words if copy == 0 or random.random() > 0.08]
                rows.append((family, " ".join(kept or words)))
    return rows


def plain_mixtures(seed: int = 4, n: int = 600) -> list[str]:
    """Pieces of notices without the words that tell of a licence, out of order."""
    random, pieces = np.random.default_rng(seed), []
    for notice in (notice for notices in NOTICES.values() for notice in notices):
        words = notice.lower().split()
        pieces += [" ".join(words[a:a + size]) for size in (1, 2, 3, 4)
                   for a in range(len(words) - size + 1)
                   if not any(w.startswith(TELLING) for w in words[a:a + size])]
    return [" ".join(random.choice(pieces, random.integers(1, 7))) for _ in range(n)]


def train_notices(docs: DataFrame, rounds: int = 400, penalty: float = 2e-4) -> NoticeModel:
    """Train on varied notices and at most SAMPLE_PARAGRAPHS lines of the corpus, which are
    chosen by hash and count as ordinary text unless they hold most of a notice."""
    lines = (docs.select(F.explode(F.split("text", "\n")).alias("line")).where("trim(line) <> ''"))
    sample = [r["line"] for r in
              lines.where(F.pmod(F.xxhash64("line"), F.lit(64)) == 0).groupBy("line").count()
              .orderBy(F.xxhash64("line", F.lit(1))).limit(SAMPLE_PARAGRAPHS).collect()]
    known = [word_pairs(n) for notices in NOTICES.values() for n in notices]
    plain = [x for x in sample
             if not any(len(word_pairs(x) & k) > 0.5 * len(k) for k in known)]
    rows = varied_notices() + [("none", x) for x in plain + plain_mixtures()]
    grams = np.unique(np.concatenate([all_grams(n) for notices in NOTICES.values()
                                      for n in notices]))
    seen = np.zeros(len(grams))
    for x in plain:
        seen[np.isin(grams, all_grams(x))] += 1
    vocabulary = Vocabulary(grams[seen <= max(1, COMMON_SHARE * len(plain))])
    texts = Texts(pa.array([x.replace("\n", " ") for _, x in rows]), PLAIN)
    own = Lines(texts)
    line, term = line_grams(texts, own, vocabulary)
    x = np.zeros((len(rows), len(vocabulary.codes)))
    np.add.at(x, (own.row[line], term), 1)
    x /= np.sqrt(np.clip(texts.n_words, 1, 40))[:, None]
    y = np.eye(len(CLASSES))[[CLASSES.index(f) for f, _ in rows]]
    held = np.arange(len(rows)) % 5 == 0
    weights, bias = np.zeros((len(CLASSES), x.shape[1])), np.zeros(len(CLASSES))
    train, truth = x[~held], y[~held]
    # Classes count alike, however many examples they have.
    each = (truth / truth.sum(axis=0).clip(1)).sum(axis=1) / len(CLASSES)
    softmax = lambda z: (e := np.exp(z - z.max(axis=1, keepdims=True))) / e.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        error = (softmax(train @ weights.T + bias) - truth) * each[:, None]
        weights -= 20 * error.T @ train
        bias -= 2 * error.sum(axis=0)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - 20 * penalty, 0)
    logits = x[held] @ weights.T + bias
    loss = lambda t: -np.log((softmax(logits / t) * y[held]).sum(axis=1) + 1e-12).mean()
    used = np.abs(weights).max(axis=0) > 0
    return NoticeModel(Vocabulary(vocabulary.codes[used]), weights[:, used], bias,
                       min(np.geomspace(0.25, 4, 25), key=loss))


def licences_found(column: pa.Array, model: NoticeModel) -> list[tuple[int, int, str, float, float]]:
    """(text, line, family, probability, similarity) of each licence notice."""
    texts = Texts(column, PLAIN)
    lines = Lines(texts)
    line, term = line_grams(texts, lines, model.vocabulary)
    touched, place = np.unique(line, return_inverse=True)
    if not len(touched):
        return []
    first = np.searchsorted(lines.row, lines.row)
    alone = statements(texts, lines, model, touched, touched, place, term)
    # Neighbouring lines with words of notices are also read as one paragraph.
    goes_on = (np.diff(touched) == 1) & (np.diff(lines.row[touched]) == 0)
    opens = np.flatnonzero(np.append(True, ~goes_on))
    last = touched[np.append(opens[1:], len(touched)) - 1]
    paragraph = np.arange(len(lines.start))
    paragraph[touched] = np.repeat(touched[opens], np.diff(np.append(opens, len(touched))))
    long = last > touched[opens]
    if long.any():
        line, term = line_grams(texts, lines, model.vocabulary, paragraph)
        heads, ends = touched[opens][long], last[long]
        use = np.isin(line, heads)
        joined = statements(texts, lines, model, heads, ends,
                            np.searchsorted(heads, line[use]), term[use])
        ends = dict(zip(heads.tolist(), ends.tolist()))
        for head, found in joined.items():
            own = [k for k in range(head, ends[head] + 1) if k in alone]
            if not own or found[0] != "unknown" and all(alone[k][0] == "unknown" for k in own):
                for k in own:
                    del alone[k]
                alone[head] = found
    return [(int(lines.row[k]), int(k - first[k]), *alone[k]) for k in sorted(alone)]


def statements(texts: Texts, lines: Lines, model: NoticeModel, heads: np.ndarray, ends: np.ndarray,
               place: np.ndarray, term: np.ndarray) -> dict[int, tuple[str, float, float]]:
    """(family, probability, similarity) of the licence statements among paragraphs, by first
    line; ``place`` and ``term`` are the paragraphs' n-grams."""
    chance = model.chances(place, term, lines.word_at[ends + 1] - lines.word_at[heads])
    best, found = chance.argmax(axis=1), {}
    known = {f: [word_pairs(n) for n in notices] for f, notices in NOTICES.items()}
    for k in np.flatnonzero(best):
        text = texts.bytes[lines.start[heads[k]]:lines.end[ends[k]]].tobytes()
        family, pairs = CLASSES[best[k]], word_pairs(text.decode(errors="replace"))
        alike = max(len(pairs & n) / len(n) for n in known[family])
        found[int(heads[k])] = (family if alike >= MIN_SIMILARITY else "unknown",
                                float(chance[k, best[k]]), alike)
    return found


def scan_licences(docs: DataFrame, model: NoticeModel) -> DataFrame:
    """Per document: doc_id, licence (the family of its surest notice, or none) and all
    notices with line number, family, probability and similarity."""
    notice = pa.struct([("line", pa.int64()), ("family", pa.string()),
                        ("probability", pa.float64()), ("similarity", pa.float64())])

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        notices = [[] for _ in range(part.num_rows)]
        for text, *found in licences_found(part.column("text"), model):
            notices[text].append(dict(zip(("line", "family", "probability", "similarity"), found)))
        surest = [max(n, key=lambda x: (x["family"] != "unknown", x["probability"]))["family"]
                  if n else "none" for n in notices]
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(surest), pa.array(notices, pa.list_(notice))],
            ["doc_id", "licence", "notices"])

    return map_texts(narrow(docs), work, "doc_id bigint, licence string, notices array<struct<"
                     "line: bigint, family: string, probability: double, similarity: double>>")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences of all documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return scan_licences(docs, train_notices(docs))
