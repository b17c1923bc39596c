"""Keep or reject documents by their counts and by labelling their lines.

Two fixed rules reject documents with fewer than 20 words or with more than
30 % of their words in repeated 8-word windows.  For the rest, a linear-chain
conditional random field labels each line as content or boilerplate: Viterbi
decoding finds the likeliest labels of the whole sequence of lines, and the
document stays if at least half of its words lie in content lines.

The field is trained by its exact likelihood on a bounded sample of runs of
lines from labelled documents; each line takes the label of its document.

Null and empty texts have no words and are rejected.  Repeated rows are judged
each.  Without labels of both kinds every line counts as content.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maitred.llm.quality_classifier import BARS, DIGITS, MARKS, STOPS, UPPER
from maitred.llm.text_stats import CONTINUED, SYMBOLS, Lines, counts
from maitred.llm.words import Texts, map_texts, narrow, slices

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
CONTENT_SHARE = 0.5
RUN_LINES = 40
SAMPLE_RUNS = 2000
N_FEATURES = 11


def line_features(texts: Texts, lines: Lines) -> np.ndarray:
    """One row of N_FEATURES numbers between 0 and about 1 per line."""
    edges = np.append(lines.start, len(texts.bytes))

    def of(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(sums[edges])

    chars = np.maximum(of(texts.inside & ~CONTINUED[texts.bytes]), 1)
    words = np.maximum(lines.n_words, 1)
    codes = texts.codes()
    echoes = np.zeros(len(codes), bool)
    echoes[1:] = codes[1:] == codes[:-1]
    echo = np.diff(np.concatenate([[0], np.cumsum(echoes)])[lines.word_at])
    share = lambda table: np.sqrt(of(table[texts.bytes]) / chars)
    return np.stack([
        np.ones(len(chars)), lines.n_words == 0, np.minimum(np.log1p(lines.n_words) / 5, 1),
        lines.repeated, share(SYMBOLS), share(UPPER), share(DIGITS), share(BARS) + share(MARKS),
        share(STOPS), np.minimum(chars / words / 10, 2), np.sqrt(echo / words),
    ], axis=1)


@dataclass
class LineField:
    """Weights of the line features for content against boilerplate, and the
    gain of a pair of neighbouring labels."""

    weights: np.ndarray
    pairs: np.ndarray

    def content(self, features: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The likeliest labels (True: content) of the lines of each text; ``row``
        names the text of each line.  All texts are decoded side by side."""
        n = len(row)
        gain = features @ self.weights
        opens = np.flatnonzero(np.diff(row, prepend=-1))
        length = np.diff(np.append(opens, n))
        back = np.zeros((n, 2), np.int8)
        best = np.zeros((len(opens), 2))
        best[:, 1] = gain[opens]
        labels = np.zeros(n, np.int8)
        for step in range(1, length.max(initial=0)):
            live = np.flatnonzero(length > step)
            ways = best[live][:, :, None] + self.pairs
            back[opens[live] + step] = ways.argmax(axis=1)
            best[live] = ways.max(axis=1)
            best[live, 1] += gain[opens[live] + step]
        labels[opens + length - 1] = best.argmax(axis=1)
        for step in range(length.max(initial=0) - 1, 0, -1):
            at = opens[length > step] + step
            labels[at - 1] = back[at, labels[at]]
        return labels == 1


def fit_field(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray,
              rounds: int = 200, decay: float = 1e-5) -> LineField:
    """Maximise the likelihood of labelled runs of lines.  ``features`` is runs x
    lines x features, filled up with zeros beyond each run's length."""
    runs, most, d = features.shape
    weights, pairs = np.zeros(d), np.zeros((2, 2))
    there = np.arange(most) < lengths[:, None]
    truth = labels[:, None] * there
    seen_pairs = np.zeros((2, 2))
    for label in (0, 1):
        seen_pairs[label, label] = np.maximum(lengths[labels == label] - 1, 0).sum()
    seen = np.einsum("rl,rld->d", truth, features)
    total, speed = there.sum(), [np.zeros(d), np.zeros((2, 2))]
    drift = [np.zeros(d), np.zeros((2, 2))]
    live, flat = there.T[:, :, None], features.reshape(-1, d)
    for k in range(1, rounds + 1):
        # Forward and backward chances, scaled to a sum of 1 at each line.
        gain = np.exp(np.clip(flat @ weights, -30, 30)).reshape(runs, most).T
        gain = np.stack([np.ones_like(gain), gain], axis=2)
        change = np.exp(np.clip(pairs, -30, 30))
        ahead, behind = np.empty((most, runs, 2)), np.ones((most, runs, 2))
        ahead[0] = gain[0]
        for t in range(1, most):
            step = (ahead[t - 1] / ahead[t - 1].sum(axis=1, keepdims=True)) @ change * gain[t]
            ahead[t] = np.where(live[t], step, ahead[t - 1])
        for t in range(most - 2, -1, -1):
            step = (gain[t + 1] * behind[t + 1]) @ change.T
            behind[t] = np.where(live[t + 1], step / step.sum(axis=1, keepdims=True), 1)
        chance = ahead * behind
        chance = (chance[:, :, 1] / chance.sum(axis=2)).T * there
        both = ahead[:-1, :, :, None] * change * (gain * behind)[1:, :, None]
        both = both / both.sum(axis=(2, 3), keepdims=True) * live[1:, :, :, None]
        slopes = [(seen - chance.ravel() @ flat) / total - decay * weights,
                  (seen_pairs - both.sum(axis=(0, 1))) / total - decay * pairs]
        for part, slope, m, v in zip((weights, pairs), slopes, drift, speed):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope ** 2 - v)
            part += 0.1 * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.99 ** k)) + 1e-8)
    return LineField(weights, pairs)


def line_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, run, features): consecutive runs of up to RUN_LINES lines."""

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = Texts(part.column("text"))
        lines = Lines(texts)
        features = line_features(texts, lines)
        first = np.searchsorted(lines.row, lines.row)
        run = (np.arange(len(first)) - first) // RUN_LINES
        cuts = np.flatnonzero(np.diff(lines.row, prepend=-1) | np.diff(run, prepend=-1))
        ends = np.append(cuts, len(run)) * N_FEATURES
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(lines.row[cuts])), pa.array(run[cuts]),
             pa.ListArray.from_arrays(ends.astype(np.int32), features.ravel())],
            ["doc_id", "run", "features"])

    return map_texts(narrow(docs), work, "doc_id bigint, run bigint, features array<double>")


def train_field(docs: DataFrame, labels: DataFrame, sample_runs: int = SAMPLE_RUNS) -> LineField:
    """Train on at most ``sample_runs`` runs of lines of documents whose quality
    is known, half of them of either quality, chosen by a hash of their place."""
    known = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), "quality")
    runs = line_runs(docs.join(F.broadcast(known.where("quality in (0, 1)")
                                           .orderBy(F.xxhash64("doc_id")).limit(5 * sample_runs)
                                           .select("doc_id")), "doc_id", "left_semi"))
    runs = runs.join(known, "doc_id")
    picked = [r for label in (0, 1) for r in
              runs.where(F.col("quality") == label)
              .orderBy(F.xxhash64("doc_id", "run"), "doc_id", "run").limit(sample_runs // 2)
              .collect()]
    quality = np.array([r["quality"] for r in picked])
    if len(set(quality.tolist())) < 2:
        return LineField(np.eye(N_FEATURES)[0], np.zeros((2, 2)))
    lengths = np.array([len(r["features"]) // N_FEATURES for r in picked])
    features = np.zeros((len(picked), RUN_LINES, N_FEATURES))
    for k, r in enumerate(picked):
        features[k, :lengths[k]] = np.reshape(r["features"], (-1, N_FEATURES))
    return fit_field(features, quality, lengths)


def judged(texts: pa.Array, field: LineField) -> dict[str, np.ndarray]:
    """Counts and verdicts of texts."""
    texts = Texts(texts)
    lines = Lines(texts)
    c = counts(texts, lines)
    content = field.content(line_features(texts, lines), lines.row)
    good = np.bincount(lines.row, weights=lines.n_words * content, minlength=len(c["n_words"]))
    failed = ((c["n_words"] < MIN_WORDS)
              | (100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"]))
    share = good / np.maximum(c["n_words"], 1)
    return c | {"base_failed": failed, "kept": ~failed & (share >= CONTENT_SHARE),
                "content_share": share}


def judge_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """doc_id, the five counts, base_failed, kept and content_share per document."""

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        found = judged(part.column("text"), field)
        return pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id")} |
                                          {k: pa.array(v) for k, v in found.items()})

    return map_texts(narrow(docs), work,
                     "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
                     "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, "
                     "kept boolean, content_share double")


def keep_good_documents(docs: DataFrame, field: LineField, text: str = "text") -> DataFrame:
    """The documents that the rules keep, with all their columns and no shuffle."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                yield part.filter(pa.array(judged(part.column(text), field)["kept"]))

    return docs.mapInArrow(run, docs.schema)


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on all documents in ``root``, learned from its labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return judge_documents(docs, train_field(docs, spark.read.parquet(f"{root}/labels.parquet")))
