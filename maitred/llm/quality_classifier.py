"""Document quality by a regularised quadratic discriminant.

Each document is described by transformed statistics of its text.  Per class,
Spark sums the statistics and their products over all labelled training rows,
so a model of a few hundred numbers is all that reaches the driver.  A class
covariance is shrunk towards the pooled one and its diagonal; its Cholesky
factor is computed once, and a document's score is the logistic function of
the difference of the two Gaussian log densities.

Null and empty texts get the statistics of an empty document and a score like
any other.  Repeated rows are scored each.  A training set that lacks one of the
classes gives every document the share of good labels (0.5 without labels).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maitred.llm.text_stats import Lines, byte_table, counts
from maitred.llm.words import Texts, map_texts, narrow, per_row
from maitred.session import materialize

UPPER = byte_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = byte_table("0123456789")
BARS = byte_table("|")
MARKS = byte_table("!")
STOPS = byte_table(".,;:?")
FEATURES = ("words", "word_length", "symbols", "repeated_lines", "repeated_words", "upper",
            "digits", "bars", "marks", "stops", "line_words", "distinct", "echoes")
SCORE_FROM = 0.3


def document_features(texts: Texts) -> np.ndarray:
    """One row of FEATURES per text: logarithms of sizes, square roots of shares."""
    lines = Lines(texts)
    c = counts(texts, lines)
    n = np.maximum(c["n_words"], 1)
    chars = np.maximum(c["word_chars"], 1)
    n_lines = np.bincount(lines.row, minlength=len(n))
    codes, rows = texts.codes(), texts.rows()
    order = np.lexsort((codes, rows))
    new = np.ones(len(order), bool)
    new[1:] = (codes[order][1:] != codes[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    echoes = np.zeros(len(codes), bool)
    echoes[1:] = (codes[1:] == codes[:-1]) & (rows[1:] == rows[:-1])
    share = lambda table: np.sqrt(per_row(table[texts.bytes], texts.offsets) / chars)
    return np.stack([
        np.log1p(c["n_words"]), np.log1p(c["word_chars"] / n), np.sqrt(c["n_symbols"] / chars),
        np.sqrt(c["n_dup_lines"] / np.maximum(n_lines, 1)), np.sqrt(c["n_repeat_words"] / n),
        share(UPPER), share(DIGITS), share(BARS), share(MARKS), share(STOPS),
        np.log1p(c["n_words"] / np.maximum(n_lines, 1)),
        np.log1p(np.bincount(rows[order][new], minlength=len(n))) - np.log1p(c["n_words"]),
        np.sqrt(per_row(echoes, texts.bounds) / n),
    ], axis=1)


def described(docs: DataFrame) -> DataFrame:
    """(doc_id, features) of every document, from its whole text."""

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        values = document_features(Texts(part.column("text")))
        lists = pa.ListArray.from_arrays(
            np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel())
        return pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "features"])

    return map_texts(narrow(docs), work, "doc_id bigint, features array<double>")


@dataclass
class Discriminant:
    """Per class: mean, inverse Cholesky factor, log determinant, log prior."""

    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray
    log_priors: np.ndarray
    constant: float | None = None

    def scores(self, x: np.ndarray) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(x), self.constant)
        logs = [p - d - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1)
                for m, f, d, p in zip(self.means, self.factors, self.log_dets, self.log_priors)]
        return 1 / (1 + np.exp(-np.clip(logs[1] - logs[0], -500, 500)))


def fit(labelled: DataFrame, shrink: float = 0.2, ridge: float = 1e-3) -> Discriminant:
    """Fit on all rows of (features, quality).  ``shrink`` is the weight of the
    pooled covariance, ``ridge`` what is added to each variance."""
    d = len(FEATURES)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    x = F.col("features")
    rows = {r["quality"]: r for r in labelled.groupBy("quality").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(x[i]) for i in range(d)]).alias("sums"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products"))
        .where(F.col("quality").isin(0, 1)).collect()}
    total = sum(r["n"] for r in rows.values())
    if len(rows) < 2:
        return Discriminant(*[np.zeros(0)] * 4, constant=float(max(rows)) if rows else 0.5)
    means, spreads = [], []
    for label in (0, 1):
        r = rows[label]
        mean = np.array(r["sums"]) / r["n"]
        second = np.zeros((d, d))
        for (i, j), v in zip(pairs, r["products"]):
            second[i, j] = second[j, i] = v / r["n"]
        means.append(mean)
        spreads.append(second - np.outer(mean, mean))
    pooled = sum(s * rows[k]["n"] for k, s in enumerate(spreads)) / total
    factors, log_dets = [], []
    for s in spreads:
        lower = np.linalg.cholesky((1 - shrink) * s + shrink * pooled + ridge * np.eye(d))
        factors.append(np.linalg.inv(lower))
        log_dets.append(np.log(np.diag(lower)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(log_dets),
                        np.log([rows[k]["n"] / total for k in (0, 1)]))


def score(described_docs: DataFrame, model: Discriminant) -> DataFrame:
    """(doc_id, score) of every described document."""

    def run(batches):
        for batch in batches:
            x = np.asarray(batch.column("features").flatten()).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(x))],
                                             ["doc_id", "score"])

    return described_docs.mapInArrow(run, "doc_id bigint, score double")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher for good documents) and predicted
    (1 from SCORE_FROM on) for every document.  The model learns from the labels
    of documents that are not held out."""
    features = materialize(described(docs))
    known = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), "quality")
    train = features.join(known.where(~held_out(F.col("doc_id"))), "doc_id")
    scored = score(features, fit(train))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= SCORE_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents in ``root``, learned from its labels."""
    return classify_quality(spark.read.parquet(f"{root}/documents.parquet"),
                            spark.read.parquet(f"{root}/labels.parquet"))
