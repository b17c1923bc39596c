"""Removing passages that occur more than once in a corpus.

A window is ``size`` consecutive words of one document; every word covered by a window
whose word sequence also starts anywhere else is removed.

Each shard holds a compressed full-text index, and only text that can match it is
streamed against it.  Of the short word sequences in a window, the one with the smallest
hash is its anchor, so equal windows have equal anchors.  Neighbouring windows around one
anchor form a segment, segments meet in the shard of their anchor, and anchors that occur
only once are dropped before any text moves.  Equal segments enter a shard once, with
their number.  Anchors that are very frequent are avoided wherever a window holds a rarer
sequence, so no shard gathers the surroundings of a common phrase.

Null and empty texts stay as they are, without words.  Equal rows are documents of
their own, so their long passages repeat.  Rows are matched by a hash of doc_id and text,
whether or not ids are null or repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maitred.llm.fm_index import FMIndex
from maitred.llm.words import Texts, gram_codes, map_texts, mixed
from maitred.session import run_folder

WINDOW_WORDS = 35
ANCHOR_WORDS = 6
SHARD_WORDS = 2_000_000
#: Anchors with more than this share of all segments are avoided: at most 20,000.
FREQUENT = 1 / 20_000
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The place of the first smallest of ``size`` values from each position on."""
    place, width = np.arange(len(values)), 1
    while width < size:
        step = min(width, size - width)
        left, right = values[:-step], values[step:]
        place = np.where(right < left, place[step:], place[:-step])
        values, width = np.minimum(left, right), width + step
    return place


def sequence_codes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A code for each word sequence ``codes[start:end]``."""
    power, back = (np.full(len(codes) + 1, step, np.uint64) for step in (_STEP, _BACK))
    power[0] = back[0] = 1
    power, back = np.cumprod(power), np.cumprod(back)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * power[:-1])])
    return mixed((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


def segments(texts: Texts, size: int, frequent: np.ndarray) -> dict[str, np.ndarray]:
    """The segments of each text: row, first word, number of windows, anchor and body."""
    codes, left = texts.codes(), texts.words_left()
    if not (left >= size).any():
        return {k: np.zeros(0, np.int64) for k in ("row", "first", "windows", "anchor", "body")}
    grams = gram_codes(codes, ANCHOR_WORDS)
    place = np.minimum(np.searchsorted(frequent, grams), max(len(frequent) - 1, 0))
    common = frequent[place] == grams if len(frequent) else np.zeros(len(grams), bool)
    # The top bit puts frequent sequences behind all others.
    keys = (grams >> np.uint64(1)) | (common.astype(np.uint64) << np.uint64(63))
    at = np.flatnonzero(left >= size)
    place, row = sliding_least(keys, size - ANCHOR_WORDS + 1)[at], texts.rows()[at]
    anchor = keys[place]
    new = np.ones(len(at), bool)
    new[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1])
    opens = np.flatnonzero(new)
    windows = np.diff(np.append(opens, len(at)))
    start = at[opens]
    return {"row": row[opens], "first": start - texts.bounds[row[opens]], "windows": windows,
            "anchor": anchor[opens].view(np.int64),
            "body": sequence_codes(codes, start, start + windows + size - 1).view(np.int64)}


def _stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and read from a table in the shared folder.  Segments repeat
    their columns' values, so a table takes a third of a checkpoint's space."""
    path = run_folder(df.sparkSession, "substring_dedup")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(F.xxhash64("doc_id", text).alias("row_key"), "doc_id", text.alias("text"))


def corpus_segments(docs: DataFrame, size: int, frequent: np.ndarray) -> DataFrame:
    """(row_key, first, windows, anchor, body) of all documents."""
    known = docs.sparkSession.sparkContext.broadcast(frequent)

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        found = segments(Texts(part.column("text")), size, known.value)
        keys = part.column("row_key").take(pa.array(found.pop("row"), pa.int64()))
        return pa.RecordBatch.from_pydict({"row_key": keys} |
                                          {k: pa.array(v) for k, v in found.items()})

    return map_texts(_keyed(docs).select("row_key", "text"), work,
                     "row_key bigint, first bigint, windows bigint, anchor bigint, body bigint")


def frequent_anchors(docs: DataFrame, size: int) -> np.ndarray:
    """Word sequences that anchor more than FREQUENT of all segments, in order."""
    counts = _stored(corpus_segments(docs, size, np.zeros(0, np.uint64))
                         .groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    top = counts.where(F.col("n") > max(100, total * FREQUENT)).select("anchor").toPandas()
    return np.sort(top["anchor"].to_numpy(np.int64).view(np.uint64))


def segment_words(docs: DataFrame, distinct: DataFrame, size: int) -> DataFrame:
    """(anchor, body, n, words): the words of each distinct segment, read from one document
    that has it."""
    wanted = distinct.groupBy("source.row_key").agg(F.collect_list(F.struct(
        "source.first", "source.windows", "anchor", "body", "n")).alias("parts"))

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = Texts(part.column("text"))
        codes = texts.codes()
        lists = part.column("parts")
        row = np.repeat(np.arange(part.num_rows), np.asarray(lists.value_lengths()))
        first, windows, anchor, body, n = lists.flatten().flatten()
        start = texts.bounds[row] + np.asarray(first)
        end = start + np.asarray(windows) + size - 1
        return pa.RecordBatch.from_arrays(
            [anchor, body, n, pa.array([codes[a:b].tobytes() for a, b in zip(start, end)],
                                       pa.binary())], ["anchor", "body", "n", "words"])

    return map_texts(_keyed(docs).select("row_key", "text").join(wanted, "row_key"), work,
                     "anchor bigint, body bigint, n bigint, words binary")


def repeated_spans(pieces: DataFrame, shards: int, size: int) -> DataFrame:
    """(anchor, body, from_window, to_window): runs of repeated windows of each segment."""

    def run(batches):
        table = pa.Table.from_batches(batches)
        if not table.num_rows:
            return
        body = table["body"].to_numpy()
        own = np.unique(body, return_index=True)[1]
        table = table.take(pa.array(own))
        words = [np.frombuffer(w, np.uint64) for w in table["words"].to_pylist()]
        length = np.array([len(w) for w in words])
        end = np.cumsum(length + 1) - 1
        inside = np.ones(end[-1] + 1, bool)
        inside[end] = False
        symbols = np.zeros(len(inside), np.int64)
        symbols[inside] = np.unique(np.concatenate(words), return_inverse=True)[1] + 1
        weights = np.repeat(table["n"].to_numpy(), length + 1)
        twice = FMIndex(symbols, weights, size).repeated_windows(end - length, end, size)
        edge = np.diff(np.concatenate([[0], twice.astype(np.int8), [0]]))
        opens, closes = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        piece = np.searchsorted(end, opens)
        base = (end - length)[piece]
        yield pa.RecordBatch.from_arrays(
            [table["anchor"].combine_chunks().take(pa.array(piece)),
             table["body"].combine_chunks().take(pa.array(piece)),
             pa.array(opens - base), pa.array(closes - base)],
            ["anchor", "body", "from_window", "to_window"])

    return (pieces.repartition(shards, "anchor")
            .mapInArrow(run, "anchor bigint, body bigint, from_window bigint, to_window bigint"))


def repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(row_key, low, high): word ranges covered by repeated windows, per document."""
    frequent = frequent_anchors(docs, size)
    found = corpus_segments(docs, size, frequent)
    again = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = _stored(found.join(again.select("anchor"), "anchor", "left_semi"))
    distinct = _stored(shared.groupBy("anchor", "body").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row_key", "first", "windows")).alias("source")))
    words = distinct.agg(F.sum(F.col("source.windows") + size)).first()[0] or 0
    spans = repeated_spans(segment_words(docs, distinct, size), 1 + words // SHARD_WORDS, size)
    return shared.join(spans, ["anchor", "body"]).select(
        "row_key", (F.col("first") + F.col("from_window")).alias("low"),
        (F.col("first") + F.col("to_window") + size - 1).alias("high"))


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, n_removed and text (the words that stay, joined by one blank) of
    every document."""
    passages = repeated_passages(docs, size).groupBy("row_key").agg(
        F.collect_list(F.struct("low", "high")).alias("passages"))

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        total, removed, kept = [], [], []
        for text, ranges in zip(part.column("text").to_pylist(), part.column("passages")):
            words = (text or "").encode().split()
            stay = np.ones(len(words), bool)
            if ranges.is_valid:
                for low, high in zip(*(np.asarray(x) for x in ranges.values.flatten())):
                    stay[low:high] = False
                words = [w for w, s in zip(words, stay.tolist()) if s]
            total.append(len(stay))
            removed.append(len(stay) - len(words))
            kept.append(b" ".join(words))
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "text"])

    rows = _keyed(docs).join(passages, "row_key", "left").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text", "passages")
    return map_texts(rows, work, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without repeated passages of 35 words: their word counts and the
    SHA-256 of what stays."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
