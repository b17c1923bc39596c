"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers read the whole text.  Byte offsets where a token of each ends cut a text
into groups, and all tokens of a group are linked.  The tokens of many texts are laid end to
end, so their groups and links are found by a few array operations for all of them at once.

How telling a link is shows in the number of documents that have it.  Documents are handled
in chunks; each chunk lists its distinct links once, and only these lists are counted over
the corpus and joined with the counts, never a row for each link of each document.

A text has no tokens if it is null or empty, or if the tokens of either tokenizer don't
spell it exactly (tokenizers may replace characters).  Such documents are returned with
zeros.  Repeated documents each count.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maitred.llm.words import narrow, slices
from maitred.session import materialize, run_folder

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Groups with more links than this repeat their ids, so these are counted first.
LONG_GROUP = 64
#: Links are numbered as id of the first tokenizer times this plus id of the second.
IDS = 1 << 31


def byte_symbols() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it is
    visible, else the next free one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Tokenizers:
    """A byte-level tokenizer and a piece tokenizer, with the bytes of their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        symbols = byte_symbols()
        model = json.loads(byte_level)
        special = {t["id"] for t in model["added_tokens"]}
        ranks = {bytes(symbols[c] for c in token): k
                 for token, k in model["model"]["vocab"].items() if k not in special}
        # Ids follow the order of merges, so they serve as ranks.
        self.first = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks,
                                       special_tokens={})
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            self.first_bytes[k] = token
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.second_bytes = [
            bytes([int(self.second.id_to_piece(k)[1:-1], 16)]) if self.second.is_byte(k)
            else self.second.id_to_piece(k).replace("▁", " ").encode()
            for k in range(self.second.get_piece_size())]
        self.first_size = np.array([len(t) for t in self.first_bytes])
        self.second_size = np.array([len(t) for t in self.second_bytes])
        # How a token is written within its group and as the last of its tokenizer there.
        self.written = [b"%d%c" % (k, mark) for size, marks in (
            (len(self.first_bytes), b",|"), (len(self.second_bytes), b",;"))
            for k in range(size) for mark in marks]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both tokenizers, none if they don't spell the text."""
        none = np.zeros(0, np.uint32)
        if not text:
            return none, none
        spelt = b" " + text.encode()
        a, b = self.first.encode_to_numpy(" " + text), self.second.encode(text)
        # Merged bytes are never replaced, so for the first tokenizer the length tells.
        if (int(self.first_size[a].sum()) != len(spelt)
                or b"".join(map(self.second_bytes.__getitem__, b)) != spelt):
            return none, none
        return a, np.array(b, np.uint32)


@lru_cache(maxsize=1)
def tokenizers(byte_level: bytes, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


@dataclass
class Aligned:
    """The tokens of many texts, one text after the other, and their groups: where these begin
    and end among the tokens of either tokenizer, and where each text's groups begin and end."""

    n_a: np.ndarray
    n_b: np.ndarray
    a: np.ndarray
    b: np.ndarray
    a_cut: np.ndarray
    b_cut: np.ndarray
    bounds: np.ndarray

    def groups(self, both: Tokenizers) -> list[bytes]:
        """The groups of each text, as ids: ``a1,a2|b1;a3|b2,b3``."""
        a, b = 2 * self.a.astype(np.int64), 2 * (self.b.astype(np.int64) + len(both.first_bytes))
        a[self.a_cut[1:] - 1] += 1
        b[self.b_cut[1:] - 1] += 1
        row = np.empty(len(a) + len(b), np.int64)
        row[np.arange(len(a)) + np.repeat(self.b_cut[:-1], np.diff(self.a_cut))] = a
        row[np.arange(len(b)) + np.repeat(self.a_cut[1:], np.diff(self.b_cut))] = b
        ends, written = np.cumsum(self.n_a + self.n_b).tolist(), both.written.__getitem__
        return [b"".join(map(written, row[x:y].tolist()))[:-1] for x, y in zip([0, *ends], ends)]


def align_texts(texts: list[str | None], both: Tokenizers) -> Aligned:
    """The tokens and groups of every text."""
    tokens = [both.encode(text) for text in texts]
    n_a, n_b = (np.array([len(t[k]) for t in tokens], np.int64) for k in (0, 1))
    a, b = (np.concatenate([t[k] for t in tokens]) if tokens else np.zeros(0, np.uint32)
            for k in (0, 1))
    # Both spell the same bytes, so the end of a text is an end of both as well.
    a_end, b_end = np.cumsum(both.first_size[a]), np.cumsum(both.second_size[b])
    in_a, in_b = np.zeros((2, 1 + int(a_end[-1]) if len(a) else 1), bool)
    in_a[a_end] = in_b[b_end] = True
    a_cut, b_cut = (np.concatenate([[0], np.flatnonzero(shared) + 1])
                    for shared in (in_b[a_end], in_a[b_end]))
    bounds = np.searchsorted(a_cut, np.concatenate([[0], np.cumsum(n_a)]))
    return Aligned(n_a, n_b, a, b, a_cut, b_cut, bounds)


def summed(where: np.ndarray, what: np.ndarray, size: int) -> np.ndarray:
    """Exact sums of ``what`` by ``where``."""
    out = np.zeros(size, np.int64)
    np.add.at(out, where, what)
    return out


def link_lists(texts: Aligned, both: Tokenizers) -> tuple[np.ndarray, ...]:
    """All distinct links; then for each text and distinct link in it: the text, the link's
    place and how often the text has it."""
    seconds = len(both.second_bytes)
    all_links = len(both.first_bytes) * seconds
    wide, high = np.diff(texts.a_cut), np.diff(texts.b_cut)
    text = np.repeat(np.arange(len(texts.n_a)), np.diff(texts.bounds))
    size = wide * high
    long = np.flatnonzero(size > LONG_GROUP)
    size[long] = 0
    group = np.repeat(np.arange(len(size)), size)
    nth = np.arange(len(group)) - np.repeat(np.cumsum(size) - size, size)
    left, right = np.divmod(nth, high[group])
    keys = (text[group] * all_links + texts.a[texts.a_cut[group] + left].astype(np.int64) * seconds
            + texts.b[texts.b_cut[group] + right])
    keys.sort()
    begin = np.flatnonzero(np.diff(keys, prepend=-1))
    keys, times = keys[begin], np.diff(begin, append=len(keys))
    if len(long):
        more = Counter()
        for k in long.tolist():
            a, b = (Counter(ids[cut[k]:cut[k + 1]].tolist())
                    for ids, cut in ((texts.a, texts.a_cut), (texts.b, texts.b_cut)))
            first = int(text[k]) * all_links
            for (x, n), (y, m) in product(a.items(), b.items()):
                more[first + x * seconds + y] += n * m
        keys, place = np.unique(np.concatenate([keys, np.array(list(more), np.int64)]),
                                return_inverse=True)
        times = summed(place, np.concatenate([times, np.array(list(more.values()), np.int64)]),
                       len(keys))
    text, code = np.divmod(keys, all_links)
    codes, place = np.unique(code, return_inverse=True)
    return codes // seconds * IDS + codes % seconds, text, place, times


def tokenizer_files(docs: DataFrame, folder: str | None):
    """The contents of both tokenizer files, for all tasks."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (BYTE_LEVEL_FILE, PIECE_FILE):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    return docs.sparkSession.sparkContext.broadcast(tuple(files))


def token_groups(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """doc_id and groups (``a1,a2|b1;a3|b2,b3``: ids of the first and the second tokenizer,
    in order) of every document; empty without tokens.  ``folder`` holds the tokenizers'
    files, by default the one that TOKENIZER_DIR names."""
    files = tokenizer_files(docs, folder)

    def run(batches):
        both = tokenizers(*files.value)
        for batch in batches:
            for part in slices(batch):
                found = align_texts(part.column("text").to_pylist(), both)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(found.groups(both), pa.binary())
                     .cast(pa.string())], ["doc_id", "groups"])

    return narrow(docs).mapInArrow(run, "doc_id bigint, groups string")


def aligned_chunks(docs: DataFrame, folder: str | None) -> DataFrame:
    """A row for each document, with places in its chunk's list of links and how often it has
    each; and a row for each chunk, with the list and the number of documents that have
    each link."""
    files = tokenizer_files(docs, folder)

    def run(batches):
        both = tokenizers(*files.value)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch):
                found = align_texts(part.column("text").to_pylist(), both)
                codes, text, place, times = link_lists(found, both)
                n, chunk = part.num_rows, chunk + 1
                bounds = pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32())
                digests = [hashlib.sha256(g).hexdigest() if g else "" for g in found.groups(both)]
                yield pa.RecordBatch.from_pydict({
                    "chunk": np.full(n, chunk), "doc_id": part.column("doc_id"),
                    "n_a": found.n_a, "n_b": found.n_b, "n_groups": np.diff(found.bounds),
                    "groups_sha256": digests,
                    "places": pa.ListArray.from_arrays(bounds, pa.array(place, pa.int32())),
                    "times": pa.ListArray.from_arrays(bounds, pa.array(times, pa.int64())),
                    "links": pa.nulls(n, pa.list_(pa.int64())),
                    "docs": pa.nulls(n, pa.list_(pa.int32()))})
                none, one = pa.nulls(1, pa.int64()), pa.array([0, len(codes)], pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "chunk": np.array([chunk]), "doc_id": none, "n_a": none, "n_b": none,
                    "n_groups": none, "groups_sha256": pa.nulls(1, pa.string()),
                    "places": pa.nulls(1, pa.list_(pa.int32())),
                    "times": pa.nulls(1, pa.list_(pa.int64())),
                    "links": pa.ListArray.from_arrays(one, pa.array(codes)),
                    "docs": pa.ListArray.from_arrays(one, pa.array(
                        np.bincount(place, minlength=len(codes)), pa.int32()))})

    return narrow(docs).mapInArrow(
        run, "chunk bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint,"
        " groups_sha256 string, places array<int>, times array<bigint>, links array<bigint>,"
        " docs array<int>")


def link_counts(lists: DataFrame) -> DataFrame:
    """(link, count, best): in how many documents each link occurs, and whether no other link
    of its first id occurs in more.  A first id has at most as many links as the second
    tokenizer has ids."""
    counts = lists.groupBy("link").agg(F.sum("docs").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.shiftright("link", 31)))
    return counts.select("link", "count", (F.col("count") == most).alias("best"))


def link_figures(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """The figures of a chunk's documents from its links' counts."""
    size = 1 + max(0, pc.max(counts["place"]).as_py() or 0)
    count, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    count[counts["place"]], best[counts["place"]] = counts["count"], counts["best"]
    lists = docs["places"].combine_chunks()
    row = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths(), np.int64))
    place = np.asarray(lists.flatten())
    times = np.asarray(docs["times"].combine_chunks().flatten())
    figures = {"n_links": times, "n_best": times * best[place], "count_sum": times * count[place]}
    kept = docs.select(["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"])
    for name, values in figures.items():
        kept = kept.append_column(name, pa.array(summed(row, values, len(lists))))
    return kept


def alignment_figures(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """For every document: doc_id, n_a and n_b (tokens of both tokenizers), n_groups,
    groups_sha256 (of the text that ``token_groups`` returns, empty without tokens), n_links
    (linked token pairs), n_best (links that no other link of the same first id exceeds in
    documents) and count_sum (sum of the links' numbers of documents)."""
    path = run_folder(docs.sparkSession, "tokenizer_alignment")
    aligned_chunks(docs, folder).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    lists = (rows.where(F.col("links").isNotNull())
             .select("chunk", F.posexplode(F.arrays_zip("links", "docs")).alias("place", "each"))
             .select("chunk", "place", F.col("each.links").alias("link"),
                     F.col("each.docs").alias("docs")))
    counted = lists.join(materialize(link_counts(lists)), "link").select(
        F.col("chunk").alias("part"), "place", "count", "best")
    return (rows.where(F.col("links").isNull()).groupBy("chunk")
            .cogroup(counted.groupBy("part"))
            .applyInArrow(link_figures, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint,"
                          " groups_sha256 string, n_links bigint, n_best bigint,"
                          " count_sum bigint"))


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers cut all documents, with corpus-wide counts of their links."""
    return alignment_figures(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
