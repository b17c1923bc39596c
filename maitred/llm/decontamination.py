"""Finding benchmark passages in documents by latent semantic retrieval.

Benchmark items are TF-IDF vectors over their own words, with document frequencies counted
over all documents.  A randomised SVD, whose products Spark sums over the items, gives
latent directions, at most half as many as there are items.  Every document is read in
overlapping windows, and windows near an item in these directions are candidates.  A
candidate is confirmed if the longest common subsequence of the item's words and the text
around the window covers most of the item, or a good part of it with the item's answer.
Items without an ``answer`` have their last words as answer.

A passage that many documents copy makes its own words frequent, so no word weighs less than
a quarter of the mean.  Items of more than 64 words are searched in pieces, and those of up
to 24 words in shorter windows.  Items of under 10 words are too short to compare; they are
looked up as they are.  A larger benchmark takes several readings of the documents, so what
a task holds doesn't grow with it.

Null and empty texts match nothing; repeated documents and items are each reported.  Case
and punctuation don't count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maitred.llm.words import PLAIN, Texts, Vocabulary, gram_codes, map_texts, narrow, slices

#: Items searched in one reading of the documents.
SCAN_ITEMS = 2000
RANK = 256
#: Items handled by one task of the decomposition.
TASK_ITEMS = 256
BLOCK_WORDS = 16
PIECE_WORDS = 64
#: Pieces of up to this many words are compared with windows of two blocks, others of four.
SHORT_PIECE = 24
LEAST_COMPARED = 10
MIN_COSINE = 0.6
LEAST_WEIGHT = 0.25
COMMON_WORDS = 0.8
PART_WORDS = 0.6
ANSWER_WORDS = 8


def plain_words(texts: pa.Array) -> Texts:
    """The words of texts without case and ASCII punctuation."""
    return Texts(pc.utf8_lower(texts.cast(pa.large_string())), PLAIN)


def item_words(texts: list[str | None]) -> list[np.ndarray]:
    read = plain_words(pa.array(texts, pa.string()))
    codes = read.codes()
    return [codes[a:b] for a, b in zip(read.bounds, read.bounds[1:])]


@dataclass
class PassageIndex:
    """Items searched together: their ids, words and answers; the pieces to compare, with the
    item of each; the vocabulary with each term's weighted directions, and the pieces'
    vectors."""

    ids: list[int]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    pieces: list[np.ndarray]
    owner: np.ndarray
    vocabulary: Vocabulary
    terms: np.ndarray
    vectors: np.ndarray

    @cached_property
    def holds(self) -> np.ndarray:
        """Pieces x terms: whether the piece has the term."""
        out = np.zeros((len(self.pieces), len(self.vocabulary.codes)), bool)
        for k, words in enumerate(self.pieces):
            out[k, self.vocabulary.find(words)[1]] = True
        return out

    @cached_property
    def places(self) -> list[dict[int, int]]:
        return [word_places(words) for words in self.words]

    @cached_property
    def short(self) -> dict[int, dict[int, list[int]]]:
        """Items too short to compare, by length and code."""
        out: dict[int, dict[int, list[int]]] = {}
        for k, words in enumerate(self.words):
            if 0 < len(words) < LEAST_COMPARED:
                code = int(gram_codes(words, len(words))[0])
                out.setdefault(len(words), {}).setdefault(code, []).append(k)
        return out


def document_frequencies(docs: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """In how many documents each term occurs, and the number of documents."""
    size = len(vocabulary.codes)

    def run(batches):
        seen, rows = np.zeros(size, np.int64), 0
        for batch in batches:
            for part in slices(batch):
                texts = plain_words(part.column("text"))
                at, term = vocabulary.find(texts.codes())
                pairs = np.unique(texts.rows()[at] * size + term)
                seen += np.bincount(pairs % size, minlength=size)
                rows += part.num_rows
        there = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(there, -1)),
                                          pa.array(np.append(seen[there], rows))], ["term", "n"])

    found = (narrow(docs).mapInArrow(run, "term bigint, n bigint")
             .groupBy("term").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(size + 1, np.int64)
    counts[found["term"]] = found["n"]
    return counts[:-1], int(counts[-1])


def latent_directions(items: DataFrame, vocabulary: Vocabulary, weights: np.ndarray,
                      rank: int) -> np.ndarray:
    """Terms x rank: the leading right singular vectors of the TF-IDF matrix A of items,
    given by the codes of their words.

    Each pass sums A'(A Q) over the items; passes with a random start give the range, and
    the small matrix Q'(A'A Q) its directions."""
    size = len(vocabulary.codes)

    def product(basis: np.ndarray) -> np.ndarray:
        def run(batches):
            total = np.zeros(basis.shape)
            for batch in batches:
                for words in batch.column("words").to_pylist():
                    term = vocabulary.find(np.frombuffer(words, np.uint64))[1]
                    row = weights[term] / max(np.linalg.norm(weights[term]), 1e-9)
                    np.add.at(total, term, np.outer(row, row @ basis[term]))
            rows = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_pydict(
                {"term": pa.array(rows), "part": pa.array([r.tobytes() for r in total[rows]],
                                                          pa.binary())})

        whole = np.zeros(basis.shape)
        for term, part in items.mapInArrow(run, "term bigint, part binary").toLocalIterator():
            whole[term] += np.frombuffer(part)
        return whole

    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((size, min(rank, size))))[0]
    for _ in range(2):
        basis = np.linalg.qr(product(basis))[0]
    small = basis.T @ product(basis)
    values, turn = np.linalg.eigh((small + small.T) / 2)
    return (basis @ turn[:, values > 1e-9 * max(values.max(initial=0), 1e-9)]).astype(np.float32)


def build_index(items: DataFrame, docs: DataFrame) -> PassageIndex:
    """Index benchmark items (item_id, text and maybe answer)."""
    rows = items.collect()
    words = item_words([r["text"] for r in rows])
    answers = (item_words([r["answer"] for r in rows]) if "answer" in items.columns
               else [w[-ANSWER_WORDS:] for w in words])
    cut = [(k, piece) for k, w in enumerate(words) if len(w) >= LEAST_COMPARED
           for piece in np.array_split(w, -(-len(w) // PIECE_WORDS))]
    pieces = [piece for _, piece in cut]
    vocabulary = Vocabulary(np.concatenate([np.zeros(1, np.uint64), *pieces]))
    counts, n_docs = document_frequencies(docs, vocabulary)
    weights = np.log((n_docs + 1) / (counts + 1)) + 1e-3
    weights = np.maximum(weights, LEAST_WEIGHT * weights.mean())
    frame = docs.sparkSession.createDataFrame([(w.tobytes(),) for w in pieces], "words binary")
    terms = latent_directions(frame.repartition(-(-len(pieces) // TASK_ITEMS) or 1), vocabulary,
                              weights, min(RANK, -(-len(pieces) // 2)))
    terms *= weights[:, None].astype(np.float32)
    vectors = np.zeros((len(pieces), terms.shape[1]), np.float32)
    for k, w in enumerate(pieces):
        vectors[k] = terms[vocabulary.find(w)[1]].sum(axis=0)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return PassageIndex([r["item_id"] for r in rows], words, answers, pieces,
                        np.array([k for k, _ in cut], np.int64), vocabulary, terms, vectors)


def word_places(words: np.ndarray) -> dict[int, int]:
    """For each word, a number with one bit per place where it stands."""
    places: dict[int, int] = {}
    for k, code in enumerate(words.tolist()):
        places[code] = places.get(code, 0) | 1 << k
    return places


def common_length(places: dict[int, int], n_words: int, text: list[int], least: float) -> int:
    """Length of the longest common subsequence of ``text`` and the ``n_words`` words with
    these places, or 0 if the text lacks too many of the words to reach ``least``."""
    if sum(places[code].bit_count() for code in places.keys() & text) < least:
        return 0
    row = full = (1 << n_words) - 1
    for code in text:
        if code in places:
            hit = row & places[code]
            row = ((row + hit) | (row - hit)) & full
    return n_words - row.bit_count()


def passages_found(column: pa.Array, index: PassageIndex) -> list[tuple[int, int, float, float]]:
    """(text, item, cosine, share of the item's words in common order) of confirmed matches."""
    texts = plain_words(column)
    if not len(texts.start):
        return []
    codes, found = texts.codes(), {}
    for size, items in index.short.items():
        known = np.array(list(items), np.uint64)
        grams = gram_codes(codes, size)
        at = np.flatnonzero(np.isin(grams, known))
        at = at[texts.words_left()[at] >= size]
        for text, code in set(zip(texts.rows()[at].tolist(), grams[at].tolist())):
            found |= {(text, item): (1.0, 1.0) for item in items[code]}
    if len(index.pieces):
        for text, item, start, size, cosine in candidates(texts, codes, index):
            if (text, item) not in found:
                share = confirmed(texts, codes, index, text, item, start, size)
                if share:
                    found[text, item] = min(1.0, cosine), share
    return [(*key, *value) for key, value in found.items()]


def block_vectors(at: np.ndarray, term: np.ndarray, block: np.ndarray, n_blocks: int,
                  terms: np.ndarray) -> np.ndarray:
    """The summed directions of the known words of each block, and three empty blocks."""
    out = np.zeros((n_blocks + 3, terms.shape[1]), np.float32)
    opens = np.flatnonzero(np.diff(block, prepend=-1))
    for k in range(0, len(opens), 2048):  # bounds the gathered vectors
        cut = opens[k:k + 2048]
        end = opens[k + 2048] if k + 2048 < len(opens) else len(at)
        out[block[cut]] = np.add.reduceat(terms[term[cut[0]:end]], cut - cut[0])
    return out


def candidates(texts: Texts, codes: np.ndarray,
               index: PassageIndex) -> list[tuple[int, int, int, int, float]]:
    """(text, item, first word, words, cosine) of windows that are near a piece of an item
    and, with their surroundings, have enough of its words; the nearest first."""
    at, term = index.vocabulary.find(codes)
    rows = texts.rows()[at]
    per_text = -(-texts.n_words // BLOCK_WORDS)
    first = np.concatenate([[0], np.cumsum(per_text)])
    block = first[rows] + (at - texts.bounds[rows]) // BLOCK_WORDS
    n_blocks, text = int(first[-1]), np.append(np.repeat(np.arange(len(per_text)), per_text), [-1] * 3)
    single = block_vectors(at, term, block, n_blocks, index.terms)
    known = np.searchsorted(block, np.arange(n_blocks + 1))
    length = np.array([len(p) for p in index.pieces])
    # Windows of one text are neighbours, so each is a sum of shifted blocks.
    windows, out = single[:n_blocks].copy(), []
    for size in range(1, 4):
        windows += single[size:n_blocks + size] * (text[size:n_blocks + size]
                                                   == text[:n_blocks])[:, None]
        pieces = np.flatnonzero({1: length <= SHORT_PIECE, 3: length > SHORT_PIECE}.get(size, []))
        for a in range(0, n_blocks if len(pieces) else 0, 4096):
            part = windows[a:a + 4096]
            near = part @ index.vectors[pieces].T
            near /= np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-9)
            row, piece = np.nonzero(near >= MIN_COSINE)
            cosine, row, piece = near[row, piece], row + a, pieces[piece]
            low = np.maximum(row - 2, first[text[row]])
            high = np.minimum(row + size + 3, first[text[row] + 1])
            enough = words_held(index, term, piece, known[low], known[high]) >= (
                PART_WORDS * length[piece])
            row, piece = row[enough], piece[enough]
            start = texts.bounds[text[row]] + (row - first[text[row]]) * BLOCK_WORDS
            out += zip(text[row].tolist(), index.owner[piece].tolist(), start.tolist(),
                       [BLOCK_WORDS * (size + 1)] * len(row), cosine[enough].tolist())
    return sorted(out, key=lambda c: -c[4])


def words_held(index: PassageIndex, term: np.ndarray, piece: np.ndarray, low: np.ndarray,
               high: np.ndarray) -> np.ndarray:
    """How many of the known words from ``low`` to ``high`` each piece has."""
    out = np.zeros(len(piece), np.int64)
    for k in range(0, len(piece), 8192):
        part = slice(k, k + 8192)
        length = high[part] - low[part]
        ends = np.cumsum(length)
        place = np.arange(ends[-1]) + np.repeat(low[part] - (ends - length), length)
        held = np.cumsum(index.holds[np.repeat(piece[part], length), term[place]])
        held = np.concatenate([[0], held])
        out[part] = held[ends] - held[ends - length]
    return out


def confirmed(texts: Texts, codes: np.ndarray, index: PassageIndex, text: int, item: int,
              start: int, size: int) -> float:
    """The share of the item's words that the text around a window has in their order, or 0
    if it is too small."""
    n_words, answer = len(index.words[item]), index.answers[item]
    reach = max(2 * BLOCK_WORDS, n_words)
    around = codes[max(texts.bounds[text], start - reach):
                   min(texts.bounds[text + 1], start + size + reach)].tolist()
    share = common_length(index.places[item], n_words, around, PART_WORDS * n_words) / n_words
    least = COMMON_WORDS * len(answer)
    if share >= COMMON_WORDS or share >= PART_WORDS and len(answer) and common_length(
            word_places(answer), len(answer), around, least) >= least:
        return share
    return 0.0


def item_parts(benchmark: DataFrame, size: int = SCAN_ITEMS) -> list[DataFrame]:
    """The benchmark in parts of about ``size`` items."""
    parts = -(-benchmark.count() // size)
    return [benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == k) for k in range(parts)]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, cosine and common_words (share of the item's words found in order)
    for every benchmark passage found in a document."""
    schema = "doc_id bigint, item_id bigint, cosine double, common_words double"
    leaks = docs.sparkSession.createDataFrame([], schema)
    for part in item_parts(benchmark):
        index = docs.sparkSession.sparkContext.broadcast(build_index(part, docs))

        def work(part: pa.RecordBatch, index=index) -> pa.RecordBatch:
            found = passages_found(part.column("text"), index.value)
            ids = part.column("doc_id").to_pylist() if found else []
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.array([ids[f[0]] for f in found], pa.int64()),
                "item_id": pa.array([index.value.ids[f[1]] for f in found], pa.int64()),
                "cosine": pa.array([f[2] for f in found], pa.float64()),
                "common_words": pa.array([f[3] for f in found], pa.float64())})

        leaks = leaks.union(map_texts(narrow(docs), work, schema))
    return leaks


def drop_leaked_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without benchmark passages, with all their columns and no shuffle."""
    clean_docs = docs
    for part in item_parts(benchmark):
        index = docs.sparkSession.sparkContext.broadcast(build_index(part, docs))

        def run(batches, index=index):
            for batch in batches:
                for part in slices(batch):
                    clean = np.ones(part.num_rows, bool)
                    clean[[f[0] for f in passages_found(part.column("text"), index.value)]] = False
                    yield part.filter(pa.array(clean))

        clean_docs = clean_docs.mapInArrow(run, docs.schema)
    return clean_docs


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return benchmark_leaks(spark.read.parquet(f"{root}/documents.parquet"),
                           spark.read.parquet(f"{root}/benchmark.parquet"))
