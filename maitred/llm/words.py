"""Words of many texts as NumPy arrays.

Text operators hand each Arrow batch of texts to a worker, which works on the
UTF-8 bytes of all its texts at once.  A word is a run of bytes other than
blank, tab, newline, vertical tab, form feed and carriage return.  Words,
lines and word sequences are compared by 64-bit codes made from their bytes.
Batches are cut into slices of a few megabytes, so memory stays bounded
whatever a batch holds; only a single longer text makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Byte tables for reading texts: A-Z in lower case, and also ASCII punctuation as blanks.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PLAIN = LOWER.copy()
PLAIN[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = 32
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MASKS = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit code for each byte span ``data[start:end]``; ``data`` has eight
    spare bytes at its end.  Spans are read eight bytes at a time."""
    eights = np.ndarray((max(0, len(data) - 7),), np.dtype("<u8"), data, strides=(1,))
    length = end - start
    codes = mixed(length.astype(np.uint64))
    live, at = np.flatnonzero(length > 0), 0
    while len(live):
        left = length[live] - at
        piece = eights[start[live] + at] & _MASKS[np.minimum(left, 8)]
        codes[live] = mixed((codes[live] ^ piece) * _ODD)
        live, at = live[left > 8], at + 8
    return codes


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive ``offsets``."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


class Texts:
    """The bytes of consecutive texts and their words.

    ``table`` replaces bytes before words are found.  ``offsets`` cuts ``data`` into texts, ``start`` and ``end`` are the words'
    byte positions, and ``bounds`` cuts the words into texts.
    """

    def __init__(self, texts: pa.Array, table: np.ndarray | None = None):
        kept = pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary())
        _, offsets, data = kept.buffers()
        offsets = np.frombuffer(offsets, np.int64)[kept.offset:kept.offset + len(kept) + 1]
        size = int(offsets[-1] - offsets[0])
        self.data = np.zeros(size + 8, np.uint8)
        if size:
            self.data[:size] = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
        if table is not None:
            self.data = table[self.data]
        self.offsets = offsets - offsets[0]
        self.bytes = self.data[:size]
        self.inside = ~_SPACE[self.bytes]
        first, last = self.inside.copy(), self.inside.copy()
        first[1:] &= ~self.inside[:-1]
        last[:-1] &= ~self.inside[1:]
        opens = self.offsets[:-1][self.offsets[:-1] < size]
        closes = self.offsets[1:][self.offsets[1:] > 0] - 1
        first[opens], last[closes] = self.inside[opens], self.inside[closes]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.start, self.offsets)
        self.n_words = np.diff(self.bounds)

    def codes(self) -> np.ndarray:
        return span_codes(self.data, self.start, self.end)

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.n_words)), self.n_words)

    def words_left(self) -> np.ndarray:
        """For each word, the words from it to the end of its text."""
        return np.repeat(self.bounds[1:], self.n_words) - np.arange(len(self.start))


def gram_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """Codes of ``size`` consecutive words from each position, as far as they go."""
    n = max(0, len(codes) - size + 1)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = out * _ODD + codes[k:k + n]
    return mixed(out)


class Vocabulary:
    """Codes to look up among very many words."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.unique(codes)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.codes & np.uint64((1 << 20) - 1)] = True

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of known codes and their places in the vocabulary."""
        at = np.flatnonzero(self.maybe[codes & np.uint64((1 << 20) - 1)])
        place = np.searchsorted(self.codes, codes[at])
        known = self.codes[np.minimum(place, len(self.codes) - 1)] == codes[at] if len(at) else at > 0
        return at[known], place[known]


def slices(batch: pa.RecordBatch, column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` with about ``limit`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    parts = np.cumsum(np.asarray(sizes, np.int64)) // limit
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def map_texts(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
              column: str = "text") -> DataFrame:
    """Rows that ``work`` returns for the slices of ``df``."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, column):
                yield work(part)

    return df.mapInArrow(run, schema)


def narrow(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the key and the text, under fixed names."""
    return df.select(F.col(key).cast("bigint").alias("doc_id"),
                     F.col(text).cast("string").alias("text"))
