"""Per-document counts that quality operators share."""

from __future__ import annotations

import numpy as np

from maitred.llm.words import Texts, gram_codes, mixed, per_row, span_codes

REPEAT_WORDS = 8


def byte_table(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


SYMBOLS = byte_table("#*$%&|<>")
CONTINUED = np.zeros(256, bool)
CONTINUED[128:192] = True  # bytes inside a UTF-8 character


class Lines:
    """The newline-separated lines of texts: byte spans, texts, words, codes and
    whether an earlier line of the same text is equal."""

    def __init__(self, texts: Texts):
        size = len(texts.bytes)
        breaks = np.flatnonzero(texts.bytes == 10)
        filled = np.flatnonzero(np.diff(texts.offsets))
        self.start = np.unique(np.concatenate([texts.offsets[:-1][filled], breaks + 1]))
        self.start = self.start[self.start < size]
        row = np.searchsorted(texts.offsets, self.start, side="right") - 1
        ends = np.concatenate([self.start[1:], [size]])[:len(self.start)]
        closed = (ends > self.start) & (texts.bytes[np.maximum(ends - 1, 0)] == 10)
        self.end = ends - closed
        self.row = row
        self.word_at = np.searchsorted(texts.start, np.append(self.start, size))
        self.n_words = np.diff(self.word_at)
        self.codes = span_codes(texts.data, self.start, self.end)
        self.repeated = np.zeros(len(row), bool)
        own = np.flatnonzero(self.n_words)
        keys = mixed(self.codes[own] ^ mixed(row[own].astype(np.uint64)))
        order = np.argsort(keys, kind="stable")
        same = np.flatnonzero(keys[order][1:] == keys[order][:-1]) + 1
        self.repeated[own[order[same]]] = True


def repeat_counts(texts: Texts, size: int = REPEAT_WORDS) -> np.ndarray:
    """Words of each text that lie in a ``size``-word window found at least
    twice in the text."""
    codes, n = texts.codes(), len(texts.start)
    at = np.flatnonzero(texts.words_left() >= size)
    keys = gram_codes(codes, size)[at] if len(at) else codes[:0]
    keys = mixed(keys ^ mixed(texts.rows()[at].astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(n + 1, np.int64)
    hits = at[twice]
    np.add.at(edges, hits, 1)
    np.add.at(edges, hits + size, -1)
    return per_row(np.cumsum(edges[:-1]) > 0, texts.bounds)


def counts(texts: Texts, lines: Lines) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words per text."""
    return {
        "n_words": texts.n_words.astype(np.int64),
        "word_chars": per_row(texts.inside & ~CONTINUED[texts.bytes], texts.offsets),
        "n_symbols": per_row(SYMBOLS[texts.bytes], texts.offsets),
        "n_dup_lines": np.bincount(lines.row[lines.repeated], minlength=len(texts.n_words)),
        "n_repeat_words": repeat_counts(texts),
    }
