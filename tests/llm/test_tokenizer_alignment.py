"""Alignments of two tokenizers against a version that works token by token."""

import hashlib
import os
import random
import time
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from maitred.llm.tokenizer_alignment import (BYTE_LEVEL_FILE, PIECE_FILE, Tokenizers,
                                             align_texts, alignment_figures, byte_symbols,
                                             link_lists, token_groups)

# Made-up texts: markup, special tokens as plain text, scripts, blanks, replaced characters.
TEXTS = ["The guest's table was booked twice.", "", None, " ", "a", "  two  blanks \t tab\n\nline",
         "<|endoftext|> and </s> are text", "naïve Übermut, ça va? 東京 ☕️ 👩‍👩‍👧", "aaaaaaaaaaaaaaaaaaaa" * 30,
         "U+2581 ▁ isn't a blank", "The guest's table was booked twice.", "x" * 5 + "\u0000" + "y",
         "http://example.org/a?b=c&d=1234567890 " * 40]


def one_by_one(texts):
    """(figures, groups) of each text, and each link in each text, without windows."""
    folder, symbols = os.environ["TOKENIZER_DIR"], byte_symbols()
    first = Tokenizer.from_file(os.path.join(folder, BYTE_LEVEL_FILE))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))

    def piece(k):
        return bytes([int(second.id_to_piece(k)[1:-1], 16)]) if second.is_byte(k) else (
            second.id_to_piece(k).replace("▁", " ").encode())

    found, holders = [], defaultdict(set)
    for n, text in enumerate(texts):
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(symbols[c] for c in first.id_to_token(k)) for k in a]
        b_bytes = [piece(k) for k in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == b" " + (text or "").encode():
            a = b = []
        groups, i, j = [], 0, 0
        while i < len(a):
            p, q, left, right = i + 1, j + 1, len(a_bytes[i]), len(b_bytes[j])
            while left != right:
                if left < right:
                    left, p = left + len(a_bytes[p]), p + 1
                else:
                    right, q = right + len(b_bytes[q]), q + 1
            groups.append((a[i:p], b[j:q]))
            i, j = p, q
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        for link in links:
            holders[link].add(n)
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        found.append((len(a), len(b), len(groups), links, text))
    return found, {link: len(docs) for link, docs in holders.items()}


def test_figures_and_groups_equal_those_found_token_by_token(spark):
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)],
                                 "doc_id bigint, text string, chunk int").repartition(3)
    expected, counts = one_by_one(TEXTS)
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    got = {r.doc_id: r for r in alignment_figures(docs).collect()}
    groups = {r.doc_id: r.groups for r in token_groups(docs).collect()}
    assert len(got) == len(TEXTS)
    for k, (n_a, n_b, n_groups, links, text) in enumerate(expected):
        row = got[k]
        assert (row.n_a, row.n_b, row.n_groups, groups[k]) == (n_a, n_b, n_groups, text), k
        assert row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if n_a else "")
        assert row.n_links == sum(links.values())
        assert row.count_sum == sum(n * counts[link] for link, n in links.items())
        assert row.n_best == sum(n for (a, b), n in links.items() if counts[a, b] == most[a])


def test_no_documents_have_no_figures(spark):
    assert alignment_figures(spark.createDataFrame([], "doc_id bigint, text string")).isEmpty()


def test_new_words_are_aligned_in_less_time_than_tokenizing_takes():
    # Made-up words, hardly any of them twice.
    pick = random.Random(5)
    texts = [" ".join("".join(pick.choices("aeioubcdfgklmnprst", k=pick.randint(3, 9)))
                      for _ in range(400)) for _ in range(300)]
    both = Tokenizers(*(open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb").read()
                        for name in (BYTE_LEVEL_FILE, PIECE_FILE)))

    def seconds(work):
        begin = time.process_time()
        work()
        return time.process_time() - begin

    def align():
        found = align_texts(texts, both)
        link_lists(found, both)
        found.groups(both)

    encoding = min(seconds(lambda: [both.encode(text) for text in texts]) for _ in range(3))
    assert min(seconds(align) for _ in range(3)) < 2 * encoding
