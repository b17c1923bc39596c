"""Suggested repairs of references, against every single edit of made-up ids."""

from itertools import product

from maitred.operators.repairs import suggest_repairs


def edits(text, letters):
    cuts = [(text[:k], text[k:]) for k in range(len(text) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + x + b for a, b in cuts for x in letters}
            | {a + x + b[1:] for a, b in cuts if b for x in letters}
            | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}) - {text}


def test_candidates_are_all_ids_one_edit_away(spark):
    letters = "aé\U0001F600 "
    texts = ["".join(t) for n in range(5) for t in product(letters, repeat=n)]
    broken, known = texts[::3], [t for k, t in enumerate(texts) if k % 3]
    got = suggest_repairs(
        spark.createDataFrame([("r", b, 2) for b in broken],
                              "reference string, missing_value string, row_count long"),
        spark.createDataFrame([("r", c) for c in [*known, *known[:9], None]]
                              + [("other", b) for b in broken],
                              "reference string, candidate string")).collect()
    want = {b: edits(b, letters) & set(known) for b in broken}
    assert len(got) == sum(map(len, want.values())) > 500
    assert all(r.candidate in want[r.missing_value] and r.row_count == 2
               and r.candidates == len(want[r.missing_value]) for r in got)
