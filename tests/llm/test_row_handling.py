"""Odd rows and clashing column names in the stages that keep whole documents."""

from maitred.llm import mixing, near_duplicates


def test_another_text_under_a_repeated_id_is_kept(spark):
    a, b = ("one two three four five six seven", "a quite different text of its own here")
    docs = spark.createDataFrame([(3, a), (7, a), (7, b)], "doc_id bigint, text string")
    left = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(map(tuple, left)) == [(3, a), (7, b)]


def test_columns_of_any_name_are_kept(spark):
    names = ("_id", "_gone", "text_code", "copies", "row", "tokens", "key")
    docs = spark.createDataFrame(
        [(k, f"text number {k} of a few words", "en", "s", "d", *range(len(names)))
         for k in range(8)] + [(None, None, None, None, None, *range(len(names)))],
        "doc_id bigint, text string, lang string, source string, domain string, "
        + ", ".join(f"{n} int" for n in names))
    assert near_duplicates.drop_near_duplicates(docs).exceptAll(docs).isEmpty()
    mixed = mixing.mixed_documents(docs, share=1.0, epochs=1)
    assert mixed.columns == docs.columns
    assert {r.doc_id for r in mixed.collect()} >= set(range(8))
