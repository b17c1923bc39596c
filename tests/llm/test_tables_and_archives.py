"""URL verdicts, source mixtures, shards and archives on small made-up rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from maitred.llm import mixing, sharding, url_filter, warc


def test_urls_follow_the_longest_rule_then_the_list(spark):
    urls = ["https://a.example.org/es/1", "http://EXAMPLE.org/en/12?x", "http://example.org/en/2",
            "http://b.com/fr/1", "http://b.com/de/1#t", "http://b.com/es/1", "http://c.net/1",
            "http://c.net/2", "c.net/2", None, "http://notexample.org?q=/es/", "http://c.net/2"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    listed = spark.createDataFrame([("c.net", "/2"), ("b.com", "/fr/1"), ("gone.net", "/")],
                                   "host string, path string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in url_filter.judge_urls(pages, listed).collect()}
    assert got == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"),
        1: ("example.org", "/en/12", "example.org/en/1", "block"),
        2: ("example.org", "/en/2", "org/", "allow"), 3: ("b.com", "/fr/1", "com/fr/", "allow"),
        4: ("b.com", "/de/1", "com/de/", "block"), 5: ("b.com", "/es/1", None, "allow"),
        6: ("c.net", "/1", None, "allow"), 7: ("c.net", "/2", None, "block"),
        8: ("", "", None, "allow"), 9: ("", "", None, "allow"),
        10: ("notexample.org", "", None, "allow"), 11: ("c.net", "/2", None, "block")}
    assert url_filter.judge_urls(pages, listed.where("false")).where("listed").isEmpty()
    assert url_filter.judge_urls(pages.where("false"), listed).isEmpty()


def test_the_cascade_is_exact(spark):
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("key"),
                                      (F.pmod("id", F.lit(7)) == 0).alias("listed"))
    judged = url_filter.build_cascade(keys).listed(keys, "key", "found")
    assert judged.count() == 20_000 and judged.where("found <> listed").isEmpty()


def leaf_tokens(chosen, *levels):
    return {tuple(r[:-1]): r[-1] for r in chosen.groupBy(*levels).agg(
        F.sum(F.col("tokens") * F.col("copies"))).collect()}


def test_shortages_go_to_siblings_first(spark):
    # Made-up supply in tokens: x/a has little, so x/b takes its share before y gets any.
    supply = {("x", "a"): 10, ("x", "b"): 400, ("y", "c"): 400}
    rows = [(f"{d}{s}{k}", d, s, "w") for (d, s), n in supply.items() for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id string, domain string, source string, text string")
    options = {"levels": ("domain", "source"), "weights": {}, "share": 400 / 810}
    got = leaf_tokens(mixing.choose_documents(docs, epochs=1, **options), "domain", "source")
    assert got == {("x", "a"): 10, ("x", "b"): 190, ("y", "c"): 200}
    got = leaf_tokens(mixing.choose_documents(docs, epochs=3, **options), "domain", "source")
    assert got == {("x", "a"): 30, ("x", "b"): 170, ("y", "c"): 200}


def test_mixing_odd_rows(spark):
    rows = [(None, None, None), (1, "en", "a b"), (1, "en", "a b"), (2, None, ""), (3, "de", "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    mixed = mixing.mixed_documents(docs, levels=("lang",), weights={}, share=1.0, epochs=1)
    assert mixed.columns == docs.columns
    assert sorted(mixed.where("doc_id is not null").collect()) == sorted(
        docs.where("doc_id is not null").collect())
    assert mixing.choose_documents(docs.where("false"), levels=("lang",), weights={}).isEmpty()


def test_jump_hash_moves_only_into_the_new_shard():
    keys = np.random.default_rng(0).integers(0, 2 ** 63, 20_000).astype(np.uint64)
    for shards in (1, 2, 39, 40):
        old, new = sharding.jump_hash(keys, shards), sharding.jump_hash(keys, shards + 1)
        moved = old != new
        assert old.max() < shards and (new[moved] == shards).all()
        assert abs(moved.mean() - 1 / (shards + 1)) < 0.02


def test_slots_have_no_gaps(spark):
    docs = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"),
                                    F.when(F.col("id") > 5, "né").alias("text"))
    rows = sharding.shard_layout(docs, 7).collect()
    for shard in range(7):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len(rows) == 3000 and {r["size"] for r in rows} == {16, 19}
    assert sharding.shard_layout(docs.where("false")).isEmpty()


@pytest.fixture()
def archive_rows():
    long = "<p>né\r\n\r\nWARC/1.1\r\n</p>" * 9  # made-up page that looks like a record
    return [(1, "http://a/", "short"), (2, "http://b/\r\nX: y", long), (3, None, long), (4, "u", None),
            (5, "u", "short"), (6, "u", long + "\n"), (7, "u", long)]


def test_archives_give_back_every_page(spark, tmp_path, archive_rows):
    pages = spark.createDataFrame(archive_rows, "page_id bigint, url string, html string")
    archives = warc.archive_pages(pages, str(tmp_path / "warc"))
    got = {r.page_id: tuple(r)[1:] for r in warc.read_archives(archives).collect()}
    want = {}
    for page_id, _, html in archive_rows:
        body = (html or "").encode()
        first = 2 if page_id in (3, 7) else None
        want[page_id] = (len(body), hashlib.sha256(body).hexdigest(),
                         "revisit" if first else "response", first)
    assert got == want
    texts = {c.decode() for r in archives.collect() for _, c in warc.indexed_records(r.archive)}
    assert texts == {"", *(h for i, _, h in archive_rows if h and i not in (3, 7))}
    assert warc.read_archives(warc.archive_pages(pages.where("false"),
                                                 str(tmp_path / "none"))).isEmpty()
