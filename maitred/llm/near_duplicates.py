"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its distinct word shingles.  Its signature keeps the
low 16 bits of 48 minimum hashes.  Two signatures differ in few places if the
sets are alike, so the signature is split into eight chunks of six places and
each chunk is indexed once for each place that may be wrong: by pigeonhole, two
signatures that differ in at most 15 places share a key in some chunk.  Pairs at
a similarity of 0.8 share one with a probability over 0.9997.  Candidates whose
signatures are not too far apart are confirmed on the full shingle sets.

No group is expanded into pairs.  Equal sets collapse into one class first.
Within a key's group, each class is compared with the smallest one only.  Classes
that reach each other over shared keys are a family; where a family still holds
several components, the classes outside its largest one are compared with all of
it.  That is done on whole shingle sets in blocks of bounded size, one task for each
pair of blocks, so a large family is spread over tasks and only links leave them.

Documents without words are linked with nothing.  Rows without a doc_id are kept
and linked with nothing.  Rows that share a doc_id are one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maitred.llm.components import components
from maitred.llm.words import LOWER, Texts, gram_codes, map_texts, mixed, narrow, per_row
from maitred.session import materialize

CHUNKS, PLACES = 8, 6
#: Pairs whose signatures differ in more places are no candidates.  At a
#: similarity of 0.8, 10 places differ on average and 28 are over six deviations away.
MAX_DISTANCE = 28
#: Blocks of a family hold about this many shingles; a document counts as ROW_WEIGHT more.
BLOCK_WEIGHT, ROW_WEIGHT = 1 << 16, 128
_FACTORS = mixed(np.arange(1, CHUNKS * PLACES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all shingles, text after text, and the bounds of each text's.  A
    text with fewer words than ``size`` has its whole sequence as one shingle."""
    codes, left = texts.codes(), texts.words_left()
    whole = np.arange(len(codes))[left >= size]
    short = np.flatnonzero((texts.n_words > 0) & (texts.n_words < size))
    at = np.concatenate([whole, texts.bounds[short]])
    values = np.concatenate([gram_codes(codes, size)[whole] if len(whole) else codes[:0],
                             np.array([gram_codes(codes[a:b], b - a)[0] for a, b in
                                       zip(texts.bounds[short], texts.bounds[short + 1])],
                                      np.uint64)])
    order = np.argsort(at, kind="stable") if len(short) else slice(None)
    return values[order], np.searchsorted(at[order], texts.bounds)


def shingle_profiles(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, a code of the text, n_shingles, a 128-bit code of the shingle set, and the
    signature."""

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = Texts(part.column("text"), LOWER)
        values, bounds = shingles(texts, size)
        rows = np.repeat(np.arange(part.num_rows), np.diff(bounds))
        keys = mixed(values ^ mixed(rows.astype(np.uint64)))
        order = np.argsort(keys)
        new = np.ones(len(keys), bool)
        new[order[1:]] = keys[order][1:] != keys[order][:-1]
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(mixed(values + np.uint64(k)) * new)])
                for k in (1, 2)]
        filled = np.flatnonzero(np.diff(bounds))
        signature = np.zeros((part.num_rows, len(_FACTORS)), np.uint16)
        if len(filled):
            for j, factor in enumerate(_FACTORS):
                least = np.minimum.reduceat(values * factor, bounds[filled])
                signature[filled, j] = least & np.uint64(0xFFFF)
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("text_code"), pa.array(per_row(new, bounds)),
             *[pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums],
             pa.array([row.tobytes() for row in signature], pa.binary())],
            ["doc_id", "text_code", "n_shingles", "set_a", "set_b", "signature"])

    return map_texts(narrow(docs).withColumn("text_code", F.xxhash64("text")), work,
                     "doc_id bigint, text_code bigint, n_shingles bigint, set_a bigint, "
                     "set_b bigint, signature binary")


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, len(_FACTORS))


def index_keys(profiles: DataFrame) -> DataFrame:
    """(key, doc_id): for each chunk of the signature one key for each place left out."""

    def run(batches):
        for batch in batches:
            places = _signatures(batch.column("signature")).astype(np.uint64)
            keys = []
            for chunk in range(CHUNKS):
                for wrong in range(PLACES):
                    key = np.full(len(places), chunk * PLACES + wrong + 1, np.uint64)
                    for k in range(PLACES):
                        if k != wrong:
                            key = mixed(key + places[:, chunk * PLACES + k])
                    keys.append(key.view(np.int64))
            ids = np.asarray(batch.column("doc_id"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)), pa.array(np.tile(ids, len(keys)))],
                ["key", "doc_id"])

    return (profiles.select("doc_id", "signature")
            .mapInArrow(run, "key bigint, doc_id bigint"))


def close_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signatures differ in at most MAX_DISTANCE places."""

    def run(batches):
        for batch in batches:
            far = (_signatures(batch.column("sig_a")) != _signatures(batch.column("sig_b")))
            yield batch.select(["a", "b"]).filter(pa.array(far.sum(axis=1) <= MAX_DISTANCE))

    of = lambda side: profiles.select(F.col("doc_id").alias(side),
                                      F.col("signature").alias(f"sig_{side}"))
    return (pairs.join(of("a"), "a").join(of("b"), "b")
            .mapInArrow(run, "a bigint, b bigint").distinct())


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are alike: 100 * intersection >= percent * union."""

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        sides = [shingles(Texts(part.column(c), LOWER), size) for c in ("text", "text_b")]
        alike = np.zeros(part.num_rows, bool)
        for k in range(part.num_rows):
            one, two = (np.unique(v[b[k]:b[k + 1]]) for v, b in sides)
            both = np.sort(np.concatenate([one, two]))
            shared = int((both[1:] == both[:-1]).sum())
            alike[k] = shared and 100 * shared >= percent * (len(both) - shared)
        return part.select(["a", "b"]).filter(pa.array(alike))

    texts = narrow(docs)
    return map_texts(
        pairs.join(texts.withColumnRenamed("doc_id", "a"), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"),
        work, "a bigint, b bigint")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id and the sorted codes of the document's distinct shingles."""

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        values, bounds = shingles(Texts(part.column("text"), LOWER), size)
        sets = [np.unique(values[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())],
                                          ["doc_id", "codes"])

    return map_texts(narrow(docs), work, "doc_id bigint, codes binary")


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The sizes of the intersections of each set in ``left`` with each in ``right``."""
    counts = np.zeros((len(left), len(right)), np.float32)
    sides = [(np.concatenate(s), np.repeat(np.arange(len(s)), [len(x) for x in s]))
             for s in (left, right)]
    both = np.intersect1d(sides[0][0], sides[1][0])
    for first in range(0, len(both), 4096):
        codes, marks = both[first:first + 4096], []
        for (values, rows), n in zip(sides, counts.shape):
            place = np.minimum(np.searchsorted(codes, values), len(codes) - 1)
            known = codes[place] == values
            marks.append(np.zeros((n, len(codes)), np.float32))
            marks[-1][rows[known], place[known]] = 1
        counts += marks[0] @ marks[1].T
    return counts


def family_links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between different components of one family.

    ``members`` has family, part (the component so far), doc_id, n_shingles and codes.
    A document of the family's largest component is never compared with its like."""
    parts = members.groupBy("family", "part").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("n_shingles") + ROW_WEIGHT).alias("weight"))
    blocks = lambda weight: F.ceil(weight / BLOCK_WEIGHT).cast("int")
    families = parts.groupBy("family").agg(
        F.max_by("part", F.struct("n", "part")).alias("largest"),
        blocks(F.sum("weight")).alias("all_blocks"),
        blocks(F.sum("weight") - F.max_by("weight", F.struct("n", "part"))).alias("few_blocks"))
    placed = members.join(families, "family")
    block = lambda of: F.pmod(F.xxhash64("doc_id"), F.col(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    columns = [F.col(c).alias(c) for c in ("family", "part", "doc_id", "codes")]
    few = (placed.where("part <> largest").withColumn("i", block("few_blocks"))
           .select(*columns, "i", every("all_blocks").alias("j")))
    rest = (placed.withColumn("j", block("all_blocks"))
            .select(*columns, every("few_blocks").alias("i"), "j"))

    def compare(one: pa.Table, two: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 2
        if one.num_rows and two.num_rows:
            ids, parts = ([np.asarray(t.column(c)) for t in (one, two)] for c in ("doc_id", "part"))
            sets = [[np.frombuffer(x, np.uint64) for x in t.column("codes").to_pylist()]
                    for t in (one, two)]
            sizes = [np.array([len(x) for x in s]) for s in sets]
            shared = shared_counts(*sets).astype(np.int64)
            union = sizes[0][:, None] + sizes[1] - shared
            x, y = np.nonzero((100 * shared >= percent * union)
                              & (parts[0][:, None] != parts[1]))
            # One link from a document to each other component is enough.
            once = np.unique(np.stack([x, parts[1][y]]), axis=1, return_index=True)[1]
            found = [ids[0][x[once]], ids[1][y[once]]]
        return pa.table({"a": pa.array(found[0], pa.int64()), "b": pa.array(found[1], pa.int64())})

    cell = ["family", "i", "j"]
    return few.groupBy(*cell).cogroup(rest.groupBy(*cell)).applyInArrow(
        compare, "a bigint, b bigint")


def split_families(grouped: DataFrame, found: DataFrame) -> DataFrame:
    """(doc_id, family, part) for families that hold several components.

    ``grouped`` lists (key, doc_id, a) with a the smallest document of the key's group,
    and ``found`` the components so far.  The pair of a family of two was tried before."""
    stars = grouped.where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    families = components(stars).withColumnRenamed("component", "family")
    placed = materialize(families.join(found, "doc_id", "left").select(
        "doc_id", "family", F.coalesce("component", "doc_id").alias("part")))
    split = (placed.groupBy("family").agg(F.min("part").alias("low"), F.max("part").alias("high"),
                                          F.count(F.lit(1)).alias("n"))
             .where("low < high and n > 2").select("family"))
    return placed.join(split, "family")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and
    kept (it is the document's own) for every document."""
    return judged_documents(docs, shingle_words, percent).drop("text_code")


def judged_documents(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``near_duplicates`` with a code of each document's text."""
    profiles = materialize(shingle_profiles(docs, shingle_words))
    sets = ["set_a", "set_b", "n_shingles"]
    usable = profiles.where("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy(*sets).agg(F.min("doc_id").alias("class_id"))
    # With several texts under one doc_id, only the one of the class stands for it.
    heads = materialize(usable.join(classes.withColumnRenamed("class_id", "doc_id"),
                                    ["doc_id", *sets], "left_semi")
                        .select("doc_id", "n_shingles", "signature"))
    keys = index_keys(heads)
    shared = (keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last"))
              .where("a < last").drop("last"))
    grouped = materialize(keys.join(shared, "key"))
    tried = close_pairs(grouped.where("a < doc_id").select("a", F.col("doc_id").alias("b"))
                        .distinct(), heads)
    links = materialize(confirmed(tried, docs, shingle_words, percent))
    found = components(links)
    split = materialize(split_families(grouped, found))
    members = (split.join(heads.select("doc_id", "n_shingles"), "doc_id")
               .join(shingle_sets(narrow(docs).join(split.select("doc_id"), "doc_id", "left_semi"),
                                  shingle_words), "doc_id"))
    later = materialize(family_links(materialize(members), percent))
    if not later.isEmpty():
        found = components(links.union(later))
    classes = (classes.join(found.withColumnRenamed("doc_id", "class_id"), "class_id", "left")
               .select(*sets, F.coalesce("component", "class_id").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (profiles.select("doc_id", "text_code", *sets).join(classes, sets, "left")
            .select("doc_id", "text_code", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, with all its columns.  Rows that are equal in doc_id
    and text are one document; another text under the same doc_id is judged by itself."""
    gone = (judged_documents(docs, shingle_words, percent).where(~F.col("kept"))
            .select("doc_id", "text_code").distinct())
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.xxhash64(F.col("text").cast("string")).alias("text_code"),
                       F.struct("*").alias("row"))
    return rows.join(gone, ["doc_id", "text_code"], "left_anti").select("row.*")


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share 80 % of their distinct word pairs."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=2)
