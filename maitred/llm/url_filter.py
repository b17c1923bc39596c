"""URL filter: a few host and path rules, then a Bloom filter cascade.

The cascade answers exactly whether a page's key (host and path) is on a block
list, for all keys of the corpus.  Its first level is a Bloom filter of the listed
keys; the next one holds the other keys that the first lets through, the next the
listed keys which that one lets through, and so on until none is left.  A key is
listed if the number of levels it passes in a row is odd.

Each level is cut into segments of about 256 keys by a hash of the key, so a level
of any size is built and read in parallel, and a page meets the few hundred bytes
of its own segment instead of the list.  Everything is DataFrame expressions.

A URL that is null or lacks ``://`` has an empty host and path and is allowed.
Repeated URLs get equal verdicts; an empty block list allows all.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maitred.session import materialize

#: Verdict, host and path; a rule also fits subdomains, and the longest rule wins.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
SEGMENT_KEYS = 256
BITS_PER_KEY = 10
PROBES = 4
#: A page with so many words that end in a run of symbols is junk.
JUNK_WORDS = 10


def host_and_path(url: Column) -> tuple[Column, Column]:
    cut = F.instr(url, "://")
    rest = F.when(cut > 0, F.substring(url, cut + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")),
            F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")))


def fitting_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The text and the verdict of the longest rule that fits, else nulls."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [((host == h) | host.endswith("." + h)) & path.startswith(p) for _, h, p in ordered]
    return (F.coalesce(*[F.when(f, h + p) for f, (_, h, p) in zip(fits, ordered)]),
            F.coalesce(*[F.when(f, v) for f, (v, _, _) in zip(fits, ordered)]))


def _bits(key: Column, level: int, words: int) -> list[Column]:
    """Where a key is marked in a segment of ``words`` 64-bit words."""
    return [F.pmod(F.xxhash64(key, F.lit(100 * level + k)), F.lit(64 * words))
            for k in range(PROBES)]


def _bit_of_word(bit: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(bit, F.lit(64)).cast("int"))


def _passes(key: Column, level: int, words: int, filled: Column) -> Column:
    return reduce(Column.__and__, [
        F.get(filled, F.floor(b / 64).cast("int")).bitwiseAND(_bit_of_word(b)) != 0
        for b in _bits(key, level, words)])


class Cascade:
    """The levels of a cascade: one row per segment with an array of words for each."""

    def __init__(self, segments: int, levels: list[int], filters: DataFrame | None):
        self.segments, self.levels, self.filters = segments, levels, filters

    def listed(self, rows: DataFrame, key: str, out: str) -> DataFrame:
        """``rows`` with whether their key is on the list."""
        if self.filters is None:
            return rows.withColumn(out, F.lit(False))
        member = F.lit(False)
        for level in reversed(range(len(self.levels))):
            member = (_passes(F.col(key), level, self.levels[level], F.col(f"level_{level}"))
                      & ~member)
        return (rows.withColumn("segment", segment_of(F.col(key), self.segments))
                .join(self.filters, "segment", "left").withColumn(out, member)
                .drop("segment", *[f"level_{k}" for k in range(len(self.levels))]))


def segment_of(key: Column, segments: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(segments))


def build_cascade(keys: DataFrame) -> Cascade:
    """A cascade over distinct keys: (key, listed)."""
    spark = keys.sparkSession
    segments = max(1, math.ceil(keys.count() / SEGMENT_KEYS))
    placed = materialize(keys.select("key", "listed",
                                     segment_of(F.col("key"), segments).alias("segment")))
    inside, outside = placed.where("listed"), placed.where("not listed")
    levels, filters = [], None
    while n := inside.count():
        level = len(levels)
        words = max(2, math.ceil(n * BITS_PER_KEY / segments / 64))
        marks = inside.select("segment", F.explode(F.array(*_bits(F.col("key"), level, words)))
                              .alias("bit"))
        marks = marks.select("segment", F.floor(F.col("bit") / 64).alias("word"),
                             _bit_of_word(F.col("bit")).alias("bits"))
        blank = spark.range(segments * words).select(
            F.floor(F.col("id") / words).alias("segment"), F.pmod("id", F.lit(words)).alias("word"),
            F.lit(0).cast("bigint").alias("bits"))
        filled = materialize(
            marks.union(blank).groupBy("segment", "word").agg(F.bit_or("bits").alias("bits"))
            .groupBy("segment").agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("w"))
            .select("segment", F.col("w.bits").alias(f"level_{level}")))
        let_through = materialize(
            outside.join(filled, "segment")
            .where(_passes(F.col("key"), level, words, F.col(f"level_{level}")))
            .select("key", "listed", "segment"))
        filters = filled if filters is None else filters.join(filled, "segment")
        levels.append(words)
        inside, outside = let_through, inside
    return Cascade(segments, levels, None if filters is None else materialize(filters))


def judge_urls(pages: DataFrame, block_list: DataFrame) -> DataFrame:
    """page_id, host, path, rule, verdict and listed for every page.  ``block_list`` has the
    (host, path) to block where no rule fits."""
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    key = F.concat_ws(" ", "host", "path")
    blocked = block_list.where("host <> ''").select(key.alias("key"), F.lit(True).alias("listed"))
    universe = (parsed.select(key.alias("key"), F.lit(False).alias("listed")).union(blocked)
                .groupBy("key").agg(F.max("listed").alias("listed")))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"))
    listed = build_cascade(materialize(universe)).listed(parsed.withColumn("key", key), "key",
                                                         "listed")
    return listed.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(
        verdict, F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed")


def junk_addresses(pages: DataFrame) -> DataFrame:
    """(host, path) of pages full of words that end in a run of symbols."""
    host, path = host_and_path(F.col("url"))
    junk = F.regexp_count("html", F.lit(r"\*\*\*|%%%|\$\$\$|###")) >= JUNK_WORDS
    return pages.where(junk).select(host.alias("host"), path.alias("path")).distinct()


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on all pages, blocking the addresses where the crawl found junk."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return judge_urls(pages, junk_addresses(pages))
