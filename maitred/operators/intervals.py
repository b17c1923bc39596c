"""Time-span operators over admitted bookings: overlaps, covered time, peaks.

A span is ``[s, e)`` in microseconds, start included, end excluded.  Every
operator here cuts time into fixed buckets and joins or windows per (venue,
bucket), so the work of a busy venue is spread over many tasks and a span
only meets the spans that share a bucket with it (a binned range join),
never every span of its venue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maitred.operators.admission import MICROS_PER_MINUTE, epoch_micros

VENUE = ["venue_kind", "venue_id"]
HOUR_MICROS = 3_600 * 1_000_000
DAY_MICROS = 24 * HOUR_MICROS


def spans(bookings: DataFrame) -> DataFrame:
    """Bookings with a start and a positive duration, with s and e (micros)."""
    start = epoch_micros(F.col("date_time"))
    return (bookings.where(F.col("date_time").isNotNull() & (F.col("duration") > 0))
            .withColumn("s", start)
            .withColumn("e", start + F.col("duration") * F.lit(MICROS_PER_MINUTE)))


def _bucket(micros: Column, width: int) -> Column:
    return F.floor(micros / F.lit(width)).cast("long")


def overlapping_pairs(sp: DataFrame, bucket_micros: int = 2 * HOUR_MICROS) -> DataFrame:
    """Pairs of spans of one venue that overlap (touching spans do not).

    Each span is listed under every bucket it covers; two spans are compared
    only within a shared bucket, and a pair is kept only in the bucket where
    its common part begins, so each pair comes out once.
    """
    # A pair is found in the bucket where the later of its starts falls, so a
    # span is listed only up to the last bucket holding any start.
    last = sp.agg(F.max("s")).first()[0]
    last = 0 if last is None else last // bucket_micros
    binned = sp.select(*VENUE, "seq", "s", "e",
                       F.explode(F.sequence(
                           _bucket(F.col("s"), bucket_micros),
                           F.least(_bucket(F.col("e") - 1, bucket_micros), F.lit(last))))
                       .alias("bucket"))
    a = binned.select(*VENUE, "bucket", F.col("seq").alias("first_seq"),
                      F.col("s").alias("s1"), F.col("e").alias("e1"))
    b = binned.select(*VENUE, "bucket", F.col("seq").alias("second_seq"),
                      F.col("s").alias("s2"), F.col("e").alias("e2"))
    common_start = F.greatest(F.col("s1"), F.col("s2"))
    common_end = F.least(F.col("e1"), F.col("e2"))
    pairs = (a.join(b, [*VENUE, "bucket"])
             .where((F.col("first_seq") < F.col("second_seq"))
                    & (F.col("s1") < F.col("e2")) & (F.col("s2") < F.col("e1"))
                    & (_bucket(common_start, bucket_micros) == F.col("bucket"))))
    return pairs.select(*VENUE, "first_seq", "second_seq",
                        ((common_end - common_start) / F.lit(1_000_000)).cast("bigint")
                        .alias("overlap_seconds"))


def union_length(sp: DataFrame, group: list[str]) -> DataFrame:
    """Per group: the length (micros) of the union of its spans.

    Spans are merged into islands (gaps and islands over a window ordered by
    start within the group); the union is the summed island lengths."""
    w = Window.partitionBy(*group).orderBy("s", "e", "seq")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    prior_end = F.max("e").over(before)
    islands = (sp.withColumn("_new", F.when(prior_end.isNull() | (F.col("s") > prior_end), 1)
                             .otherwise(0))
               .withColumn("_island", F.sum("_new").over(
                   w.rowsBetween(Window.unboundedPreceding, 0))))
    per_island = (islands.groupBy(*group, "_island")
                  .agg((F.max("e") - F.min("s")).alias("_len")))
    return per_island.groupBy(*group).agg(F.sum("_len").alias("covered_micros"))


def peak_concurrency(sp: DataFrame, chunk_micros: int = DAY_MICROS) -> DataFrame:
    """Per venue: the largest number of spans holding one common instant
    (peak_bookings) and the earliest instant with that number (peak_start).

    The count at an instant is (spans started) - (spans ended), ends first at
    equal times because the end is excluded.  Time is cut into chunks; each
    chunk starts from the number of spans running into it, so chunks are
    counted independently and only one (peak, instant) per chunk meets the
    others of its venue, through a map-side combined maximum."""
    # Counts only fall after the last start, so no peak lies in a chunk past
    # it: carries stop there, however long a span runs.  (Events there can
    # only give counts below the peak.)
    last = sp.agg(F.max("s")).first()[0]
    last = 0 if last is None else last // chunk_micros
    first = _bucket(F.col("s"), chunk_micros) + 1
    to = F.least(_bucket(F.col("e"), chunk_micros), F.lit(last))
    # Spark's sequence counts down when start > stop: keep only spans that run
    # into a later chunk.
    carry = (sp.where(to >= first)
             .select(*VENUE, F.explode(F.sequence(first, to)).alias("chunk"))
             .groupBy(*VENUE, "chunk").agg(F.count(F.lit(1)).alias("base")))
    events = (sp.select(*VENUE, F.col("s").alias("t"), F.lit(1).alias("delta"))
              .unionByName(sp.select(*VENUE, F.col("e").alias("t"), F.lit(-1).alias("delta")))
              .withColumn("chunk", _bucket(F.col("t"), chunk_micros))
              .where(F.col("chunk") <= F.lit(last)))
    w = (Window.partitionBy(*VENUE, "chunk").orderBy("t", "delta")
         .rowsBetween(Window.unboundedPreceding, 0))
    counted = (events.join(carry, [*VENUE, "chunk"], "left")
               .withColumn("running", F.coalesce(F.col("base"), F.lit(0))
                           + F.sum("delta").over(w)))
    # The largest count, and among equal counts the earliest instant (-t largest).
    best = F.max(F.struct(F.col("running").alias("n"), (-F.col("t")).alias("neg_t")))
    per_chunk = counted.groupBy(*VENUE, "chunk").agg(best.alias("b"))
    per_venue = per_chunk.groupBy(*VENUE).agg(F.max("b").alias("b"))
    return per_venue.select(*VENUE, F.col("b.n").cast("bigint").alias("peak_bookings"),
                            F.timestamp_micros(-F.col("b.neg_t")).cast("timestamp_ntz")
                            .alias("peak_start"))
