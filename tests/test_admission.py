"""Booking admission against a row-by-row model of the rule."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from maitred.operators import admission

SCHEMA = "seq long, venue_kind string, venue_id long, date_time timestamp_ntz, duration long"


def model(rows):
    """The rule applied one request at a time, in seq order."""
    accepted = {}
    out = {}
    for seq, kind, vid, start, dur in sorted(rows):
        blocked = start is not None and any(
            s <= start <= s + dt.timedelta(minutes=d) for s, d in accepted.get((kind, vid), []))
        out[seq] = not blocked
        if not blocked and start is not None and dur is not None and dur >= 0:
            accepted.setdefault((kind, vid), []).append((start, dur))
    return out


def decide(spark, rows, **kw):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r.seq: r.accepted for r in admission.decide(df, **kw).collect()}


T = dt.datetime(2025, 3, 30, 10, 0)


@pytest.mark.parametrize("rows,expected", [
    # closed end: a start exactly at the end of an accepted booking is rejected
    ([(1, "table", 1, T, 60), (2, "table", 1, T + dt.timedelta(minutes=60), 60)],
     {1: True, 2: False}),
    ([(1, "table", 1, T, 60), (2, "table", 1, T + dt.timedelta(minutes=60, seconds=1), 60)],
     {1: True, 2: True}),
    # one-sided: an earlier start running over an accepted booking is accepted
    ([(1, "table", 1, T, 60), (2, "table", 1, T - dt.timedelta(hours=1), 240)],
     {1: True, 2: True}),
    ([(1, "table", 1, T - dt.timedelta(hours=1), 240), (2, "table", 1, T, 60)],
     {1: True, 2: False}),
    # chain: a rejected booking blocks nothing
    ([(1, "table", 1, T, 60), (2, "table", 1, T + dt.timedelta(minutes=30), 120),
      (3, "table", 1, T + dt.timedelta(minutes=90), 30)], {1: True, 2: False, 3: True}),
    # table 1 and lounge 1 are different venues
    ([(1, "table", 1, T, 60), (2, "lounge", 1, T, 60)], {1: True, 2: True}),
    # NULL duration blocks nothing; NULL start is never blocked
    ([(1, "table", 1, T, None), (2, "table", 1, T, 60), (3, "table", 1, None, 60)],
     {1: True, 2: True, 3: True}),
    # zero duration blocks exactly that instant; negative blocks nothing
    ([(1, "table", 1, T, 0), (2, "table", 1, T, 10), (3, "table", 2, T, -5),
      (4, "table", 2, T, 10)], {1: True, 2: False, 3: True, 4: True}),
])
def test_rule_cases(spark, rows, expected):
    assert decide(spark, rows) == expected


def random_requests(n, venues, seed):
    rnd = random.Random(seed)
    rows = []
    for seq in rnd.sample(range(1, 10 * n), n):
        start = None if rnd.random() < 0.03 else T + dt.timedelta(
            minutes=15 * rnd.randrange(0, 4 * 24 * 6))
        dur = rnd.choice([None, -30, 0, 60, 90, 120, 240, 600, 1440, 2900])
        rows.append((seq, rnd.choice(["table", "lounge"]), rnd.randrange(1, venues + 1), start,
                     dur))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_model_across_chunks(spark, seed):
    rows = random_requests(600, 3, seed)
    # Hour-long chunks force many chunk-crossing bookings and several rounds.
    got = decide(spark, rows, chunk_micros=3_600 * 1_000_000)
    assert got == model(rows)


def test_fixed_bookings_block(spark):
    fixed = spark.createDataFrame([("table", 1, T, 60)],
                                  "venue_kind string, venue_id long, date_time timestamp_ntz, "
                                  "duration long")
    rows = [(5, "table", 1, T + dt.timedelta(minutes=30), 10),
            (6, "table", 1, T + dt.timedelta(minutes=61), 10)]
    assert decide(spark, rows, fixed=fixed) == {5: False, 6: True}


def test_table_admission_matches_model_on_data(spark, data_dir):
    from maitred.plans.admission import admit_table_reservations

    root = f"{data_dir}/sf0.01"
    raw = spark.read.parquet(f"{root}/reservation.parquet").where(
        F.col("table_id").isNotNull() & F.col("lounge_id").isNull()).dropDuplicates(["seq"])
    rows = [(r.seq, "table", r.table_id, r.date_time, r.duration) for r in raw.collect()]
    want = model(rows)
    got = {r.seq: r.status == "accepted" for r in admit_table_reservations(spark, root).collect()}
    assert got == want


def test_a_busy_venue_spreads_over_tasks(spark):
    rows = spark.range(0, 4000).select(
        F.lit("lounge").alias("venue_kind"), F.lit(1).cast("long").alias("venue_id"),
        F.col("id").alias("seq"),
        (F.lit(1_735_725_600_000_000) + (F.col("id") % 60) * admission.DAY_MICROS
         + (F.col("id") % 7) * 900_000_000).alias("s"),
        F.lit(None).cast("long").alias("e"), F.lit(False).alias("fixed"))
    rows = rows.withColumn("chunk", F.floor(F.col("s") / admission.DAY_MICROS).cast("long"))
    laid_out = admission.sweep_input(rows)
    # Small data would be coalesced into one task; look at the layout as it is
    # at scale, where adaptive execution keeps partitions of useful size.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        tasks = laid_out.select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set(key, "true")
    assert tasks > 4


def test_very_long_bookings(spark):
    rows = random_requests(300, 2, 7)
    # A booking running for about nineteen years, and one for a month.
    rows += [(5, "table", 1, T + dt.timedelta(hours=1), 10_000_000),
             (70_000, "lounge", 2, T + dt.timedelta(days=2), 43_200)]
    assert decide(spark, rows) == model(rows)


def _spans(spark, rows):
    from maitred.operators import intervals

    df = spark.createDataFrame(rows, SCHEMA)
    return intervals, intervals.spans(df)


def test_peak_and_overlaps_with_long_spans(spark):
    rnd = random.Random(11)
    rows = [(i, "table", 1, T + dt.timedelta(minutes=15 * rnd.randrange(0, 800)),
             rnd.choice([30, 60, 120, 600, 3000])) for i in range(1, 120)]
    rows.append((500, "table", 1, T + dt.timedelta(days=3), 10_000_000))
    intervals, sp = _spans(spark, rows)
    spans = [(seq, s, s + dt.timedelta(minutes=d)) for seq, _, _, s, d in rows]
    # Brute force: the count at every start instant (peaks happen at starts).
    best = max((sum(a <= t < b for _, a, b in spans), -t.timestamp(), t)
               for _, t, _ in spans)
    peak = intervals.peak_concurrency(sp).first()
    assert (peak.peak_bookings, peak.peak_start) == (best[0], best[2])
    pairs = {(min(x[0], y[0]), max(x[0], y[0]))
             for x in spans for y in spans
             if x[0] != y[0] and x[1] < y[2] and y[1] < x[2]}
    got = {(r.first_seq, r.second_seq) for r in intervals.overlapping_pairs(sp).collect()}
    assert got == pairs
