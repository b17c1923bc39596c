"""Booking admission: the start-inside-an-accepted-booking rule.

Requests of one venue are decided in arrival (``seq``) order.  A request is
rejected exactly when its start lies in ``[s, s + d minutes]`` (both ends
included) of an earlier *accepted* request of the same venue with start ``s``
and duration ``d``.  A request with no start is never rejected; an accepted
request with no start, or a NULL or negative duration, blocks nothing.  The
request's own duration plays no part.  Because rejected requests block
nothing, the outcome depends on arrival order and is not a self-join.

How it runs on Spark
--------------------
A request can only be blocked by a request that starts no later than it does,
so taking the requests of a venue by (start, seq) visits every possible
blocker before the requests it could block.  One sweep in that order, keeping
the accepted bookings still running in a heap ordered by ``seq``, decides a
venue in O(n log n).

To keep a busy venue from landing whole in one task, each venue's time line is
cut into chunks (one day by default) and every chunk is swept by its own task.
A chunk needs, besides its own requests, the accepted bookings of earlier
chunks that run into it ("halo" rows).  Their status comes from the previous
round; the rounds repeat until the status of every chunk-crossing booking is
unchanged, which is then exactly the sequential result: the first chunk of a
venue is right after one round, and each round settles at least the next one.
Few bookings run into the next chunk, so two rounds are the norm.  Each round is
checkpointed into the shared checkpoint folder to cut its lineage.

Only the sweep itself runs in Python (mapInPandas over sorted partitions); all
validation, chunking and joining stay in Spark SQL expressions.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maitred.functions import venue_id, venue_kind
from maitred.operators.sweeps import sweep_sorted
from maitred.schema import LOUNGE_CONFLICT_CODE, TABLE_CONFLICT_CODE
from maitred.session import materialize, work_root

_log = logging.getLogger(__name__)

MICROS_PER_MINUTE = 60_000_000
DAY_MICROS = 86_400 * 1_000_000
# Chunks of a venue's time line start at 06:00, when venues are closed.
CHUNK_OFFSET_MICROS = 6 * 3_600 * 1_000_000

_SWEEP_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("accepted", T.BooleanType(), False),
])


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zoneless time, read as UTC."""
    return F.unix_micros(ts.cast("timestamp"))


def _chunk(micros: Column, chunk_micros: int, offset_micros: int) -> Column:
    return F.floor((micros - F.lit(offset_micros)) / F.lit(chunk_micros)).cast("long")


def sweep_input(rows: DataFrame) -> DataFrame:
    """Rows laid out for the sweep: hashed on (venue, chunk), so the chunks of
    one venue spread over tasks, and sorted by (start, seq) within a chunk."""
    venue_chunk = ["venue_kind", "venue_id", "chunk"]
    # No NULLs reach pandas, so the times stay exact int64 there.
    rows = rows.select(*venue_chunk, "seq", "s", F.col("e").isNotNull().alias("blocks"),
                       F.coalesce(F.col("e"), F.col("s")).alias("e"), "fixed")
    return rows.repartition(*venue_chunk).sortWithinPartitions(*venue_chunk, "s", "seq")


def _sweep(rows: DataFrame) -> DataFrame:
    """Sweep venue chunks, each in one task, streamed in (start, seq) order."""
    return sweep_input(rows).mapInPandas(sweep_sorted, _SWEEP_SCHEMA)


def decide(candidates: DataFrame, fixed: DataFrame | None = None,
           chunk_micros: int = DAY_MICROS, offset_micros: int = CHUNK_OFFSET_MICROS,
           max_rounds: int = 10_000) -> DataFrame:
    """Apply the admission rule to valid requests.

    ``candidates``: seq, venue_kind, venue_id, date_time, duration; one row
    per message, every one naming one venue.  ``fixed``: accepted bookings
    that precede all candidates (venue_kind, venue_id, date_time, duration),
    for example those admitted by earlier batches.  Returns seq and accepted
    for every candidate.

    Chunks are ``chunk_micros`` long and start ``offset_micros`` after
    midnight (06:00 by default, when venues are closed, so few bookings run
    from one chunk into the next).  The first round sweeps every chunk without
    halo rows; chunks that no booking runs into are then final.  Later rounds
    re-sweep only the chunks that bookings from earlier chunks run into.
    """
    spark = candidates.sparkSession
    work_root(spark)  # make sure a checkpoint folder is set
    venue = ["venue_kind", "venue_id"]
    start = epoch_micros(F.col("date_time"))
    end = F.when((F.col("duration") >= 0) & F.col("date_time").isNotNull(),
                 start + F.col("duration") * F.lit(MICROS_PER_MINUTE))

    def chunk_of(c: Column) -> Column:
        return _chunk(c, chunk_micros, offset_micros)

    timed = candidates.where(F.col("date_time").isNotNull())

    # Materialized once: every round and check below reads these rows.
    own = (timed.select(*venue, "seq", start.alias("s"), end.alias("e"))
           .withColumn("chunk", chunk_of(F.col("s"))).checkpoint())
    own_rows = own.select(*venue, "chunk", "seq", "s", "e", F.lit(False).alias("fixed"))

    def as_halo(df: DataFrame) -> DataFrame:
        return df.select(*venue, "chunk", "seq", "s", "e", F.lit(True).alias("fixed"))

    # The first and last chunk holding any request: halo rows beyond them
    # would block nothing, so a booking of any length is listed under at most
    # the chunks the requests cover.
    lo, hi = own.agg(F.min("chunk"), F.max("chunk")).first()
    lo, hi = (0, -1) if lo is None else (lo, hi)

    fixed_halo = None
    if fixed is not None:
        f = (fixed.where(F.col("date_time").isNotNull() & (F.col("duration") >= 0))
             .select(*venue, F.lit(-1).cast("long").alias("seq"), start.alias("s"),
                     end.alias("e"))
             .withColumn("_from", F.greatest(chunk_of(F.col("s")), F.lit(lo)))
             .withColumn("_to", F.least(chunk_of(F.col("e")), F.lit(hi)))
             .where(F.col("_from") <= F.col("_to")))
        fixed_halo = as_halo(
            f.select(*venue, "seq", "s", "e",
                     F.explode(F.sequence(F.col("_from"), F.col("_to"))).alias("chunk"))
            .join(own.select(*venue, "chunk").distinct(), [*venue, "chunk"], "left_semi"))

    # Bookings that run from their chunk into later chunks of the same venue,
    # listed under every later chunk they reach.
    crossing = (own.withColumn("_to", F.least(chunk_of(F.col("e")), F.lit(hi)))
                .where(F.col("e").isNotNull() & (F.col("_to") > F.col("chunk"))))
    crossers = crossing.select("seq")
    crosser_halo = as_halo(
        crossing.select(*venue, "seq", "s", "e",
                        F.explode(F.sequence(F.col("chunk") + 1, F.col("_to")))
                        .alias("chunk")))
    targets = crosser_halo.select(*venue, "chunk").distinct()
    # Only crossers that lie in a target chunk can change after the first round.
    movable = crossing.join(targets, [*venue, "chunk"], "left_semi").select("seq")

    first_rows = own_rows if fixed_halo is None else own_rows.unionByName(fixed_halo)
    decisions = _sweep(first_rows).checkpoint()
    rounds = 1
    if not crossers.isEmpty():
        target_rows = own_rows.join(targets, [*venue, "chunk"], "left_semi")
        final = decisions.join(target_rows.select("seq"), "seq", "left_anti")
        if fixed_halo is not None:
            target_rows = target_rows.unionByName(
                fixed_halo.join(targets, [*venue, "chunk"], "left_semi"))
        settled_early = movable.isEmpty()
        accepted = crossers.join(decisions.where("accepted"), "seq", "left_semi")
        for _ in range(max_rounds):
            rows = target_rows.unionByName(crosser_halo.join(accepted, "seq", "left_semi"))
            redone = _sweep(rows).checkpoint()
            rounds += 1
            if settled_early:
                # No crosser lies in a re-swept chunk: the halo it used is final.
                decisions = final.unionByName(redone)
                break
            now = (crossers.join(final.unionByName(redone).where("accepted"), "seq",
                                 "left_semi").checkpoint())
            changed = _sym_diff_any(now, accepted)
            accepted = now
            if not changed:
                decisions = final.unionByName(redone)
                break
        else:
            raise RuntimeError("booking admission did not settle")
    _log.info("booking admission settled after %d rounds", rounds)
    untimed = (candidates.where(F.col("date_time").isNull())
               .select("seq", F.lit(True).alias("accepted")))
    return decisions.unionByName(untimed)


def _sym_diff_any(a: DataFrame, b: DataFrame) -> bool:
    """True when the two single-column (seq) frames hold different seqs."""
    return (not a.join(b, "seq", "left_anti").isEmpty()
            or not b.join(a, "seq", "left_anti").isEmpty())


def started_inside(requests: DataFrame, bookings: DataFrame,
                   chunk_micros: int = DAY_MICROS // 24) -> DataFrame:
    """The requests that start within a booking of their venue with a lower seq.

    Both sides need venue_kind, venue_id, seq and date_time, bookings also duration.
    A booking is listed under each chunk of time it covers, up to the last one that holds
    a request, and meets only the requests of that chunk."""
    venue = ["venue_kind", "venue_id"]
    start = epoch_micros(F.col("date_time"))
    asked = (requests.where(F.col("date_time").isNotNull()).withColumn("_t", start)
             .withColumn("_chunk", _chunk(F.col("_t"), chunk_micros, 0)))
    lo, hi = asked.agg(F.min("_chunk"), F.max("_chunk")).first()
    if lo is None:
        return requests.where("false")
    end = start + F.col("duration") * F.lit(MICROS_PER_MINUTE)
    held = (bookings.where(F.col("date_time").isNotNull() & (F.col("duration") >= 0))
            .select(*venue, F.col("seq").alias("_by"), start.alias("_s"), end.alias("_e"))
            .withColumn("_from", F.greatest(_chunk(F.col("_s"), chunk_micros, 0), F.lit(lo)))
            .withColumn("_to", F.least(_chunk(F.col("_e"), chunk_micros, 0), F.lit(hi)))
            .where("_from <= _to")
            .withColumn("_chunk", F.explode(F.sequence("_from", "_to"))))
    a, b = asked.alias("a"), held.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in (*venue, "_chunk")]
    return (a.join(b, [*same, F.expr("_by < seq and _t between _s and _e")], "left_semi")
            .drop("_t", "_chunk"))


def with_venue(df: DataFrame) -> DataFrame:
    """Add venue_kind and venue_id ('table'/'lounge' and the id; NULL unless
    exactly one venue is named)."""
    return df.withColumns({
        "venue_kind": venue_kind(F.col("table_id"), F.col("lounge_id")),
        "venue_id": venue_id(F.col("table_id"), F.col("lounge_id")),
    })


def conflict_code(kind: Column) -> Column:
    return (F.when(kind == "table", F.lit(TABLE_CONFLICT_CODE))
            .when(kind == "lounge", F.lit(LOUNGE_CONFLICT_CODE)).cast("int"))


def validate_requests(requests: DataFrame, guest: DataFrame, dining_table: DataFrame,
                      lounge: DataFrame, prior_ids: DataFrame | None = None) -> DataFrame:
    """Booking request messages with the first broken rule (or NULL).

    Rules, first wins: venue (not exactly one of table_id, lounge_id), fk
    (unknown guest or venue), pk (an earlier request that passed venue and fk
    has the same reservation_id).  ``prior_ids`` holds the reservation_id of
    earlier requests (of earlier batches) that passed venue and fk.  Adds
    venue_kind, venue_id and rule.
    """
    r = with_venue(requests)
    guests = guest.select(F.col("person_id").alias("customer_id"),
                          F.lit(True).alias("_guest_ok")).dropDuplicates(["customer_id"])
    tables = dining_table.select("table_id", F.lit(True).alias("_table_ok")) \
        .dropDuplicates(["table_id"])
    lounges = lounge.select("lounge_id", F.lit(True).alias("_lounge_ok")) \
        .dropDuplicates(["lounge_id"])
    r = (r.join(guests, "customer_id", "left").join(tables, "table_id", "left")
         .join(lounges, "lounge_id", "left"))
    venue_bad = F.col("venue_kind").isNull()
    fk_bad = ((F.col("customer_id").isNotNull() & F.col("_guest_ok").isNull())
              | ((F.col("venue_kind") == "table") & F.col("_table_ok").isNull())
              | ((F.col("venue_kind") == "lounge") & F.col("_lounge_ok").isNull()))
    r = materialize(r.withColumn("rule", F.when(venue_bad, F.lit("venue"))
                                 .when(fk_bad, F.lit("fk"))))
    first = (r.where(F.col("rule").isNull()).groupBy("reservation_id")
             .agg(F.min("seq").alias("_first_seq")))
    r = r.join(first, "reservation_id", "left")
    pk_bad = F.col("rule").isNull() & (F.col("seq") > F.col("_first_seq"))
    if prior_ids is not None:
        known = (prior_ids.select("reservation_id")
                 .join(r.select("reservation_id").distinct(), "reservation_id", "left_semi")
                 .distinct().withColumn("_prior", F.lit(True)))
        r = r.join(known, "reservation_id", "left")
        pk_bad = F.col("rule").isNull() & ((F.col("seq") > F.col("_first_seq"))
                                           | F.col("_prior").isNotNull())
    return (r.withColumn("rule", F.when(pk_bad, F.lit("pk")).otherwise(F.col("rule")))
            .drop("_guest_ok", "_table_ok", "_lounge_ok", "_first_seq", "_prior"))


def admit_requests(requests: DataFrame, guest: DataFrame, dining_table: DataFrame,
                   lounge: DataFrame, fixed: DataFrame | None = None,
                   prior_ids: DataFrame | None = None) -> DataFrame:
    """Decide booking request messages: validation, then the conflict rule.

    Returns every message with venue_kind, venue_id, status ('accepted' or
    'rejected'), rule (NULL, 'venue', 'fk', 'pk' or 'conflict') and error_code
    (-20020 / -20021 for conflicts at a table / lounge, else NULL).
    """
    checked = validate_requests(requests, guest, dining_table, lounge, prior_ids).checkpoint()
    valid = checked.where(F.col("rule").isNull())
    verdict = decide(valid.select("seq", "venue_kind", "venue_id", "date_time", "duration"),
                     fixed)
    out = checked.join(verdict, "seq", "left")
    conflict = F.col("rule").isNull() & ~F.col("accepted")
    rule = F.when(conflict, F.lit("conflict")).otherwise(F.col("rule"))
    return (out.withColumn("rule", rule)
            .withColumn("status", F.when(F.col("rule").isNull(), F.lit("accepted"))
                        .otherwise(F.lit("rejected")))
            .withColumn("error_code", F.when(F.col("rule") == "conflict",
                                             conflict_code(F.col("venue_kind")))
                        .cast("int"))
            .drop("accepted"))
