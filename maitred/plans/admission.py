"""Booking admission jobs and the reports built on admitted bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maitred.operators import admission, alternatives, intervals
from maitred.operators.bills import daily_revenue
from maitred.operators.keys import number_in_order
from maitred.plans.common import open_db
from maitred.schema import LOUNGE_CONFLICT_CODE, TABLE_CONFLICT_CODE
from maitred.session import materialize, run_folder
from maitred.sources import TableStore, apply_defaults, messages
from maitred.sources.tables import DEFAULTS


def _single_kind(spark: SparkSession, root: str, kind: str) -> DataFrame:
    db = open_db(spark, root)
    own, other = ("table_id", "lounge_id") if kind == "table" else ("lounge_id", "table_id")
    requests = messages(db.reservation.where(F.col(own).isNotNull() & F.col(other).isNull()))
    verdict = admission.decide(requests.select(
        "seq", F.lit(kind).alias("venue_kind"), F.col(own).alias("venue_id"), "date_time",
        "duration"))
    code = TABLE_CONFLICT_CODE if kind == "table" else LOUNGE_CONFLICT_CODE
    return (requests.join(verdict, "seq")
            .select("seq", "reservation_id", own,
                    F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected"))
                    .alias("status"),
                    F.when(~F.col("accepted"), F.lit(code)).cast("int").alias("error_code")))


def admit_table_reservations(spark: SparkSession, root: str) -> DataFrame:
    """Table booking requests decided in arrival order by the conflict rule."""
    return _single_kind(spark, root, "table")


def admit_lounge_reservations(spark: SparkSession, root: str) -> DataFrame:
    """Lounge booking requests decided in arrival order by the conflict rule."""
    return _single_kind(spark, root, "lounge")


def booking_decisions(db) -> DataFrame:
    """Every booking request message with its decision (see admit_requests)."""
    return admission.admit_requests(messages(db.reservation), db.guest, db.dining_table,
                                    db.lounge)


def admitted_bookings(db) -> DataFrame:
    """The requests that the batch admission accepts."""
    return booking_decisions(db).where(F.col("status") == "accepted")


def admit_booking_batch(spark: SparkSession, root: str,
                        store_root: str | None = None) -> DataFrame:
    """Decide every booking request and store the outcome.

    Accepted bookings are appended to the stored reservation table and rejected
    requests go to a quarantine with their rule and error code, in one commit
    to the booking store (a fresh one unless ``store_root`` is given).  A store
    that already holds bookings is continued: they block later requests, and
    requests decided before are skipped, so a repeated batch adds nothing.
    Returns one row per new message: seq, reservation_id, status, rule, error_code.
    """
    db = open_db(spark, root)
    store = TableStore(spark, store_root or run_folder(spark, "admit_booking_batch"))
    requests, fixed, passed = messages(db.reservation), None, None
    if store.has("reservation"):
        stored, refused = store.read("reservation"), store.read("reservation_quarantine")
        requests = requests.join(stored.select("seq").union(refused.select("seq")), "seq",
                                 "left_anti")
        fixed = admission.with_venue(stored)
        # The ids of valid requests stay taken, also if a conflict turned them away.
        passed = (stored.select("reservation_id").union(
            refused.where(~F.col("rule").isin("venue", "fk")).select("reservation_id")))
    decided = admission.admit_requests(requests, db.guest, db.dining_table, db.lounge, fixed,
                                       passed).checkpoint()
    columns = ["seq", "reservation_id", "date_time", "number_of_persons", "duration",
               "customer_id", "table_id", "lounge_id"]
    store.commit({
        "reservation": decided.where(F.col("status") == "accepted").select(*columns),
        "reservation_quarantine": decided.where(F.col("status") == "rejected")
        .select(*columns, "rule", "error_code"),
    }, label="admit_booking_batch", append=("reservation", "reservation_quarantine"))
    return decided.select("seq", "reservation_id", "status", "rule", "error_code")


def booking_cancellations(spark: SparkSession, root: str,
                          store_root: str | None = None) -> DataFrame:
    """Cancel admitted bookings and decide the requests they had blocked once more.

    A request turned away by a conflict is decided again, in arrival order, if a cancelled
    booking had blocked it; it now gives way to every standing booking, earlier or later.
    Stores the reservation table as it stands afterwards and the cancellations that match
    no admitted booking.  Returns one row per cancelled or re-decided request: seq,
    reservation_id, status, error_code."""
    db = open_db(spark, root)
    store = TableStore(spark, store_root or run_folder(spark, "booking_cancellations"))
    decided, key = materialize(booking_decisions(db)), "reservation_id"
    named = db.cancellation.select(key).distinct()
    accepted = decided.where("status = 'accepted'")
    cancelled = accepted.join(named, key, "left_semi")
    standing = accepted.join(named, key, "left_anti")
    turned_away = decided.where("rule = 'conflict'").join(named, key, "left_anti")
    again = materialize(admission.started_inside(turned_away, cancelled))
    verdict = admission.decide(
        again.select("seq", "venue_kind", "venue_id", "date_time", "duration"), standing)
    again = materialize(again.drop("status").join(verdict, "seq").withColumn(
        "status", F.when(F.col("accepted"), "accepted").otherwise("rejected")))
    columns = db.reservation.columns
    store.commit({
        "reservation": standing.select(*columns).union(
            again.where("accepted").select(*columns)),
        "unmatched_cancellation": messages(db.cancellation).join(cancelled, key, "left_anti"),
    }, label="booking_cancellations")
    code = F.when(~F.col("accepted"), admission.conflict_code(F.col("venue_kind")))
    return (cancelled.select("seq", key, F.lit("cancelled").alias("status"),
                             F.lit(None).cast("int").alias("error_code"))
            .union(again.select("seq", key, "status", code.alias("error_code"))))


def open_booking_tabs(spark: SparkSession, root: str, next_value: int | None = None,
                      store_root: str | None = None) -> DataFrame:
    """Open a bill for every admitted booking.

    New tabs are numbered in arrival order of their bookings from ``next_value``, by default
    after the largest stored tab_id, and appended to the stored tab table with its default
    total.  A number that a stored tab holds is rejected and skipped.  A store that is
    continued opens no second tab for a booking.  Returns one row per new booking: seq,
    tab_id, table_id, lounge_id, total_sum, status."""
    db = open_db(spark, root)
    store = TableStore(spark, store_root or run_folder(spark, "open_booking_tabs"))
    bookings = admitted_bookings(db).select("seq", "table_id", "lounge_id")
    if store.has("booking_tab"):
        bookings = bookings.join(store.read("booking_tab").select("seq"), "seq", "left_anti")
    else:
        store.adopt({"tab": f"{db.root}/tab.parquet"}, label="initial")
    stored = store.read("tab").select("tab_id")
    if next_value is None:
        next_value = (stored.agg(F.max("tab_id")).first()[0] or 0) + 1
    numbered = number_in_order(materialize(bookings), "seq", next_value, "tab_id")
    held = stored.distinct().withColumn("held", F.lit(True))
    opened = materialize(numbered.join(held, "tab_id", "left").select(
        "seq", "tab_id", "table_id", "lounge_id",
        F.lit(DEFAULTS["tab", "total_sum"]).cast("decimal(10,2)").alias("total_sum"),
        F.when(F.col("held"), "rejected").otherwise("accepted").alias("status")))
    tabs = apply_defaults(opened.where("status = 'accepted'")
                          .select("tab_id", "table_id", "lounge_id"), "tab")
    store.commit({"tab": tabs, "booking_tab": opened}, label="open_booking_tabs",
                 append=("tab", "booking_tab"))
    return opened


def _admitted_spans(db) -> DataFrame:
    return (admitted_bookings(db).where(F.col("date_time").isNotNull())
            .select("seq", "venue_kind", "venue_id", "date_time", "duration",
                    "number_of_persons", "customer_id"))


def _venues(db) -> DataFrame:
    """(venue_kind, venue_id, capacity) of all tables and lounges."""
    return (db.dining_table.select(F.lit("table").alias("venue_kind"),
                                   F.col("table_id").alias("venue_id"), "capacity")
            .unionByName(db.lounge.select(F.lit("lounge").alias("venue_kind"),
                                          F.col("lounge_id").alias("venue_id"), "capacity")))


def booking_alternatives(spark: SparkSession, root: str) -> DataFrame:
    """Offer every guest turned away by a conflict the smallest free venue of the same kind.

    A venue is free if no admitted booking, earlier or later, covers the wished time.  Each
    request is looked at alone, so two guests may be offered the same venue.  Returns seq,
    reservation_id, venue_kind, asked_venue_id, offered_venue_id and offered_capacity, the
    last two NULL if no venue fits."""
    db = open_db(spark, root)
    decided = materialize(booking_decisions(db))
    found = alternatives.smallest_free_venues(
        decided.where("rule = 'conflict'").select("seq", "reservation_id", "venue_kind", "venue_id",
                                                  "date_time", "number_of_persons"),
        decided.where("status = 'accepted'"), _venues(db))
    return found.select("seq", "reservation_id", "venue_kind",
                        F.col("venue_id").alias("asked_venue_id"), "offered_venue_id",
                        "offered_capacity")


def over_capacity_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Admitted bookings whose party exceeds the capacity of the venue."""
    db = open_db(spark, root)
    return (admitted_bookings(db).join(_venues(db), ["venue_kind", "venue_id"])
            .where(F.col("number_of_persons") > F.col("capacity"))
            .select("seq", "venue_kind", "venue_id", "number_of_persons", "capacity"))


def guest_booking_history(spark: SparkSession, root: str) -> DataFrame:
    """Per guest: requests made and admitted, first and last admitted start, and
    the guests brought by admitted bookings."""
    db = open_db(spark, root)
    decided = booking_decisions(db).where(F.col("customer_id").isNotNull())
    ok = F.col("status") == "accepted"
    return (decided.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(ok, F.lit(1))).alias("admitted"),
                 F.min(F.when(ok, F.col("date_time"))).alias("first_start"),
                 F.max(F.when(ok, F.col("date_time"))).alias("last_start"),
                 F.sum(F.when(ok, F.col("number_of_persons"))).alias("persons_admitted"))
            .select("customer_id", F.col("requests").cast("bigint"),
                    F.col("admitted").cast("bigint"), "first_start", "last_start",
                    F.col("persons_admitted").cast("bigint")))


def booking_overlap_audit(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of admitted bookings at one venue whose spans truly overlap."""
    db = open_db(spark, root)
    spans = intervals.spans(_admitted_spans(db))
    return intervals.overlapping_pairs(spans)


def venue_booked_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Per venue and start day: admitted bookings and the minutes their spans
    cover, overlaps counted once."""
    db = open_db(spark, root)
    b = _admitted_spans(db).withColumn("day", F.to_date("date_time"))
    covered = intervals.union_length(intervals.spans(b), ["venue_kind", "venue_id", "day"])
    counts = b.groupBy("venue_kind", "venue_id", "day").agg(
        F.count(F.lit(1)).alias("bookings"))
    return (counts.join(covered, ["venue_kind", "venue_id", "day"], "left")
            .select("venue_kind", "venue_id", "day", F.col("bookings").cast("bigint"),
                    (F.coalesce(F.col("covered_micros"), F.lit(0)) / F.lit(60_000_000))
                    .cast("double").alias("booked_minutes")))


def venue_peak_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """Per venue: the most admitted bookings running at one instant, and when
    that first happens."""
    db = open_db(spark, root)
    return intervals.peak_concurrency(intervals.spans(_admitted_spans(db)))


def venue_day_summary(spark: SparkSession, root: str) -> DataFrame:
    """Admitted bookings and guests next to orders and revenue, per venue and day."""
    db = open_db(spark, root)
    booked = (_admitted_spans(db).groupBy("venue_kind", "venue_id",
                                          F.to_date("date_time").alias("day"))
              .agg(F.count(F.lit(1)).alias("bookings"),
                   F.sum("number_of_persons").alias("guests_booked")))
    sold = daily_revenue(db.tab_order, db.order_item, db.product, db.tab)
    keys = ["venue_kind", "venue_id", "day"]
    return (booked.join(sold, keys, "full_outer")
            .select(*keys,
                    F.coalesce(F.col("bookings"), F.lit(0)).cast("bigint").alias("bookings"),
                    F.coalesce(F.col("guests_booked"), F.lit(0)).cast("bigint")
                    .alias("guests_booked"),
                    F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
                    "revenue"))
