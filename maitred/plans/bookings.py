"""Booking reports over the requests as given (no admission involved)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maitred.functions import format_minutes, venue_id, venue_kind
from maitred.plans.common import join_spread, open_db
from maitred.sources import messages


def reservation_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Bookings with the guest's name, earliest first, shown to the minute."""
    db = open_db(spark, root)
    guests = db.guest.select("person_id").join(db.person.select("person_id", "name"),
                                               "person_id")
    requests = db.reservation.where(F.col("customer_id").isNotNull())
    named = join_spread(requests, guests.withColumnRenamed("person_id", "customer_id"),
                        "customer_id")
    return (named.orderBy(F.col("date_time").asc_nulls_last())
            .select("reservation_id", format_minutes(F.col("date_time")).alias("reserved_for"),
                    "number_of_persons", "duration", F.col("name").alias("customer_name"),
                    "table_id", "lounge_id"))


def reservations_per_venue(spark: SparkSession, root: str) -> DataFrame:
    """Booking requests per (table_id, lounge_id) pair; NULL is a value."""
    db = open_db(spark, root)
    return (messages(db.reservation, "table_id", "lounge_id").groupBy("table_id", "lounge_id")
            .agg(F.count(F.lit(1)).alias("number_of_reservations")))


def reserved_tables(spark: SparkSession, root: str) -> DataFrame:
    """Ids of dining tables named by at least one booking request."""
    db = open_db(spark, root)
    return (db.dining_table.select("table_id")
            .join(db.reservation.select("table_id"), "table_id", "left_semi")
            .select(F.col("table_id").alias("reserved_tables")))


def approx_distinct_guests_per_venue(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct guests per venue.

    A venue has few guests, so its distinct (venue, guest) pairs are smaller than a
    sketch of them; they are counted exactly, in two rounds."""
    db = open_db(spark, root)
    # Copies of a message cannot change a distinct count: no de-duplication.
    requests = db.reservation.where(F.col("customer_id").isNotNull())
    pairs = requests.select(venue_kind(F.col("table_id"), F.col("lounge_id")).alias("venue_kind"),
                            venue_id(F.col("table_id"), F.col("lounge_id")).alias("venue_id"),
                            "customer_id").where(F.col("venue_kind").isNotNull()).distinct()
    return (pairs.groupBy("venue_kind", "venue_id")
            .agg(F.count(F.lit(1)).cast("double").alias("distinct_guests")))
