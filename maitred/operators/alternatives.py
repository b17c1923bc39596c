"""Free venues for guests who were turned away.

Venues are numbered by size, so the best offer for a party is the first number from the
party's size on that is free at the wished time.  Taken numbers are gathered per instant
that somebody asks for, and neighbours among them form runs: a party whose first number lies
in a run is offered the number after it.  So no request is paired with the venues.

Requests for the same kind, time and party size share one answer.  The work grows with the
bookings and with how many of the asked times each of them covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maitred.operators.admission import MICROS_PER_MINUTE, epoch_micros
from maitred.operators.intervals import HOUR_MICROS
from maitred.operators.keys import number_in_order
from maitred.session import materialize


def by_size(venues: DataFrame) -> DataFrame:
    """``venues`` (venue_kind, venue_id, capacity) with ``place``: per kind, consecutive
    numbers in order of capacity and id.  Venues without a capacity are left out."""
    sized = materialize(venues.where(F.col("capacity").isNotNull())
                        .orderBy("venue_kind", "capacity", "venue_id")
                        .withColumn("_sorted", F.monotonically_increasing_id()))
    return materialize(number_in_order(sized, "_sorted", out="place").drop("_sorted"))


def taken_places(bookings: DataFrame, places: DataFrame, times: DataFrame) -> DataFrame:
    """(venue_kind, t, place) of venues with a booking that covers an asked time ``t``,
    both of its ends included.  Times and bookings meet in hours."""
    first, last = times.agg(F.min("t"), F.max("t")).first()
    start = epoch_micros(F.col("date_time"))
    spans = (bookings.where(F.col("date_time").isNotNull() & (F.col("duration") >= 0))
             .select("venue_kind", "venue_id", start.alias("s"),
                     (start + F.col("duration") * MICROS_PER_MINUTE).alias("e"))
             .where((F.col("s") <= F.lit(last)) & (F.col("e") >= F.lit(first)))
             .join(places, ["venue_kind", "venue_id"]))

    def hour(c):
        return F.floor(c / HOUR_MICROS)

    hours = F.sequence(hour(F.greatest("s", F.lit(first))), hour(F.least("e", F.lit(last))))
    return (spans.select("venue_kind", "place", "s", "e", F.explode(hours).alias("hour"))
            .join(times.withColumn("hour", hour(F.col("t"))), ["venue_kind", "hour"])
            .where(F.col("t").between(F.col("s"), F.col("e")))
            .select("venue_kind", "t", "place").distinct())


def smallest_free_venues(requests: DataFrame, bookings: DataFrame, venues: DataFrame) -> DataFrame:
    """``requests`` with offered_venue_id and offered_capacity: the smallest venue of the
    same kind that holds the party and has no booking at the wished time, among equals the
    one with the smallest id; both NULL if none fits.

    ``requests``: venue_kind, date_time, number_of_persons and more; ``bookings``:
    venue_kind, venue_id, date_time, duration; ``venues``: venue_kind, venue_id, capacity."""
    places = by_size(venues)
    wish = ["venue_kind", "t", "number_of_persons"]
    requests = materialize(requests.withColumn("t", epoch_micros(F.col("date_time"))))
    asked = requests.select(*wish).distinct().dropna()
    # Different party sizes and capacities are few, whatever the number of rows.
    sizes = places.groupBy("venue_kind", "capacity").agg(F.min("place").alias("place"))
    first = (asked.select("venue_kind", "number_of_persons").distinct().join(sizes, "venue_kind")
             .where(F.col("capacity") >= F.col("number_of_persons"))
             .groupBy("venue_kind", "number_of_persons").agg(F.min("place").alias("place")))
    asked = materialize(asked.join(first, ["venue_kind", "number_of_persons"]))
    times = materialize(asked.select("venue_kind", "t").distinct())
    taken = taken_places(bookings, places, times)
    at = Window.partitionBy("venue_kind", "t").orderBy("place")
    runs = (taken.withColumn("run", F.col("place") - F.row_number().over(at))
            .groupBy("venue_kind", "t", "run")
            .agg(F.min("place").alias("place"), F.max("place").alias("end")))
    # Among runs and questions in order, the last run before a question may hold its place.
    none = F.lit(None).cast("bigint")
    rows = (runs.select("venue_kind", "t", "place", "end", none.alias("number_of_persons"))
            .unionByName(asked.withColumn("end", none)))
    before = (Window.partitionBy("venue_kind", "t")
              .orderBy("place", F.col("end").isNull(), "number_of_persons"))
    held = F.last("end", ignorenulls=True).over(before)
    free = (rows.withColumn("held", held).where(F.col("end").isNull())
            .select(*wish, F.greatest(F.col("place"), F.col("held") + 1).alias("place")))
    # Past the last venue of its kind a place belongs to the other kind, or to none.
    offers = free.join(places, ["venue_kind", "place"]).select(
        *wish, F.col("venue_id").alias("offered_venue_id"),
        F.col("capacity").alias("offered_capacity"))
    return requests.join(offers, wish, "left").drop("t")
