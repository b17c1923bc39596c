"""Staff and guest reports: directories, the order log, orders per employee."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maitred.functions import format_seconds
from maitred.plans.common import join_spread, open_db


def employee_directory(spark: SparkSession, root: str) -> DataFrame:
    """Employees with position and contact details, as stored."""
    db = open_db(spark, root)
    return (db.staff.join(db.person, "person_id")
            .select(F.col("person_id").alias("employee_id"), "position", "name", "tel", "email"))


def customer_directory(spark: SparkSession, root: str) -> DataFrame:
    """Guests with loyalty tier and contact details, as stored."""
    db = open_db(spark, root)
    return (db.guest.join(db.person, "person_id")
            .select(F.col("person_id").alias("customer_id"), "loyalty_tier", "name", "tel",
                    "email"))


def customers_by_tier(spark: SparkSession, root: str, tier: str = "Gold") -> DataFrame:
    """Guests of one loyalty tier, matched exactly (case and blanks count)."""
    db = open_db(spark, root)
    guests = db.guest.where(F.col("loyalty_tier") == F.lit(tier))
    return (guests.join(db.person, "person_id")
            .select(F.col("person_id").alias("customer_id"), "loyalty_tier", "name", "tel",
                    "email"))


def _staff_names(db) -> DataFrame:
    return (db.staff.select("person_id").join(db.person.select("person_id", "name"),
                                                "person_id")
            .withColumnRenamed("person_id", "employee_id"))


def order_log(spark: SparkSession, root: str) -> DataFrame:
    """Orders with time and the name of the employee who took them, newest first."""
    db = open_db(spark, root)
    orders = db.tab_order.where(F.col("employee_id").isNotNull())
    orders = orders.select("seq", "employee_id", "date_time", "order_id")
    named = join_spread(orders, _staff_names(db), "employee_id")
    return (named.orderBy(F.col("date_time").desc_nulls_first())
            .select(format_seconds(F.col("date_time")).alias("time_ordered"), "name",
                    "order_id"))


def staff_orders_on_day(spark: SparkSession, root: str,
                        day: str | dt.date = "2025-03-30") -> DataFrame:
    """Orders per employee name on one day (00:00:00 through 23:59:59)."""
    db = open_db(spark, root)
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(day)
    start = dt.datetime.combine(d, dt.time(0, 0, 0))
    end = dt.datetime.combine(d, dt.time(23, 59, 59))
    ts = F.col("date_time")
    lo = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")
    orders = db.tab_order.where((ts >= lo) & (ts <= hi))
    orders = orders.select("seq", "employee_id")
    named = join_spread(orders, _staff_names(db), "employee_id")
    return named.groupBy("name").agg(F.count(F.lit(1)).cast("bigint").alias("orders_created"))
