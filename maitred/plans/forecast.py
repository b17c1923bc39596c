"""Forecasting covers (guests seated) per venue and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maitred.functions import venue_id, venue_kind
from maitred.plans.admission import admitted_bookings
from maitred.plans.common import open_db
from maitred.sources import messages


def forecast_daily_covers(spark: SparkSession, root: str, horizon_days: int = 14,
                          weeks: int = 8) -> DataFrame:
    """Seasonal (same weekday) forecast of covers and orders per venue and day.

    History: per venue and day, the guests of admitted bookings starting that
    day (covers) and the order messages on the venue's tabs (orders).  The
    forecast origin is the last day with a booking or an order; for each of
    the ``horizon_days`` days after it, the forecast is the mean over the last
    ``weeks`` same weekdays up to the origin, days without activity counting
    as zero.  Only venues active in that window appear.  Output: venue_kind,
    venue_id, day, forecast_covers, forecast_orders, basis_weeks.
    """
    db = open_db(spark, root)
    covers = (admitted_bookings(db).where(F.col("date_time").isNotNull())
              .groupBy("venue_kind", "venue_id", F.to_date("date_time").alias("day"))
              .agg(F.sum(F.coalesce(F.col("number_of_persons"), F.lit(0))).alias("covers")))
    tabs = (db.tab.select("tab_id",
                          venue_kind(F.col("table_id"), F.col("lounge_id")).alias("venue_kind"),
                          venue_id(F.col("table_id"), F.col("lounge_id")).alias("venue_id"))
            .where(F.col("venue_kind").isNotNull()))
    orders = (messages(db.tab_order, "date_time", "tab_id").where(F.col("date_time").isNotNull())
              .join(tabs, "tab_id")
              .groupBy("venue_kind", "venue_id", F.to_date("date_time").alias("day"))
              .agg(F.count(F.lit(1)).alias("orders")))
    keys = ["venue_kind", "venue_id", "day"]
    history = covers.join(orders, keys, "full_outer").fillna(0, ["covers", "orders"])
    origin = history.agg(F.max("day")).first()[0]
    if origin is None:
        return history.select(*keys, F.lit(0.0).alias("forecast_covers"),
                              F.lit(0.0).alias("forecast_orders"),
                              F.lit(weeks).alias("basis_weeks")).where(F.lit(False))
    start = origin - dt.timedelta(days=7 * weeks - 1)
    recent = (history.where((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(origin)))
              .groupBy("venue_kind", "venue_id", F.dayofweek("day").alias("weekday"))
              .agg(F.sum("covers").alias("covers"), F.sum("orders").alias("orders")))
    targets = spark.createDataFrame(
        [(origin + dt.timedelta(days=i),) for i in range(1, horizon_days + 1)], "day date"
    ).withColumn("weekday", F.dayofweek("day"))
    return (recent.join(F.broadcast(targets), "weekday")
            .select("venue_kind", "venue_id", "day",
                    (F.col("covers") / F.lit(weeks)).cast("double").alias("forecast_covers"),
                    (F.col("orders") / F.lit(weeks)).cast("double").alias("forecast_orders"),
                    F.lit(weeks).cast("int").alias("basis_weeks")))
