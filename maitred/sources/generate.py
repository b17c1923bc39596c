"""Bulk generation of orders and order lines for load tests.

Both generators are Spark ranges, so a load of any size is produced by the
executors in parallel; nothing is built row by row on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SECONDS_PER_STEP = 864  # one hundredth of a day


def generate_orders(spark: SparkSession, lo: int, hi: int, base_ts: dt.datetime,
                    n_tabs: int, employee_id: str | None) -> DataFrame:
    """One order per ``i`` in ``lo..hi`` (inclusive): order id ``i``, taken
    ``i / 100`` days after ``base_ts``, on tab ``i mod n_tabs + 1``."""
    base = F.lit(base_ts.isoformat(sep=" ")).cast("timestamp_ntz")
    i = F.col("id")
    return spark.range(lo, hi + 1).select(
        i.alias("seq"), i.alias("order_id"),
        F.timestamp_add("SECOND", i * F.lit(SECONDS_PER_STEP), base).alias("date_time"),
        (i % F.lit(n_tabs) + 1).alias("tab_id"),
        F.lit(employee_id).cast("string").alias("employee_id"))


def generate_order_items(spark: SparkSession, lo: int, hi: int,
                         n_products: int = 5) -> DataFrame:
    """For each order ``i`` in ``lo..hi``, one line per product ``j`` in
    ``1..n_products`` (product id ``j`` zero-padded to nine digits) with
    quantity ``(i + j) mod 4 + 1``."""
    i, j = F.col("id"), F.col("j")
    return (spark.range(lo, hi + 1)
            .select("id", F.explode(F.sequence(F.lit(1), F.lit(n_products))).alias("j"))
            .select(i.alias("order_id"),
                    F.lpad(j.cast("string"), 9, "0").alias("product_id"),
                    ((i + j) % 4 + 1).cast("bigint").alias("quantity"),
                    ((i - lo) * n_products + j).cast("bigint").alias("seq")))
