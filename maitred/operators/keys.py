"""Consecutive numbering in arrival order, without a single-partition window.

A global ``row_number()`` puts every row in one task, and
``monotonically_increasing_id`` leaves gaps.  Instead rows are cut into
buckets of consecutive ``seq`` ranges, each bucket is numbered by its own task,
and every bucket is shifted by the number of rows in the buckets before it.
The bucket counts are one row per bucket, so only they meet in one place, and
the numbering is a pure function of the data: a recomputed task after a lost
executor gives the same numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maitred.session import materialize

ROWS_PER_BUCKET = 2_000_000


def in_ranges(df: DataFrame, order_col: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``_bucket``: consecutive ranges of ``order_col`` with about equally many rows,
    however unevenly its values lie.  The result is materialized, since Spark samples the
    range limits."""
    buckets = max(1, math.ceil(df.count() / rows_per_bucket))
    if buckets == 1:
        return df.withColumn("_bucket", F.lit(0))
    return materialize(df.repartitionByRange(buckets, order_col)
                       .withColumn("_bucket", F.spark_partition_id()))


def number_in_order(df: DataFrame, order_col: str = "seq", first: int = 1,
                    out: str = "number", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``out`` = first, first + 1, ... in increasing ``order_col`` (unique)."""
    bucketed = in_ranges(df, order_col, rows_per_bucket)
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket: the running count over buckets is tiny.
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(order_col)
    return (bucketed.join(F.broadcast(offsets), "_bucket")
            .withColumn(out, (F.lit(first) + F.coalesce(F.col("_offset"), F.lit(0))
                              + F.row_number().over(within) - 1).cast("bigint"))
            .drop("_bucket", "_offset"))
