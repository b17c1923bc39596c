"""Typed tables, defaults, bulk generation and row appends."""

import datetime as dt

from pyspark.sql import functions as F

from maitred.operators.loading import append_rows
from maitred.plans.common import open_db
from maitred.sources import apply_defaults, conform
from maitred.sources.generate import generate_order_items, generate_orders


def test_defaults_only_for_omitted_columns(spark):
    batch = spark.createDataFrame([(1, 1, None), (2, None, 1)],
                                  "tab_id long, table_id long, lounge_id long")
    explicit = spark.createDataFrame([(3, 1, None, None)],
                                     "tab_id long, table_id long, lounge_id long, total_sum int")
    got = {r.tab_id: r.total_sum for r in apply_defaults(batch, "tab").collect()}
    assert {k: float(v) for k, v in got.items()} == {1: 0.0, 2: 0.0}
    assert apply_defaults(explicit, "tab").first().total_sum is None
    assert str(conform(explicit, "tab").schema["total_sum"].dataType) == "DecimalType(10,2)"


def test_bulk_load_shape(spark):
    orders = generate_orders(spark, 1001, 2000, dt.datetime(2025, 5, 1, 12), 3, "E1")
    times = orders.agg(F.min("date_time"), F.max("date_time")).first()
    assert times[0] == dt.datetime(2025, 5, 11, 12, 14, 24)
    assert times[1] == dt.datetime(2025, 5, 21, 12, 0, 0)
    per_tab = {r.tab_id: r["count"] for r in orders.groupBy("tab_id").count().collect()}
    assert per_tab == {1: 333, 2: 333, 3: 334}
    items = generate_order_items(spark, 1001, 2000, 5)
    units = {r.product_id: r.u for r in items.groupBy("product_id")
             .agg(F.sum("quantity").alias("u")).collect()}
    assert units == {f"{j:09d}": 2500 for j in range(1, 6)}
    assert items.select("seq").distinct().count() == 5000


def test_append_rows_checks_against_current_tables(spark):
    current = {
        "tab": spark.createDataFrame([(1, 1, None, 0)],
                                     "tab_id long, table_id long, lounge_id long, total_sum int")
        .withColumn("total_sum", F.col("total_sum").cast("decimal(10,2)")),
        "dining_table": spark.createDataFrame([(1, 4), (2, 2)], "table_id long, capacity long"),
        "lounge": spark.createDataFrame([(1, 10, None)],
                                        "lounge_id long, capacity long, services string"),
    }
    batch = apply_defaults(spark.createDataFrame(
        [(1, 2, None), (2, 2, None), (3, 9, None), (4, 1, 1), (2, 1, None)],
        "tab_id long, table_id long, lounge_id long"), "tab")
    got = sorted((r.tab_id, r.table_id, r.rule) for r in
                 append_rows("tab", batch, current).collect())
    assert got == [(1, 2, "pk"), (2, 1, "pk"), (2, 2, None), (3, 9, "fk"), (4, 1, "venue")]


def test_a_large_table_is_read_in_small_parts(spark, tmp_path):
    # Files of 40 MB in all, in row groups of about 1 MB.
    rows = spark.range(0, 5_000_000, 1, 1).selectExpr(
        "xxhash64(id) AS order_id", "'1' AS product_id", "CAST(1 AS INT) AS quantity",
        "id AS seq")
    rows.write.option("parquet.block.size", 1 << 20).parquet(f"{tmp_path}/order_item.parquet")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    parts = open_db(spark, str(tmp_path)).order_item.rdd.getNumPartitions()
    assert parts >= 3 and spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"
