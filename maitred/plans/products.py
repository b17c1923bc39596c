"""Product reports: sales, price bands, best sellers, snapshots and baskets."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maitred.functions import line_value, month_of, to_money
from maitred.operators import sales
from maitred.operators.bills import order_messages
from maitred.operators.ranking import top_k_with_ties
from maitred.plans.common import open_db
from maitred.session import work_root
from maitred.sources import TableStore, messages


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units sold and distinct orders for every product, unsold ones included."""
    db = open_db(spark, root)
    return sales.product_sales(db.product, db.order_item)


def product_price_bands(spark: SparkSession, root: str, normal: float = 10,
                        expensive: float = 25) -> DataFrame:
    """Order lines per (name, price), most ordered first, with a price band."""
    db = open_db(spark, root)
    per_product = (messages(db.order_item, "product_id").groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("lines")))
    return (db.product.join(per_product, "product_id", "left")
            .groupBy("name", "price")
            .agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("order_count"))
            .withColumn("price_category", sales.price_band(F.col("price"), normal, expensive))
            .orderBy(F.desc("order_count")))


def items_for_product(spark: SparkSession, root: str,
                      product_id: str = "000000008") -> DataFrame:
    """All order lines of one product; the filter reaches the Parquet scan."""
    db = open_db(spark, root)
    return (db.order_item.where(F.col("product_id") == F.lit(product_id))
            .distinct().select("order_id", "product_id", "quantity"))


def _snapshot_store(spark: SparkSession, root: str) -> TableStore:
    """The store of sales snapshots taken from the tables under ``root``."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    return TableStore(spark, f"{work_root(spark)}/maitred/snapshots/{tag}")


def refresh_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Store a new snapshot of product sales and return the stored rows.

    The snapshot is a committed version in the snapshot store: it is written
    to a fresh folder and becomes the current one only once complete, so
    readers see the previous snapshot until the refresh has finished."""
    db = open_db(spark, root)
    store = _snapshot_store(spark, root)
    store.commit({"product_sales": sales.product_sales(db.product, db.order_item)},
                 label="refresh")
    return store.read("product_sales")


def best_sellers(spark: SparkSession, root: str, min_sold: int = 50) -> DataFrame:
    """Snapshot rows that sold more than ``min_sold``, best first.

    Reads only the stored snapshot; the live tables are read only when no
    snapshot has ever been taken from ``root``."""
    store = _snapshot_store(spark, root)
    if not store.has("product_sales"):
        refresh_product_sales(spark, root)
        store = _snapshot_store(spark, root)
    snap = store.read("product_sales")
    return (snap.where(F.col("total_sold") > F.lit(min_sold))
            .orderBy(F.desc("total_sold"))
            .select("product_id", "name", "price", "total_sold", "total_orders"))


def cluster_items_by_product(spark: SparkSession, root: str,
                             partitions: int | None = None) -> DataFrame:
    """Rewrite the order lines clustered by product and return the written copy.

    Rows are range-partitioned on (product_id, order_id, seq) and sorted
    within each file, so every file and row group covers a narrow range of
    product ids and a filter on one product skips the others by their
    statistics.  The order id and seq in the range key let a product with a
    large share of all lines spread over several files instead of one task.
    """
    db = open_db(spark, root)
    items = db.order_item
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    clustered = (items.repartitionByRange(n, "product_id", "order_id", "seq")
                 .sortWithinPartitions("product_id", "order_id", "seq"))
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    store = TableStore(spark, f"{work_root(spark)}/maitred/clustered/{tag}")
    store.commit({"order_item": clustered}, label="cluster_items_by_product")
    return store.read("order_item").select("order_id", "product_id", "quantity", "seq")


def sales_snapshot_drift(spark: SparkSession, root: str,
                         cutoff_seq: int | None = None) -> DataFrame:
    """Products whose sales differ between a stale snapshot (lines up to
    ``cutoff_seq``) and the current figures.

    Both figures come from one pass over the lines."""
    db = open_db(spark, root)
    lines = messages(db.order_item)
    if cutoff_seq is None:
        bounds = db.order_item.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
        if bounds.lo is None:
            cutoff_seq = 0
        else:
            cutoff_seq = bounds.lo + (bounds.hi - bounds.lo) // 2
    early = F.col("seq") <= F.lit(cutoff_seq)
    per_order = (lines.groupBy("product_id", "order_id")
                 .agg(F.sum("quantity").alias("units"),
                      F.sum(F.when(early, F.col("quantity"))).alias("early_units"),
                      F.max(early).alias("has_early")))
    per_product = (per_order.groupBy("product_id")
                   .agg(F.sum("units").alias("current_sold"),
                        F.count("order_id").alias("current_orders"),
                        F.sum("early_units").alias("snapshot_sold"),
                        F.count(F.when(F.col("has_early") & F.col("order_id").isNotNull(),
                                       F.lit(1))).alias("snapshot_orders")))
    joined = db.product.select("product_id").join(per_product, "product_id", "left")
    out = joined.select(
        "product_id",
        F.col("snapshot_sold").cast("bigint").alias("snapshot_sold"),
        F.col("current_sold").cast("bigint").alias("current_sold"),
        F.coalesce(F.col("snapshot_orders"), F.lit(0)).cast("bigint").alias("snapshot_orders"),
        F.coalesce(F.col("current_orders"), F.lit(0)).cast("bigint").alias("current_orders"))
    changed = (~F.col("snapshot_sold").eqNullSafe(F.col("current_sold"))
               | ~F.col("snapshot_orders").eqNullSafe(F.col("current_orders")))
    return out.where(changed)


def top_products_per_month(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k products with the most units sold in each month, ties kept."""
    db = open_db(spark, root)
    orders = (order_messages(db.tab_order, "order_id", "date_time")
              .where(F.col("date_time").isNotNull())
              .select("order_id", month_of(F.col("date_time")).alias("month")))
    lines = (messages(db.order_item).where(F.col("quantity").isNotNull())
             .join(db.product.select("product_id"), "product_id", "left_semi")
             .groupBy("order_id", "product_id").agg(F.sum("quantity").alias("units")))
    units = (lines.join(orders, "order_id")
             .groupBy("month", "product_id").agg(F.sum("units").alias("units")))
    ranked = top_k_with_ties(units, ["month"], "product_id", "units", k)
    return ranked.select("month", "product_id", F.col("units").cast("bigint").alias("units"),
                         F.col("rank").cast("int").alias("rank"))


def employee_monthly_sales_rank(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Employees ranked by monthly revenue of the orders they took; top k kept."""
    db = open_db(spark, root)
    orders = (order_messages(db.tab_order, "order_id", "employee_id", "date_time")
              .where(F.col("employee_id").isNotNull() & F.col("date_time").isNotNull())
              .select("order_id", "employee_id", month_of(F.col("date_time")).alias("month")))
    menu = db.product.select("product_id", "price")
    values = (messages(db.order_item).join(menu, "product_id")
              .where(F.col("quantity").isNotNull() & F.col("price").isNotNull())
              .groupBy("order_id")
              .agg(F.sum(line_value(F.col("quantity"), F.col("price"))).alias("value")))
    revenue = (orders.join(values, "order_id")
               .groupBy("month", "employee_id").agg(F.sum("value").alias("revenue")))
    ranked = top_k_with_ties(revenue, ["month"], "employee_id", "revenue", k)
    return ranked.select("month", "employee_id", to_money(F.col("revenue")).alias("revenue"),
                         F.col("rank").cast("int").alias("rank"))


def frequently_bought_together(spark: SparkSession, root: str,
                               min_support: int = 20) -> DataFrame:
    """Product pairs that share at least ``min_support`` baskets (orders).

    A basket is the set of distinct known products of one order id.  Only
    products that are themselves in ``min_support`` baskets can be part of a
    frequent pair, so baskets are first cut to those products.  Pairs are then
    formed within each basket; a basket holds at most one row per product of
    the menu, so the pairs of one basket are bounded by the menu size squared,
    whatever the number of lines of the order.
    """
    db = open_db(spark, root)
    baskets = (messages(db.order_item, "order_id", "product_id")
               .where(F.col("order_id").isNotNull())
               .join(db.product.select("product_id"), "product_id", "left_semi")
               .select("order_id", "product_id").distinct())
    holding = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    frequent = holding.where(F.col("baskets") >= F.lit(min_support))
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("support"))
             .where(F.col("support") >= F.lit(min_support)))
    return (pairs.join(frequent.select(F.col("product_id").alias("product_a"), "baskets"),
                       "product_a")
            .select("product_a", "product_b", F.col("support").cast("bigint").alias("support"),
                    (F.col("support") / F.col("baskets")).cast("double").alias("confidence")))


def approx_top_products(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all order-line messages.

    The counts are exact: a grouped count that combines on the map side is as
    cheap as a sketch here, so the estimate carries no error."""
    db = open_db(spark, root)
    counts = messages(db.order_item, "product_id").groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    n = counts.agg(F.sum("lines")).scalar()
    return (counts.where(F.col("lines") >= F.lit(min_share) * n)
            .select("product_id", F.col("lines").cast("double").alias("lines"),
                    (F.col("lines") / n).cast("double").alias("share")))
