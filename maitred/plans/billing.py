"""Billing reports: orders per venue, itemized bills, bill totals, revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maitred.functions import format_seconds, line_value, month_of, to_money
from maitred.operators import bills
from maitred.plans.common import open_db


def orders_for_table(spark: SparkSession, root: str, table_id: int = 1) -> DataFrame:
    """Orders on any tab of one dining table, with time and employee."""
    db = open_db(spark, root)
    tabs = db.tab.where(F.col("table_id") == F.lit(table_id)).select("tab_id", "table_id")
    # Filter first, then drop message copies: only the matching orders shuffle.
    orders = (db.tab_order.select("seq", "tab_id", "date_time", "order_id", "employee_id")
              .join(tabs, "tab_id").distinct())
    return orders.select(format_seconds(F.col("date_time")).alias("time_ordered"),
                         "table_id", "order_id", "employee_id")


def orders_for_lounge(spark: SparkSession, root: str, lounge_id: int = 1) -> DataFrame:
    """Orders on any tab of one lounge, with time and employee."""
    db = open_db(spark, root)
    tabs = db.tab.where(F.col("lounge_id") == F.lit(lounge_id)).select("tab_id", "lounge_id")
    orders = (db.tab_order.select("seq", "tab_id", "date_time", "order_id", "employee_id")
              .join(tabs, "tab_id").distinct())
    return orders.select(format_seconds(F.col("date_time")).alias("time_ordered"),
                         "order_id", "lounge_id", "employee_id")


def _tab_lines(db, tab_id: int) -> DataFrame:
    orders = (db.tab_order
              .where((F.col("tab_id") == F.lit(tab_id)) & F.col("order_id").isNotNull())
              .select("seq", "order_id", "date_time").distinct())
    items = (db.order_item.join(orders.select("order_id").distinct(), "order_id", "left_semi")
             .distinct())
    menu = db.product.select("product_id", F.col("name").alias("product_name"), "price")
    return items.join(orders, "order_id").join(menu, "product_id")


def tab_line_items(spark: SparkSession, root: str, tab_id: int = 1) -> DataFrame:
    """The itemized bill of one tab at current prices."""
    lines = _tab_lines(open_db(spark, root), tab_id)
    return lines.select("order_id", format_seconds(F.col("date_time")).alias("time_ordered"),
                        "product_name", "quantity", "price",
                        line_value(F.col("quantity"), F.col("price")).alias("total_price"))


def tab_total(spark: SparkSession, root: str, tab_id: int = 1) -> DataFrame:
    """One tab's bill at current prices; no row when it has no lines."""
    lines = _tab_lines(open_db(spark, root), tab_id)
    return (lines.groupBy(F.lit(tab_id).cast("bigint").alias("tab_id"))
            .agg(to_money(F.sum(line_value(F.col("quantity"), F.col("price"))))
                 .alias("tab_total")))


def tab_totals_by_venue(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty bill at current prices with its venue."""
    db = open_db(spark, root)
    return bills.bill_totals(db.tab_order, db.order_item, db.product, db.tab)


def tab_balance(spark: SparkSession, root: str, tab_id: int = 1) -> DataFrame:
    """One tab with its stored running total."""
    db = open_db(spark, root)
    return db.tab.where(F.col("tab_id") == F.lit(tab_id)).select(
        "tab_id", "table_id", "lounge_id", "total_sum")


def tab_overview(spark: SparkSession, root: str) -> DataFrame:
    """Every tab with its stored total, venue and number of orders, by tab id."""
    db = open_db(spark, root)
    counts = (bills.order_messages(db.tab_order, "order_id", "tab_id")
              .groupBy("tab_id").agg(F.count(F.lit(1)).alias("order_amount")))
    return (db.tab.join(counts, "tab_id", "left")
            .select("tab_id", "total_sum", "table_id", "lounge_id",
                    F.coalesce(F.col("order_amount"), F.lit(0)).cast("bigint")
                    .alias("order_amount"))
            .orderBy("tab_id"))


def daily_venue_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and orders per venue and calendar day at current prices."""
    db = open_db(spark, root)
    return bills.daily_revenue(db.tab_order, db.order_item, db.product, db.tab)


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by venue kind and month, with subtotals per kind and a grand total."""
    db = open_db(spark, root)
    monthly = (bills.venue_orders(db.tab_order, db.order_item, db.product, db.tab)
               .groupBy("venue_kind", month_of(F.col("date_time")).alias("month"))
               .agg(F.sum("n_lines").alias("lines"), F.sum("value").alias("revenue")))
    # The roll-up runs over the per-month partial sums, a few rows per month.
    return (monthly.rollup("venue_kind", "month")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 to_money(F.sum("revenue")).alias("revenue")))


def approx_tab_total_quantiles(spark: SparkSession, root: str,
                               accuracy: int = 20000) -> DataFrame:
    """Median, 90th and 99th percentile of bill totals, estimated in one pass."""
    db = open_db(spark, root)
    totals = bills.bill_totals(db.tab_order, db.order_item, db.product, db.tab)
    q = F.percentile_approx(F.col("tab_total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (totals.where(F.col("tab_total").isNotNull()).agg(q.alias("q"))
            .select(F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def settled_tab_audit(spark: SparkSession, root: str) -> DataFrame:
    """Settled tabs with their stored total next to the bill at current prices,
    to check settlements before their orders are purged.

    One row per distinct settled tab_id: settled_at (the latest settlement),
    known (the tab exists), stored_total, bill_total (as in
    tab_totals_by_venue, NULL without priced lines), orders (order messages
    with an id on the tab) and difference (stored minus bill, NULL if either
    is NULL)."""
    db = open_db(spark, root)
    settled = db.settlement.groupBy("tab_id").agg(F.max("settled_at").alias("settled_at"))
    orders = bills.order_messages(db.tab_order, "order_id", "tab_id")
    # Counted before any join on the tab, so a busy tab is one row in it.
    order_counts = orders.groupBy("tab_id").agg(F.count(F.lit(1)).alias("orders"))
    totals = (orders.join(settled.select("tab_id"), "tab_id", "left_semi").join(bills.order_values(db.order_item, db.product), "order_id")
              .groupBy("tab_id").agg(F.sum("value").alias("bill_total")))
    tabs = db.tab.select("tab_id", F.lit(True).alias("known"),
                         F.col("total_sum").alias("stored_total"))
    out = (settled.join(tabs, "tab_id", "left").join(order_counts, "tab_id", "left")
           .join(totals, "tab_id", "left"))
    return out.select(
        "tab_id", "settled_at", F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        "stored_total", to_money(F.col("bill_total")).alias("bill_total"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        to_money(F.col("stored_total") - F.col("bill_total")).alias("difference"))
