"""Bills at current prices: order lines priced, summed per order and per tab.

The order lines are by far the largest table, so every plan here first
reduces them to one row per order id (a partial aggregate that Spark combines
on the map side) before they meet the orders, and sums per tab again with a
map-side combine, so a hot tab such as the house tab never lands whole in one
task.  The menu is small and fixed in size; Spark's size check broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maitred.functions import line_value, to_money, venue_id, venue_kind
from maitred.sources import messages


def priced_lines(order_item: DataFrame, product: DataFrame) -> DataFrame:
    """Order-line messages whose product_id matches a product exactly, with the
    current price and the line value (NULL when quantity or price is NULL)."""
    lines = messages(order_item, "order_id", "product_id", "quantity")
    menu = product.select("product_id", F.col("name").alias("product_name"), "price")
    return (lines.join(menu, "product_id")
            .withColumn("value", line_value(F.col("quantity"), F.col("price"))))


def order_values(order_item: DataFrame, product: DataFrame) -> DataFrame:
    """Per order id: the number of priced lines and their summed value.

    ``value`` skips lines with a NULL quantity or price and is NULL when none
    remains."""
    return (priced_lines(order_item, product)
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("value").alias("value")))


def order_messages(tab_order: DataFrame, *columns: str) -> DataFrame:
    """Order messages that carry an order id (with the given columns)."""
    return messages(tab_order, *columns).where(F.col("order_id").isNotNull())


def valued_orders(tab_order: DataFrame, order_item: DataFrame, product: DataFrame,
                  columns: tuple[str, ...] = ("tab_id",)) -> DataFrame:
    """Each order message (with the given columns) joined to the lines of its
    order id.  Only the named columns are read and de-duplicated.

    If two orders share an id, the lines count for each of them."""
    orders = (order_messages(tab_order, "order_id", *columns)
              .withColumnRenamed("seq", "order_seq"))
    return orders.join(order_values(order_item, product), "order_id")


def bill_totals(tab_order: DataFrame, order_item: DataFrame, product: DataFrame,
                tab: DataFrame) -> DataFrame:
    """Every tab with at least one priced line, its total at current prices and
    its venue columns: tab_id, tab_total, table_id, lounge_id."""
    per_tab = (valued_orders(tab_order, order_item, product)
               .groupBy("tab_id").agg(F.sum("value").alias("tab_total")))
    return (per_tab.join(tab.select("tab_id", "table_id", "lounge_id"), "tab_id")
            .select("tab_id", to_money(F.col("tab_total")).alias("tab_total"),
                    "table_id", "lounge_id"))


def venue_orders(tab_order: DataFrame, order_item: DataFrame, product: DataFrame,
                 tab: DataFrame) -> DataFrame:
    """Valued order messages with a time, on tabs that name exactly one venue."""
    venues = (tab.select("tab_id",
                         venue_kind(F.col("table_id"), F.col("lounge_id")).alias("venue_kind"),
                         venue_id(F.col("table_id"), F.col("lounge_id")).alias("venue_id"))
              .where(F.col("venue_kind").isNotNull()))
    return (valued_orders(tab_order, order_item, product, ("tab_id", "date_time"))
            .where(F.col("date_time").isNotNull())
            .join(venues, "tab_id"))


def daily_revenue(tab_order: DataFrame, order_item: DataFrame, product: DataFrame,
                  tab: DataFrame) -> DataFrame:
    """Revenue and order count per venue and calendar day."""
    return (venue_orders(tab_order, order_item, product, tab)
            .groupBy("venue_kind", "venue_id", F.to_date("date_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("value").alias("revenue"))
            .select("venue_kind", "venue_id", "day", "orders",
                    to_money(F.col("revenue")).alias("revenue")))
