"""Ingesting orders and order lines: ids, validation, running tab totals.

Both operators are set-based versions of per-row insert logic:

* orders arriving without an id are numbered from a counter in arrival order;
  explicit ids are kept and do not move the counter;
* each message is checked against its rules in a fixed order, the first
  broken rule is reported, and the first valid message of a key wins;
* every accepted order line adds price x quantity to the running total of the
  tab of its order, at the price of the moment.

They take the previously stored state as DataFrames, so the same code serves
one large batch, a batch split into committed parts, and a stream of
micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maitred.functions import line_value
from maitred.operators.keys import number_in_order
from maitred.schema import WIDE_MONEY
from maitred.session import materialize
from maitred.sources import messages


def number_orders(batch: DataFrame, next_value: int = 1) -> tuple[DataFrame, int]:
    """Order messages without copies, those without ``order_id`` numbered from
    ``next_value`` in arrival order, and the next value after them."""
    # Copies are found and numbers joined by seq, so messages are dealt by it once.
    msgs = messages(batch.repartition("seq"))
    missing = msgs.where(F.col("order_id").isNull())
    numbered = number_in_order(missing.select("seq"), "seq", next_value, "_new_id")
    orders = (msgs.join(numbered, "seq", "left")
              .withColumn("order_id", F.coalesce(F.col("order_id"), F.col("_new_id")))
              .drop("_new_id"))
    return orders, next_value + missing.count()


def ingest_orders(batch: DataFrame, tab: DataFrame, staff: DataFrame, next_value: int = 1,
                  stored_ids: DataFrame | None = None) -> tuple[DataFrame, int]:
    """Number and validate a batch of order messages.

    Returns (decisions, next_value_after).  decisions has the batch columns with
    ``order_id`` given or assigned, plus ``status`` and ``rule`` (not_null, fk,
    pk or NULL).  ``stored_ids`` holds ids accepted by earlier batches, which
    make the same id a pk violation.
    """
    orders, next_value_after = number_orders(batch, next_value)
    tabs = tab.select("tab_id", F.lit(True).alias("_tab_ok")).dropDuplicates(["tab_id"])
    staff_ids = (staff.select(F.col("person_id").alias("employee_id"),
                              F.lit(True).alias("_staff_ok")).dropDuplicates(["employee_id"]))
    checked = orders.join(tabs, "tab_id", "left").join(staff_ids, "employee_id", "left")
    fk_bad = (F.col("_tab_ok").isNull()
              | (F.col("employee_id").isNotNull() & F.col("_staff_ok").isNull()))
    # Computed once: both the first-wins pick and the join back read it.
    checked = materialize(checked.withColumn(
        "rule", F.when(F.col("tab_id").isNull(), F.lit("not_null")).when(fk_bad, F.lit("fk"))))
    first = (checked.where(F.col("rule").isNull()).groupBy("order_id")
             .agg(F.min("seq").alias("_first_seq")))
    checked = checked.join(first, "order_id", "left")
    pk_bad = F.col("seq") > F.col("_first_seq")
    if stored_ids is not None:
        # Only stored ids that the batch uses matter: the semi join against the
        # batch's ids keeps the stored side from being shuffled whole.
        known = (stored_ids.select("order_id")
                 .join(orders.select("order_id").distinct(), "order_id", "left_semi")
                 .distinct().withColumn("_stored", F.lit(True)))
        checked = checked.join(known, "order_id", "left")
        pk_bad = pk_bad | F.col("_stored").isNotNull()
    checked = checked.withColumn(
        "rule", F.when(F.col("rule").isNull() & pk_bad, F.lit("pk")).otherwise(F.col("rule")))
    decided = (checked.withColumn("status", F.when(F.col("rule").isNull(), F.lit("accepted"))
                                  .otherwise(F.lit("rejected")))
               .select("seq", "order_id", "date_time", "tab_id", "employee_id", "status",
                       "rule"))
    return decided, next_value_after


def order_tabs(tab_order: DataFrame) -> DataFrame:
    """The tab of each order id: that of the message with the lowest seq."""
    return (tab_order.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.min(F.struct("seq", "tab_id")).getField("tab_id").alias("tab_id")))


def check_lines(batch: DataFrame, tab_order: DataFrame, product: DataFrame,
                stored_lines: DataFrame | None = None) -> DataFrame:
    """Validate order-line messages.

    Rules, first wins: not_null (quantity NULL); fk (no order has the order_id,
    or the product_id matches no product exactly); pk (an accepted line with a
    lower seq, in this batch or stored before, has the same order and
    product).  Adds ``rule``, ``status``, the order's ``tab_id`` and the
    current ``price``.
    """
    key = ["order_id", "product_id"]
    # Copies of a message and repeats of a line have the same order and product: dealt by
    # these once, both are found without moving the lines again.  Whether the order and the
    # product exist is the same for all lines of a key, so repeats don't depend on it.
    lines = messages(batch.repartition(*key))
    first = F.min(F.when(F.col("quantity").isNotNull(), F.col("seq"))).over(
        Window.partitionBy(*key))
    lines = lines.withColumn("_repeat", F.col("seq") > first)
    if stored_lines is not None:
        # A small batch is broadcast here, and the stored lines are not shuffled.
        known = (stored_lines.select(*key).join(batch.select(*key), key, "left_semi")
                 .distinct().withColumn("_stored", F.lit(True)))
        lines = (lines.join(known, key, "left")
                 .withColumn("_repeat", F.col("_repeat") | F.col("_stored").isNotNull())
                 .drop("_stored"))
    orders = order_tabs(tab_order).withColumn("_order_ok", F.lit(True))
    menu = product.select("product_id", "price", F.lit(True).alias("_product_ok")) \
        .dropDuplicates(["product_id"])
    checked = lines.join(orders, "order_id", "left").join(menu, "product_id", "left")
    fk_bad = F.col("_order_ok").isNull() | F.col("_product_ok").isNull()
    checked = checked.withColumn(
        "rule", F.when(F.col("quantity").isNull(), F.lit("not_null"))
        .when(fk_bad, F.lit("fk")).when(F.col("_repeat"), F.lit("pk")))
    return (checked.withColumn("status", F.when(F.col("rule").isNull(), F.lit("accepted"))
                               .otherwise(F.lit("rejected")))
            .select("order_id", "product_id", "quantity", "seq", "tab_id", "price", "status",
                    "rule"))


def tab_deltas(accepted_lines: DataFrame) -> DataFrame:
    """Per tab: value added by accepted lines, their number, and whether any had
    no price (which makes the total unknown)."""
    return (accepted_lines.where(F.col("tab_id").isNotNull())
            .groupBy("tab_id")
            .agg(F.sum(line_value(F.col("quantity"), F.col("price"))).alias("_delta"),
                 F.count(F.lit(1)).alias("_lines"),
                 F.max(F.col("price").isNull()).alias("_unpriced")))


def lines_per_tab(lines: DataFrame, tab_order: DataFrame) -> DataFrame:
    """Per tab: how many of ``lines`` belong to its orders (``lines_accepted``).

    Lines are counted per order first, so an order is one row when it meets its tab."""
    counts = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    return (counts.join(order_tabs(tab_order), "order_id")
            .groupBy("tab_id").agg(F.sum("_lines").alias("lines_accepted")))


def accrue(tab: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add per-tab deltas to the stored totals.

    A tab whose stored total is NULL, or that received a line with no price,
    ends NULL; tabs without lines keep their total.  Totals are decimal(18,2),
    so nothing is capped at the stored decimal(10,2)."""
    joined = tab.join(deltas, "tab_id", "left")
    total = (F.when(F.col("_unpriced"), F.lit(None))
             .otherwise(F.col("total_sum").cast(WIDE_MONEY)
                        + F.coalesce(F.col("_delta"), F.lit(0)).cast(WIDE_MONEY)))
    return joined.select("tab_id", "table_id", "lounge_id",
                         total.cast(WIDE_MONEY).alias("total_sum"),
                         F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint")
                         .alias("lines_accepted"))


def overflowing_tabs(tabs: DataFrame) -> DataFrame:
    """Tabs whose total no longer fits the stored decimal(10,2)."""
    return tabs.where(F.abs(F.col("total_sum")) >= F.lit(10 ** 8))


def apply_lines(batch: DataFrame, tab_order: DataFrame, product: DataFrame, tab: DataFrame,
                stored_lines: DataFrame | None = None) -> dict[str, DataFrame]:
    """Validate a batch of lines against what is stored and accrue the totals.

    Returns ``checked`` (every message with status and rule), ``accepted``
    and ``rejected`` lines, the updated ``tab`` table and the tabs whose total
    outgrew decimal(10,2) (``overflow``).  ``checked`` is checkpointed, so the
    written tables all come from one evaluation of the rules."""
    checked = check_lines(batch, tab_order, product, stored_lines).checkpoint()
    accepted = checked.where(F.col("status") == "accepted")
    new_tab = accrue(tab, tab_deltas(accepted)).select(
        "tab_id", "table_id", "lounge_id", "total_sum").checkpoint()
    return {
        "checked": checked,
        "accepted": accepted.select("order_id", "product_id", "quantity", "seq"),
        "rejected": checked.where(F.col("status") == "rejected")
        .select("order_id", "product_id", "quantity", "seq", "rule"),
        "tab": new_tab,
        "overflow": overflowing_tabs(new_tab),
    }


def corrected_lines(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """Accepted lines that were sent again: order_id, product_id, old_quantity,
    new_quantity (of the repeat with the highest seq) and the number of corrections."""
    key = ["order_id", "product_id"]
    latest = repeated.groupBy(*key).agg(F.max_by("quantity", "seq").alias("new_quantity"),
                                        F.count(F.lit(1)).alias("corrections"))
    return (lines.withColumnRenamed("quantity", "old_quantity").join(latest, key)
            .select(*key, "old_quantity", "new_quantity", "corrections"))


def starting_tabs(tab: DataFrame) -> DataFrame:
    """The stored tab table with totals widened to decimal(18,2)."""
    return tab.select("tab_id", "table_id", "lounge_id",
                      F.col("total_sum").cast(WIDE_MONEY).alias("total_sum"))


def orders_to_purge(tab_order: DataFrame, tab_ids: DataFrame) -> DataFrame:
    """(tab_id, orders_purged) for each distinct tab id: its order rows, repeated ones
    counted each.  Orders are counted before the join, so a busy tab is one row in it."""
    counts = tab_order.groupBy("tab_id").agg(F.count(F.lit(1)).alias("n"))
    return (tab_ids.select("tab_id").distinct().join(counts, "tab_id", "left")
            .select("tab_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("orders_purged")))


def purge_tabs(tab_order: DataFrame, order_item: DataFrame, tab_ids: DataFrame,
               tab: DataFrame) -> dict[str, DataFrame]:
    """Delete the orders of the given tabs and the lines of those orders.

    Every order row on one of the tabs goes, and every line whose order_id is
    the (non-NULL) id of a deleted order; tabs and their totals stay.  Returns
    the remaining ``tab_order`` and ``order_item`` rows and a ``report`` with
    one row per distinct tab id: known, orders_purged and items_purged
    (repeated rows counted each; a line whose order id was deleted from two
    tabs counts for both)."""
    targets = tab_ids.select("tab_id").distinct()
    # Distinct before the join: afterwards it would keep a busy tab in one task.
    doomed_ids = (tab_order.where(F.col("order_id").isNotNull()).select("tab_id", "order_id")
                  .distinct().join(targets, "tab_id", "left_semi"))
    lines = order_item.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    item_counts = (lines.join(doomed_ids, "order_id")
                   .groupBy("tab_id").agg(F.sum("lines").alias("items_purged")))
    known = tab.select("tab_id").distinct().withColumn("known", F.lit(True))
    report = (orders_to_purge(tab_order, targets).join(known, "tab_id", "left")
              .join(item_counts, "tab_id", "left")
              .select("tab_id", F.coalesce(F.col("known"), F.lit(False)).alias("known"),
                      "orders_purged",
                      F.coalesce(F.col("items_purged"), F.lit(0)).cast("bigint")
                      .alias("items_purged")))
    return {
        "report": report,
        "tab_order": tab_order.join(targets, "tab_id", "left_anti"),
        "order_item": order_item.join(doomed_ids.select("order_id").distinct(), "order_id",
                                      "left_anti"),
    }
