"""Batch jobs that change the database: numbering, ingesting, purging.

Every job that writes commits through a ``TableStore``.  Unless a store
folder is given, a job starts a fresh store under the session's shared work
folder, initialised from the raw tables, so the same call on the same input
always gives the same tables.  Passing the same ``store_root`` again continues
from what that store holds (for example re-applying a batch, or resuming an
interrupted ingest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maitred.functions import line_value
from maitred.operators import ingest
from maitred.operators.keys import in_ranges, number_in_order
from maitred.operators.tab_limit import limit_lines
from maitred.plans.common import open_db
from maitred.session import materialize, run_folder
from maitred.sources import TableStore, messages


def assign_keys(spark: SparkSession, root: str, next_value: int = 1) -> DataFrame:
    """Consecutive booking numbers in arrival order, from ``next_value``."""
    db = open_db(spark, root)
    msgs = messages(db.reservation, "seq")
    return number_in_order(msgs, "seq", next_value, "booking_no").select("seq", "booking_no")


def _store(spark: SparkSession, name: str, store_root: str | None) -> TableStore:
    return TableStore(spark, store_root or run_folder(spark, name))


def ingest_orders(spark: SparkSession, root: str, next_value: int = 1,
                  store_root: str | None = None) -> DataFrame:
    """Number orders that arrive without id, validate them and append the valid
    ones to the stored orders; rejected ones go to a quarantine with their rule.

    A store that already holds orders is continued: its counter goes on where it
    stopped, and messages applied before are skipped, so a repeated batch adds
    nothing.  Returns one row per new message: seq, order_id, status, rule,
    next_value_after.
    """
    db = open_db(spark, root)
    store = _store(spark, "ingest_orders", store_root)
    batch, stored = db.tab_order, None
    latest = store.latest("orders")
    if latest is not None:
        next_value = int(latest[1].removeprefix("next_value="))
        stored = store.read("orders").select("order_id")
        batch = _not_applied(store, batch, "orders")
    decided, after = ingest.ingest_orders(batch, db.tab, db.staff, next_value, stored)
    decided = decided.checkpoint()
    columns = ["seq", "order_id", "date_time", "tab_id", "employee_id"]
    store.commit({"orders": decided.where(F.col("status") == "accepted").select(*columns),
                  "orders_quarantine": decided.where(F.col("status") == "rejected")
                  .select(*columns, "rule")},
                 label=f"next_value={after}", append=("orders", "orders_quarantine"))
    return decided.select("seq", "order_id", "status", "rule",
                          F.lit(after).cast("bigint").alias("next_value_after"))


def _not_applied(store: TableStore, batch: DataFrame, name: str) -> DataFrame:
    """The messages that neither ``name`` nor its quarantine holds."""
    first, last = batch.agg(F.min("seq"), F.max("seq")).first()
    seen = (store.read(name).select("seq")
            .unionByName(store.read(f"{name}_quarantine").select("seq"))
            .where(F.col("seq").between(first, last)))
    if seen.isEmpty():  # as for each next part of a batch
        return batch
    seen = seen.join(batch.select("seq").distinct(), "seq", "left_semi")
    return batch.join(seen, "seq", "left_anti")


def _apply_lines(db, store: TableStore, batch: DataFrame, label: str) -> dict:
    """Validate one batch of lines against a store and commit the outcome."""
    if store.has("tab"):
        stored_lines, tab = store.read("order_item"), store.read("tab")
        batch = _not_applied(store, batch, "order_item")
    else:
        stored_lines, tab = None, ingest.starting_tabs(db.tab)
    out = ingest.apply_lines(batch, db.tab_order, db.product, tab, stored_lines)
    store.commit({"order_item": out["accepted"], "order_item_quarantine": out["rejected"],
                  "tab": out["tab"], "tab_overflow": out["overflow"]},
                 label=label, append=("order_item", "order_item_quarantine"))
    return out


def _result(db, store: TableStore) -> DataFrame:
    """Per tab: stored total and lines accepted into the store."""
    counts = ingest.lines_per_tab(store.read("order_item"), db.tab_order)
    return (store.read("tab").join(counts, "tab_id", "left")
            .select("tab_id", "table_id", "lounge_id", "total_sum",
                    F.coalesce(F.col("lines_accepted"), F.lit(0)).cast("bigint")
                    .alias("lines_accepted")))


def ingest_order_items(spark: SparkSession, root: str,
                       store_root: str | None = None) -> DataFrame:
    """Validate the order lines, append the valid ones and add their value to
    the running total of each order's tab.

    Writes the accepted lines, a quarantine of rejected lines with their rule,
    the updated tab table and the tabs whose total outgrew decimal(10,2).
    Applying the same batch to the same store again adds nothing.  Returns one
    row per tab: tab_id, table_id, lounge_id, total_sum, lines_accepted (by
    this call).
    """
    db = open_db(spark, root)
    store = _store(spark, "ingest_order_items", store_root)
    out = _apply_lines(db, store, db.order_item, "ingest_order_items")
    counts = (out["checked"].where((F.col("status") == "accepted") & F.col("tab_id").isNotNull())
              .groupBy("tab_id").agg(F.count(F.lit(1)).alias("lines_accepted")))
    return (out["tab"].join(counts, "tab_id", "left")
            .select("tab_id", "table_id", "lounge_id", "total_sum",
                    F.coalesce(F.col("lines_accepted"), F.lit(0)).cast("bigint")
                    .alias("lines_accepted")))


def enforce_tab_limit(spark: SparkSession, root: str, max_total: str = "99999999.99",
                      store_root: str | None = None) -> DataFrame:
    """Add order lines to their tabs in arrival order, but reject each line that would take
    a tab's total beyond ``max_total``, the most that its column can hold.

    Appends the accepted lines, quarantines the others with their rule and writes the tabs
    with their new totals; lines applied to the store before are skipped.  Returns one row
    per message: seq, tab_id, status, rule, total_after."""
    db = open_db(spark, root)
    store = _store(spark, "enforce_tab_limit", store_root)
    batch, stored, tab = db.order_item, None, ingest.starting_tabs(db.tab)
    if store.has("tab"):
        stored, tab = store.read("order_item"), store.read("tab")
        batch = _not_applied(store, batch, "order_item")
    lines = materialize(limit_lines(batch, db.tab_order, db.product, tab, max_total, stored))
    accepted, columns = lines.where("status = 'accepted'"), ["order_id", "product_id", "quantity",
                                                             "seq"]
    store.commit({"order_item": accepted.select(*columns),
                  "order_item_quarantine": lines.where("status = 'rejected'")
                  .select(*columns, "rule"),
                  "tab": ingest.accrue(tab, ingest.tab_deltas(accepted)).drop("lines_accepted")},
                 label="enforce_tab_limit", append=("order_item", "order_item_quarantine"))
    return lines.select("seq", "tab_id", "status", "rule", "total_after")


def apply_order_corrections(spark: SparkSession, root: str,
                            store_root: str | None = None) -> DataFrame:
    """Let a line sent again for the same order and product replace the quantity.

    The lines are ingested first, unless the store holds them already.  Lines rejected
    there as repeats of an accepted one correct it, the latest last, and the tab's total
    follows.  Writes the order lines and the tabs; corrections applied before change
    nothing more.  Returns one row per corrected line: order_id, product_id, tab_id,
    old_quantity (as stored before), new_quantity, corrections, value_change."""
    db = open_db(spark, root)
    store = _store(spark, "apply_order_corrections", store_root)
    if not store.has("tab"):
        _apply_lines(db, store, db.order_item, "ingest_order_items")
    lines, tab, key = store.read("order_item"), store.read("tab"), ["order_id", "product_id"]
    repeated = store.read("order_item_quarantine").where("rule = 'pk'")
    change = (F.col("new_quantity") - F.col("old_quantity")).alias("quantity")
    changed = materialize(
        ingest.corrected_lines(lines, repeated)
        .join(ingest.order_tabs(db.tab_order), "order_id")
        .join(db.product.select("product_id", "price").dropDuplicates(["product_id"]),
              "product_id"))
    totals = ingest.accrue(tab, ingest.tab_deltas(changed.select("tab_id", "price", change)))
    store.commit({
        "order_item": lines.join(changed.select(*key, "new_quantity"), key, "left").select(
            *key, F.coalesce("new_quantity", "quantity").alias("quantity"), "seq"),
        "tab": totals.drop("lines_accepted")}, label="apply_order_corrections")
    return changed.select(*key, "tab_id", "old_quantity", "new_quantity", "corrections",
                          line_value(change, F.col("price")).alias("value_change"))


def restart_order_ingest(spark: SparkSession, root: str, store_root: str | None = None,
                         parts: int = 4, max_parts: int | None = None) -> DataFrame:
    """Ingest the order lines in ``parts`` committed parts, resuming after the
    last committed part of an earlier, interrupted run on the same store.

    Parts are consecutive ``seq`` ranges; each commit holds the part's lines,
    its quarantine and the new tab table, together with the last ``seq`` applied.
    A stop loses at most the part in progress, and a restart goes on after that
    ``seq``, whatever number of parts it is given.  ``max_parts`` limits the parts applied by this call (a run that
    stops early).  Returns the tab table with the lines accepted so far.
    """
    db = open_db(spark, root)
    store = _store(spark, "restart_order_ingest", store_root)
    lines = db.order_item
    latest = store.latest("tab")
    if latest is not None and latest[1] and latest[1].startswith("through "):
        lines = lines.where(F.col("seq") > int(latest[1].removeprefix("through ")))
    bounds = lines.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    if bounds.lo is not None:
        width = (bounds.hi - bounds.lo) // parts + 1
        for part in range(parts if max_parts is None else min(parts, max_parts)):
            lo = bounds.lo + part * width
            batch = lines.where((F.col("seq") >= lo) & (F.col("seq") < lo + width))
            _apply_lines(db, store, batch, f"through {lo + width - 1}")
    elif latest is None:
        _apply_lines(db, store, lines, "no lines")
    return _result(db, store)


def tab_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Tabs whose stored total differs from the bill recomputed at current
    prices from their valid lines (or where either is unknown)."""
    db = open_db(spark, root)
    accepted = (ingest.check_lines(db.order_item, db.tab_order, db.product)
                .where(F.col("status") == "accepted"))
    deltas = ingest.tab_deltas(accepted)
    recomputed = (F.when(F.col("_unpriced"), F.lit(None))
                  .otherwise(F.coalesce(F.col("_delta"), F.lit(0)))).cast("decimal(18,2)")
    joined = (db.tab.join(deltas, "tab_id", "left")
              .select("tab_id", F.col("total_sum").alias("stored_total"),
                      recomputed.alias("recomputed_total")))
    diff = (F.col("stored_total").cast("decimal(18,2)") - F.col("recomputed_total")) \
        .cast("decimal(18,2)")
    return (joined.withColumn("difference", diff)
            .where(F.col("difference").isNull() | (F.col("difference") != 0))
            .select("tab_id", "stored_total", "recomputed_total", "difference"))


def purge_settled_tabs(spark: SparkSession, root: str,
                       store_root: str | None = None) -> DataFrame:
    """Delete the orders and lines of every settled tab; tabs and totals stay.

    Writes the remaining orders and lines as new versions; purging the same
    settlements again removes nothing more.  Returns one row per settled tab:
    tab_id, known, orders_purged, items_purged.
    """
    db = open_db(spark, root)
    store = _store(spark, "purge_settled_tabs", store_root)
    if store.has("tab_order"):
        orders, items = store.read("tab_order"), store.read("order_item")
    else:
        orders, items = db.tab_order, db.order_item
    out = ingest.purge_tabs(orders, items, db.settlement.select("tab_id"), db.tab)
    report = out["report"].checkpoint()
    store.commit({"tab_order": out["tab_order"], "order_item": out["order_item"],
                  "purge_report": report}, label="purge_settled_tabs")
    return report


def late_order_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Orders that arrived after orders with a later order time, and by how much.

    The high-water mark of each message is the latest time among messages with
    a lower seq.  It is computed per seq range in parallel, and each range is
    started from the maximum of all ranges before it (a running maximum over
    one row per range), so no task sees the whole table."""
    db = open_db(spark, root)
    msgs = messages(db.tab_order, "order_id", "date_time").where(F.col("date_time").isNotNull())
    ranged = in_ranges(msgs, "seq").withColumnRenamed("_bucket", "_range")
    range_max = ranged.groupBy("_range").agg(F.max("date_time").alias("_rmax"))
    carry = range_max.select("_range", F.max("_rmax").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    w = Window.partitionBy("_range").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    marked = (ranged.join(F.broadcast(carry), "_range")
              .withColumn("_mark", F.greatest(F.max("date_time").over(w), F.col("_carry"))))
    late = marked.where(F.col("date_time") < F.col("_mark"))
    return late.select("seq", "order_id", "date_time",
                       (F.unix_micros(F.col("_mark").cast("timestamp"))
                        - F.unix_micros(F.col("date_time").cast("timestamp")))
                       .alias("_us")).select(
        "seq", "order_id", "date_time", (F.col("_us") / 1_000_000).cast("bigint")
        .alias("lateness_seconds"))
