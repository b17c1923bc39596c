"""The stateful streams: orders, order lines, bookings, sign-ups, hourly counts.

Each ``*_stream`` function returns a ``MessageStream`` whose ``start(source,
checkpoint)`` runs it on a streaming DataFrame of messages (for example
``spark.readStream.schema(...).parquet(folder)``), and whose store holds the
decisions and state.  The ``*_results`` functions read the final result
from a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from maitred.operators import admission, ingest, people
from maitred.sources import TableStore, messages
from maitred.streaming.base import MessageStream


# -- orders -------------------------------------------------------------
def order_ingest_stream(spark: SparkSession, store_root: str, tab: DataFrame,
                        staff: DataFrame, next_value: int = 1,
                        compact_after: int = 64) -> MessageStream:
    """Number and validate orders as they arrive; the id counter and the
    accepted ids are carried across micro-batches in the store."""

    def tables(decided: DataFrame) -> dict:
        decided = decided.checkpoint()
        return {"decisions": decided.select("seq", "order_id", "status", "rule"),
                "orders": decided.where(F.col("status") == "accepted")
                .select("seq", "order_id", "date_time", "tab_id", "employee_id")}

    def decide(new, store, state):
        stored = store.read("orders").select("order_id") if store.has("orders") else None
        decided, after = ingest.ingest_orders(new, tab, staff, state["next_value"], stored)
        return tables(decided), ("decisions", "orders"), {"next_value": after}

    def redo(log):
        decided, after = ingest.ingest_orders(log, tab, staff, next_value, None)
        return tables(decided), (), {"next_value": after}

    return MessageStream(spark, store_root, decide, redo, {"next_value": next_value},
                         compact_after)


def order_ingest_results(spark: SparkSession, store_root: str) -> DataFrame:
    return TableStore(spark, store_root).read("decisions")


# -- order lines --------------------------------------------------------
def order_lines_stream(spark: SparkSession, store_root: str, tab_order: DataFrame,
                       product: DataFrame, tab: DataFrame,
                       compact_after: int = 64) -> MessageStream:
    """Keep tab running totals current while order lines arrive; accepted
    lines and the tab table are carried across micro-batches."""

    def commit_tables(out: dict) -> dict:
        return {"order_item": out["accepted"], "order_item_quarantine": out["rejected"],
                "tab": out["tab"], "tab_overflow": out["overflow"]}

    def decide(new, store, state):
        if store.has("tab"):
            out = ingest.apply_lines(new, tab_order, product, store.read("tab"),
                                     store.read("order_item"))
        else:
            out = ingest.apply_lines(new, tab_order, product, ingest.starting_tabs(tab))
        return commit_tables(out), ("order_item", "order_item_quarantine"), {}

    def redo(log):
        out = ingest.apply_lines(log, tab_order, product, ingest.starting_tabs(tab))
        return commit_tables(out), (), {}

    return MessageStream(spark, store_root, decide, redo, {}, compact_after)


def order_lines_results(spark: SparkSession, store_root: str,
                        tab_order: DataFrame) -> DataFrame:
    """Per tab: the running total and the lines accepted by the stream."""
    store = TableStore(spark, store_root)
    counts = ingest.lines_per_tab(store.read("order_item"), messages(tab_order))
    return (store.read("tab").join(counts, "tab_id", "left")
            .select("tab_id", "total_sum",
                    F.coalesce(F.col("lines_accepted"), F.lit(0)).cast("bigint")
                    .alias("lines_accepted")))


# -- bookings -----------------------------------------------------------
def booking_admission_stream(spark: SparkSession, store_root: str, guest: DataFrame,
                             dining_table: DataFrame, lounge: DataFrame,
                             compact_after: int = 64) -> MessageStream:
    """Admit or reject booking requests as they arrive.  Admitted bookings
    block later requests in any later micro-batch; the ids of requests that
    passed validation are kept for the pk rule."""

    def tables(decided: DataFrame) -> dict:
        decided = decided.checkpoint()
        return {
            "decisions": decided.select("seq", "reservation_id", "status", "rule",
                                        "error_code"),
            "admitted": decided.where(F.col("status") == "accepted")
            .select("seq", "reservation_id", "venue_kind", "venue_id", "date_time", "duration",
                    "number_of_persons", "customer_id", "table_id", "lounge_id"),
            "passed_ids": decided.where(~F.col("rule").isin("venue", "fk")
                                        | F.col("rule").isNull())
            .select("reservation_id"),
        }

    def decide(new, store, state):
        fixed = prior = None
        if store.has("admitted"):
            fixed = store.read("admitted")
            prior = store.read("passed_ids")
        decided = admission.admit_requests(new, guest, dining_table, lounge, fixed, prior)
        return tables(decided), ("decisions", "admitted", "passed_ids"), {}

    def redo(log):
        decided = admission.admit_requests(messages(log), guest, dining_table, lounge)
        return tables(decided), (), {}

    return MessageStream(spark, store_root, decide, redo, {}, compact_after)


def booking_admission_results(spark: SparkSession, store_root: str) -> DataFrame:
    return TableStore(spark, store_root).read("decisions")


# -- sign-ups -----------------------------------------------------------
def registration_stream(spark: SparkSession, store_root: str, person: DataFrame,
                        staff: DataFrame, guest: DataFrame,
                        compact_after: int = 64) -> MessageStream:
    """Process sign-up requests as they arrive; inserted persons and roles are
    written per micro-batch and make later requests for them 'skipped'."""

    def tables(done: dict) -> dict:
        return {"outcomes": done["outcomes"].checkpoint(), "new_person": done["new_person"],
                "new_staff": done["new_staff"], "new_guest": done["new_guest"]}

    def decide(new, store, state):
        if store.has("outcomes"):
            cur = (person.unionByName(store.read("new_person")),
                   staff.unionByName(store.read("new_staff")),
                   guest.unionByName(store.read("new_guest")))
        else:
            cur = (person, staff, guest)
        done = people.register(new, *cur)
        return tables(done), ("outcomes", "new_person", "new_staff", "new_guest"), {}

    def redo(log):
        return tables(people.register(log, person, staff, guest)), (), {}

    return MessageStream(spark, store_root, decide, redo, {}, compact_after)


def registration_results(spark: SparkSession, store_root: str) -> DataFrame:
    return TableStore(spark, store_root).read("outcomes").select("seq", "step", "person_id",
                                                                  "status")


# -- hourly order counts ------------------------------------------------
def hourly_order_counts(source: DataFrame, store_root: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Count orders per hour of order time as orders stream in.

    No watermark is set, so an order is counted however late it arrives;
    copies of a message are removed by streaming de-duplication on seq.  The
    counts are kept in Spark's state store under ``checkpoint``, so a stopped
    query resumes with correct counts; after every micro-batch the complete
    table of counts (one row per hour) is committed to the store."""
    spark = source.sparkSession
    store = TableStore(spark, store_root)
    hour = F.date_trunc("hour", F.col("date_time")).cast("timestamp_ntz")
    counts = (source.select("seq", "date_time").distinct().where(F.col("date_time").isNotNull())
              .groupBy(hour.alias("window_start")).agg(F.count(F.lit(1)).alias("orders")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.commit({"hourly": batch}, label=str(batch_id))

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def hourly_order_results(spark: SparkSession, store_root: str) -> DataFrame:
    return (TableStore(spark, store_root).read("hourly")
            .select("window_start", F.col("orders").cast("bigint")))
