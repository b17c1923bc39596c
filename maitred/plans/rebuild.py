"""Rebuilding the whole database from everything received, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maitred.operators import admission, ingest, people
from maitred.operators.loading import quarantine, validate_database
from maitred.plans.common import open_db
from maitred.schema import SCHEMAS, WIDE_MONEY
from maitred.session import run_folder
from maitred.sources import Database, TableStore, messages

MASTER_TABLES = ("person", "guest", "staff", "dining_table", "lounge", "product", "tab")

HOLDINGS = ("venue_kind string, venue_id bigint, bookings bigint, tabs bigint, orders bigint,"
            " total_sum decimal(18,2)")


def _refused(name: str, rejected: DataFrame, key: str) -> DataFrame:
    """Rejected messages (seq, rule and ``key``) as rows of the quarantine."""
    return rejected.select(F.lit(name).alias("table_name"), "rule", "seq",
                           F.col(key).cast("string").alias("key"))


def _load(db: Database, store: TableStore) -> dict[str, DataFrame]:
    decided = validate_database({name: db.table(name) for name in MASTER_TABLES})
    return {name: df.where(F.col("rule").isNull()).select(*SCHEMAS[name].fieldNames())
            for name, df in decided.items()} | {"quarantine": quarantine(decided)}


def _register(db: Database, store: TableStore) -> dict[str, DataFrame]:
    done = people.register(db.signup, *(store.read(n) for n in ("person", "staff", "guest")))
    errors = done["outcomes"].where("status = 'error'").withColumnRenamed("step", "rule")
    return {"person": done["new_person"], "staff": done["new_staff"], "guest": done["new_guest"],
            "quarantine": _refused("signup", errors, "person_id")}


def _book(db: Database, store: TableStore) -> dict[str, DataFrame]:
    decided = admission.admit_requests(
        messages(db.reservation), *(store.read(n) for n in ("guest", "dining_table", "lounge"))
    ).checkpoint()
    return {"reservation": decided.where("status = 'accepted'")
            .select(*SCHEMAS["reservation"].fieldNames()),
            "quarantine": _refused("reservation", decided.where("status = 'rejected'"),
                                   "reservation_id")}


def _take_orders(db: Database, store: TableStore) -> dict[str, DataFrame]:
    decided = ingest.ingest_orders(db.tab_order, store.read("tab"), store.read("staff"))[0]
    decided = decided.checkpoint()
    return {"tab_order": decided.where("status = 'accepted'")
            .select(*SCHEMAS["tab_order"].fieldNames()),
            "quarantine": _refused("tab_order", decided.where("status = 'rejected'"), "order_id")}


def _take_lines(db: Database, store: TableStore) -> dict[str, DataFrame]:
    done = ingest.apply_lines(db.order_item, store.read("tab_order"), store.read("product"),
                              ingest.starting_tabs(store.read("tab")))
    return {"order_item": done["accepted"], "tab": done["tab"],
            "quarantine": _refused("order_item", done["rejected"], "order_id")}


def _purge(db: Database, store: TableStore) -> dict[str, DataFrame]:
    done = ingest.purge_tabs(store.read("tab_order"), store.read("order_item"),
                             db.settlement.select("tab_id"), store.read("tab"))
    return {"tab_order": done["tab_order"], "order_item": done["order_item"]}


#: Each stage reads the messages it handles and what earlier stages stored.  It returns the
#: tables to write; those named here are added to, the others replaced.
STAGES = {
    "load": (_load, ()),
    "register": (_register, ("person", "staff", "guest")),
    "book": (_book, ()),
    "take_orders": (_take_orders, ()),
    "take_lines": (_take_lines, ()),
    "purge": (_purge, ()),
}


def venue_holdings(store: TableStore) -> DataFrame:
    """Per stored table and lounge: its bookings, tabs, the orders on them and their totals."""
    def venues(name: str, kind: str) -> DataFrame:
        return store.read(name).select(F.lit(kind).alias("venue_kind"),
                                       F.col(f"{kind}_id").alias("venue_id"))

    venue = ["venue_kind", "venue_id"]
    bookings = (admission.with_venue(store.read("reservation")).groupBy(*venue)
                .agg(F.count(F.lit(1)).alias("bookings")))
    orders = store.read("tab_order").groupBy("tab_id").agg(F.count(F.lit(1)).alias("orders"))
    tabs = (admission.with_venue(store.read("tab")).join(orders, "tab_id", "left").groupBy(*venue)
            .agg(F.count(F.lit(1)).alias("tabs"), F.sum("orders").alias("orders"),
                 F.sum("total_sum").cast(WIDE_MONEY).alias("total_sum")))
    number = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
              for c in ("bookings", "tabs", "orders")]
    return (venues("dining_table", "table").unionByName(venues("lounge", "lounge"))
            .join(bookings, venue, "left").join(tabs, venue, "left")
            .select(*venue, *number, "total_sum"))


def rebuild_database(spark: SparkSession, root: str, store_root: str | None = None,
                     last_stage: str | None = None) -> DataFrame:
    """Rebuild the database from everything received.

    Master data is loaded, people register, bookings are admitted, orders and their lines
    taken, and settled tabs purged; each stage looks things up only among rows that earlier
    ones stored.  A stage commits its tables, and its rejected rows to ``quarantine`` with
    stage and rule, in one step.  A run on a store that an earlier one left unfinished
    goes on after its last stage, so it ends with the same tables.  ``last_stage`` ends a run
    early.  Returns what each stored table and lounge holds: venue_kind, venue_id, bookings,
    tabs, orders, total_sum; no rows if the run ended early."""
    db = open_db(spark, root)
    store = TableStore(spark, store_root or run_folder(spark, "rebuild_database"))
    done = {label for *_, label in store.history()}
    for stage, (work, added) in STAGES.items():
        if stage not in done:
            tables = work(db, store)
            if "quarantine" in tables:
                tables["quarantine"] = tables["quarantine"].withColumn("stage", F.lit(stage))
            store.commit(tables, label=stage, append=(*added, "quarantine"))
        if stage == last_stage and stage != "purge":
            return spark.createDataFrame([], HOLDINGS)
    return venue_holdings(store)
