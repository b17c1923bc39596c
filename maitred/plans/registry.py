"""Registration and identity jobs over people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maitred.operators import identity, ingest, merging, people
from maitred.plans.common import open_db
from maitred.session import materialize, run_folder
from maitred.sources import TableStore


def register_people(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Register staff and guests from the sign-up requests.

    Writes person, staff and guest with the inserted rows added (stored rows
    are never changed) and the outcome log; returns one row per message and
    step: seq, step, person_id, status."""
    db = open_db(spark, root)
    store = TableStore(spark, store_root or run_folder(spark, "register_people"))
    if not store.has("person"):
        # The store starts from the stored tables as they are, without a copy.
        store.adopt({name: f"{db.root}/{name}.parquet" for name in ("person", "staff", "guest")},
                    label="initial")
    done = people.register(db.signup, store.read("person"), store.read("staff"),
                           store.read("guest"))
    outcomes = done["outcomes"].select("seq", "step", "person_id", "status").checkpoint()
    store.commit({"person": done["new_person"], "staff": done["new_staff"],
                  "guest": done["new_guest"], "registration_log": outcomes},
                 label="register_people",
                 append=("person", "staff", "guest", "registration_log"))
    return outcomes


def person_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Person records linked through shared e-mail or phone, transitively."""
    db = open_db(spark, root)
    return identity.identity_clusters(db.person)


def merge_duplicate_people(spark: SparkSession, root: str,
                           store_root: str | None = None) -> DataFrame:
    """Merge person records that describe the same human into one.

    Each cluster of linked records becomes one person under its smallest id, which replaces
    the others wherever guests, staff, bookings and orders name them.  Writes these five
    tables and ``person_merge`` (old and new id).  A store that holds people is continued, so
    a second run finds nothing to merge.  Returns one row per merged person: person_id,
    records, name, tel, email, loyalty_tier, position, bookings, orders."""
    db = open_db(spark, root)
    store = TableStore(spark, store_root or run_folder(spark, "merge_duplicate_people"))
    names = ("person", "guest", "staff", "reservation", "tab_order")
    if not store.has("person"):
        store.adopt({name: f"{db.root}/{name}.parquet" for name in names}, label="initial")
    person, guest, staff, reservation, tab_order = (store.read(name) for name in names)
    clusters = materialize(identity.identity_clusters(person))
    members = clusters.select("person_id", "cluster_id")
    merged = materialize(
        clusters.groupBy(F.col("cluster_id").alias("person_id"))
        .agg(F.first("cluster_size").alias("records"))
        .join(merging.merged_rows(person, members), "person_id")
        .join(merging.merged_rows(guest, members), "person_id", "left")
        .join(merging.merged_rows(staff, members), "person_id", "left")
        .join(merging.mentions(reservation, "customer_id", members, "bookings")
              .withColumnRenamed("cluster_id", "person_id"), "person_id", "left")
        .join(merging.mentions(tab_order, "employee_id", members, "orders")
              .withColumnRenamed("cluster_id", "person_id"), "person_id", "left")
        .select("person_id", "records", "name", "tel", "email", "loyalty_tier", "position",
                F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
                F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))
    store.commit({
        "person": merging.merge_people(person, members),
        "guest": merging.merge_people(guest, members),
        "staff": merging.merge_people(staff, members),
        "reservation": merging.rename_people(reservation, "customer_id", members),
        "tab_order": merging.rename_people(tab_order, "employee_id", members),
        "person_merge": members.where("person_id <> cluster_id").select(
            F.col("person_id").alias("old_id"), F.col("cluster_id").alias("new_id")),
    }, label="merge_duplicate_people", append=("person_merge",))
    return merged


def outcome_log(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """What registration and the purge of settled tabs do, in words, one message per step.

    Stores the log as a table and returns it: source ('signup' or 'settlement'), entry_id
    (the request's seq or the tab), step, message and the reason of an error."""
    db = open_db(spark, root)
    outcomes = people.register(db.signup, db.person, db.staff, db.guest)["outcomes"]
    purged = ingest.orders_to_purge(db.tab_order, db.settlement)
    log = (people.outcome_messages(outcomes).select(F.lit("signup").alias("source"), "*")
           .unionByName(purged.select(
               F.lit("settlement").alias("source"), F.col("tab_id").alias("entry_id"),
               F.lit("purge").alias("step"),
               F.concat(F.lit("Number of orders to be removed: "), "orders_purged")
               .alias("message"), F.lit(None).cast("string").alias("reason"))))
    store = TableStore(spark, store_root or run_folder(spark, "outcome_log"))
    store.commit({"outcome_log": log}, label="outcome_log")
    return store.read("outcome_log")
