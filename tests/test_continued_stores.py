"""Jobs and streams that go on from a store equal one uninterrupted run."""

import os

import pytest
from pyspark.sql import functions as F

from maitred.plans import admission, ingest
from maitred.plans.common import open_db
from maitred.schema import SCHEMAS
from maitred.sources import TableStore
from maitred.streaming import jobs


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def half_root(spark, root: str, folder, table: str) -> str:
    """A copy of ``root`` by links whose ``table`` holds only the earlier half."""
    folder.mkdir()
    for name in os.listdir(root):
        if name != f"{table}.parquet":
            os.symlink(f"{root}/{name}", folder / name)
    df = spark.read.parquet(f"{root}/{table}.parquet")
    middle = df.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0]
    df.where(F.col("seq") <= middle).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


@pytest.mark.parametrize("job, table, stored", [
    (ingest.ingest_orders, "tab_order", "orders"),
    (admission.admit_booking_batch, "reservation", "reservation"),
])
def test_two_halves_equal_one_batch(spark, data_dir, tmp_path, job, table, stored):
    root = f"{data_dir}/sf0.001"
    job(spark, root, store_root=str(tmp_path / "once"))
    half = half_root(spark, root, tmp_path / "half", table)
    for part in (half, root, root):
        last = job(spark, part, store_root=str(tmp_path / "parts"))
    assert last.isEmpty(), "a repeated batch must add nothing"
    for name in (stored, f"{stored}_quarantine"):
        once, parts = (rows(TableStore(spark, str(tmp_path / x)).read(name))
                       for x in ("once", "parts"))
        assert parts == once


def test_resuming_with_another_number_of_parts_loses_nothing(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    once = rows(ingest.ingest_order_items(spark, root, str(tmp_path / "once")))
    store = str(tmp_path / "resumed")
    ingest.restart_order_ingest(spark, root, store, parts=4, max_parts=2)
    assert rows(ingest.restart_order_ingest(spark, root, store, parts=2)) == once


STREAMS = {
    "tab_order": (lambda s, d, db: jobs.order_ingest_stream(s, d, db.tab, db.staff),
                  lambda s, d, db: jobs.order_ingest_results(s, d)),
    "order_item": (lambda s, d, db: jobs.order_lines_stream(s, d, db.tab_order, db.product, db.tab),
                   lambda s, d, db: jobs.order_lines_results(s, d, db.tab_order)),
    "reservation": (lambda s, d, db: jobs.booking_admission_stream(s, d, db.guest, db.dining_table,
                                                                   db.lounge),
                    lambda s, d, db: jobs.booking_admission_results(s, d)),
    "signup": (lambda s, d, db: jobs.registration_stream(s, d, db.person, db.staff, db.guest),
               lambda s, d, db: jobs.registration_results(s, d)),
}


@pytest.mark.parametrize("table", STREAMS)
def test_a_stream_goes_on_with_a_new_checkpoint(spark, data_dir, tmp_path, table):
    root = f"{data_dir}/sf0.001"
    db = open_db(spark, root)
    build, results = STREAMS[table]
    half = half_root(spark, root, tmp_path / "half", table)

    def run(folder: str, store: str, checkpoint: str) -> None:
        source = spark.readStream.schema(SCHEMAS[table]).parquet(folder)
        build(spark, str(tmp_path / store), db).start(
            source, str(tmp_path / checkpoint)).awaitTermination()

    whole = tmp_path / "whole"
    spark.read.parquet(f"{root}/{table}.parquet").write.parquet(str(whole))
    run(str(whole), "once", "checkpoint-once")
    run(f"{half}/{table}.parquet", "parts", "checkpoint-first")
    run(str(whole), "parts", "checkpoint-second")
    once, parts = (rows(results(spark, str(tmp_path / x), db)) for x in ("once", "parts"))
    assert parts == once and once


def test_every_admitted_booking_gets_one_tab(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    stored = spark.read.parquet(f"{root}/tab.parquet")
    last = stored.agg(F.max("tab_id")).first()[0]
    admitted = {r.seq for r in admission.admit_booking_batch(spark, root).collect()
                if r.status == "accepted"}
    # The first number is the last stored tab's, so the first booking's tab is rejected.
    opened = admission.open_booking_tabs(spark, root, last, str(tmp_path / "s")).orderBy("seq")
    opened = opened.collect()
    assert {r.seq for r in opened} == admitted
    assert [r.tab_id for r in opened] == list(range(last, last + len(admitted)))
    assert [r.status for r in opened] == ["rejected"] + ["accepted"] * (len(admitted) - 1)
    assert {r.total_sum for r in opened} == {0}
    assert admission.open_booking_tabs(spark, root, None, str(tmp_path / "s")).isEmpty()
    tabs = TableStore(spark, str(tmp_path / "s")).read("tab")
    assert tabs.count() == stored.count() + len(admitted) - 1
    assert stored.exceptAll(tabs).isEmpty()


def test_corrections_move_totals_once(spark, data_dir, store_dir):
    root = f"{data_dir}/odd"
    changed = ingest.apply_order_corrections(spark, root, store_dir).collect()
    store = TableStore(spark, store_dir)
    before = {r.tab_id: r.total_sum for r in store.read(
        "tab", store.history()[0][0]).collect()}
    after = {r.tab_id: r.total_sum for r in store.read("tab").collect()}
    for tab in after:
        moved = sum(r.value_change or 0 for r in changed if r.tab_id == tab)
        assert after[tab] == (None if before[tab] is None else before[tab] + moved)
    quantity = {(r.order_id, r.product_id): r.quantity
                for r in store.read("order_item").collect()}
    assert changed and all(quantity[r.order_id, r.product_id] == r.new_quantity
                           for r in changed)
    assert not any(r.value_change for r in
                   ingest.apply_order_corrections(spark, root, store_dir).collect())
    again = TableStore(spark, store_dir)
    assert {r.tab_id: r.total_sum for r in again.read("tab").collect()} == after


def test_cancelled_bookings_leave_the_stored_table(spark, data_dir, store_dir):
    root = f"{data_dir}/odd"
    rows = admission.booking_cancellations(spark, root, store_dir).collect()
    store = TableStore(spark, store_dir)
    stored = {r.seq for r in store.read("reservation").collect()}
    status = {r.seq: r.status for r in rows}
    assert {"cancelled", "accepted", "rejected"} == set(status.values())
    assert all((seq in stored) == (s == "accepted") for seq, s in status.items())
    named = {r.reservation_id for r in spark.read.parquet(f"{root}/cancellation.parquet").collect()}
    unmatched = {r.reservation_id for r in store.read("unmatched_cancellation").collect()}
    assert unmatched == named - {r.reservation_id for r in rows if r.status == "cancelled"}
