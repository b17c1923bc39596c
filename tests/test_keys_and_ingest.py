"""Numbering, order and line ingest, restart and purge."""

import datetime as dt
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from maitred.operators import ingest
from maitred.operators.keys import in_ranges, number_in_order
from maitred.plans import ingest as jobs
from maitred.sources import TableStore

T = dt.datetime(2025, 3, 29, 4, 19, 10)
ORDER_SCHEMA = "seq long, order_id long, date_time timestamp_ntz, tab_id long, employee_id string"


def test_numbering_equals_global_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("seq"))
    got = number_in_order(df, "seq", 10, "n", rows_per_bucket=333)
    want = df.withColumn("n", F.row_number().over(Window.orderBy("seq")) + 9)
    assert sorted(got.collect()) == sorted(want.collect())


def test_explicit_ids_do_not_move_the_counter(spark):
    batch = spark.createDataFrame([(1, None, T, 1, None), (2, 200, T, 1, None),
                                   (3, None, T, 1, None)], ORDER_SCHEMA)
    tab = spark.createDataFrame([(1, 1, None, None)],
                                "tab_id long, table_id long, lounge_id long, total_sum decimal(10,2)")
    staff = spark.createDataFrame([], "person_id string, position string")
    decided, after = ingest.ingest_orders(batch, tab, staff, 1)
    assert sorted((r.seq, r.order_id) for r in decided.collect()) == [(1, 1), (2, 200), (3, 2)]
    assert after == 3


def test_generated_id_meeting_explicit_one_is_pk(spark):
    batch = spark.createDataFrame([(1, 1, T, 1, None), (2, None, T, 1, None)], ORDER_SCHEMA)
    tab = spark.createDataFrame([(1, 1, None, None)],
                                "tab_id long, table_id long, lounge_id long, total_sum decimal(10,2)")
    staff = spark.createDataFrame([], "person_id string, position string")
    decided, _ = ingest.ingest_orders(batch, tab, staff, 1)
    assert {r.seq: r.rule for r in decided.collect()} == {1: None, 2: "pk"}


def test_orders_are_dealt_by_number_once(spark, capsys):
    batch = spark.createDataFrame([(1, None, T, 1, None), (1, None, T, 1, None),
                                   (2, 7, T, 1, None), (3, None, None, None, None)], ORDER_SCHEMA)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        orders, after = ingest.number_orders(batch, 5)
        capsys.readouterr()
        orders.explain()
        plan = capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    messages_side = plan.partition("SortMergeJoin [seq")[2].partition("Scan")[0]
    assert messages_side.count("Exchange") == 1
    assert sorted((r.seq, r.order_id) for r in orders.collect()) == [(1, 5), (2, 7), (3, 6)]
    assert after == 7


def _tables(spark):
    tab = spark.createDataFrame([(1, 1, None, 0), (2, 2, None, None), (3, None, 1, 10)],
                                "tab_id long, table_id long, lounge_id long, total_sum int") \
        .withColumn("total_sum", F.col("total_sum").cast("decimal(10,2)"))
    orders = spark.createDataFrame([(1, 10, T, 1, None), (2, 11, T, 2, None),
                                    (3, 12, T, 3, None), (4, 10, T, 3, None)], ORDER_SCHEMA)
    product = spark.createDataFrame([("000000001", "Soup", 5), ("000000002", "Tea", None)],
                                    "product_id string, name string, price int") \
        .withColumn("price", F.col("price").cast("decimal(10,2)"))
    return tab, orders, product


LINE_SCHEMA = "order_id long, product_id string, quantity long, seq long"


def test_line_rules_and_accrual(spark):
    tab, orders, product = _tables(spark)
    lines = spark.createDataFrame([
        (10, "000000001", 2, 1),   # accepted, tab 1 (order 10's first message)
        (10, "000000001", 5, 2),   # pk: same order and product again
        (10, "000000001", 5, 2),   # a copy of the same message
        (11, "000000001", 1, 3),   # accepted, but tab 2's stored total is NULL
        (12, "000000002", 1, 4),   # accepted, no price: tab 3 becomes NULL
        (99, "000000001", 1, 5),   # fk: unknown order
        (12, "00000001", 1, 6),    # fk: malformed product id
        (12, "000000001", None, 7),  # not_null
    ], LINE_SCHEMA)
    out = ingest.apply_lines(lines, orders, product, ingest.starting_tabs(tab))
    assert {r.seq: r.rule for r in out["checked"].collect()} == {
        1: None, 2: "pk", 3: None, 4: None, 5: "fk", 6: "fk", 7: "not_null"}
    totals = {r.tab_id: r.total_sum for r in out["tab"].collect()}
    assert totals[1] == 10 and totals[2] is None and totals[3] is None


def test_odd_lines_keep_their_rules(spark):
    _, orders, product = _tables(spark)
    batch = spark.createDataFrame([
        (10, None, 1, 1), (None, "000000001", 1, 2),        # unknown product, unknown order
        (99, "000000001", 1, 3), (99, "000000001", 2, 4),   # repeats of an unknown order
        (11, "000000001", None, 5), (11, "000000001", 3, 6),  # the first has no quantity
        (12, "000000001", 1, None), (12, "000000001", 2, 7),  # the first has no number
        (12, "000000002", 1, 8), (12, "000000002", 1, 8), (12, "000000002", 4, 9),
        (10, "000000002", 1, 10),                           # stored before
    ], LINE_SCHEMA)
    stored = spark.createDataFrame([(10, "000000002", 1, 0)] * 2, LINE_SCHEMA)
    got = ingest.check_lines(batch, orders, product, stored).collect()
    assert sorted((r.seq or 0, r.quantity, r.rule) for r in got) == [
        (0, 1, None), (1, 1, "fk"), (2, 1, "fk"), (3, 1, "fk"), (4, 2, "fk"),
        (5, None, "not_null"), (6, 3, None), (7, 2, None), (8, 1, None), (9, 4, "pk"),
        (10, 1, "pk")]
    assert ingest.check_lines(batch.limit(0), orders, product, stored).isEmpty()


def test_lines_are_dealt_by_order_and_product_once(spark, tmp_path, capsys):
    _, orders, product = _tables(spark)
    spark.createDataFrame([(10, "000000001", 2, 1)], LINE_SCHEMA).write.parquet(f"{tmp_path}/lines")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ingest.check_lines(spark.read.parquet(f"{tmp_path}/lines"), orders, product).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    plan = capsys.readouterr().out
    assert plan.count("FileScan parquet") == 1
    assert len(re.findall(r"Exchange hashpartitioning\(order_id#\w+, product_id", plan)) == 1


def test_lines_per_tab_follow_the_first_message_of_an_order(spark):
    _, orders, _ = _tables(spark)
    lines = spark.createDataFrame([(10, "a", 1, 1), (10, "b", 1, 2), (12, "a", 1, 3),
                                   (99, "a", 1, 4), (None, "a", 1, 5)], LINE_SCHEMA)
    got = ingest.lines_per_tab(lines, orders)
    assert sorted(map(tuple, got.collect())) == [(1, 2), (3, 1)]


def test_reapplying_a_batch_adds_nothing(spark, data_dir, store_dir):
    root = f"{data_dir}/sf0.001"
    first = {r.tab_id: (r.total_sum, r.lines_accepted)
             for r in jobs.ingest_order_items(spark, root, store_dir).collect()}
    again = {r.tab_id: (r.total_sum, r.lines_accepted)
             for r in jobs.ingest_order_items(spark, root, store_dir).collect()}
    assert {k: v[0] for k, v in again.items()} == {k: v[0] for k, v in first.items()}
    assert all(v[1] == 0 for v in again.values())
    stored = TableStore(spark, store_dir).read("order_item")
    assert stored.count() == stored.select("seq").distinct().count()


def test_restart_equals_one_run(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    once = sorted(jobs.ingest_order_items(spark, root, str(tmp_path / "once")).collect())
    store = str(tmp_path / "resumed")
    jobs.restart_order_ingest(spark, root, store, parts=5, max_parts=2)
    jobs.restart_order_ingest(spark, root, store, parts=5, max_parts=1)
    resumed = sorted(jobs.restart_order_ingest(spark, root, store, parts=5).collect())
    assert resumed == once
    labels = [h[3] for h in TableStore(spark, store).history() if h[1] == "tab"]
    assert len(labels) == len(set(labels)) and all(x.startswith("through ") for x in labels)


def test_messages_applied_before_are_skipped(spark, store_dir, capsys):
    def batch(*seqs):
        return spark.createDataFrame([(1, "000000001", 1, k) for k in seqs], LINE_SCHEMA)

    store = TableStore(spark, store_dir)
    store.commit({"order_item": batch(1, 2, 5),
                  "order_item_quarantine": batch(3).withColumn("rule", F.lit("fk"))})
    for seqs, left in (((2, 3, 4, None), [0, 4]), ((4,), [4]), ((6, 7, 7), [6, 7, 7]), ((None,), [0])):
        new = jobs._not_applied(store, batch(*seqs), "order_item")
        assert sorted(r.seq or 0 for r in new.collect()) == left
    assert jobs._not_applied(store, batch(1).limit(0), "order_item").isEmpty()
    capsys.readouterr()
    jobs._not_applied(store, batch(6, 7), "order_item").explain()
    assert "Join" not in capsys.readouterr().out


def test_purge_twice_equals_once(spark, data_dir, store_dir):
    root = f"{data_dir}/sf0.001"
    first = jobs.purge_settled_tabs(spark, root, store_dir).collect()
    assert any(r.orders_purged > 0 for r in first)
    store = TableStore(spark, store_dir)
    orders_after = store.read("tab_order").count()
    second = jobs.purge_settled_tabs(spark, root, store_dir).collect()
    assert all(r.orders_purged == 0 and r.items_purged == 0 for r in second)
    assert store.read("tab_order").count() == orders_after
    settled = spark.read.parquet(f"{root}/settlement.parquet").select("tab_id")
    assert store.read("tab_order").join(settled, "tab_id", "left_semi").count() == 0


def test_store_compaction_keeps_the_state(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "compact"))
    for k in range(4):
        store.commit({"t": spark.createDataFrame([(k,)], "n int")}, label=f"part {k}",
                     append=("t",))
    assert store.parts("t") == 4
    store.compact("t", label="part 3")
    assert store.parts("t") == 1
    assert sorted(r.n for r in store.read("t").collect()) == [0, 1, 2, 3]
    assert TableStore(spark, str(tmp_path / "compact")).latest("t") == (5, "part 3")


def test_one_outlying_number_leaves_the_buckets_even(spark):
    df = spark.range(5000).select(F.when(F.col("id") == 4999, 10 ** 15)
                                  .otherwise(F.col("id") * 3).alias("seq"))
    sizes = [r["count"] for r in in_ranges(df, "seq", 500).groupBy("_bucket").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 1500
    got = number_in_order(df, "seq", 1, "n", rows_per_bucket=500).orderBy("seq").collect()
    assert [r.n for r in got] == list(range(1, 5001))
