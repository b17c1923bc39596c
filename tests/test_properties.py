"""Batch operators against small row-by-row models, and batch-split invariance."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from maitred.operators import ingest

# Person ids and products below are made up for the test.
T = dt.datetime(2025, 1, 1, 12)
TAB = "tab_id long, table_id long, lounge_id long, total_sum decimal(10,2)"
ORDERS = "seq long, order_id long, date_time timestamp_ntz, tab_id long, employee_id string"
SLOW = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])

order_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 6)),      # order_id
              st.one_of(st.none(), st.integers(1, 3)),      # tab_id (3 is unknown)
              st.sampled_from([None, "800101/0001", "800101/0009"])),  # employee
    min_size=1, max_size=12)


def order_model(rows, next_value):
    """The order rules applied one message at a time in seq order."""
    out, accepted = {}, set()
    for seq, order_id, tab_id, employee in rows:
        if order_id is None:
            order_id, next_value = next_value, next_value + 1
        if tab_id is None:
            rule = "not_null"
        elif tab_id not in (1, 2) or (employee is not None and employee != "800101/0001"):
            rule = "fk"
        elif order_id in accepted:
            rule = "pk"
        else:
            rule = None
            accepted.add(order_id)
        out[seq] = (order_id, rule)
    return out, next_value


def _static(spark):
    tab = spark.createDataFrame([(1, 1, None, None), (2, 2, None, None)], TAB)
    staff = spark.createDataFrame([("800101/0001", "Waiter")], "person_id string, position string")
    return tab, staff


@SLOW
@given(rows=order_rows, next_value=st.integers(1, 50))
def test_orders_equal_row_by_row_model(spark, rows, next_value):
    rows = [(i + 1, *r) for i, r in enumerate(rows)]
    tab, staff = _static(spark)
    batch = spark.createDataFrame([(s, o, T, t, e) for s, o, t, e in rows], ORDERS)
    decided, after = ingest.ingest_orders(batch, tab, staff, next_value)
    want, want_after = order_model(rows, next_value)
    assert {r.seq: (r.order_id, r.rule) for r in decided.collect()} == want
    assert after == want_after


@SLOW
@given(rows=order_rows, cut=st.integers(0, 12))
def test_orders_split_anywhere_give_the_same_result(spark, rows, cut):
    rows = [(i + 1, *r) for i, r in enumerate(rows)]
    tab, staff = _static(spark)
    whole = spark.createDataFrame([(s, o, T, t, e) for s, o, t, e in rows], ORDERS)
    first, second = whole.where(F.col("seq") <= cut), whole.where(F.col("seq") > cut)
    d1, mid = ingest.ingest_orders(first, tab, staff, 1)
    stored = d1.where(F.col("status") == "accepted").select("order_id")
    d2, end = ingest.ingest_orders(second, tab, staff, mid, stored)
    split = {r.seq: (r.order_id, r.rule) for r in d1.unionByName(d2).collect()}
    once, end_once = ingest.ingest_orders(whole, tab, staff, 1)
    assert split == {r.seq: (r.order_id, r.rule) for r in once.collect()}
    assert end == end_once


line_rows = st.lists(
    st.tuples(st.integers(1, 4),                               # order_id (4 unknown)
              st.sampled_from(["000000001", "000000002", "00000001"]),
              st.one_of(st.none(), st.integers(-1, 6))),      # quantity
    min_size=1, max_size=12)


@SLOW
@given(rows=line_rows, cut=st.integers(0, 12))
def test_lines_split_anywhere_give_the_same_totals(spark, rows, cut):
    rows = [(o, p, q, i + 1) for i, (o, p, q) in enumerate(rows)]
    orders = spark.createDataFrame([(1, 1, T, 1, None), (2, 2, T, 2, None), (3, 3, T, 1, None)],
                                   ORDERS)
    product = spark.createDataFrame([("000000001", "Soup", 5), ("000000002", "Tea", 3)],
                                    "product_id string, name string, price int") \
        .withColumn("price", F.col("price").cast("decimal(10,2)"))
    tab = ingest.starting_tabs(spark.createDataFrame([(1, 1, None, 0), (2, 2, None, 0)],
                                                     "tab_id long, table_id long, lounge_id long, "
                                                     "total_sum int"))
    lines = spark.createDataFrame(rows, "order_id long, product_id string, quantity long, seq long")
    once = ingest.apply_lines(lines, orders, product, tab)
    first = ingest.apply_lines(lines.where(F.col("seq") <= cut), orders, product, tab)
    second = ingest.apply_lines(lines.where(F.col("seq") > cut), orders, product, first["tab"],
                                first["accepted"])
    assert sorted(second["tab"].collect()) == sorted(once["tab"].collect())
    # Model: first valid line of an (order, product) wins; value at the price.
    seen, totals = set(), {1: 0, 2: 0}
    for o, p, q, _ in rows:
        if q is None or o == 4 or p == "00000001" or (o, p) in seen:
            continue
        seen.add((o, p))
        totals[{1: 1, 2: 2, 3: 1}[o]] += q * (5 if p == "000000001" else 3)
    assert {r.tab_id: float(r.total_sum) for r in once["tab"].collect()} == totals
