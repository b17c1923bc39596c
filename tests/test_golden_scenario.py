"""A whole day of the restaurant, end to end: registration, bookings, orders,
bills, a purge, a bulk load and the sales snapshot.

All people, ids and contact details below are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from maitred.operators import ingest as ops
from maitred.plans import admission, billing, bookings, ingest, people, registry, products
from maitred.schema import SCHEMAS
from maitred.sources import TableStore
from maitred.sources.generate import generate_order_items, generate_orders

E = {1: "800101/0001", 2: "800101/0002", 3: "800101/0003", 4: "800101/0004"}
G = {1: "900101/0001", 2: "900101/0002", 3: "900101/0003", 4: "900101/0004"}
PRICES = ["9.50", "4.20", "11.55", "10.50", "7.20", "12.10", "2.10", "120.99"]
TS = dt.datetime.fromisoformat


def pid(n):
    return f"{n:09d}"


def write(spark, root, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")


def copy(spark, src, dst, name, df=None):
    (df if df is not None else spark.read.parquet(f"{src}/{name}.parquet")) \
        .write.parquet(f"{dst}/{name}.parquet")


@pytest.fixture(scope="module")
def states(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("scenario")
    raw, a, b, c = (str(base / s) for s in ("raw", "a", "b", "c"))
    signup = ([(k, E[k], f"Employee {k}", None, None, "employee",
                ["Chef", "Security", "Waiter", "Waiter"][k - 1], None) for k in E]
              + [(10 + k, G[k], f"Guest {k}", None, None, "customer", None,
                  ["Bronze", "Silver", "Gold", "Platinum"][k - 1]) for k in G])
    write(spark, raw, "signup", signup)
    write(spark, raw, "person", [])
    write(spark, raw, "staff", [])
    write(spark, raw, "guest", [])
    write(spark, raw, "product", [(pid(i + 1), f"Dish {i + 1}", Decimal(p))
                                  for i, p in enumerate(PRICES)])
    write(spark, raw, "lounge", [(1, 10, "bar"), (2, 20, "stage")])
    write(spark, raw, "dining_table", [(i + 1, c) for i, c in enumerate([5, 2, 3, 5, 4, 4, 5, 5])])
    write(spark, raw, "tab", [(1, 1, None, Decimal("0.00")), (2, 2, None, Decimal("0.00")),
                              (3, None, 1, Decimal("0.00"))])
    write(spark, raw, "reservation", [
        (1, 1, TS("2025-03-30 19:00:00"), 2, 120, G[2], 1, None),
        (2, 2, TS("2025-04-30 16:00:00"), 2, 120, G[3], 3, None),
        (3, 3, TS("2025-04-01 20:30:00"), 8, 180, G[4], None, 2),
        (4, 4, TS("2025-06-01 20:30:00"), 8, 180, G[4], None, 2),
        (5, 5, TS("2025-06-01 20:45:00"), 8, 180, G[2], None, 2)])
    write(spark, raw, "tab_order", [
        (1, None, TS("2025-03-29 04:19:10"), 1, E[1]), (2, None, TS("2025-03-29 05:19:10"), 2, E[3]),
        (3, None, TS("2025-03-30 06:19:10"), 3, E[3]), (4, None, TS("2025-03-30 06:40:10"), 3, E[4]),
        (5, 200, TS("2025-03-31 06:46:40"), 3, E[3])])
    write(spark, raw, "settlement", [(3, TS("2025-03-31 23:00:00"))])

    # Registration, then the stored people.
    reg = str(base / "reg")
    outcomes = registry.register_people(spark, raw, reg).collect()
    store = TableStore(spark, reg)
    for name in ("person", "staff", "guest"):
        copy(spark, None, a, name, store.read(name))
    for name in ("product", "lounge", "dining_table", "signup", "settlement"):
        copy(spark, raw, a, name)
    # Orders get their ids; the bookings are admitted; both stored.
    ing, placed = str(base / "orders"), str(base / "placed")
    copy(spark, a, placed, "staff")
    copy(spark, raw, placed, "tab")
    copy(spark, raw, placed, "tab_order")
    ingest.ingest_orders(spark, placed, 1, ing).collect()
    copy(spark, None, a, "tab_order", TableStore(spark, ing).read("orders"))
    adm, pre = str(base / "bookings"), str(base / "requests")
    for name in ("guest", "dining_table", "lounge"):
        copy(spark, a, pre, name)
    copy(spark, raw, pre, "reservation")
    decided = {r.seq: (r.status, r.error_code)
               for r in admission.admit_booking_batch(spark, pre, adm).collect()}
    copy(spark, None, a, "reservation", TableStore(spark, adm).read("reservation"))
    # Order lines are validated and accrued to the tabs.
    lines = [(1, pid(4), 1, 1), (1, pid(7), 2, 2), (1, pid(8), 1, 3), (2, pid(8), 1, 4),
             (3, pid(6), 3, 5), (3, pid(7), 3, 6), (4, pid(4), 2, 7), (4, pid(7), 6, 8)]
    write(spark, str(base / "lines"), "order_item", lines)
    copy(spark, raw, str(base / "lines"), "tab")
    copy(spark, raw, str(base / "lines"), "product")
    copy(spark, a, str(base / "lines"), "tab_order")
    acc = str(base / "accrual")
    ingest.ingest_order_items(spark, str(base / "lines"), acc).collect()
    copy(spark, None, a, "order_item", TableStore(spark, acc).read("order_item"))
    copy(spark, None, a, "tab", TableStore(spark, acc).read("tab")
         .withColumn("total_sum", F.col("total_sum").cast("decimal(10,2)")))

    # State B: tab 3 is settled and purged.
    pur = str(base / "purge")
    ingest.purge_settled_tabs(spark, a, pur).collect()
    for name in ("person", "staff", "guest", "product", "lounge", "dining_table", "tab",
                 "reservation", "signup", "settlement"):
        copy(spark, a, b, name)
    copy(spark, None, b, "tab_order", TableStore(spark, pur).read("tab_order"))
    copy(spark, None, b, "order_item", TableStore(spark, pur).read("order_item"))
    products.refresh_product_sales(spark, b)

    # State C: a bulk load of 1,000 orders with five lines each.
    new_orders = generate_orders(spark, 1001, 2000, dt.datetime(2025, 5, 1, 12), 3, E[1])
    new_items = generate_order_items(spark, 1001, 2000, 5).withColumn(
        "seq", F.col("seq") + 100)
    orders_c = spark.read.parquet(f"{b}/tab_order.parquet").unionByName(
        new_orders.withColumn("seq", F.col("seq") + 100))
    out = ops.apply_lines(new_items, orders_c, spark.read.parquet(f"{b}/product.parquet"),
                          ops.starting_tabs(spark.read.parquet(f"{b}/tab.parquet")))
    for name in ("person", "staff", "guest", "product", "lounge", "dining_table",
                 "reservation", "signup", "settlement"):
        copy(spark, b, c, name)
    copy(spark, None, c, "tab_order", orders_c)
    copy(spark, None, c, "order_item",
         spark.read.parquet(f"{b}/order_item.parquet").unionByName(out["accepted"]))
    copy(spark, None, c, "tab", out["tab"].withColumn("total_sum",
                                                      F.col("total_sum").cast("decimal(10,2)")))
    return {"a": a, "b": b, "c": c, "outcomes": outcomes, "decided": decided}


def money(v):
    return None if v is None else f"{v:.2f}"


def test_registration_and_admission(states):
    assert sum(r.status == "inserted" for r in states["outcomes"]) == 16
    assert states["decided"][5] == ("rejected", -20021)
    assert all(states["decided"][k] == ("accepted", None) for k in range(1, 5))


def test_state_a_reports(spark, states):
    a = states["a"]
    assert people.employee_directory(spark, a).count() == 4
    assert people.customer_directory(spark, a).count() == 4
    assert [r.customer_id for r in people.customers_by_tier(spark, a, "Platinum").collect()] \
        == [G[4]]
    assert [r.order_id for r in billing.orders_for_table(spark, a, 1).collect()] == [1]
    assert sorted(r.order_id for r in billing.orders_for_lounge(spark, a, 1).collect()) \
        == [3, 4, 200]
    lines = sorted(money(r.total_price) for r in billing.tab_line_items(spark, a, 1).collect())
    assert lines == ["10.50", "120.99", "4.20"]
    assert money(billing.tab_total(spark, a, 1).first().tab_total) == "135.69"
    assert [r.reservation_id for r in bookings.reservation_schedule(spark, a).collect()] \
        == [1, 3, 2, 4]
    assert [r.order_id for r in people.order_log(spark, a).collect()] == [200, 4, 3, 2, 1]
    per_venue = {(r.table_id, r.lounge_id): r.number_of_reservations
                 for r in bookings.reservations_per_venue(spark, a).collect()}
    assert per_venue == {(1, None): 1, (3, None): 1, (None, 2): 2}
    bills = {r.tab_id: money(r.tab_total) for r in billing.tab_totals_by_venue(spark, a).collect()}
    assert bills == {1: "135.69", 2: "120.99", 3: "76.20"}
    assert sorted(r.reserved_tables for r in bookings.reserved_tables(spark, a).collect()) == [1, 3]
    on_day = {r.name: r.orders_created
              for r in people.staff_orders_on_day(spark, a, "2025-03-30").collect()}
    assert on_day == {"Employee 3": 1, "Employee 4": 1}
    assert money(billing.tab_balance(spark, a, 1).first().total_sum) == "135.69"
    overview = [(r.tab_id, money(r.total_sum), r.order_amount)
                for r in billing.tab_overview(spark, a).collect()]
    assert overview == [(1, "135.69", 1), (2, "120.99", 1), (3, "76.20", 3)]


def test_state_b_after_purge(spark, states):
    b = states["b"]
    assert {r.tab_id for r in billing.tab_totals_by_venue(spark, b).collect()} == {1, 2}
    overview = [(r.tab_id, money(r.total_sum), r.order_amount)
                for r in billing.tab_overview(spark, b).collect()]
    assert overview == [(1, "135.69", 1), (2, "120.99", 1), (3, "76.20", 0)]
    bands = {r.name: (r.order_count, r.price_category)
             for r in products.product_price_bands(spark, b).collect()}
    assert bands["Dish 8"] == (2, "Expensive")
    assert bands["Dish 4"] == (1, "Normal price") and bands["Dish 7"] == (1, "Low cost")
    assert {k for k, v in bands.items() if v[0] == 0} == {f"Dish {i}" for i in (1, 2, 3, 5, 6)}
    assert {k for k, v in bands.items() if v[1] == "Normal price"} == {"Dish 3", "Dish 4",
                                                                        "Dish 6"}


def test_state_c_after_bulk_load(spark, states):
    b, c = states["b"], states["c"]
    overview = [(r.tab_id, money(r.total_sum), r.order_amount)
                for r in billing.tab_overview(spark, c).collect()]
    assert overview == [(1, "35909.79", 334), (2, "35871.24", 334), (3, "35926.85", 334)]
    bills = {r.tab_id: money(r.tab_total) for r in billing.tab_totals_by_venue(spark, c).collect()}
    assert bills == {1: "35909.79", 2: "35871.24", 3: "35850.65"}
    assert sorted((r.order_id, r.quantity) for r in
                  products.items_for_product(spark, c, pid(8)).collect()) == [(1, 1), (2, 1)]
    sold = {r.product_id: (r.total_sold, r.total_orders)
            for r in products.product_sales(spark, c).collect()}
    assert sold == {pid(1): (2500, 1000), pid(2): (2500, 1000), pid(3): (2500, 1000),
                    pid(4): (2501, 1001), pid(5): (2500, 1000), pid(6): (None, 0),
                    pid(7): (2, 1), pid(8): (2, 2)}
    # The snapshot taken in state B is stale: nothing sold more than 50 then.
    assert products.best_sellers(spark, b).count() == 0
    products.refresh_product_sales(spark, c)
    best = [r.product_id for r in products.best_sellers(spark, c).collect()]
    assert best[0] == pid(4) and sorted(best[1:]) == [pid(1), pid(2), pid(3), pid(5)]
