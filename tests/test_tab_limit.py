"""Order lines under a highest total, against a row-by-row model."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from maitred.operators import tab_limit
from maitred.operators.tab_limit import limit_lines
from maitred.plans.ingest import enforce_tab_limit
from maitred.sources import TableStore


def row_by_row(lines, orders, prices, tabs, top):
    """{seq: (tab, rule, total after)}, one line after the other."""
    first, totals, taken, out = {}, dict(tabs), set(), {}
    for seq, order, tab in sorted(orders):
        first.setdefault(order, tab)
    for seq, order, product, quantity in sorted(set(lines)):
        tab = first.get(order)
        tab = tab if tab in tabs else None
        rule = after = None
        if quantity is None:
            rule = "not_null"
        elif order not in first or product not in prices:
            rule = "fk"
        elif (order, product) in taken:
            rule = "pk"
        elif tab is not None and totals[tab] is not None:
            price = prices[product]
            after = None if price is None else totals[tab] + quantity * price
            if after is not None and abs(after) > top:
                rule, after = "limit", None
            else:
                totals[tab] = after
        if rule is None:
            taken.add((order, product))
        out[seq] = (tab, rule, after)
    return out, totals


def frames(spark, lines, orders, prices, tabs):
    return (spark.createDataFrame([(o, p, q, s) for s, o, p, q in lines],
                                  "order_id long, product_id string, quantity long, seq long"),
            spark.createDataFrame(orders, "seq long, order_id long, tab_id long"),
            spark.createDataFrame(list(prices.items()),
                                  "product_id string, price decimal(10,2)"),
            spark.createDataFrame(list(tabs.items()), "tab_id long, total_sum decimal(10,2)"))


@pytest.mark.parametrize("seed, lowest", [(1, 1), (2, 1), (3, -3)])
def test_lines_equal_a_row_by_row_model_with_a_tab_of_a_third_of_them(spark, seed, lowest):
    pick = random.Random(seed)
    prices = {f"p{k}": Decimal(pick.choice([1, 2, 5, 9, 14])) for k in range(12)} | {"p99": None}
    tabs = {t: Decimal(0) for t in range(8)} | {8: None, 9: Decimal(100), 10: Decimal(-70)}
    orders = [(s, s % 190, 0 if s % 3 == 0 else pick.randrange(13)) for s in range(200)]
    lines = [(s, pick.randrange(195), "p99" if seed == 2 and s % 200 == 99
              else f"p{pick.randrange(13)}",
              pick.choice([None, *range(lowest, 9)]) or 1 if s % 50 else None)
             for s in range(900)]
    lines += lines[:40]
    top = Decimal(60)
    got = limit_lines(*frames(spark, lines, orders, prices, tabs), "60.00", rows_per_range=250)
    want, _ = row_by_row(lines, orders, prices, tabs, top)
    assert sum(rule == "limit" for _, rule, _ in want.values()) > 50
    rows = got.collect()
    assert len(rows) == len(want)
    assert {r.seq: (r.tab_id, r.rule, r.total_after) for r in rows} == want


def test_only_tabs_that_can_reach_the_limit_are_decided_in_steps(spark, monkeypatch):
    prices = {"p1": Decimal(5), "p2": Decimal(7), "p3": None}
    tabs = {1: Decimal(0), 2: Decimal(0), 3: None, 4: Decimal(10)}
    orders = [(s, s, 1 + s % 4) for s in range(40)]
    lines = [(s, s % 40, f"p{1 + s // 40 % 2}", 9 if s % 4 == 1 else 1) for s in range(120)]
    lines.append((120, 3, "p3", 1))
    step, seen = tab_limit._step, set()

    def watched(rows, *others):
        seen.update(r.tab_id for r in rows.select("tab_id").distinct().collect())
        return step(rows, *others)

    monkeypatch.setattr(tab_limit, "_step", watched)
    rows = limit_lines(*frames(spark, lines, orders, prices, tabs), "300.00").collect()
    want, _ = row_by_row(lines, orders, prices, tabs, Decimal(300))
    assert {r.seq: (r.tab_id, r.rule, r.total_after) for r in rows} == want
    assert seen == {2}


def test_job_stores_lines_and_totals_once(spark, data_dir, store_dir):
    root = f"{data_dir}/odd"
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{root}/{name}.parquet")
                                   .select(*columns).collect()]
    lines = read("order_item", "seq", "order_id", "product_id", "quantity")
    orders = [r for r in read("tab_order", "seq", "order_id", "tab_id") if r[1] is not None]
    want, totals = row_by_row(lines, orders, dict(read("product", "product_id", "price")),
                              dict(read("tab", "tab_id", "total_sum")), Decimal(2000))
    out = enforce_tab_limit(spark, root, "2000.00", store_dir)
    assert {r.seq: (r.tab_id, r.rule, r.total_after) for r in out.collect()} == want
    store = TableStore(spark, store_dir)
    assert store.read("order_item").count() == sum(rule is None for _, rule, _ in want.values())
    assert dict(store.read("order_item_quarantine").groupBy("rule").count().collect())["limit"] > 0
    stored = {r.tab_id: r.total_sum for r in store.read("tab").collect()}
    assert stored == totals
    assert enforce_tab_limit(spark, root, "2000.00", store_dir).isEmpty()
    again = TableStore(spark, store_dir).read("tab")
    assert {r.tab_id: r.total_sum for r in again.where(F.lit(True)).collect()} == totals
