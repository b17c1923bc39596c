"""Estimating jobs against exact answers, and the forecast against a direct count."""

import datetime as dt

import pytest

from frames import duck_connect
from maitred.plans import billing, bookings, forecast


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_distinct_guests_within_tolerance(spark, root):
    got = {(r.venue_kind, r.venue_id): r.distinct_guests
           for r in bookings.approx_distinct_guests_per_venue(spark, root).collect()}
    exact = dict(((k, v), n) for k, v, n in duck_connect(root).execute("""
        SELECT CASE WHEN table_id IS NOT NULL THEN 'table' ELSE 'lounge' END,
               coalesce(table_id, lounge_id), count(DISTINCT customer_id)
        FROM reservation WHERE customer_id IS NOT NULL AND (table_id IS NULL) <> (lounge_id IS NULL)
        GROUP BY 1, 2""").fetchall())
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= (2 if n < 40 else 0.05 * n), key


def test_quantiles_within_rank_tolerance(spark, root):
    row = billing.approx_tab_total_quantiles(spark, root).first()
    values = sorted(float(r.tab_total) for r in billing.tab_totals_by_venue(spark, root).collect()
                    if r.tab_total is not None)
    n = len(values)
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        below = sum(x < v for x in values)
        at_most = sum(x <= v for x in values)
        exact = values[max(0, -(-int(q * n * 1000) // 1000) - 1)]
        assert (below <= (q + 0.01) * n and at_most >= (q - 0.01) * n) \
            or abs(v - exact) <= 0.05 * abs(exact)


def test_forecast_is_the_same_weekday_mean(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = forecast.forecast_daily_covers(spark, root, horizon_days=7, weeks=4)
    rows = out.collect()
    assert rows and {r.basis_weeks for r in rows} == {4}
    days = sorted({r.day for r in rows})
    assert len(days) == 7 and days == [days[0] + dt.timedelta(days=i) for i in range(7)]
    con = duck_connect(root)
    origin = days[0] - dt.timedelta(days=1)
    # Orders per venue on the four same weekdays before the first forecast day.
    sample = max(rows, key=lambda r: r.forecast_orders)
    dates = [sample.day - dt.timedelta(days=7 * k) for k in range(1, 5)]
    assert all(d <= origin for d in dates)
    column = "table_id" if sample.venue_kind == "table" else "lounge_id"
    other = "lounge_id" if sample.venue_kind == "table" else "table_id"
    placeholders = ", ".join(f"DATE '{d.isoformat()}'" for d in dates)
    n = con.execute(f"""
        SELECT count(*) FROM (SELECT DISTINCT ON (seq) * FROM tab_order) o
        JOIN tab t ON o.tab_id = t.tab_id
        WHERE t.{column} = {sample.venue_id} AND t.{other} IS NULL
          AND CAST(o.date_time AS DATE) IN ({placeholders})""").fetchone()[0]
    assert sample.forecast_orders == pytest.approx(n / 4)
