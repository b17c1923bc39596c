"""Each job against the DuckDB statement that states what it returns."""

import pytest

from frames import diff, duck_connect, duck_rows, normalized, spark_rows
from maitred.plans import (admission, billing, bookings, checks, ingest, loading, people,
                           products, rebuild, registry, statement_names, statement_sql)

JOBS = {}
for module in (admission, billing, bookings, checks, ingest, loading, people, registry,
               products, rebuild):
    for name in statement_names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_statement_has_a_job():
    assert sorted(JOBS) == statement_names()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request, data_dir):
    """The sf0.01 tables, and a small copy with NULLs, copies and repeated keys."""
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connect(sf001)


@pytest.mark.parametrize("name", statement_names())
def test_job_matches_statement(spark, sf001, duck, name):
    df = JOBS[name](spark, sf001)
    cols, rows = duck_rows(duck, statement_sql(name))
    assert df.columns == cols
    got, want = normalized(spark_rows(df)), normalized(rows)
    assert got == want, diff(got, want)
