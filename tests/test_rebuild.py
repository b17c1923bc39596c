"""A rebuild that stops after any stage ends with the tables of one that runs through."""

import pytest

from frames import normalized, spark_rows
from maitred.plans.rebuild import STAGES, rebuild_database
from maitred.schema import DATABASE_TABLES
from maitred.sources import TableStore


def stored(spark, folder):
    store = TableStore(spark, folder)
    return {n: normalized(spark_rows(store.read(n))) for n in (*DATABASE_TABLES, "quarantine")}


@pytest.fixture(scope="module")
def whole(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("rebuild") / "whole")
    rows = normalized(spark_rows(rebuild_database(spark, f"{data_dir}/odd", folder)))
    return rows, stored(spark, folder)


def test_a_stop_after_each_stage_changes_nothing(spark, data_dir, store_dir, whole):
    for stage in STAGES:
        last = rebuild_database(spark, f"{data_dir}/odd", store_dir, last_stage=stage)
    assert normalized(spark_rows(last)) == whole[0]
    assert stored(spark, store_dir) == whole[1]


def test_rejected_rows_name_their_stage_and_rule(whole):
    stages = {row[-1] for row in whole[1]["quarantine"]}
    assert stages == {"load", "register", "book", "take_orders", "take_lines"}
    assert all(row[1] for row in whole[1]["quarantine"])
