"""Merged people: every table names the record that stays, and nothing is left to merge."""

from maitred.operators.identity import identity_clusters
from maitred.plans.registry import merge_duplicate_people
from maitred.sources import TableStore


def test_tables_name_the_merged_person_and_a_second_run_merges_nothing(spark, data_dir, store_dir):
    root = f"{data_dir}/sf0.01"
    raw = {n: spark.read.parquet(f"{root}/{n}.parquet")
           for n in ("person", "guest", "staff", "reservation", "tab_order")}
    new = {r.person_id: r.cluster_id for r in identity_clusters(raw["person"]).collect()}
    assert merge_duplicate_people(spark, root, store_dir).count() == len(set(new.values())) > 0
    store = TableStore(spark, store_dir)
    merges = {r.old_id: r.new_id for r in store.read("person_merge").collect()}
    assert merges == {old: to for old, to in new.items() if old != to}
    for name in ("person", "guest", "staff"):
        ids = [r.person_id for r in store.read(name).collect()]
        assert sorted(ids) == sorted({new.get(r.person_id, r.person_id)
                                      for r in raw[name].collect()})
    for name, column in (("reservation", "customer_id"), ("tab_order", "employee_id")):
        def rows(table, ids):
            return sorted((r.seq, str(ids.get(r[column], r[column]))) for r in table.collect())
        assert rows(store.read(name), {}) == rows(raw[name], new)
    assert merge_duplicate_people(spark, root, store_dir).isEmpty()
