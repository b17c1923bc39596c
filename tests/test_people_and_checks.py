"""Registration rules and the shape and bound checks."""

from maitred.operators import checks, people

SIGNUP = ("seq long, person_id string, name string, tel string, email string, role string, "
          "position string, loyalty_tier string")
LONG_NAME = "N" * 21


def run(spark, requests, person=(), staff=(), guest=()):
    done = people.register(
        spark.createDataFrame(requests, SIGNUP),
        spark.createDataFrame(list(person), "person_id string, name string, tel string, "
                                            "email string"),
        spark.createDataFrame(list(staff), "person_id string, position string"),
        spark.createDataFrame(list(guest), "person_id string, loyalty_tier string"))
    outcomes = {(r.seq, r.step): r.status for r in done["outcomes"].collect()}
    return outcomes, done


def test_two_roles_keep_the_first_name(spark):
    # Invented sign-up rows for the test.
    outcomes, done = run(spark, [
        (1, "111111/1111", "Ann", None, None, "employee", "Chef", None),
        (2, "111111/1111", "Other", None, None, "customer", None, "Gold")])
    assert outcomes == {(1, "person"): "inserted", (1, "role"): "inserted",
                        (2, "person"): "skipped", (2, "role"): "inserted"}
    assert [r.name for r in done["new_person"].collect()] == ["Ann"]


def test_bad_person_then_valid_request(spark):
    outcomes, _ = run(spark, [
        (1, "222222/2222", LONG_NAME, None, None, "employee", "Waiter", None),
        (2, "222222/2222", "Bob", None, None, "employee", "Waiter", None)])
    assert outcomes == {(1, "person"): "error", (2, "person"): "inserted",
                        (2, "role"): "inserted"}


def test_bad_role_keeps_the_person(spark):
    outcomes, done = run(spark, [
        (1, "333333/3333", "Cy", None, None, "employee", "P" * 21, None)])
    assert outcomes == {(1, "person"): "inserted", (1, "role"): "error"}
    assert done["new_person"].count() == 1 and done["new_staff"].count() == 0


def test_unknown_role_and_stored_rows(spark):
    outcomes, _ = run(spark, [
        (1, "444444/4444", "Di", None, None, "guest", None, "Gold"),
        (2, "555555/5555", "", None, None, "customer", None, "Gold")],
        person=[("555555/5555", "Ed", None, None)], guest=[("555555/5555", "Silver")])
    assert outcomes == {(1, "role"): "error", (2, "person"): "skipped",
                        (2, "role"): "skipped"}


def test_person_id_shape(spark):
    # Made-up ids: wrong shapes, a trailing newline, other digits, and an impossible date.
    ids = ["12345/67890", "1234567890", "123456/7890\n", " 123456/7890", "١٢٣٤٥٦/7890",
           "999999/0000"]
    person = spark.createDataFrame([(i, None, None, None) for i in ids],
                                   "person_id string, name string, tel string, email string")
    bad = {r.person_id for r in checks.check_person_id(person).collect()}
    assert bad == set(ids) - {"999999/0000"}


def test_type_bounds_count_code_points(spark, data_dir):
    from maitred.plans.checks import check_type_bounds

    rows = check_type_bounds(spark, f"{data_dir}/odd").collect()
    assert rows and all(r.length > 20 or r.column_name in (
        "person_id", "tel", "product_id", "email", "services") for r in rows)


def test_outcome_messages(spark):
    # Made-up requests: a new guest, the same one again, an over-long tier, an unknown role.
    outcomes, done = run(spark, [
        (1, "666666/6666", "Fay", None, None, "customer", None, "Gold"),
        (2, "666666/6666", "Fay", None, None, "customer", None, "Gold"),
        (3, "777777/7777", "Gus", None, None, "customer", None, "G" * 21),
        (4, "888888/8888", "Hal", None, None, "visitor", None, None)])
    log = {(r.entry_id, r.step): (r.message, r.reason is None)
           for r in people.outcome_messages(done["outcomes"]).collect()}
    assert log == {
        (1, "person"): ("Inserted Person: 666666/6666", True),
        (1, "role"): ("Inserted Customer: 666666/6666", True),
        (2, "person"): ("Skipped Person (already exists): 666666/6666", True),
        (2, "role"): ("Skipped Customer (already exists): 666666/6666", True),
        (3, "person"): ("Inserted Person: 777777/7777", True),
        (3, "role"): ("Error inserting customer", False),
        (4, "role"): ("Error inserting visitor", False)}


def test_outcome_log_has_every_step_once(spark, data_dir):
    from maitred.plans import ingest, registry

    root = f"{data_dir}/odd"
    log = registry.outcome_log(spark, root).collect()
    steps = {("signup", r.seq, r.step) for r in registry.register_people(spark, root).collect()}
    purged = {r.tab_id: r.orders_purged for r in ingest.purge_settled_tabs(spark, root).collect()}
    assert len(log) == len(steps) + len(purged)
    assert {(r.source, r.entry_id, r.step) for r in log} == steps | {
        ("settlement", tab, "purge") for tab in purged}
    assert {r.entry_id: int(r.message.rpartition(": ")[2]) for r in log
            if r.source == "settlement"} == purged


def test_identity_chain_settles_quickly(spark):
    from maitred.operators import identity

    # A made-up chain of 200 persons: each shares an e-mail with the next one
    # on even steps and a phone number on odd steps.
    n = 200
    rows = []
    for i in range(n):
        email = f"p{i // 2 * 2}@example.com" if i % 2 == 0 else f"p{(i - 1)}@example.com"
        tel = f"+420 600 {((i + 1) // 2):06d}"
        rows.append((f"{100000 + i:06d}/0000", None, tel, email))
    person = spark.createDataFrame(rows, "person_id string, name string, tel string, "
                                         "email string")
    out = identity.identity_clusters(person).collect()
    assert len(out) == n
    assert {r.cluster_id for r in out} == {"100000/0000"}
    assert {r.cluster_size for r in out} == {n}
