"""Registering staff and guests from sign-up requests.

Registration never updates a stored row and is not atomic: for each request
the person step runs first (insert the person if the id is new and the
details are valid), then, unless the person step failed, the role step
(insert the staff or guest row if the person does not have that role yet).
A failed role step leaves an inserted person in place.

In a batch this becomes two "first valid request wins" picks: the person
winner of an id is its valid request with the lowest seq, and the role
winner of (id, role) is the lowest seq with a valid role field among the
requests made once the person exists.  Both picks are grouped minimums that
combine on the map side, so no request group is collected anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maitred.functions import char_len, person_id_ok
from maitred.session import work_root
from maitred.sources import blanks_to_null, messages

ROLES = {"employee": "position", "customer": "loyalty_tier"}


def _fits(column: str, bound: int):
    return F.col(column).isNull() | (char_len(F.col(column)) <= F.lit(bound))


def register(signup: DataFrame, person: DataFrame, staff: DataFrame,
             guest: DataFrame) -> dict[str, DataFrame]:
    """Decide every sign-up message.

    Returns ``outcomes`` (seq, step, person_id, status, role) and the rows to add:
    ``new_person``, ``new_staff`` and ``new_guest``.
    """
    requests = blanks_to_null(messages(signup))
    good_role = F.col("role").isin(*ROLES)
    bad = requests.where(~good_role | F.col("role").isNull()).select(
        "seq", F.lit("role").alias("step"), "person_id", F.lit("error").alias("status"), "role")

    req = requests.where(good_role)
    asked = req.select("person_id").distinct()
    # Stored rows matter only for the ids the requests name.
    known = (person.select("person_id").join(asked, "person_id", "left_semi").distinct()
             .withColumn("_stored", F.lit(True)))
    req = req.join(known, "person_id", "left")
    valid_person = (F.coalesce(person_id_ok(F.col("person_id")), F.lit(False))
                    & _fits("name", 20) & _fits("tel", 15) & _fits("email", 50))
    winners = (req.where(F.col("_stored").isNull() & valid_person)
               .groupBy("person_id").agg(F.min("seq").alias("_person_seq")))
    req = req.join(winners, "person_id", "left")
    person_status = (F.when(F.col("_stored").isNotNull(), F.lit("skipped"))
                     .when(F.col("_person_seq").isNull()
                           | (F.col("seq") < F.col("_person_seq")), F.lit("error"))
                     .when(F.col("seq") == F.col("_person_seq"), F.lit("inserted"))
                     .otherwise(F.lit("skipped")))
    req = req.withColumn("_person_status", person_status)

    role_field = F.when(F.col("role") == "employee", F.col("position")) \
        .otherwise(F.col("loyalty_tier"))
    has_role = (staff.select("person_id", F.lit("employee").alias("role"))
                .unionByName(guest.select("person_id", F.lit("customer").alias("role")))
                .join(asked, "person_id", "left_semi")
                .distinct().withColumn("_has_role", F.lit(True)))
    roles = (req.where(F.col("_person_status") != "error")
             .withColumn("_field", role_field)
             .join(has_role, ["person_id", "role"], "left"))
    valid_role = F.col("_field").isNull() | (char_len(F.col("_field")) <= F.lit(20))
    role_winners = (roles.where(F.col("_has_role").isNull() & valid_role)
                    .groupBy("person_id", "role").agg(F.min("seq").alias("_role_seq")))
    roles = roles.join(role_winners, ["person_id", "role"], "left")
    role_status = (F.when(F.col("_has_role").isNotNull(), F.lit("skipped"))
                   .when(F.col("_role_seq").isNull() | (F.col("seq") < F.col("_role_seq")),
                         F.lit("error"))
                   .when(F.col("seq") == F.col("_role_seq"), F.lit("inserted"))
                   .otherwise(F.lit("skipped")))
    roles = roles.select("seq", role_status.alias("_role_status"))
    # One row per request with both outcomes, materialized once for all outputs.
    work_root(signup.sparkSession)
    decided = req.join(roles, "seq", "left").checkpoint()

    outcomes = (decided.select("seq", F.lit("person").alias("step"), "person_id",
                               F.col("_person_status").alias("status"), "role")
                .unionByName(decided.where(F.col("_role_status").isNotNull())
                             .select("seq", F.lit("role").alias("step"), "person_id",
                                     F.col("_role_status").alias("status"), "role"))
                .unionByName(bad))
    new_person = (decided.where(F.col("_person_status") == "inserted")
                  .select("person_id", "name", "tel", "email"))
    inserted_roles = decided.where(F.col("_role_status") == "inserted")
    new_staff = inserted_roles.where(F.col("role") == "employee").select("person_id",
                                                                          "position")
    new_guest = inserted_roles.where(F.col("role") == "customer").select("person_id",
                                                                          "loyalty_tier")
    return {"outcomes": outcomes, "new_person": new_person, "new_staff": new_staff,
            "new_guest": new_guest}


def outcome_messages(outcomes: DataFrame) -> DataFrame:
    """The registration outcomes in words: entry_id (the request's seq), step, message and,
    for errors only, the reason."""
    role, person = (F.coalesce(c, F.lit("")) for c in ("role", "person_id"))
    known_role = role.isin("employee", "customer")
    entity = F.when(F.col("step") == "person", "Person").otherwise(F.initcap(role))
    message = (F.when(F.col("status") == "error", F.concat(F.lit("Error inserting "), role))
               .when(F.col("status") == "inserted",
                     F.concat(F.lit("Inserted "), entity, F.lit(": "), person))
               .otherwise(F.concat(F.lit("Skipped "), entity, F.lit(" (already exists): "),
                                   person)))
    reason = (F.when(~known_role, "the role is neither employee nor customer")
              .when(F.col("step") == "person",
                    "the id is malformed, or the name, phone or e-mail is too long")
              .otherwise("the position or loyalty tier is too long"))
    return outcomes.select(F.col("seq").alias("entry_id"), "step", message.alias("message"),
                           F.when(F.col("status") == "error", reason).alias("reason"))
