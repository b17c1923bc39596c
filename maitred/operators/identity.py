"""Linking person records that probably describe the same human.

Each person gives up to two match keys: the e-mail trimmed and lower-cased,
and the last nine digits of the phone number.  Persons sharing a key are
linked, and clusters are the connected components of these links.

Components are found by label propagation on the person-key graph: every
person starts with its own id as label; each round, every key takes the
smallest label of its persons, every person the smallest label of its keys,
and then the label of its label (a shortcut that halves long chains).
Rounds repeat until no label changes; each round is a few grouped minimums
and joins, checkpointed to cut its lineage.  A key shared
by very many persons is reduced by map-side combined minimums, never
collected, and no pairs of persons are formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maitred.session import materialize, work_root


def email_key(email: Column) -> Column:
    e = F.lower(F.trim(email))
    return F.when(e.isNotNull() & (e != F.lit("")), F.concat(F.lit("e:"), e))


def phone_key(tel: Column) -> Column:
    digits = F.regexp_replace(tel, r"[^0-9]", "")
    return F.when(F.length(digits) >= 9,
                  F.concat(F.lit("t:"), F.substring(digits, -9, 9)))


def shared_keys(keys: DataFrame) -> DataFrame:
    """The rows of (person_id, key) whose key links at least two persons."""
    links = (keys.groupBy("key").agg(F.min("person_id").alias("_low"), F.max("person_id").alias("_high"))
             .where("_low < _high").select("key"))
    return keys.join(links, "key", "left_semi").select("person_id", "key")


def match_keys(person: DataFrame) -> DataFrame:
    """(person_id, key) for every match key of every person."""
    keys = person.select("person_id", F.array(email_key(F.col("email")),
                                               phone_key(F.col("tel"))).alias("_keys"))
    return (keys.select("person_id", F.explode("_keys").alias("key"))
            .where(F.col("key").isNotNull()).distinct())


def connected_labels(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """(person_id, label): the smallest person_id of each connected component
    of the person-key graph, for persons with at least one key.

    Each round spreads the smallest label over shared keys and then lets every
    person take the label of its label (a shortcut along the chain of labels,
    which always stay inside the component), so long chains of linked persons
    settle in a number of rounds that grows with the logarithm of their
    length, not with the length itself."""
    work_root(edges.sparkSession)
    labels = edges.select("person_id").distinct().withColumn("label", F.col("person_id"))
    labels = labels.checkpoint()
    for _ in range(max_rounds):
        key_labels = (edges.join(labels, "person_id")
                      .groupBy("key").agg(F.min("label").alias("key_label")))
        proposed = (edges.join(key_labels, "key")
                    .groupBy("person_id").agg(F.min("key_label").alias("proposed")))
        spread = (labels.join(proposed, "person_id", "left")
                  .select("person_id", "label",
                          F.least(F.col("label"), F.col("proposed")).alias("new")))
        hops = spread.select(F.col("person_id").alias("new"), F.col("new").alias("hop"))
        updated = (spread.join(hops, "new", "left")
                   .select("person_id",
                           F.least(F.col("new"), F.coalesce(F.col("hop"), F.col("new")))
                           .alias("new_label"), "label")
                   .select("person_id", F.col("new_label").alias("label"),
                           (F.col("new_label") < F.col("label")).alias("_changed"))
                   .checkpoint())
        changed = not updated.where(F.col("_changed")).isEmpty()
        labels = updated.select("person_id", "label")
        if not changed:
            return labels
    raise RuntimeError("identity clusters did not settle")


def identity_clusters(person: DataFrame) -> DataFrame:
    """person_id, cluster_id (smallest person_id of the cluster), cluster_size,
    for persons in clusters of two or more."""
    labels = connected_labels(materialize(shared_keys(match_keys(person))))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes.where(F.col("cluster_size") >= 2), "label")
            .select("person_id", F.col("label").alias("cluster_id"),
                    F.col("cluster_size").cast("bigint")))
