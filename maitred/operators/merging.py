"""Merging person records that describe the same human.

``members`` (person_id, cluster_id) says which records belong together.  Every table that
names people gets the cluster's id in their place, and tables with one row per person keep
one row per cluster: of each column the first filled value, in order of the old ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_filled(column: str):
    """The value of the smallest person_id whose value is neither NULL nor empty."""
    value = F.col(column)
    return (F.min(F.when(value != "", F.struct(F.col("person_id"), value.alias("value"))))
            .getField("value").alias(column))


def merged_rows(table: DataFrame, members: DataFrame) -> DataFrame:
    """One row for each cluster that ``table`` (person_id and text columns) names."""
    columns = [c for c in table.columns if c != "person_id"]
    return (table.join(members, "person_id").groupBy("cluster_id")
            .agg(*[first_filled(c) for c in columns])
            .withColumnRenamed("cluster_id", "person_id"))


def merge_people(table: DataFrame, members: DataFrame) -> DataFrame:
    """``table`` with one row per merged person; other rows stay as they are."""
    return (table.join(members, "person_id", "left_anti")
            .unionByName(merged_rows(table, members)))


def rename_people(table: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """``table`` with the ids in ``column`` replaced by those of their clusters."""
    renamed = members.select(F.col("person_id").alias(column), "cluster_id")
    return (table.join(renamed, column, "left")
            .withColumn(column, F.coalesce("cluster_id", column)).select(*table.columns))


def mentions(table: DataFrame, column: str, members: DataFrame, name: str) -> DataFrame:
    """(cluster_id, ``name``): messages in which ``column`` names any member.  Messages are
    counted per id first, so a busy account is one row in the join."""
    counts = (table.select("seq", F.col(column).alias("person_id")).distinct()
              .groupBy("person_id").count())
    return counts.join(members, "person_id").groupBy("cluster_id").agg(F.sum("count").alias(name))
