"""Integrity checks over the whole database, as table-wide Spark jobs.

Parquet tables enforce no key, reference or CHECK rule, so each rule is a job
that returns the violating values as rows: grouped counts for keys, anti
joins for references, filters for shapes and bounds.  Every job reads only
the columns it tests, and the grouped counts combine on the map side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maitred.functions import char_len, person_id_ok
from maitred.schema import LENGTH_BOUNDS, PRIMARY_KEYS, REFERENCES


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_text(columns: tuple[str, ...]) -> Column:
    """A key as text, parts joined by '|'; NULL when any part is NULL."""
    parts = [F.col(c).cast("string") for c in columns]
    if len(parts) == 1:
        return parts[0]
    any_null = reduce(lambda a, b: a | b, [p.isNull() for p in parts])
    return F.when(~any_null, F.concat_ws("|", *parts))


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values that are NULL or held by two or more rows, per table.

    Rows count as given, so an exact copy of a row makes its key a duplicate."""
    frames = []
    for name, key in PRIMARY_KEYS.items():
        counts = (tables[name].select(key_text(key).alias("key_value"))
                  .groupBy("key_value").agg(F.count(F.lit(1)).alias("row_count")))
        frames.append(
            counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1))
            .select(F.lit(name).alias("table_name"), "key_value",
                    F.when(F.col("key_value").isNull(), F.lit("null_key"))
                    .otherwise(F.lit("duplicate_key")).alias("violation"),
                    F.col("row_count").cast("bigint")))
    return union_all(frames)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Reference values that match no row of the referred table (NULL passes)."""
    frames = []
    for ref in REFERENCES:
        child = tables[ref.table].select(F.col(ref.column).alias("_v")) \
            .where(F.col("_v").isNotNull())
        parent = tables[ref.parent].select(F.col(ref.parent_column).alias("_v")) \
            .where(F.col("_v").isNotNull()).distinct()
        # Counted before the join, so a frequent value is one row in it.
        counts = child.groupBy("_v").agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(counts.join(parent, "_v", "left_anti")
                      .select(F.lit(ref.name).alias("reference"),
                              F.col("_v").cast("string").alias("missing_value"),
                              F.col("row_count").cast("bigint")))
    return union_all(frames)


def check_not_null(tab_order: DataFrame, order_item: DataFrame) -> DataFrame:
    """Order messages without a tab and line messages without a quantity."""
    orders = (tab_order.where(F.col("tab_id").isNull()).select("seq").distinct()
              .select(F.lit("tab_order").alias("table_name"), "seq",
                      F.lit("tab_id").alias("column_name")))
    lines = (order_item.where(F.col("quantity").isNull()).select("seq").distinct()
             .select(F.lit("order_item").alias("table_name"), "seq",
                     F.lit("quantity").alias("column_name")))
    return orders.unionByName(lines)


def check_person_id(person: DataFrame) -> DataFrame:
    """Person ids without the shape of six ASCII digits, a slash, four digits."""
    return person.where(~F.coalesce(person_id_ok(F.col("person_id")), F.lit(False))) \
        .select("person_id")


def venue_problem() -> Column:
    both = F.col("table_id").isNotNull() & F.col("lounge_id").isNotNull()
    neither = F.col("table_id").isNull() & F.col("lounge_id").isNull()
    return F.when(both, F.lit("both")).when(neither, F.lit("neither"))


def check_single_venue(tab: DataFrame, reservation: DataFrame) -> DataFrame:
    """Tabs and booking request messages naming both venues or neither."""
    tabs = (tab.select(F.lit("tab").alias("table_name"), F.col("tab_id").alias("row_id"),
                       venue_problem().alias("problem"))
            .where(F.col("problem").isNotNull()))
    requests = (reservation.select("seq", "table_id", "lounge_id")
                .where(venue_problem().isNotNull()).distinct()
                .select(F.lit("reservation").alias("table_name"), F.col("seq").alias("row_id"),
                        venue_problem().alias("problem")))
    return tabs.unionByName(requests)


_ROW_KEYS = {"person": "person_id", "guest": "person_id", "staff": "person_id",
             "lounge": "lounge_id", "product": "product_id", "order_item": "seq"}


def check_type_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    """Text values longer (in code points) than their declared length."""
    frames = []
    for name, bounds in LENGTH_BOUNDS.items():
        df = tables[name]
        for column, bound in bounds.items():
            over = df.where(char_len(F.col(column)) > F.lit(bound))
            if name == "order_item":
                over = over.select("seq", column).distinct()
            frames.append(over.select(
                F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(_ROW_KEYS[name]).cast("string").alias("row_key"),
                char_len(F.col(column)).cast("bigint").alias("length")))
    return union_all(frames)


def first_rule(conditions: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition holds, else NULL."""
    expr = None
    for name, cond in reversed(conditions):
        expr = (F.when(cond, F.lit(name)) if expr is None
                else F.when(cond, F.lit(name)).otherwise(expr))
    return expr

