"""Integrity check jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maitred.operators import checks
from maitred.operators.repairs import suggest_repairs
from maitred.plans.common import open_db
from maitred.schema import DATABASE_TABLES, REFERENCES


def _tables(db) -> dict[str, DataFrame]:
    return {name: db.table(name) for name in DATABASE_TABLES}


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values that are NULL or repeated, in the ten database tables."""
    return checks.check_primary_keys(_tables(open_db(spark, root)))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Reference values matching no row of the referred table."""
    return checks.check_foreign_keys(_tables(open_db(spark, root)))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Orders without a tab and order lines without a quantity."""
    db = open_db(spark, root)
    return checks.check_not_null(db.tab_order, db.order_item)


def check_person_id(spark: SparkSession, root: str) -> DataFrame:
    """Person ids without the required shape."""
    return checks.check_person_id(open_db(spark, root).person)


def check_single_venue(spark: SparkSession, root: str) -> DataFrame:
    """Tabs and booking requests naming both venues or neither."""
    db = open_db(spark, root)
    return checks.check_single_venue(db.tab, db.reservation)


def check_type_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Text values longer than their declared column length."""
    return checks.check_type_bounds(_tables(open_db(spark, root)))


def suggest_reference_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Existing person and product ids that each broken reference may be a typing error for."""
    tables = _tables(open_db(spark, root))
    text = [r for r in REFERENCES if r.parent_column in ("person_id", "product_id")]
    broken = checks.check_foreign_keys(tables).where(
        F.col("reference").isin([r.name for r in text]))
    return suggest_repairs(broken, checks.union_all(
        [tables[r.parent].select(F.lit(r.name).alias("reference"),
                                 F.col(r.parent_column).alias("candidate")) for r in text]))
