"""Loading the raw database: typed reads, rule checks, valid tables and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maitred.operators.loading import quarantine, validate_database
from maitred.plans.common import open_db
from maitred.schema import DATABASE_TABLES, SCHEMAS
from maitred.session import run_folder
from maitred.sources import TableStore


def load_database(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Read the ten raw tables with their declared schemas, reject rows that break
    the rules, and write the valid database plus a quarantine of rejected rows.

    Returns one row per table and rule with the number of rejected messages."""
    db = open_db(spark, root)
    decided = validate_database({name: db.table(name) for name in DATABASE_TABLES})
    store = TableStore(spark, store_root or run_folder(spark, "load_database"))
    tables = {name: df.where(F.col("rule").isNull()).select(*SCHEMAS[name].fieldNames())
              for name, df in decided.items()}
    rejected = quarantine(decided)
    store.commit({**tables, "quarantine": rejected}, label="load_database")
    return (store.read("quarantine").groupBy("table_name", "rule")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rejected_rows")))
