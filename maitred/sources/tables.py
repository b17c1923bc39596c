"""Typed reads of the operations tables.

Every table is read with its declared schema (``maitred.schema.SCHEMAS``), so
a file with an unexpected column type fails loudly instead of being coerced,
and the Parquet scan prunes columns and receives pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maitred.schema import SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the declared schema of ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def messages(df: DataFrame, *columns: str) -> DataFrame:
    """One row per message.

    Rows sharing ``seq`` are exact copies of one message, so removing repeated
    rows keeps exactly one row per ``seq``; it runs as a hash aggregate over
    the rows' columns with a map-side combine.  Pass the columns a job needs
    (``seq`` is always kept) so that the scan reads only those."""
    if columns:
        df = df.select(*dict.fromkeys(("seq", *columns)))
    return df.distinct()


def blank_to_null(c: Column) -> Column:
    """An empty string means "no value"."""
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Turn the empty strings of every text column into NULL; nothing is trimmed."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text:
        return df
    return df.withColumns({c: blank_to_null(F.col(c)) for c in text})


class Database:
    """The raw tables under one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


# Column defaults of the database; every other omitted column is NULL.
DEFAULTS = {("tab", "total_sum"): "0.00"}


def conform(df: DataFrame, name: str) -> DataFrame:
    """``df`` with exactly the declared columns of ``name``, in order and cast
    to their declared types (ANSI casts fail on values that do not fit)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in SCHEMAS[name].fields])


def apply_defaults(batch: DataFrame, name: str) -> DataFrame:
    """Add the declared columns a batch omits: the column default where one is
    declared, else NULL.  A column that is present keeps its values, NULLs
    included.  The result is conformed to the declared schema."""
    present = set(batch.columns)
    missing = {f.name: F.lit(DEFAULTS.get((name, f.name))).cast(f.dataType)
               for f in SCHEMAS[name].fields if f.name not in present}
    return conform(batch.withColumns(missing) if missing else batch, name)
