"""Opening the raw tables for a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maitred.session import prepare
from maitred.sources import Database


def open_db(spark: SparkSession, root: str) -> Database:
    """The raw tables under ``root``, on a session with the required settings."""
    prepare(spark)
    return Database(spark, root)


def join_spread(messages: DataFrame, names: DataFrame, key: str, spread: int = 16) -> DataFrame:
    """Join messages with a unique ``key`` table and drop copies of messages.

    One person can hold a large share of all messages.  Each key's messages are dealt
    over ``spread`` parts by their ``seq`` (copies stay together), and ``names`` is
    repeated once per part, so no task gets a whole key."""
    part = F.pmod(F.xxhash64("seq"), F.lit(spread))
    parts = names.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return (messages.withColumn("_part", part.cast("int")).join(parts, [key, "_part"])
            .distinct().drop("_part"))
