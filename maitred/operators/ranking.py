"""Top-k per group with ties, without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group: list[str], key: str, value: str, k: int,
                    salt_buckets: int = 16) -> DataFrame:
    """Rows whose rank within ``group`` by ``value`` descending is at most ``k``.

    rank = 1 + the number of rows of the group with a strictly larger value,
    so ties at the boundary are all kept.  ``key`` identifies a row within its
    group.  The ranking runs in two rounds: first within ``salt_buckets``
    slices of each group (hashed on ``key``), keeping the local top k, then over
    those candidates only.  The result is exact: a row of the global top k has
    fewer than k strictly larger rows in its own slice, and every row strictly
    larger than it is itself a candidate.  A group with many rows is thus
    ranked by many tasks, and the second round sees at most
    ``salt_buckets * k`` rows (plus ties) per group.
    """
    salted = df.withColumn("_slice", F.pmod(F.xxhash64(F.col(key)), F.lit(salt_buckets)))
    local = Window.partitionBy(*group, "_slice").orderBy(F.col(value).desc())
    candidates = (salted.withColumn("_local_rank", F.rank().over(local))
                  .where(F.col("_local_rank") <= k).drop("_slice", "_local_rank"))
    overall = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return (candidates.withColumn("rank", F.rank().over(overall))
            .where(F.col("rank") <= k))
