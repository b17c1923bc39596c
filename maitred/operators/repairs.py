"""Existing ids that a broken reference may be a typing error for.

Ids one edit apart share a shorter text: the id itself or the id without one of its
characters.  Joining on these texts finds every such pair without comparing each broken
id with each existing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shortened(ids: DataFrame, column: str, prefix: str) -> DataFrame:
    """The ids with each text that an edit may leave: the whole id (place 0), and the id
    without the character at each place."""
    place, letter = f"{prefix}_place", f"{prefix}_letter"
    c = F.col(column)
    return (ids.withColumn(place, F.explode(F.sequence(F.lit(0), F.char_length(c))))
            .withColumn(letter, F.when(F.col(place) > 0, F.substring(c, F.col(place), F.lit(1))))
            .withColumn("_text", F.when(F.col(place) == 0, c).otherwise(F.concat(
                F.substring(c, F.lit(1), F.col(place) - 1),
                F.substring(c, F.col(place) + 1, F.char_length(c))))))


def suggest_repairs(broken: DataFrame, existing: DataFrame) -> DataFrame:
    """Candidates for broken references.

    ``broken`` has reference, missing_value and row_count, ``existing`` has reference and
    candidate.  A candidate is one inserted, removed or replaced character away, or has two
    neighbouring characters swapped.  NULLs and repeated ids add nothing; broken ids without
    candidates have no row."""
    known = existing.where(F.col("candidate").isNotNull()).distinct()
    pairs = shortened(broken, "missing_value", "_b").join(
        shortened(known, "candidate", "_c"), ["reference", "_text"])
    b, c = F.col("_b_place"), F.col("_c_place")
    one_edit = ((b == 0) | (c == 0) | (b == c)
                | ((F.abs(b - c) == 1) & (F.col("_b_letter") == F.col("_c_letter"))))
    found = (pairs.where(one_edit & (F.col("missing_value") != F.col("candidate")))
             .select("reference", "missing_value", "candidate", "row_count").distinct())
    counts = found.groupBy("reference", "missing_value").agg(
        F.count(F.lit(1)).alias("candidates"))
    return found.join(counts, ["reference", "missing_value"]).select(
        "reference", "missing_value", "candidate", "candidates", "row_count")
