"""Connected components of links between documents."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maitred.session import run_folder


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component): the smallest doc_id that each linked document reaches.

    ``links`` holds pairs (a, b).  Every document takes the smallest label among
    its own and its neighbours' and passes it on to the document that its old label
    names; then it takes the label of its label, until nothing changes.  So whole groups
    join at once, and long chains settle in few rounds.  A document with very many
    neighbours is reduced by partial minimums.

    Labels are written as files, in turn to two folders.  A checkpoint would keep Spark's
    size estimate, which a join multiplies: its digits would double with each round, until
    the driver could not hold them.
    """
    spark = links.sparkSession
    folder, rounds = run_folder(spark, "components"), count()

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("doc_id"))
                    .agg(F.least(F.col("doc_id"), F.min("b")).alias("label")), "start")
    while True:
        near = (both.join(labels, both.b == labels.doc_id)
                .groupBy("a").agg(F.min("label").alias("near")))
        spread = (labels.join(near, labels.doc_id == near.a)
                  .select("doc_id", "label", F.least("label", "near").alias("new")))
        passed = spread.groupBy(F.col("label").alias("doc_id")).agg(F.min("new").alias("passed"))
        spread = (spread.join(passed, "doc_id", "left")
                  .select("doc_id", "label", F.least("new", "passed").alias("new")))
        hops = labels.select(F.col("doc_id").alias("new"), F.col("label").alias("hop"))
        labels = stored(spread.join(hops, "new", "left").select(
            "doc_id", F.least("new", F.coalesce("hop", "new")).alias("label"),
            (F.least("new", F.coalesce("hop", "new")) < F.col("label")).alias("moved")),
            f"labels{next(rounds) % 2}")
        if labels.where("moved").isEmpty():
            return labels.select("doc_id", F.col("label").alias("component"))
        labels = labels.drop("moved")
