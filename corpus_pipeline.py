"""From raw documents to sharded training data.

Each stage takes (spark, docs, folder with the other tables) and returns the documents
it keeps, with their columns; the last adds each document's shard.  ``run`` writes every
stage's result to the session's shared work folder and reads it back for the next, so a
lost executor never repeats earlier stages.

Null texts count as empty: the quality rules reject them.  Rows equal in doc_id and text are
one document and stay or go together, as do rows with one doc_id in the source mixture.
Tables without rows give results without rows.  Further columns of documents, whatever their
names, are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maitred.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from maitred.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, learned from the labels."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return quality_rules.keep_good_documents(docs, quality_rules.train_field(docs, labels))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_leaked_documents(
        docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Most of the tokens, by the target weights of domains, languages and sources; each
    document is read at most once."""
    named = docs.select("doc_id", "text", "lang", "source", F.struct("*").alias("row"),
                        mixing.source_domain(F.col("source")).alias("domain"))
    return mixing.mixed_documents(named, share=0.8, epochs=1).select("row.*")


def place_in_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with the shard that each belongs to."""
    return sharding.add_shard(docs)


STAGES = [("quality rules", keep_good), ("near duplicates", drop_copies),
          ("benchmark leaks", drop_leaks), ("source mixture", mix_sources),
          ("shards", place_in_shards)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
