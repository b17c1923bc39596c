"""Mixing sources to target weights by hierarchical budgets.

Sources form a tree, such as domain, language, source.  A token budget is split
from the root down by the weights of siblings.  A node cannot take more than its
documents hold over the allowed epochs; what one cannot take goes to its siblings
first, and only what all of them cannot take reaches the siblings of their
parent.  Each leaf then reads its documents in a seeded order, anew for each
epoch, and takes the longest prefix within its budget.

All steps are DataFrame expressions.  A leaf's order is cut into 4,096 ranges of
hashes, so a leaf of any size is summed by many tasks.  Null names of tree
columns count as the empty name, null texts as no tokens.  Documents with equal
doc_id are taken or left together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maitred.session import materialize

LEVELS = ("domain", "lang", "source")
#: Weights among siblings; names that are not listed have the weight 1.
WEIGHTS = {"domain": {"crawl": 2.0, "collections": 3.0},
           "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}, "source": {}}
BROADCAST_LEAVES = 10_000


def n_tokens(text: Column) -> Column:
    """Words of a text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_domain(source: Column) -> Column:
    """The open crawl arrives under one source name, all else is a collection."""
    return F.when(source == "src0", "crawl").otherwise("collections")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping],
                 share: float, epochs: int) -> DataFrame:
    """Per leaf the number of whole ``epochs`` it takes and the tokens ``rest`` of one more.

    ``leaves`` has the tokens of each leaf.  Among siblings in the order of capacity
    per weight, the common rate of tokens per weight is the largest that any of them
    would get if all before it were filled."""
    budget = leaves.agg(F.floor(F.sum("tokens") * F.lit(share)).cast("double").alias("given"))
    full = leaves.withColumn("room", F.col("tokens") * F.lit(float(epochs)))
    nodes = None
    for depth, level in enumerate(levels, 1):
        path, parent = list(levels[:depth]), list(levels[:depth - 1])
        named = weights.get(level, {})
        weight = F.coalesce(*[F.when(F.col(level) == k, F.lit(float(w))) for k, w in named.items()],
                            F.lit(1.0))
        below = (full.groupBy(*path).agg(F.sum("room").alias("room"))
                 .withColumn("weight", F.greatest(weight, F.lit(1e-9))))
        below = below.join(nodes, parent) if parent else below.crossJoin(F.broadcast(budget))
        siblings = Window.partitionBy(*(parent or [F.lit(0)]))
        order = siblings.orderBy(F.col("room") / F.col("weight"), level)
        filled = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0.0))
        left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = (below.withColumn("rate", (F.col("given") - filled) / left)
                 .select(*path, F.least("room", F.col("weight") * F.max("rate").over(siblings))
                         .alias("given")))
    taken = F.floor(F.greatest("given", F.lit(0.0)) + F.lit(1e-6)).cast("bigint")
    whole = F.coalesce(F.floor(taken / F.nullif("tokens", F.lit(0))), F.lit(0)).cast("int")
    return leaves.join(nodes, list(levels)).select(
        *levels, whole.alias("epochs"), (taken - whole * F.col("tokens")).alias("rest"))


def choose_documents(docs: DataFrame, levels: Sequence[str] = LEVELS,
                     weights: Mapping[str, Mapping] = WEIGHTS, share: float = 0.5,
                     epochs: int = 2, seed: int = 17) -> DataFrame:
    """The documents to train on: doc_id, the tree columns, tokens and copies.

    The budget is ``share`` of all tokens; a document is read at most ``epochs`` times."""
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in levels]
    counted = materialize(docs.select("doc_id", *names, n_tokens(F.col("text")).alias("tokens")))
    leaves = materialize(counted.groupBy(*levels).agg(F.sum("tokens").alias("tokens")))
    budgets = materialize(leaf_budgets(leaves, levels, weights, share, epochs))
    small = budgets.count() <= BROADCAST_LEAVES
    place = F.xxhash64(F.lit(seed), "epochs", "doc_id")
    ordered = (counted.join(F.broadcast(budgets) if small else budgets, list(levels))
               .withColumn("place", place)
               .withColumn("range", F.shiftrightunsigned("place", 52)))
    group = [*levels, "range"]
    before = (Window.partitionBy(*levels).orderBy("range")
              .rowsBetween(Window.unboundedPreceding, -1))
    sums = ordered.groupBy(*group).agg(F.sum("tokens").alias("sum")).select(
        *group, F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("before"))
    reached = F.sum("tokens").over(Window.partitionBy(*group).orderBy("place")) + F.col("before")
    return (ordered.join(sums, group)
            .withColumn("copies", F.col("epochs") + (reached <= F.col("rest")).cast("int"))
            .where("copies > 0").select("doc_id", *levels, "tokens", "copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The chosen documents with all their columns, each as often as it is to be read."""
    chosen = (choose_documents(docs, **options).groupBy("doc_id")
              .agg(F.max("copies").alias("copies")).alias("chosen"))
    rows = docs.select("doc_id", F.struct("*").alias("row")).alias("docs")
    return (rows.join(chosen, F.col("docs.doc_id").eqNullSafe(F.col("chosen.doc_id")))
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """A mixture of half the tokens of all documents, by WEIGHTS."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return choose_documents(docs.withColumn("domain", source_domain(F.col("source"))))
