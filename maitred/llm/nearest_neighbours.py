"""The nearest vectors to many query vectors, by inner product.

Vectors are dealt over shards by a hash.  Each shard is one small-world graph
(``small_world``) built in one task, which then reads the queries as a stream and returns its
nearest vectors; the shards' answers are merged.  The graphs name candidates, and their
scores are computed from the original vectors in double precision.

Equal vectors are one node that stands for their smallest ids, as many as a query can return,
so thousands of copies neither crowd a graph nor hide other vectors.

Vectors that are null, zero or empty or that hold null or infinite components or NaN take no
part, nor do rows without an id.  If vectors differ in length, those of the most frequent
length (the greater, if two are as frequent) are compared.  Of several vectors under one id the smallest counts.  Every query gets
all other vectors if there are no more than it asks for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maitred.llm.small_world import SmallWorld
from maitred.session import materialize

NEAREST = 20
QUERY_STEP = 20
#: Most distinct vectors in a graph, and fewest if that leaves cores idle.
SHARD_ROWS = 10_000
LEAST_ROWS = 1_000
BATCH_QUERIES = 1024


def usable_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, embedding) of vectors that can be compared, one for each id."""
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < np.inf))
    kept = (rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
            .where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    kept = materialize(kept)
    sizes = kept.groupBy(F.size("embedding").alias("size")).count()
    most = sizes.agg(F.max_by("size", F.struct("count", "size"))).first()[0]
    return kept.where(F.size("embedding") == F.lit(most))


def distinct_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """(embedding, ids): each distinct vector with its ``count`` smallest ids."""
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (vectors.withColumn("place", place).where(F.col("place") <= count)
            .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return np.asarray(column.flatten()).reshape(len(column), -1)


def shard_answers(graph: SmallWorld, stored: np.ndarray, first_id: np.ndarray, ids: pa.Array,
                  queries: pa.RecordBatch, count: int) -> pa.RecordBatch:
    """For each query the ``count`` nearest distinct vectors found, with score and ids; equal
    scores go by the smallest id."""
    asked = matrix(queries.column("embedding")).astype(float)
    found, real = graph.nearest(asked)
    row, place = np.nonzero(real)
    node = found[row, place]
    score = np.einsum("nd,nd->n", asked[row], stored[node].astype(float))
    order = np.lexsort((first_id[node], -score, row))
    row, node, score = row[order], node[order], score[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    row, node, score = (x[rank < count] for x in (row, node, score))
    return pa.RecordBatch.from_arrays(
        [queries.column("vec_id").take(pa.array(row)), pa.array(score), ids.take(pa.array(node))],
        ["query_id", "score", "ids"])


def search_shards(rows: DataFrame, count: int) -> DataFrame:
    """Answers of each shard of ``rows``: its vectors (with ids), then queries (without)."""

    def run(batches):
        shard, held, graph = None, [], None
        for batch in batches:
            shards = np.asarray(batch.column("shard"))
            asks = np.asarray(batch.column("ids").is_null())
            change = np.flatnonzero((np.diff(shards) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for a, b in zip([0, *change], [*change, batch.num_rows]):
                part = batch.slice(a, b - a)
                if shards[a] != shard:
                    shard, held, graph = shards[a], [], None
                if not asks[a]:
                    held.append(part)
                    continue
                if graph is None and held:
                    table = pa.Table.from_batches(held).combine_chunks()
                    stored, ids = matrix(table["embedding"].chunk(0)), table["ids"].chunk(0)
                    first_id = np.asarray(ids.flatten())[np.asarray(ids.offsets)[:-1]
                                                         - ids.offsets[0].as_py()]
                    graph, held = SmallWorld(stored), []
                for k in range(0, part.num_rows if graph else 0, BATCH_QUERIES):
                    yield shard_answers(graph, stored, first_id, ids,
                                        part.slice(k, BATCH_QUERIES), count)

    return rows.mapInArrow(run, "query_id bigint, score double, ids array<bigint>")


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = NEAREST) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``count`` nearest other vectors found
    for each row of ``vectors`` (vec_id, embedding) that ``is_query`` picks; equal scores go
    by vec_id."""
    usable = usable_vectors(vectors)
    stored = materialize(distinct_vectors(usable, count + 1))
    size, cores = stored.count(), vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(1, -(-size // SHARD_ROWS), min(cores, size // LEAST_ROWS))
    own = F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    rows = (stored.select(own.alias("shard"), F.lit(None).cast("bigint").alias("vec_id"), "ids",
                          "embedding")
            .union(usable.where(is_query).select(every.alias("shard"), "vec_id",
                                                 F.lit(None).cast("array<bigint>"), "embedding")))
    # More partitions than shards, so that few shards meet in one.
    rows = (rows.repartition(8 * shards, "shard")
            .sortWithinPartitions("shard", F.col("ids").isNull(), "ids", "vec_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (search_shards(rows, count + 1)
            .select("query_id", F.explode("ids").alias("vec_id"), "score")
            .where(F.col("vec_id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one (ids divisible by 20)."""
    return nearest_vectors(spark.read.parquet(f"{root}/embeddings.parquet"),
                           F.col("vec_id") % QUERY_STEP == 0)
