"""Exact top-k inner products by a three-phase uniform threshold.

Vectors are cut into slices of their components, and each slice is a list of its
own: a vector's score is the sum of its slices' scores.

1. Every list gives its highest entries for each query. The exact scores of the
   vectors found there give a score that at least k vectors reach.
2. That score divided by the number of lists is the cutoff: a vector below it in
   every list cannot reach the score. Every list gives all entries from it on.
3. The vectors found are scored exactly with the parts of the other lists.

A vector's slices stay in one task, so the third phase needs no exchange: tasks pass on
only vectors that reach the score, however many entries their lists give.

Equal vectors are searched once, by their smallest ids, so a vector that a third of
all rows repeat costs no more than any other. Queries go in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.common import read_table, stage
from tidepool.session import scratch_path

QUERIES_PER_BLOCK = 4096
_SCORES = 1 << 21  # scores held at a time by a task
_EXACT = float(1 << 53)  # whole numbers up to here are exact in doubles


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null if the vector holds a null or non-finite one."""
    usable = vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``left`` with all rows of ``right``."""
    bound = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if bound < _EXACT:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def _best(query: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` highest scores."""
    order = np.lexsort((-score, query))
    ranked = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def _list_scores(batches: Iterator[pa.RecordBatch], queries: np.ndarray,
                 parts: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows of a batch with their scores for all queries in every list, few enough that these fit."""
    step = max(1, _SCORES // (parts * max(1, len(queries))))
    for batch in batches:
        vectors = _matrix(batch["v"], queries.shape[1])
        for i in range(0, len(vectors), step):
            yield batch.slice(i, step), [_products(queries[:, p::parts], vectors[i:i + step, p::parts]) for p in range(parts)]


def _leading(queries: np.ndarray, parts: int, k: int):
    """Phase one for one block of queries: the ``k`` best exact scores among the highest entries of a task's lists."""
    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64)] * 2
        for rows, lists in _list_scores(batches, queries, parts):
            n = len(rows)
            heads = [np.argpartition(-scores, min(k, n) - 1, axis=1)[:, :k] for scores in lists]
            # A vector that leads several lists counts once.
            query, place = np.divmod(np.unique(np.hstack(heads) + n * np.arange(len(queries))[:, None]), n)
            new = query, sum(scores[query, place] for scores in lists)
            kept = [np.concatenate(c) for c in zip(kept, new, strict=True)]
            best = _best(*kept, k)
            kept = [c[best] for c in kept]
        yield pa.RecordBatch.from_arrays([pa.array(kept[0], pa.int32()), pa.array(kept[1], pa.int64())], ["query", "score"])

    return leading


def _reaching(queries: np.ndarray, parts: int, floor: np.ndarray):
    """Phases two and three: of all entries whose score times ``parts`` reaches the query's ``floor``,
    the vectors whose exact score reaches it."""
    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutoff = -(-floor // parts)
        for rows, lists in _list_scores(batches, queries, parts):
            query, place = np.nonzero(np.logical_or.reduce([scores >= cutoff[:, None] for scores in lists]))
            score = sum(scores[query, place] for scores in lists)
            reached = score >= floor[query]
            found = rows.select(["vector", "first_id"]).take(pa.array(place[reached]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(query[reached], pa.int32()), *found.columns, pa.array(score[reached], pa.int64())],
                ["query", "vector", "first_id", "score"])

    return reaching


def _top(scored: DataFrame, keys: list[str], order: list[Column], k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return scored.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, parts: int = 2,
                       id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each row that ``is_query`` holds for.

    Scores are whole numbers: products of floor(``scale`` * component). Returns
    query_id, rank, vec_id and score; equal scores rank by smaller id. An id is
    never found for itself, and rows that repeat an id and its vector count once.
    Vectors that are null, empty or hold null or non-finite components take no part;
    neither do rows without an id. All vectors must have one length. Scores must fit
    in 64 bits.
    """
    spark = vectors.sparkSession
    rows = stage(vectors.select(F.col(id_col).cast("long").alias("id"), whole_numbers(F.col(vector_col), scale).alias("v"),
                                F.coalesce(is_query, F.lit(False)).alias("asks"))
                 .filter("id IS NOT NULL AND size(v) > 0"), "vectors")
    width = rows.agg(F.max(F.size("v"))).first()[0]
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    parts = min(parts, width)
    # Of equal vectors only the smallest ids can rank: k, and one more for a query's own.
    named = _top(rows.select("id", "v").distinct(), ["v"], [F.col("id")], k + 1)
    distinct = stage(named.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                     .withColumn("vector", F.monotonically_increasing_id()), "distinct-vectors")
    lists = distinct.select("vector", F.col("ids")[0].alias("first_id"), "v")

    asked = rows.filter("asks").select("v").distinct()
    blocks = -(-asked.count() // QUERIES_PER_BLOCK)
    asked = stage(asked.withColumn("block", F.pmod(F.xxhash64("v"), F.lit(max(1, blocks))))
                  .repartition("block"), "queries")
    output = scratch_path(spark, "top-vectors")
    for block in range(blocks):
        table = asked.filter(F.col("block") == block).select("v").toArrow()
        queries = _matrix(table["v"].combine_chunks(), width)
        floors = (_top(lists.select("v").mapInArrow(_leading(queries, parts, k + 1), "query int, score long"),
                       ["query"], [F.col("score").desc()], k + 1)
                  .groupBy("query").agg(F.min("score").alias("floor"), F.count(F.lit(1)).alias("n")).toArrow())
        floor = np.full(len(queries), np.iinfo(np.int64).min // 2)  # with fewer vectors, all are needed
        enough = floors["n"].to_numpy() > k
        floor[floors["query"].to_numpy()[enough]] = floors["floor"].to_numpy()[enough]
        found = _top(lists.mapInArrow(_reaching(queries, parts, floor), "query int, vector long, first_id long, score long"),
                     ["query"], [F.col("score").desc(), F.col("first_id")], k + 1)
        found = F.broadcast(found).join(distinct.select("vector", "ids"), "vector")  # k + 1 rows for each query of the block
        asked_by = spark.createDataFrame(pa.table({"query": pa.array(range(len(queries)), pa.int32()), "v": table["v"]}))
        (found.select("query", "score", F.explode("ids").alias("vec_id"))
         .groupBy("query").agg(F.collect_list(F.struct("score", "vec_id")).alias("found"))
         .join(asked_by, "query").select("v", "found").write.mode("append").parquet(output))
    if not blocks:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    answers = rows.filter("asks").select(F.col("id").alias("query_id"), "v").distinct().join(spark.read.parquet(output), "v")
    # At most (k + 1) * (k + 1) ids per query: all that can rank.
    return (_top(answers.select("query_id", F.explode("found").alias("f"))
                 .select("query_id", "f.score", "f.vec_id").filter("vec_id != query_id").distinct(),
                 ["query_id"], [F.col("score").desc(), F.col("vec_id")], k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches in ``embeddings`` of every fiftieth vector."""
    return top_inner_products(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)
