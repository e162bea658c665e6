"""Exact top-k search by inner product, by narrowing each query's k-th best score.

Every candidate is scored against a block of queries, but only counts leave a task: how many
scores fall into each of a few equal ranges.  Each pass narrows the range that holds a
query's k-th best score until it is one number.  Then only candidates at or above it are
returned, and ties go to the smaller id.  No score list is ever sorted or gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_outliers.llm.words import read
from spark_outliers.operators.io import Workspace
from spark_outliers.session import ship_package

QUERY_BLOCK = 2048
BINS = 64
_ROWS = 1024  # candidates scored at once


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, v`` with whole components floor(scale * x); unusable vectors are left out.

    A vector that is null or holds null, NaN or infinite components takes no part.
    """
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(F.forall("embedding", usable), F.lit(False))).select("vec_id", parts.alias("v"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros, which leaves inner products as they are."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if np.all(sizes == width):
        return flat.reshape(-1, width)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _scores(batches: Iterator[pa.RecordBatch], queries) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(ids, scores)`` of some candidates at a time; a query's own row scores None (minimum)."""
    ids, matrix = queries.value
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            part = batch.slice(at, _ROWS)
            own = part.column("vec_id").to_numpy()
            scores = np.rint(matrix @ _matrix(part.column("v"), matrix.shape[1]).T).astype(np.int64)
            scores[ids[:, None] == own] = np.iinfo(np.int64).min
            yield own, scores


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, query_block: int = QUERY_BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other rows of each query row.

    ``is_query`` selects the queries by ``vec_id``.  They are handled in blocks of about
    ``query_block``, each sent to all tasks.  With fewer than ``k`` candidates all are
    returned.  Scores are exact while they stay below 2**53.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    work = Workspace(spark, "top_k")
    points = work.save(whole_vectors(vectors), "vectors")
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    facts = points.agg(F.max(F.size("v")).alias("width"), F.max(norm).alias("norm"), F.count(F.when(is_query, 1)).alias("queries")).first()
    width, blocks = facts["width"] or 0, max(1, -(-facts["queries"] // query_block))
    found = []
    for block in range(blocks):
        rows = points.where(is_query & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).dropDuplicates(["vec_id"]).orderBy("vec_id").toArrow().combine_chunks()
        ids = rows.column("vec_id").to_numpy()
        matrix = _matrix(rows.column("v").combine_chunks(), width) if len(ids) else np.zeros((0, width))
        queries = spark.sparkContext.broadcast((ids, matrix))
        bound = np.ceil(np.linalg.norm(matrix, axis=1) * (facts["norm"] or 0)).astype(np.int64) + 1
        least = _kth_scores(points, queries, -bound, bound + 1, k)
        found.append(_at_least(points, queries, least, k))
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _kth_scores(points: DataFrame, queries, low: np.ndarray, high: np.ndarray, k: int) -> np.ndarray:
    """Each query's k-th best score, known to lie in ``[low, high)`` if there is one."""
    above = np.zeros(len(low), np.int64)
    while np.any(high - low > 1):
        step = -(-(high - low) // BINS)

        def count(batches: Iterator[pa.RecordBatch], low=low, high=high, step=step) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(low), BINS), np.int64)
            for _, scores in _scores(batches, queries):
                query, row = np.nonzero((scores >= low[:, None]) & (scores < high[:, None]))
                cell = query * BINS + (scores[query, row] - low[query]) // step[query]
                total += np.bincount(cell, minlength=total.size).reshape(total.shape)
            query, cell = np.nonzero(total)
            yield pa.RecordBatch.from_pydict({"query": query, "bin": cell, "n": total[query, cell]})

        counts = points.mapInArrow(count, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros((len(low), BINS), np.int64)
        total[counts["query"].to_numpy(), counts["bin"].to_numpy()] = counts["n"].to_numpy()
        # Best range first: the one in which the count from above reaches k.
        reached = above[:, None] + np.cumsum(total[:, ::-1], axis=1)
        place = np.where(reached[:, -1] >= k, np.argmax(reached >= k, axis=1), BINS - 1)
        above = reached[np.arange(len(low)), place] - total[:, ::-1][np.arange(len(low)), place]
        low = low + (BINS - 1 - place) * step
        high = np.minimum(high, low + step)
    return low


def _at_least(points: DataFrame, queries, least: np.ndarray, k: int) -> DataFrame:
    """Candidates that score at least ``least``; of many ties a task returns only the first k."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((3, 0), np.int64)
        for own, scores in _scores(batches, queries):
            query, row = np.nonzero((scores >= least[:, None]) & (scores != np.iinfo(np.int64).min))
            kept = np.hstack([kept, [query, own[row], scores[query, row]]])
            kept = kept[:, np.lexsort((kept[1], -kept[2], kept[0]))]
            first = np.searchsorted(kept[0], kept[0])
            kept = kept[:, np.arange(kept.shape[1]) - first < k]
        yield pa.RecordBatch.from_pydict({"query_id": queries.value[0][kept[0]], "vec_id": kept[1], "score": kept[2]})

    return points.mapInArrow(select, "query_id long, vec_id long, score long")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors most like every fiftieth vector."""
    return top_k(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
