"""Exact search for the k rows with the highest inner product, by histogram selection."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qtally.llm.common import staged

#: Bins of a histogram. The range that holds a k-th value shrinks by this factor a round.
BINS = 256
#: Queries that are scored at once; their vectors are broadcast, so this bounds the size.
QUERY_BLOCK = 8192
#: Scores that a task holds at once.
SCORES = 8_000_000


def usable(vector: Column) -> Column:
    """Neither null nor with a null, infinite or undefined component."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, bad)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _scores(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple]:
    """(row ids, scores with a row per query), a query's own row scored below all others."""
    for batch in batches:
        step = max(1, SCORES // len(ids))
        for i in range(0, len(batch), step):
            part = batch.slice(i, step)
            own = part["vec_id"].to_numpy()
            scores = queries @ _matrix(part["vector"]).T
            order = np.argsort(ids)
            at = order[np.minimum(np.searchsorted(ids, own, sorter=order), len(ids) - 1)]
            same = np.flatnonzero(ids[at] == own)
            scores[at[same], same] = -np.inf
            yield own, scores


def _top_bins(vectors: DataFrame, block, low: np.ndarray, width: np.ndarray, need: np.ndarray) -> DataFrame:
    """(query, bin, n): how many scores fall in each bin of each query's range, scores
    above the range in a bin of their own. A task leaves out the bins below the one where
    its own scores already suffice: the value looked for can't be there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = block.value
        counts, row = np.zeros((len(ids), BINS + 2), np.int64), (np.arange(len(ids)) * (BINS + 2))[:, None]
        for _, scores in _scores(batches, ids, queries):
            scores -= low[:, None]
            scores /= width[:, None]
            # 0: below the range, BINS + 1: above it
            bins = np.clip(np.floor(scores, out=scores), -1, BINS, out=scores).astype(np.int32) + 1
            counts += np.bincount((bins + row).ravel(), minlength=counts.size).reshape(counts.shape)
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        query, where = np.nonzero((counts > 0) & (above < need[:, None]))
        yield pa.record_batch({"query": query, "bin": where - 1, "n": counts[query, where]})

    return vectors.mapInArrow(run, "query long, bin long, n long")


def _kth_scores(vectors: DataFrame, block, k: int, bound: float) -> np.ndarray:
    """Each query's k-th highest score, or less than any score where there are fewer."""
    ids, _ = block.value
    low, high = np.full(len(ids), -bound), np.full(len(ids), bound + 1)
    while (size := (high - low).max()) > 1:
        width = np.full(len(ids), max(1.0, np.ceil(size / BINS)))
        bins = _top_bins(vectors, block, low, width, np.full(len(ids), k)).groupBy("query", "bin").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin")))
        # one row per query of the block comes back
        found = bins.withColumn("seen", above).where(F.col("seen") >= k).groupBy("query").agg(F.max("bin").alias("bin")).toPandas()
        where = np.full(len(ids), -1)
        where[found["query"]] = found["bin"]
        low = np.where(where < 0, -bound, low + where * width)
        high = np.where(where < 0, -bound, low + width)
        low, high = np.minimum(low, high), high
    return low


def _best(vectors: DataFrame, block, kth: np.ndarray, k: int) -> DataFrame:
    """(query_id, vec_id, score) with every score above the k-th, and of those that equal
    it the k smallest ids of each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = block.value
        tied = [np.empty(0, np.int64)] * len(ids)
        for own, scores in _scores(batches, ids, queries):
            query, at = np.nonzero(scores > kth[:, None])
            yield pa.record_batch({"query_id": ids[query], "vec_id": own[at], "score": scores[query, at].astype(np.int64)})
            equal = scores == kth[:, None]
            for q in np.flatnonzero(equal.any(axis=1)):
                tied[q] = np.sort(np.concatenate([tied[q], own[equal[q]]]))[:k]
        n = [len(t) for t in tied]
        yield pa.record_batch({"query_id": np.repeat(ids, n), "vec_id": np.concatenate(tied), "score": np.repeat(kth, n).astype(np.int64)})

    return vectors.mapInArrow(run, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): for every query the k rows of `vectors` with the
    highest inner product, equal scores by smaller id; all rows if there are fewer.

    Both tables have vec_id and vector, an array of whole numbers as doubles, all of one
    length; others raise an error. Scores are exact below 2 ** 53. A query's own row is no candidate. Rows with a
    null id or a vector that is not `usable` take no part; a repeated query id counts once,
    repeated candidates each.

    For each block of queries, all rows are scored and counted in histograms, which are
    refined until they show each query's k-th score; then only what reaches it is kept."""
    good = F.col("vec_id").isNotNull() & usable(F.col("vector"))
    vectors = vectors.where(good).select(F.col("vec_id").cast("long"), "vector")
    queries = staged(queries.where(good).groupBy(F.col("vec_id").cast("long")).agg(F.min("vector").alias("vector")), "queries")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    sizes = [table.agg(F.max(norm), F.min(F.size("vector")), F.max(F.size("vector"))).first() for table in (vectors, queries)]
    if len({length for _, *lengths in sizes for length in lengths if length is not None}) > 1:
        raise ValueError("the vectors are not all of one length")
    bound = (sizes[0][0] or 0.0) * (sizes[1][0] or 0.0)
    n_blocks = -(-queries.count() // QUERY_BLOCK)
    context, found = vectors.sparkSession.sparkContext, []
    for i in range(n_blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == i).orderBy("vec_id").toArrow().combine_chunks()
        if not len(own):
            continue
        block = context.broadcast((own["vec_id"].to_numpy(), _matrix(own["vector"].combine_chunks())))
        found.append(staged(_best(vectors, block, _kth_scores(vectors, block, k, float(np.ceil(bound)) + 1), k), "best"))
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
