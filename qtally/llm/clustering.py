"""Group integer vectors around centroids, with exact arithmetic and the same result on
every run."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from qtally.sinks.tables import remove_own, scratch_location, write_table

#: Components stay below this magnitude, so that every distance and product fits in 64 bits.
LARGEST = 2**24


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _moved(state: DataFrame, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """The state after the centroids moved from `old` to `new`: dots are brought up to date
    by the components that changed, then each vector takes the nearest centroid."""
    change, norms = new - old, (new * new).sum(axis=1)
    changed = [np.flatnonzero(row) for row in change]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, dots = _matrix(batch["vector"], new.shape[1]), _matrix(batch["dots"], len(new)).copy()
            for i, at in enumerate(changed):
                if len(at):
                    dots[:, i] += vectors[:, at] @ change[i, at]
            distances = (vectors * vectors).sum(axis=1)[:, None] - 2 * dots + norms
            nearest = distances.argmin(axis=1)  # the first of equal ones
            offsets = pa.array(np.arange(len(dots) + 1, dtype=np.int32) * len(new))
            yield pa.record_batch({
                "vec_id": batch["vec_id"], "vector": batch["vector"], "dots": pa.ListArray.from_arrays(offsets, dots.ravel()),
                "cluster": nearest.astype(np.int32), "distance": distances[np.arange(len(dots)), nearest]})

    return state.select("vec_id", "vector", "dots").mapInArrow(
        run, "vec_id long, vector array<long>, dots array<long>, cluster int, distance long")


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each cluster's vectors, rounded down; an empty cluster keeps its centroid."""
    k, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            cluster, vectors = batch["cluster"].to_numpy(), _matrix(batch["vector"], width)
            n += np.bincount(cluster, minlength=k)
            for i in np.unique(cluster):
                sums[i] += vectors[cluster == i].sum(axis=0)
        yield pa.record_batch({
            "cluster": np.repeat(np.arange(k), width), "at": np.tile(np.arange(width), k), "sum": sums.ravel(), "n": np.repeat(n, width)})

    parts = state.select("cluster", "vector").mapInArrow(run, "cluster long, at long, sum long, n long")
    means = centroids.copy()
    # as many rows as the centroids have components
    for row in parts.groupBy("cluster", "at").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n")).where("n > 0").collect():
        means[row["cluster"], row["at"]] = row["sum"] // row["n"]
    return means


def first_centroids(vectors: DataFrame, k: int, seed: str) -> list[list[int]]:
    """The k vectors whose ids have the smallest SHA-256 hashes after `seed`, in that order.
    Rows of one id follow by their components; those without an id come last."""
    drawn = F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")).cast("binary"), 256)
    return [row["vector"] for row in vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(k).select("vector").collect()]


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: str = "") -> DataFrame:
    """Assign every row of (vec_id, vector array<long>) to one of k centroids by squared
    Euclidean distance; at equal distance the smaller number wins.

    Returns (vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256). Starts from
    `first_centroids` and moves every centroid `rounds` times to the mean of its vectors,
    rounded down, then assigns once more. Rows that occur twice count twice. With fewer than
    k rows there are as many centroids as rows, and an empty table gives an empty result.
    Vectors must be of one length, without nulls, with components below LARGEST in magnitude;
    others raise an error.

    Each vector keeps its products with all centroids in a table that every round rewrites.
    They change only by the components in which a centroid moved, which become few."""
    spark, shape = vectors.sparkSession, "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    start = first_centroids(vectors, k, seed)
    if not start:
        return spark.createDataFrame([], shape)
    fits = (F.size("vector") == len(start[0])) & F.forall("vector", lambda x: F.abs(x) < LARGEST)
    checked = F.when(fits, F.col("vector")).otherwise(F.raise_error(F.lit(f"a vector is not {len(start[0])} numbers below {LARGEST}")))
    state = vectors.select("vec_id", checked.alias("vector"), F.array_repeat(F.lit(0).cast("long"), len(start)).alias("dots"))
    old, new, written = np.zeros((len(start), len(start[0])), np.int64), np.array(start, np.int64), None
    for left in range(rounds, -1, -1):
        path = scratch_location(spark, "llm/clusters")
        state = write_table(_moved(state, old, new), path)
        if written:
            remove_own(spark, written)
        written, old = path, new
        new = _means(state, old) if left else old
        if (new == old).all():
            break
    inertia = {row["cluster"]: row["sum"] for row in state.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    names = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in old.tolist()]
    clusters = spark.createDataFrame([
        Row(cluster=i, cluster_inertia=total, inertia=sum(inertia.values()), centroid_sha256=names[i]) for i, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.join(F.broadcast(clusters), "cluster").select(*(field.split()[0] for field in shape.split(", ")))
