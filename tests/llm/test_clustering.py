"""Clusters against a plain loop over the same vectors."""

import hashlib
import math
import random

import pytest

from qtally.llm import clustering, queries


def plain_clusters(rows: list, k: int, rounds: int, seed: str) -> list:
    start = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [list(v) for _, v in start]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((distance(v, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in rows:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(column) // len(m) for column in zip(*m)] if m else c for c, m in zip(centroids, members)]
    found = [(i, *reversed(nearest(v))) for i, v in rows]
    total = lambda cluster=None: sum(d for _, c, d in found if cluster in (None, c))
    name = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    return sorted((i, c, d, total(c), total(), name(c)) for i, c, d in found)


def test_clusters_equal_a_plain_loop(spark, tmp_path):
    rng = random.Random(2)
    middles = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.4) for x in rng.choice(middles)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(20)] + [rows[7], (7, [0.0] * 64)]
    odd = [(400, None), (401, [0.5] * 63), (402, [0.5] * 63 + [None]), (403, [math.nan] * 64), (404, [math.inf] + [0.0] * 63), (405, [])]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4).write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    assert sorted(map(tuple, queries.vector_clusters(spark, str(tmp_path)).collect())) == plain_clusters(whole, 8, 10, "3:")


@pytest.mark.parametrize("rounds", [0, 1, 30])
def test_few_and_equal_vectors(spark, rounds):
    """Equal vectors leave centroids without members, which stay where they are."""
    for rows in ([(1, [3, -4])], [(i, [1, 1]) for i in range(9)], [(i, [i // 3, -i]) for i in range(40)]):
        vectors = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, vector array<long>, cluster string")
        assert sorted(map(tuple, clustering.cluster_vectors(vectors, 4, rounds).collect())) == plain_clusters(rows, 4, rounds, "")


def test_empty_table_and_vectors_beyond_the_bound(spark):
    shape = "vec_id long, vector array<long>"
    assert clustering.cluster_vectors(spark.createDataFrame([], shape)).collect() == []
    with pytest.raises(Exception, match="numbers below"):
        clustering.cluster_vectors(spark.createDataFrame([(1, [1, 2**24]), (2, [1, 1])], shape))
