"""Url policy, source mixing and exact search on small tables made up here."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from qtally.llm import exact_search, source_mix, url_policy
from qtally.llm.url_policy import Rule

RULES = [Rule("net", "/", False), Rule("b.net", "/en/", True), Rule("org", "/fr/", True)]
PAGES = [
    (1, "http://a.xyz/1#x", '<link href="http://b.net/q" rel=canonical>', "block"),  # an alias of a blocked page
    (2, "https://A.xyz/1", None, "block"),
    (3, "http://c.xyz/d/2", '<META http-equiv="refresh" content="0; url=//a.xyz/1">', "block"),
    (4, "http://k.org/fr/1", '<link rel="canonical" href="http://z.net/">', "allow"),  # its own rule allows it
    (5, "http://y.org/de/1", '<link rel="canonical" href="http://z.net/">', "allow"),  # an alias of an allowed page
    (6, "http://www.b.net/en/1?x", '<link rel="stylesheet" href="http://z.net/">', "allow"),
    # attributes on lines of their own, the address first
    (10, "http://e.xyz/1", '<link\n  href="http://b.net/q"\n  rel="canonical"\n>', "block"),
    (11, "http://e.xyz/2", '<meta\n  content="0; url=http://b.net/q"\n  http-equiv="refresh">', "block"),
    (7, "http://notnet/", "", "allow"), (8, "http://b.net", "", "allow"), (9, None, None, "allow"), (None, "no url", '<link rel="canonical" href="/x">', "allow"),
]


def test_block_decisions_reach_aliases(spark):
    pages = spark.createDataFrame([p[:3] for p in PAGES] * 2, "page_id long, url string, html string")
    rows = url_policy.judge_pages(pages, RULES, url_policy.page_links(pages)).collect()
    assert len(rows) == 2 * len(PAGES)
    assert {r["page_id"]: r["verdict"] for r in rows} == {p[0]: p[3] for p in PAGES}
    assert {r["page_id"]: r["rule"] for r in rows if r["rule"]} == {4: "org/fr/", 6: "b.net/en/"}
    assert url_policy.judge_pages(pages.limit(0), RULES, url_policy.page_links(pages.limit(0))).count() == 0


def test_mix_comes_near_the_targets(spark, medium):
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet"))
    docs = docs.withColumn("source", F.when(F.col("source").isin("src1", "src2"), None).when(F.col("doc_id") % 9 > 0, "big").otherwise(F.col("source")))
    mixed = source_mix.mix(docs, source_mix.alternating_weights(docs))
    rows = mixed.groupBy("source", "source_size", "target").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("size").alias("most"), F.max("copies").alias("copies")).orderBy(F.asc_nulls_last("source")).collect()
    total = sum(r["source_size"] for r in rows)
    # the rule in words: share by weight, stop at three times the size, share out the rest again
    weights, targets, left, over = {i: (5, 2, 1)[i % 3] for i in range(len(rows))}, {}, total, True
    while over:
        share = left / sum(w for i, w in weights.items() if i not in targets)
        over = [i for i, w in weights.items() if i not in targets and w * share > 3 * rows[i]["source_size"]]
        targets |= {i: 3 * rows[i]["source_size"] for i in over}
        left = total - sum(targets.values())
    for i, r in enumerate(rows):
        assert abs(r["target"] - targets.get(i, weights[i] * share)) < 1e-6 * total
        assert abs(r["taken"] - r["target"]) <= 2 * r["most"] and r["copies"] <= 3
    assert sorted(map(str, mixed.collect())) == sorted(map(str, source_mix.mix(docs, source_mix.alternating_weights(docs)).collect()))
    assert source_mix.mixed_documents(docs, source_mix.alternating_weights(docs)).count() == mixed.agg(F.sum("copies")).first()[0]
    assert source_mix.mix(docs.limit(0), source_mix.alternating_weights(docs.limit(0))).count() == 0


def test_search_matches_brute_force_with_many_ties(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-2, 3, 3).astype(float).tolist()) for i in range(300)]
    vectors = spark.createDataFrame(rows + [(None, [1.0] * 3), (900, None), (901, [1.0, None, 2.0]), (902, [1.0, float("nan"), 2.0])],
                                    "vec_id long, vector array<double>").repartition(4)
    for k, n in ((20, 300), (20, 12)):
        expected = []
        for q, vector in rows[:n:20]:
            best = sorted((-int(np.dot(vector, other)), i) for i, other in rows[:n] if i != q)[:k]
            expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
        some = vectors.where(f"vec_id < {n} or vec_id is null or vec_id >= 900")
        assert sorted(map(tuple, exact_search.top_k(some, some.where("vec_id % 20 = 0"), k).collect())) == expected
    assert exact_search.top_k(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_vectors_of_several_lengths_are_refused(spark):
    vectors = spark.createDataFrame([(1, [1.0] * 3), (2, [1.0] * 5), (20, [1.0] * 4)], "vec_id long, vector array<double>")
    with pytest.raises(ValueError, match="one length"):
        exact_search.top_k(vectors, vectors.where("vec_id = 20"), 2)
