"""Jobs without a single exact answer, checked against brute-force exact values: the
distinct counts, quantiles within their error bounds, and the combined tier
refresh against each tier computed on its own."""

import math

import pytest
from pyspark.sql import functions as F

from qtally.operators.audits import queue_lines
from qtally.plans import analytics, tiers, tiers_sql, usage_sql
from qtally.plans.context import Inputs
from qtally.plans.usage import samples
from qtally.sinks.tiers import Tiers
from tests.oracle import bag, duck

SAMPLES_SQL = usage_sql.USAGE_SAMPLES_SQL


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_active_people(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    _, rows = duck(root, f"""
        WITH s AS ({SAMPLES_SQL})
        SELECT cluster, CAST(polled_at AS DATE) AS d, count(*) AS samples,
               count(DISTINCT CASE WHEN rj > 0 THEN login END) AS active
        FROM s GROUP BY 1, 2""")
    exact = {(c, d): (n, a) for c, d, n, a in rows}
    got = analytics.active_people_daily(spark, root).collect()
    assert {(r["cluster"], r["d"]) for r in got} == set(exact)
    for r in got:
        n_samples, want = exact[(r["cluster"], r["d"])]
        assert r["samples"] == n_samples
        assert r["active"] == want, (r, want)


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_queue_quantiles_within_rank_error(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    _, rows = duck(root, f"WITH s AS ({SAMPLES_SQL}) SELECT cluster, list(qc ORDER BY qc) FROM s WHERE qc > 0 GROUP BY 1")
    values = dict(rows)
    got = analytics.approx_queue_quantiles(spark, root).collect()
    assert {r["cluster"] for r in got} == set(values)
    for r in got:
        v = values[r["cluster"]]
        n = len(v)
        assert r["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for p, col in ((0.5, "p50"), (0.95, "p95")):
            target = max(1, math.ceil(p * n))
            allowed = {v[k - 1] for k in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert r[col] in allowed, (r, p, sorted(allowed))


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_queue_users(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    got = analytics.queue_users_daily(spark, root).collect()
    q = queue_lines(Inputs(spark, root).lines)
    rows = (q.where((F.col("n_tokens") >= 4) & F.col("username").rlike(r"^[a-z][a-z0-9]*$"))
            .groupBy("cluster", F.col("polled_at").cast("date").alias("d"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("username").alias("users"))
            .collect())
    exact_lines = {(r["cluster"], r["d"]): (r["lines"], r["users"]) for r in rows}
    assert {(r["cluster"], r["d"]) for r in got} == set(exact_lines)
    for r in got:
        lines, users = exact_lines[(r["cluster"], r["d"])]
        assert r["lines"] == lines
        assert r["users"] == users, (r, users)


def test_refresh_equals_each_tier_alone(spark, small):
    got = tiers.refresh_tiers(spark, small)
    parts = {
        "latest": tiers_sql.LATEST_SNAPSHOT_SQL,
        "recent": tiers_sql.RECENT_WINDOW_SQL,
        "daily": tiers_sql.MERGE_DAILY_SQL,
        "monthly": tiers_sql.MERGE_MONTHLY_SQL,
    }
    for name, sql in parts.items():
        cols, expected = duck(small, sql)
        rows = got.where(got["tier"] == name).select(*cols).collect()
        assert bag(rows) == bag(expected), name


def test_refresh_replay_changes_nothing(spark, small, tmp_path):
    out = str(tmp_path / "tiers")
    first = bag(tiers.refresh_tiers(spark, small, out=out).collect())
    t = Tiers(spark, out)
    version = t.latest()[0]
    assert t.refresh(samples(Inputs(spark, small)), None, version) is False
    assert bag(tiers.tier_rows(Tiers(spark, out)).collect()) == first
