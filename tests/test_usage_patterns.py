"""Fading usage, quantiles from stored summaries and similar names, each against a plain
computation over made-up rows."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from qtally.operators import quantiles
from qtally.operators.analytics import unusual_hours
from qtally.operators.likeness import similar_names
from qtally.operators.scan import decayed_sum
from qtally.plans import analytics, archive, usage


def test_decayed_sum_equals_a_plain_loop(spark):
    """Keys that are idle for many blocks keep what is left of them."""
    rng = random.Random(3)
    rows = [(k, at, float(rng.choice([0, 0, 5, 1000]))) for k in "abc" for at in sorted(rng.sample(range(4000), 60))]
    rows = [(k, at / 4, value) for k, at, value in rows] + [("idle", 0.0, 8.0), ("idle", 3.0, 0.0), ("idle", 700.0, 0.0)]
    wanted = {(k, at): sum(v * 0.5 ** (at - t) for key, t, v in rows if key == k and t <= at) for k, at, _ in rows}
    frame = spark.createDataFrame(rows, "k string, at double, v double").repartition(4)
    for block in (16, 256):
        found = {(r["k"], r["at"]): r["total"] for r in decayed_sum(frame, ["k"], "at", "v", "total", block).collect()}
        assert found.keys() == wanted.keys()
        assert all(math.isclose(found[key], wanted[key], rel_tol=1e-9, abs_tol=1e-300) for key in wanted)


def test_fair_share_follows_every_sample(spark, small):
    samples = [tuple(r) for r in usage.compute_samples(spark, small).select("login", "cluster", "polled_at", "rc").collect()]
    last = {}
    for *_, t, _ in samples:
        last[t.date()] = max(t, last.get(t.date(), t))
    found = analytics.fair_share_daily(spark, small, half_life_days=2).collect()
    assert len(found) == len(last) * len({s[:2] for s in samples})
    totals = {}
    for r in found:
        until = last[r["d"]]
        plain = sum(rc * 0.5 ** ((until - t) / dt.timedelta(days=2)) for login, cluster, t, rc in samples if rc and t <= until and (login, cluster) == (r["login"], r["cluster"]))
        assert r["usage"] == pytest.approx(plain, rel=1e-9, abs=1e-12)
        totals.setdefault((r["cluster"], r["d"]), []).append(r["share"])
    assert all(None in shares or sum(shares) == pytest.approx(1) for shares in totals.values())


def test_quantiles_of_any_period_are_within_one_percent(spark):
    """50,000 values over 100 days, most of them on one day."""
    day = F.when(F.rand(1) < 0.6, 17).otherwise(F.floor(F.rand(2) * 100)).cast("int")
    value = F.floor(F.pow(F.lit(10.0), F.rand(3) * 5)).cast("bigint")
    samples = spark.range(50_000).select(F.lit("s").alias("cluster"), F.date_add(F.lit("2023-12-01"), day).cast("timestamp_ntz").alias("polled_at"), value.alias("rc"))
    rows = [(r["polled_at"].date(), r["rc"]) for r in samples.collect()]
    stored = quantiles.daily_summaries(samples, "rc")
    assert stored.select(F.max(F.length("summary"))).first()[0] < 60_000
    for first, last in ((dt.date(2023, 12, 1), dt.date(2024, 3, 9)), (dt.date(2023, 12, 10), dt.date(2024, 1, 3)), (dt.date(2024, 1, 5), dt.date(2024, 1, 5))):
        found = archive.usage_quantiles(stored.where(F.col("d").between(first, last)), F.lit(1).alias("period")).first()
        values = sorted(rc for d, rc in rows if first <= d <= last)
        assert found["n"] == len(values) and found["p50"] <= found["p95"] <= found["p99"]
        for name, share in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            at, reach = math.ceil(share * len(values)) - 1, max(1, 0.01 * len(values))
            assert values[max(0, int(at - reach))] <= found[name] <= values[min(len(values) - 1, int(at + reach))]


def test_similar_names_are_those_of_all_pairs(spark):
    rng = random.Random(9)
    name = lambda: "".join(rng.choices("abc", k=rng.randint(1, 12)))
    left, right = {name() for _ in range(250)}, {name() for _ in range(250)} | {"", "ab", "éèà€x"}
    groups = lambda x: {x[i:i + 3] for i in range(len(x) - 2)}
    wanted = {(a, b, len(groups(a) & groups(b)) / len(groups(a) | groups(b))) for a in left for b in right
              if groups(a) and groups(b) and 2 * len(groups(a) & groups(b)) >= len(groups(a) | groups(b))}
    table = lambda names: spark.createDataFrame([(n,) for n in names], "name string")
    found = [tuple(r) for r in similar_names(table(left), table(right)).collect()]
    assert len(wanted) > 100 and len(found) == len(wanted) and set(found) == wanted


def test_outage_does_not_shift_what_is_usual(spark):
    """Mondays at nine: eight usual weeks, two without an answer and one with a burst."""
    monday = dt.datetime(2024, 1, 1, 9)
    cores = [100, 104, 98, 102, None, 100, None, 101, 99, 100, 400]
    rows = [("s", monday + dt.timedelta(weeks=i), 2, 0 if c is None else 2, 2 * (c or 0)) for i, c in enumerate(cores)]
    rows += [("s", monday + dt.timedelta(weeks=i, hours=1), 1, 1, 7 if i < 4 else 700) for i in range(4)]
    pressure = spark.createDataFrame(rows, "cluster string, hour timestamp_ntz, polls long, answered long, running_cores long")
    found = {r["hour"]: (r["weeks"], r["typical"], r["spread"], r["unusual"]) for r in unusual_hours(pressure).collect()}
    assert len(found) == 13 and found[monday] == (9, 100.0, 1.0, False)
    assert [hour for hour, values in found.items() if values[-1]] == [monday + dt.timedelta(weeks=10)]
