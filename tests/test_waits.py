"""Predicted waits on made-up queues in which size and cluster decide how long a job waits."""

import datetime as dt

import pytest

from qtally.operators import waits as operators
from qtally.plans import jobs
from tests.builders import listing_rows, ts, write_tables

START, CUTOFF = ts("2024-01-01 00:00:00"), ts("2024-01-16 00:00:00")
HOURS = {("s1", 1): 2, ("s1", 100): 20, ("s2", 1): 1, ("s2", 100): 6}
REGISTRY = [("s1", "svc", "h1", "Slurm"), ("s2", "svc", "h2", "Slurm"), ("new", "svc", "h3", "Slurm")]


def poll(hour: int) -> dt.datetime:
    return START + dt.timedelta(hours=hour)


def made_up_queue(until: int) -> list:
    queue = {hour: [("s1", "JOBID USER CPUS ST REASON"), ("s2", "JOBID USER CPUS ST REASON")] for hour in range(until)}
    for hour in range(1, 480, 3):
        for (cluster, cores), wait in HOURS.items():
            for h in range(hour, min(hour + wait + 1, until)):
                state = "R None" if h == hour + wait else "PD Priority"
                queue[h].append((cluster, f"{hour}{cores:03} u{hour % 5} {cores} {state}"))
    if until > 400:
        queue[400].append(("new", "JOBID USER CPUS ST REASON"))
        queue[401].append(("new", "5 nobody 3 PD Priority"))
    return [row for hour, lines in queue.items() for row in listing_rows(poll(hour), lines)]


def tables(spark, until: int) -> str:
    return write_tables(spark, registry=REGISTRY, polls=[(poll(h), poll(h)) for h in range(480)], job_listings=made_up_queue(until))


def test_waits_are_learned_from_earlier_jobs_only(spark, tmp_path):
    whole, out = tables(spark, 480), str(tmp_path / "waits")
    found = jobs.predict_waits(spark, whole, CUTOFF, out).collect()
    assert len(found) == 40 * 4 + 1 and all(r["first_seen"] >= CUTOFF and r["predicted_h"] >= 0 for r in found)
    for r in found:
        if r["cluster"] != "new":
            wait = HOURS[r["cluster"], int(r["job_id"][-3:])]
            assert r["wait_h"] in (wait, None) and r["predicted_h"] == pytest.approx(wait, rel=0.25)
    assert spark.read.parquet(f"{out}/error").first()["error"] < 0.1

    plan = {r["cluster"]: r["predicted_h"] for r in jobs.plan_job(spark, whole, f"{out}/model", "nobody", 100).collect()}
    assert plan["s2"] < plan["s1"] and plan["new"] >= 0

    # two days later, nothing of what follows is known yet
    seen = {(r["cluster"], r["job_id"]): r["predicted_h"] for r in found}
    early = jobs.predict_waits(spark, tables(spark, 408), CUTOFF).collect()
    assert len(early) == 16 * 4 + 1 and all(r["predicted_h"] == pytest.approx(seen[r["cluster"], r["job_id"]]) for r in early)


def test_without_earlier_jobs_no_wait_is_expected(spark, tmp_path):
    found = jobs.predict_waits(spark, tables(spark, 30), START, str(tmp_path / "waits"))
    assert {r["predicted_h"] for r in found.collect()} == {0.0}
    assert jobs.predict_waits(spark, write_tables(spark, registry=REGISTRY), START).count() == 0


def test_submissions_show_the_first_poll(spark):
    rows = [("a", "1", 0, "bob", 8, True, False), ("a", "1", 0, "ann", 4, False, False), ("a", "1", 1, "cy", 99, False, False),
            ("a", "2", 0, "dan", 16, True, False), ("a", "x", 0, "", 5, False, False), ("a", "3", 1, "dan", -4, False, True)]
    lines = spark.createDataFrame([(c, j, poll(h), u, n, q, held, not q and not held) for c, j, h, u, n, q, held in rows],
                                  "cluster string, job_id string, polled_at timestamp_ntz, username string, cores long, queued boolean, held boolean, running boolean")
    found = {r["job_id"]: r for r in operators.submissions(lines).selectExpr("*", "round(expm1(size)) s", "round(expm1(ahead)) a").collect()}
    assert {j: (r["username"], r["first_seen"], r["s"], r["a"], r["is_held"], r["runs"]) for j, r in found.items()} == {
        "1": ("ann", poll(0), 8, 16, 0, True), "2": ("dan", poll(0), 16, 8, 0, False), "3": ("dan", poll(1), 0, 0, 1, False)}
