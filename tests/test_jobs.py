"""Jobs with ids over hand-made polls, waiting times against a plain product-limit estimate,
and lasting changes in made-up loads against all ways to split them."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from qtally.operators import jobs as operators
from qtally.plans import jobs
from tests.builders import listing_rows, ts, write_tables

#: The clocks of Toronto go from 02:00 to 03:00 between the second and the third poll.
POLLS = [ts("2024-03-10 00:30:00"), ts("2024-03-10 01:00:00"), ts("2024-03-10 03:30:00"), ts("2024-03-10 04:00:00"), ts("2024-03-10 04:30:00")]
QUEUE = {
    0: [("s1", "JOBID USER CPUS ST REASON"), ("s1", "9 ann 4 R None"), ("t1", "JOBID")],
    1: [("s1", "9 ann 4 R None"), ("s1", "10_1 bob 8 PD Priority"), ("t1", "10_1 bob Idle 2")],
    2: [("s1", "\t10_1  bob 16 R None\r"), ("s1", "11 cy N/A PD Dependency")],
    3: [("t1", "10_1 bob Running 2")],
    4: [("s1", "JOBID USER CPUS ST REASON"), ("t1", "JOBID")],
}


@pytest.fixture(scope="module")
def tables(spark):
    lines = [row for n, queue in QUEUE.items() for row in listing_rows(POLLS[n], queue)]
    again = listing_rows(POLLS[1], [("s1", "9 ann 999 R None")], landed_at=POLLS[4])
    unknown = listing_rows(ts("2024-03-10 00:45:00"), [("s1", "12 dan 1 R None")]) + listing_rows(POLLS[0], [("lsf", "13 dan 1 R None")])
    return write_tables(spark, registry=[("s1", "svc", "h1", "Slurm"), ("t1", "svc", "h2", "BQTools")], polls=[(p, p) for p in POLLS],
                        job_listings=lines + again + unknown)


def test_history_of_each_job(spark, tables, tmp_path):
    found = jobs.job_history(spark, tables, str(tmp_path / "history"))
    assert spark.read.parquet(str(tmp_path / "history")).count() == 4
    assert sorted(map(tuple, found.collect())) == [
        # 90 minutes pass between 01:00 and 03:30; silence at the fourth poll ends no job of s1
        ("s1", "10_1", "bob", 16, POLLS[1], POLLS[2], POLLS[2], POLLS[4], 5400, 0, False),
        ("s1", "11", "cy", 0, POLLS[2], None, POLLS[2], POLLS[4], None, None, False),
        ("s1", "9", "ann", 4, POLLS[0], POLLS[0], POLLS[1], POLLS[2], 0, 1800, True),
        ("t1", "10_1", "bob", 48, POLLS[1], POLLS[3], POLLS[3], POLLS[4], 7200, 0, False)]


def plain_waits(times: list) -> tuple:
    """times: (time, started). The least waits at which at most half and a tenth still wait."""
    left, found = 1.0, {}
    for t in sorted({t for t, started in times if started}):
        left *= 1 - sum(started and x == t for x, started in times) / sum(x >= t for x, _ in times)
        for share in (0.5, 0.1):
            if left <= share + 1e-9:
                found.setdefault(share, t)
    return found.get(0.5), found.get(0.1)


def test_waits_allow_for_jobs_that_still_wait(spark):
    rng, start = random.Random(6), ts("2024-01-05 00:00:00")
    rows, wanted = [], []
    for n, cluster in enumerate(("busy", "idle", "stuck", "one")):
        times = [(60 * rng.randint(0, 30), rng.random() > (0.2, 0, 1, 0)[n]) for _ in range((200, 50, 20, 1)[n])]
        for wait, started in times:
            rows.append((cluster, start, start + dt.timedelta(seconds=wait), start if started else None, wait if started else None, False))
        wanted.append((cluster, start.date().replace(day=1), len(times), sum(s for _, s in times), *plain_waits(times)))
    rows.append(("cut", start, start, start, 0, True))
    history = spark.createDataFrame(
        rows, "cluster string, first_seen timestamp_ntz, last_seen timestamp_ntz, started_at timestamp_ntz, wait_s long, cut boolean")
    assert sorted(map(tuple, operators.waits_monthly(history).collect()), key=str) == sorted(wanted, key=str)


def all_splits(values: np.ndarray, least: int, price: float) -> float:
    n = len(values)
    cuts = [c for k in range(n // least) for c in itertools.combinations(range(least, n - least + 1), k)]
    cost = lambda ends: sum(((values[i:j] - values[i:j].mean()) ** 2).sum() + price for i, j in itertools.pairwise(ends))
    return min(cost((0, *c, n)) for c in cuts if all(j - i >= least for i, j in itertools.pairwise((0, *c, n))))


def test_best_runs_are_the_best_of_all():
    rng = np.random.default_rng(2)
    for n in [4, 6, 9, 12] * 20:
        values, price = rng.integers(0, 9, n).astype(float), float(rng.integers(0, 20))
        begin = operators.best_runs(values, 3, price)
        runs = [values[i:j] for i, j in zip(begin, [*begin[1:], n])]
        assert n < 6 and begin == [0] or sum(((r - r.mean()) ** 2).sum() + price for r in runs) == pytest.approx(all_splits(values, 3, price))
    assert operators.best_runs(np.full(90, 7.5), 14, 0.0) == [0]


def test_planted_shifts_are_found_and_flat_loads_left_alone(spark):
    rng, first = np.random.default_rng(8), dt.date(2023, 1, 1)
    level = {"stepped": [100] * 60 + [160] * 40 + [90] * 200, "flat": [100] * 300, "short": [1, 50] * 10, "single": [3]}
    rows = [(c, first + dt.timedelta(days=i), float(x + rng.normal(0, 5))) for c, days in level.items() for i, x in enumerate(days)]
    rng.shuffle(rows)
    daily = spark.createDataFrame([(str(c), d, float(x)) for c, d, x in rows], "cluster string, d date, load double")
    found = {}
    for r in operators.load_shifts(daily).orderBy("cluster", "from_d").collect():
        found.setdefault(r["cluster"], []).append((r["days"], r["change"] and round(r["change"], -1)))
    assert found == {"stepped": [(60, None), (40, 60), (200, -70)], "flat": [(300, None)], "short": [(20, None)], "single": [(1, None)]}


def test_daily_load_counts_answered_polls_only(spark, tables):
    i = jobs.JobInputs(spark, tables)
    assert sorted(map(tuple, operators.daily_running(i.job_lines, i.answered).collect())) == [
        ("s1", POLLS[0].date(), (4 + 4 + 16) / 4), ("t1", POLLS[0].date(), 48 / 4)]
