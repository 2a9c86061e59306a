"""Events of single jobs on hand-made polls, over several starts of the service."""

import pytest

from qtally.schemas import POLLS
from qtally.streaming import job_events
from tests.builders import listing_rows, ts, write_tables

P = [ts(f"2024-03-09 0{hour}:00:00") for hour in range(6)]
QUEUES = [
    [("s1", "1 ann 4 PD Priority"), ("s1", "2 bob 4 R None"), ("t1", "7 cy Idle 2")],
    [("s1", "1 ann 4 R None"), ("s1", "1 ann 4 PD Priority"), ("s1", "2 bob 4 CG None")],  # t1 is silent
    [("s1", "JOBID USER CPUS ST REASON"), ("t1", "7 cy Running 2")],
    [("s1", "2 bob 4 PD Dependency")],
    [("s1", "2 bob 4 PD Dependency"), ("t1", "JOBID")],
]
EVENTS = [
    [("s1", "1", P[0], "absent", "queued"), ("s1", "2", P[0], "absent", "running"), ("t1", "7", P[0], "absent", "queued")],
    [("s1", "1", P[1], "queued", "running"), ("s1", "2", P[1], "running", "other")],
    [("s1", "1", P[2], "running", "absent"), ("s1", "2", P[2], "other", "absent"), ("t1", "7", P[2], "queued", "running")],
    [("s1", "2", P[3], "absent", "held")],
    [("t1", "7", P[4], "running", "absent")],
]


@pytest.fixture(scope="module")
def tables(spark):
    lines = [row for at, queue in zip(P, QUEUES) for row in listing_rows(at, queue)]
    late = listing_rows(P[1], [("t1", "8 dan Running 2")], "late", landed_at=P[3])
    return write_tables(spark, registry=[("s1", "svc", "h1", "Slurm"), ("t1", "svc", "h2", "BQTools")], job_listings=lines + late)


@pytest.mark.parametrize("rounds", [[[0, 1, 2, 3, 4]], [[0], [1, 0], [2, 3], [4]], [[0, 1], [2], [], [3, 4]]])
def test_events_do_not_depend_on_the_rounds(spark, tables, tmp_path, rounds):
    """The checkpoint is lost before the last start; markers that come again tell nothing."""
    markers, out = str(tmp_path / "markers"), str(tmp_path / "out")
    for n, polls in enumerate(rounds):
        spark.createDataFrame([(P[i], P[i]) for i in polls], POLLS).coalesce(1).write.mode("append").parquet(markers)
        service = job_events.run(spark, markers, tables, out, str(tmp_path / ("new" if n == len(rounds) - 1 else "first")))
        done = max(i for polls in rounds[:n + 1] for i in polls) + 1
        assert sorted(map(tuple, service.out.read("events").collect())) == sorted(e for events in EVENTS[:done] for e in events)
    assert sorted(map(tuple, service.queue().collect())) == [("s1", "2", "held")]


def test_a_stopped_round_is_told_once(spark, tables, tmp_path, monkeypatch):
    markers, out, checkpoint = (str(tmp_path / name) for name in ("markers", "out", "checkpoint"))
    spark.createDataFrame([(at, at) for at in P[:3]], POLLS).coalesce(1).write.parquet(markers)
    with monkeypatch.context() as broken, pytest.raises(Exception, match="stopped"):
        broken.setattr(job_events.JobEventService, "_forget_old_queues", lambda *_: exec("raise OSError('stopped')"))
        job_events.run(spark, markers, tables, out, checkpoint)  # stops after its commit
    again = job_events.run(spark, markers, tables, out, checkpoint)
    assert sorted(map(tuple, again.out.read("events").collect())) == sorted(e for events in EVENTS[:3] for e in events)
