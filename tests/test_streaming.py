"""The continuous poll service on hand-made markers: polls landing over several
micro-batches, a restart from the checkpoint, a marker written twice, lines that land
after their poll's marker, a replayed batch and a batch without new polls."""

import os

import pytest

from qtally import MEASURES
from qtally.schemas import LISTINGS as LISTED
from qtally.schemas import POLLS
from qtally.streaming import corrections, daily_state, service
from tests.builders import listing_rows, roster_rows, ts, write_tables

P1, P2, P3 = ts("2024-03-09 23:30:00"), ts("2024-03-10 00:00:00"), ts("2024-03-10 03:00:00")
REGISTRY = [("s1", "svc", "h1.example", "Slurm"), ("t1", "svc", "h2.example", "Torque")]
ROSTER = roster_rows("=Ann_Lee=", "ann", "=Bo_Kim=", "bok", "=end=")
LISTINGS = (
    listing_rows(P1, [("s1", "USER CPUS ST REASON"), ("s1", "ann 8 R None")])
    + listing_rows(P1, [("t1", "JOBID USER STATE SIZE LEFT"), ("t1", "101 bok Running 12 01:00:00")])
    + listing_rows(P2, [("s1", "USER CPUS ST REASON"), ("s1", "ann 4 PD Priority")])
    # the only t1 file of P2 lands after P2's marker, so t1 is silent at P2
    + listing_rows(P2, [("t1", "JOBID USER STATE SIZE LEFT"), ("t1", "102 bok Running 6 01:00:00")],
                   landed_at=ts("2024-03-10 00:45:00"))
    + listing_rows(P3, [("s1", "USER CPUS ST REASON")])
    + listing_rows(P3, [("t1", "JOBID USER STATE SIZE LEFT"), ("t1", "103 bok Idle 2 01:00:00")])
)
MARKERS = [
    [(P1, ts("2024-03-09 23:31:00"))],
    [(P2, ts("2024-03-10 00:01:00")), (P1, ts("2024-03-10 00:02:00"))],  # P1 marked again
    [(P3, ts("2024-03-10 03:01:00"))],
]
NONZERO = {
    ("Ann Lee", "s1", P1): (8, 1, 0, 0, 0, 0),
    ("Bo Kim", "t1", P1): (12, 1, 0, 0, 0, 0),
    ("Ann Lee", "s1", P2): (0, 0, 4, 1, 0, 0),
    ("Bo Kim", "t1", P3): (0, 0, 2, 1, 0, 0),
}


def _values(df):
    return {(r["login"], r["cluster"], r["polled_at"]): tuple(r[m] for m in MEASURES) for r in df.collect()}


def _expected(polls):
    return {(login, cluster, p): NONZERO.get((login, cluster, p), (0,) * 6)
            for login in ("Ann Lee", "Bo Kim") for cluster in ("s1", "t1") for p in polls}


@pytest.fixture(scope="module")
def tables(spark):
    return write_tables(spark, registry=REGISTRY, roster_lines=ROSTER, listings=LISTINGS)


def _land(spark, folder, rows):
    spark.createDataFrame(rows, POLLS).coalesce(1).write.mode("append").parquet(folder)


def test_restart_neither_loses_nor_repeats_a_poll(spark, tables, tmp_path):
    markers, out, ckpt = str(tmp_path / "markers"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, markers, MARKERS[0])
    _land(spark, markers, MARKERS[1])
    first = service.run(spark, markers, tables, out, ckpt, tiers=("latest", "recent", "daily", "monthly"))
    got = first.out.read("samples")
    assert got.count() == 8
    assert _values(got) == _expected([P1, P2])
    batches = first.out.commits().count()

    _land(spark, markers, MARKERS[2])
    again = service.run(spark, markers, tables, out, ckpt, tiers=("latest", "recent", "daily", "monthly"))
    got = again.out.read("samples")
    assert got.count() == 12
    assert _values(got) == _expected([P1, P2, P3])
    assert again.out.commits().count() == batches + 1

    latest = again.tiers.read("latest")
    assert {r["polled_at"] for r in latest.collect()} == {P3}
    daily = {(r["login"], r["cluster"], r["d"]): (r["rc"], r["pts"]) for r in again.tiers.read("daily").collect()}
    assert daily[("Ann Lee", "s1", P1.date())] == (8, 1)
    assert daily[("Bo Kim", "t1", P2.date())] == (0, 2)


def test_replayed_and_empty_batches_write_nothing(spark, tables, tmp_path):
    markers, out, ckpt = str(tmp_path / "markers"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, markers, MARKERS[0])
    svc = service.run(spark, markers, tables, out, ckpt)
    before = (svc.out.commits().count(), svc.out.read("samples").count())

    svc(spark.createDataFrame(MARKERS[0], POLLS), 0)      # the same batch id again
    svc(spark.createDataFrame(MARKERS[1][1:], POLLS), 7)  # only a poll already processed
    svc(spark.createDataFrame([], POLLS), 8)              # nothing new at all
    assert (svc.out.commits().count(), svc.out.read("samples").count()) == before


def test_a_round_looks_through_all_listings_once(spark, tables, tmp_path, monkeypatch):
    parse, files = service.parse_listings, []

    def parse_listings(lines, roster):
        files.extend(lines.inputFiles())
        return parse(lines, roster)

    monkeypatch.setattr(service, "parse_listings", parse_listings)
    _land(spark, str(tmp_path / "markers"), MARKERS[0])
    done = service.run(spark, str(tmp_path / "markers"), tables, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert _values(done.out.read("samples")) == _expected([P1])
    assert files and not [f for f in files if "listings.parquet" in f]
    # and what it set aside for itself is gone
    assert not [f for f in files if os.path.exists(f.removeprefix("file://"))]


def test_new_checkpoint_goes_on_where_the_outputs_end(spark, tables, tmp_path):
    markers, out = str(tmp_path / "markers"), str(tmp_path / "out")
    tiers = ("latest", "daily", "monthly")
    _land(spark, markers, MARKERS[0])
    _land(spark, markers, MARKERS[1])
    service.run(spark, markers, tables, out, str(tmp_path / "first"), tiers=tiers, files_per_batch=1)
    _land(spark, markers, MARKERS[2])
    again = service.run(spark, markers, tables, out, str(tmp_path / "second"), tiers=tiers, daily_sums=True)
    assert again.out.read("samples").count() == 12 and _values(again.out.read("samples")) == _expected([P1, P2, P3])
    assert {(r["login"], r["cluster"]): (r["rc"], r["pts"]) for r in again.tiers.read("monthly").collect()} == {
        ("Ann Lee", "s1"): (8, 3), ("Bo Kim", "t1"): (12, 3), ("Ann Lee", "t1"): (0, 3), ("Bo Kim", "s1"): (0, 3)}


def test_stop_between_tiers_and_outputs(spark, tables, tmp_path, monkeypatch):
    """The tiers hold a poll that the outputs lack; the next start must not add it again, even if
    its micro-batches are cut in another way."""
    markers, out = str(tmp_path / "markers"), str(tmp_path / "out")
    _land(spark, markers, MARKERS[0])
    _land(spark, markers, MARKERS[1])
    with monkeypatch.context() as broken, pytest.raises(Exception, match="stopped"):
        broken.setattr(service.AppendTables, "append", lambda *_: exec("raise OSError('stopped')"))
        service.run(spark, markers, tables, out, str(tmp_path / "first"), tiers=("monthly",))
    _land(spark, markers, MARKERS[2])
    again = service.run(spark, markers, tables, out, str(tmp_path / "second"), tiers=("monthly",), files_per_batch=1)
    assert _values(again.out.read("samples")) == _expected([P1, P2, P3])
    assert {r["pts"] for r in again.tiers.read("monthly").collect()} == {3}


def test_daily_sums_drop_samples_beyond_the_lateness_limit(spark, tmp_path):
    old = ts("2024-01-01 12:00:00")
    tables = write_tables(
        spark, registry=REGISTRY[:1], roster_lines=ROSTER,
        listings=listing_rows(P1, [("s1", "USER CPUS ST REASON"), ("s1", "ann 8 R None")])
        + listing_rows(old, [("s1", "USER CPUS ST REASON"), ("s1", "ann 3 R None")]),
    )
    markers, out, ckpt = str(tmp_path / "markers"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, markers, [(P1, ts("2024-03-09 23:31:00"))])
    _land(spark, markers, [(old, ts("2024-03-09 23:40:00"))])  # a poll 68 days older, marked late
    svc = service.run(spark, markers, tables, out, ckpt, daily_sums=True, files_per_batch=1)  # two rounds
    daily = {(r["login"], r["d"]): (r["rc"], r["pts"]) for r in svc.daily.read("daily").collect()}
    assert daily == {("Ann Lee", P1.date()): (8, 1), ("Bo Kim", P1.date()): (0, 1)}


def test_state_store_sums_equal_those_of_the_service(spark, tmp_path):
    """Polls 32 days, 31 days and an hour, and 31 days behind the newest one land late, the first
    two beyond the limit; the state is stopped and started again in between."""
    newest = ts("2024-03-09 12:00:00")
    late = [ts("2024-02-06 12:00:00"), ts("2024-02-07 11:00:00"), ts("2024-02-07 12:00:00")]
    queue = [("s1", "USER CPUS ST REASON"), ("s1", "ann 8 R None")]
    tables = write_tables(
        spark, registry=REGISTRY[:1], roster_lines=ROSTER, listings=[row for p in (newest, P3, *late) for row in listing_rows(p, queue)])
    markers, out = str(tmp_path / "markers"), str(tmp_path / "out")
    for polls in ([newest], [late[0]], [late[1], late[2]], [P3]):
        _land(spark, markers, [(p, P3) for p in polls])
        svc = service.run(spark, markers, tables, out, str(tmp_path / "ckpt"), daily_sums=True)
        if polls != [late[0]]:
            state = daily_state.run(spark, out, str(tmp_path / "state"))
    found = sorted(map(tuple, state.read("daily").collect()))
    assert found == sorted(map(tuple, svc.daily.read("daily").collect()))
    assert [(r[1], r[-2], r[-1]) for r in found if r[0] == "Ann Lee"] == [(8, late[2].date(), 1), (8, newest.date(), 1), (8, P3.date(), 1)]


def test_late_files_are_added_once(spark, tmp_path, monkeypatch):
    """The late file of P2 goes in, then one of P1 that comes after a first correction; repeated
    runs, a run that stops and a file that comes again unchanged add nothing."""
    tables = write_tables(spark, registry=REGISTRY, roster_lines=ROSTER, listings=LISTINGS)
    markers, out = str(tmp_path / "markers"), str(tmp_path / "out")
    land = lambda rows: spark.createDataFrame(rows, LISTED).coalesce(1).write.mode("append").parquet(f"{tables}/listings.parquet")
    cores = lambda found: {(r["grain"], r["login"], r["d"].day): (r["rc"], r["rj"], r["pts"]) for r in found.collect() if r["rc"]}
    for polls in MARKERS[:2]:
        _land(spark, markers, polls)
    service.run(spark, markers, tables, out, str(tmp_path / "ckpt"), tiers=("monthly",), daily_sums=True)
    first = {("day", "Ann Lee", 9): (8, 1, 1), ("day", "Bo Kim", 9): (12, 1, 1), ("day", "Bo Kim", 10): (6, 1, 1),
             ("month", "Ann Lee", 1): (8, 1, 2), ("month", "Bo Kim", 1): (18, 2, 2)}
    assert cores(corrections.correct_tiers(spark, tables, out)) == first
    land([(*row[:5], P3) for row in LISTINGS if row[0] == P1])  # all of P1 again
    assert cores(corrections.correct_tiers(spark, tables, out)) == first

    land(listing_rows(P1, [("s1", "ann 100 R None")], "chunk-001", landed_at=P3))
    with monkeypatch.context() as broken, pytest.raises(Exception, match="stopped"):
        broken.setattr(corrections.VersionedTables, "commit", lambda *_: exec("raise OSError('stopped')"))
        corrections.correct_tiers(spark, tables, out)
    _land(spark, markers, MARKERS[2])
    service.run(spark, markers, tables, out, str(tmp_path / "ckpt"), tiers=("monthly",), daily_sums=True)
    second = first | {("day", "Ann Lee", 9): (108, 2, 1), ("day", "Bo Kim", 10): (6, 1, 2), ("month", "Ann Lee", 1): (108, 2, 3), ("month", "Bo Kim", 1): (18, 2, 3)}
    for _ in range(2):
        assert cores(corrections.correct_tiers(spark, tables, out)) == second
