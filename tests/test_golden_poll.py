"""One hand-made poll over four dialects and a silent cluster, in exact and legacy mode."""

import pytest

from qtally.plans import archive, usage
from tests.builders import listing_rows, roster_rows, ts, write_tables

POLL = ts("2024-01-31 23:30:00")

REGISTRY = [
    ("s_1", "svc", "h1.example", "Slurm"),
    ("t1", "svc", "h2.example", "Torque"),
    ("b1", "svc", "h3.example", "BQTools"),
    ("g1", "svc", "h4.example", "SunGridEngine"),
    ("x1", "svc", "h5.example", "Slurm"),
]
ROSTER = roster_rows("=Ann_Lee=", "ann", "alee", "=Anna_Roy=", "anna", "=Bo_Kim=", "bok", "=end=")
LINES = [
    ("s_1", "USER CPUS ST REASON"),
    ("s_1", "ann 8 R None"),
    ("s_1", "alee 4 PD Priority"),
    ("s_1", "ann 2 PD Dependency"),
    ("s_1", "anna 16 PD Resources"),
    ("s_1", "zed 64 R None"),
    ("t1", "101 bok Running 12 01:00:00"),
    ("t1", "102 bok Idle 6 02:00:00"),
    ("t1", "103 bok BatchHold 3 02:00:00"),
    ("t1", "104 bok Deferred 5 02:00:00"),
    ("t1", "105 bok Running n/a 01:00:00"),
    ("b1", "201 alee Running 2 01:00:00"),
    ("b1", "202 alee Idle 1 01:00:00"),
    ("g1", "301 bok r 4"),
    ("g1", "302 bok qw 2"),
    ("g1", "303 bok hqw 1"),
    ("g1", "304 bok Eqw 9"),
]
REPORT = (
    "Welcome to b1\n==\nb1\n==\n"
    "Name   Running  ---   Idle   ---   Hold   ---   Cluster\n"
    "---    Cores    Jobs  Cores  Jobs  Cores  Jobs\n"
    "alee   48       1     24     1     0      0     b1\n"
    "ann    0        0     0      0     0      0     b1\n"
    "anna   0        0     0      0     0      0     b1\n"
    "bok    0        0     0      0     0      0     b1\n"
    "TOTAL  48       1     24     1     0      0     b1\n\n"
)

EXACT = {
    ("Ann Lee", "s 1"): (8, 1, 4, 1, 2, 1),
    ("Anna Roy", "s 1"): (0, 0, 16, 1, 0, 0),
    ("Bo Kim", "t1"): (12, 2, 6, 1, 3, 1),
    ("Ann Lee", "b1"): (48, 1, 24, 1, 0, 0),
    ("Bo Kim", "g1"): (4, 1, 2, 1, 1, 1),
}
LEGACY = dict(EXACT)
LEGACY[("Ann Lee", "s 1")] = (40, 3, 38, 4, 38, 4)
LEGACY[("Anna Roy", "s 1")] = (16, 1, 16, 1, 16, 1)


@pytest.fixture(scope="module")
def poll_dir(spark):
    return write_tables(
        spark,
        registry=REGISTRY,
        roster_lines=ROSTER,
        polls=[(POLL, ts("2024-01-31 23:31:00"))],
        listings=listing_rows(POLL, LINES),
        reports=[(1, POLL, "b1", REPORT)],
        sample_log=[(1, "log", "Ann_Lee   48   1   24   1   0   0   b1 2024-01-31 23:30:00")],
        tuple_log=[(1, "tuples", "('Ann Lee','48','1','24','1','0','0','b1','2024-01-31','23:30:00')")],
    )


def _by_key(df):
    return {(r["login"], r["cluster"]): tuple(r[m] for m in ("rc", "rj", "qc", "qj", "hc", "hj")) for r in df.collect()}


@pytest.mark.parametrize("job,expected", [(usage.compute_samples, EXACT), (usage.usage_samples_legacy, LEGACY)])
def test_samples(spark, poll_dir, job, expected):
    got = _by_key(job(spark, poll_dir))
    assert len(got) == 15
    for key, values in got.items():
        assert values == expected.get(key, (0,) * 6), key


def test_report_slice_ignores_banner(spark, poll_dir):
    rows = archive.backfill_reports(spark, poll_dir).orderBy("row").collect()
    assert [r["username"] for r in rows] == ["alee", "ann", "anna", "bok"]
    assert (rows[0]["rc"], rows[0]["qc"]) == (48, 24)
    assert archive.report_total_check(spark, poll_dir).first()["total_ok"]


def test_both_log_formats_read_the_same_sample(spark, poll_dir):
    cols = ["login", "rc", "rj", "qc", "qj", "hc", "hj", "cluster", "polled_at"]
    a = archive.read_sample_log(spark, poll_dir).select(*cols).collect()
    b = archive.read_tuple_log(spark, poll_dir).select(*cols).collect()
    assert a == b and a[0]["login"] == "Ann Lee" and a[0]["polled_at"] == POLL


def test_silent_cluster_is_reported_and_zero(spark, poll_dir):
    from qtally.plans import audits

    rows = audits.silent_clusters(spark, poll_dir).collect()
    assert [(r["cluster"], r["all_silent"]) for r in rows] == [("x1", False)]


def test_report_order(spark, poll_dir):
    rows = usage.cluster_report(spark, poll_dir).orderBy("seq").collect()
    assert [r["seq"] for r in rows] == list(range(1, len(rows) + 1))
    first = [(r["cluster"], r["username"]) for r in rows[:5]]
    assert first == [("s_1", "alee"), ("s_1", "ann"), ("s_1", "anna"), ("s_1", "bok"), ("s_1", "TOTAL")]
    assert rows[4]["rc"] == 8 and rows[4]["is_total"]
