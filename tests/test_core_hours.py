"""Core-hours on hand-made polls: the spring-forward night counts its real length, a
poller outage counts at most the gap limit, and the newest poll counts no time."""

from qtally.plans import analytics
from tests.builders import listing_rows, roster_rows, ts, write_tables

POLLS = [ts("2024-03-10 01:30:00"), ts("2024-03-10 03:00:00"), ts("2024-03-10 06:00:00")]


def test_core_hours_across_daylight_saving_and_outage(spark):
    lines = []
    for p in POLLS:
        lines += listing_rows(p, [("s1", "USER CPUS ST REASON"), ("s1", "ann 8 R None"), ("s1", "ann 2 PD Priority")])
    root = write_tables(
        spark,
        registry=[("s1", "svc", "h1.example", "Slurm")],
        roster_lines=roster_rows("=Ann_Lee=", "ann", "=end="),
        polls=[(p, p) for p in POLLS],
        listings=lines,
    )
    rows = analytics.core_hours_monthly(spark, root).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["login"], r["cluster"], str(r["month"])) == ("Ann Lee", "s1", "2024-03-01")
    # 01:30 -> 03:00 is 30 real minutes; 03:00 -> 06:00 counts the 60-minute limit
    assert r["rc_hours"] == 8 * 0.5 + 8 * 1.0
    assert r["qc_hours"] == 2 * 0.5 + 2 * 1.0
    assert r["hc_hours"] == 0
