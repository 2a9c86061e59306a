"""A small site made up here, with faults in its inputs, and what each job makes of it,
written by hand."""

import pytest

from qtally.plans import analytics, audits, usage
from tests.builders import listing_rows, roster_rows, ts, write_tables

TEN, HALF_PAST, ELEVEN = ts("2024-01-31 10:00:00"), ts("2024-01-31 10:30:00"), ts("2024-01-31 11:00:00")


@pytest.fixture(scope="module")
def site(spark):
    queue = [("s_1", "ann 8 R None"), ("s_1", "bob 24 R None"), ("s_1", "both 4 R None"), ("s_1", "new 2 R None")]
    corrected = listing_rows(TEN, [("s_1", "ann 999 R None")], landed_at=HALF_PAST)
    late = listing_rows(ELEVEN, [("s_1", "cy 1 PD Priority")], "chunk-001", landed_at=ts("2024-01-31 12:00:00"))
    return write_tables(
        spark,
        registry=[("s_1", "svc", "h1", "Slurm"), ("s_1", "svc", "h1", "Slurm"), ("twice", "a", "h2", "Slurm"), ("twice", "b", "h3", "Torque")],
        roster_lines=roster_rows("=Bob_Ray=", "bob", "both", "=Ann_Lee=", "ann", "both", "=Cy=", "cy", "=end="),
        polls=[(t, t) for t in (TEN, HALF_PAST, ELEVEN)],
        # nothing answers at half past ten
        listings=listing_rows(TEN, queue) + corrected + listing_rows(ELEVEN, queue[:1] * 2) + late,
    )


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_a_line_counts_as_it_landed_first(spark, site):
    assert rows(usage.parse_listings(spark, site).where(f"polled_at = '{TEN}'"), "pos", "username", "cores") == [(0, "ann", 8), (1, "bob", 24)]


def test_silent_poll_ends_an_episode(spark, site):
    assert rows(analytics.activity_episodes(spark, site), "login", "start_at", "end_at", "rc_sum") == [
        ("Ann Lee", TEN, TEN, 8), ("Ann Lee", ELEVEN, ELEVEN, 16), ("Bob Ray", TEN, TEN, 24)]


def test_equal_users_rank_by_name(spark, site):
    assert rows(analytics.top_people_monthly(spark, site), "rank", "login", "rc_sum") == [(1, "Ann Lee", 24), (2, "Bob Ray", 24)]


def test_faults_of_registry_and_roster(spark, site):
    assert rows(usage.registry_issues(spark, site), "cluster", "account", "problem") == [
        ("twice", "a", "conflicting_alias"), ("twice", "b", "conflicting_alias")]
    assert rows(usage.roster_issues(spark, site), "problem", "person", "username") == [
        ("two_owners", "Ann_Lee", "both"), ("two_owners", "Bob_Ray", "both")]


def test_untracked_names_and_coverage(spark, site):
    assert rows(audits.untracked_usage(spark, site), "username", "lines", "running_cores") == [("both", 1, 4), ("new", 1, 2)]
    assert rows(audits.roster_coverage_monthly(spark, site), "lines", "tracked_lines", "running_cores", "tracked_running_cores") == [(7, 5, 54, 48)]


def test_late_file(spark, site):
    assert rows(audits.late_listings(spark, site), "polled_at", "chunk", "delay_s") == [(ELEVEN, "chunk-001", 3600)]
    assert rows(analytics.late_corrections(spark, site), "login", "polled_at", "qc", "rc") == [("Cy", ELEVEN, 1, 0)]


def test_corrected_line_counts_once(spark):
    """A line first shows an untracked user, then, delivered again, a tracked one."""
    lines = listing_rows(TEN, [("s_1", "zed 64 R None")]) + listing_rows(TEN, [("s_1", "ann 8 R None")], landed_at=ELEVEN)
    root = write_tables(spark, registry=[("s_1", "svc", "h1", "Slurm")], roster_lines=roster_rows("=Ann_Lee=", "ann", "=end="),
                        polls=[(TEN, TEN)], listings=lines)
    assert rows(usage.parse_listings(spark, root), "username") == []
    assert rows(audits.untracked_usage(spark, root), "username", "running_cores") == [("zed", 64)]


def test_queue_pressure_in_any_session_zone(spark):
    """02:30 on that day exists in Toronto, but not in Berlin."""
    polls = [ts("2024-03-31 02:30:00"), ts("2024-03-31 02:59:59"), ts("2024-03-31 03:00:00")]
    lines = listing_rows(polls[0], [("s_1", "ann 8 R None"), ("s_1", "new 2 PD Priority"), ("s_1", "new 9 PD Dependency")])
    root = write_tables(spark, registry=[("s_1", "svc", "h1", "Slurm")], roster_lines=roster_rows("=Ann_Lee=", "ann", "=end="),
                        polls=[(t, t) for t in polls], listings=lines)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        found = rows(analytics.queue_pressure_hourly(spark, root), "hour", "polls", "answered", "queued_cores", "running_cores", "pressure")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [(ts("2024-03-31 02:00:00"), 2, 1, 2, 8, 0.25), (ts("2024-03-31 03:00:00"), 1, 0, 0, 0, None)]
