"""Samples of idle people are zeros that nobody has to write or shuffle one by one."""

from qtally.plans import archive
from qtally.streaming import service
from tests.builders import listing_rows, roster_rows, ts, write_tables

TEN, NOON = ts("2024-03-10 10:00:00"), ts("2024-03-10 12:00:00")
SITE = dict(registry=[("s_1", "svc", "h1", "Slurm")], roster_lines=roster_rows("=Ann_Lee=", "ann", "=Bob_Ray=", "bob", "=end="),
            polls=[(TEN, TEN), (NOON, NOON)], listings=listing_rows(TEN, [("s_1", "ann 8 R None")]))


def test_service_stores_a_row_for_each_person_and_cluster(spark, tmp_path):
    tables = write_tables(spark, **SITE)
    done = service.run(spark, f"{tables}/polls.parquet", tables, str(tmp_path / "out"), str(tmp_path / "ckpt"), tiers=("recent", "daily"))
    assert spark.read.parquet(done.out.data_path("samples")).count() == 2
    found = sorted((r["login"], r["polled_at"], r["rc"]) for r in done.out.read("samples").collect())
    assert found == [("Ann Lee", TEN, 8), ("Ann Lee", NOON, 0), ("Bob Ray", TEN, 0), ("Bob Ray", NOON, 0)]
    assert sorted(map(tuple, done.tiers.read("recent").collect())) == sorted(map(tuple, done.out.read("samples").collect()))
    assert {(r["login"], r["rc"], r["pts"]) for r in done.tiers.read("daily").collect()} == {("Ann Lee", 8, 2), ("Bob Ray", 0, 2)}


def test_audit_counts_equal_samples_once_without_the_rows_of_zeros(spark, monkeypatch):
    log = ["Ann_Lee 8 1 0 0 0 0 s_1 2024-03-10 10:00:00",   # as in the listings
           "Ann_Lee 0 0 0 0 0 0 s_1 2024-03-10 10:00:00",   # differs from them
           "Bob_Ray 0 0 0 0 0 0 s_1 2024-03-10 10:00:00",   # a zero that the listings have too
           "Bob_Ray 0 0 0 0 0 0 s_1 2024-03-10 11:00:00",   # no poll then
           "Cy_Old 0 0 0 0 0 0 s_1 2024-03-10 10:00:00"]    # no longer in the roster
    day = TEN.date()
    tables = write_tables(spark, **SITE, sample_log=[(i, "log", line) for i, line in enumerate(log)],
                          stored_daily=[("Ann Lee", 8, 1, 0, 0, 0, 0, "s 1", day, 3)])
    monkeypatch.delattr(archive, "samples")  # what makes a row for every person, cluster and poll
    found = {r["login"]: (r["stored_pts"], r["raw_pts"], r["rc"], r["matches"]) for r in archive.stored_tier_audit(spark, tables).collect()}
    assert found == {"Ann Lee": (3, 3, 0, True), "Bob Ray": (0, 3, 0, False), "Cy Old": (0, 1, 0, False)}
