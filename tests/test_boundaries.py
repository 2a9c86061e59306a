"""Boundaries and dirty values with expected results written by hand."""

import datetime as dt

from pyspark.sql import functions as F

from qtally.functions.time import as_column, wall_clock
from qtally.operators import audits, rollups
from qtally.operators.dialects import normalize_jobs
from qtally.schemas import POLLS
from qtally.sources import logs
from qtally.streaming import service

DAY = dt.timedelta(days=1)


def tier(spark, *days):
    return spark.createDataFrame([("Ann", 1, 1, 0, 0, 0, 0, "arvo", d, 1) for d in days], "login string, rc long, rj long, qc long, qj long, hc long, hj long, cluster string, d date, pts long")


def kept(df):
    return sorted(r["d"] for r in df.collect())


def test_daily_tier_keeps_the_day_only_from_its_first_instant(spark):
    days = [dt.date(2024, 2, 1), dt.date(2024, 2, 2)]
    assert kept(rollups.expire_daily(tier(spark, *days), as_column("2024-03-03 00:00:00"))) == days
    assert kept(rollups.expire_daily(tier(spark, *days), as_column("2024-03-03 00:00:01"))) == days[1:]


def test_five_years_back_from_a_leap_day(spark):
    months = [dt.date(2019, 2, 1), dt.date(2019, 2, 28), dt.date(2019, 3, 1)]
    assert kept(rollups.expire_monthly(tier(spark, *months), as_column("2024-02-29 00:00:00"))) == months[1:]


def test_nothing_expires_without_a_poll(spark):
    stored, never = tier(spark, dt.date(1999, 1, 1)), F.lit(None).cast("timestamp_ntz")
    batch = stored.limit(0).withColumn("polled_at", never)
    assert kept(rollups.merge_daily(stored, batch, never)) == kept(rollups.merge_monthly(stored, batch, never)) == [dt.date(1999, 1, 1)]


def test_toronto_time_across_the_spring_change():
    at = lambda second: wall_clock(dt.datetime(2024, 3, 10, 6, 59, 59, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second))
    assert (at(0), at(1)) == (dt.datetime(2024, 3, 10, 1, 59, 59), dt.datetime(2024, 3, 10, 3))


def test_tuple_with_very_long_and_doubled_quotes(spark):
    name = "x" * 100_000 + "''"
    line = f"('{name}','1','2','3','4','5','6','arvo','2023-10-01','10:00:00')"
    row = logs.read_tuple_log(spark.createDataFrame([(1, "f", line)], "line_id long, file string, line string")).first()
    assert (row["login"], row["rc"], row["hj"]) == ("x" * 100_000 + "'", 1, 6)


def test_size_beyond_64_bits_counts_as_nothing(spark):
    lines = spark.createDataFrame([("1 bob Running 900000000000000000 1:00", "BQTools"), ("2 bob Running 2 1:00", "BQTools")], "line string, dialect string")
    assert sorted(r["cores"] for r in normalize_jobs(lines).collect()) == [0, 48]


def test_gap_of_half_a_second_too_much(spark):
    start = dt.datetime(2024, 1, 1, 10)
    times = [start, start + DAY / 24, start + DAY / 12 + dt.timedelta(milliseconds=500)]
    gaps = audits.poll_gaps(spark.createDataFrame([(t, t) for t in times], POLLS), 60).collect()
    assert [g["prev_at"] for g in gaps] == times[1:2]


def test_one_round_takes_all_waiting_markers(spark, tmp_path, small):
    polls = spark.read.parquet(f"{small}/polls.parquet").limit(5).collect()
    for poll in polls:
        spark.createDataFrame([poll], POLLS).coalesce(1).write.mode("append").parquet(str(tmp_path / "markers"))
    done = service.run(spark, str(tmp_path / "markers"), small, str(tmp_path / "out"), str(tmp_path / "progress"))
    assert done.out.commits().count() == 1
    assert done.out.read("polls").count() == len({p["polled_at"] for p in polls})
