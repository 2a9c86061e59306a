"""Samples of idle people far outnumber the listings: they are made last and never shuffled."""

import pytest

from qtally.operators.usage import usage_samples_by_poll
from qtally.plans import archive, usage
from qtally.plans.context import Inputs
from qtally.schemas import LISTINGS, POLLS
from qtally.sinks.logs import tuple_log_lines
from qtally.sinks.tables import AppendTables
from qtally.sources.listings import once, poll_markers, with_copies, with_late_copies, without_copies
from tests.builders import listing_rows, roster_rows, ts, write_tables

TEN, HALF_PAST, NOON = ts("2024-03-10 10:00:00"), ts("2024-03-10 10:30:00"), ts("2024-03-10 12:00:00")


@pytest.fixture(scope="module")
def tables(spark):
    return write_tables(
        spark, registry=[("s_1", "svc", "h1", "Slurm")], polls=[(TEN, TEN), (HALF_PAST, HALF_PAST)],
        roster_lines=roster_rows("=Ann_Lee=", "ann", "=Bob_Ray=", "bob", "=end="),
        listings=listing_rows(TEN, [("s_1", "ann 8 R None")]) + listing_rows(HALF_PAST, [("s_1", "bob 2 R None")], landed_at=NOON))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [usage.usage_by_user, usage.compute_samples, usage.cluster_report, usage.usage_by_user_legacy])
def test_zeros_are_made_after_the_last_shuffle(spark, tables, job):
    steps = plan(job(spark, tables))
    assert 0 <= steps.find("Generate inline") < steps.find("Exchange")


def test_tuples_of_a_poll_are_joined_without_a_shuffle(spark, tables):
    i = Inputs(spark, tables)
    lines = tuple_log_lines(usage_samples_by_poll(i.jobs, i.roster, i.clusters, i.polls))
    assert 0 <= plan(lines).find("Generate inline") < plan(lines).find("Exchange")
    assert [r["line"].count("(") for r in lines.collect()] == [2, 2]


def test_both_modes_agree_on_plain_lines(spark, tables):
    assert usage.mode_differences(spark, tables).collect() == []


def test_samples_are_compared_without_the_rows_of_zeros(spark, tables):
    assert "array_except" in plan(usage.compute_samples(spark, tables))
    assert "array_except" not in plan(usage.mode_differences(spark, tables))


def test_only_places_with_copies_are_shuffled_by_line(spark):
    rows = listing_rows(TEN, [("s_1", f"ann {n} R None") for n in range(200)])
    rows += [(*rows[70][:5], NOON), (*rows[199][:4], "bob 1 R None", NOON), rows[199], (TEN, "s_2", "chunk-000", -1, "ann 1 R None", TEN)]
    lines = spark.createDataFrame(rows, LISTINGS)
    assert sorted(r["block"] for r in with_copies(lines).collect()) == [1, 3]
    found = without_copies(lines)
    assert sorted(found.collect()) == sorted(once(lines).select(found.columns).collect())
    assert found.count() == 201


def test_only_files_with_a_late_copy_are_corrected(spark, tables):
    i = Inputs(spark, tables)
    assert [r["line"] for r in with_late_copies(i.table("listings"), poll_markers(i.polls)).collect()] == ["bob 2 R None"]


def test_written_rows_show_once_their_batch_is_committed(spark, tmp_path):
    stored = AppendTables(spark, str(tmp_path), {"polls": POLLS})
    assert stored.write("polls", spark.createDataFrame([(TEN, TEN)], POLLS), 0).count() == 1
    assert stored.read("polls").count() == 0
    stored.append({}, 0)
    assert stored.read("polls").count() == 1


def test_words_of_printed_reports_are_found_once(spark, small):
    for job in (archive.backfill_reports, archive.report_row_rejects):
        assert plan(job(spark, small)).count("regexp_extract_all") == 1


def test_exported_lines_are_stored_as_text_only(spark, tables, tmp_path):
    lines = archive.export_sample_log(spark, tables, str(tmp_path / "log"))
    written = spark.read.text(str(tmp_path / "log/text")).collect()
    assert sorted(r["value"] for r in written) == sorted(r["line"] for r in lines.collect())
    assert len(written) == 4
    assert "line" not in spark.read.parquet(str(tmp_path / "log/samples")).columns
