"""Exact round trips and algebraic laws: exported logs read back to the same samples,
and merging two batches one after the other equals merging them at once."""

import pytest
from pyspark.sql import functions as F

from qtally.operators import rollups
from qtally.plans.context import Inputs
from qtally.plans.usage import samples
from qtally.sinks.logs import sample_log_lines, tuple_log_lines
from qtally.sources.logs import read_sample_log, read_tuple_log
from tests.oracle import bag

COLS = ["login", "rc", "rj", "qc", "qj", "hc", "hj", "cluster", "polled_at"]


@pytest.fixture(scope="module")
def batch(spark, odd):
    return samples(Inputs(spark, odd)).cache()


def _as_log(lines):
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"), F.lit("export").alias("file"), "line"
    )


def test_sample_log_round_trip(batch):
    back = read_sample_log(_as_log(sample_log_lines(batch)))
    assert bag(back.select(*COLS).collect()) == bag(batch.select(*COLS).collect())


def test_tuple_log_round_trip(batch):
    back = read_tuple_log(_as_log(tuple_log_lines(batch)))
    assert bag(back.select(*COLS).collect()) == bag(batch.select(*COLS).collect())


@pytest.mark.parametrize("grain", ["daily", "monthly"])
def test_merging_in_two_steps_equals_one(spark, odd, batch, grain):
    stored = Inputs(spark, odd).table("stored_" + grain)
    roll = rollups.rollup_daily if grain == "daily" else rollups.rollup_monthly
    cut = batch.agg(F.percentile_approx(F.unix_timestamp(F.col("polled_at").cast("timestamp")), 0.5)).first()[0]
    early = batch.where(F.unix_timestamp(F.col("polled_at").cast("timestamp")) <= cut)
    late = batch.where(F.unix_timestamp(F.col("polled_at").cast("timestamp")) > cut)
    assert early.count() > 0 and late.count() > 0
    stepwise = rollups.merge(rollups.merge(stored, roll(early)), roll(late))
    at_once = rollups.merge(stored, roll(batch))
    assert bag(stepwise.collect()) == bag(at_once.collect())
    pts = at_once.agg(F.sum("pts")).first()[0]
    stored_pts = stored.agg(F.sum(F.coalesce("pts", F.lit(0)))).first()[0] or 0
    assert pts == stored_pts + batch.count()
