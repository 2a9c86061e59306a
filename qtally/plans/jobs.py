"""Jobs over listings that print job ids (`job_listings`): histories, waiting times, predictions
of them and lasting changes in load."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qtally.functions.time import as_column
from qtally.operators import jobs, waits
from qtally.plans.context import Inputs, dimension
from qtally.sinks.tables import remove_own, scratch_location, write_table
from qtally.sources.listings import registered_lines


class JobInputs(Inputs):
    @cached_property
    def job_lines(self) -> DataFrame:
        return jobs.job_lines(registered_lines(self.table("job_listings"), self.polls, self.clusters))

    @cached_property
    def answered(self) -> DataFrame:
        """Read by itself: the scan needs two columns only."""
        return dimension(jobs.answered_polls(registered_lines(self.table("job_listings"), self.polls, self.clusters)), "answered")


def job_history(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Every job's way through the polls, written as the job history table (to `out`, or a new
    folder under the shared checkpoint folder)."""
    i = JobInputs(spark, root)
    return write_table(jobs.job_history(i.job_lines, i.answered), out or scratch_location(spark, "job_history"))


def job_waits_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Median and worst-tenth waiting time per cluster and month, fair to jobs that still wait."""
    i = JobInputs(spark, root)
    return jobs.waits_monthly(jobs.job_history(i.job_lines, i.answered))


def load_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Lasting changes in each cluster's running cores, such as new hardware or a group that left."""
    i = JobInputs(spark, root)
    return jobs.load_shifts(jobs.daily_running(i.job_lines, i.answered))


def predict_waits(spark: SparkSession, root: str, cutoff=None, out: str = None) -> DataFrame:
    """Hours that every job first seen at or after `cutoff` was to wait, as predicted from its first
    poll, beside what it did wait. cutoff defaults to the start of the newest poll's month.

    Only polls before cutoff are learned from. Under `out`, or a new folder under the shared checkpoint
    folder, `model` keeps what was learned, `waits` the predictions and `error` how far they are off."""
    i, out = JobInputs(spark, root), out or scratch_location(spark, "waits")
    if cutoff is None:
        cutoff = i.polls.agg(F.date_trunc("month", F.max("polled_at").cast("date")).cast("date").cast("string")).first()[0]
    earlier = F.col("polled_at") < as_column(cutoff)
    lines = write_table(i.job_lines, f"{out}/lines")
    submitted = write_table(waits.submissions(lines), f"{out}/submissions")

    def with_waits(history: DataFrame) -> DataFrame:
        known = history.where("not cut").select("cluster", "job_id", (F.col("wait_s") / 3600).alias("wait_h"))
        return submitted.join(known, ["cluster", "job_id"])

    model = waits.learn_waits(with_waits(jobs.job_history(lines.where(earlier), i.answered.where(earlier))))
    model.save(f"{out}/model")
    new = with_waits(jobs.job_history(lines, i.answered)).where(F.col("first_seen") >= as_column(cutoff))
    found = write_table(waits.load_model(spark, f"{out}/model").predict(new).select(
        "cluster", "job_id", "first_seen", "wait_h", "predicted_h"), f"{out}/waits")
    write_table(waits.prediction_error(found), f"{out}/error")
    for table in ("lines", "submissions"):
        remove_own(spark, f"{out}/{table}")
    return found


def plan_job(spark: SparkSession, root: str, model: str, username: str, cores: int) -> DataFrame:
    """Hours that a job would wait on every cluster if it were submitted now: cluster, predicted_h,
    by the queues at each cluster's newest poll. `model` is the folder that `predict_waits` wrote."""
    i = JobInputs(spark, root)
    newest = i.answered.where("next_at is null").select("cluster", "polled_at")
    queues = waits.queued_cores(i.job_lines.join(newest, ["cluster", "polled_at"], "left_semi"))
    planned = i.clusters.select("cluster").join(queues, "cluster", "left").select(
        "cluster", F.lit(username).alias("username"), F.lit(False).alias("runs"),
        *waits.job_features(F.lit(cores), F.lit(False), F.coalesce("queue", F.lit(0))))
    return waits.load_model(spark, model).predict(planned).select("cluster", "predicted_h")
