"""Single jobs followed from poll to poll, where listings print job ids: histories, waiting
times and the load that the jobs make."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qtally.functions.columns import month_start
from qtally.functions.time import elapsed_seconds
from qtally.operators.dialects import JOB_DIALECTS, normalize_jobs
from qtally.sources.listings import LINE_KEY, once


def job_lines(lines: DataFrame) -> DataFrame:
    """Every distinct landed line with job_id, username, cores and flags. Lines of no job
    (headers, blank lines) have a job_id that does not begin with a digit."""
    named = lines.withColumn("job_id", F.regexp_extract("line", r"\S+", 0))
    return once(normalize_jobs(named, dialects=JOB_DIALECTS).select(
        *LINE_KEY, "landed_at", "job_id", "username", "cores", "running", "queued", "held"))


def answered_polls(lines: DataFrame) -> DataFrame:
    """Polls at which a cluster had any line: cluster, polled_at, the next such poll, and
    whether it is the cluster's first."""
    by_time = Window.partitionBy("cluster").orderBy("polled_at")
    # a row a poll and cluster, however long the listings are
    return lines.select("cluster", "polled_at").distinct().select(
        "cluster", "polled_at", F.lead("polled_at").over(by_time).alias("next_at"), (F.row_number().over(by_time) == 1).alias("first"))


def job_history(jobs: DataFrame, answered: DataFrame) -> DataFrame:
    """One row per job of a cluster: who ran it, how large it was, when it was first seen,
    started, last seen and gone, and how long it waited and ran. What never happened is null.

    A silent cluster ends no job: gone_at is the first poll without the job at which the
    cluster answered. cut tells that the job was there at the cluster's first poll already."""
    running = F.when(F.col("running"), F.col("polled_at"))
    seen = jobs.where(F.col("job_id").rlike("^[0-9]")).groupBy("cluster", "job_id").agg(
        F.min(F.struct("polled_at", "username"))["username"].alias("username"), F.max("cores").alias("cores"), F.min("polled_at").alias("first_seen"),
        F.min(running).alias("started_at"), F.max(running).alias("ran_until"), F.max("polled_at").alias("last_seen"))
    ends = answered.select("cluster", F.col("polled_at").alias("last_seen"), F.col("next_at").alias("gone_at"))
    starts = answered.where("first").select("cluster", F.col("polled_at").alias("first_poll"))
    return seen.join(ends, ["cluster", "last_seen"]).join(starts, "cluster").select(
        "cluster", "job_id", "username", "cores", "first_seen", "started_at", "last_seen", "gone_at",
        elapsed_seconds(F.col("first_seen"), F.col("started_at")).alias("wait_s"),
        elapsed_seconds(F.col("started_at"), F.col("ran_until")).alias("run_s"),
        (F.col("first_seen") == F.col("first_poll")).alias("cut"))


def waits_monthly(history: DataFrame) -> DataFrame:
    """Median and worst-tenth waiting time per cluster and month of the first poll, estimated so
    that jobs that still wait, or left without running, count for as long as they were seen
    (Kaplan and Meier, 1958). Null where too few jobs started to tell.

    Jobs are first counted by their time, so that a month is a few rows per length of wait."""
    month = ["cluster", "d"]
    times = history.where("not cut").select(
        "cluster", month_start(F.col("first_seen")).alias("d"), F.col("started_at").isNotNull().cast("bigint").alias("started"),
        F.coalesce("wait_s", elapsed_seconds(F.col("first_seen"), F.col("last_seen"))).alias("time"))
    counted = times.groupBy(*month, "time").agg(F.count("*").alias("jobs"), F.sum("started").alias("started"))
    onwards = Window.partitionBy(*month).orderBy(F.desc("time"))
    until = Window.partitionBy(*month).orderBy("time")
    left = counted.withColumn("stay", 1 - F.col("started") / F.sum("jobs").over(onwards)).withColumn("waiting", F.product("stay").over(until))
    wait = lambda share: F.min(F.when((F.col("started") > 0) & (F.col("waiting") <= share + 1e-9), F.col("time")))
    return left.groupBy(*month).agg(
        F.sum("jobs").alias("jobs"), F.sum("started").alias("started"), wait(0.5).alias("p50_s"), wait(0.1).alias("p90_s"))


def daily_running(jobs: DataFrame, answered: DataFrame) -> DataFrame:
    """Mean running cores per cluster and day over the polls that the cluster answered."""
    day = F.col("polled_at").cast("date").alias("d")
    cores = jobs.where("running").groupBy("cluster", day).agg(F.sum("cores").alias("cores"))
    return answered.groupBy("cluster", day).agg(F.count("*").alias("polls")).join(cores, ["cluster", "d"], "left").select(
        "cluster", "d", (F.coalesce("cores", F.lit(0)) / F.col("polls")).alias("load"))


def best_runs(values: np.ndarray, least: int, price: float) -> list[int]:
    """Where to begin the runs into which a series is split so that the squared distances
    from each run's mean, plus `price` a run, are least. A run has `least` values or more,
    unless the series is shorter than two of them. Of equal sums the one with fewer runs wins.

    cost[j] is the least sum for the first j values; the last run may begin anywhere before."""
    n = len(values)
    if n < 2 * least:
        return [0]
    values = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values * values))
    cost, runs, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0.0
    for j in range(least, n + 1):
        at = np.arange(0, j - least + 1)
        total = cost[at] + price + np.maximum(squares[j] - squares[at] - (sums[j] - sums[at]) ** 2 / (j - at), 0)
        equal = np.flatnonzero(total <= total.min() * (1 + 1e-9))
        begin[j] = at[equal[runs[equal].argmin()]]
        cost[j], runs[j] = total[begin[j]], runs[begin[j]] + 1
    found, j = [], n
    while j:
        j = int(begin[j])
        found.append(j)
    return found[::-1]


def load_shifts(daily: DataFrame, least_days: int = 14, strictness: float = 10.0) -> DataFrame:
    """The periods of steady load of each cluster, from rows of (cluster, d, load). A new
    period begins where the mean changes for good, by more than the load's day-to-day noise
    explains; change is the difference from the period before.

    Each cluster's days are one group, a row a day, so its size does not grow with the listings."""

    def split(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("d", ignore_index=True)
        load = days["load"].to_numpy()
        noise = (np.median(np.abs(np.diff(load))) / 0.954) ** 2 if len(load) > 1 else 0.0
        begin = best_runs(load, least_days, strictness * noise * np.log(len(load)))
        end = [*begin[1:], len(load)]
        means = [load[i:j].mean() for i, j in zip(begin, end)]
        return pd.DataFrame({
            "cluster": days["cluster"][0], "from_d": days["d"][begin].to_numpy(), "to_d": days["d"][[j - 1 for j in end]].to_numpy(),
            "days": np.subtract(end, begin), "mean_rc": means, "change": [None, *np.diff(means)]})

    return daily.groupBy("cluster").applyInPandas(split, "cluster string, from_d date, to_d date, days long, mean_rc double, change double")
