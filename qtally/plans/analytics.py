"""Capacity and usage analytics jobs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qtally import MEASURES
from qtally.functions.columns import sum_measures
from qtally.functions.time import as_column, hour_start
from qtally.operators import analytics as an
from qtally.operators import audits
from qtally.operators.likeness import similar_names
from qtally.operators.usage import parse_listings, person_facts
from qtally.plans.context import Inputs, dimension, sparse
from qtally.plans.tiers import merge_monthly
from qtally.sources.listings import lines_by_marker, poll_markers, poll_times, registered_lines, with_late_copies


def _silent(i: Inputs) -> DataFrame:
    return audits.silent_clusters(i.table("listings"), i.polls, i.clusters)


def cluster_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster and day: mean tracked cores per poll and silent polls."""
    i = Inputs(spark, root)
    return an.cluster_daily_load(i.jobs, _silent(i), i.clusters, i.polls)


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Typical load of each cluster by hour of day."""
    i = Inputs(spark, root)
    return an.hourly_profile(i.jobs, i.clusters, i.polls)


def outage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly availability of each cluster as seen by the poller."""
    i = Inputs(spark, root)
    return an.outage_summary(_silent(i), i.clusters, i.polls)


def top_people_monthly(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k heaviest users of running cores per cluster and month."""
    return an.top_people_monthly(sparse(Inputs(spark, root)), k)


def usage_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Each person's share of a cluster's running cores per month."""
    return an.usage_share_monthly(sparse(Inputs(spark, root)))


def active_people_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct people with running jobs per cluster and day."""
    i = Inputs(spark, root)
    return an.active_people_daily(sparse(i), i.roster, i.clusters, i.polls)


def approx_queue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of queued cores per person-sample."""
    return an.approx_queue_quantiles(sparse(Inputs(spark, root)))


def queue_users_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct usernames in each cluster's queue per day."""
    i = Inputs(spark, root)
    return an.queue_users_daily(audits.queue_lines(i.lines))


def activity_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Uninterrupted stretches of running jobs per person and cluster."""
    i = Inputs(spark, root)
    return an.activity_episodes(sparse(i), i.polls)


def peak_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each person's daily peak of running cores per cluster and when it first occurred."""
    return an.peak_usage_daily(sparse(Inputs(spark, root)))


def person_usage_between(spark: SparkSession, root: str, from_ts=None, to_ts=None) -> DataFrame:
    """Mean usage per poll for every person and cluster over [from_ts, to_ts). Without
    bounds the period is the whole polling history."""
    i = Inputs(spark, root)
    lo = as_column(from_ts) if from_ts is not None else i.polls.agg(F.min("polled_at")).scalar()
    hi = (as_column(to_ts) if to_ts is not None
          else i.polls.agg(F.max("polled_at") + F.expr("INTERVAL 1 SECOND")).scalar())
    return an.person_usage_between(sparse(i), i.roster, i.clusters, i.polls, lo, hi)


def core_hours_monthly(spark: SparkSession, root: str, max_gap_minutes: int = 60) -> DataFrame:
    """Running, queued and held core-hours per person, cluster and month."""
    i = Inputs(spark, root)
    return an.core_hours_monthly(sparse(i), i.polls, max_gap_minutes)


def queue_pressure_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Queued over running cores of each cluster's whole queue per hour, to show when it is
    oversubscribed. Hours in which a cluster stayed silent appear with zero sums."""
    i = Inputs(spark, root)
    hour = hour_start(F.col("polled_at")).alias("hour")
    cores = lambda flag: F.sum(F.when(F.col(flag), F.col("cores")).otherwise(0))
    seen = audits.queue_lines(i.lines).groupBy("cluster", "polled_at").agg(
        cores("queued").alias("queued"), cores("running").alias("running"))
    load = seen.groupBy("cluster", hour).agg(
        F.count("*").alias("answered"), F.sum("queued").alias("queued"), F.sum("running").alias("running"))
    # a row per cluster and hour is what the job returns
    hours = poll_times(i.polls).groupBy(hour).agg(F.count("*").alias("polls")).crossJoin(i.clusters.select("cluster"))
    total = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return hours.join(load, ["cluster", "hour"], "left").select(
        "cluster", "hour", "polls", total("answered").alias("answered"), total("queued").alias("queued_cores"),
        total("running").alias("running_cores"), F.try_divide(total("queued").cast("double"), total("running")).alias("pressure"))


def wait_reasons_daily(spark: SparkSession, root: str) -> DataFrame:
    """Why tracked jobs wait on Slurm clusters: jobs, cores and users per day and reason. A
    reason followed by a list of nodes counts under its name."""
    i = Inputs(spark, root)
    waiting = i.jobs.where("queued or held").join(i.clusters.where("dialect = 'Slurm'").select("cluster"), "cluster")
    causes = waiting.groupBy(
        "cluster", F.col("polled_at").cast("date").alias("d"), F.substring_index("reason", ",", 1).alias("cause")).agg(
        F.count("*").alias("jobs"), F.sum("cores").alias("cores"), F.count_distinct("username").alias("users"))
    day = F.sum("cores").over(Window.partitionBy("cluster", "d"))
    return causes.withColumn("share", F.try_divide(F.col("cores").cast("double"), day))


def usage_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean running cores of each cluster by month against the same month a year before,
    over the monthly tier with the new samples merged in."""
    months = merge_monthly(spark, root).groupBy("cluster", "d").agg(
        F.count_if(F.col("rc") > 0).alias("people"),
        F.coalesce(F.sum(F.try_divide(F.col("rc").cast("double"), F.col("pts"))), F.lit(0.0)).alias("mean_rc"))
    earlier = months.select("cluster", F.add_months("d", 12).alias("d"), F.col("mean_rc").alias("year_ago"))
    return months.join(earlier, ["cluster", "d"], "left").withColumn("ratio", F.try_divide("mean_rc", "year_ago"))


def late_corrections(spark: SparkSession, root: str) -> DataFrame:
    """What files that landed after their poll's marker add to the samples that the
    continuous service made without them."""
    i = Inputs(spark, root)
    markers = poll_markers(i.polls)
    # a file of which every copy was on time adds the same to both sides
    listings = with_late_copies(i.table("listings"), markers)
    i.lines = registered_lines(listings, i.polls, i.clusters)
    on_time = parse_listings(lines_by_marker(listings, markers, i.clusters), i.roster)
    missed = an.sparse_samples(person_facts(on_time, i.roster)).withColumns({m: -F.col(m) for m in MEASURES})
    return (
        sparse(i).unionByName(missed).groupBy("login", "cluster", "polled_at").agg(*sum_measures())
        .where(" or ".join(f"{m} != 0" for m in MEASURES))
    )


def unusual_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which a cluster's load is far from what is usual for that hour of the week."""
    return an.unusual_hours(queue_pressure_hourly(spark, root))


def fair_share_daily(spark: SparkSession, root: str, half_life_days: float = 7) -> DataFrame:
    """Each person's recent share of a cluster, old usage fading with time."""
    i = Inputs(spark, root)
    return an.fair_share_daily(sparse(i), i.roster, i.clusters, i.polls, half_life_days)


def suggest_owners(spark: SparkSession, root: str) -> DataFrame:
    """Likely owners of untracked usernames in the queues, by their likeness to tracked ones."""
    i = Inputs(spark, root)
    cores = audits.untracked_usage(i.lines, i.roster).groupBy("username").agg(F.sum("running_cores").alias("running_cores"))
    unknown = dimension(cores, "untracked")
    alike = similar_names(unknown.select(F.col("username").alias("name")), i.roster.select(F.col("username").alias("name")))
    owners = i.roster.select(F.col("username").alias("match"), "person")
    return alike.withColumnsRenamed({"name": "username", "other": "match"}).join(owners, "match").join(unknown, "username").select(
        "username", "match", "person", "likeness", "running_cores")
