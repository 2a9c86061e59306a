"""Jobs that audit the landed inputs."""

from pyspark.sql import DataFrame, SparkSession

from qtally.operators import audits
from qtally.plans.context import Inputs


def silent_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Polls at which a valid cluster returned nothing (stored as zero usage)."""
    i = Inputs(spark, root)
    return audits.silent_clusters(i.table("listings"), i.polls, i.clusters)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Listing files that arrived more than once."""
    return audits.duplicate_deliveries(Inputs(spark, root).table("listings"))


def late_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listing files whose first copy landed after their poll was marked complete."""
    i = Inputs(spark, root)
    return audits.late_listings(i.table("listings"), i.polls)


def untracked_usage(spark: SparkSession, root: str) -> DataFrame:
    """Queue activity of usernames that the roster does not track."""
    i = Inputs(spark, root)
    return audits.untracked_usage(i.lines, i.roster)


def roster_coverage_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Share of each cluster's queue lines and running cores that tracked usernames own, per month."""
    i = Inputs(spark, root)
    return audits.roster_coverage_monthly(i.lines, i.roster)


def state_census(spark: SparkSession, root: str) -> DataFrame:
    """Tracked jobs by cluster, raw state and class, to audit the state rules."""
    return audits.state_census(Inputs(spark, root).jobs)


def poll_gaps(spark: SparkSession, root: str, max_gap_minutes: int = 60) -> DataFrame:
    """Stretches longer than max_gap_minutes without a completed poll."""
    return audits.poll_gaps(Inputs(spark, root).polls, max_gap_minutes)
