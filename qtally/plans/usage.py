"""Jobs of the main path: registry, roster, parsed listings, usage per username and
per person, exact and legacy matching."""

from pyspark.sql import DataFrame, SparkSession

from qtally.operators import reports, usage
from qtally.plans.context import Inputs
from qtally.sinks.tables import scratch_location, write_with_rejects
from qtally.sources import registry as reg
from qtally.sources import roster as ros


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    """Usable clusters: one row per alias."""
    return Inputs(spark, root).clusters


def registry_issues(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows that cannot be used, with the reason."""
    return reg.registry_issues(Inputs(spark, root).table("registry"))


def read_roster(spark: SparkSession, root: str) -> DataFrame:
    """(person, username) pairs of the roster."""
    return Inputs(spark, root).roster


def roster_issues(spark: SparkSession, root: str) -> DataFrame:
    """Roster faults: usernames with two owners, repeated pairs, people without usernames."""
    return ros.roster_issues(Inputs(spark, root).table("roster_lines"))


def parse_listings(spark: SparkSession, root: str) -> DataFrame:
    """Classified job rows of tracked users, one per distinct landed line."""
    return Inputs(spark, root).jobs


def usage_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Usage per poll, cluster and tracked username, zeros included."""
    i = Inputs(spark, root)
    return usage.usage_by_user(i.jobs, i.roster, i.clusters, i.polls)


def samples(i: Inputs, idle: bool = True) -> DataFrame:
    return usage.usage_samples(i.jobs, i.roster, i.clusters, i.polls, idle)


def compute_samples(spark: SparkSession, root: str) -> DataFrame:
    """Per-person samples for every poll and cluster, without writing them."""
    return samples(Inputs(spark, root))


def usage_samples(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """The main job: per-person samples for every poll and cluster, written as the
    samples table (to `out`, or a new folder under the shared checkpoint folder). Unusable
    registry rows and roster faults are written beside it."""
    i = Inputs(spark, root)
    return write_with_rejects(
        samples(i), out or scratch_location(spark, "samples"),
        registry=reg.registry_issues(i.table("registry")), roster=ros.roster_issues(i.table("roster_lines")))


def usage_by_user_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Usage per username with the original substring matching and whole-line tests."""
    i = Inputs(spark, root)
    return usage.usage_by_user_legacy(i.lines, i.roster, i.clusters, i.polls)


def legacy_samples(i: Inputs, idle: bool = True) -> DataFrame:
    # rows of zeros would add nothing to a sample
    rows = usage.usage_by_user_legacy(i.lines, i.roster, i.clusters, i.polls, idle=False)
    return usage.usage_samples_legacy(rows, i.roster, i.clusters, i.polls, idle)


def usage_samples_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Per-person samples computed with substring matching, to reconcile with old logs."""
    return legacy_samples(Inputs(spark, root))


def mode_differences(spark: SparkSession, root: str) -> DataFrame:
    """Where substring matching and exact matching disagree, per sample and measure."""
    i = Inputs(spark, root)
    return usage.mode_differences(samples(i, idle=False), legacy_samples(i, idle=False))


def cluster_totals(spark: SparkSession, root: str) -> DataFrame:
    """The TOTAL line of every cluster report: tracked usage per poll and cluster."""
    i = Inputs(spark, root)
    return reports.cluster_totals(i.jobs, i.clusters, i.polls)


def cluster_report(spark: SparkSession, root: str) -> DataFrame:
    """The combined per-poll summary; seq numbers the rows of a poll in report order."""
    i = Inputs(spark, root)
    return reports.cluster_report(i.jobs, i.roster, i.clusters, i.polls)
