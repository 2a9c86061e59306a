"""Shared inputs of the jobs: the scans, the validated registry, the parsed roster and
the parsed job rows, each built once per job."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from qtally.operators.usage import parse_listings
from qtally.sinks.tables import scratch_location, write_table
from qtally.sources.listings import LINE_KEY, registered_lines
from qtally.sources.registry import read_registry, require_clusters
from qtally.sources.roster import read_roster
from qtally.sources.tables import read_table, spread

_KEYS = {"listings": LINE_KEY, "job_listings": LINE_KEY, "sample_log": ("line_id",),
         "tuple_log": ("line_id",), "reports": ("report_id",)}


def dimension(df: DataFrame, name: str) -> DataFrame:
    """Compute a small lookup table once per job. Every job joins the registry and the
    roster in several places; written once to a new folder under the shared checkpoint
    folder and read back, they are parsed once instead of once per join, the planner
    sees their real size when it decides how to join them, a lost executor re-reads the
    files, and a later job never sees an outdated copy."""
    # rebalance lets adaptive execution pick the file count from the data size
    return write_table(df.hint("rebalance"), scratch_location(df.sparkSession, f"dimensions/{name}"))


class Inputs:
    def __init__(self, spark: SparkSession, root: str, elsewhere: dict = None):
        """elsewhere: folders of those tables that do not lie in `root`, by name."""
        self.spark = spark
        self.root = root
        self.elsewhere = elsewhere or {}

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.elsewhere.get(name, self.root), name)
        return spread(df, *_KEYS[name]) if name in _KEYS else df

    def at(self, polls: DataFrame) -> "Inputs":
        """The same inputs seen at some of the polls only."""
        part = Inputs(self.spark, self.root, self.elsewhere)
        part.clusters, part.roster, part.polls = self.clusters, self.roster, polls
        return part

    @cached_property
    def clusters(self) -> DataFrame:
        return dimension(require_clusters(read_registry(self.table("registry"))), "clusters")

    @cached_property
    def roster(self) -> DataFrame:
        return dimension(read_roster(self.table("roster_lines")), "roster")

    @cached_property
    def polls(self) -> DataFrame:
        return self.table("polls")

    @cached_property
    def lines(self) -> DataFrame:
        return registered_lines(self.table("listings"), self.polls, self.clusters)

    @cached_property
    def jobs(self) -> DataFrame:
        return parse_listings(self.lines, self.roster)


def sparse(i: Inputs) -> DataFrame:
    """Per-person samples where a tracked job was seen (the non-zero part of the grid)."""
    from qtally.operators.analytics import sparse_samples
    from qtally.operators.usage import person_facts

    return sparse_samples(person_facts(i.jobs, i.roster))
