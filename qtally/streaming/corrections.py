"""Bring the poll service's tiers up to date with listing files that landed late.

The service counts what has landed when a poll is complete. A file that comes later adds usage to
samples that it has counted already, so its lines are added to their day and month, and the
number of samples stays. Which files are in is recorded with the sums, in one version: a
file counts once, however often this runs or stops halfway.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qtally import MEASURES
from qtally.operators import rollups
from qtally.operators.usage import parse_listings, person_facts
from qtally.plans.context import Inputs
from qtally.schemas import LISTINGS, TIER
from qtally.sinks.tables import VersionedTables, scratch_location, write_table
from qtally.sources.listings import FILE_KEY, once, registered_lines, with_late_copies
from qtally.streaming.service import daily_table, in_time, output_tables, tier_tables

ARRIVAL = [*FILE_KEY, "landed_at"]
FILES = T.StructType([LISTINGS[name] for name in ARRIVAL])


def late_lines(listings: DataFrame, polls: DataFrame) -> DataFrame:
    """Lines of which no copy had landed when their poll was marked complete, each once with the
    time of its first copy. polls: polled_at, marked_at. A file that comes again unchanged
    has no such lines. Only files with a late copy are looked at line by line."""
    marked = polls.select("polled_at", "marked_at")
    late = F.col("landed_at") > F.col("marked_at")
    first = once(with_late_copies(listings, marked).withColumn("arrived", F.col("landed_at")))
    return first.withColumnRenamed("arrived", "landed_at").join(marked, "polled_at").where(late).select(*LISTINGS.fieldNames())


def _corrected(tier: DataFrame, added: DataFrame) -> DataFrame:
    """The tier's buckets with what was added to them. Buckets that expired do not come back."""
    extra = added.select(*rollups.TIER_KEY, *(F.col(m).alias(f"more_{m}") for m in MEASURES))
    sums = [(F.col(m) + F.coalesce(f"more_{m}", F.lit(0))).alias(m) for m in MEASURES]
    return tier.join(extra, rollups.TIER_KEY, "left").select("login", *sums, "cluster", "d", "pts")


def correct_tiers(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """The service's daily sums (grain 'day') and monthly tier ('month') in `out_root` with all
    late files of `root` in them, written there as a new version beside the service's own.

    A day leaves out samples that the service ignored as too late."""
    inputs, outputs = Inputs(spark, root), output_tables(spark, out_root)
    stored = VersionedTables(spark, f"{out_root}/corrected", {"day": TIER, "month": TIER, "added_day": TIER, "added_month": TIER, "files": FILES})
    stored.create_if_absent()
    polls = outputs.read("polls", numbered=True)
    new = late_lines(inputs.table("listings"), polls).join(stored.read("files"), ARRIVAL, "left_anti")
    # few lines, which three results below read
    new = write_table(new, scratch_location(spark, "late_lines"))
    usage = person_facts(parse_listings(registered_lines(new, polls, inputs.clusters), inputs.roster), inputs.roster)
    in_days = usage.join(in_time(polls, outputs.commits()).select("polled_at"), "polled_at", "left_semi")
    frames = {"files": stored.read("files").union(new.select(*ARRIVAL).distinct())}
    for grain, tier, sums in (
        ("day", daily_table(spark, out_root).read("daily"), rollups.rollup_daily(in_days)),
        ("month", tier_tables(spark, out_root, ["monthly"]).read("monthly"), rollups.rollup_monthly(usage)),
    ):
        frames[f"added_{grain}"] = rollups.merge(stored.read(f"added_{grain}"), sums)
        frames[grain] = _corrected(tier, frames[f"added_{grain}"])
    stored.commit(frames, stored.next_version())
    tagged = [stored.read(grain).select(F.lit(grain).alias("grain"), *rollups.TIER_COLUMNS) for grain in ("day", "month")]
    return tagged[0].unionByName(tagged[1])
