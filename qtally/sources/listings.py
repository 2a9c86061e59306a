"""Landed queue listings: one row per text line of a listing file.

A file is (polled_at, cluster, chunk); `pos` is the line number inside it. Files can
land twice, identically or hours later, so a line is identified by
(polled_at, cluster, chunk, pos) and counted once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qtally.sinks.tables import scratch_location, write_table

FILE_KEY = ["polled_at", "cluster", "chunk"]
LINE_KEY = [*FILE_KEY, "pos"]


def poll_times(polls: DataFrame) -> DataFrame:
    """Distinct completed poll times. Markers written again count once."""
    return polls.select("polled_at").distinct()


def poll_markers(polls: DataFrame) -> DataFrame:
    """Each poll with the time its first marker landed."""
    return polls.groupBy("polled_at").agg(F.min("landed_at").alias("marked_at"))


def registered_lines(listings: DataFrame, polls: DataFrame, clusters: DataFrame) -> DataFrame:
    """Lines of valid clusters at completed polls, with the cluster's dialect. Lines of
    rejected or unregistered clusters and of unmarked polls are skipped."""
    return (
        listings.join(poll_times(polls), "polled_at", "left_semi")
        .join(clusters.select("cluster", "dialect"), "cluster")
    )


def lines_by_marker(listings: DataFrame, markers: DataFrame, clusters: DataFrame) -> DataFrame:
    """As registered_lines, but a poll's content is only what landed at or before its
    first marker (markers: polled_at, marked_at). Used by the continuous jobs."""
    return (
        listings.join(markers, "polled_at")
        .where(F.col("landed_at") <= F.col("marked_at"))
        .drop("marked_at")
        .join(clusters.select("cluster", "dialect"), "cluster")
    )


def with_late_copies(listings: DataFrame, markers: DataFrame) -> DataFrame:
    """All lines, also those on time, of the files of which a copy landed after the first marker
    of its poll (markers: polled_at, marked_at). They are few."""
    late = listings.join(markers, "polled_at").where(F.col("landed_at") > F.col("marked_at"))
    return listings.join(late.select(*FILE_KEY).distinct(), FILE_KEY, "left_semi")


def once(lines: DataFrame) -> DataFrame:
    """Count every landed line once, without its landed_at. Copies share LINE_KEY; should a
    file come again with another text, the line that landed first counts. Copies go map-side
    first, and the shuffle key includes pos, so that no heavy file or user concentrates in
    one task."""
    rest = [c for c in lines.columns if c not in (*LINE_KEY, "landed_at")]
    first = F.min(F.struct("landed_at", *rest)).alias("_first")
    return lines.groupBy(*LINE_KEY).agg(first).select(*LINE_KEY, *(f"_first.{c}" for c in rest))


def with_copies(lines: DataFrame) -> DataFrame:
    """The blocks of 64 line numbers of a file in which some line landed more than once. Each line
    number has its own bit, so a block without copies has as many bits set as lines."""
    numbers = F.expr("bit_count(bit_or(shiftleft(1L, cast(pos & 63 as int))))")
    blocks = lines.groupBy(*FILE_KEY, F.shiftright("pos", 6).alias("block")).agg(F.count("*").alias("landed"), numbers.alias("numbers"))
    return blocks.where("landed > coalesce(numbers, 0)").select(*FILE_KEY, "block")


def without_copies(lines: DataFrame) -> DataFrame:
    """The same lines as once(), for whole listings. Few files land twice, so the places with
    copies are found first, from the line numbers alone, and only their lines are shuffled."""
    copied = write_table(with_copies(lines).hint("rebalance"), scratch_location(lines.sparkSession, "copied_lines"))
    copied = copied.select(*(F.col(c).alias(f"_{c}") for c in copied.columns))
    here = F.shiftright("pos", 6).eqNullSafe(F.col("_block"))
    for c in FILE_KEY:
        here = here & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return lines.join(copied, here, "left_anti").drop("landed_at").unionByName(once(lines.join(copied, here, "left_semi")))
