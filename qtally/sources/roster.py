"""Roster: people and the usernames they own, from the `=Person=` / username / `=end=`
text file, one row per line with its line number.

Sections are assigned by carrying the latest header down the file. That scan runs block
by block (see operators.scan), so a long roster is never pulled into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qtally.functions.columns import header_name, strip_ws
from qtally.operators.scan import carry_forward

_CLOSE = "end"


def _parsed(roster_lines: DataFrame):
    """(listed pairs with repeats, all people named by an opening header)."""
    text = strip_ws(F.col("line"))
    lines = (
        roster_lines.select("line_no", text.alias("text"))
        .where(F.col("text") != "")
        .withColumn("header", header_name(F.col("text")))
        # an opening header carries its person; '=end=' carries '' so that it closes
        .withColumn("section", F.when(F.col("header") == _CLOSE, F.lit("")).otherwise(F.col("header")))
    )
    carried = carry_forward(lines, "line_no", "section", "owner")
    pairs = carried.where(F.col("header").isNull() & (F.col("owner") != "")).select(
        F.col("owner").alias("person"), F.col("text").alias("username")
    )
    people = lines.where(F.col("header").isNotNull() & (F.col("header") != _CLOSE)).select(
        F.col("header").alias("person")
    ).distinct()
    return pairs, people


def _pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("person", "username").agg(F.count(F.lit(1)).alias("times"))


def read_roster(roster_lines: DataFrame) -> DataFrame:
    """One row per username with its single owner. Repeated pairs count once, usernames
    with two or more owners are dropped, people without usernames do not appear."""
    pairs, _ = _parsed(roster_lines)
    return (
        _pair_counts(pairs)
        .groupBy("username")
        .agg(F.count(F.lit(1)).alias("owners"), F.min("person").alias("person"))
        .where(F.col("owners") == 1)
        .select("person", "username")
    )


def roster_issues(roster_lines: DataFrame) -> DataFrame:
    """Usernames with several owners, repeated (person, username) pairs, and people whose
    sections hold no username. Columns: problem, person, username, times."""
    pairs, people = _parsed(roster_lines)
    counts = _pair_counts(pairs)
    multi = counts.groupBy("username").agg(F.count(F.lit(1)).alias("owners")).where(F.col("owners") > 1)
    two_owners = counts.join(multi.select("username"), "username", "left_semi").select(
        F.lit("two_owners").alias("problem"), "person", "username", "times"
    )
    repeated = counts.where(F.col("times") > 1).select(
        F.lit("repeated_pair").alias("problem"), "person", "username", "times"
    )
    empty = people.join(counts.select("person"), "person", "left_anti").select(
        F.lit("no_usernames").alias("problem"), "person",
        F.lit(None).cast("string").alias("username"), F.lit(0).cast("bigint").alias("times"),
    )
    return two_owners.unionByName(repeated).unionByName(empty)

