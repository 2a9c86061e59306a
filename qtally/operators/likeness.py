"""Find usernames that resemble each other, without comparing every pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def character_groups(name: Column) -> Column:
    """The distinct runs of three characters in a name; a shorter name has none."""
    places = F.sequence(F.lit(1), F.greatest(F.length(name) - 2, F.lit(1)))
    return F.when(F.length(name) > 2, F.array_distinct(F.transform(places, lambda i: F.substring(name, i, F.lit(3))))).otherwise(
        F.array().cast("array<string>"))


def similar_names(names: DataFrame, others: DataFrame) -> DataFrame:
    """(name, other, likeness) of all pairs with at least half of their groups in common; names
    and others have one column `name` of distinct names. Likeness is the number of groups in both
    over the number in either.

    Two such names share one of their rarest groups: of n groups, at most half can be missing
    from the other name, so one of the n // 2 + 1 rarest is in both. Only pairs that meet on
    one of these are compared, and frequent groups bring hardly any names together."""
    sides = names.select("name", F.lit(True).alias("asks")).union(others.select("name", F.lit(False)))
    groups = sides.withColumn("groups", character_groups(F.col("name")))
    each = groups.select("name", "asks", F.explode("groups").alias("group"))
    ranked = each.join(each.groupBy("group").count(), "group").groupBy("name", "asks").agg(
        F.sort_array(F.collect_list(F.struct("count", "group")))["group"].alias("groups"))
    rarest = ranked.select("name", "asks", "groups", F.explode(F.slice("groups", F.lit(1), F.floor(F.size("groups") / 2).cast("int") + 1)).alias("group"))
    side = lambda asks, name, own: rarest.where(F.col("asks") == asks).select("group", F.col("name").alias(name), F.col("groups").alias(own))
    common = F.size(F.array_intersect("left", "right"))
    either = F.size("left") + F.size("right") - common
    return (
        side(True, "name", "left").join(side(False, "other", "right"), "group")
        .where((2 * F.size("left") >= F.size("right")) & (2 * F.size("right") >= F.size("left")) & (2 * common >= either))
        .select("name", "other", (common / either).alias("likeness")).distinct()
    )
