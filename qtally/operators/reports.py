"""Cluster totals and the combined per-poll report (username rows, then TOTAL)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qtally import MEASURES
from qtally.functions.columns import sum_measures, zero_measures
from qtally.operators.scan import ordinal
from qtally.operators.usage import at_every_poll, dense_grid, flag_measures, poll_list, user_groups, with_busy_polls


def cluster_totals(jobs: DataFrame, clusters: DataFrame, polls: DataFrame) -> DataFrame:
    """Tracked usage per (poll, valid cluster); silent clusters give zeros. Equal to
    summing usage_by_user per poll and cluster, computed from the job rows directly."""
    key = ["polled_at", "cluster"]
    facts = jobs.select(*key, *flag_measures())
    grid = dense_grid(
        clusters.select("cluster").distinct(), jobs.sparkSession.sparkContext.defaultParallelism,
        polled_at=poll_list(polls),
    ).select(*key, *zero_measures())
    return facts.unionByName(grid).groupBy(*key).agg(*sum_measures())


def cluster_report(jobs: DataFrame, roster: DataFrame, clusters: DataFrame, polls: DataFrame) -> DataFrame:
    """Every poll's report: clusters in address order (ties by alias), username rows in
    code-point order, then the TOTAL row; seq numbers the rows of one poll from 1.

    Username rows and totals come from one grouping-sets aggregate over the job facts, so the
    job rows are shuffled once; rows of zeros are added last. Every (poll, cluster) has exactly one
    row per tracked username, so a row's place is known without sorting a poll's rows:
    seq = cluster position x (usernames + 1) + username position, TOTAL last."""
    key = ["polled_at", "cluster", "username"]
    is_total = (F.grouping("username") == 1).alias("is_total")
    sums = jobs.select(*key, *flag_measures()).groupingSets([key, key[:2]], *key).agg(*sum_measures(), is_total)
    users = user_groups(roster, clusters).withColumn("is_total", F.lit(False))
    totals = clusters.select(F.lit("TOTAL").alias("username"), "cluster", F.lit(True).alias("is_total"))
    named = sums.withColumn("username", F.when(F.col("is_total"), "TOTAL").otherwise(F.col("username")))
    busy = with_busy_polls(named, users.unionByName(totals))

    # the registry is a fixed, small table: its window runs in one task
    cluster_pos = clusters.select(
        "cluster", "address",
        (F.row_number().over(Window.orderBy("address", "cluster")) - 1).cast("bigint").alias("_cpos"),
    )
    # usernames are numbered block by block (blocks of one first character)
    names = roster.select("username")
    name_pos = ordinal(names, "username", F.substring("username", 1, 1), "_upos")
    width = names.agg(F.count(F.lit(1)) + 1).scalar()
    place = F.when(F.col("is_total"), width).otherwise(F.col("_upos"))
    placed = busy.join(cluster_pos, "cluster").join(name_pos, "username", "left").select(
        (F.col("_cpos") * width + place).cast("bigint").alias("seq"), "cluster", "address", "username", "is_total", "busy")
    return at_every_poll(placed, polls).select("polled_at", "seq", "cluster", "address", "username", *MEASURES, "is_total")
