"""Data-quality audits of the landed inputs: silent clusters, repeated and late
deliveries, untracked queue activity, the state census and gaps between polls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qtally.functions.columns import month_start
from qtally.functions.time import minutes_between, seconds_between
from qtally.operators.dialects import normalize_jobs
from qtally.operators.scan import ordinal
from qtally.operators.usage import dense_grid, poll_list
from qtally.sources.listings import FILE_KEY, LINE_KEY, once, poll_markers, poll_times
from qtally.sources.registry import alias_list


def silent_clusters(listings: DataFrame, polls: DataFrame, clusters: DataFrame) -> DataFrame:
    """(poll, valid cluster) pairs without any listings row, whatever the text; all_silent
    marks polls at which every valid cluster is silent."""
    answered = listings.join(poll_times(polls), "polled_at", "left_semi").select("polled_at", "cluster").distinct()
    grid = dense_grid(
        clusters.select("cluster"), listings.sparkSession.sparkContext.defaultParallelism,
        polled_at=poll_list(polls),
    )
    n_clusters = clusters.agg(F.count(F.lit(1))).scalar()
    silent = grid.join(answered, ["polled_at", "cluster"], "left_anti")
    per_poll = Window.partitionBy("polled_at")
    return silent.select(
        "polled_at", "cluster", (F.count(F.lit(1)).over(per_poll) == n_clusters).alias("all_silent")
    )


def duplicate_deliveries(listings: DataFrame) -> DataFrame:
    """Listing files (poll, cluster, chunk) that landed more than once; copies is the
    largest number of rows sharing one line position."""
    per_line = listings.groupBy(*FILE_KEY, "pos").agg(
        F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")
    )
    return (
        per_line.groupBy(*FILE_KEY)
        .agg(
            F.max("n").alias("copies"),
            F.count(F.lit(1)).alias("lines"),
            F.min("lo").alias("first_landed"),
            F.max("hi").alias("last_landed"),
        )
        .where(F.col("copies") > 1)
    )


def late_listings(listings: DataFrame, polls: DataFrame) -> DataFrame:
    """Files whose first copy landed after their poll's first marker."""
    files = listings.groupBy(*FILE_KEY).agg(
        F.min("landed_at").alias("arrived"), F.count_distinct("pos").alias("lines")
    )
    return (
        files.join(poll_markers(polls), "polled_at")
        .where(F.col("arrived") > F.col("marked_at"))
        .select(*FILE_KEY, "lines", "arrived", seconds_between(F.col("marked_at"), F.col("arrived")).alias("delay_s"))
    )


USERNAME_SHAPE = r"^[a-z][a-z0-9]*$"


def queue_lines(lines: DataFrame) -> DataFrame:
    """Every distinct landed line of a valid cluster parsed by its dialect (all users). Long
    fields such as reasons stay behind: copies are found by the line's key."""
    return once(normalize_jobs(lines).select(
        *LINE_KEY, "landed_at", "username", "n_tokens", "cores", "running", "queued", "held"))


def untracked_usage(lines: DataFrame, roster: DataFrame) -> DataFrame:
    """Queue activity of well-formed usernames that the roster does not track. Lines are
    summed first, so that a username with very many is a few rows when it meets the roster."""
    jobs = queue_lines(lines).where((F.col("n_tokens") >= 4) & F.col("username").rlike(USERNAME_SHAPE))
    return jobs.groupBy("cluster", "username").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("running").alias("running_lines"),
        F.coalesce(F.sum(F.when(F.col("running"), F.col("cores"))), F.lit(0)).cast("bigint").alias("running_cores"),
        F.min("polled_at").alias("first_seen"),
        F.max("polled_at").alias("last_seen"),
    ).join(roster.select("username"), "username", "left_anti").select(
        "cluster", "username", "lines", "running_lines", "running_cores", "first_seen", "last_seen")


def roster_coverage_monthly(lines: DataFrame, roster: DataFrame) -> DataFrame:
    """Per cluster and month, how much of the queue the roster accounts for, to find
    people missing from it: job lines (at least four tokens, a well-formed or tracked
    username) and running cores, all and tracked, with the tracked shares. core_share is
    NULL for a month without running cores."""
    tracked = roster.select("username").withColumn("_tracked", F.lit(True))
    running = F.when(F.col("running"), F.col("cores")).otherwise(F.lit(0))
    jobs = (
        queue_lines(lines).where(F.col("n_tokens") >= 4)
        .groupBy("cluster", month_start(F.col("polled_at")).alias("month"), "username")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(running).alias("cores"))
        .join(tracked, "username", "left")
        .withColumn("_tracked", F.coalesce(F.col("_tracked"), F.lit(False)))
        .where(F.col("_tracked") | F.col("username").rlike(USERNAME_SHAPE))
    )
    of_tracked = lambda value: F.sum(F.when(F.col("_tracked"), F.col(value)).otherwise(F.lit(0))).cast("bigint")
    return (
        jobs.groupBy("cluster", "month")
        .agg(
            F.sum("n").alias("lines"),
            of_tracked("n").alias("tracked_lines"),
            F.sum("cores").cast("bigint").alias("running_cores"),
            of_tracked("cores").alias("tracked_running_cores"),
        )
        .withColumn("line_share", F.col("tracked_lines") / F.col("lines"))
        .withColumn("core_share", F.try_divide(F.col("tracked_running_cores").cast("double"), F.col("running_cores")))
    )


def state_census(jobs: DataFrame) -> DataFrame:
    """Tracked jobs by cluster, raw state and resulting class."""
    flags = F.array_compact(F.array(
        F.when(F.col("running"), F.lit("running")),
        F.when(F.col("queued"), F.lit("queued")),
        F.when(F.col("held"), F.lit("held")),
    ))
    cls = F.when(F.size(flags) == 0, F.lit("uncounted")).otherwise(F.array_join(flags, "+"))
    return jobs.withColumn("class", cls).groupBy("cluster", "state", "class").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sum("cores").cast("bigint").alias("cores"),
        F.count_if(F.col("units") == 0).alias("zero_size"),
    )


def poll_sequence(polls: DataFrame) -> DataFrame:
    """Distinct poll times numbered 1, 2, ... in time order (blocks of one month)."""
    return ordinal(poll_times(polls), "polled_at", month_start(F.col("polled_at")), "seq")


def poll_gaps(polls: DataFrame, max_gap_minutes: int) -> DataFrame:
    """Consecutive distinct poll times further apart than max_gap_minutes (wall clock)."""
    seq = poll_sequence(polls)
    prev = seq.select((F.col("seq") + 1).alias("seq"), F.col("polled_at").alias("prev_at"))
    pairs = seq.join(prev, "seq").select("prev_at", F.col("polled_at").alias("next_at"))
    return pairs.where(
        F.col("next_at") > F.col("prev_at") + F.expr(f"INTERVAL {int(max_gap_minutes)} MINUTES")
    ).select("prev_at", "next_at", minutes_between(F.col("prev_at"), F.col("next_at")).alias("gap_min"))
