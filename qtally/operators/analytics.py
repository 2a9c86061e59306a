"""Capacity and usage analytics over polls. They work from the sparse job facts and
count the polls separately, so the zero rows of the dense sample grid are never built:
a mean per poll is a sum over the jobs seen divided by the number of polls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qtally import MEASURES
from qtally.functions.columns import display_name, month_start, sum_measures
from qtally.functions.time import seconds_between
from qtally.operators.audits import USERNAME_SHAPE, poll_sequence
from qtally.operators.scan import decayed_sum
from qtally.operators.usage import dense_grid, flag_measures
from qtally.sources.listings import poll_times
from qtally.sources.registry import alias_list, display_alias_list

SAMPLE_KEY = ["login", "cluster", "polled_at"]


def sparse_samples(facts: DataFrame) -> DataFrame:
    """Per-person samples restricted to (login, cluster, poll) where a tracked job was
    seen. Every other sample of the dense grid is all zeros."""
    return facts.groupBy(*SAMPLE_KEY).agg(*sum_measures())


def _polls_per(polls: DataFrame, bucket: Column, name: str, clusters_list: Column) -> DataFrame:
    return (
        poll_times(polls).groupBy(bucket.alias(name)).agg(F.count(F.lit(1)).alias("polls"))
        .withColumn("cluster", F.explode(clusters_list))
    )


def _mean(total: str, polls: str = "polls") -> Column:
    return (F.coalesce(F.col(total), F.lit(0)).cast("double") / F.col(polls))


def _job_sums(jobs: DataFrame, bucket: Column, name: str, measures) -> DataFrame:
    return jobs.select("cluster", bucket.alias(name), *flag_measures()).groupBy("cluster", name).agg(
        *[F.sum(m).alias(m) for m in measures]
    )


def cluster_daily_load(jobs: DataFrame, silent: DataFrame, clusters: DataFrame, polls: DataFrame) -> DataFrame:
    """Per valid cluster and day with polls: mean tracked running, queued and held cores
    per poll, and the number of polls at which the cluster was silent."""
    day = F.col("polled_at").cast("date")
    base = _polls_per(polls, day, "d", alias_list(clusters))
    sums = _job_sums(jobs, day, "d", ["rc", "qc", "hc"])
    quiet = silent.groupBy("cluster", day.alias("d")).agg(F.count(F.lit(1)).alias("silent_polls"))
    return base.join(sums, ["cluster", "d"], "left").join(quiet, ["cluster", "d"], "left").select(
        "cluster", "d", "polls", F.coalesce("silent_polls", F.lit(0)).alias("silent_polls"),
        _mean("rc").alias("mean_rc"), _mean("qc").alias("mean_qc"), _mean("hc").alias("mean_hc"),
    )


def hourly_profile(jobs: DataFrame, clusters: DataFrame, polls: DataFrame) -> DataFrame:
    """Per valid cluster and wall-clock hour of day: mean running cores, running jobs and
    queued cores per poll."""
    hour = F.hour(F.col("polled_at"))
    base = _polls_per(polls, hour, "h", alias_list(clusters))
    sums = _job_sums(jobs, hour, "h", ["rc", "rj", "qc"])
    return base.join(sums, ["cluster", "h"], "left").select(
        "cluster", F.col("h").cast("int").alias("h"), "polls",
        _mean("rc").alias("mean_rc"), _mean("rj").alias("mean_rj"), _mean("qc").alias("mean_qc"),
    )


def outage_summary(silent: DataFrame, clusters: DataFrame, polls: DataFrame) -> DataFrame:
    """Monthly availability per valid cluster: polls, silent polls, their share, and
    polls at which every valid cluster was silent."""
    month = month_start(F.col("polled_at"))
    base = _polls_per(polls, month, "d", alias_list(clusters))
    quiet = silent.groupBy("cluster", month.alias("d")).agg(F.count(F.lit(1)).alias("silent"))
    dark = (
        silent.where("all_silent").select("polled_at").distinct()
        .groupBy(month.alias("d")).agg(F.count(F.lit(1)).alias("dark_polls"))
    )
    return base.join(quiet, ["cluster", "d"], "left").join(dark, "d", "left").select(
        "cluster", "d", "polls", F.coalesce("silent", F.lit(0)).alias("silent"),
        (F.coalesce("silent", F.lit(0)).cast("double") / F.col("polls")).alias("silent_share"),
        F.coalesce("dark_polls", F.lit(0)).alias("dark_polls"),
    )


def _monthly_rc(samples: DataFrame) -> DataFrame:
    return (
        samples.groupBy("cluster", month_start(F.col("polled_at")).alias("d"), "login")
        .agg(F.sum("rc").cast("bigint").alias("rc_sum"))
        .where(F.col("rc_sum") > 0)
    )


def top_people_monthly(samples: DataFrame, k: int = 5) -> DataFrame:
    """The k heaviest users of running cores per cluster and month (ties by login)."""
    order = Window.partitionBy("cluster", "d").orderBy(F.col("rc_sum").desc(), F.col("login"))
    return (
        _monthly_rc(samples).withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("cluster", "d", F.col("rank").cast("int"), "login", "rc_sum")
    )


def usage_share_monthly(samples: DataFrame) -> DataFrame:
    """Each person's share of a cluster's tracked running cores per month."""
    total = F.sum("rc_sum").over(Window.partitionBy("cluster", "d"))
    return _monthly_rc(samples).select(
        "cluster", "d", "login", "rc_sum", (F.col("rc_sum").cast("double") / total).alias("share")
    )


def active_people_daily(samples: DataFrame, roster: DataFrame, clusters: DataFrame, polls: DataFrame) -> DataFrame:
    """Per display cluster and day: distinct people with a running job, and the number of
    samples (polls that day x logins). Counted exactly: a sketch is out of bounds as soon
    as two of a few names collide in it, and samples are already few."""
    day = F.col("polled_at").cast("date")
    logins = roster.agg(F.count_distinct(display_name(F.col("person")))).scalar()
    base = _polls_per(polls, day, "d", display_alias_list(clusters))
    active = (
        samples.where(F.col("rj") > 0)
        .groupBy("cluster", day.alias("d"))
        .agg(F.count_distinct("login").alias("active"))
    )
    return base.join(active, ["cluster", "d"], "left").select(
        "cluster", "d", F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        (F.col("polls") * logins).cast("bigint").alias("samples"),
    )


def approx_queue_quantiles(samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of queued cores over samples with qc > 0."""
    q = F.percentile_approx("qc", [0.5, 0.95], accuracy)
    return (
        samples.where(F.col("qc") > 0)
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("cluster", "n", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p95"))
    )


def queue_users_daily(queue: DataFrame) -> DataFrame:
    """Per cluster and day: well-formed queue lines and distinct usernames, tracked or not."""
    rows = queue.where((F.col("n_tokens") >= 4) & F.col("username").rlike(USERNAME_SHAPE))
    return rows.groupBy("cluster", F.col("polled_at").cast("date").alias("d")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("username").alias("users")
    )


def activity_episodes(samples: DataFrame, polls: DataFrame) -> DataFrame:
    """Maximal runs of consecutive polls at which a person had running jobs on a cluster.
    Consecutive means adjacent in the global poll order, so a poll without running jobs
    (silent ones included) ends a run. Runs are islands of seq - row_number()."""
    seq = poll_sequence(polls)
    active = samples.where(F.col("rj") > 0).join(seq, "polled_at")
    nth = F.row_number().over(Window.partitionBy("login", "cluster").orderBy("seq"))
    return (
        active.withColumn("island", F.col("seq") - nth)
        .groupBy("login", "cluster", "island")
        .agg(
            F.min("polled_at").alias("start_at"),
            F.max("polled_at").alias("end_at"),
            F.count(F.lit(1)).alias("polls"),
            F.max("rc").alias("peak_rc"),
            F.sum("rc").cast("bigint").alias("rc_sum"),
        )
        .drop("island")
    )


def peak_usage_daily(samples: DataFrame) -> DataFrame:
    """Each person's daily peak of running cores per cluster, when it first occurred and
    the running jobs at that sample. One partial-aggregatable min over a sort key."""
    best = F.min(F.struct((-F.col("rc")).alias("k"), F.col("polled_at"), F.col("rj"))).alias("b")
    return (
        samples.where(F.col("rc") > 0)
        .groupBy("login", "cluster", F.col("polled_at").cast("date").alias("d"))
        .agg(best)
        .select("login", "cluster", "d", (-F.col("b.k")).alias("peak_rc"),
                F.col("b.polled_at").alias("peak_at"), F.col("b.rj").alias("peak_rj"))
    )


def person_usage_between(samples: DataFrame, roster: DataFrame, clusters: DataFrame, polls: DataFrame,
                         from_ts: Column, to_ts: Column) -> DataFrame:
    """Mean cores and jobs per poll for every person and valid cluster over
    [from_ts, to_ts); empty when no poll falls in the period."""
    in_period = (F.col("polled_at") >= from_ts) & (F.col("polled_at") < to_ts)
    k = poll_times(polls).where(in_period).agg(F.count(F.lit(1))).scalar()
    sums = samples.where(in_period).groupBy("login", "cluster").agg(*[F.sum(m).alias(m) for m in MEASURES])
    pairs = roster.select(display_name(F.col("person")).alias("login")).distinct().withColumn(
        "cluster", F.explode(display_alias_list(clusters))
    )
    return (
        pairs.join(sums, ["login", "cluster"], "left")
        .where(k > 0)
        .select("login", "cluster", k.alias("polls"),
                *[(F.coalesce(F.col(m), F.lit(0)).cast("double") / k).alias("mean_" + m) for m in MEASURES])
    )


def core_hours_monthly(samples: DataFrame, polls: DataFrame, max_gap_minutes: int = 60,
                       zone: str = "America/Toronto") -> DataFrame:
    """Running, queued and held core-hours per person, cluster and month, for allocation
    accounting. Each sample stands for the real time until the next completed poll (wall
    clock converted from zone, so a daylight-saving change counts its true length), at
    most max_gap_minutes, since usage during a longer outage of the poller is unknown;
    the newest poll stands for no time. Only samples with a job count carry cores, so the
    sparse samples suffice; rows exist for (login, cluster, month) with any such sample."""
    seq = poll_sequence(polls)
    following = seq.select((F.col("seq") - 1).alias("seq"), F.col("polled_at").alias("next_at"))
    real = lambda c: F.convert_timezone(F.lit(zone), F.lit("UTC"), c)
    spans = seq.join(following, "seq", "left").select(
        "polled_at",
        # least() skips NULLs, so the newest poll (no next poll) is set to zero explicitly
        F.when(F.col("next_at").isNull(), F.lit(0)).otherwise(
            F.least(seconds_between(real(F.col("polled_at")), real(F.col("next_at"))), F.lit(int(max_gap_minutes) * 60))
        ).alias("_secs"),
    )
    busy = samples.where((F.col("rj") + F.col("qj") + F.col("hj")) > 0)
    hours = F.col("_secs") / F.lit(3600.0)
    return (
        busy.join(spans, "polled_at")
        .groupBy("login", "cluster", month_start(F.col("polled_at")).alias("month"))
        .agg(*[F.sum(F.col(c) * hours).alias(c + "_hours") for c in ("rc", "qc", "hc")])
    )


def fair_share_daily(samples: DataFrame, roster: DataFrame, clusters: DataFrame, polls: DataFrame, half_life_days: float) -> DataFrame:
    """Each person's running cores at the last poll of every day, all earlier samples included
    but halved for every half-life that they lie back, and the share of the cluster's total.

    Samples are summed per day first, so that the running sum sees a row per person, cluster
    and day. Time is wall-clock time."""
    first = polls.agg(F.min("polled_at")).scalar()
    half_lives = lambda start, end: seconds_between(start, end) / F.lit(half_life_days * 86_400.0)
    days = poll_times(polls).groupBy(F.col("polled_at").cast("date").alias("d")).agg(F.max("polled_at").alias("until"))
    usage = F.sum(F.col("rc") * F.pow(F.lit(0.5), half_lives(F.col("polled_at"), F.col("until"))))
    used = samples.withColumn("d", F.col("polled_at").cast("date")).join(F.broadcast(days), "d").groupBy("login", "cluster", "d").agg(usage.alias("used"))
    every_day = days.agg(F.sort_array(F.collect_list("d"))).scalar()
    grid = dense_grid(
        roster.select(display_name(F.col("person")).alias("login")).distinct(), roster.sparkSession.sparkContext.defaultParallelism,
        cluster=display_alias_list(clusters), d=every_day).withColumn("used", F.lit(0.0))
    daily = used.unionByName(grid).groupBy("login", "cluster", "d").agg(F.sum("used").alias("used"))
    # one row a day, so the list of days stays small however long the listings are
    dated = daily.join(F.broadcast(days), "d").withColumn("age", half_lives(first, F.col("until")))
    total = F.sum("usage").over(Window.partitionBy("cluster", "d"))
    return decayed_sum(dated, ["login", "cluster"], "age", "used", "usage").select(
        "login", "cluster", "d", "usage", F.try_divide("usage", total).alias("share"))


def unusual_hours(pressure: DataFrame, least_weeks: int = 5, times: float = 5.0) -> DataFrame:
    """Hours in which a cluster's load per answered poll is further from the median of its hour
    of the week than `times` the median distance. pressure: the rows of queue_pressure_hourly;
    hours without an answer are no load and change no median."""
    slot = Window.partitionBy("cluster", F.weekday("hour"), F.hour("hour"))
    return (
        pressure.where("answered > 0").select("cluster", "hour", (F.col("running_cores") / F.col("answered")).alias("load"))
        .withColumn("weeks", F.count("*").over(slot)).withColumn("typical", F.median("load").over(slot))
        .withColumn("away", F.abs(F.col("load") - F.col("typical"))).withColumn("spread", F.median("away").over(slot))
        .withColumn("unusual", (F.col("weeks") >= least_weeks) & (F.col("away") > times * F.col("spread"))).drop("away")
    )
