"""From parsed jobs to usage per username and to per-person samples.

Plan shape (exact mode): scan listings -> semi-join completed polls and join the
registry (both broadcast by size) -> drop copies (only files with copies are shuffled) ->
tokenize and classify in one projection -> keep tracked usernames -> sums per username and
poll, begun before the shuffle -> one row per username and cluster with its polls in an array. The zero rows for idle
users and silent clusters far outnumber the others, so they are generated last, in the task
that holds the username's sums: they are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qtally import MEASURES
from qtally.functions.columns import display_name, or_zero, sum_measures, zero_measures
from qtally.operators.dialects import normalize_jobs
from qtally.operators.matching import contained_names
from qtally.sinks.tables import scratch_location, write_table
from qtally.sources.listings import LINE_KEY, without_copies
from qtally.sources.registry import alias_list, display_alias_list

PARSED_COLUMNS = [
    "polled_at", "cluster", "chunk", "pos", "username", "state", "reason",
    "units", "cores", "running", "queued", "held",
]
USER_KEY = ["polled_at", "cluster", "username"]
SAMPLE_KEY = ["login", "cluster", "polled_at"]
SAMPLE_COLUMNS = ["login", *MEASURES, "cluster", "polled_at"]
ANY_USAGE = " or ".join(f"{m} != 0" for m in MEASURES)


def poll_list(polls: DataFrame) -> Column:
    """All distinct poll times as one sorted array value (a scalar subquery). Polls are
    bounded by the polling schedule, not by the volume of listings."""
    return polls.agg(F.sort_array(F.collect_set("polled_at"))).scalar()


def parse_listings(lines: DataFrame, roster: DataFrame) -> DataFrame:
    """Classified job rows of tracked usernames, one per distinct landed line. Whose line it is
    shows in the copy that landed first, so copies go before the lines of others do."""
    return normalize_jobs(without_copies(lines)).join(roster.select("username"), "username").select(*PARSED_COLUMNS)


def flag_measures(cores: Column = None) -> list:
    """The six measures of one job row: cores and a job count for each true flag."""
    cores = F.col("cores") if cores is None else cores
    out = []
    for flag, (c, j) in (("running", ("rc", "rj")), ("queued", ("qc", "qj")), ("held", ("hc", "hj"))):
        f = F.col(flag)
        out.append(F.when(f, cores).otherwise(F.lit(0)).cast("bigint").alias(c))
        out.append(f.cast("bigint").alias(j))
    return out


def dense_grid(base: DataFrame, spread: int, **lists: Column) -> DataFrame:
    """Every row of base combined with every element of each array value. The first
    list is exploded, the rows are spread round-robin over `spread` tasks, then the
    remaining lists are exploded there, so the grid is generated in parallel."""
    out = base
    for i, (name, values) in enumerate(lists.items()):
        out = out.withColumn(name, F.explode(values))
        if i == 0:
            out = out.repartition(spread)
    return out


def _spread(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def with_busy_polls(sums: DataFrame, groups: DataFrame) -> DataFrame:
    """Each distinct row of groups with `busy`, an array of the polls at which sums has usage
    for it. sums: the columns of groups, polled_at and the measures, few rows per poll."""
    keys = groups.columns
    unused = groups.select("*", F.lit(None).cast("timestamp_ntz").alias("polled_at"), *zero_measures())
    # a given number of partitions is kept, however small they are: many rows will come from each
    dealt = sums.select(*unused.columns).unionByName(unused).repartition(4 * _spread(sums), *keys)
    used = F.when(F.col("polled_at").isNotNull(), F.struct("polled_at", *MEASURES))
    return dealt.groupBy(*keys, "polled_at").agg(*sum_measures()).groupBy(*keys).agg(F.collect_list(used).alias("busy"))


def at_times(rows: DataFrame, times: Column) -> DataFrame:
    """Rows with busy polls, repeated for every time of an array: with their usage there, or with zeros."""
    kept = [c for c in rows.columns if c != "busy"]
    every = F.concat("busy.polled_at", F.array_except(times, F.col("busy.polled_at")))
    # the idle polls come last, where the shorter array of usage has nothing for them
    every = rows.withColumn("time", every).select(*kept, F.inline(F.arrays_zip("time", "busy")))
    return every.select(*kept, F.col("time").alias("polled_at"), *(or_zero(F.col("busy")[m]).alias(m) for m in MEASURES))


def at_every_poll(rows: DataFrame, polls: DataFrame, idle: bool = True) -> DataFrame:
    """Rows with busy polls, repeated for every poll: with their usage there, or with zeros.
    Without `idle`, only for the busy polls."""
    if not idle:
        return rows.select(*(c for c in rows.columns if c != "busy"), F.inline("busy"))
    return at_times(rows, poll_list(polls))


def busy_where(rows: DataFrame, wanted) -> DataFrame:
    """Rows with busy polls, without the polls for whose time `wanted` is not true."""
    return rows.withColumn("busy", F.filter("busy", lambda used: wanted(used["polled_at"])))


def poll_counts(polls: DataFrame, bucket, *keys: str) -> DataFrame:
    """How many polls each bucket has (pts), with the newest of them as polled_at."""
    return (
        polls.where("polled_at is not null").select(*keys, "polled_at").distinct().groupBy(*keys, bucket(F.col("polled_at")).alias("d"))
        .agg(F.max("polled_at").alias("polled_at"), F.count(F.lit(1)).alias("pts"))
    )


def usage_and_counts(rows: DataFrame) -> DataFrame:
    """Rows with busy polls as their usage, and a row of zeros for each element of `counts` (polled_at,
    pts). Grouped by bucket they add up to what at_every_poll gives, whose zeros are far more."""
    used = F.transform("busy", lambda b: F.struct(b["polled_at"].alias("polled_at"), *(b[m].alias(m) for m in MEASURES), F.lit(0).cast("bigint").alias("pts")))
    idle = F.transform("counts", lambda c: F.struct(c["polled_at"].alias("polled_at"), *zero_measures(), c["pts"].alias("pts")))
    return rows.select(*(c for c in rows.columns if c not in ("busy", "counts")), F.inline(F.concat(used, idle)))


def busy_rollup(rows: DataFrame, polls: DataFrame, bucket) -> DataFrame:
    """The daily or monthly rollup of at_every_poll(rows, polls), without making its rows."""
    counts = poll_counts(polls, bucket).agg(F.collect_list(F.struct("polled_at", "pts"))).scalar()
    return (
        usage_and_counts(rows.withColumn("counts", counts)).groupBy("login", "cluster", bucket(F.col("polled_at")).alias("d"))
        .agg(*sum_measures(), F.sum("pts").alias("pts")).select("login", *MEASURES, "cluster", "d", "pts")
    )


def user_sums(jobs: DataFrame) -> DataFrame:
    """Usage per username, cluster and poll where there is any."""
    return jobs.select(*USER_KEY, *flag_measures()).groupBy(*USER_KEY).agg(*sum_measures())


def user_groups(roster: DataFrame, clusters: DataFrame) -> DataFrame:
    """Every tracked username on every valid cluster."""
    return roster.select("username", F.explode(alias_list(clusters)).alias("cluster"))


def usage_by_user(jobs: DataFrame, roster: DataFrame, clusters: DataFrame, polls: DataFrame) -> DataFrame:
    """Cores and jobs running, queued and held per (poll, valid cluster, tracked username),
    zeros included: polls x clusters x usernames rows."""
    busy = with_busy_polls(user_sums(jobs), user_groups(roster, clusters))
    return at_every_poll(busy, polls).select(*USER_KEY, *MEASURES)


def person_facts(jobs: DataFrame, roster: DataFrame) -> DataFrame:
    """Job measures keyed by display login, display cluster and poll, before any fill.
    Rows exist only where a tracked job was seen. They are summed per username first, so
    that a username with very many jobs is a few rows when it meets the roster."""
    return user_sums(jobs).join(roster, "username").select(
        display_name(F.col("person")).alias("login"),
        display_name(F.col("cluster")).alias("cluster"),
        "polled_at",
        *MEASURES,
    )


def busy_samples(facts: DataFrame, roster: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per (login, display cluster) with its polls that have usage. Together with the list of
    polls this holds every sample, and grows with the listings, not with polls times people."""
    people = roster.select(
        display_name(F.col("person")).alias("login"), F.explode(display_alias_list(clusters)).alias("cluster"))
    return with_busy_polls(facts, people)


def fill_samples(facts: DataFrame, roster: DataFrame, clusters: DataFrame, polls: DataFrame, idle: bool = True) -> DataFrame:
    """Sum facts to one row per (login, display cluster, poll), zeros where there are none.
    Without `idle`, samples without any job are left out."""
    return at_every_poll(busy_samples(facts, roster, clusters), polls, idle).select(*SAMPLE_COLUMNS)


def samples_by_poll(facts: DataFrame, roster: DataFrame, clusters: DataFrame, polls: DataFrame) -> DataFrame:
    """The rows of fill_samples with all samples of a poll in one partition, so that grouping by
    poll shuffles nothing more. Each (poll, cluster) gets its idle people from the list of logins."""
    places = polls.where("polled_at is not null").select("polled_at", F.explode(display_alias_list(clusters)).alias("cluster"))
    unused = places.select("*", F.lit(None).cast("string").alias("login"), *zero_measures())
    dealt = facts.select(*unused.columns).unionByName(unused).repartition(16 * _spread(facts), "polled_at")
    used = F.when(F.col("login").isNotNull(), F.struct("login", *MEASURES))
    busy = dealt.groupBy("polled_at", "cluster", "login").agg(*sum_measures()).groupBy("polled_at", "cluster").agg(F.collect_list(used).alias("busy"))
    logins = roster.agg(F.collect_set(display_name(F.col("person")))).scalar()
    zeros = F.transform("idle", lambda login: F.struct(login.alias("login"), *zero_measures()))
    return busy.withColumn("idle", F.array_except(logins, F.col("busy.login"))).select(
        "polled_at", "cluster", F.inline(F.concat("busy", zeros))).select(*SAMPLE_COLUMNS)


def usage_samples(jobs: DataFrame, roster: DataFrame, clusters: DataFrame, polls: DataFrame, idle: bool = True) -> DataFrame:
    """Per-person samples for every poll and valid cluster. People whose display names
    coincide are one login; usernames fold into their owner."""
    return fill_samples(person_facts(jobs, roster), roster, clusters, polls, idle)


def usage_samples_by_poll(jobs: DataFrame, roster: DataFrame, clusters: DataFrame, polls: DataFrame) -> DataFrame:
    """The same rows as usage_samples, with each poll's samples in one partition."""
    return samples_by_poll(person_facts(jobs, roster), roster, clusters, polls)


def bucket_rollup(jobs: DataFrame, roster: DataFrame, clusters: DataFrame, polls: DataFrame,
                  bucket) -> DataFrame:
    """The daily or monthly rollup of usage_samples without building the sample grid.

    A sample without jobs adds only zeros and one to pts, so the job facts are summed
    per bucket and one row per (login, display cluster, bucket) adds pts = the number of
    polls in that bucket. The grid is then buckets x clusters x logins instead of
    polls x clusters x logins. bucket maps a polled_at column to the bucket date."""
    facts = person_facts(jobs, roster)
    sums = (
        facts.groupBy("login", "cluster", bucket(F.col("polled_at")).alias("d"))
        .agg(*sum_measures())
        .withColumn("pts", F.lit(0).cast("bigint"))
    )
    per_bucket = (
        polls.select("polled_at").distinct()
        .groupBy(bucket(F.col("polled_at")).alias("d")).agg(F.count(F.lit(1)).alias("pts"))
        .agg(F.sort_array(F.collect_list(F.struct("d", "pts")))).scalar()
    )
    logins = roster.select(display_name(F.col("person")).alias("login")).distinct()
    grid = dense_grid(
        logins, _spread(roster), cluster=display_alias_list(clusters), _b=per_bucket
    ).select("login", *zero_measures(), "cluster", F.col("_b.d").alias("d"), F.col("_b.pts").cast("bigint").alias("pts"))
    return (
        sums.unionByName(grid.select(*sums.columns))
        .groupBy("login", "cluster", "d")
        .agg(*sum_measures(), F.sum("pts").cast("bigint").alias("pts"))
        .select("login", *MEASURES, "cluster", "d", "pts")
    )


def usage_by_user_legacy(lines: DataFrame, roster: DataFrame, clusters: DataFrame, polls: DataFrame, idle: bool = True) -> DataFrame:
    """Per-username usage with substring matching: a line belongs to every tracked
    username occurring anywhere in its text, and the flags test the whole line.
    It serves reconciliation with old reports."""
    parsed = normalize_jobs(without_copies(lines), legacy=True).select(*LINE_KEY, "line", "cores", "running", "queued", "held")
    names = roster.select("username")
    # copies have no other words, so the words are looked up before copies are gone
    matched = contained_names(parsed, "line", LINE_KEY, names, "username", lines.select("line"))
    busy = with_busy_polls(user_sums(matched), user_groups(roster, clusters))
    return at_every_poll(busy, polls, idle).select(*USER_KEY, *MEASURES)


def usage_samples_legacy(user_rows: DataFrame, roster: DataFrame, clusters: DataFrame,
                         polls: DataFrame, idle: bool = True) -> DataFrame:
    """Per-person samples from legacy user rows: each row, printed as
    'username rc rj qc qj hc hj alias', counts once for every person owning a username
    that occurs in that text. Zero rows add nothing, so only non-zero rows are matched."""
    nonzero = write_table(user_rows.where(ANY_USAGE), scratch_location(user_rows.sparkSession, "legacy_usage"))
    text = F.concat_ws(" ", F.col("username"), *[F.col(m).cast("string") for m in MEASURES], F.col("cluster"))
    rows = nonzero.withColumn("_text", text)
    owned = roster.select(F.col("username").alias("_name"), "person")
    credited = (
        contained_names(rows, "_text", USER_KEY, owned.select("_name"), "_name")
        .join(owned, "_name")
        .dropDuplicates([*USER_KEY, "person"])
    )
    facts = credited.select(
        display_name(F.col("person")).alias("login"),
        *[F.col(m) for m in MEASURES],
        display_name(F.col("cluster")).alias("cluster"),
        "polled_at",
    )
    return fill_samples(facts, roster, clusters, polls, idle)


def mode_differences(exact: DataFrame, legacy: DataFrame) -> DataFrame:
    """One row per (sample key, measure) where exact and legacy values differ. Both have the
    same keys, so samples without usage can be left out before the two meet."""
    sides = [
        frame.where(ANY_USAGE).select(*SAMPLE_KEY, *(
            F.when(F.lit(side == name), F.col(m)).otherwise(0).alias(f"{name}_{m}") for name in ("exact", "legacy") for m in MEASURES))
        for side, frame in (("exact", exact), ("legacy", legacy))
    ]
    both = sides[0].unionByName(sides[1]).groupBy(*SAMPLE_KEY).agg(
        *(F.sum(f"{name}_{m}").alias(f"{name}_{m}") for name in ("exact", "legacy") for m in MEASURES))
    pairs = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"exact_{m}").alias("exact"), F.col(f"legacy_{m}").alias("legacy"))
        for m in MEASURES
    ])
    return both.select(*SAMPLE_KEY, F.inline(pairs)).where(F.col("exact") != F.col("legacy"))
