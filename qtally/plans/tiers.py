"""Jobs that build, merge and expire the stored tiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qtally import MEASURES
from qtally.functions.time import as_column, wall_clock
from qtally.operators import rollups, usage
from qtally.plans.context import Inputs
from qtally.plans.usage import samples
from qtally.schemas import SAMPLES, TIER
from qtally.sinks.tables import VersionedTables, scratch_location
from qtally.sinks.tiers import Tiers


def _newest_poll(i: Inputs):
    return i.polls.agg(F.max("polled_at")).scalar()


def _as_of(i: Inputs, as_of):
    return as_column(as_of) if as_of is not None else _newest_poll(i)


def latest_snapshot(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Replace the stored snapshot with the samples of the newest poll."""
    i = Inputs(spark, root)
    table = VersionedTables(spark, out or scratch_location(spark, "latest"), {"latest": SAMPLES})
    newest = _newest_poll(i)
    snap = rollups.latest_snapshot(samples(i.at(i.polls.where(F.col("polled_at") == newest))), newest)
    version = (table.latest() or (-1, None))[0] + 1
    table.commit({"latest": snap}, version)
    return table.read("latest")


def recent_window(spark: SparkSession, root: str, as_of=None, out: str = None) -> DataFrame:
    """Append the samples to the 24-hour tier, then expire rows older than the window."""
    i = Inputs(spark, root)
    table = VersionedTables(spark, out or scratch_location(spark, "recent"), {"recent": SAMPLES})
    table.create_if_absent()
    current = table.read("recent")
    until = _as_of(i, as_of)
    recent = samples(i.at(rollups.recent_window(i.polls, until)))
    kept = rollups.recent_window(current.unionByName(recent), until)
    table.commit({"recent": kept}, table.latest()[0] + 1)
    return table.read("recent")


def rollup_of(i: Inputs, grain: str) -> DataFrame:
    """The daily or monthly sums of all samples, built without the samples' zero rows."""
    bucket = rollups.day_of if grain == "daily" else rollups.month_of
    return usage.bucket_rollup(i.jobs, i.roster, i.clusters, i.polls, bucket)


def rollup_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily tier built from scratch from all samples (no expiry)."""
    return rollup_of(Inputs(spark, root), "daily")


def rollup_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The monthly tier built from scratch from all samples (no expiry)."""
    return rollup_of(Inputs(spark, root), "monthly")


def _merge(spark, root, grain, as_of, out):
    i = Inputs(spark, root)
    stored_name = "stored_daily" if grain == "daily" else "stored_monthly"
    table = VersionedTables(spark, out or scratch_location(spark, grain), {grain: TIER})
    table.create_if_absent({grain: i.table(stored_name)})
    expire = rollups.expire_daily if grain == "daily" else rollups.expire_monthly
    merged = expire(rollups.merge(table.read(grain), rollup_of(i, grain)), _as_of(i, as_of))
    table.commit({grain: merged}, table.latest()[0] + 1)
    return table.read(grain)


def merge_daily(spark: SparkSession, root: str, as_of=None, out: str = None) -> DataFrame:
    """Add all samples into the stored daily tier, expire old days, write a new version."""
    return _merge(spark, root, "daily", as_of, out)


def merge_monthly(spark: SparkSession, root: str, as_of=None, out: str = None) -> DataFrame:
    """Add all samples into the stored monthly tier, expire old months, write a new version."""
    return _merge(spark, root, "monthly", as_of, out)


def bucket_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean cores and jobs per sample in each stored daily and monthly bucket."""
    i = Inputs(spark, root)
    return rollups.bucket_means(i.table("stored_daily"), i.table("stored_monthly"))


def expire_stored_tiers(spark: SparkSession, root: str, as_of=None, out: str = None) -> DataFrame:
    """Retention applied to both stored tiers, rewritten as new versions. as_of defaults
    to the end of the newest stored day."""
    i = Inputs(spark, root)
    daily, monthly = i.table("stored_daily"), i.table("stored_monthly")
    if as_of is None:
        cutoff = daily.agg(F.max("d")).select(
            (F.col("max(d)").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY"))
        ).scalar()
    else:
        cutoff = as_column(as_of)
    result = rollups.expire_stored(daily, monthly, cutoff)
    table = VersionedTables(spark, out or scratch_location(spark, "expired"), {"daily": TIER, "monthly": TIER})
    table.commit({
        "daily": result.where(F.col("grain") == "day").drop("grain"),
        "monthly": result.where(F.col("grain") == "month").drop("grain"),
    }, 0)
    cols = ["login", *MEASURES, "cluster", "d", "pts"]
    return (table.read("daily").select(F.lit("day").alias("grain"), *cols)
            .unionByName(table.read("monthly").select(F.lit("month").alias("grain"), *cols)))


def expire_by_clock(spark: SparkSession, root: str, now=None) -> DataFrame:
    """The 24-hour, daily and monthly tiers as unattended upkeep leaves them: expired
    against the wall clock in Toronto at the instant `now`, by default the present one."""
    as_of = wall_clock(now)
    recent = recent_window(spark, root, as_of).withColumns({"tier": F.lit("24h"), "d": F.lit(None).cast("date"), "pts": F.lit(None).cast("bigint")})
    buckets = expire_stored_tiers(spark, root, as_of).withColumnRenamed("grain", "tier").withColumn("polled_at", F.lit(None).cast("timestamp_ntz"))
    columns = ["tier", "login", *MEASURES, "cluster", "polled_at", "d", "pts"]
    return recent.select(columns).unionByName(buckets.select(columns))


def replay_daily_tier(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily tier advanced poll by poll, as the polling loop does."""
    i = Inputs(spark, root)
    return rollups.replay_daily(i.table("stored_daily"), rollup_of(i, "daily"), i.polls)


def refresh_tiers(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Refresh snapshot, 24-hour, daily and monthly tiers from one batch as one unit.
    Returns the four refreshed tiers in one frame tagged by tier."""
    i = Inputs(spark, root)
    tiers = Tiers(spark, out or scratch_location(spark, "tiers"))
    tiers.create_if_absent({"daily": i.table("stored_daily"), "monthly": i.table("stored_monthly")})
    as_of = i.polls.agg(F.max("polled_at")).first()[0]
    recent = samples(i.at(rollups.recent_window(i.polls, F.lit(as_of).cast("timestamp_ntz"))))
    tiers.refresh(recent, as_of, tiers.latest()[0] + 1, {grain: rollup_of(i, grain) for grain in ("daily", "monthly")})
    return tier_rows(tiers)


def tier_rows(tiers: Tiers) -> DataFrame:
    """All tiers of the newest version in one frame: tier, login, measures, cluster,
    polled_at (raw tiers) or d and pts (buckets)."""
    out = None
    for name in tiers.schemas:
        df = tiers.read(name)
        if "polled_at" in df.columns:
            df = df.withColumns({"d": F.lit(None).cast("date"), "pts": F.lit(None).cast("bigint")})
        else:
            df = df.withColumn("polled_at", F.lit(None).cast("timestamp_ntz"))
        df = df.select(F.lit(name).alias("tier"), "login", *MEASURES, "cluster", "polled_at", "d", "pts")
        out = df if out is None else out.unionByName(df)
    return out
