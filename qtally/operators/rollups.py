"""Storage tiers: latest snapshot, 24-hour window, daily and monthly rollups.

A bucket stores the sums of its samples and `pts`, the number of samples, so that a
mean is sum / pts and buckets can be merged by adding. Merging is a keyed additive
upsert written as union + group-by; expiry compares a bucket's first midnight with
a wall-clock cutoff, so the day exactly 31 days back survives only if the cutoff is
its first instant. Without a time to count back from, nothing expires.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qtally import MEASURES
from qtally.functions.columns import month_start, or_zero, sum_measures
from qtally.functions.time import midnight, minus_days, minus_hours, minus_years

TIER_KEY = ["login", "cluster", "d"]
TIER_COLUMNS = ["login", *MEASURES, "cluster", "d", "pts"]
DAILY_DAYS = 31
MONTHLY_YEARS = 5
RECENT_HOURS = 24


def rollup(samples: DataFrame, bucket: Column) -> DataFrame:
    """Sums and sample count per (login, cluster, bucket)."""
    return (
        samples.groupBy("login", "cluster", bucket.alias("d"))
        .agg(*sum_measures(), F.count(F.lit(1)).alias("pts"))
        .select(*TIER_COLUMNS)
    )


def rollup_daily(samples: DataFrame) -> DataFrame:
    return rollup(samples, day_of(F.col("polled_at")))


def rollup_monthly(samples: DataFrame) -> DataFrame:
    return rollup(samples, month_of(F.col("polled_at")))


def _filled(tier: DataFrame) -> DataFrame:
    """Stored rows with missing numbers as 0."""
    return tier.select("login", *[or_zero(F.col(m)).alias(m) for m in MEASURES], "cluster", "d",
                       or_zero(F.col("pts")).alias("pts"))


def _added(tier: DataFrame) -> DataFrame:
    """Rows sharing a key added together."""
    return (
        tier.groupBy(*TIER_KEY).agg(*sum_measures(), F.sum("pts").cast("bigint").alias("pts"))
        .select(*TIER_COLUMNS)
    )


def clean_tier(tier: DataFrame) -> DataFrame:
    """Stored rows with missing numbers as 0 and rows sharing a key added together."""
    return _added(_filled(tier))


def merge(stored: DataFrame, batch_rollup: DataFrame) -> DataFrame:
    """Keyed additive upsert: per key, stored + batch; keys on one side keep their values."""
    return _added(_filled(stored).unionByName(batch_rollup.select(*TIER_COLUMNS)))


def _since(at: Column, cutoff: Column) -> Column:
    return F.coalesce(at >= cutoff, cutoff.isNull())


def expire_daily(tier: DataFrame, as_of: Column) -> DataFrame:
    return tier.where(_since(midnight(F.col("d")), minus_days(as_of, DAILY_DAYS)))


def expire_monthly(tier: DataFrame, as_of: Column) -> DataFrame:
    return tier.where(_since(midnight(F.col("d")), minus_years(as_of, MONTHLY_YEARS)))


def merge_daily(stored: DataFrame, batch: DataFrame, as_of: Column) -> DataFrame:
    return expire_daily(merge(stored, rollup_daily(batch)), as_of)


def merge_monthly(stored: DataFrame, batch: DataFrame, as_of: Column) -> DataFrame:
    return expire_monthly(merge(stored, rollup_monthly(batch)), as_of)


def day_of(polled_at: Column) -> Column:
    return polled_at.cast("date")


def month_of(polled_at: Column) -> Column:
    return month_start(polled_at)


def replay_daily(stored: DataFrame, batch_rollup: DataFrame, poll_at: DataFrame) -> DataFrame:
    """The daily tier after merging polls one at a time in time order and expiring as of
    each poll. Cutoffs only move forward and a poll's own day is never behind its own
    cutoff, so a bucket survives every step exactly when it survives the last one; the
    loop therefore equals one merge followed by expiry as of the newest poll."""
    newest = poll_at.agg(F.max("polled_at")).scalar()
    return expire_daily(merge(stored, batch_rollup), newest)


def recent_window(samples: DataFrame, as_of: Column) -> DataFrame:
    """Raw samples at or after as_of minus 24 wall-clock hours (later rows stay)."""
    return samples.where(_since(F.col("polled_at"), minus_hours(as_of, RECENT_HOURS)))


def latest_snapshot(samples: DataFrame, newest: Column) -> DataFrame:
    """Samples of the newest poll."""
    return samples.where(F.col("polled_at") == newest)


def bucket_means(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Mean per sample of every stored bucket; NULL when a bucket holds no sample."""
    def means(tier, grain):
        t = clean_tier(tier)
        return t.select(
            F.lit(grain).alias("grain"), "login", "cluster", "d", "pts",
            *[F.try_divide(F.col(m).cast("double"), F.col("pts")).alias("mean_" + m) for m in MEASURES],
        )
    return means(daily, "day").unionByName(means(monthly, "month"))


def expire_stored(daily: DataFrame, monthly: DataFrame, as_of: Column) -> DataFrame:
    """Both stored tiers after retention, rows copied unchanged, tagged by grain."""
    cols = ["login", *MEASURES, "cluster", "d", "pts"]
    return (
        expire_daily(daily, as_of).select(F.lit("day").alias("grain"), *cols)
        .unionByName(expire_monthly(monthly, as_of).select(F.lit("month").alias("grain"), *cols))
    )
