"""Jobs over the archives (printed reports, ten-field and tuple logs) and the exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qtally.functions.time import as_column
from qtally.operators import archive, quantiles, rollups
from qtally.operators.usage import usage_samples_by_poll
from qtally.plans.context import Inputs, sparse
from qtally.plans.tiers import rollup_of
from qtally.plans.usage import samples
from qtally.sinks.logs import sample_log_lines, tuple_log_lines, write_lines
from qtally.sinks.tables import scratch_location, write_table, write_with_rejects
from qtally.sources import logs
from qtally.sources import reports as rep


def backfill_reports(spark: SparkSession, root: str) -> DataFrame:
    """Per-username usage rows recovered from archived printed reports."""
    return rep.backfill_reports(Inputs(spark, root).table("reports"))


def report_row_rejects(spark: SparkSession, root: str) -> DataFrame:
    """User rows of archived reports that cannot be read as usage, with their text."""
    return rep.report_row_rejects(Inputs(spark, root).table("reports"))


def report_total_check(spark: SparkSession, root: str) -> DataFrame:
    """Each report's TOTAL line checked against the sum of its user rows."""
    return rep.report_total_check(Inputs(spark, root).table("reports"))


def reports_to_samples(spark: SparkSession, root: str) -> DataFrame:
    """Per-person samples backfilled from archived reports."""
    i = Inputs(spark, root)
    return archive.reports_to_samples(i.table("reports"), i.roster)


def read_sample_log(spark: SparkSession, root: str) -> DataFrame:
    """Archived ten-field sample logs as samples."""
    return logs.read_sample_log(Inputs(spark, root).table("sample_log"))


def sample_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined sample-log lines."""
    return logs.sample_log_rejects(Inputs(spark, root).table("sample_log"))


def read_tuple_log(spark: SparkSession, root: str) -> DataFrame:
    """Archived quoted-tuple logs as samples."""
    return logs.read_tuple_log(Inputs(spark, root).table("tuple_log"))


def tuple_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined tuples of tuple logs."""
    return logs.tuple_log_rejects(Inputs(spark, root).table("tuple_log"))


def _archived(i: Inputs) -> list:
    return [
        archive.tagged(logs.read_sample_log(i.table("sample_log")), "sample_log"),
        archive.tagged(logs.read_tuple_log(i.table("tuple_log")), "tuple_log"),
        archive.tagged(archive.reports_to_samples(i.table("reports"), i.roster), "reports"),
    ]


def _rejects(i: Inputs) -> dict:
    """What the archives hold that cannot be read, by archive."""
    return {
        "sample_log": logs.sample_log_rejects(i.table("sample_log")),
        "tuple_log": logs.tuple_log_rejects(i.table("tuple_log")),
        "reports": rep.report_row_rejects(i.table("reports")),
    }


def _bag(frames: list) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def departed_people(spark: SparkSession, root: str) -> DataFrame:
    """People in the archived logs who are no longer in the roster."""
    i = Inputs(spark, root)
    logged = _bag(_archived(i)[:2]).drop("source")
    return archive.departed_people(logged, i.roster)


def unified_samples(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """One samples table over all history, tagged by source, written as a table with the
    unreadable archive lines beside it."""
    i = Inputs(spark, root)
    return write_with_rejects(_everything(i), out or scratch_location(spark, "unified_samples"), **_rejects(i))


def _everything(i: Inputs) -> DataFrame:
    return _bag(_archived(i) + [archive.tagged(samples(i), "listings")])


def stored_tier_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every bucket of the stored daily and monthly tiers against the sums of the raw
    history, to find buckets that were corrupted, lost or counted twice."""
    i = Inputs(spark, root)
    days = write_table(
        archive.distinct_days(_bag(_archived(i)), sparse(i), i.roster, i.clusters, i.polls), scratch_location(spark, "raw_days"))
    return archive.differences_by_day(i.table("stored_daily"), i.table("stored_monthly"), days)


def history_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily buckets over the archived sample logs, tuple logs and reports."""
    return rollups.rollup_daily(_bag(_archived(Inputs(spark, root))).drop("source"))


def history_monthly_rebuild(spark: SparkSession, root: str, as_of=None, out: str = None) -> DataFrame:
    """The five-year monthly tier rebuilt from every raw source and written as a table with
    the unreadable archive lines beside it. as_of defaults to the newest poll."""
    i = Inputs(spark, root)
    months = rollups.merge(rollups.rollup_monthly(_bag(_archived(i))), rollup_of(i, "monthly"))
    cutoff = as_column(as_of) if as_of is not None else i.polls.agg(F.max("polled_at")).scalar()
    return write_with_rejects(
        rollups.expire_monthly(months, cutoff), out or scratch_location(spark, "monthly_rebuild"), **_rejects(i))


def export_sample_log(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """Samples as ten-field log lines, written as text files. The samples are kept beside them
    as a table, which is far smaller than the lines."""
    path = out or scratch_location(spark, "sample_log")
    lines = sample_log_lines(write_table(samples(Inputs(spark, root)), path + "/samples"))
    write_lines(lines, path + "/text")
    return lines


def export_tuple_log(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """One line of quoted tuples per poll, written as text files."""
    i = Inputs(spark, root)
    lines = tuple_log_lines(usage_samples_by_poll(i.jobs, i.roster, i.clusters, i.polls))
    path = out or scratch_location(spark, "tuple_log")
    stored = write_table(lines, path + "/table")
    write_lines(stored, path + "/text")
    return stored


def usage_summaries(spark: SparkSession, root: str, out: str = None) -> DataFrame:
    """One small summary per cluster and day of how many cores people run at a time, over all
    history, written as a table from which `usage_quantiles` answers for any period."""
    i = Inputs(spark, root)
    running = _bag(_archived(i) + [archive.tagged(sparse(i), "listings")]).where("rc > 0")
    return write_table(quantiles.daily_summaries(running, "rc"), out or scratch_location(spark, "usage_summaries"))


def usage_quantiles(summaries: DataFrame, period: Column) -> DataFrame:
    """Median, 95th and 99th percentile of a person's running cores per cluster and period."""
    return quantiles.quantiles(summaries, period, p50=0.5, p95=0.95, p99=0.99)


def usage_quantiles_yearly(spark: SparkSession, root: str) -> DataFrame:
    """How large a person's running load gets on each cluster per year, over all history."""
    return usage_quantiles(usage_summaries(spark, root), F.year("d").alias("year"))
