"""Structured Streaming over completed-poll markers.

Source: the poll markers (polled_at, landed_at) landing as Parquet files, read with
`readStream` and a declared schema. Sink: `foreachBatch`, because a micro-batch joins the
new markers with the landed listings, the registry and the roster and then maintains
tables that a streaming sink cannot express (a zero-filled grid, additive upserts,
expiry). Progress lives in the checkpoint, but what is done shows in the outputs: they list the
polls that they hold. A micro-batch replayed after a restart finds its polls there and adds
nothing, and a service with a new checkpoint takes up where the outputs end.

A poll is processed once, in the micro-batch where its first marker arrives; markers written
again later are ignored. Its content is what landed at or before that first marker, so
a poll's result does not depend on when the job runs.

Most samples are zeros of idle people, and they grow with polls times people. So a round's samples are
stored by person and cluster, each with its polls that have usage; the other polls of the round are
idle. `SampleTables.read` gives them back one by one.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qtally import MEASURES
from qtally.functions.time import as_column, minus_days, minus_hours
from qtally.operators import rollups
from qtally.operators.audits import silent_clusters
from qtally.operators.usage import at_every_poll, at_times, busy_rollup, busy_samples, busy_where, parse_listings, person_facts
from qtally.plans.context import Inputs
from qtally.schemas import LISTINGS, POLLS, SAMPLES, TIER
from qtally.sinks.tables import AppendTables, VersionedTables, remove_own, scratch_location, write_table
from qtally.sinks.tiers import Tiers
from qtally.sources.listings import lines_by_marker
from qtally.sources.tables import read_table, table_path

OUTAGES = T.StructType([
    T.StructField("polled_at", T.TimestampNTZType(), True),
    T.StructField("cluster", T.StringType(), True),
    T.StructField("all_silent", T.BooleanType(), True),
])
MARKERS = T.StructType([
    T.StructField("polled_at", T.TimestampNTZType(), True),
    T.StructField("marked_at", T.TimestampNTZType(), True),
])
BUSY_SAMPLES = T.StructType([
    SAMPLES["login"],
    SAMPLES["cluster"],
    T.StructField("busy", T.ArrayType(T.StructType([SAMPLES["polled_at"], *(SAMPLES[m] for m in MEASURES)])), True),
])
LATENESS_DAYS = 31


def poll_stream(spark: SparkSession, markers_dir: str, files_per_batch: int = None) -> DataFrame:
    """Completed-poll markers as a stream, oldest files first. A micro-batch takes every
    file that waits, unless files_per_batch limits it."""
    stream = spark.readStream.schema(POLLS)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(markers_dir)


class SampleTables(AppendTables):
    """What the service writes: samples, outages and the polls that they cover."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, {"samples": BUSY_SAMPLES, "outages": OUTAGES, "polls": MARKERS})

    def read(self, name: str, numbered: bool = False) -> DataFrame:
        """As for every table; samples come one by one, idle ones included."""
        if name != "samples":
            return super().read(name, numbered)
        rounds = super().read("polls", numbered=True).groupBy("batch_id").agg(F.collect_set("polled_at").alias("times"))
        stored = super().read("samples", numbered=True).join(F.broadcast(rounds), "batch_id")
        every = at_times(stored, F.col("times"))
        return every.select(*SAMPLES.fieldNames(), *(["batch_id"] if numbered else []))


def output_tables(spark: SparkSession, out_root: str) -> SampleTables:
    return SampleTables(spark, f"{out_root}/batches")


def tier_tables(spark: SparkSession, out_root: str, names: list) -> Tiers:
    return Tiers(spark, f"{out_root}/tiers", names)


def daily_table(spark: SparkSession, out_root: str) -> VersionedTables:
    return VersionedTables(spark, f"{out_root}/daily_sums", {"daily": TIER})


def in_time(rows: DataFrame, rounds: DataFrame) -> DataFrame:
    """Polls or samples of complete rounds that were at most LATENESS_DAYS behind the newest poll of the
    rounds before. rows have the number of their round as batch_id. A watermark alone would
    judge by the end of a sample's day."""
    before = F.lag("as_of").over(Window.orderBy("version"))  # a row a round
    limits = rounds.select(F.col("version").alias("batch_id"), (before - F.expr(f"INTERVAL {LATENESS_DAYS} DAYS")).alias("limit"))
    return rows.join(F.broadcast(limits), "batch_id").where("limit is null or polled_at >= limit")


class PollService:
    """What one micro-batch does. Registry and roster are read once, when the service starts.

    tiers: any of 'latest', 'recent', 'daily', 'monthly' (maintained with expiry as one
    versioned set); daily_sums: calendar-day sums with a lateness limit instead of expiry.
    """

    def __init__(self, spark: SparkSession, tables_root: str, out_root: str, tiers=(),
                 daily_sums: bool = False):
        self.spark = spark
        self.listings_path = table_path(tables_root, "listings")
        inputs = Inputs(spark, tables_root)
        self.clusters, self.roster = inputs.clusters, inputs.roster
        self.out = output_tables(spark, out_root)
        self.tiers = tier_tables(spark, out_root, list(tiers)) if tiers else None
        if self.tiers is not None:
            initial = {n: read_table(spark, tables_root, "stored_" + n)
                       for n in ("daily", "monthly") if n in tiers}
            self.tiers.create_if_absent(initial)
        self.daily = daily_table(spark, out_root) if daily_sums else None
        if self.daily is not None:
            self.daily.create_if_absent()
        # tiers and sums are written before the outputs, so a stop may leave them ahead
        stored = [tables for tables in (self.tiers, self.daily) if tables is not None]
        done = {r["polled_at"] for r in self.out.read("polls").select("polled_at").collect()} if stored else set()
        self.ahead = {tables: tables.newest_polls() - done for tables in stored}

    def processed_until(self):
        """Greatest polled_at of the micro-batches committed so far, or None. Every
        micro-batch records it as the as_of of its commit."""
        latest = self.out.latest()
        return latest[1] if latest else None

    def _add(self, tables: VersionedTables, samples: DataFrame, new: DataFrame, polls: set, write) -> None:
        """Let `write` add the samples of polls that the tables do not hold yet."""
        missing = polls - self.ahead[tables]
        if missing != polls:
            wanted = [as_column(p) for p in sorted(missing)]
            samples, new = busy_where(samples, lambda at: at.isin(wanted)), new.where(F.col("polled_at").isin(wanted))
        if missing:
            # what the outputs still lack stays on record until they have it
            write(samples, new, tables.next_version(), missing | self.ahead[tables])

    def _refresh(self, samples: DataFrame, new: DataFrame, as_of, version: int, added: set) -> None:
        """Apply samples to the tiers. Only those that a tier keeps one by one are made one by one."""
        names, newest = self.tiers.schemas, as_column(as_of)
        since = minus_hours(newest, rollups.RECENT_HOURS) if "recent" in names else newest
        near = at_every_poll(busy_where(samples, lambda at: at >= since), new.where(F.col("polled_at") >= since))
        buckets = {"daily": rollups.day_of, "monthly": rollups.month_of}
        sums = {name: busy_rollup(samples, new, bucket) for name, bucket in buckets.items() if name in names}
        self.tiers.refresh(near, as_of, version, sums, added)

    def __call__(self, markers: DataFrame, batch_id: int) -> None:
        seen = self.out.read("polls").select("polled_at")
        new = (
            markers.groupBy("polled_at").agg(F.min("landed_at").alias("marked_at"))
            .join(seen, "polled_at", "left_anti")
        ).coalesce(1).cache()  # a row a poll
        polls = {r["polled_at"] for r in new.select("polled_at").collect()}
        if not polls:
            new.unpersist()
            return
        oldest, newest, number = min(polls), max(polls), self.out.next_id()
        before = self.processed_until()
        # as literals the new polls' times reach the scan, which then skips the history
        listings = self.spark.read.schema(LISTINGS).parquet(self.listings_path).where(
            F.col("polled_at").between(as_column(oldest), as_column(newest)))
        # read several times below, so only this step looks through all listings
        staged = scratch_location(self.spark, "new_lines")
        content = write_table(lines_by_marker(listings, new, self.clusters), staged)
        jobs = parse_listings(content, self.roster)
        # written once per micro-batch, where they stay, and read back for the tiers below
        samples = self.out.write("samples", busy_samples(person_facts(jobs, self.roster), self.roster, self.clusters), number)
        outages = silent_clusters(content, new, self.clusters)
        as_of = max(newest, before) if before is not None else newest
        if self.tiers is not None:
            self._add(self.tiers, samples, new, polls, lambda rows, at, version, added: self._refresh(rows, at, as_of, version, added))
        if self.daily is not None:
            kept, recent = samples, new
            if before is not None:
                limit = minus_days(as_column(before), LATENESS_DAYS)
                kept, recent = busy_where(samples, lambda at: at >= limit), new.where(F.col("polled_at") >= limit)
            self._add(self.daily, kept, recent, polls, lambda rows, at, version, added: self.daily.commit(
                {"daily": rollups.merge(self.daily.read("daily"), busy_rollup(rows, at, rollups.day_of))}, version, as_of, added))
        self.out.append({"outages": outages, "polls": new}, number, as_of)
        remove_own(self.spark, staged)
        for ahead in self.ahead.values():
            ahead -= polls
        new.unpersist()


def run(spark: SparkSession, markers_dir: str, tables_root: str, out_root: str, checkpoint: str,
        tiers=(), daily_sums: bool = False, available_now: bool = True, interval: str = "30 minutes",
        files_per_batch: int = None) -> PollService:
    """Start the service. With available_now it processes every marker present and
    stops; otherwise it runs every `interval` until stopped."""
    service = PollService(spark, tables_root, out_root, tiers, daily_sums)
    writer = poll_stream(spark, markers_dir, files_per_batch).writeStream.foreachBatch(service)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return service
