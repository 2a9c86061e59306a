"""What happened to each job from one poll to the next, told as polls complete.

For every cluster the service keeps which jobs stood in the queue at its last poll, and with what
status. A new poll is compared with that; only differences are written. A poll at which a cluster
printed nothing says nothing about its jobs and is passed over.

Events, the queue after them and the polls that they cover become visible in one commit. A
micro-batch that is repeated after a stop finds its polls there and tells nothing twice, also with
a new checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qtally.functions.time import as_column
from qtally.operators.jobs import job_lines
from qtally.schemas import LISTINGS
from qtally.sinks.tables import AppendTables, remove_own
from qtally.sources.listings import lines_by_marker, poll_markers
from qtally.sources.registry import read_registry, require_clusters
from qtally.sources.tables import read_table, table_path
from qtally.streaming.service import MARKERS, poll_stream

EVENTS = T.StructType([
    T.StructField("cluster", T.StringType(), True),
    T.StructField("job_id", T.StringType(), True),
    T.StructField("polled_at", T.TimestampNTZType(), True),
    T.StructField("before", T.StringType(), True),
    T.StructField("after", T.StringType(), True),
])
QUEUE = T.StructType([T.StructField(name, T.StringType(), True) for name in ("cluster", "job_id", "status")])
ABSENT = "absent"


def poll_turns(lines: DataFrame, markers: DataFrame) -> DataFrame:
    """The polls at which each cluster printed anything, numbered from 1 in the order in which
    they were marked: cluster, polled_at, turn, next_at. A row a cluster and poll."""
    order = Window.partitionBy("cluster").orderBy("marked_at", "polled_at")
    return lines.select("cluster", "polled_at").distinct().join(markers, "polled_at").select(
        "cluster", "polled_at", F.row_number().over(order).alias("turn"), F.lead("polled_at").over(order).alias("next_at"))


def job_statuses(jobs: DataFrame) -> DataFrame:
    """(cluster, job_id, polled_at, status): of a job with several lines, one that runs counts
    before one that is queued, and that before one that is held."""
    flag = lambda name: F.when(F.max(name), F.lit(name))
    return jobs.where(F.col("job_id").rlike("^[0-9]")).groupBy("cluster", "job_id", "polled_at").agg(
        F.coalesce(*map(flag, ("running", "queued", "held")), F.lit("other")).alias("status"))


def follow_jobs(statuses: DataFrame, turns: DataFrame, queue: DataFrame) -> DataFrame:
    """Each job's statuses in the order of turns, after that in the `queue` as it was before
    (turn 0), with two columns: `events` that begin with this status, and whether the job
    `stays`, that is, stands so in the queue after the last turn.

    Only polls at which a job was seen have a row: one that is missing at the next turn has left."""
    first = turns.where("turn = 1").select("cluster", F.col("polled_at").alias("next_at"))
    before = queue.join(first, "cluster", "left").select(
        "cluster", "job_id", "status", F.lit(0).alias("turn"), F.lit(None).cast("timestamp_ntz").alias("polled_at"), "next_at")
    rows = statuses.join(turns, ["cluster", "polled_at"]).select(before.columns).unionByName(before)
    job = Window.partitionBy("cluster", "job_id").orderBy("turn")
    earlier = F.when(F.lag("turn").over(job) == F.col("turn") - 1, F.lag("status").over(job))
    left = F.coalesce(F.lead("turn").over(job) != F.col("turn") + 1, F.lit(True))
    event = lambda at, old, new: F.struct(at.alias("polled_at"), old.alias("before"), new.alias("after"))
    found = F.array(
        event(F.col("polled_at"), F.coalesce(earlier, F.lit(ABSENT)), F.col("status")),
        event(F.when(left, F.col("next_at")), F.col("status"), F.lit(ABSENT)))
    return rows.select("cluster", "job_id", "status", F.col("next_at").isNull().alias("stays"), found.alias("events")).withColumn(
        "events", F.filter("events", lambda e: e["polled_at"].isNotNull() & (e["before"] != e["after"])))


class JobEventService:
    """What one micro-batch does. The registry is read once, when the service starts."""

    def __init__(self, spark: SparkSession, tables_root: str, out_root: str):
        self.spark = spark
        self.listings_path = table_path(tables_root, "job_listings")
        self.clusters = require_clusters(read_registry(read_table(spark, tables_root, "registry"))).cache()
        self.out = AppendTables(spark, f"{out_root}/job_events", {"events": EVENTS, "queue": QUEUE, "polls": MARKERS})
        self.written = []

    def queue(self) -> DataFrame:
        """The jobs in each cluster's queue at its last poll so far: cluster, job_id, status."""
        newest = (self.out.latest() or (-1, None))[0]
        return self.out.read("queue", numbered=True).where(F.col("batch_id") == newest).drop("batch_id")

    def __call__(self, markers: DataFrame, batch_id: int) -> None:
        new = poll_markers(markers).join(self.out.read("polls").select("polled_at"), "polled_at", "left_anti").cache()
        oldest, newest = new.agg(F.min("polled_at"), F.max("polled_at")).first()
        if oldest is not None:
            # as literals the polls' times reach the scan, which then skips the history
            listings = self.spark.read.schema(LISTINGS).parquet(self.listings_path).where(
                F.col("polled_at").between(as_column(oldest), as_column(newest)))
            lines = lines_by_marker(listings, new, self.clusters)
            followed = follow_jobs(job_statuses(job_lines(lines)), poll_turns(lines, new), self.queue()).persist()
            events = followed.select("cluster", "job_id", F.inline("events"))
            number = self.out.next_id()
            self.out.append({"events": events, "queue": followed.where("stays"), "polls": new}, number, newest)
            followed.unpersist()
            self._forget_old_queues(number)
        new.unpersist()

    def _forget_old_queues(self, number: int) -> None:
        """Of the queues that this object wrote, the newest stays, and the one before it for
        those who are still reading it."""
        self.written.append(number)
        for old in self.written[:-2]:
            remove_own(self.spark, f"{self.out.data_path('queue')}/batch_id={old}")
        self.written = self.written[-2:]


def run(spark: SparkSession, markers_dir: str, tables_root: str, out_root: str, checkpoint: str,
        available_now: bool = True, interval: str = "30 minutes", files_per_batch: int = None) -> JobEventService:
    """Start the service. With available_now it processes every marker present and stops;
    otherwise it runs every `interval` until stopped. `out.read("events")` returns the events."""
    service = JobEventService(spark, tables_root, out_root)
    writer = poll_stream(spark, markers_dir, files_per_batch).writeStream.foreachBatch(service).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
    if available_now:
        query.awaitTermination()
    return service
