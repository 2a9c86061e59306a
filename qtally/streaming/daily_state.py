"""Calendar-day sums of the poll service's samples, kept in Spark's state store.

The stored samples are read as a stream and added up in windows of one day. The watermark lets a
day go from the state once no sample can reach it any more; the sums themselves are kept in a
table. Each micro-batch writes whole sums of the days that it touched, so a repeated one changes
nothing. For many people and clusters, set spark.sql.streaming.stateStore.providerClass to the
RocksDB provider, which keeps the state on disk.

Run it after the service, or between its rounds: samples of a round that is not complete are
left for later.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qtally import MEASURES
from qtally.functions.columns import sum_measures
from qtally.operators.rollups import TIER_COLUMNS, TIER_KEY, day_of
from qtally.operators.usage import busy_where, poll_counts, usage_and_counts
from qtally.schemas import TIER
from qtally.sinks.tables import VersionedTables
from qtally.streaming.service import BUSY_SAMPLES, LATENESS_DAYS, in_time, output_tables

_DAY = 86_400_000_000


def _as_instant(ts: Column) -> Column:
    """Watermarks need instants. Read as if clocks showed Greenwich time, a wall-clock day is a
    day of instants in every session time zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), ts))


def run(spark: SparkSession, out_root: str, checkpoint: str, files_per_batch: int = None) -> VersionedTables:
    """Add what the service has written to `out_root` since the last run, and return the
    table `daily`, in which every (login, cluster, d) has its sums and number of samples."""
    sums = VersionedTables(spark, f"{out_root}/daily_state", {"daily": TIER})
    sums.create_if_absent()
    outputs = output_tables(spark, out_root)
    stream = spark.readStream.schema(T.StructType([*BUSY_SAMPLES, T.StructField("batch_id", T.LongType())]))
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    # idle polls are counted by day, so that they need no row each
    polls = in_time(outputs.read("polls", numbered=True), outputs.commits())
    rounds = poll_counts(polls, day_of, "batch_id", "limit").groupBy("batch_id", "limit").agg(
        F.collect_list(F.struct("polled_at", "pts")).alias("counts"))
    samples = stream.parquet(outputs.data_path("samples")).join(F.broadcast(rounds), "batch_id")
    samples = busy_where(samples, lambda at: F.col("limit").isNull() | (at >= F.col("limit")))
    days = (
        usage_and_counts(samples)
        .withColumn("at", _as_instant(F.col("polled_at"))).withWatermark("at", f"{LATENESS_DAYS} days")
        .groupBy(F.window("at", "1 day").alias("day"), "login", "cluster").agg(*sum_measures(), F.sum("pts").alias("pts"))
        .select("login", *MEASURES, "cluster", F.date_from_unix_date((F.unix_micros("day.start") / _DAY).cast("int")).alias("d"), "pts")
    )

    def store(changed: DataFrame, batch_id: int) -> None:
        changed = changed.select(*TIER_COLUMNS).persist()
        if not changed.isEmpty():
            kept = sums.read("daily").join(changed, TIER_KEY, "left_anti")
            sums.commit({"daily": kept.select(*TIER_COLUMNS).unionByName(changed)}, sums.next_version())
        changed.unpersist()

    query = days.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
    return sums
