"""What several document operators share: words, document identity, staged tables and
running totals over a global order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qtally.sinks.tables import scratch_location, write_table

#: A word is a run of anything but the ASCII blank, tab, line feed, vertical tab, form
#: feed and carriage return. Python's bytes.split() cuts at the same six characters.
WORD = r"[^\x20\x09-\x0D]+"

#: Stands in for a missing document id: such a document comes after all others.
NO_ID = 2**63 - 1


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write df once to a new shared folder and return it as read back: later steps
    neither recompute it nor depend on the executors that made it."""
    return write_table(df, scratch_location(df.sparkSession, f"llm/{name}"))


#: An id that is never null and a hash of the text. Together they find a document again in
#: a join, even where ids are missing or repeated.
IDENTITY = {"doc": lambda: F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "version": lambda: F.xxhash64("text")}


def identified(docs: DataFrame) -> DataFrame:
    """(doc, version, text) of every row; null text counts as empty."""
    return docs.select(*(make().alias(name) for name, make in IDENTITY.items()), F.coalesce("text", F.lit("")).alias("text"))


def join_documents(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join all of docs's columns with those of found (doc, version, ...), which has at most
    one row per document. Columns of docs may have any names, even doc or version."""
    marked = docs.withColumns({f"__{name}": make() for name, make in IDENTITY.items()})
    found = found.withColumnsRenamed({name: f"__{name}" for name in IDENTITY})
    return marked.join(found, [f"__{name}" for name in IDENTITY], how).drop(*(f"__{name}" for name in IDENTITY))


def doc_id(doc: str = "doc") -> Column:
    """The id as it was given, null where `identified` had to stand in for it."""
    return F.when(F.col(doc) != NO_ID, F.col(doc)).alias("doc_id")


def running_total(df: DataFrame, order: list, value: str, total: str) -> DataFrame:
    """Add the sum of `value` over all rows up to and including this one in the global
    order of the columns `order`. Rows are range-partitioned, so no task holds more than
    its range; one small row per range then carries the totals across."""
    ranges = staged(df.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.groupBy("range").agg(F.sum(value).alias("sum")).select(
        "range", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("carried"))
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # one row per range, so as many as there are shuffle partitions
    return ranges.join(F.broadcast(carried), "range").withColumn(
        total, F.col("carried") + F.sum(value).over(within)).drop("range", "carried")
