"""Mix documents from several sources to target weights by weighted fair queueing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qtally.llm.common import NO_ID, WORD, join_documents, running_total, staged


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most: int) -> DataFrame:
    """Add to (source, weight, source_size) the level at which the queue is cut and each
    source's target. The sources share the sum of all sizes by weight; no target exceeds
    `most` times its source's size, and what is left over goes to the others by weight.

    A source fills up at level most * size / weight. Going through the sources in that
    order, the level is the one at the first that is not full, which is the highest of
    those that fit. There is one row per source here, however many documents they have."""
    cap, by_level = most * F.col("source_size"), Window.orderBy(F.col("full_at"), F.col("source"))
    before, onward = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sizes.withColumn("full_at", cap / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(onward))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.col("level")))
        .drop("full_at", "level")
    )


def mix(docs: DataFrame, weights: DataFrame, most: int = 3) -> DataFrame:
    """Decide how often each document is taken. `docs` has doc_id, source and text,
    `weights` (source, weight) a positive weight for every source, the null one included.

    Documents wait in their source's queue in a shuffled but repeatable order, the whole
    queue up to `most` times over. A place in the queue has the virtual finish time
    "words of the source so far / weight". All places are sorted by that time, and the mix
    ends where it would exceed the corpus's number of words. So each source comes within
    one document of its target.

    Returns doc_id, version (a hash of the text), source, size, source_size, target and
    copies. A document without words is never taken. Every row counts as a document of
    its own, also one that repeats another."""
    sized = staged(docs.select("doc_id", F.xxhash64("text").alias("version"), "source", word_count(F.col("text")).alias("size"),
                               F.monotonically_increasing_id().alias("row")), "sizes")
    sized = sized.withColumn("shuffle", F.xxhash64("doc_id", "version"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = weights.join(sizes, weights["source"].eqNullSafe(sizes["source"])).select(weights["source"], "weight", "source_size")
    sources = source_targets(sources, most)
    # words of the sources before this one, to start each queue at 0
    earlier = Window.orderBy("source").rowsBetween(Window.unboundedPreceding, -1)
    sources = sources.withColumn("earlier", F.coalesce(F.sum("source_size").over(earlier), F.lit(0)))
    queued = running_total(sized, ["source", "shuffle", "doc_id", "row"], "size", "so_far")
    sources = staged(sources, "sources").withColumnRenamed("source", "name")
    places = (
        queued.join(sources, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
        .withColumn("finish", (F.col("so_far") - F.col("earlier") + F.col("turn") * F.col("source_size")) / F.col("weight"))
        .drop("name", "weight", "earlier", "so_far")
    )
    taken = (F.col("mixed") <= F.col("budget")) & (F.col("size") > 0)
    return (
        running_total(places, ["finish", "source", "shuffle", "doc_id", "row"], "size", "mixed")
        .groupBy("row", "doc_id", "version", "source", "size", "source_size", "target")
        .agg(F.count(F.when(taken, 1)).alias("copies")).drop("row")
    )


def mixed_documents(docs: DataFrame, weights: DataFrame, most: int = 3) -> DataFrame:
    """The rows of docs as often as `mix` takes them. Rows that repeat both id and text are
    taken as often as the one of them that is taken most."""
    taken = mix(docs, weights, most).where("copies > 0").groupBy(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc"), "version").agg(
        F.max("copies").cast("int").alias("__copies"))
    return join_documents(docs, taken, "inner").withColumn("__copies", F.explode(F.sequence(F.lit(1), "__copies"))).drop("__copies")


def alternating_weights(docs: DataFrame, weights: tuple = (5, 2, 1)) -> DataFrame:
    """(source, weight): the sources by code point, null last, get the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.pmod(place, F.lit(len(weights)))
    return docs.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).alias("weight"))
