"""How long a job will wait, judged by what is known when it is submitted and learned from
earlier jobs."""

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qtally.sinks.tables import write_table

#: What a prediction is made of: the usual wait on the cluster, that of the user, the job's size,
#: whether it has to be held first, and how many cores are queued before it.
FEATURES = ["cluster_level", "user_level", "size", "is_held", "ahead"]
#: A user's own waits count as much as those of everyone after so many jobs.
TRUSTED_JOBS = 20


def as_level(hours: Column) -> Column:
    """Waits are compared by ratio: a minute instead of an hour is as wrong as a day instead of
    two months."""
    return F.log1p(hours)


def queued_cores(jobs: DataFrame) -> DataFrame:
    """Cores that waited in each cluster's queue at each poll: a row a cluster and poll."""
    return jobs.groupBy("cluster", "polled_at").agg(F.sum(F.when(F.col("queued"), F.col("cores")).otherwise(0)).alias("queue"))


def submissions(jobs: DataFrame) -> DataFrame:
    """Every job as it was at its first poll, with nothing that was printed later: cluster, job_id,
    username, first_seen, size, is_held, runs and ahead."""
    at_first = lambda value: F.min(F.struct("polled_at", value.alias("value")))["value"]
    first = jobs.where(F.col("job_id").rlike("^[0-9]")).groupBy("cluster", "job_id").agg(
        F.min("polled_at").alias("first_seen"), at_first(F.col("username")).alias("username"), (-at_first(-F.col("cores"))).alias("cores"),
        (~at_first(~F.col("held"))).alias("held"), (~at_first(~F.col("queued"))).alias("queued"), (~at_first(~F.col("running"))).alias("runs"))
    own = F.when(F.col("queued"), F.col("cores")).otherwise(0)
    return first.join(queued_cores(jobs).withColumnRenamed("polled_at", "first_seen"), ["cluster", "first_seen"]).select(
        "cluster", "job_id", "username", "first_seen", "runs", *job_features(F.col("cores"), F.col("held"), F.col("queue") - own))


def job_features(cores: Column, held: Column, ahead: Column) -> list[Column]:
    scale = lambda n: F.log1p(F.greatest(n, F.lit(0)).cast("double"))
    return [scale(cores).alias("size"), held.cast("double").alias("is_held"), scale(ahead).alias("ahead")]


@dataclass
class WaitModel:
    """Usual levels by cluster and by user, that of all jobs, and boosted trees over FEATURES.
    Without any earlier job there are no trees, and every wait is taken to be 0."""

    clusters: DataFrame
    users: DataFrame
    overall: float
    trees: GBTRegressionModel | None

    def described(self, jobs: DataFrame) -> DataFrame:
        """Add the levels, and all FEATURES as one vector. Unknown clusters and users count as
        the usual one."""
        known = jobs.join(self.clusters, "cluster", "left").join(self.users, "username", "left").fillna(
            self.overall, ["cluster_level", "user_level"])
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)

    def predict(self, jobs: DataFrame) -> DataFrame:
        """Add predicted_h, the hours that each of the jobs will wait. One that runs already
        does not."""
        if self.trees is None:
            return jobs.withColumn("predicted_h", F.lit(0.0))
        hours = F.when(F.col("runs"), 0.0).otherwise(F.expm1(F.greatest("prediction", F.lit(0.0))))
        return self.trees.transform(self.described(jobs)).select(*jobs.columns, hours.alias("predicted_h"))

    def save(self, path: str) -> None:
        """Write the model to a new folder, from which `load_model` reads it."""
        write_table(self.clusters, f"{path}/clusters", "error")
        write_table(self.users, f"{path}/users", "error")
        write_table(self.clusters.sparkSession.createDataFrame([(self.overall, self.trees is not None)], "level double, trees boolean"), f"{path}/overall", "error")
        if self.trees is not None:
            self.trees.save(f"{path}/trees")


def load_model(spark: SparkSession, path: str) -> WaitModel:
    overall = spark.read.parquet(f"{path}/overall").first()
    trees = GBTRegressionModel.load(f"{path}/trees") if overall["trees"] else None
    return WaitModel(spark.read.parquet(f"{path}/clusters"), spark.read.parquet(f"{path}/users"), overall["level"], trees)


def learn_waits(jobs: DataFrame) -> WaitModel:
    """Learn from started jobs, given as `submissions` with wait_h. Those that ran at their first
    poll already are left out: nobody asks how long they will wait.

    The rows are laid out by job, so that the trees do not depend on how the jobs were read."""
    job, parts = ["cluster", "job_id"], int(jobs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    waited = jobs.where("not runs and wait_h is not null").withColumn("level", as_level(F.col("wait_h"))).repartition(
        parts, *job).sortWithinPartitions(*job).persist()
    overall = waited.agg(F.percentile_approx("level", 0.5, 10000)).first()[0]
    clusters = waited.groupBy("cluster").agg(F.percentile_approx("level", 0.5, 10000).alias("cluster_level"))
    n = F.count("*")
    users = waited.groupBy("username").agg(((F.sum("level") + TRUSTED_JOBS * F.lit(overall or 0.0)) / (n + TRUSTED_JOBS)).alias("user_level"))
    model = WaitModel(clusters, users, overall or 0.0, None)
    if overall is not None:
        # absolute errors of levels: a few jobs that wait for weeks do not pull up all others
        trees = GBTRegressor(labelCol="level", lossType="absolute", maxIter=20, maxDepth=5, seed=1)
        model.trees = trees.fit(model.described(waited))
    waited.unpersist()
    return model


def prediction_error(predicted: DataFrame) -> DataFrame:
    """One row: how many of the jobs have started, and by how much their predictions are off on
    average, as a difference of levels."""
    off = F.abs(as_level(F.col("predicted_h")) - as_level(F.col("wait_h")))
    return predicted.agg(F.count("wait_h").alias("jobs"), F.avg(off).alias("error"))
