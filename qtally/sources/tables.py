"""Scans of the input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from qtally.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table stored as <root>/<name>.parquet, never inferring a schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a scan over the cluster's cores when its input has fewer splits
    than cores (one large file, say), so parsing runs in parallel. Partitioning by the
    row key lets a later aggregate on a superset of the key reuse this exchange. A scan
    that is already split widely is returned unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)
