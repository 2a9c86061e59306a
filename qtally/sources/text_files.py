"""An installation's own text files in the form of the input tables. Only a line feed ends
a line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qtally.functions.columns import tokens


def read_lines(spark: SparkSession, path: str, number: str) -> DataFrame:
    """(`number`, file, line) of a text file or a folder of them. The numbers are distinct
    and grow down each file, with gaps where Spark reads a file in several parts."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.monotonically_increasing_id().alias(number), F.col("_metadata.file_name").alias("file"), F.col("value").alias("line"))


def _registry_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_lines(spark, path, "line_no").withColumn("fields", tokens(F.col("line")))


def read_registry_file(spark: SparkSession, path: str) -> DataFrame:
    """The registry table from lines "account cluster address dialect"."""
    field = lambda n, name: F.get("fields", F.lit(n)).alias(name)
    return _registry_lines(spark, path).where(F.size("fields") == 4).select(
        field(1, "cluster"), field(0, "account"), field(2, "address"), field(3, "dialect"))


def registry_file_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a registry file that do not have four fields, as they are."""
    return _registry_lines(spark, path).where(F.size("fields") != 4).select("file", "line")
