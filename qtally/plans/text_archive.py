"""Start an installation from its own text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qtally.functions.columns import display_name
from qtally.operators.archive import tagged
from qtally.plans.context import dimension
from qtally.sinks.tables import scratch_location, write_with_rejects
from qtally.sources import logs, text_files
from qtally.sources.registry import read_registry
from qtally.sources.roster import read_roster


def _known(names: DataFrame, column: str, flag: str) -> DataFrame:
    return names.select(display_name(F.col(column)).alias("name")).distinct().withColumn(flag, F.lit(True))


def load_text_archive(spark: SparkSession, registry: str, roster: str, sample_log: str, tuple_log: str,
                      out: str = None) -> DataFrame:
    """The samples in an installation's log files, each with whether the roster knows its
    person and the registry its cluster. The arguments are the files' paths.

    One row per readable log line or tuple, repeats included. The result is written as a
    table, with the registry lines, log lines and tuples that cannot be read beside it."""
    sample_lines, tuple_lines = (text_files.read_lines(spark, path, "line_id") for path in (sample_log, tuple_log))
    people = read_roster(text_files.read_lines(spark, roster, "line_no"))
    clusters = read_registry(text_files.read_registry_file(spark, registry))
    found = tagged(logs.read_sample_log(sample_lines), "sample_log").unionByName(
        tagged(logs.read_tuple_log(tuple_lines), "tuple_log"))
    for names, column, flag in (
        (dimension(_known(people, "person", "known_person"), "people"), "login", "known_person"),
        (dimension(_known(clusters, "cluster", "known_cluster"), "aliases"), "cluster", "known_cluster"),
    ):
        found = found.join(names, F.col(column) == F.col("name"), "left").drop("name").withColumn(flag, F.coalesce(flag, F.lit(False)))
    return write_with_rejects(
        found.select("source", *logs.SAMPLE_COLUMNS, "known_person", "known_cluster"), out or scratch_location(spark, "text_archive"),
        registry=text_files.registry_file_rejects(spark, registry),
        sample_log=logs.sample_log_rejects(sample_lines), tuple_log=logs.tuple_log_rejects(tuple_lines))
