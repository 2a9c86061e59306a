"""Text exports of samples: ten-field log lines and one quoted-tuple line per poll,
the load format of the original database step. Both read back losslessly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qtally import MEASURES
from qtally.functions.columns import log_name, tuple_literal, wall_date, wall_time


def sample_log_lines(samples: DataFrame) -> DataFrame:
    """(polled_at, line) per sample; names use '_' for spaces, time on the wall clock."""
    ts = F.col("polled_at")
    line = F.concat_ws(
        " ", log_name(F.col("login")), *[F.col(m).cast("string") for m in MEASURES],
        log_name(F.col("cluster")), wall_date(ts), wall_time(ts),
    )
    return samples.select("polled_at", line.alias("line"))


def tuple_log_lines(samples: DataFrame) -> DataFrame:
    """(polled_at, line) per poll: the poll's tuples in code-point order joined by ', '.
    One poll's tuples are one group, bounded by people x clusters."""
    ts = F.col("polled_at")
    tup = tuple_literal(
        F.col("login"), *[F.col(m).cast("string") for m in MEASURES], F.col("cluster"), wall_date(ts), wall_time(ts)
    )
    return samples.groupBy("polled_at").agg(
        F.array_join(F.sort_array(F.collect_list(tup)), ", ").alias("line")
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the `line` column as text files."""
    lines.select("line").write.mode("overwrite").text(path)
