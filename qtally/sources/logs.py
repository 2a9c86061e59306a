"""Archived sample logs in their two formats.

Ten-field logs: `Login_Name rc rj qc qj hc hj cluster yyyy-MM-dd HH:mm:ss`, fields
separated by runs of white space, names with '_' for spaces.
Tuple logs: `('Login Name','rc',...,'cluster','yyyy-MM-dd','HH:mm:ss')`, one tuple per
line or all of a poll's tuples on one line; a quote inside a value is written twice.
Both readers quarantine what does not parse instead of failing or guessing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qtally import MEASURES
from qtally.functions.columns import combine, computed_once, display_name, tokens, unsigned_int

SAMPLE_COLUMNS = ["login", *MEASURES, "cluster", "polled_at"]


def _sample_fields(sample_log: DataFrame) -> DataFrame:
    t = tokens(F.col("line"))
    out = computed_once(sample_log, _t=t).select(
        "line_id", "file", "line",
        (F.size("_t") == 10).alias("_width_ok"),
        display_name(F.get("_t", F.lit(0))).alias("login"),
        *[unsigned_int(F.get("_t", F.lit(i + 1))).alias(m) for i, m in enumerate(MEASURES)],
        display_name(F.get("_t", F.lit(7))).alias("cluster"),
        combine(F.get("_t", F.lit(8)), F.get("_t", F.lit(9))).alias("polled_at"),
    )
    ok = F.col("_width_ok") & F.col("polled_at").isNotNull()
    for m in MEASURES:
        ok = ok & F.col(m).isNotNull()
    return out.withColumn("_ok", F.coalesce(ok, F.lit(False)))


def read_sample_log(sample_log: DataFrame) -> DataFrame:
    """Valid ten-field lines as samples, keyed by line_id."""
    return _sample_fields(sample_log).where("_ok").select("line_id", *SAMPLE_COLUMNS)


def sample_log_rejects(sample_log: DataFrame) -> DataFrame:
    """Lines that cannot be read as samples, exactly as stored."""
    return _sample_fields(sample_log).where(~F.col("_ok")).select("line_id", "file", "line")


# possessive, so that a long value does not exhaust the matcher's stack
_VALUE = r"'(?:[^']++|'')*+'"
_TUPLE = r"\(" + _VALUE + r"(?:," + _VALUE + r"){9}\)"


def _tuples(tuple_log: DataFrame) -> DataFrame:
    found = tuple_log.select(
        "line_id", "file", F.posexplode(F.regexp_extract_all(F.col("line"), F.lit(_TUPLE), 0)).alias("i", "tuple")
    )
    values = F.transform(
        F.regexp_extract_all(F.col("tuple"), F.lit(r"'((?:[^']++|'')*+)'"), 1),
        lambda v: F.replace(v, F.lit("''"), F.lit("'")),
    )
    v = F.col("_v")
    out = computed_once(found, _v=values).select(
        "line_id", (F.col("i") + 1).cast("bigint").alias("seq"), "file", "tuple",
        F.get(v, F.lit(0)).alias("login"),
        *[unsigned_int(F.get(v, F.lit(i + 1))).alias(m) for i, m in enumerate(MEASURES)],
        F.get(v, F.lit(7)).alias("cluster"),
        combine(F.get(v, F.lit(8)), F.get(v, F.lit(9))).alias("polled_at"),
    )
    ok = F.col("polled_at").isNotNull()
    for m in MEASURES:
        ok = ok & F.col(m).isNotNull()
    return out.withColumn("_ok", F.coalesce(ok, F.lit(False)))


def read_tuple_log(tuple_log: DataFrame) -> DataFrame:
    """Valid tuples as samples, keyed by (line_id, seq)."""
    return _tuples(tuple_log).where("_ok").select("line_id", "seq", *SAMPLE_COLUMNS)


def tuple_log_rejects(tuple_log: DataFrame) -> DataFrame:
    """Tuples with a non-numeric measure or a bad date or time, as they appear."""
    return _tuples(tuple_log).where(~F.col("_ok")).select("line_id", "seq", "file", "tuple")
