"""Scalar Column expressions. All are built-in Spark functions, so they stay inside
whole-stage code generation; none evaluates Python per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qtally import MEASURES


def tokens(line: Column) -> Column:
    """Maximal runs of non-white-space, in order. Unlike split(trim(...)), a leading
    tab or a trailing CR does not produce empty tokens."""
    return F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def token(toks: Column, i: int) -> Column:
    """Token i (0-based), or '' when the line is shorter."""
    return F.coalesce(F.get(toks, F.lit(i)), F.lit(""))


def lenient_int(text: Column) -> Column:
    """Leading integer (optional sign, digits) of a size field, or 0 when there is none."""
    return F.coalesce(F.regexp_extract(text, r"^[+-]?[0-9]+", 0).try_cast("bigint"), F.lit(0).cast("bigint"))


def unsigned_int(text: Column) -> Column:
    """The value of a token made only of digits that fits in BIGINT, else NULL."""
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))


def signed_int(text: Column) -> Column:
    """The value of an optionally signed integer token that fits in BIGINT, else NULL."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def strip_ws(line: Column) -> Column:
    """Remove leading and trailing spaces, tabs and carriage returns."""
    return F.regexp_replace(line, r"^[ \t\r]+|[ \t\r]+$", "")


def drop_suffix(text: Column, suffix: str) -> Column:
    """Remove one occurrence of suffix at the end of text, if present."""
    n = len(suffix)
    return F.when(text.endswith(suffix), text.substr(F.lit(1), F.length(text) - n)).otherwise(text)


def header_name(line: Column) -> Column:
    """Text between the outer '=' of a roster header line, else NULL."""
    return F.when(line.rlike(r"^=.+=$"), F.regexp_extract(line, r"^=(.+)=$", 1))


def display_name(name: Column) -> Column:
    """Person and cluster names are displayed with spaces in place of underscores."""
    return F.translate(name, "_", " ")


def log_name(name: Column) -> Column:
    """Inverse direction of display_name, used by the ten-field log format."""
    return F.translate(name, " ", "_")


def or_zero(x: Column) -> Column:
    return F.coalesce(x, F.lit(0).cast("bigint"))


def sql_quote(value: Column) -> Column:
    """Single-quote a value, writing any quote inside it twice."""
    return F.concat(F.lit("'"), F.replace(value, F.lit("'"), F.lit("''")), F.lit("'"))


def tuple_literal(*values: Column) -> Column:
    """('v1','v2',...) with every value quoted and joined by commas."""
    return F.concat(F.lit("("), F.concat_ws(",", *[sql_quote(v) for v in values]), F.lit(")"))


def wall_date(ts: Column) -> Column:
    """yyyy-MM-dd of a zone-less timestamp, never shifted by the session zone."""
    return F.substring(ts.cast("string"), 1, 10)


def wall_time(ts: Column) -> Column:
    """HH:mm:ss of a zone-less timestamp, never shifted by the session zone."""
    return F.substring(ts.cast("string"), 12, 8)


def combine(d: Column, t: Column) -> Column:
    """A date token and a time token as TIMESTAMP_NTZ, or NULL unless both are real."""
    ok = d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & t.rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(ok, F.concat_ws(" ", d, t).try_cast("timestamp_ntz"))


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a wall-clock timestamp or date."""
    return F.trunc(ts.cast("date"), "month")


def measure_cols(prefix: str = "") -> list:
    return [F.col(prefix + m) for m in MEASURES]


def sum_measures() -> list:
    return [F.sum(m).cast("bigint").alias(m) for m in MEASURES]


def zero_measures() -> list:
    return [F.lit(0).cast("bigint").alias(m) for m in MEASURES]


def computed_once(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns that are evaluated once per row. Without this, a later filter on a
    value derived from them is pushed beneath their projection and re-evaluates the
    (regular-expression) work for every reference; a one-row inline stops that."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))
