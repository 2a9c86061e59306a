"""Declared schemas of every input table and of the main outputs.

Inputs are always read with these schemas; nothing is inferred.
"""

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampNTZType()
_D = T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_MEASURE_FIELDS = [(m, _L) for m in ("rc", "rj", "qc", "qj", "hc", "hj")]

REGISTRY = _struct(("cluster", _S), ("account", _S), ("address", _S), ("dialect", _S))
POLLS = _struct(("polled_at", _TS), ("landed_at", _TS))
ROSTER_LINES = _struct(("line_no", _L), ("line", _S))
LISTINGS = _struct(
    ("polled_at", _TS), ("cluster", _S), ("chunk", _S), ("pos", _L), ("line", _S), ("landed_at", _TS)
)
REPORTS = _struct(("report_id", _L), ("polled_at", _TS), ("cluster", _S), ("body", _S))
SAMPLE_LOG = _struct(("line_id", _L), ("file", _S), ("line", _S))
TUPLE_LOG = _struct(("line_id", _L), ("file", _S), ("line", _S))
TIER = _struct(("login", _S), *_MEASURE_FIELDS, ("cluster", _S), ("d", _D), ("pts", _L))
SAMPLES = _struct(("login", _S), *_MEASURE_FIELDS, ("cluster", _S), ("polled_at", _TS))

TABLES = {
    "registry": REGISTRY,
    "polls": POLLS,
    "roster_lines": ROSTER_LINES,
    "listings": LISTINGS,
    "job_listings": LISTINGS,
    "reports": REPORTS,
    "sample_log": SAMPLE_LOG,
    "tuple_log": TUPLE_LOG,
    "stored_daily": TIER,
    "stored_monthly": TIER,
}
