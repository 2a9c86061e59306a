"""Cluster registry: which clusters are polled, under which alias, with which dialect.

A registry row is usable only if its dialect is one the parsers know, its alias is not
claimed by another different row, and no field is missing. Exact repeats count once.
The registry is a small dimension (one row per cluster), so a window over it is cheap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qtally import DIALECT_NAMES
from qtally.functions.columns import display_name

_COLS = ("cluster", "account", "address", "dialect")


def _with_problem(registry: DataFrame) -> DataFrame:
    rows = registry.select(*_COLS).distinct()
    same_alias = F.count(F.lit(1)).over(Window.partitionBy("cluster"))
    known = F.coalesce(F.col("dialect").isin(*DIALECT_NAMES), F.lit(False))
    missing = F.greatest(*[F.col(c).isNull() for c in _COLS])
    problem = (
        F.when(~known, F.lit("unknown_dialect"))
        .when(same_alias > 1, F.lit("conflicting_alias"))
        .when(missing, F.lit("missing_field"))
    )
    return rows.withColumn("problem", problem)


def read_registry(registry: DataFrame) -> DataFrame:
    """One usable row per cluster alias: cluster, account, address, dialect."""
    return _with_problem(registry).where(F.col("problem").isNull()).select(*_COLS)


def registry_issues(registry: DataFrame) -> DataFrame:
    """Distinct unusable registry rows with the first reason that rejects them."""
    return _with_problem(registry).where(F.col("problem").isNotNull()).select(*_COLS, "problem")


def require_clusters(valid: DataFrame) -> DataFrame:
    """Fail early when no cluster is usable. The registry has one row per cluster, so this
    check reads a handful of rows."""
    if valid.isEmpty():
        raise ValueError("the cluster registry has no usable cluster")
    return valid


def alias_list(valid: DataFrame) -> Column:
    """All valid aliases as one sorted array value (a scalar subquery over the registry)."""
    return valid.agg(F.sort_array(F.collect_set("cluster"))).scalar()


def display_alias_list(valid: DataFrame) -> Column:
    """All valid aliases in display form (underscores as spaces), deduplicated and sorted."""
    return valid.agg(F.sort_array(F.collect_set(display_name(F.col("cluster"))))).scalar()
