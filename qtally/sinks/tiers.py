"""The four stored tiers maintained together: snapshot of the newest poll, raw samples
of the last 24 hours, daily buckets for 31 days and monthly buckets for five years.

Each refresh reads the newest committed version, applies one batch of samples and
commits all four tiers as the next version in one step. A version that is already
committed is skipped, so replaying a batch leaves the tiers unchanged. Every version
is read back from Parquet, which keeps the lineage of a long-running job short.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qtally.operators import rollups
from qtally.schemas import SAMPLES, TIER
from qtally.sinks.tables import VersionedTables, remove_own, write_table

TIER_SCHEMAS = {"latest": SAMPLES, "recent": SAMPLES, "daily": TIER, "monthly": TIER}


class Tiers(VersionedTables):
    def __init__(self, spark: SparkSession, root: str, names=None):
        names = names or list(TIER_SCHEMAS)
        super().__init__(spark, root, {n: TIER_SCHEMAS[n] for n in names})

    def refresh(self, batch: DataFrame, as_of, version: int, sums: dict = None, polls=None) -> bool:
        """Apply one batch of samples to every tier as one unit. Returns False when the
        version was already committed (a replay) and nothing was written.

        sums may hold the batch's rollups under 'daily' and 'monthly'; `batch` then needs
        only the samples of the last 24 hours, and is not looked at if no other tier is kept."""
        if self.has(version):
            return False
        # every tier reads the batch: write it once, so it is computed once and a lost
        # executor re-reads the written files instead of recomputing the whole batch
        staged = f"{self.root}/_batch/version={int(version)}"
        needed = as_of is None or not set(self.schemas) <= set(sums or {})
        if needed:
            batch = write_table(batch.select(*SAMPLES.fieldNames()), staged)
        if as_of is None:
            as_of = batch.agg(F.max("polled_at")).first()[0]
        as_of_col = F.lit(as_of).cast("timestamp_ntz")
        frames = {}
        for name in self.schemas:
            old = self.read(name)
            frames[name] = _next(name, old, batch, as_of_col, (sums or {}).get(name))
        self.commit(frames, version, as_of, polls)
        if needed:
            remove_own(self.spark, staged)
        return True


def _next(name: str, old: DataFrame, batch: DataFrame, as_of: Column, sums: DataFrame = None) -> DataFrame:
    if name == "latest":
        both = old.unionByName(batch)
        return rollups.latest_snapshot(both, both.agg(F.max("polled_at")).scalar())
    if name == "recent":
        return rollups.recent_window(old.unionByName(batch), as_of)
    if name == "daily":
        return rollups.expire_daily(rollups.merge(old, rollups.rollup_daily(batch) if sums is None else sums), as_of)
    return rollups.expire_monthly(rollups.merge(old, rollups.rollup_monthly(batch) if sums is None else sums), as_of)
