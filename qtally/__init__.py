"""qtally: usage accounting for batch-computing clusters on Apache Spark.

Queue listings from Slurm, Torque, BQTools and Sun Grid Engine become counts of
running, queued and held cores and jobs per person and cluster for every poll,
and those samples feed a latest snapshot, a 24-hour tier, daily and monthly
rollups, archive readers and exports. Everything is expressed as DataFrame
transformations so that Catalyst plans it and the cluster runs it.
"""

MEASURES = ("rc", "rj", "qc", "qj", "hc", "hj")
DIALECT_NAMES = ("Slurm", "Torque", "BQTools", "SunGridEngine")

__all__ = ["MEASURES", "DIALECT_NAMES"]
