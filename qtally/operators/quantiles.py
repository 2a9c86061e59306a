"""Quantiles of any period from small stored summaries of single days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How many values a summary (a KLL sketch) keeps apart. At 2048, the rank of an answer is
#: off by about 0.15% of the values, whatever their number; up to 2048 values it is exact.
DETAIL = 2048


def daily_summaries(samples: DataFrame, value: str, detail: int = DETAIL) -> DataFrame:
    """(cluster, d, n, summary) of the values in each cluster's samples of each day."""
    return samples.groupBy("cluster", F.col("polled_at").cast("date").alias("d")).agg(
        F.count("*").alias("n"), F.kll_sketch_agg_bigint(value, detail).alias("summary"))


def quantiles(summaries: DataFrame, period: Column, detail: int = DETAIL, **shares: float) -> DataFrame:
    """Per cluster and period the number of values and a column per share, such as p50=0.5.
    period maps the date d to a label; days outside are left out beforehand."""
    merged = summaries.groupBy("cluster", period).agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("summary", detail).alias("summary"))
    return merged.withColumns({
        name: F.kll_sketch_get_quantile_bigint("summary", F.lit(share).cast("double")) for name, share in shares.items()}).drop("summary")
