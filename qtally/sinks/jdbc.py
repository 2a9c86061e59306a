"""Delivery of the stored tiers to a relational database for dashboards, through
Spark's JDBC writer. The database and its driver jar are supplied by the deployment."""

from pyspark.sql import DataFrame


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict = None, mode: str = "overwrite",
                partitions: int = 8) -> None:
    """Write df to `table` at `url`. Writes use at most `partitions` parallel connections,
    which bounds the load put on the database; Spark's writer merges partitions beyond
    that without a shuffle."""
    (df.write.option("numPartitions", int(partitions))
     .jdbc(url=url, table=table, mode=mode, properties=properties or {}))


def export_tiers(tiers: dict, url: str, prefix: str = "", properties: dict = None) -> None:
    """Write each tier frame (name -> DataFrame) to the table `<prefix><name>`."""
    for name, df in tiers.items():
        export_jdbc(df, url, prefix + name, properties)
