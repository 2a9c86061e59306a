"""Result tables and versioned tables.

Plain Parquet has no transactions, so a table that must never be seen half-written is
kept as versions: each version is written to its own folder, and only afterwards a
commit record (a one-row Parquet file appended to `<root>/commits`) makes it visible.
Readers take the newest committed version. A version id that is already committed is
never written again, which makes a replayed streaming micro-batch harmless. Versions are
committed in ascending order.
"""

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scratch_location(spark: SparkSession, name: str) -> str:
    """A new folder for one run's outputs: under `spark.checkpoint.dir`, or under the
    warehouse folder where that setting is absent. All executors must share that folder; Spark's
    default warehouse is a local one, so on a cluster one of the two has to be set."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/qtally/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> DataFrame:
    """Write df as Parquet and return the written table, which also ends the lineage."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_with_rejects(df: DataFrame, path: str, **rejects: DataFrame) -> DataFrame:
    """Write df to `path` and what was left out of it beside it, each kind of rejected row
    to `<path>_rejects/<kind>`."""
    for kind, rows in rejects.items():
        write_table(rows, f"{path}_rejects/{kind}")
    return write_table(df, path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


_COMMIT = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("as_of", T.TimestampNTZType(), True),
    T.StructField("committed_at", T.TimestampNTZType(), False),
    T.StructField("polls", T.ArrayType(T.TimestampNTZType()), True),
])


class VersionedTables:
    """A set of tables that change together. Version v of every table is written to
    `<root>/<name>/version=<v>`; one commit record in `<root>/commits` then makes the
    whole set visible at once. Of the versions that one object writes, the two newest stay:
    the current one and the one that a reader may still be using."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas)
        self._newest = None
        self._written = []

    def _commits_path(self) -> str:
        return f"{self.root}/commits"

    def _data_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/version={int(version)}"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(_COMMIT).parquet(self._commits_path())
        except Exception as err:  # nothing committed yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], _COMMIT)
            raise

    def latest(self):
        """(version, as_of) of the newest committed version, or None. The log is asked once
        per object and the answer then kept up to date by commit(): a set of tables has one
        writer at a time (the one streaming query of a checkpoint, or one batch job)."""
        if self._newest is None:
            newest = self.commits().agg(F.max(F.struct("version", "as_of"))).first()[0]
            self._newest = newest and tuple(newest)
        return self._newest

    def next_version(self) -> int:
        return (self.latest() or (-1, None))[0] + 1

    def newest_polls(self) -> set:
        """The polls that the newest version records as added."""
        newest = self.commits().agg(F.max_by("polls", "version")).first()[0]
        return set(newest or ())

    def has(self, version: int) -> bool:
        """Whether the version is committed, or is older than one that is."""
        latest = self.latest()
        return latest is not None and int(version) <= latest[0]

    def read(self, name: str, version=None) -> DataFrame:
        """Table `name` at the newest committed version (or the given one); empty if none."""
        if version is None:
            latest = self.latest()
            if latest is None:
                return self.spark.createDataFrame([], self.schemas[name])
            version = latest[0]
        return self.spark.read.schema(self.schemas[name]).parquet(self._data_path(name, version))

    def create_if_absent(self, initial: dict = None, version: int = -1) -> None:
        """Commit a first version (given rows, else empty tables) if none exists."""
        if self.latest() is None:
            initial = initial or {}
            frames = {n: initial.get(n, self.spark.createDataFrame([], s)) for n, s in self.schemas.items()}
            self.commit(frames, version)

    def commit(self, frames: dict, version: int, as_of=None, polls=None) -> None:
        """Write every table as `version`, then record the commit and the polls that it adds.
        Rewriting a version that a failed attempt left uncommitted replaces it."""
        for name, df in frames.items():
            cols = self.schemas[name].fieldNames()
            df.select(*cols).write.mode("overwrite").parquet(self._data_path(name, version))
        now = _dt.datetime.now().replace(microsecond=0)
        record = self.spark.createDataFrame([(int(version), as_of, now, polls and sorted(polls))], _COMMIT)
        record.coalesce(1).write.mode("append").parquet(self._commits_path())
        self._newest = (int(version), as_of)
        self._written.append(int(version))
        for old in self._written[:-2]:
            for name in self.schemas:
                remove_own(self.spark, self._data_path(name, old))
        self._written = self._written[-2:]


class AppendTables:
    """Append-only tables fed one batch at a time. Batch b writes `<root>/<name>/batch_id=<b>/`
    for each table, then one commit record; readers see only committed batches, and a
    committed batch is never written again. Batches are numbered here, not by their source."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas)
        self._log = VersionedTables(spark, f"{self.root}/_batches", {})

    def data_path(self, name: str) -> str:
        """The folder of a table, which also holds a batch that is not committed yet."""
        return f"{self.root}/{name}"

    def has(self, batch_id: int) -> bool:
        return self._log.has(batch_id)

    def commits(self) -> DataFrame:
        return self._log.commits()

    def latest(self):
        """(batch id, as_of) of the newest committed micro-batch, or None."""
        return self._log.latest()

    def next_id(self) -> int:
        return self._log.next_version()

    def read(self, name: str, numbered: bool = False) -> DataFrame:
        """All committed rows of a table, with the number of their batch as batch_id if asked."""
        schema = self.schemas[name]
        full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType(), True)])
        wanted = full if numbered else schema
        latest = self.latest()
        if latest is None:
            return self.spark.createDataFrame([], wanted)
        data = self.spark.read.schema(full).parquet(self.data_path(name))
        # only a micro-batch after the newest committed one can be half-written
        return data.where(F.col("batch_id") <= latest[0]).select(*wanted.fieldNames())

    def write(self, name: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a table's rows of a batch and return them as stored. Readers of the table see
        them once append() has committed the batch; a repeated attempt replaces them."""
        return write_table(df.select(*self.schemas[name].fieldNames()), f"{self.data_path(name)}/batch_id={int(batch_id)}")

    def append(self, frames: dict, batch_id: int, as_of=None) -> bool:
        """Write the frames, if any are left to write, and commit the batch."""
        if self.has(batch_id):
            return False
        for name, df in frames.items():
            self.write(name, df, batch_id)
        self._log.commit({}, batch_id, as_of)
        return True
