"""Small input tables written by the tests themselves, laid out like the real ones."""

import datetime as dt
import os
import tempfile

from qtally.schemas import TABLES


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def write_tables(spark, **rows) -> str:
    """Write each given table (list of tuples in schema order) as <dir>/<name>.parquet.
    Tables not given are written empty."""
    folder = tempfile.mkdtemp(prefix="qtally-case-")
    for name, schema in TABLES.items():
        data = rows.get(name, [])
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def roster_rows(*lines):
    return [(i, line) for i, line in enumerate(lines)]


def listing_rows(polled_at, lines, chunk="chunk-000", landed_at=None):
    """lines: (cluster, text) pairs; pos counts per cluster from 0."""
    landed = landed_at or polled_at
    pos = {}
    out = []
    for cluster, text in lines:
        p = pos.get(cluster, 0)
        pos[cluster] = p + 1
        out.append((polled_at, cluster, chunk, p, text, landed))
    return out
