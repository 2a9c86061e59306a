"""What jobs leave behind: old versions go, rejected rows stay readable. And what an
installation brings along: its own text files."""

import datetime as dt
import os
from qtally.plans import text_archive, usage
from qtally.sinks.tables import VersionedTables
from tests.builders import roster_rows, ts, write_tables


def test_two_newest_versions_stay(spark, tmp_path):
    table = VersionedTables(spark, str(tmp_path), {"numbers": spark.range(1).schema})
    for version in range(5):
        table.commit({"numbers": spark.range(version)}, version)
    assert sorted(os.listdir(tmp_path / "numbers")) == ["version=3", "version=4"]
    again = VersionedTables(spark, str(tmp_path), table.schemas)
    assert again.latest() == (4, None) and again.read("numbers").count() == 4
    assert again.has(2) and not again.has(5)


def test_rejects_are_written_beside_the_samples(spark, tmp_path):
    tables = write_tables(
        spark, registry=[("s1", "me", "host", "Slurm"), ("s2", "me", "host", "unheard-of")],
        polls=[(ts("2024-03-09 23:30:00"),) * 2], roster_lines=roster_rows("=Ann_Lee=", "ann", "=Bo_Kim=", "=end="))
    assert usage.usage_samples(spark, tables, str(tmp_path / "samples")).count() == 1
    issues = lambda name: [r["problem"] for r in spark.read.parquet(str(tmp_path / "samples_rejects" / name)).collect()]
    assert (issues("registry"), issues("roster")) == (["unknown_dialect"], ["no_usernames"])


def test_text_files_read_in_several_parts(spark, tmp_path):
    texts = {
        "registry": "me s_1 host Slurm\nme s2\n\n",
        "roster": "".join(f"=Person_{i}=\nuser{i}\n" for i in range(300)) + "=end=\n",
        "sample_log": "".join(f"Person_{i} 1 1 0 0 0 0 s_1 2024-03-09 12:00:00\r\n" for i in range(301)) + "broken\n",
        "tuple_log": "('Person 7','1','1','0','0','0','0','s9','2024-03-09','12:00:00'),\n",
    }
    paths = {name: str(tmp_path / name) for name in texts}
    for name, text in texts.items():
        with open(paths[name], "w", newline="") as file:
            file.write(text)
    whole = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = text_archive.load_text_archive(spark, **paths, out=str(tmp_path / "out")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", whole)
    assert len(rows) == 302
    assert [r["login"] for r in rows if not r["known_person"]] == ["Person 300"]
    assert [r["cluster"] for r in rows if not r["known_cluster"]] == ["s9"]
    rejected = lambda name: sorted(r["line"] for r in spark.read.parquet(str(tmp_path / "out_rejects" / name)).collect())
    assert (rejected("registry"), rejected("sample_log")) == (["", "me s2"], ["broken"])
