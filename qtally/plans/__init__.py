"""Runnable jobs. Every function here takes (spark, tables_dir), reads the input
tables stored there as <name>.parquet, runs one job and returns its result DataFrame.
Jobs that maintain a table write it under the session's shared checkpoint folder."""
