"""Batch jobs that write tables to an output directory.

Each job also has a `(spark, data_dir)` entry point that runs it on the standard input tables,
writes to a new directory under `spark.checkpoint.dir`, and returns the stored result.
"""
