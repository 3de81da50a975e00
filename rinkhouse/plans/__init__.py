"""Batch jobs, grouped by subject area.

Most jobs consist of two functions. One implements the logic and takes DataFrames or a `Warehouse`. The other is
the entry point, named after the job, which takes `(spark, data_dir)` and runs the logic on the tables in that
directory. Any writes go to a new warehouse under `spark.checkpoint.dir`, leaving `data_dir` unchanged.
"""
