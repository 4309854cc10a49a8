"""Runnable jobs. Each reads the tables in `data_dir` and returns its result as a DataFrame.

`data_dir` is a directory, or `tables:<namespace>` to read from a namespace in the Spark catalog.
Jobs that accept `out_dir` also publish tables there (see `backtrail.sources.store`); it defaults
to a new directory under `spark.checkpoint.dir`.
"""
