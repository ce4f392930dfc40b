"""Named queries: each takes ``(spark, data_dir)``, passes the input tables to a job and returns its result.

``data_dir`` contains the tables defined in :mod:`tallyhouse.sources.tables`. Queries that write output use a
new directory under ``spark.checkpoint.dir``; call the job directly to choose the output path.
"""
