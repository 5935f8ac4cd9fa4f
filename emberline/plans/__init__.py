"""Named queries over an archive: a directory with one Parquet table per raw input type.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write tables
or models take an output ``folder``; by default they create a directory under ``spark.checkpoint.dir``
and log its path. Each query module's ``*_sql`` counterpart computes the same results in DuckDB SQL,
as an independent reference.
"""
