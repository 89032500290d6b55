"""Batch jobs.

Every job is a function ``job(spark, data_dir, ...)`` that reads its tables from ``data_dir`` and
returns a DataFrame. Jobs that write output take an ``output_dir`` (see ``sources.output``), which
defaults to a new directory under ``spark.checkpoint.dir``. A ``.sql`` file next to a job contains
the equivalent DuckDB query, which the tests use to verify the job's result.
"""
