"""Batch jobs.

A job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that also write tables, models
or reports take an ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain reference implementations in plain DuckDB SQL, which the tests compare the jobs against.
"""
