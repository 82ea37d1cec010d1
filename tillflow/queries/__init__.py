"""Predefined queries that run the jobs on a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Job output goes to a new directory
under ``spark.checkpoint.dir``, and streaming jobs replay their input table with a restart partway
through. The ``*_sql`` modules define the expected results in DuckDB SQL for the tests.
"""
