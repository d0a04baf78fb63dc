"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A data folder contains the input tables defined in ``model.inputs``, each as ``<name>.parquet``.
Queries that write tables or messages use a new folder under ``spark.checkpoint.dir``. The
``*_sql`` modules provide equivalent DuckDB SQL to validate the results independently.
"""
