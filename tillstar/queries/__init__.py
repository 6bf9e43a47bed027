"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

A dataset directory holds the tables of ``schemas.inputs`` as ``<name>.parquet``. Queries write any
output to a new directory under ``spark.checkpoint.dir``; to set the output path, call the jobs in
``plans`` and ``streaming`` directly. Where a query can be expressed in SQL, the matching ``*_sql``
module provides a DuckDB reference query, and the tests compare the two results.
"""
