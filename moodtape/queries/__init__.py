"""Query functions, one per result, each taking a Spark session and an input data directory.

The directory contains ``fills``, ``sentiment``, ``handoff``, ``fill_updates``, ``fill_lines`` and
``sentiment_lines``, each as ``<name>.parquet``. A query that runs a full job writes to a new output
folder under ``spark.checkpoint.dir``. Queries are independent: each starts from the input tables.

Each module has a companion ``_sql`` module with equivalent DuckDB SQL. The tests compare the two,
so any logic change must be made in both.
"""
