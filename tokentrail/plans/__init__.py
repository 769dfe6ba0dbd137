"""Predefined runs over a directory of tables.

Each public function takes ``(spark, data_dir)``, reads full tables from
``<data_dir>/<name>.parquet`` and returns a DataFrame. Any output is written to a new directory
under ``spark.checkpoint.dir``, never to ``data_dir``.

The ``..._SQL`` constant next to a run is an independent DuckDB reference query over views named
after the tables. The tests compare each run's result against it.
"""
