"""Batch jobs. Each job is a function of DataFrames; a ``*_query(spark, tables)`` wrapper reads
the input tables from a folder of Parquet tables (``<tables>/<name>.parquet``) and runs it."""
