"""Predefined queries. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

A query applies the library's operators and jobs to the tables of one capture (see
``tapeline.sources.capture``). Queries that run a job write its output tables to a new directory
under ``spark.checkpoint.dir`` and read their result back from there.

Each ``*_SQL`` constant defines the expected result of the preceding query in DuckDB SQL, over
views named after the tables. The tests compare the Spark and DuckDB results.
"""
