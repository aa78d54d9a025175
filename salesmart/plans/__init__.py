"""Batch jobs and reports.

Each ``run_<name>(spark, source_dir)`` function runs one job with default settings on a directory of Parquet
source tables and returns the result. It writes only to scratch storage, so it is safe for trial runs;
``salesmart run <name>`` calls it. The other functions in each module take explicit inputs and targets.

Each package has an ``sql`` module with equivalent DuckDB queries, which the tests use as a reference.
"""
