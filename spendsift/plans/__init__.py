"""Batch jobs.

Each job takes a SparkSession and the directory containing its input tables, and returns its main result.
Jobs that write output also take ``out_dir``, which defaults to a new directory in the shared workspace.
The ``*_sql`` modules provide DuckDB SQL reference implementations of the exact (non-approximate) jobs for the tests.
"""
