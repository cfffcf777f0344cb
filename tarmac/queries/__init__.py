"""Predefined queries: functions of ``(spark, data_dir)`` over the tables in a data directory.

They apply the operators and jobs to the tables in ``schema.TABLE_SCHEMAS`` with standard
parameters. A query that runs a job writes its output to the shared scratch directory and returns
the stored rows.

Queries that can be expressed in plain SQL have a matching ``<NAME>_SQL`` constant, which the tests
use as a reference implementation. It targets DuckDB views named after the tables and favours
clarity over speed.
"""
