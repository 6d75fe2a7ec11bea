"""The analyses, one function per job.

Every function takes a ``SparkSession`` and the folder holding the source tables and
returns a lazy ``DataFrame``; jobs that store a table also take an optional output
folder and return the stored table. The SQL constants beside each function state the
same result in standard SQL over the source tables registered under their own names;
the test suite runs them on DuckDB and compares.
"""
