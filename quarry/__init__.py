"""quarry: exploratory analytics on batch and streaming tables, built on Spark DataFrames.

Subpackages:

* ``sources``   -- declared table schemas, readers and table writers.
* ``functions`` -- column expressions (flags, logs, replacement, binning) and Python UDFs.
* ``operators`` -- reusable ``DataFrame -> DataFrame`` operators: statistics, panel
  windows, nested arrays, skew-aware joins, ranking and data-quality checks.
* ``plans``     -- the analyses themselves, one function per job, taking a session and the
  folder that holds the tables.
* ``streaming`` -- Structured Streaming jobs over arriving ratings.
"""

__version__ = "0.1.0"
