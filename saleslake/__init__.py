"""saleslake: a Bronze / Silver / Gold sales lake built on Spark DataFrames.

The package copies an order system's tables into a Parquet lake (Bronze),
joins them into one line-level sales fact (Silver), aggregates sales marts
(Gold), checks keys, content, files and totals, and publishes the marts only
when every check passes.  Full and incremental (key-cursor) loads are both
supported, and a Structured Streaming path keeps Bronze and the country mart
current from arriving files.

Layout:

* ``functions``  -- column expressions: exact money arithmetic, text, dates.
* ``sources``    -- reading source tables, the lake folder layout, JDBC.
* ``operators``  -- DataFrame -> DataFrame building blocks (joins, marts,
  quality rules, file audits, version selection).
* ``plans``      -- the jobs that compose operators and write the lake.
* ``streaming``  -- Structured Streaming ingest and marts.
* ``jobs``       -- one callable per named report, taking
  ``(spark, source_dir)`` and returning a DataFrame.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
