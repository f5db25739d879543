"""quarry: PySpark-native jobs for tables, text and streams.

The package is organised by role:

* ``quarry.sources``   -- readers and writers: text, CSV, JSON, JDBC, catalog tables and views.
* ``quarry.functions`` -- Column-expression helpers (words, trimming, dates, numbers).
* ``quarry.operators`` -- ``DataFrame -> DataFrame`` operators: joins, aggregates, text,
  cleaning, set operations, ranking, user-defined aggregates and profiling.
* ``quarry.plans``     -- the named jobs that bind operators to the input tables.
* ``quarry.streaming`` -- Structured Streaming sources, running aggregates and ingest.
* ``quarry.cli``       -- ``python -m quarry list | run | stream`` for the named jobs.

Every operator is declarative: it builds a logical plan and lets Catalyst choose the
physical strategy. Python code runs inside tasks only where the built-in functions cannot
express the semantics (user-defined aggregates and row functions).
"""

__version__ = "0.1.0"
