"""Named jobs over the input tables.

Each job is a function ``(spark, root) -> DataFrame`` that reads the tables it needs
from the Parquet folder ``root`` and returns its result; jobs that also write files
or tables put them under the session's shared folder or warehouse and return the
rows read back where the format keeps them exactly. Functions that take staged
files instead of tables are named for what they read.

Where a job's result can be stated in SQL, the SQL sits beside it as a constant
named ``<JOB>_SQL``, written for DuckDB over the tables registered as views.
"""
