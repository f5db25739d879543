"""JDBC source: a whole database table read in parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(spark: SparkSession, url: str, table: str, user: str | None = None,
              password: str | None = None, driver: str | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int = 8,
              predicates: list[str] | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read the database table ``table`` over the connection given by the arguments.

    Connection details are always arguments, never constants. The read is split
    into parallel ranges in one of two ways:

    * a numeric ``partition_column`` with bounds: Spark issues ``num_partitions``
      range queries; the first range also takes NULLs, so no row is lost;
    * ``predicates``: one query per WHERE clause. They must cover every row exactly
      once, NULLs included, as ``range_predicates`` builds them over a key column.
    """
    props = {"fetchsize": str(fetch_size)}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column,
                               lowerBound=lower_bound, upperBound=upper_bound,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def range_predicates(column: str, bounds: list[int | str]) -> list[str]:
    """WHERE clauses that cut a table into key ranges at ``bounds``, sorted as the database sorts them.

    The first and the last range are open and NULL keys have a clause of their own, so each
    row satisfies exactly one clause, whatever its key. An index on ``column`` serves every range.
    """
    marks = ["'" + b.replace("'", "''") + "'" if isinstance(b, str) else str(b) for b in bounds]
    if not marks:
        return ["1 = 1"]
    between = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(marks[:-1], marks[1:], strict=True)]
    return [f"{column} < {marks[0]}", *between, f"{column} >= {marks[-1]}", f"{column} IS NULL"]
