"""What customers do over time: visits from ``events`` and repeated orders from ``orders``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import load


def user_sessions(spark: SparkSession, root: str, pause_minutes: int = 30) -> DataFrame:
    """Each user's visits: events that follow each other within ``pause_minutes``, with their path and total value.

    Events without a user or time are left out, and exact repeats count once. A user's events are put in order day by
    day. One row per day then tells when the day before ended and how many visits it began, so that a
    very busy user is spread over as many tasks as there are days.
    """
    events = (load(spark, root, "events").where("user_id is not null and ts is not null").distinct()
              .withColumn("day", F.to_date("ts")))
    in_day = Window.partitionBy("user_id", "day").orderBy("ts")
    events = events.withColumn("before", F.lag("ts").over(in_day))
    pause = F.make_dt_interval(mins=F.lit(pause_minutes))
    starts = (F.col("before").isNotNull() & (F.col("ts") > F.col("before") + pause)).cast("long")
    days = events.groupBy("user_id", "day").agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.sum(starts).alias("later"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    last = F.lag("last").over(by_day)
    days = days.withColumn("opens", (last.isNull() | (F.col("first") > last + pause)).cast("long"))
    number = F.sum(F.col("opens") + F.col("later")).over(by_day) - F.col("later")
    days = days.select("user_id", "day", number.alias("visit_at_dawn"))
    so_far = in_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = (events.withColumn("starts", starts).withColumn("later", F.sum("starts").over(so_far))
                .join(days, ["user_id", "day"]).withColumn("visit", F.col("visit_at_dawn") + F.col("later")))
    steps = F.array_sort(F.collect_list(F.when(F.col("event_type").isNotNull(), F.struct("ts", "event_type"))))
    return (numbered.groupBy("user_id", "visit")
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("n_events"),
                 F.array_join(F.transform(steps, lambda s: s["event_type"]), " > ").alias("path"),
                 F.sum("value").alias("total_value")).drop("visit"))


USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
b AS (SELECT *, LAG(ts) OVER (PARTITION BY user_id ORDER BY ts) AS before FROM e),
s AS (SELECT *, SUM(CASE WHEN before IS NULL OR ts > before + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM b)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS n_events,
       COALESCE(STRING_AGG(event_type, ' > ' ORDER BY ts, event_type), '') AS path, SUM(value) AS total_value
FROM s GROUP BY user_id, visit
"""


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the customers who first ordered in a month: how many order in each later month, and their share."""
    month = F.trunc("o_orderdate", "month")
    active = (load(spark, root, "orders").where("o_custkey is not null and o_orderdate is not null")
              .select("o_custkey", month.alias("month")).distinct())
    # A customer has one row per month at most by now.
    cohort = active.withColumn("first", F.min("month").over(Window.partitionBy("o_custkey")))
    since = F.months_between("month", "first").cast("int")
    counts = cohort.groupBy("first", since.alias("months_since")).agg(F.count("*").alias("n_customers"))
    # Every customer of a cohort ordered in its own month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_customers"))).over(Window.partitionBy("first"))
    return counts.select(F.date_format("first", "yyyy-MM").alias("cohort_month"), "months_since", "n_customers",
                         (F.col("n_customers") / size).alias("share"))


CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT o_custkey, date_trunc('month', o_orderdate) AS month FROM orders
           WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
c AS (SELECT *, MIN(month) OVER (PARTITION BY o_custkey) AS first FROM o),
n AS (SELECT first, CAST(date_diff('month', first, month) AS INTEGER) AS months_since, COUNT(*) AS n_customers
      FROM c GROUP BY ALL)
SELECT strftime(first, '%Y-%m') AS cohort_month, months_since, n_customers,
       n_customers / MAX(CASE WHEN months_since = 0 THEN n_customers END) OVER (PARTITION BY first) AS share
FROM n
"""
