"""Staff jobs over ``employees``, ``salaries`` and ``skills``.

Joins follow SQL semantics: repeated salary rows repeat the output, ids present
on one side only drop out of inner joins, and NULLs never match. Key comparisons
are exact -- case and spaces count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.aggregates import collect_list_by_key, concat_by_key, count_sum_by_keys
from quarry.operators.custom import register_mean_merge
from quarry.operators.hierarchy import chain_depth, subtree_sums
from quarry.operators.relational import (
    cogroup,
    join_composite_key,
    join_full_outer,
    join_inner,
    join_multiway,
    join_right_outer,
)
from quarry.operators.sets import subtract_keep_duplicates, union_all
from quarry.operators.similar import one_edit_apart
from quarry.plans.common import output_path, unique_table
from quarry.session import load, shared_root
from quarry.sources.catalog import view_temp_sql
from quarry.sources.files import read_csv_exact
from quarry.sources.jdbc import range_predicates, scan_jdbc
from quarry.sources.sinks import sink_by_key, sink_csv, sink_single_file, sink_text, tuple_text

EMPLOYEE_COLUMNS = ["emp_id", "first_name", "last_name", "manager_id", "department", "title",
                    "state"]


def employees(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "employees")


def salaries(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "salaries")


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    return F.concat(F.col(first), F.lit(" "), F.col(last))


# --- people ------------------------------------------------------------------------------

def people_across_sources(spark: SparkSession, root: str) -> DataFrame:
    """Everyone named in the staff list, the skills list or customer feedback, with rows in each.

    Case and extra spaces in names do not matter. People who share a name are one row.
    """
    named = union_all(
        employees(spark, root).select(full_name().alias("name"), F.lit("staff").alias("source")),
        load(spark, root, "skills").select(full_name().alias("name"), F.lit("skills").alias("source")),
        load(spark, root, "feedback_lines").select(
            F.substring_index("value", "|", 1).alias("name"), F.lit("feedback").alias("source")))
    name = F.trim(F.regexp_replace(F.lower("name"), " +", " "))
    return named.select(name.alias("name"), "source").where("name <> ''").groupBy("name").agg(
        *(F.count_if(F.col("source") == source).alias(f"n_{source}") for source in ("staff", "skills", "feedback")))


PEOPLE_ACROSS_SOURCES_SQL = """
WITH n AS (SELECT first_name || ' ' || last_name AS name, 'staff' AS source FROM employees
           UNION ALL SELECT first_name || ' ' || last_name, 'skills' FROM skills
           UNION ALL SELECT split_part(value, '|', 1), 'feedback' FROM feedback_lines)
SELECT trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' ') AS name, COUNT(*) FILTER (WHERE source = 'staff') AS n_staff,
       COUNT(*) FILTER (WHERE source = 'skills') AS n_skills, COUNT(*) FILTER (WHERE source = 'feedback') AS n_feedback
FROM n GROUP BY 1 HAVING trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' ') <> ''
"""


# --- joins -------------------------------------------------------------------------------

def cogroup_staff_pay(spark: SparkSession, root: str) -> DataFrame:
    """Per employee id on either side: names from the staff list beside salaries from pay."""
    return cogroup(employees(spark, root), salaries(spark, root), "emp_id",
                   full_name(), F.col("salary"), left_name="names", right_name="salaries")


COGROUP_STAFF_PAY_SQL = """
WITH e AS (SELECT emp_id, list(first_name || ' ' || last_name ORDER BY first_name || ' ' || last_name) AS names
           FROM employees GROUP BY emp_id),
     s AS (SELECT emp_id, list(salary ORDER BY salary NULLS FIRST) AS salaries
           FROM salaries GROUP BY emp_id)
SELECT COALESCE(e.emp_id, s.emp_id) AS emp_id, COALESCE(e.names, []) AS names,
       COALESCE(s.salaries, []) AS salaries
FROM e FULL JOIN s ON e.emp_id = s.emp_id
"""


def staff_full_outer_join(spark: SparkSession, root: str) -> DataFrame:
    """Staff and pay matched on id, keeping unmatched rows of both, with one merged id."""
    e = employees(spark, root).select("emp_id", "first_name", "last_name")
    return join_full_outer(e, salaries(spark, root), "emp_id").select(
        "emp_id", "first_name", "last_name", "salary")


STAFF_FULL_OUTER_JOIN_SQL = """
SELECT COALESCE(e.emp_id, s.emp_id) AS emp_id, e.first_name, e.last_name, s.salary
FROM employees e FULL JOIN salaries s ON e.emp_id = s.emp_id
"""


def salaries_right_join_employees(spark: SparkSession, root: str) -> DataFrame:
    """Pay rows attached to the staff list, keeping every employee."""
    e = employees(spark, root).select("emp_id", "department")
    return join_right_outer(salaries(spark, root), e, "emp_id").select(
        "emp_id", "department", "salary")


SALARIES_RIGHT_JOIN_EMPLOYEES_SQL = """
SELECT e.emp_id, e.department, s.salary
FROM salaries s RIGHT JOIN employees e ON s.emp_id = e.emp_id
"""


def skills_name_join(spark: SparkSession, root: str) -> DataFrame:
    """Technologies joined to employees on both first and last name, exactly."""
    sk = load(spark, root, "skills")
    e = employees(spark, root).select("emp_id", "first_name", "last_name")
    return join_composite_key(sk, e, ["first_name", "last_name"]).select(
        "first_name", "last_name", "technology", "emp_id")


SKILLS_NAME_JOIN_SQL = """
SELECT k.first_name, k.last_name, k.technology, e.emp_id
FROM skills k JOIN employees e ON k.first_name = e.first_name AND k.last_name = e.last_name
"""


def staff_threeway_join(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Manager, name and salary per employee id, sorted by id and written as text lines.

    The manager list, the name list and the pay file all meet on ``emp_id``; each
    input is shuffled once on it and the second join reuses that partitioning.
    """
    out_path = out_path or output_path(spark, "staff_threeway")
    staff = employees(spark, root)
    managers = staff.where(F.col("manager_id").isNotNull()).select("emp_id", "manager_id")
    names = staff.select("emp_id", "first_name", "last_name")
    joined = join_multiway([managers, names, salaries(spark, root)], "emp_id").select(
        "emp_id", "manager_id", "first_name", "last_name", "salary")
    shared_root(spark)
    # Checkpointed, the joins run once for the files and the result. A global sort
    # writes its ranges in order, one file per range.
    ordered = joined.orderBy("emp_id").checkpoint()
    sink_text(ordered, out_path, line=tuple_text(*ordered.columns))
    return ordered


STAFF_THREEWAY_JOIN_SQL = """
SELECT e.emp_id, e.manager_id, e.first_name, e.last_name, s.salary
FROM employees e JOIN salaries s ON e.emp_id = s.emp_id
WHERE e.manager_id IS NOT NULL ORDER BY e.emp_id
"""


# --- grouped outputs -----------------------------------------------------------------------

def technology_name_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per technology as stored: every person named with it, repeats kept, sorted.

    The list is the result, so it grows with the technology's rows.
    """
    sk = load(spark, root, "skills")
    return collect_list_by_key(sk.select("technology", full_name().alias("name")),
                               "technology", "name", name="names")


TECHNOLOGY_NAME_LISTS_SQL = """
SELECT technology, list(first_name || ' ' || last_name ORDER BY first_name || ' ' || last_name) AS names
FROM skills GROUP BY technology
"""


def staff_cost_rollup(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Headcount and total salary per (department, title, state), written as one CSV file.

    Returns the rows read back from that file.
    """
    out_path = out_path or output_path(spark, "staff_cost_rollup")
    joined = join_inner(employees(spark, root).select("emp_id", "department", "title", "state"),
                        salaries(spark, root), "emp_id")
    rollup = count_sum_by_keys(joined, ["department", "title", "state"], "salary",
                               count_name="n_staff", sum_name="total_salary")
    sink_csv(rollup, out_path, header=True, single_file=True,
             order_by=["department", "title", "state"])
    return read_csv_exact(spark, out_path, "department string, title string, state string, "
                                           "n_staff bigint, total_salary bigint", header=True)


STAFF_COST_ROLLUP_SQL = """
SELECT e.department, e.title, e.state, COUNT(*) AS n_staff, CAST(SUM(s.salary) AS BIGINT) AS total_salary
FROM employees e JOIN salaries s ON e.emp_id = s.emp_id
GROUP BY 1, 2, 3
"""


def names_by_salary_folders(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Employee names written into one folder per salary value, read back from the folders.

    Files hold ``first_name last_name`` lines only; the salary is the folder. A
    salary paid to a third of all staff is still written by several tasks.
    """
    out_path = out_path or output_path(spark, "names_by_salary")
    joined = join_inner(employees(spark, root).select("emp_id", "first_name", "last_name"),
                        salaries(spark, root).where(F.col("salary").isNotNull()), "emp_id")
    sink_by_key(joined, "salary", out_path, full_name(), spread_by=F.col("emp_id"))
    back = spark.read.schema("value string, salary bigint").text(out_path)
    # Last names hold no space, so the last space separates the two names.
    last = F.substring_index(F.col("value"), " ", -1)
    first = F.expr("substring(value, 1, char_length(value) - char_length(substring_index(value, ' ', -1)) - 1)")
    return back.select("salary", first.alias("first_name"), last.alias("last_name"))


NAMES_BY_SALARY_FOLDERS_SQL = """
SELECT s.salary, e.first_name, e.last_name
FROM employees e JOIN salaries s ON e.emp_id = s.emp_id WHERE s.salary IS NOT NULL
"""


def names_sorted_single_file(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Employees sorted by first name, last name and id, written as exactly one CSV file."""
    out_path = out_path or output_path(spark, "names_sorted")
    staff = employees(spark, root).select("emp_id", "first_name", "last_name")
    # One row per employee: sorted by many tasks, then written by one.
    sink_single_file(staff, out_path, fmt="csv",
                     order_by=["first_name", "last_name", "emp_id"], parallel_sort=True,
                     ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    return read_csv_exact(spark, out_path, "emp_id string, first_name string, last_name string")


NAMES_SORTED_SINGLE_FILE_SQL = """
SELECT emp_id, first_name, last_name FROM employees ORDER BY first_name, last_name, emp_id
"""


# --- hierarchy ------------------------------------------------------------------------------

def manager_chain_depth(spark: SparkSession, root: str) -> DataFrame:
    """Per employee: management levels above them and the top of their chain."""
    return chain_depth(employees(spark, root), "emp_id", "manager_id").select(
        "emp_id", "depth", "top_id")


MANAGER_CHAIN_DEPTH_SQL = """
WITH RECURSIVE known AS (
  SELECT e.emp_id, CASE WHEN m.emp_id IS NOT NULL THEN e.manager_id END AS parent
  FROM employees e LEFT JOIN employees m ON e.manager_id = m.emp_id),
walk(emp_id, cur, depth) AS (
  SELECT emp_id, emp_id, 0 FROM known
  UNION ALL
  SELECT w.emp_id, k.parent, w.depth + 1 FROM walk w JOIN known k ON w.cur = k.emp_id
  WHERE k.parent IS NOT NULL AND w.depth < 100000)
SELECT w.emp_id, CAST(max(depth) AS INTEGER) AS depth, arg_max(cur, depth) AS top_id
FROM walk w GROUP BY w.emp_id
"""


def direct_reports(spark: SparkSession, root: str) -> DataFrame:
    """Per manager listed in the staff table: how many employees report to them directly.

    An ordinary count per manager id (partial per task), so a manager with a third of
    all staff below them costs one row per task in the shuffle. Managers named by no
    staff row are left out; employees with no reports do not appear.
    """
    staff = employees(spark, root)
    counts = (staff.where(F.col("manager_id").isNotNull())
              .groupBy(F.col("manager_id").alias("emp_id"))
              .agg(F.count(F.lit(1)).alias("n_direct")))
    return counts.join(staff.select("emp_id"), "emp_id", "left_semi")


DIRECT_REPORTS_SQL = """
SELECT e.manager_id AS emp_id, COUNT(*) AS n_direct
FROM employees e
WHERE e.manager_id IS NOT NULL AND e.manager_id IN (SELECT emp_id FROM employees)
GROUP BY 1
"""


def team_payroll_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per employee with anyone below them: how many people that are over all levels, and their total pay.

    Exact repeats in the pay file count once; other rows of the same employee add up. ``team_salary`` is
    NULL where nobody in the team has a salary. The members of a cycle are in each other's team.
    """
    pay = (salaries(spark, root).where(F.col("salary").isNotNull()).select("emp_id", "salary").distinct()
           .groupBy("emp_id").agg(F.sum("salary").alias("pay"), F.count("*").alias("paid")))
    people = (employees(spark, root).select("emp_id", "manager_id").join(pay, "emp_id", "left")
              .withColumn("people", F.lit(1).cast("long")))
    values = ["people", "pay", "paid"]
    below = subtree_sums(people, "emp_id", "manager_id", values).toDF("emp_id", *[f"all_{v}" for v in values])
    team = below.join(people, "emp_id").select(
        "emp_id", *[(F.col(f"all_{v}") - F.coalesce(v, F.lit(0))).alias(v) for v in values])
    return team.where(F.col("people") > 0).select(
        "emp_id", F.col("people").alias("n_team"), F.when(F.col("paid") > 0, F.col("pay")).alias("team_salary"))


TEAM_PAYROLL_ROLLUP_SQL = """
WITH RECURSIVE above AS (
  SELECT e.emp_id, m.emp_id AS boss FROM employees e JOIN employees m ON e.manager_id = m.emp_id
  UNION
  SELECT a.emp_id, m.emp_id FROM above a JOIN employees e ON a.boss = e.emp_id JOIN employees m ON e.manager_id = m.emp_id),
pay AS (SELECT emp_id, SUM(salary) AS pay FROM (SELECT DISTINCT emp_id, salary FROM salaries) GROUP BY emp_id)
SELECT boss AS emp_id, COUNT(*) AS n_team, CAST(SUM(pay) AS BIGINT) AS team_salary
FROM above LEFT JOIN pay USING (emp_id) WHERE boss <> emp_id GROUP BY boss
"""


# --- user-defined aggregate in SQL -------------------------------------------------------

def salary_mean_udaf(spark: SparkSession, root: str, function_name: str = "mean_merge") -> DataFrame:
    """Mean salary through an aggregate registered by name and called from SQL.

    SQL first folds salaries into partial (sum, count) states per hash bucket with
    built-in aggregates -- these run before any shuffle -- and the registered
    aggregate merges the states into the mean, so the Python worker sees a few
    hundred states rather than every salary.
    """
    register_mean_merge(spark, function_name)
    view = unique_table("pay")
    return view_temp_sql(spark, {view: salaries(spark, root)}, f"""
        SELECT {function_name}(total, n) AS average_salary
        FROM (SELECT SUM(salary) AS total, COUNT(salary) AS n
              FROM {view}
              GROUP BY pmod(xxhash64(emp_id), 256)) AS partial_states
    """)


SALARY_MEAN_UDAF_SQL = """
SELECT AVG(salary) AS average_salary FROM salaries
"""


# --- rosters and strangers -----------------------------------------------------------------------

def department_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Per department: its people's names as one text, in order of their ids, for printed lists."""
    staff = employees(spark, root).select("department", "emp_id", full_name().alias("name"))
    return concat_by_key(staff, "department", "name", "emp_id", key_name="department", name="roster", sep=", ")


DEPARTMENT_ROSTERS_SQL = """
SELECT department, string_agg(first_name || ' ' || last_name, ', ' ORDER BY emp_id) AS roster
FROM employees GROUP BY department
"""


def skilled_strangers(spark: SparkSession, root: str) -> DataFrame:
    """Names in the skills list that the staff directory lacks, once for each of their rows."""
    name = ["first_name", "last_name"]
    return subtract_keep_duplicates(load(spark, root, "skills").select(*name), employees(spark, root).select(*name))


SKILLED_STRANGERS_SQL = """
SELECT first_name, last_name FROM skills s
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.first_name = s.first_name AND e.last_name = s.last_name)
"""


# --- misspelt names ---------------------------------------------------------------------------

def people_misspelt_names(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of names in staff, skills and feedback that differ by one character, and the rows with each."""
    names = union_all(employees(spark, root).select(full_name().alias("name")),
                      load(spark, root, "skills").select(full_name().alias("name")),
                      load(spark, root, "feedback_lines").select(F.substring_index("value", "|", 1).alias("name")))
    tidy = F.trim(F.regexp_replace(F.lower("name"), " +", " "))
    counts = names.groupBy(tidy.alias("name")).agg(F.count("*").alias("n")).where(F.col("name") != "")
    return one_edit_apart(counts, "name")


PEOPLE_MISSPELT_NAMES_SQL = """
WITH raw AS (
  SELECT first_name || ' ' || last_name AS name FROM employees
  UNION ALL SELECT first_name || ' ' || last_name FROM skills
  UNION ALL SELECT split_part(value, '|', 1) FROM feedback_lines),
names AS (SELECT trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' ') AS name, COUNT(*) AS n FROM raw GROUP BY 1),
chars AS (SELECT name, n, length(name) AS size, UNNEST(range(1, CAST(length(name) AS BIGINT) + 1)) AS i
          FROM names WHERE name <> ''),
cut AS (SELECT name, n, size, i, substr(name, 1, i - 1) AS head, substr(name, i + 1) AS tail FROM chars),
pairs AS (
  SELECT a.name AS x, a.n AS nx, b.name AS y, b.n AS ny
  FROM cut a JOIN cut b ON a.i = b.i AND a.head = b.head AND a.tail = b.tail AND a.name <> b.name
  UNION SELECT a.name, a.n, b.name, b.n FROM cut a JOIN names b ON a.head || a.tail = b.name AND b.name <> '')
SELECT DISTINCT LEAST(x, y) AS name_a, GREATEST(x, y) AS name_b, CASE WHEN x < y THEN nx ELSE ny END AS n_a,
       CASE WHEN x < y THEN ny ELSE nx END AS n_b
FROM pairs
"""


# --- relational database ---------------------------------------------------------------------

def employees_from_database(spark: SparkSession, url: str, table: str, user: str | None,
                            password: str | None, bounds: list[str],
                            driver: str | None = None) -> DataFrame:
    """The whole staff table from a database, read in parallel ranges of ``emp_id``.

    ``bounds`` are the ids at which one range ends and the next begins, for instance
    quantiles of an earlier load. Every row is read once, wherever its id lies.
    """
    return scan_jdbc(spark, url, table, user=user, password=password, driver=driver,
                     predicates=range_predicates("emp_id", bounds)).select(*EMPLOYEE_COLUMNS)
