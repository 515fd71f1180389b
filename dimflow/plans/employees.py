"""Employee jobs: per-city and per-department windows, row expansion, headcounts.

Table ``employees`` (unique ``emp_id``) has mixed-case and padded names,
NULL ages, cities, salaries, grades and departments, frequent ties and one
city holding a large share of the staff; ``departments`` is the master.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.ranges import lower_steps
from dimflow.operators.user_code import map_partitions
from dimflow.operators.windows import first_in_partition, ranks_by_histogram, running_last
from dimflow.sources.tables import read_table


def _employees(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "employees")


def _oldest_first() -> list:
    """Sort keys for "age descending, NULL last, then emp_id ascending", greatest first."""
    return [F.col("age"), -F.col("emp_id")]


def employee_city_oldest_name(spark: SparkSession, base: str) -> DataFrame:
    """Every employee with the first name of the oldest employee of the same city."""
    df = _employees(spark, base).select("emp_id", "city", "age", "first_name")
    return first_in_partition(df, ["city"], _oldest_first(), "first_name", "oldest_first_name")


EMPLOYEE_CITY_OLDEST_NAME_SQL = """
SELECT emp_id, city, age, first_name,
       first_value(first_name) OVER (PARTITION BY city ORDER BY age DESC NULLS LAST, emp_id) AS oldest_first_name
FROM employees
"""


def employee_city_running_last(spark: SparkSession, base: str) -> DataFrame:
    """``last(first_name)`` over the running frame from the city's oldest employee.

    The order ends with the unique ``emp_id``, so the frame's last row is the
    row itself.
    """
    df = _employees(spark, base).select("emp_id", "city", "age", "first_name")
    order = [F.col("age").desc_nulls_last(), F.col("emp_id")]
    return running_last(df, ["city"], order, "first_name", "last_first_name", unique_order=True)


EMPLOYEE_CITY_RUNNING_LAST_SQL = """
SELECT emp_id, city, age, first_name,
       last_value(first_name) OVER (PARTITION BY city ORDER BY age DESC NULLS LAST, emp_id
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_first_name
FROM employees
"""


def employee_bonus(spark: SparkSession, base: str) -> DataFrame:
    """Display name ``last, first`` and a bonus of 10 % of salary, row by row."""
    df = _employees(spark, base)
    return df.select(
        "emp_id",
        F.concat(F.col("last_name"), F.lit(", "), F.col("first_name")).alias("name"),
        (F.col("salary") * 10 / 100).cast("double").alias("bonus"),
    )


EMPLOYEE_BONUS_SQL = """
SELECT emp_id, last_name || ', ' || first_name AS name, salary * 10 / 100 AS bonus FROM employees
"""


def employee_grade_ladder(spark: SparkSession, base: str) -> DataFrame:
    """One row per grade step 1..grade-1 of each employee."""
    df = _employees(spark, base)
    return df.select("emp_id", F.explode(lower_steps(F.col("grade"))).alias("step"))


EMPLOYEE_GRADE_LADDER_SQL = """
SELECT emp_id, unnest(range(1, grade))::INT AS step FROM employees WHERE grade > 1
"""


def employee_grade_lists(spark: SparkSession, base: str) -> DataFrame:
    """Each employee's list of grades below their own."""
    df = _employees(spark, base)
    return df.select("emp_id", "grade", lower_steps(F.col("grade")).alias("lower_grades"))


EMPLOYEE_GRADE_LISTS_SQL = """
SELECT emp_id, grade,
       CASE WHEN grade IS NULL THEN NULL
            ELSE list_transform(range(1, greatest(grade, 1)), lambda x: x::INT) END AS lower_grades
FROM employees
"""


def employee_salary_rank(spark: SparkSession, base: str) -> DataFrame:
    """Rank by salary within the department, highest first, NULL salaries last."""
    df = _employees(spark, base).select("emp_id", "deptno", "salary")
    return ranks_by_histogram(
        df, ["deptno"], "salary", descending=True, nulls_first=False, rank="salary_rank"
    )


EMPLOYEE_SALARY_RANK_SQL = """
SELECT emp_id, deptno, salary,
       (rank() OVER (PARTITION BY deptno ORDER BY salary DESC NULLS LAST))::INT AS salary_rank
FROM employees
"""


def employees_per_department(spark: SparkSession, base: str) -> DataFrame:
    """Headcount and mean salary per department, plus one row for unknown departments.

    Employees are aggregated per department number first (partial
    aggregation, at most one row per number), so only that small result is
    joined to the department master.
    """
    emp = _employees(spark, base)
    depts = read_table(spark, base, "departments").select("deptno", "dname")
    per_no = emp.groupBy("deptno").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("salary").alias("_sum"),
        F.count("salary").alias("_paid"),
    )
    known = depts.join(per_no, "deptno", "left")
    unknown = per_no.join(depts, "deptno", "left_anti").agg(
        F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"), F.sum("_paid").alias("_paid")
    )
    unknown = unknown.select(
        F.lit(None).cast(depts.schema["deptno"].dataType).alias("deptno"),
        F.lit(None).cast("string").alias("dname"),
        "_n",
        "_sum",
        "_paid",
    )
    both = known.select("deptno", "dname", "_n", "_sum", "_paid").unionByName(unknown)
    return both.select(
        "deptno",
        "dname",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("employees"),
        F.try_divide(F.col("_sum").cast("double"), F.col("_paid")).alias("avg_salary"),
    )


EMPLOYEES_PER_DEPARTMENT_SQL = """
WITH e AS (SELECT e.*, d.deptno IS NOT NULL AS known
           FROM employees e LEFT JOIN departments d ON e.deptno = d.deptno)
SELECT d.deptno, d.dname, count(e.emp_id)::BIGINT AS employees, avg(e.salary) AS avg_salary
FROM departments d LEFT JOIN e ON e.deptno = d.deptno GROUP BY d.deptno, d.dname
UNION ALL
SELECT NULL, NULL, count(*)::BIGINT, avg(salary) FROM e WHERE NOT known
"""


def name_key(name: str) -> str:
    """The words of a name without accents and case, in alphabetical order."""
    plain = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c))
    return " ".join(sorted(plain.casefold().split()))


def _name_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    known: dict[str | None, str | None] = {None: None}  # names repeat all over a partition
    for batch in batches:
        names = batch.column("name").to_pylist()
        known.update((name, name_key(name)) for name in set(names) - known.keys())
        yield {"emp_id": batch.column("emp_id"), "name_key": [known[name] for name in names]}


def employee_name_keys(spark: SparkSession, base: str) -> DataFrame:
    """A key per employee for finding them in lists that spell names differently.

    Accents, case, spaces and the order of the names don't matter: "Zoë  LEE"
    and "Lee Zoe" have one key. Spark has no function that takes accents off, so
    this runs as Python over each partition.
    """
    names = _employees(spark, base).select("emp_id", F.concat_ws(" ", "first_name", "last_name").alias("name"))
    return map_partitions(names, _name_keys, "emp_id long, name_key string")


EMPLOYEE_NAME_KEYS_SQL = r"""
SELECT emp_id, array_to_string(list_sort(list_filter(
         string_split_regex(strip_accents(lower(concat_ws(' ', first_name, last_name))), '\s+'), lambda w: w <> '')), ' ') AS name_key
FROM employees
"""
