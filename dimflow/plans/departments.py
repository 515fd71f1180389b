"""Department master jobs: typed table rebuild, type 0 load and new-key checks.

``departments`` is the master (unique ``deptno DECIMAL(2,0)``, names of at
most 15 and locations of at most 13 characters); ``department_feed`` holds
rows sent by HR systems, with NULL keys, over-long or lower-case names,
repeats and many rows per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.scd import not_in, type0_new_rows
from dimflow.session import new_run_dir
from dimflow.sources.tables import append_rows, read_table, recreate_table

# The department table's typed schema; widths are enforced on insert.
DEPARTMENT_DDL = "deptno DECIMAL(2,0), dname VARCHAR(15), loc VARCHAR(13)"
DNAME_WIDTH = 15
LOC_WIDTH = 13
COLUMNS = ["deptno", "dname", "loc"]


def too_wide() -> Column:
    """True for rows whose name or location would not fit the table (NULLs fit)."""
    return F.coalesce(F.length("dname") > DNAME_WIDTH, F.lit(False)) | F.coalesce(
        F.length("loc") > LOC_WIDTH, F.lit(False)
    )


def department_table_rebuild(spark: SparkSession, base: str, table: str = "department_master") -> DataFrame:
    """Drop and recreate the typed department table, then load the master rows."""
    recreate_table(spark, table, DEPARTMENT_DDL, new_run_dir(spark, "department_table_rebuild"))
    append_rows(read_table(spark, base, "departments").select(*COLUMNS), table)
    return spark.table(table)


DEPARTMENT_TABLE_REBUILD_SQL = "SELECT deptno, dname, loc FROM departments"


def department_type0_load(spark: SparkSession, base: str, table: str = "department_type0") -> DataFrame:
    """Type 0 load: append feed rows with unseen department numbers to the typed table.

    Feed rows too wide for the table are quarantined to their own folder
    instead of failing the insert. Existing departments are never altered;
    NULL keys match nothing and are appended.
    """
    run = new_run_dir(spark, "department_type0_load")
    recreate_table(spark, table, DEPARTMENT_DDL, f"{run}/{table}")
    append_rows(read_table(spark, base, "departments").select(*COLUMNS), table)
    feed = read_table(spark, base, "department_feed")
    feed.where(too_wide()).write.mode("errorifexists").parquet(f"{run}/quarantine")
    valid = feed.where(~too_wide()).select(*COLUMNS)
    new_rows = type0_new_rows(spark.table(table), valid, ["deptno"])
    staged = f"{run}/staged"
    new_rows.write.mode("errorifexists").parquet(staged)
    append_rows(spark.read.parquet(staged), table)
    return spark.table(table)


DEPARTMENT_TYPE0_LOAD_SQL = """
SELECT deptno, dname, loc FROM departments
UNION ALL
SELECT deptno, dname, loc FROM department_feed f
WHERE COALESCE(length(dname) <= 15, TRUE) AND COALESCE(length(loc) <= 13, TRUE)
  AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.deptno = f.deptno)
"""


def department_new_keys_not_in(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows whose department number is ``NOT IN`` the master, SQL NULL semantics."""
    feed = read_table(spark, base, "department_feed")
    depts = read_table(spark, base, "departments")
    return not_in(feed, depts, "deptno")


DEPARTMENT_NEW_KEYS_NOT_IN_SQL = """
SELECT * FROM department_feed WHERE deptno NOT IN (SELECT deptno FROM departments)
"""
