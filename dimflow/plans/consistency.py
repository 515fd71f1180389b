"""Checks between the warehouse tables, to run before a refresh is released."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.references import Rule, judged_keys, keys_of, report
from dimflow.session import ensure_checkpoint_dir
from dimflow.sources.publish import publish_result
from dimflow.sources.tables import read_table

ROLES = ["refers", "exists", "located", "known", "current"]


def rules() -> list[Rule]:
    """What must hold between the tables."""
    is_current = (F.col("current") > 0).cast("int")
    return [
        Rule("employee_department", "department", F.col("refers"), F.col("exists") == 0),
        Rule("profile_employee", "employee", F.col("refers"), F.col("exists") == 0),
        Rule("location_history", "customer", F.col("located"), F.col("known") == 0),
        Rule("current_location", "customer", is_current, F.col("located") == 0),
        Rule("one_current", "customer", is_current, F.col("current") > 1),
    ]


def warehouse_consistency_report(spark: SparkSession, base: str) -> DataFrame:
    """Per rule between the warehouse tables: how much was checked and how much breaks the rule.

    The failing keys are published as a table of their own, with their rule.
    """
    table = lambda name: read_table(spark, base, name)
    versions = table("customer_versions")
    keys = [
        keys_of(table("employees").where("deptno IS NOT NULL"), "department", "refers", "deptno"),
        keys_of(table("departments"), "department", "exists", "deptno"),
        keys_of(table("skill_profiles").where("emp_id IS NOT NULL"), "employee", "refers", "emp_id"),
        keys_of(table("employees"), "employee", "exists", "emp_id"),
        keys_of(table("customer_locations"), "customer", "located", "customer_id"),
        keys_of(versions, "customer", "known", "customer_id"),
        keys_of(versions.where("is_current"), "customer", "current", "customer_id"),
    ]
    ensure_checkpoint_dir(spark)
    judged = judged_keys(keys, ROLES, rules()).checkpoint()
    failing = judged.where("failed > 0").select("rule", "key", "failed")
    publish_result(spark, "warehouse_consistency_report", "failing_keys", failing)
    return report(judged, rules())


WAREHOUSE_CONSISTENCY_REPORT_SQL = """
WITH current AS (SELECT customer_id, count(*) AS n FROM customer_versions WHERE is_current GROUP BY 1)
SELECT 'employee_department' AS rule, count(*) AS checked,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.deptno = e.deptno)) AS failed
FROM employees e WHERE deptno IS NOT NULL
UNION ALL
SELECT 'profile_employee', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.emp_id = p.emp_id))
FROM skill_profiles p WHERE emp_id IS NOT NULL
UNION ALL
SELECT 'location_history', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customer_versions v WHERE v.customer_id = l.customer_id))
FROM customer_locations l
UNION ALL
SELECT 'current_location', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customer_locations l WHERE l.customer_id = c.customer_id))
FROM current c
UNION ALL
SELECT 'one_current', count(*), count(*) FILTER (WHERE n > 1) FROM current
"""
