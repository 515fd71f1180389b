"""Department jobs and the general keyed merge against DuckDB reference queries."""

from __future__ import annotations

import pytest

from dimflow.plans import departments, merges
from tests.oracle import assert_same_rows

CASES = [
    (departments, "department_table_rebuild"),
    (departments, "department_type0_load"),
    (departments, "department_new_keys_not_in"),
    (merges, "keyed_merge_generic"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, medium, module, name):
    df = getattr(module, name)(spark, medium)
    assert assert_same_rows(df, medium, getattr(module, name.upper() + "_SQL")) > 0


def test_rebuild_twice_gives_same_table(spark, small):
    first = sorted(departments.department_table_rebuild(spark, small, table="rebuild_twice").collect())
    second = sorted(departments.department_table_rebuild(spark, small, table="rebuild_twice").collect())
    assert first == second and len(first) > 0


def test_rebuilt_table_rejects_too_wide_names(spark, small):
    departments.department_table_rebuild(spark, small, table="rebuild_widths")
    with pytest.raises(Exception):
        spark.sql("INSERT INTO rebuild_widths VALUES (1, 'a name far too long for it', 'x')").collect()
