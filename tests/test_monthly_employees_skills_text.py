"""Window, array, map and text jobs against DuckDB reference queries."""

from __future__ import annotations

import pytest

from dimflow.plans import consistency, employees, monthly, skills, text
from tests.oracle import assert_same_rows

CASES = [
    (monthly, "monthly_rank"),
    (monthly, "monthly_dense_rank"),
    (monthly, "monthly_percent_rank"),
    (monthly, "monthly_prev_units"),
    (monthly, "monthly_next_units"),
    (monthly, "monthly_pct_change"),
    (monthly, "monthly_row_number"),
    (monthly, "top_products_per_month"),
    (monthly, "product_monthly_series"),
    (monthly, "product_calendar_growth"),
    (monthly, "product_abc_classes"),
    (consistency, "warehouse_consistency_report"),
    (employees, "employee_city_oldest_name"),
    (employees, "employee_city_running_last"),
    (employees, "employee_bonus"),
    (employees, "employee_name_keys"),
    (employees, "employee_grade_ladder"),
    (employees, "employee_grade_lists"),
    (employees, "employee_salary_rank"),
    (employees, "employees_per_department"),
    (skills, "skill_name_lengths"),
    (skills, "ratings_scaled"),
    (skills, "odd_ratings"),
    (skills, "has_j_skill"),
    (skills, "ratings_all_below"),
    (skills, "ratings_total"),
    (skills, "skill_rating_labels"),
    (skills, "skill_profile_flatten"),
    (skills, "high_rated_skills"),
    (skills, "skills_containing_e"),
    (skills, "skill_rating_combined"),
    (skills, "skill_keys_upper"),
    (skills, "skill_ratings_x100"),
    (skills, "skill_popularity"),
    (text, "line_tokens"),
    (text, "token_rows"),
    (text, "word_count"),
    (text, "token_totals"),
    (text, "token_line_lists"),
    (text, "token_pair_values"),
    (text, "lines_per_doc"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, medium, module, name):
    df = getattr(module, name)(spark, medium)
    sql = getattr(module, name.upper() + "_SQL")
    assert assert_same_rows(df, medium, sql) > 0
