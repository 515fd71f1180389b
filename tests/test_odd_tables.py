"""Every job that has reference SQL, run on the small table copy with NULLs,
repeated rows and repeated keys, compared with DuckDB."""

from __future__ import annotations

import os

import pytest

from dimflow.plans import consistency, customers, departments, employees, events, flights, merges, monthly, skills, text
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

MODULES = [consistency, customers, departments, employees, events, flights, merges, monthly, skills, text]
PAIRS = [
    (m, name.lower()[: -len("_SQL")])
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and hasattr(m, name.lower()[: -len("_SQL")])
]


@pytest.mark.parametrize("module,name", PAIRS, ids=[n for _, n in PAIRS])
def test_odd_tables_match_reference_sql(spark, module, name):
    base = data_dir("odd")
    if not os.path.isdir(base):
        pytest.skip("no odd table set")
    df = getattr(module, name)(spark, base)
    assert_same_rows(df, base, getattr(module, name.upper() + "_SQL"))
