"""Replaying the same reduced source changes nothing (types 1, 2 and 3 shift)."""

from __future__ import annotations

from dimflow.operators import scd
from dimflow.plans import customers
from dimflow.sources.tables import read_table
from tests.oracle import _norm, _sort_key


def _rows(df):
    return sorted((_norm(tuple(r)) for r in df.collect()), key=_sort_key)


def test_type2_replay_is_idempotent(spark, medium):
    source = customers.reduce_feed(read_table(spark, medium, "customer_feed"))
    dim = read_table(spark, medium, "customer_versions")
    once = scd.type2_merge(dim, source, "customer_id", ["address"], ["name", "address"])
    once_rows = _rows(once)
    frozen = spark.createDataFrame([tuple(r) for r in once.collect()], once.schema)
    twice = scd.type2_merge(frozen, source, "customer_id", ["address"], ["name", "address"])
    assert _rows(twice) == once_rows


def test_type3_shift_replay_is_idempotent(spark, medium):
    source = customers.reduce_feed(read_table(spark, medium, "customer_feed"))
    table = read_table(spark, medium, "customer_locations").select("customer_id", "name", "current_loc", "previous_loc")
    args = ("customer_id", "location", "current_loc", "previous_loc", ["name"])
    once = scd.type3_shift(table, source, *args)
    frozen = spark.createDataFrame([tuple(r) for r in once.collect()], once.schema)
    assert _rows(scd.type3_shift(frozen, source, *args)) == _rows(once)


def test_type1_replay_is_idempotent(spark, medium):
    source = customers.reduce_feed(read_table(spark, medium, "customer_feed")).select("customer_id", "name", "location")
    target = customers.locations_as_target(read_table(spark, medium, "customer_locations"))
    once = scd.type1_upsert(target, source, ["customer_id"])
    frozen = spark.createDataFrame([tuple(r) for r in once.collect()], once.schema)
    assert _rows(scd.type1_upsert(frozen, source, ["customer_id"])) == _rows(once)
