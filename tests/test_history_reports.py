"""History repair, move summary, running totals and stores as of a batch."""

from __future__ import annotations

import pytest

from dimflow.plans import customers, events, monthly
from dimflow.session import new_run_dir
from dimflow.sources.tables import read_table
from tests.oracle import assert_same_rows


@pytest.mark.parametrize(
    ("module", "name"),
    [(customers, "customer_history_repair"), (customers, "customer_move_summary"), (monthly, "monthly_running_units")],
)
def test_matches_reference_sql(spark, medium, module, name):
    assert assert_same_rows(getattr(module, name)(spark, medium), medium, getattr(module, name.upper() + "_SQL")) > 0


def test_repair_leaves_one_current_row_and_changes_nothing_twice(spark, medium):
    once = customers.repaired_history(read_table(spark, medium, "customer_versions"))
    current = once.where("is_current").groupBy("customer_id").count()
    assert current.where("count > 1").isEmpty()
    assert customers.repaired_history(once).exceptAll(once).isEmpty()


def test_store_as_of_any_batch(spark, small):
    root = new_run_dir(spark, "as-of")
    last = events.event_change_batch_replay(spark, small, root)
    replay = events.event_replay(spark, root)
    stopped = events.event_change_batch_replay(spark, small, stop_after=4)
    assert replay.state_as_of(0).exceptAll(read_table(spark, small, "event_store")).isEmpty()
    assert sorted(replay.state_as_of(4).collect()) == sorted(stopped.collect())
    assert sorted(replay.state_as_of(99).collect()) == sorted(last.collect())
