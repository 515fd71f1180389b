"""Event change feed: one merge, batch replay, restart and metrics."""

from __future__ import annotations

import datetime as dt

import pytest

from dimflow.plans import customers, events
from dimflow.session import new_run_dir
from dimflow.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import _norm, _sort_key, assert_same_rows

from tests.replay_reference import customer_type2_replay, event_lifecycles, event_replay

SCALES = ["sf0.01", "odd"]


def test_event_change_apply(spark, medium):
    df = events.event_change_apply(spark, medium)
    assert assert_same_rows(df, medium, events.EVENT_CHANGE_APPLY_SQL) > 0


def _reference(spark, base):
    store = [r.asDict() for r in read_table(spark, base, "event_store").collect()]
    changes = [r.asDict() for r in read_table(spark, base, "event_changes").collect()]
    return event_replay(store, changes)


def _rows(df):
    return sorted((_norm(tuple(r)) for r in df.collect()), key=_sort_key)


@pytest.mark.parametrize("scale", SCALES)
def test_batch_replay_matches_sequential_fold(spark, scale):
    base = data_dir(scale)
    final, _ = _reference(spark, base)
    got = events.event_change_batch_replay(spark, base)
    expected = sorted((_norm((k, *v)) for k, v in final.items()), key=_sort_key)
    assert _rows(got) == expected


def test_batch_replay_resumes_after_stop(spark, small):
    root = new_run_dir(spark, "test_event_resume")
    events.event_change_batch_replay(spark, small, root=root, stop_after=3)
    replay = events.event_replay(spark, root)
    assert replay.last_applied() == 3
    resumed = events.event_change_batch_replay(spark, small, root=root)
    full = events.event_change_batch_replay(spark, small)
    assert _rows(resumed) == _rows(full)
    log = replay.table.attachments().select("attachments").collect()
    applied = [r[0]["batch"] for r in log if r[0]["batch"]]
    assert len(applied) == len(set(applied)), applied
    # Running again applies nothing new.
    again = events.event_change_batch_replay(spark, small, root=root)
    assert _rows(again) == _rows(full)
    assert len(replay.table.versions()) == len(log)


@pytest.mark.parametrize("scale", SCALES)
def test_metrics_match_sequential_fold(spark, scale):
    base = data_dir(scale)
    _, metrics = _reference(spark, base)
    got = {
        r.batch_no: {"inserted": r.inserted, "updated": r.updated, "deleted": r.deleted, "quarantined": r.quarantined}
        for r in events.event_change_metrics(spark, base).collect()
    }
    assert got == metrics


@pytest.mark.parametrize("scale", SCALES)
def test_customer_type2_replay_matches_sequential_fold(spark, scale):
    base = data_dir(scale)
    versions = [r.asDict() for r in read_table(spark, base, "customer_versions").collect()]
    feed = [r.asDict() for r in read_table(spark, base, "customer_feed").collect()]
    open_end = dt.datetime(9999, 12, 31)
    expected = customer_type2_replay(versions, feed, open_end)
    got = customers.customer_type2_batch_replay(spark, base)
    exp = sorted((_norm(r) for r in expected), key=_sort_key)
    assert _rows(got) == exp


def test_replay_refuses_a_batch_that_arrives_late(spark, small):
    from pyspark.sql import functions as F

    from dimflow.sources.tables import table_path

    root = new_run_dir(spark, "test_event_late")
    changes = read_table(spark, small, "event_changes")
    replay = events.event_replay(spark, root, fresh=True)
    replay.start(initial_path=table_path(small, "event_store"))
    replay.apply_pending(changes.where(F.col("batch_no").isin(1, 3)))
    assert replay.applied_batches() == [1, 3]
    replay.apply_pending(changes.where(F.col("batch_no") == 3))  # a repeat is skipped
    assert replay.applied_batches() == [1, 3]
    with pytest.raises(ValueError, match="arrived after"):
        replay.apply_pending(changes.where(F.col("batch_no") == 2))


def test_replay_refuses_further_rows_of_an_applied_batch(spark):
    from dimflow.operators.changes import BatchReplay
    from dimflow.session import new_run_dir

    rows = spark.createDataFrame([(1, 5, "a"), (1, 6, "b"), (2, 7, "c")], "batch int, k int, v string")
    replay = BatchReplay(spark, new_run_dir(spark, "halves"), ["k"], "batch", lambda state, new: state.unionByName(new.drop("batch")))
    replay.start(spark.createDataFrame([], "k int, v string"))
    half = rows.where("k = 5")
    assert replay.apply_pending(half) == [1]
    assert replay.apply_pending(half) == []  # the same micro-batch again
    with pytest.raises(ValueError, match="other rows"):
        replay.apply_pending(rows)
    assert replay.state().count() == 1
    assert rows.columns == ["batch", "k", "v"]


@pytest.mark.parametrize("scale", SCALES)
def test_lifecycles_match_sequential_fold(spark, scale):
    base = data_dir(scale)
    store = read_table(spark, base, "event_store")
    changes = read_table(spark, base, "event_changes")
    counts, final = event_lifecycles(*[[r.asDict() for r in t.collect()] for t in (store, changes)])
    followed = events.lifecycles(store, changes.where("event_id IS NOT NULL")).collect()
    assert {r.event_id: [r.inserts, r.updates, r.deletes, r.skipped_deletes] for r in followed} == counts
    assert {r.event_id: (r.event_date, r.data, r.deleted) for r in followed if r.present} == final
    known = {r.event_id for r in store.select("event_id").collect()}
    assert all((r.event_id in known) + r.inserts - r.deletes == r.present for r in followed)


def test_lifecycle_job_matches_reference_sql(spark, medium):
    assert assert_same_rows(events.event_lifecycle(spark, medium), medium, events.EVENT_LIFECYCLE_SQL) > 0
