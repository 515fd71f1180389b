"""History rebuilt from facts, and the changes that each feed batch makes to the dimension."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from collections import Counter

from pyspark.sql import functions as F

from dimflow.operators import changes as replays
from dimflow.operators.changes import signed_difference
from dimflow.plans import customers
from dimflow.sources.tables import read_table
from tests.replay_reference import customer_type2_replay

VERSIONS = "customer_id long, name string, address string, is_current boolean, effective_ts timestamp, end_ts timestamp"
FEED = "batch_no int, customer_id long, name string, address string, location string, effective_ts timestamp"
OPEN_END = dt.datetime(9999, 12, 31)
day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def history(spark, versions, feed):
    rebuilt = customers.rebuilt_history(spark.createDataFrame(versions, VERSIONS), spark.createDataFrame(feed, FEED))
    shown = rebuilt.select("customer_id", "address", "is_current", *[F.date_format(c, "yyyy-MM-dd") for c in ("effective_ts", "end_ts")])
    return sorted(map(tuple, shown.collect()), key=str)


def test_a_late_change_lands_in_its_place(spark):
    versions = [(1, "A", "x", False, day(0), day(9)), (1, "A", "y", True, day(9), OPEN_END), (2, "B", "q", False, day(0), day(5))]
    feed = [
        (1, 1, "A", "late", None, day(4)),
        (1, 1, "A", None, None, day(6)),
        (2, 1, "A", None, "moved", day(7)),  # the same address as before: no version
        (2, 2, "B", "r", None, day(8)),  # a closed customer stays closed
        (2, 3, "C", "new", None, day(1)),
        (1, 3, "C", "zzz", None, day(1)),  # an earlier batch about the same instant
    ]
    expected = [
        (1, "late", False, "2024-01-05", "2024-01-07"),
        (1, "x", False, "2024-01-01", "2024-01-05"),
        (1, "y", True, "2024-01-10", "9999-12-31"),
        (2, "q", False, "2024-01-01", "2024-01-06"),
        (3, "new", True, "2024-01-02", "9999-12-31"),
    ]
    found = history(spark, versions, feed)
    assert [r for r in found if r[1]] == expected
    assert [r for r in found if not r[1]] == [(1, None, False, "2024-01-07", "2024-01-10")]
    assert history(spark, versions[::-1], feed[::-1]) == found


def test_arrival_order_does_not_matter_and_periods_do_not_overlap(spark, small):
    versions = read_table(spark, small, "customer_versions")
    feed = read_table(spark, small, "customer_feed").where("customer_id IS NOT NULL")
    # Facts of one instant are settled by batch number, so only customers without such ties are given new ones.
    instants = feed.select("customer_id", "effective_ts").unionByName(versions.select("customer_id", "effective_ts"))
    tied = instants.groupBy("customer_id", "effective_ts").count().where("count > 1").select("customer_id").distinct()
    feed = feed.join(tied, "customer_id", "left_anti")
    plain = customers.rebuilt_history(versions, feed).collect()
    arrived = feed.withColumn("batch_no", (13 - F.col("batch_no")).cast("int")).repartition(9, "name")
    assert Counter(customers.rebuilt_history(versions, arrived).collect()) == Counter(plain)
    by_customer: dict = {}
    for r in plain:
        by_customer.setdefault(r.customer_id, []).append(r)
    for rows in by_customer.values():
        rows.sort(key=lambda r: r.effective_ts)
        assert all(a.end_ts == b.effective_ts and not a.is_current for a, b in zip(rows, rows[1:]))


def test_signed_difference_counts_repeats(spark):
    table = lambda rows: spark.createDataFrame(rows, "a int, b string")
    before = table([(1, None), (1, None), (1, None), (2, "x"), (3, "y")])
    after = table([(1, None), (2, "x"), (2, "x"), (2, "X"), (3, "y")])
    found = sorted(map(str, signed_difference(before, after).collect()))
    added, removed = "Row(change='added', a=2, b='{}')", "Row(change='removed', a=1, b=None)"
    assert found == [added.format("X"), added.format("x"), removed, removed]
    assert signed_difference(after, after).count() == 0


def test_changes_turn_each_state_into_the_next(spark, small, tmp_path):
    root = str(tmp_path)
    customers.customer_dimension_changes(spark, small, root, stop_after=3)
    folders = customers.dimension_changes(spark, root, read_table(spark, small, "customer_versions"))
    assert sorted(map(int, folders.published())) == [1, 2, 3]
    changes = customers.customer_dimension_changes(spark, small, root).collect()  # goes on from batch 4

    versions = read_table(spark, small, "customer_versions").select(*customers.VERSION_COLUMNS).collect()
    feed = read_table(spark, small, "customer_feed").collect()
    open_end = max(r.end_ts for r in versions)
    state = Counter(tuple(r) for r in versions)
    for batch_no in sorted({r.batch_no for r in feed}):
        applied = [r for r in feed if r.batch_no <= batch_no]
        following = Counter(customer_type2_replay(versions, applied, open_end))
        own = [r for r in changes if r.batch_no == batch_no]
        assert Counter(tuple(r)[2:] for r in own if r.change == "added") == following - state
        assert Counter(tuple(r)[2:] for r in own if r.change == "removed") == state - following
        state = following


def test_a_large_dimension_is_not_shuffled_for_every_batch(spark, small, tmp_path, monkeypatch):
    plain = Counter(customers.customer_dimension_changes(spark, small, str(tmp_path / "plain")).collect())
    monkeypatch.setattr(replays, "CLUSTERED_ROWS", 1)
    root = str(tmp_path / "clustered")
    customers.customer_dimension_changes(spark, small, root, stop_after=3)
    assert Counter(customers.customer_dimension_changes(spark, small, root).collect()) == plain  # goes on from batch 4

    replay = replays.BatchReplay(spark, f"{root}/dimension", ["customer_id"], "batch_no", customers.type2_batch_step)
    _, states = replay.published_steps()[-1]
    feed = read_table(spark, small, "customer_feed").where("customer_id IS NOT NULL")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = io.StringIO()
    try:
        with contextlib.redirect_stdout(plan):
            customers.type2_batch_step(states()[0], feed).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Bucketed: true" in plan.getvalue() and "Bucketed: false" not in plan.getvalue()


def test_a_clustered_replay_resumes_and_ends_in_the_same_dimension(spark, small, tmp_path, monkeypatch):
    plain = Counter(customers.customer_type2_batch_replay(spark, small).collect())
    monkeypatch.setattr(replays, "CLUSTERED_ROWS", 1)
    root = str(tmp_path)
    customers.customer_type2_batch_replay(spark, small, root, stop_after=10)
    assert Counter(customers.customer_type2_batch_replay(spark, small, root).collect()) == plain
    buckets = [r.attachments.get(replays.BUCKETS_ATTACHMENT) for r in replays.VersionedTable(spark, root).attachments().orderBy("version").collect()]
    assert buckets[0] is None and set(buckets[1:]) == {"8"}
