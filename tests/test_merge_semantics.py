"""Merge and slowly-changing-dimension rules, one small case for each rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dimflow.operators import scd
from dimflow.operators.changes import apply_changes
from dimflow.operators.merge import SOURCE, TARGET, Delete, Insert, Update, keyed_merge

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 6, 1)
OPEN = dt.datetime(9999, 12, 31)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()] if order else sorted(tuple(r) for r in df.collect())


def test_type0_appends_unseen_and_null_keys(spark):
    shelves = spark.createDataFrame([(7, "bolts")], "k int, v string")
    sent = spark.createDataFrame([(7, "nuts"), (None, "lost"), (3, "glue"), (3, "tape")], "k int, v string")
    out = [tuple(r) for r in scd.type0_append(shelves, sent, ["k"]).collect()]
    # The known key keeps its row; a NULL key is never known; repeats of a new key all go in.
    assert sorted(out, key=str) == sorted([(7, "bolts"), (None, "lost"), (3, "glue"), (3, "tape")], key=str)


def test_not_in_is_null_aware(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    right = spark.createDataFrame([(1,)], "k int")
    assert rows(scd.not_in(left, right, "k")) == [(2,)]
    with_null = spark.createDataFrame([(1,), (None,)], "k int")
    assert rows(scd.not_in(left, with_null, "k")) == []
    empty = spark.createDataFrame([], "k int")
    assert len(scd.not_in(left, empty, "k").collect()) == 3


def test_type1_overwrites_with_nulls_and_inserts(spark):
    kind = "sensor string, unit string, room string"
    table = spark.createDataFrame([("s-9", "lux", "attic"), ("s-2", "bar", "boiler")], kind)
    sent = spark.createDataFrame([("s-2", None, "cellar"), ("s-5", "ppm", "lab")], kind)
    expected = [("s-2", None, "cellar"), ("s-5", "ppm", "lab"), ("s-9", "lux", "attic")]
    once = scd.type1_upsert(table, sent, ["sensor"])
    assert rows(once, "sensor") == expected
    assert rows(scd.type1_upsert(once, sent, ["sensor"]), "sensor") == expected


def test_change_feed_deletes_updates_inserts_and_unmatched_delete_inserts(spark):
    kind = "ticket int, opened date, note string, gone boolean"
    march, may = dt.date(2022, 3, 9), dt.date(2022, 5, 30)
    table = spark.createDataFrame([(800, march, "leak", True), (801, march, "noise", False)], kind)
    feed = spark.createDataFrame([(800, may, None, None), (801, may, "x", True), (950, may, "new", True)], kind)
    once = apply_changes(table, feed, ["ticket"], "gone", ["opened", "note"])
    # 800: overwritten with NULL, own flag kept; 801: deleted; 950: an unknown delete is inserted.
    assert rows(once, "ticket") == [(800, may, None, True), (950, may, "new", True)]
    twice = apply_changes(once, feed, ["ticket"], "gone", ["opened", "note"])
    assert rows(twice, "ticket") == [(800, may, None, True), (801, may, "x", True)]


def _dim(spark, data):
    return spark.createDataFrame(
        data, "customer_id int, name string, address string, is_current boolean, effective_ts timestamp, end_ts timestamp"
    )


def test_type2_closes_changed_versions_and_opens_new_ones(spark):
    dim = _dim(spark, [(71, "Ora", "Mill Lane", True, T0, OPEN), (30, "Ives", "Quay 4", True, T0, OPEN)])
    kind = "customer_id int, name string, address string, effective_ts timestamp"
    src = spark.createDataFrame([(30, "Ives", "Dune Road", T1), (12, "Pell", "Hill 1", T1)], kind)
    out = scd.type2_merge(dim, src, "customer_id", ["address"], ["name", "address"])
    assert rows(out, "customer_id", "effective_ts") == [
        (12, "Pell", "Hill 1", True, T1, OPEN),
        (30, "Ives", "Quay 4", False, T0, T1),
        (30, "Ives", "Dune Road", True, T1, OPEN),
        (71, "Ora", "Mill Lane", True, T0, OPEN),
    ]
    staged = scd.type2_staging(dim, src, "customer_id", ["address"]).collect()
    assert sorted((r.customer_id, r.merge_key is None) for r in staged) == [(12, False), (30, False), (30, True)]


def test_type2_edges(spark):
    dim = _dim(spark, [
        (1, "Ann", "Pune", True, T0, OPEN),
        (2, "Bo", None, True, T0, OPEN),
        (3, "Cy", "Goa", False, T0, T1),
        (4, "Di", "Delhi", True, T0, OPEN),
        (4, "Di", "Delhi", True, T0, OPEN),
    ])
    src = spark.createDataFrame(
        [(1, "Anna", "Pune", T1), (2, "Bo", "Agra", T1), (3, "Cy", "Goa2", T1), (4, "Di", "Kochi", T0 - dt.timedelta(days=1))],
        "customer_id int, name string, address string, effective_ts timestamp",
    )
    out = rows(scd.type2_merge(dim, src, "customer_id", ["address"], ["name", "address"]), "customer_id", "is_current")
    by_key = {}
    for r in out:
        by_key.setdefault(r[0], []).append(r)
    assert by_key[1] == [(1, "Ann", "Pune", True, T0, OPEN)]  # name-only change is dropped
    assert by_key[2] == [(2, "Bo", None, True, T0, OPEN)]  # change from NULL is not detected
    assert by_key[3] == [(3, "Cy", "Goa", False, T0, T1)]  # only closed versions: not reopened
    late = T0 - dt.timedelta(days=1)
    assert sorted(by_key[4], key=lambda r: (r[3], r[4])) == [
        (4, "Di", "Delhi", False, T0, late),
        (4, "Di", "Delhi", False, T0, late),
        (4, "Di", "Kochi", True, late, OPEN),
    ]  # two current rows close, one new version opens; the late change inverts the interval


def test_type3_shift_and_overwrite(spark):
    kept = "customer_id int, name string, current_loc string, previous_loc string"
    table = spark.createDataFrame([(55, "Rune", "Oslo", "Bergen"), (8, "Tove", "Turku", None)], kept)
    sent = "customer_id int, name string, location string"
    src = spark.createDataFrame([(55, "Runa", "OSLO"), (8, "Tove", "Vaasa"), (90, "Liv", "Narvik")], sent)
    columns = ("customer_id", "location", "current_loc", "previous_loc", ["name"])
    moved, new = (8, "Tove", "Vaasa", "Turku"), (90, "Liv", "Narvik", None)
    # Ignoring case, 55 did not move, and a name alone is never updated.
    assert rows(scd.type3_shift(table, src, *columns), "customer_id") == [moved, (55, "Rune", "Oslo", "Bergen"), new]
    # With case, it did, and the name is taken over.
    assert rows(scd.type3_overwrite(table, src, *columns), "customer_id") == [moved, (55, "Runa", "OSLO", "Oslo"), new]
    unknown = spark.createDataFrame([(55, "Rune", None)], sent)
    assert rows(scd.type3_overwrite(table, unknown, *columns), "customer_id")[1] == (55, "Rune", None, "Bergen")
    assert [r.customer_id for r in scd.type3_stage(table, src, *columns).orderBy("customer_id").collect()] == [8, 55, 90]


def test_keyed_merge_clause_order_old_values_and_null_keys(spark):
    target = spark.createDataFrame([(1, 10, 100), (2, 20, 200), (3, 30, 300)], "k int, a int, b int")
    source = spark.createDataFrame([(1, 11, 0), (2, 21, 1), (None, 99, 9), (4, 40, 4)], "key int, a int, b int")
    def s(c):
        return F.col(f"{SOURCE}.{c}")

    def t(c):
        return F.col(f"{TARGET}.{c}")

    out = keyed_merge(
        target,
        source,
        [("k", "key")],
        matched=[
            Delete(condition=s("b") == 1),
            Update(condition=s("a") > 0, assignments={"a": s("a"), "b": t("a")}),
            Update(assignments={"a": F.lit(-1)}),
        ],
        not_matched=Insert(values={"k": s("key"), "a": s("a"), "b": s("b")}),
    )
    assert sorted(out.collect(), key=lambda r: (r.k is None, r.k or 0)) == [
        (1, 11, 10),  # first true clause; assignments read the old row
        (3, 30, 300),  # unmatched target row survives
        (4, 40, 4),
        (None, 99, 9),  # NULL key never matches and is inserted
    ]


@pytest.mark.parametrize("small_source", [False, True])
def test_merge_refuses_several_source_rows_for_one_target_row(spark, small_source):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    source = spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")
    for insert in (Insert(), None):
        with pytest.raises(PySparkException, match="several source rows match"):
            keyed_merge(target, source, ["k"], [Update()], insert, small_source=small_source).collect()
    unmatched = spark.createDataFrame([(2, "x"), (2, "y"), (None, "z"), (None, "z")], "k int, v string")
    assert keyed_merge(target, unmatched, ["k"], [Update()], Insert(), small_source=small_source).count() == 5
    with pytest.raises(PySparkException, match="several source rows have one key"):
        keyed_merge(target, unmatched, ["k"], [Update()], Insert(), strict=True, small_source=small_source).collect()
    null_keys = unmatched.where("k is null")
    assert keyed_merge(target, null_keys, ["k"], [Update()], Insert(), True, small_source).count() == 3


def test_null_safe_changes(spark):
    dim = _dim(spark, [(1, "Ida", None, True, T0, OPEN), (2, "Jon", "Pier 9", True, T0, OPEN), (3, "Kai", None, True, T0, OPEN)])
    kind = "customer_id int, name string, address string, effective_ts timestamp"
    src = spark.createDataFrame([(1, "Ida", "Weir 2", T1), (2, "Jon", None, T1), (3, "Kai", None, T1)], kind)
    columns = ("customer_id", ["address"], ["name", "address"])
    assert scd.type2_merge(dim, src, *columns).count() == 3
    found = scd.type2_merge(dim, src, *columns, null_safe=True).where("is_current").orderBy("customer_id").collect()
    assert [(r.address, r.effective_ts) for r in found] == [("Weir 2", T1), (None, T1), (None, T0)]
    assert scd.type2_staging(dim, src, "customer_id", ["address"], null_safe=True).count() == 5

    table = spark.createDataFrame([(6, "Lund", "Ystad"), (7, None, "Malmo")], "id int, now string, before string")
    sent = spark.createDataFrame([(6, None), (7, "Kiruna")], "id int, place string")
    for merge in (scd.type3_shift, scd.type3_overwrite, scd.type3_stage):
        out = merge(table, sent, "id", "place", "now", "before", null_safe=True)
        assert rows(out, "id") == [(6, None, "Lund"), (7, "Kiruna", None)]


def test_unmatched_deletes_can_be_skipped(spark):
    table = spark.createDataFrame([(1, "a", False)], "k int, v string, gone boolean")
    feed = spark.createDataFrame([(1, "b", None), (2, "c", True), (3, "d", None)], table.schema)
    out = apply_changes(table, feed, ["k"], "gone", ["v"], insert_unmatched_deletes=False)
    assert rows(out, "k") == [(1, "b", False), (3, "d", None)]


def test_typed_table_insert_values_and_columns(spark):
    from dimflow.session import new_run_dir
    from dimflow.sources.tables import append_rows, insert_values, recreate_table

    ddl = "id INT, name STRING, seen TIMESTAMP, active BOOLEAN, code DECIMAL(2,0)"
    recreate_table(spark, "insert_check", ddl, new_run_dir(spark, "insert_check"))
    insert_values(spark, "insert_check", [(1, "a", "2024-01-01 00:00:00", True, 10), (2, None, None, False, None)])
    extra = spark.createDataFrame([(3, "c")], "id int, name string")
    append_rows(extra, "insert_check", columns=["id", "name"])
    got = sorted(spark.table("insert_check").collect(), key=lambda r: r.id)
    assert [r.id for r in got] == [1, 2, 3]
    assert got[0].seen == dt.datetime(2024, 1, 1) and got[0].active is True and int(got[0].code) == 10
    assert got[2].seen is None and got[2].active is None
    with pytest.raises(Exception):
        insert_values(spark, "insert_check", [(4, "d", None, None, 100)])


@pytest.mark.parametrize("small_source", [False, True])
def test_both_merge_plans_follow_the_clauses(spark, small_source):
    target = spark.createDataFrame([(1, 10, 100), (2, 20, 200), (3, 30, 300)], "k int, a int, b int")
    source = spark.createDataFrame([(1, 11, 0), (2, 21, 1), (None, 99, 9), (4, 40, 4), (5, 50, 5)], "key int, a int, b int")

    def s(c):
        return F.col(f"{SOURCE}.{c}")

    out = keyed_merge(
        target,
        source,
        [("k", "key")],
        matched=[Delete(condition=s("b") == 1), Update(assignments={"a": s("a")})],
        not_matched=Insert(condition=s("a") < 50, values={"k": s("key"), "a": s("a"), "b": s("b")}),
        small_source=small_source,
    )
    # The NULL-keyed row has a = 99, so the insert condition turns it away.
    assert sorted(out.collect(), key=lambda r: (r.k is None, r.k or 0)) == [(1, 11, 100), (3, 30, 300), (4, 40, 4)]


def test_merge_plans_agree_on_event_feed(spark, medium):
    from dimflow.plans import events
    from dimflow.sources.tables import read_table

    store = read_table(spark, medium, "event_store")
    changes = events.reduce_feed(read_table(spark, medium, "event_changes").where(F.col("event_id").isNotNull()))
    full = events.apply_to_store(store, changes, small_batch=False)
    small = events.apply_to_store(store, changes, small_batch=True)
    assert sorted(full.collect()) == sorted(small.collect())
