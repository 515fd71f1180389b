"""Window operators against Spark's own window functions and brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from dimflow.functions.dates import calendar, calendar_year, days_between
from dimflow.functions.ranges import lower_steps
from dimflow.operators.windows import (
    OrderedRows,
    first_in_partition,
    global_row_number,
    interval_overlap_pairs,
    last_in_partition,
    pct_change,
    ranks_by_histogram,
    running_last,
)


def _random_rows(seed, n=400):
    rnd = random.Random(seed)
    groups = ["a", "b", None, "hot"]
    out = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.5 else rnd.choice(groups)
        v = None if rnd.random() < 0.1 else rnd.randint(0, 6) * 10
        out.append((i, g, v))
    return out


def test_histogram_ranks_equal_window_functions(spark):
    df = spark.createDataFrame(_random_rows(1), "id int, g string, v int")
    for descending, nulls_first in itertools.product([False, True], [False, True]):
        v = F.col("v")
        order = {
            (False, True): v.asc_nulls_first(),
            (False, False): v.asc_nulls_last(),
            (True, True): v.desc_nulls_first(),
            (True, False): v.desc_nulls_last(),
        }[(descending, nulls_first)]
        w = Window.partitionBy("g").orderBy(order)
        expected = df.select(
            "id", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("d"), F.percent_rank().over(w).alias("p")
        )
        got = ranks_by_histogram(
            df, ["g"], "v", descending=descending, nulls_first=nulls_first,
            rank="r", dense_rank="d", percent_rank="p",
        ).select("id", "r", "d", "p")
        assert sorted(got.collect()) == sorted(expected.collect())


def test_global_row_number_is_a_permutation_in_order(spark):
    rows = _random_rows(2, 1000)
    df = spark.createDataFrame(rows, "id int, g string, v int")
    out = global_row_number(df, [F.col("v").asc_nulls_first(), F.col("g").asc_nulls_first()], partitions=7).collect()
    assert sorted(r.row_number for r in out) == list(range(1, len(rows) + 1))
    ordered = [(r.v is not None, r.v or 0, r.g is not None, r.g or "") for r in sorted(out, key=lambda r: r.row_number)]
    assert ordered == sorted(ordered)


def test_overlap_pairs_equal_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2022, 1, 1)
    rows = []
    for i in range(300):
        k = rnd.randint(1, 12)
        a = base + dt.timedelta(days=rnd.randint(0, 40))
        b = a + dt.timedelta(days=rnd.randint(-3, 15))
        rows.append((k, a, b))
    df = spark.createDataFrame(rows, "k int, s timestamp, e timestamp")
    got = {r.k: r.n for r in interval_overlap_pairs(df, ["k"], "s", "e", "n").collect()}
    expected = {}
    for i, j in itertools.combinations(range(len(rows)), 2):
        (k1, a1, b1), (k2, a2, b2) = rows[i], rows[j]
        if k1 == k2 and a1 < b1 and a2 < b2 and a1 < b2 and a2 < b1:
            expected[k1] = expected.get(k1, 0) + 1
    assert {k: v for k, v in got.items() if v} == expected


def test_first_in_partition_prefers_oldest_then_lowest_id(spark):
    # Made-up people: ages tie in one city and are missing in another.
    df = spark.createDataFrame(
        [(1, "X", 30, "Ann"), (2, "X", 40, "Bo"), (3, "X", 40, "Cy"), (4, None, None, "Di"), (5, None, 20, "Ed"), (6, "Y", None, "Fa")],
        "id int, city string, age int, name string",
    )
    out = first_in_partition(df, ["city"], [F.col("age"), -F.col("id")], "name", "first").collect()
    assert {r.id: r.first for r in out} == {1: "Bo", 2: "Bo", 3: "Bo", 4: "Ed", 5: "Ed", 6: "Fa"}


def test_pct_change_edges(spark):
    df = spark.createDataFrame([(150, 100), (5, 0), (None, 3), (3, None)], "v int, p int")
    assert [r[0] for r in df.select(pct_change(F.col("v"), F.col("p"))).collect()] == [0.5, None, None, None]


def test_lower_steps_and_calendars(spark):
    df = spark.createDataFrame([(None,), (0,), (1,), (2,), (5,)], "n int")
    assert [r[0] for r in df.select(lower_steps(F.col("n"))).collect()] == [None, [], [], [1], [1, 2, 3, 4]]
    assert calendar_year(spark, 2024).count() == 366
    assert calendar_year(spark, 2023).count() == 365
    cal = calendar(spark, "2023-01-01", 365).orderBy("id").collect()
    assert cal[0].date == dt.date(2023, 1, 1) and cal[-1].date == dt.date(2023, 12, 31)
    span = spark.range(1).select(F.explode(days_between(F.lit("2024-02-27"), F.lit("2024-03-01"))).alias("d"))
    assert [r.d.day for r in span.collect()] == [27, 28, 29, 1]


def test_neighbour_value_equals_lag_and_lead(spark):
    from dimflow.operators.windows import neighbour_value

    rows = [(i, g, v) for i, g, v in _random_rows(4, 600)]
    df = spark.createDataFrame(rows, "id int, g string, v int")
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    w = Window.partitionBy("g").orderBy(*order)
    for offset, fn in ((-1, F.lag), (1, F.lead), (-2, F.lag)):
        expected = df.select("id", fn("v", abs(offset)).over(w).alias("n"))
        got = neighbour_value(df, ["g"], order, "v", offset, "n").select("id", "n")
        assert sorted(got.collect()) == sorted(expected.collect())


def test_last_value_over_the_running_and_the_whole_partition(spark):
    # Ties in the order share their label.
    df = spark.createDataFrame(
        [("a", 1, "p"), ("a", 2, "q"), ("a", 2, "q"), ("a", 5, None), ("b", None, "r"), ("b", 0, "s"), (None, 3, "t")],
        "g string, at int, label string",
    )
    running = running_last(df, ["g"], [F.col("at").asc_nulls_first()], "label", "last")
    assert all(r.last == r.label for r in running.collect())
    whole = last_in_partition(df, ["g"], ["at"], "label", "last")
    assert whole.count() == 7
    assert {(r.g, r.last) for r in whole.collect()} == {("a", None), ("b", "s"), (None, "t")}


def test_looks_across_range_partitions_match_windows(spark):
    """A key with most rows, long gaps of NULLs and NULL keys, over more partitions than keys."""
    keys = ["hot"] * 400 + ["b"] * 30 + [None] * 20 + ["z"]
    rows = [(k, i, None if i % 97 else i) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "k string, at int, v int").repartition(5)
    known = F.col("v").isNotNull()
    looked = (
        OrderedRows(df, ["k"], ["at"], partitions=13)
        .look_back("prev", F.col("v"))
        .look_back("known", F.col("v"), where=known, own=True)
        .look_ahead("next", F.col("at"))
        .look_ahead("next_known", F.col("v"), where=known)
    )
    w = Window.partitionBy("k").orderBy("at")
    after = w.rowsBetween(1, Window.unboundedFollowing)
    expected = df.select(
        "*",
        F.lag("v").over(w).alias("prev"),
        F.last("v", ignorenulls=True).over(w).alias("known"),
        F.lead("at").over(w).alias("next"),
        F.first("v", ignorenulls=True).over(after).alias("next_known"),
    )
    assert looked.rows.columns == expected.columns
    assert sorted(map(str, looked.rows.collect())) == sorted(map(str, expected.collect()))
    assert OrderedRows(df.limit(0), ["k"], ["at"]).look_back("prev", F.col("v")).rows.collect() == []


def test_sums_within_a_key_cross_range_partitions(spark):
    keys = ["hot"] * 300 + ["b"] * 9 + [None] * 20 + ["z"]
    rows = [(k, i, None if i % 7 == 0 else i) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "k string, at int, v int").repartition(4)
    summed = OrderedRows(df, ["k"], ["at"], partitions=11).sum_before("before", F.col("v")).sum_after("after", F.col("v"))
    for r in summed.rows.collect():
        assert r.before == sum(v or 0 for k, at, v in rows if k == r.k and at < r.at), r
        assert r.after == sum(v or 0 for k, at, v in rows if k == r.k and at > r.at), r


def test_ranks_over_many_distinct_values_use_many_tasks(spark):
    """One partition holds nearly all values, hardly any of them equal."""
    df = spark.range(20_000).select(
        F.when(F.col("id") < 19_990, "hot").alias("g"), (F.xxhash64("id") % 15_000).alias("v")
    )
    ranked = ranks_by_histogram(df, ["g"], "v", rank="r", dense_rank="d", percent_rank="p")
    w = Window.partitionBy("g").orderBy("v")
    expected = df.select("*", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("d"), F.percent_rank().over(w).alias("p"))
    assert sorted(map(str, ranked.collect())) == sorted(map(str, expected.collect()))
    hist = df.groupBy("g", "v").count()
    sizes = OrderedRows(hist, ["g"], ["v"])._rows.groupBy("_part").count().collect()
    assert len(sizes) == 8 and max(r["count"] for r in sizes) < 5_000
