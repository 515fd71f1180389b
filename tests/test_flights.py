"""Flight jobs against DuckDB reference queries, plus checks of the estimates."""

from __future__ import annotations

import contextlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimflow.functions.counting import points_in_ranges
from dimflow.operators.repeats import gather_repeats
from dimflow.plans import flights
from dimflow.sources.tables import read_table
from tests.oracle import assert_same_rows

CASES = [
    "flights_quarantine",
    "flights_dedup",
    "flights_monthly_publish",
    "missed_connections",
    "flights_full_scan_count",
    "flights_row_number",
    "calendar_days_between",
    "airport_daily_departures",
    "carrier_delay_summary",
    "carrier_monthly_delay_change",
    "route_traffic_rank",
    "carrier_name_variants",
    "hub_share_by_month",
]


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, medium, name):
    df = getattr(flights, name)(spark, medium)
    assert assert_same_rows(df, medium, getattr(flights, name.upper() + "_SQL")) > 0


def test_scan_profile_counts_every_row(spark, medium):
    prof = flights.flights_scan_profile(spark, medium).collect()
    total = read_table(spark, medium, "flights").count()
    assert sum(r.row_count for r in prof) == total
    assert all(r.bytes > 0 and r.splits >= 1 for r in prof)


def test_repeats_meet_in_tasks_of_bounded_size(spark):
    rows = spark.range(20000).selectExpr("id % 10000 AS k", "IF(id < 10000, 0D, -0D) AS zero", "IF(id % 2 = 0, NULL, 'x') AS t")
    gathered = gather_repeats(rows, rows_per_task=1000)
    tasks = gathered.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 20 and max(r["count"] for r in tasks) < 2000
    assert gathered.dropDuplicates().count() == 10000
    assert gather_repeats(rows.select("zero")).dropDuplicates().count() == 1


def counted_flights(spark, base):
    return flights.counted_repeats(read_table(spark, base, "flights"))


@pytest.mark.parametrize("unrepeated", [flights.flights_dedup, counted_flights])
def test_rows_are_compared_only_after_they_are_spread(spark, small, unrepeated):
    # One input split may hold millions of rows, so no task may gather the distinct rows of a split.
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        unrepeated(spark, small).explain()
    compared, spread, scanned = plan.getvalue().partition("Exchange")
    assert "Aggregate" in compared and spread and "Aggregate" not in scanned and "Exchange" not in scanned


def test_connections_do_not_depend_on_how_hubs_are_split(spark, small):
    table = read_table(spark, small, "flights")
    whole = {tuple(r) for r in flights.connections(table).collect()}
    assert {tuple(r) for r in flights.connections(table, rows_per_piece=3).collect()} == whole


def test_connections_are_counted_without_pairs_of_flights(spark, small):
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        flights.connections(read_table(spark, small, "flights")).explain()
    assert "Exchange" in plan.getvalue() and "Join" not in plan.getvalue()


@pytest.mark.parametrize("points, ranges", [(0, 3), (1, 5), (8, 0), (200, 300), (256, 99)])
def test_points_in_ranges_equal_a_plain_count(points, ranges):
    draw = np.random.default_rng(7).integers
    x, y = draw(0, 50, points), draw(0, 30, points) * 1.0
    first, below = draw(-5, 55, ranges), draw(-3, 35, ranges) * 1.0
    last = first + draw(0, 20, ranges)
    inside = (x >= first[:, None]) & (x <= last[:, None])
    all_points, lower = points_in_ranges(x, y, first, last, below)
    assert all_points.tolist() == inside.sum(axis=1).tolist()
    assert lower.tolist() == (inside & (y < below[:, None])).sum(axis=1).tolist()


def test_publishing_again_replaces_only_the_months_present(spark, small, tmp_path):
    export = read_table(spark, small, "flights")
    month = F.month("flight_date")
    root = str(tmp_path / "table")
    flights.publish_monthly(export.where(month <= 3), root)
    tables = flights.monthly_flights(spark, root, export.schema)
    first = {m: rows for m, rows in tables.read(flights.CLEAN).groupBy("month").count().collect()}
    assert set(first) == {"2019-01", "2019-02", "2019-03"}

    # March comes again with half its carriers, February with rejected rows alone, April for the first time.
    march = export.where((month == 3) & (F.col("carrier") < "M"))
    february = export.where(month == 2).withColumn("distance", F.lit(None).cast("double"))
    again = march.unionByName(february).unionByName(export.where(month == 4))
    report = {r.month: r for r in flights.publish_monthly(again.repartition(7), root).collect()}
    assert set(report) == {"2019-02", "2019-03", "2019-04"} and report["2019-02"].published == 0
    assert all(r.rows_read == r.repeats + r.rejected + r.published for r in report.values())
    now = {m: rows for m, rows in tables.read(flights.CLEAN).groupBy("month").count().collect()}
    assert now == {"2019-01": first["2019-01"], "2019-03": report["2019-03"].published, "2019-04": report["2019-04"].published}
    assert tables.read(flights.REJECTED).where("month = '2019-02'").count() == report["2019-02"].rejected

    # The same export again changes neither the counts nor the table.
    clean = lambda: sorted(map(str, tables.read(flights.CLEAN).drop("month").collect()))
    before = clean()
    assert {r.month: r for r in flights.publish_monthly(again, root).collect()} == report
    assert clean() == before


def test_quantiles_within_rank_error(spark, medium):
    got = {r.carrier: r for r in flights.delay_quantiles_approx(spark, medium).collect()}
    df = read_table(spark, medium, "flights").where(~F.col("cancelled") & F.col("dep_delay").isNotNull())
    values = {}
    for r in df.select("carrier", "dep_delay").collect():
        values.setdefault(r.carrier, []).append(r.dep_delay)
    for carrier, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, est in ((0.5, got[carrier].p50_dep_delay), (0.95, got[carrier].p95_dep_delay)):
            positions = [i + 1 for i, v in enumerate(vals) if v == est]
            assert positions, (carrier, q, est)
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1, (carrier, q)


def test_routes_estimate_close_to_exact(spark, medium):
    got = {r.carrier: r.routes for r in flights.routes_per_carrier_approx(spark, medium).collect()}
    exact = {
        r.carrier: r.n
        for r in read_table(spark, medium, "flights")
        .groupBy("carrier")
        .agg(F.countDistinct("origin", "dest").alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n, (c, got[c], n)
