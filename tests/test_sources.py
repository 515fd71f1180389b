"""CSV reading, scoped split caps, scan profiles, the discarding sink and publishing."""

from __future__ import annotations

import pathlib

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from dimflow.plans import customers
from dimflow.session import new_run_dir
from dimflow.sources import csv
from dimflow.sources.profile import scan_profile
from dimflow.sources.publish import publish_split
from dimflow.sources.sinks import drain
from dimflow.sources.tables import VersionedTable, read_table


def _csv_folder(spark, small, files=3):
    folder = new_run_dir(spark, "test_csv") + "/lines"
    lineitem = read_table(spark, small, "lineitem").select("l_orderkey", "l_partkey", "l_quantity", "l_returnflag")
    lineitem.repartition(files).write.option("header", "true").csv(folder)
    return folder, lineitem


def test_split_cap_is_scoped_and_restored(spark, small):
    folder, lineitem = _csv_folder(spark, small)
    before = spark.conf.get(csv.SPLIT_KEY, None)
    schema = csv.infer_schema(spark, folder)
    with csv.split_size(spark, 4096):
        scan = csv.read_csv(spark, folder, schema)
        many = csv.scan_partitions(scan)
        assert drain(scan) == lineitem.count()
    assert spark.conf.get(csv.SPLIT_KEY, None) == before
    few = csv.scan_partitions(csv.read_csv(spark, folder, schema))
    assert many > few >= 1


def test_scan_profile_lists_every_file(spark, small):
    folder, lineitem = _csv_folder(spark, small, files=4)
    with csv.split_size(spark, 8192):
        prof = scan_profile(csv.read_csv(spark, folder, csv.infer_schema(spark, folder))).collect()
    assert len(prof) == 4
    assert sum(r.row_count for r in prof) == lineitem.count()
    assert all(r.splits >= 2 and r.bytes > 8192 for r in prof)
    # A gzip file cannot be cut, however small the splits are.
    zipped = new_run_dir(spark, "test_gzip")
    lineitem.repartition(1).write.option("compression", "gzip").csv(zipped)
    with csv.split_size(spark, 1024):
        [row] = scan_profile(spark.read.csv(zipped)).collect()
    assert row.splits == 1 and row.row_count == lineitem.count() and row.bytes > 1024


def test_drain_counts_all_rows(spark, small):
    flights = read_table(spark, small, "flights")
    assert drain(flights) == flights.count()


def test_conform_casts_to_target_types(spark):
    df = spark.createDataFrame([("2019-01-02", "7", "1.0")], "d string, n string, x string")
    out = csv.conform(df, spark.createDataFrame([], "d date, n int, x double").schema)
    assert [f.dataType.simpleString() for f in out.schema] == ["date", "int", "double"]


def test_versioned_table_readers_see_whole_versions(spark, small):
    root = new_run_dir(spark, "test_versions") + "/t"
    table = VersionedTable(spark, root)
    assert table.head() is None
    table.publish(spark.range(3))
    table.publish(spark.range(5))
    assert table.versions() == [0, 1]
    assert table.read().count() == 5
    # A folder written without a log entry is never seen by readers.
    spark.range(100).write.parquet(table.new_folder("v2"))
    assert table.read().count() == 5


def test_publish_split_keeps_reason_only_in_quarantine(spark):
    rows = spark.createDataFrame([(1, None), (2, "bad"), (3, None)], "id int, reason string")
    published = publish_split(spark, "test_split", "t", rows)
    assert sorted(r.id for r in published.state.collect()) == [1, 3]
    assert published.state.columns == ["id"]
    assert [tuple(r) for r in published.quarantine.collect()] == [(2, "bad")]


def test_strict_upsert_refuses_the_raw_feed_and_merges_the_reduced_one(spark, small):
    feed = read_table(spark, small, "customer_feed").where(F.col("customer_id").isNotNull())
    target = customers.locations_as_target(read_table(spark, small, "customer_locations"))
    with pytest.raises(customers.AmbiguousSource, match="several source rows"):
        customers.upsert_strict(target, feed)
    before = {r.path for r in _folders(spark, "customer_upsert_strict")}
    merged = customers.customer_upsert_strict(spark, small)
    assert merged.count() == customers.upsert_strict(target, customers.reduce_feed(feed)).count() > 0
    [run] = {r.path for r in _folders(spark, "customer_upsert_strict")} - before
    assert VersionedTable(spark, f"{run}/refused_sources").read().first().source == "customer_feed"


def _folders(spark, job):
    """The folders that runs of ``job`` have written so far."""
    root = pathlib.Path(spark.conf.get("spark.checkpoint.dir"), "dimflow", job)
    return [Row(path=str(path)) for path in root.glob("*")]


def test_rows_that_differ_in_any_column_are_ambiguous(spark):
    row = lambda address: (1, "A", "Rome", address)
    table = lambda rows: spark.createDataFrame(rows, "customer_id long, name string, location string, address string")
    target = table([row("x")]).select("customer_id", "name", "location")
    for other in ("y", None):
        with pytest.raises(customers.AmbiguousSource):
            customers.upsert_strict(target, table([row("x"), row(other)]))
    same = table([row(None), row(None), (None, "B", "Bonn", "x"), (None, "C", "Bonn", "x")])
    assert customers.upsert_strict(target, same).where("customer_id = 1").count() == 1
