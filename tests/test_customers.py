"""Customer dimension jobs against DuckDB reference queries."""

from __future__ import annotations

import pytest

from dimflow.plans import customers as c
from tests.oracle import assert_same_rows

CASES = [
    ("customer_feed_latest", c.CUSTOMER_FEED_LATEST_SQL),
    ("customer_type1_upsert", c.CUSTOMER_TYPE1_UPSERT_SQL),
    ("customer_type2_history", c.CUSTOMER_TYPE2_HISTORY_SQL),
    ("customer_type2_staging", c.CUSTOMER_TYPE2_STAGING_SQL),
    ("customer_type3_shift", c.CUSTOMER_TYPE3_SHIFT_SQL),
    ("customer_type3_stage", c.CUSTOMER_TYPE3_STAGE_SQL),
    ("customer_type3_overwrite", c.CUSTOMER_TYPE3_OVERWRITE_SQL),
    ("customer_feed_quarantine", c.CUSTOMER_FEED_QUARANTINE_SQL),
    ("customer_history_audit", c.CUSTOMER_HISTORY_AUDIT_SQL),
    ("customer_history_as_of", c.CUSTOMER_HISTORY_AS_OF_SQL),
    ("customer_current_snapshot", c.CUSTOMER_CURRENT_SNAPSHOT_SQL),
    ("customer_upsert_strict", c.CUSTOMER_UPSERT_STRICT_SQL),
    ("customer_location_sync", c.CUSTOMER_LOCATION_SYNC_SQL),
    ("customer_history_rebuild", c.CUSTOMER_HISTORY_REBUILD_SQL),
    ("customer_feed_version_lookup", c.CUSTOMER_FEED_VERSION_LOOKUP_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_matches_reference_sql(spark, medium, name, sql):
    df = getattr(c, name)(spark, medium)
    assert assert_same_rows(df, medium, sql) > 0


def test_history_sorted_order(spark, medium):
    df = c.customer_history_sorted(spark, medium)
    assert_same_rows(df, medium, c.CUSTOMER_HISTORY_SORTED_SQL + " , name, address", ordered=False)
    rows = df.collect()
    keys = [(r.customer_id, r.effective_ts, r.is_current, r.end_ts) for r in rows]
    assert keys == sorted(keys)


def test_initial_load_stamps_one_load_time(spark, small):
    import datetime as dt

    from pyspark.sql import functions as F

    from dimflow.sources.tables import read_table

    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(minutes=5)
    df = c.customer_type2_initial_load(spark, small, table="initial_load_check")
    stamps = df.select(
        F.date_format("effective_ts", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("e"),
        F.date_format("end_ts", "yyyy-MM-dd HH:mm:ss").alias("x"),
        "is_current",
    ).distinct().collect()
    assert len(stamps) == 1
    assert stamps[0].x == "9999-12-31 00:00:00" and stamps[0].is_current is True
    assert dt.datetime.strptime(stamps[0].e, "%Y-%m-%d %H:%M:%S.%f") >= started
    feed = read_table(spark, small, "customer_feed")
    keys = feed.where((F.col("batch_no") == 1) & F.col("customer_id").isNotNull()).select("customer_id").distinct()
    assert df.count() == keys.count() == df.select("customer_id").distinct().count()
    # Reading the table again gives the same instant: it was written once.
    again = spark.table("initial_load_check").select(F.date_format("effective_ts", "yyyy-MM-dd HH:mm:ss.SSSSSS")).distinct().collect()
    assert [r[0] for r in again] == [stamps[0].e]
