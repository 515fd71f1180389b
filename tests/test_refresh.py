"""The refresh entry point publishes every table consistently."""

from __future__ import annotations

from pyspark.sql import functions as F

from dimflow.plans import events, refresh
from dimflow.sources.tables import read_table


def test_refresh_publishes_all_tables(spark, small):
    report = {r.table_name: r for r in refresh.warehouse_refresh_run(spark, small).collect()}
    assert set(report) == {
        "customer_feed_accepted",
        "customer_profiles",
        "customer_versions",
        "customer_locations",
        "event_store",
        "departments",
    }
    feed_rows = read_table(spark, small, "customer_feed").count()
    accepted = report["customer_feed_accepted"]
    assert accepted.row_count + accepted.quarantined == feed_rows
    assert report["event_store"].row_count == events.event_change_apply(spark, small).count()
    nulls = read_table(spark, small, "event_changes").where(F.col("event_id").isNull()).count()
    assert report["event_store"].quarantined == nulls
    assert all(r.row_count > 0 for r in report.values())
