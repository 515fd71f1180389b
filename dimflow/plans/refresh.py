"""One warehouse refresh: validate the feeds, run every merge, publish all tables.

Order of work:

1. Validate the customer feed: rows with a NULL key or dated before the
   customer's current version are quarantined; merges see only the rest.
2. Apply the accepted feed as a type 1 upsert (``customer_profiles``:
   latest name and location), a type 2 merge (``customer_versions``) and a
   type 3 shift (``customer_locations``).
3. Apply the event change feed to ``event_store`` in one merge.
4. Load new departments from the department feed (type 0), quarantining
   rows too wide for the table.
5. Publish every table, then a manifest naming all of them. Readers that go
   through the manifest see the whole refresh or none of it.

Returns one row per published table with its row and quarantine counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators import scd
from dimflow.operators.latest import non_null_key
from dimflow.plans import customers, departments, events
from dimflow.session import new_run_dir
from dimflow.sources.publish import Published, publish, publish_split
from dimflow.sources.tables import VersionedTable, read_table

REPORT_SCHEMA = "table_name string, row_count bigint, quarantined bigint, location string"


def warehouse_refresh_run(spark: SparkSession, base: str) -> DataFrame:
    """Run one refresh of the customer, event and department tables."""
    run = new_run_dir(spark, "warehouse_refresh_run")
    feed = read_table(spark, base, "customer_feed")
    versions = read_table(spark, base, "customer_versions")
    locations = read_table(spark, base, "customer_locations")
    checked = customers.checked_feed(feed, versions)
    feed_check = publish_split(spark, "refresh", "customer_feed_accepted", checked, run_dir=run)
    # Three merges read the reduced feed, so it is written once.
    reduced = customers.reduce_feed(feed_check.state)
    source = publish(spark, "refresh", "customer_feed_latest", reduced, run_dir=run).state

    published: dict[str, Published] = {"customer_feed_accepted": feed_check}
    profiles = scd.type1_upsert(
        customers.locations_as_target(locations), source.select(customers.KEY, "name", "location"), [customers.KEY]
    )
    published["customer_profiles"] = publish(spark, "refresh", "customer_profiles", profiles, run_dir=run)
    history = scd.type2_merge(versions, source, customers.KEY, tracked=["address"], attributes=["name", "address"])
    published["customer_versions"] = publish(spark, "refresh", "customer_versions", history, run_dir=run)
    shifted = scd.type3_shift(
        locations.select(customers.KEY, "name", "current_loc", "previous_loc"),
        source,
        customers.KEY,
        "location",
        "current_loc",
        "previous_loc",
        insert_columns=["name"],
    )
    published["customer_locations"] = publish(spark, "refresh", "customer_locations", shifted, run_dir=run)

    changes = read_table(spark, base, "event_changes")
    keyed, null_events = non_null_key(changes, [events.KEY])
    store = events.apply_to_store(read_table(spark, base, "event_store"), events.reduce_feed(keyed))
    published["event_store"] = publish(spark, "refresh", "event_store", store, null_events, run_dir=run)

    dept_feed = read_table(spark, base, "department_feed")
    valid = dept_feed.where(~departments.too_wide()).select(*departments.COLUMNS)
    master = read_table(spark, base, "departments").select(*departments.COLUMNS)
    depts = scd.type0_append(master, valid, ["deptno"])
    published["departments"] = publish(
        spark, "refresh", "departments", depts, dept_feed.where(departments.too_wide()), run_dir=run
    )

    report = [
        (
            name,
            p.state.count(),
            p.quarantine.count() if p.quarantine is not None else 0,
            p.root,
        )
        for name, p in published.items()
    ]
    manifest = spark.createDataFrame(report, REPORT_SCHEMA)
    VersionedTable(spark, f"{run}/_manifest").publish(manifest)
    return manifest
