"""Customer dimension jobs: the feed, types 1, 2 and 3, and history checks.

Tables (read from a folder of Parquet tables passed as ``base``):

* ``customer_feed`` - monthly change batches; may hold NULL keys, exact
  repeats, several rows per key in one batch and late changes.
* ``customer_versions`` - the type 2 dimension, validity ``[effective_ts, end_ts)``.
* ``customer_locations`` - the type 1 / type 3 location table.

Every merge consumes the feed reduced to one row per customer: the row with
the greatest ``(batch_no, effective_ts)``, remaining ties to the greatest
``(location, address, name)`` in binary order, NULL lowest. Rows with a NULL
customer id cannot be merged and are quarantined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.operators import scd
from dimflow.operators.changes import BatchReplay, signed_difference
from dimflow.operators.latest import latest_per_key, non_null_key
from dimflow.operators.merge import SOURCE, Insert, Update, keyed_merge
from dimflow.operators.windows import OrderedRows, interval_overlap_pairs
from dimflow.session import new_run_dir
from dimflow.sources.partitions import TABLE, PartitionedTables
from dimflow.sources.publish import publish_result, publish_split
from dimflow.sources.tables import append_rows, read_table, recreate_table, table_path

KEY = "customer_id"
VERSION_COLUMNS = [KEY, "name", "address", "is_current", "effective_ts", "end_ts"]
FEED_ORDER = ["batch_no", "effective_ts", "location", "address", "name"]
# The instant of the point-in-time lookup, in UTC.
AS_OF_INSTANT = "2022-07-01 00:00:00Z"

# The feed reduced to one row per customer, as DuckDB SQL; the SQL
# statements of the jobs below that merge the feed start from it.
REDUCED_FEED_SQL = """
SELECT * FROM customer_feed WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_no DESC, effective_ts DESC,
  location DESC NULLS LAST, address DESC NULLS LAST, name DESC NULLS LAST, loaded_at DESC NULLS LAST) = 1
"""


def reduce_feed(feed: DataFrame) -> DataFrame:
    """The latest change per customer; NULL keys are left out."""
    return latest_per_key(feed, [KEY], FEED_ORDER)


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(reduced source, quarantined rows)`` of a raw feed."""
    keyed, null_keys = non_null_key(feed, [KEY])
    return reduce_feed(keyed), null_keys


def customer_feed_latest(spark: SparkSession, base: str) -> DataFrame:
    """The source every customer merge uses: the latest feed row per customer."""
    return reduce_feed(read_table(spark, base, "customer_feed"))


CUSTOMER_FEED_LATEST_SQL = REDUCED_FEED_SQL


# ---------------------------------------------------------------- type 1


def locations_as_target(locations: DataFrame) -> DataFrame:
    return locations.select(KEY, "name", F.col("current_loc").alias("location"))


def customer_type1_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Type 1: overwrite name and location with the latest feed values; insert new customers."""
    source, quarantine = split_feed(read_table(spark, base, "customer_feed"))
    target = locations_as_target(read_table(spark, base, "customer_locations"))
    merged = scd.type1_upsert(target, source.select(KEY, "name", "location"), [KEY])
    return publish_result(spark, "customer_type1_upsert", "customer_locations", merged, quarantine)


CUSTOMER_TYPE1_UPSERT_SQL = f"""
WITH s AS ({REDUCED_FEED_SQL})
SELECT COALESCE(s.customer_id, t.customer_id) AS customer_id,
       CASE WHEN s.customer_id IS NOT NULL THEN s.name ELSE t.name END AS name,
       CASE WHEN s.customer_id IS NOT NULL THEN s.location ELSE t.current_loc END AS location
FROM customer_locations t FULL OUTER JOIN s ON t.customer_id = s.customer_id
"""


class AmbiguousSource(ValueError):
    """A merge source holds several different rows for one key."""


def refuse_ambiguous(source: DataFrame, key: str = KEY) -> None:
    """Raise :class:`AmbiguousSource` if any non-NULL key of ``source`` has different rows.

    All columns count. Rows of a key differ exactly if its least and greatest
    row do, which takes one partially aggregated pass.
    """
    row = F.struct(*source.columns)
    ends = source.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(row).alias("least"), F.max(row).alias("greatest"))
    several = ends.where(F.col("least") != F.col("greatest")).count()
    if several:
        raise AmbiguousSource(f"several source rows differ for one {key}; keys concerned: {several}")


def upsert_strict(target: DataFrame, source: DataFrame) -> DataFrame:
    """Type 1 upsert that first checks the whole source and refuses an ambiguous one."""
    refuse_ambiguous(source)
    columns = [c for c in target.columns if c != KEY]
    return keyed_merge(
        target,
        source.select(*target.columns).dropDuplicates(),
        [KEY],
        [Update(assignments={c: F.col(f"{SOURCE}.{c}") for c in columns})],
        Insert(),
        strict=True,
    )


def customer_upsert_strict(spark: SparkSession, base: str) -> DataFrame:
    """Type 1 upsert that refuses a source with several different rows for one customer.

    The feed is offered as it stands. While customers have different rows in
    it, it is refused before anything is merged or written, the refusal is
    published as a table, and the feed reduced to its latest row per customer
    is merged instead.
    """
    keyed, null_keys = non_null_key(read_table(spark, base, "customer_feed"), [KEY])
    target = locations_as_target(read_table(spark, base, "customer_locations"))
    root = new_run_dir(spark, "customer_upsert_strict")
    try:
        merged = upsert_strict(target, keyed)
    except AmbiguousSource as refusal:
        refused = spark.createDataFrame([("customer_feed", str(refusal))], "source string, reason string")
        publish_result(spark, "customer_upsert_strict", "refused_sources", refused, run_dir=root)
        merged = upsert_strict(target, reduce_feed(keyed))
    return publish_result(spark, "customer_upsert_strict", "customer_locations", merged, null_keys, run_dir=root)


CUSTOMER_UPSERT_STRICT_SQL = CUSTOMER_TYPE1_UPSERT_SQL


# ---------------------------------------------------------------- synchronising with a complete source


def synchronised(locations: DataFrame, versions: DataFrame) -> DataFrame:
    """The location table against the dimension's current customers, with the ``action`` each row takes.

    The dimension is a complete source: customers it lacks are marked 'delete',
    new ones 'insert', other names 'update' and the rest 'keep'. A customer with
    several current versions counts with the latest.
    """
    latest = latest_per_key(
        versions.where("is_current").select(KEY, "name", "address", "effective_ts", "end_ts"),
        [KEY],
        ["effective_ts", "end_ts", "address", "name"],
    )
    source = latest.select(KEY, F.struct("name").alias("_s"))
    table = locations.select(KEY, F.struct("name", "current_loc", "previous_loc").alias("_t"))
    in_source, in_table = F.col("_s").isNotNull(), F.col("_t").isNotNull()
    action = (
        F.when(~in_table, F.lit("insert"))
        .when(~in_source, F.lit("delete"))
        .when(~F.col("_s.name").eqNullSafe(F.col("_t.name")), F.lit("update"))
        .otherwise(F.lit("keep"))
    )
    name = F.when(in_source, F.col("_s.name")).otherwise(F.col("_t.name"))
    return table.join(source, KEY, "full").select(
        KEY, name.alias("name"), "_t.current_loc", "_t.previous_loc", action.alias("action")
    )


def customer_location_sync(spark: SparkSession, base: str) -> DataFrame:
    """Bring the location table in line with the current customers of the type 2 dimension.

    Removed rows are published as the quarantine of the new table.
    """
    rows = synchronised(read_table(spark, base, "customer_locations"), read_table(spark, base, "customer_versions"))
    removed = F.when(F.col("action") == "delete", F.lit("delete"))
    published = publish_split(
        spark, "customer_location_sync", "customer_locations", rows.withColumn("reason", removed)
    )
    return published.state.unionByName(published.quarantine.drop("reason"))


CUSTOMER_LOCATION_SYNC_SQL = """
WITH s AS (
  SELECT customer_id, name FROM customer_versions WHERE is_current AND customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY effective_ts DESC, end_ts DESC,
    address DESC NULLS LAST, name DESC NULLS LAST) = 1
)
SELECT COALESCE(s.customer_id, t.customer_id) AS customer_id,
       CASE WHEN s.customer_id IS NULL THEN t.name ELSE s.name END AS name, current_loc, previous_loc,
       CASE WHEN t.customer_id IS NULL THEN 'insert' WHEN s.customer_id IS NULL THEN 'delete'
            WHEN s.name IS DISTINCT FROM t.name THEN 'update' ELSE 'keep' END AS action
FROM s FULL JOIN customer_locations t ON t.customer_id = s.customer_id
"""


# ---------------------------------------------------------------- type 2


def customer_type2_history(spark: SparkSession, base: str) -> DataFrame:
    """Type 2: close changed current versions and open new ones; add new customers."""
    source, quarantine = split_feed(read_table(spark, base, "customer_feed"))
    dim = read_table(spark, base, "customer_versions")
    merged = scd.type2_merge(dim, source, KEY, tracked=["address"], attributes=["name", "address"])
    return publish_result(spark, "customer_type2_history", "customer_versions", merged, quarantine)


CUSTOMER_TYPE2_HISTORY_SQL = f"""
WITH s AS ({REDUCED_FEED_SQL}),
j AS (
  SELECT d.*, s.name AS s_name, s.address AS s_address, s.effective_ts AS s_eff,
         COALESCE(d.is_current AND s.address IS NOT NULL AND d.address IS NOT NULL
                  AND s.address <> d.address, FALSE) AS changed
  FROM customer_versions d LEFT JOIN s ON d.customer_id = s.customer_id
)
SELECT customer_id, name, address,
       CASE WHEN changed THEN FALSE ELSE is_current END AS is_current,
       effective_ts,
       CASE WHEN changed THEN s_eff ELSE end_ts END AS end_ts
FROM j
UNION ALL
SELECT s.customer_id, s.name, s.address, TRUE, s.effective_ts, TIMESTAMPTZ '9999-12-31 00:00:00+00'
FROM s
WHERE s.customer_id IN (SELECT customer_id FROM j WHERE changed)
   OR s.customer_id NOT IN (SELECT customer_id FROM customer_versions)
"""


def customer_type2_staging(spark: SparkSession, base: str) -> DataFrame:
    """Rows a single type 2 ``MERGE`` statement consumes, with NULL-keyed copies."""
    source = reduce_feed(read_table(spark, base, "customer_feed"))
    dim = read_table(spark, base, "customer_versions")
    staged = scd.type2_staging(dim, source, KEY, tracked=["address"])
    return staged.select("merge_key", KEY, "name", "address", "effective_ts")


CUSTOMER_TYPE2_STAGING_SQL = f"""
WITH s AS ({REDUCED_FEED_SQL})
SELECT customer_id AS merge_key, customer_id, name, address, effective_ts FROM s
UNION ALL
SELECT NULL::BIGINT, s.customer_id, s.name, s.address, s.effective_ts
FROM s JOIN customer_versions d ON d.customer_id = s.customer_id
WHERE d.is_current AND s.address IS NOT NULL AND d.address IS NOT NULL AND s.address <> d.address
"""


def customer_type2_initial_load(spark: SparkSession, base: str, table: str = "customer_dim") -> DataFrame:
    """First versions of the dimension from feed batch 1, stamped with the load time.

    Recreates ``table`` empty with its typed schema at a fresh location and
    inserts the versions; the returned rows are read back from the table, so
    the load instant is fixed once written.
    """
    feed = read_table(spark, base, "customer_feed").where(F.col("batch_no") == 1)
    source = latest_per_key(feed, [KEY], ["effective_ts", "location", "address", "name"])
    versions = scd.type2_initial(source, KEY, ["name", "address"])
    scd_ddl = (
        "customer_id BIGINT, name STRING, address STRING, is_current BOOLEAN, "
        "effective_ts TIMESTAMP, end_ts TIMESTAMP"
    )
    recreate_table(spark, table, scd_ddl, new_run_dir(spark, "customer_type2_initial_load"))
    append_rows(versions, table)
    return spark.table(table)


# ---------------------------------------------------------------- type 3


def customer_type3_shift(spark: SparkSession, base: str) -> DataFrame:
    """Type 3, case-insensitive: keep the old location as previous on a move."""
    source, quarantine = split_feed(read_table(spark, base, "customer_feed"))
    table = read_table(spark, base, "customer_locations").select(KEY, "name", "current_loc", "previous_loc")
    merged = scd.type3_shift(
        table, source, KEY, "location", "current_loc", "previous_loc", insert_columns=["name"]
    )
    return publish_result(spark, "customer_type3_shift", "customer_locations", merged, quarantine)


CUSTOMER_TYPE3_SHIFT_SQL = f"""
WITH s AS ({REDUCED_FEED_SQL})
SELECT COALESCE(t.customer_id, s.customer_id) AS customer_id,
       CASE WHEN t.customer_id IS NULL THEN s.name ELSE t.name END AS name,
       CASE WHEN t.customer_id IS NULL THEN s.location
            WHEN s.location IS NOT NULL AND t.current_loc IS NOT NULL
                 AND lower(s.location) <> lower(t.current_loc) THEN s.location
            ELSE t.current_loc END AS current_loc,
       CASE WHEN t.customer_id IS NULL THEN NULL
            WHEN s.location IS NOT NULL AND t.current_loc IS NOT NULL
                 AND lower(s.location) <> lower(t.current_loc) THEN t.current_loc
            ELSE t.previous_loc END AS previous_loc
FROM customer_locations t FULL OUTER JOIN s ON t.customer_id = s.customer_id
"""


def customer_type3_stage(spark: SparkSession, base: str) -> DataFrame:
    """Each incoming customer's new current and previous location."""
    source = reduce_feed(read_table(spark, base, "customer_feed"))
    table = read_table(spark, base, "customer_locations")
    staged = scd.type3_stage(table, source, KEY, "location", "current_loc", "previous_loc", carry=["name"])
    return staged.select(KEY, "name", "current_loc", "previous_loc")


CUSTOMER_TYPE3_STAGE_SQL = f"""
WITH s AS ({REDUCED_FEED_SQL})
SELECT s.customer_id, s.name, s.location AS current_loc,
       CASE WHEN s.location IS NOT NULL AND t.current_loc IS NOT NULL AND s.location <> t.current_loc
            THEN t.current_loc ELSE t.previous_loc END AS previous_loc
FROM s LEFT JOIN customer_locations t ON t.customer_id = s.customer_id
"""


def customer_type3_overwrite(spark: SparkSession, base: str) -> DataFrame:
    """Type 3, case-sensitive, overwriting the name: apply the staged pair."""
    source, quarantine = split_feed(read_table(spark, base, "customer_feed"))
    table = read_table(spark, base, "customer_locations").select(KEY, "name", "current_loc", "previous_loc")
    merged = scd.type3_overwrite(
        table, source, KEY, "location", "current_loc", "previous_loc", overwrite=["name"]
    )
    return publish_result(spark, "customer_type3_overwrite", "customer_locations", merged, quarantine)


CUSTOMER_TYPE3_OVERWRITE_SQL = f"""
WITH s AS ({REDUCED_FEED_SQL})
SELECT s.customer_id, s.name, s.location AS current_loc,
       CASE WHEN s.location IS NOT NULL AND t.current_loc IS NOT NULL AND s.location <> t.current_loc
            THEN t.current_loc ELSE t.previous_loc END AS previous_loc
FROM s LEFT JOIN customer_locations t ON t.customer_id = s.customer_id
UNION ALL
SELECT t.customer_id, t.name, t.current_loc, t.previous_loc FROM customer_locations t
WHERE t.customer_id NOT IN (SELECT customer_id FROM s)
"""


# ---------------------------------------------------------------- checks and views


def checked_feed(feed: DataFrame, versions: DataFrame) -> DataFrame:
    """The customer feed with a ``reason`` column: NULL for rows a merge may apply.

    Rows with a NULL key skip the join, where they would all meet in one task.
    """
    current = versions.where(F.col("is_current"))
    current_start = current.groupBy(KEY).agg(F.max("effective_ts").alias("_current_start"))
    keyed, null_keys = non_null_key(feed, [KEY])
    late = F.when(F.col("_current_start") > F.col("effective_ts"), F.lit("late"))
    checked = keyed.join(current_start, KEY, "left").select(*feed.columns, late.alias("reason"))
    return checked.unionByName(null_keys.withColumn("reason", F.lit("null_key")))


def customer_feed_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows a merge must not apply: a NULL key, or a change older than the current version."""
    feed = read_table(spark, base, "customer_feed")
    checked = checked_feed(feed, read_table(spark, base, "customer_versions"))
    return publish_split(spark, "customer_feed_quarantine", "customer_feed_accepted", checked).quarantine


CUSTOMER_FEED_QUARANTINE_SQL = """
SELECT f.*, 'null_key' AS reason FROM customer_feed f WHERE f.customer_id IS NULL
UNION ALL
SELECT f.*, 'late' FROM customer_feed f
JOIN (SELECT customer_id, max(effective_ts) AS cur FROM customer_versions WHERE is_current GROUP BY 1) c
  ON c.customer_id = f.customer_id
WHERE c.cur > f.effective_ts
"""


def customer_history_audit(spark: SparkSession, base: str) -> DataFrame:
    """Customers with several current versions or overlapping validity intervals."""
    versions = read_table(spark, base, "customer_versions")
    current = versions.groupBy(KEY).agg(F.count_if(F.col("is_current")).alias("current_rows"))
    overlaps = interval_overlap_pairs(versions, [KEY], "effective_ts", "end_ts", "overlapping_pairs")
    report = current.join(overlaps, KEY, "left").select(
        KEY,
        F.col("current_rows").cast("bigint").alias("current_rows"),
        F.coalesce(F.col("overlapping_pairs"), F.lit(0)).cast("bigint").alias("overlapping_pairs"),
    )
    return report.where((F.col("current_rows") > 1) | (F.col("overlapping_pairs") > 0))


CUSTOMER_HISTORY_AUDIT_SQL = """
WITH v AS (SELECT row_number() OVER () AS rid, * FROM customer_versions),
cur AS (SELECT customer_id, count(*) FILTER (WHERE is_current) AS current_rows FROM v GROUP BY 1),
ov AS (
  SELECT a.customer_id, count(*) AS overlapping_pairs
  FROM v a JOIN v b ON a.customer_id = b.customer_id AND a.rid < b.rid
  WHERE a.effective_ts < b.end_ts AND b.effective_ts < a.end_ts
    AND a.effective_ts < a.end_ts AND b.effective_ts < b.end_ts
  GROUP BY 1
)
SELECT cur.customer_id, cur.current_rows::BIGINT AS current_rows,
       COALESCE(ov.overlapping_pairs, 0)::BIGINT AS overlapping_pairs
FROM cur LEFT JOIN ov USING (customer_id)
WHERE cur.current_rows > 1 OR COALESCE(ov.overlapping_pairs, 0) > 0
"""


def customer_history_as_of(spark: SparkSession, base: str, instant: str = AS_OF_INSTANT) -> DataFrame:
    """Each customer's version valid at ``instant`` (``effective_ts <= t < end_ts``)."""
    t = F.lit(instant).cast("timestamp")
    versions = read_table(spark, base, "customer_versions")
    valid = versions.where((F.col("effective_ts") <= t) & (t < F.col("end_ts")))
    return valid.select(KEY, "name", "address", "effective_ts")


CUSTOMER_HISTORY_AS_OF_SQL = """
SELECT customer_id, name, address, effective_ts FROM customer_versions
WHERE effective_ts <= TIMESTAMPTZ '2022-07-01 00:00:00+00' AND TIMESTAMPTZ '2022-07-01 00:00:00+00' < end_ts
"""


def customer_current_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The rows of the type 2 dimension flagged current."""
    versions = read_table(spark, base, "customer_versions")
    return versions.where(F.col("is_current")).select(KEY, "name", "address", "effective_ts")


CUSTOMER_CURRENT_SNAPSHOT_SQL = """
SELECT customer_id, name, address, effective_ts FROM customer_versions WHERE is_current
"""


def customer_history_sorted(spark: SparkSession, base: str) -> DataFrame:
    """The whole type 2 dimension in review order (a distributed range sort)."""
    versions = read_table(spark, base, "customer_versions")
    return versions.select(KEY, "name", "address", "is_current", "effective_ts", "end_ts").orderBy(
        KEY, "effective_ts", "is_current", "end_ts"
    )


CUSTOMER_HISTORY_SORTED_SQL = """
SELECT customer_id, name, address, is_current, effective_ts, end_ts FROM customer_versions
ORDER BY customer_id, effective_ts, is_current, end_ts
"""


# ---------------------------------------------------------------- batch replay


BATCH_ORDER = ["effective_ts", "location", "address", "name"]


def type2_batch_step(dim: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """One feed batch as a type 2 merge: reduce within the batch, then merge."""
    source = latest_per_key(batch_rows, [KEY], BATCH_ORDER)
    return scd.type2_merge(dim, source, KEY, tracked=["address"], attributes=["name", "address"])


def customer_type2_batch_replay(
    spark: SparkSession, base: str, root: str | None = None, stop_after: int | None = None
) -> DataFrame:
    """Apply the feed batch by batch as successive type 2 merges.

    The dimension is published after every batch and the log records the
    batch applied, so passing the ``root`` of a stopped run resumes it at
    the next unapplied batch.
    """
    fresh = root is None
    replay = BatchReplay(
        spark,
        root or new_run_dir(spark, "customer_type2_batch_replay"),
        [KEY],
        "batch_no",
        type2_batch_step,
        fresh=fresh,
    )
    replay.start(initial_path=table_path(base, "customer_versions"))
    return replay.run(read_table(spark, base, "customer_feed"), stop_after=stop_after)


def dimension_changes(spark: SparkSession, root: str, versions: DataFrame) -> PartitionedTables:
    """The table of dimension changes kept under ``root``, by batch."""
    fields = signed_difference(versions, versions).schema
    return PartitionedTables(spark, f"{root}/changes", fields, by="batch_no", by_type="int")


def customer_dimension_changes(
    spark: SparkSession, base: str, root: str | None = None, stop_after: int | None = None
) -> DataFrame:
    """The dimension rows that every feed batch added or removed, a feed for downstream tables.

    The batch replay publishes the dimension after each batch; the changes are
    the differences between consecutive states, restricted to the batch's
    customers, since no others can differ. Pass the ``root`` of an earlier run
    to go on from the state it published last: only batches whose changes are
    not written yet are compared.
    """
    root = root or new_run_dir(spark, "customer_dimension_changes")
    customer_type2_batch_replay(spark, base, f"{root}/dimension", stop_after)
    replay = BatchReplay(spark, f"{root}/dimension", [KEY], "batch_no", type2_batch_step)
    feed = read_table(spark, base, "customer_feed")
    changes = dimension_changes(spark, root, read_table(spark, base, "customer_versions"))
    written = changes.published()
    pending = []
    for batch_no, states in replay.published_steps():
        if str(batch_no) in written:
            continue
        touched = feed.where((F.col("batch_no") == batch_no) & F.col(KEY).isNotNull()).select(KEY).distinct()
        own = [state.join(touched, KEY, "left_semi") for state in states()]
        pending.append((batch_no, signed_difference(*own).withColumn("batch_no", F.lit(batch_no))))
    if pending:
        rows = reduce(DataFrame.unionByName, [rows for _, rows in pending])
        changes.publish(rows.withColumn(TABLE, F.lit("changes")), [batch_no for batch_no, _ in pending])
    return changes.read("changes").select("batch_no", "change", *VERSION_COLUMNS)


# ---------------------------------------------------------------- history from facts


def rebuilt_history(versions: DataFrame, feed: DataFrame) -> DataFrame:
    """Type 2 history from all known facts in the order they took effect, however they arrived.

    Facts are the dimension's own versions (as batch 0) and the feed's rows. Of
    several facts about a customer at one instant, the one with the greatest
    ``(batch_no, location, address, name)`` counts. A fact whose address differs
    from the preceding fact's opens a version, which lasts until the next one
    opens. Customers whose versions are all closed stay closed, at their latest
    end. Rows without a customer are left out.
    """
    per_customer = versions.groupBy(KEY).agg(F.max("is_current").alias("_open"), F.max("end_ts").alias("effective_ts"))
    closed = per_customer.where(~F.coalesce("_open", F.lit(False)))
    own = versions.select(KEY, "name", "address", "effective_ts", F.lit(0).alias("batch_no"))
    told = feed.join(closed, KEY, "left_anti").select(KEY, "name", "address", "effective_ts", "batch_no", "location")
    facts = latest_per_key(
        own.withColumn("location", F.lit(None).cast("string")).unionByName(told),
        [KEY, "effective_ts"],
        ["batch_no", "location", "address", "name"],
    ).select(KEY, "name", "address", "effective_ts", F.lit(False).alias("_is_end"))
    # A closed customer's end comes last, so it ends their last version like a later version would.
    ends = closed.where(F.col(KEY).isNotNull()).select(KEY, "effective_ts", F.lit(True).alias("_is_end"))
    ordered = OrderedRows(facts.unionByName(ends, allowMissingColumns=True), [KEY], ["_is_end", "effective_ts"])
    ordered = ordered.look_back("_before", F.struct("address"))
    before = F.col("_before")
    opens = F.col("_is_end") | before.isNull() | ~F.col("address").eqNullSafe(before["address"])
    ordered = ordered.look_ahead("_next", F.col("effective_ts"), where=opens)
    return ordered.rows.where(opens & ~F.col("_is_end")).select(
        KEY,
        "name",
        "address",
        F.col("_next").isNull().alias("is_current"),
        "effective_ts",
        F.coalesce("_next", scd.open_end()).alias("end_ts"),
    )


def customer_history_rebuild(spark: SparkSession, base: str) -> DataFrame:
    """The customer dimension rebuilt from its versions and the whole feed by effective time.

    Late changes land in their place, and no periods overlap.
    """
    feed, null_keys = non_null_key(read_table(spark, base, "customer_feed"), [KEY])
    rebuilt = rebuilt_history(read_table(spark, base, "customer_versions"), feed)
    return publish_result(spark, "customer_history_rebuild", "customer_versions", rebuilt, null_keys)


CUSTOMER_HISTORY_REBUILD_SQL = """
WITH closed AS (
  SELECT customer_id, max(end_ts) AS last_end FROM customer_versions GROUP BY 1 HAVING NOT bool_or(is_current)
),
facts AS (
  SELECT customer_id, name, address, effective_ts, 0 AS batch_no, NULL AS location FROM customer_versions
  UNION ALL
  SELECT customer_id, name, address, effective_ts, batch_no, location FROM customer_feed
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM closed)
),
told AS (
  SELECT * FROM facts QUALIFY row_number() OVER (PARTITION BY customer_id, effective_ts ORDER BY batch_no DESC,
    location DESC NULLS LAST, address DESC NULLS LAST, name DESC NULLS LAST) = 1
),
opening AS (
  SELECT *, row_number() OVER w = 1 OR address IS DISTINCT FROM lag(address) OVER w AS opens
  FROM told WINDOW w AS (PARTITION BY customer_id ORDER BY effective_ts)
),
chained AS (
  SELECT *, lead(effective_ts) OVER (PARTITION BY customer_id ORDER BY effective_ts) AS next_ts
  FROM opening WHERE opens
)
SELECT customer_id, name, address, next_ts IS NULL AND last_end IS NULL AS is_current, effective_ts,
       COALESCE(next_ts, last_end, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS end_ts
FROM chained LEFT JOIN closed USING (customer_id)
"""


# ---------------------------------------------------------------- point-in-time lookup


def version_at(rows: DataFrame, versions: DataFrame, key: str, at: str) -> DataFrame:
    """Left-join each row to the version of its key valid at its own ``at`` instant.

    Validity is ``[effective_ts, end_ts)``. The join is an equi-join on the
    key with the interval test as a join condition, so each row only meets
    the versions of its own key; rows of a very frequent key can be split
    across tasks by adaptive skew handling. A row whose key has no valid
    version keeps NULL version columns; broken histories can match twice.
    """
    v = versions.select(
        F.col(key).alias("_v_key"),
        F.col("name").alias("version_name"),
        F.col("address").alias("version_address"),
        F.col("effective_ts").alias("version_start"),
        F.col("end_ts").alias("_v_end"),
    )
    cond = (
        (rows[key] == v["_v_key"])
        & (v["version_start"] <= rows[at])
        & (rows[at] < v["_v_end"])
    )
    return rows.join(v, cond, "left").drop("_v_key", "_v_end")


def customer_feed_version_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each keyed feed row with the customer version valid when its change took effect."""
    feed = read_table(spark, base, "customer_feed").where(F.col(KEY).isNotNull())
    rows = feed.select("batch_no", KEY, "effective_ts", "name")
    looked_up = version_at(rows, read_table(spark, base, "customer_versions"), KEY, "effective_ts")
    return looked_up.select(
        "batch_no", KEY, "effective_ts", "name", "version_name", "version_address", "version_start"
    )


CUSTOMER_FEED_VERSION_LOOKUP_SQL = """
SELECT f.batch_no, f.customer_id, f.effective_ts, f.name,
       v.name AS version_name, v.address AS version_address, v.effective_ts AS version_start
FROM customer_feed f
LEFT JOIN customer_versions v
  ON v.customer_id = f.customer_id AND v.effective_ts <= f.effective_ts AND f.effective_ts < v.end_ts
WHERE f.customer_id IS NOT NULL
"""


def repaired_history(versions: DataFrame) -> DataFrame:
    """``versions`` with at most one current row per customer.

    Of a customer's current rows only the latest stays open. Each other one
    ends where the next version of any kind starts, or at once if the next
    current row starts at the same time. All other rows stay as they are.
    """
    current = Window.partitionBy(KEY, "is_current").orderBy(
        "effective_ts", "end_ts", F.col("address").asc_nulls_first(), F.col("name").asc_nulls_first()
    )
    later = Window.partitionBy(KEY).orderBy(F.unix_micros("effective_ts")).rangeBetween(1, Window.unboundedFollowing)
    marked = versions.select(
        "*",
        F.when(F.col("is_current"), F.lead("effective_ts").over(current)).alias("_next"),
        F.min("effective_ts").over(later).alias("_later"),
    )
    closed = F.col("_next").isNotNull()
    end = F.when(F.col("_next") > F.col("effective_ts"), F.col("_later")).otherwise(F.col("_next"))
    return marked.select(
        KEY,
        "name",
        "address",
        F.when(closed, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        "effective_ts",
        F.when(closed, end).otherwise(F.col("end_ts")).alias("end_ts"),
    )


def customer_history_repair(spark: SparkSession, base: str) -> DataFrame:
    """Close every current version but the latest of each customer and publish the dimension."""
    repaired = repaired_history(read_table(spark, base, "customer_versions"))
    return publish_result(spark, "customer_history_repair", "customer_versions", repaired)


CUSTOMER_HISTORY_REPAIR_SQL = """
WITH n AS (
  SELECT *, CASE WHEN is_current THEN lead(effective_ts) OVER (
           PARTITION BY customer_id, is_current
           ORDER BY effective_ts, end_ts, address NULLS FIRST, name NULLS FIRST) END AS next_ts
  FROM customer_versions)
SELECT customer_id, name, address, is_current AND next_ts IS NULL AS is_current, effective_ts,
       CASE WHEN next_ts IS NULL THEN end_ts
            ELSE COALESCE((SELECT min(o.effective_ts) FROM customer_versions o
                           WHERE o.customer_id = n.customer_id AND o.effective_ts > n.effective_ts
                             AND o.effective_ts < n.next_ts), next_ts) END AS end_ts
FROM n
"""


def customer_move_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: known since when, first and latest address, and how often they moved."""
    versions = read_table(spark, base, "customer_versions").select(KEY, "effective_ts", "end_ts", "address")
    order = Window.partitionBy(KEY).orderBy("effective_ts", "end_ts", F.col("address").asc_nulls_first())
    place = F.struct("effective_ts", "end_ts", "address")
    moved = F.col("address") != F.col("_before")
    return (
        versions.withColumn("_before", F.lag("address").over(order))
        .groupBy(KEY)
        .agg(
            F.min("effective_ts").alias("known_since"),
            F.min(place)["address"].alias("first_address"),
            F.max(place)["address"].alias("latest_address"),
            F.count_if(moved).cast("bigint").alias("moves"),
        )
    )


CUSTOMER_MOVE_SUMMARY_SQL = """
WITH v AS (
  SELECT *, lag(address) OVER w AS before, row_number() OVER w AS place,
         count(*) OVER (PARTITION BY customer_id) AS n
  FROM customer_versions
  WINDOW w AS (PARTITION BY customer_id ORDER BY effective_ts, end_ts, address NULLS FIRST))
SELECT customer_id, min(effective_ts) AS known_since,
       max(address) FILTER (WHERE place = 1) AS first_address,
       max(address) FILTER (WHERE place = n) AS latest_address,
       (count(*) FILTER (WHERE address <> before))::BIGINT AS moves
FROM v GROUP BY customer_id
"""
