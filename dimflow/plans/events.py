"""Event store jobs: apply the event change feed, in one merge or batch by batch.

Tables: ``event_store`` (current state, unique ``event_id``) and
``event_changes`` (weekly batches of updates, inserts and delete requests;
may hold NULL keys, exact repeats, several changes per key and batch).

Within a batch, the change that wins for a key is the one with the greatest
``change_ts``, ties to ``deleted`` true, then false, then NULL, then the
greatest ``data``, then the greatest ``event_date`` (NULL lowest). Across
the whole feed the batch number comes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.changes import (
    BatchReplay,
    apply_changes,
    flag_rank,
    presence_before_change,
    reduce_batch_changes,
)
from dimflow.operators.latest import latest_per_key, non_null_key
from dimflow.session import new_run_dir
from dimflow.sources.publish import publish_result
from dimflow.sources.tables import read_table, table_path

KEY = "event_id"
STORE_COLUMNS = ["event_id", "event_date", "data", "deleted"]
UPDATE_COLUMNS = ["event_date", "data"]


def within_batch_order() -> list:
    """Tie-break of changes to one event within a batch, most decisive first."""
    return ["change_ts", flag_rank(F.col("deleted")), "data", "event_date"]


def reduce_feed(changes: DataFrame) -> DataFrame:
    """The winning change per event over the whole feed (batch number first)."""
    return latest_per_key(changes, [KEY], ["batch_no", *within_batch_order()])


def apply_to_store(store: DataFrame, changes: DataFrame, small_batch: bool = False) -> DataFrame:
    """Apply reduced changes (one per event) to the store."""
    return apply_changes(store.select(*STORE_COLUMNS), changes, [KEY], "deleted", UPDATE_COLUMNS, small_batch)


def apply_batch(store: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """One batch of the replay: reduce within the batch, then apply as a small batch."""
    return apply_to_store(store, latest_per_key(batch_rows, [KEY], within_batch_order()), small_batch=True)


def event_change_apply(spark: SparkSession, base: str) -> DataFrame:
    """Apply the whole change feed to the store in one merge."""
    changes = read_table(spark, base, "event_changes")
    keyed, quarantine = non_null_key(changes, [KEY])
    store = read_table(spark, base, "event_store")
    merged = apply_to_store(store, reduce_feed(keyed))
    return publish_result(spark, "event_change_apply", "event_store", merged, quarantine)


EVENT_CHANGE_APPLY_SQL = """
WITH c AS (
  SELECT * FROM event_changes WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_no DESC, change_ts DESC,
    CASE WHEN deleted THEN 2 WHEN NOT deleted THEN 1 ELSE 0 END DESC,
    data DESC NULLS LAST, event_date DESC NULLS LAST) = 1
)
SELECT s.event_id, c.event_date, c.data, s.deleted
FROM event_store s JOIN c ON s.event_id = c.event_id WHERE NOT COALESCE(c.deleted, FALSE)
UNION ALL
SELECT s.* FROM event_store s WHERE s.event_id NOT IN (SELECT event_id FROM c)
UNION ALL
SELECT c.event_id, c.event_date, c.data, c.deleted FROM c
WHERE c.event_id NOT IN (SELECT event_id FROM event_store)
"""


def event_replay(spark: SparkSession, root: str, fresh: bool = False) -> BatchReplay:
    """The restartable replay of event change batches kept under ``root``."""
    return BatchReplay(spark, root, [KEY], "batch_no", apply_batch, fresh=fresh)


def event_change_batch_replay(
    spark: SparkSession, base: str, root: str | None = None, stop_after: int | None = None
) -> DataFrame:
    """Apply the change batches in order, publishing the store after each one.

    Pass the ``root`` of an earlier, stopped run to resume it.
    """
    fresh = root is None
    replay = event_replay(spark, root or new_run_dir(spark, "event_change_batch_replay"), fresh)
    replay.start(initial_path=table_path(base, "event_store"))
    return replay.run(read_table(spark, base, "event_changes"), stop_after=stop_after)


def event_change_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per batch, the inserts, updates and deletes the replay performs, and the quarantined rows.

    Computed in one pass: whether a key is present before each of its
    changes follows from its earlier changes alone (see
    :func:`~dimflow.operators.changes.presence_before_change`).
    """
    changes = read_table(spark, base, "event_changes")
    store = read_table(spark, base, "event_store")
    keyed, null_keys = non_null_key(changes, [KEY])
    reduced = reduce_batch_changes(keyed, [KEY], "batch_no", within_batch_order())
    traced = presence_before_change(reduced, store, [KEY], "batch_no", "deleted")
    deleting = F.coalesce(F.col("deleted"), F.lit(False))
    counted = traced.select(
        "batch_no",
        (~F.col("present_before")).cast("long").alias("inserted"),
        (F.col("present_before") & ~deleting).cast("long").alias("updated"),
        (F.col("present_before") & deleting).cast("long").alias("deleted"),
        F.lit(0).cast("long").alias("quarantined"),
    )
    rejected = null_keys.select(
        "batch_no", *[F.lit(0).cast("long").alias(c) for c in ["inserted", "updated", "deleted"]],
        F.lit(1).cast("long").alias("quarantined"),
    )
    return (
        counted.unionByName(rejected)
        .groupBy("batch_no")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ["inserted", "updated", "deleted", "quarantined"]])
    )


# The replay in closed form, as DuckDB SQL: per event, its winning change
# per batch in batch order; the key is present before a change unless an
# unbroken run of deletes since the last non-delete change (or since the
# start, counting from the initial presence) toggled it away.
_PRESENCE_SQL = """
WITH c AS (
  SELECT * FROM event_changes WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id, batch_no ORDER BY change_ts DESC,
    CASE WHEN deleted THEN 2 WHEN NOT deleted THEN 1 ELSE 0 END DESC,
    data DESC NULLS LAST, event_date DESC NULLS LAST) = 1
),
i AS (
  SELECT c.*, s.event_id IS NOT NULL AS was_present, s.deleted AS store_deleted,
         row_number() OVER (PARTITION BY c.event_id ORDER BY c.batch_no) AS idx,
         COALESCE(c.deleted, FALSE) AS del
  FROM c LEFT JOIN event_store s ON s.event_id = c.event_id
),
p AS (
  SELECT *, max(CASE WHEN NOT del THEN idx END) OVER (
           PARTITION BY event_id ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_keep
  FROM i
),
q AS (
  SELECT *, CASE WHEN last_keep IS NOT NULL THEN (idx - 1 - last_keep) % 2 = 0
                 WHEN (idx - 1) % 2 = 0 THEN was_present
                 ELSE NOT was_present END AS present
  FROM p
)"""

EVENT_CHANGE_BATCH_REPLAY_SQL = _PRESENCE_SQL + """,
last AS (SELECT * FROM q QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY idx DESC) = 1),
ins AS (
  SELECT event_id, deleted AS ins_deleted FROM q WHERE NOT present
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY idx DESC) = 1
)
SELECT l.event_id, l.event_date, l.data,
       CASE WHEN ins.event_id IS NOT NULL THEN ins.ins_deleted ELSE l.store_deleted END AS deleted
FROM last l LEFT JOIN ins ON ins.event_id = l.event_id
WHERE NOT (l.present AND l.del)
UNION ALL
SELECT s.* FROM event_store s WHERE s.event_id NOT IN (SELECT event_id FROM c)
"""

EVENT_CHANGE_METRICS_SQL = _PRESENCE_SQL + """,
per AS (
  SELECT batch_no, (NOT present)::INT AS ins, (present AND NOT del)::INT AS upd,
         (present AND del)::INT AS dl, 0 AS qn FROM q
  UNION ALL
  SELECT batch_no, 0, 0, 0, 1 FROM event_changes WHERE event_id IS NULL
)
SELECT batch_no, sum(ins)::BIGINT AS inserted, sum(upd)::BIGINT AS updated,
       sum(dl)::BIGINT AS deleted, sum(qn)::BIGINT AS quarantined
FROM per GROUP BY batch_no
"""


# ---------------------------------------------------------------- life cycles


def lifecycles(store: DataFrame, changes: DataFrame) -> DataFrame:
    """What the change batches did to every event, and the event as they left it.

    A delete of an absent event does nothing, so whether an event is present
    before a change depends on the change before it alone. The changes are
    reduced to one per event and batch by an aggregate that combines them before
    the shuffle; an event then has at most one step per batch, whatever its share
    of the feed, and its steps are judged side by side as one array. Returns the
    counts, ``present`` and the store's columns, NULL for absent events.
    """
    reduced = reduce_batch_changes(changes, [KEY], "batch_no", within_batch_order())
    deletes = F.coalesce("deleted", F.lit(False))
    step = F.struct("batch_no", deletes.alias("deletes"), "event_date", "data", F.col("deleted").alias("flag"))
    steps = reduced.groupBy(KEY).agg(F.sort_array(F.collect_list(step)).alias("_steps"))
    known = store.select(KEY, F.struct("event_date", "data", F.col("deleted").alias("flag")).alias("_row"))
    joined = known.join(steps, KEY, "full").withColumn("_steps", F.coalesce("_steps", F.array()))

    stored = F.col("_row").isNotNull()
    before = F.concat(F.array(stored), F.transform("_steps", lambda s: ~s["deletes"]))
    judged = joined.withColumn(
        "_steps",
        F.transform("_steps", lambda s, i: s.withField("was_present", F.get(before, i))),
    ).withColumn("present", F.element_at(before, -1))
    count = lambda deletes, present: F.size(
        F.filter("_steps", lambda s: (s["deletes"] == deletes) & (s["was_present"] == present))
    ).cast("long")
    last = F.try_element_at("_steps", F.lit(-1))
    # An event keeps the flag it was inserted with; updates change its date and data only.
    inserted = F.try_element_at(F.filter("_steps", lambda s: ~s["deletes"] & ~s["was_present"]), F.lit(-1))
    flag = F.when(inserted.isNotNull(), inserted["flag"]).otherwise(F.col("_row.flag"))
    left = lambda name: F.when(last.isNotNull(), last[name]).otherwise(F.col("_row")[name])
    kept = lambda value: F.when(F.col("present"), value)
    return judged.select(
        KEY,
        count(False, False).alias("inserts"),
        count(False, True).alias("updates"),
        count(True, True).alias("deletes"),
        count(True, False).alias("skipped_deletes"),
        "present",
        kept(left("event_date")).alias("event_date"),
        kept(left("data")).alias("data"),
        kept(flag).alias("deleted"),
    )


def event_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    """Per event: how often it was inserted, updated and deleted, and whether it still exists.

    The store that results is published too, with the changes that name no event.
    """
    keyed, null_keys = non_null_key(read_table(spark, base, "event_changes"), [KEY])
    root = new_run_dir(spark, "event_lifecycle")
    followed = publish_result(
        spark, "event_lifecycle", "lifecycles", lifecycles(read_table(spark, base, "event_store"), keyed), run_dir=root
    )
    remaining = followed.where("present").select(*STORE_COLUMNS)
    publish_result(spark, "event_lifecycle", "event_store", remaining, null_keys, run_dir=root)
    return followed.select(KEY, "inserts", "updates", "deletes", "skipped_deletes", "present")


EVENT_LIFECYCLE_SQL = """
WITH c AS (
  SELECT event_id, batch_no, COALESCE(deleted, FALSE) AS del FROM event_changes WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id, batch_no ORDER BY change_ts DESC,
    CASE WHEN deleted THEN 2 WHEN NOT deleted THEN 1 ELSE 0 END DESC,
    data DESC NULLS LAST, event_date DESC NULLS LAST) = 1
),
p AS (
  SELECT c.event_id, batch_no, del,
         COALESCE(NOT lag(del) OVER (PARTITION BY c.event_id ORDER BY batch_no), s.event_id IS NOT NULL) AS was
  FROM c LEFT JOIN event_store s ON s.event_id = c.event_id
),
n AS (
  SELECT event_id, count(*) FILTER (WHERE NOT del AND NOT was) AS inserts,
         count(*) FILTER (WHERE NOT del AND was) AS updates, count(*) FILTER (WHERE del AND was) AS deletes,
         count(*) FILTER (WHERE del AND NOT was) AS skipped_deletes, NOT arg_max(del, batch_no) AS present
  FROM p GROUP BY event_id
)
SELECT COALESCE(n.event_id, s.event_id) AS event_id, COALESCE(inserts, 0) AS inserts, COALESCE(updates, 0) AS updates,
       COALESCE(deletes, 0) AS deletes, COALESCE(skipped_deletes, 0) AS skipped_deletes, COALESCE(present, TRUE) AS present
FROM n FULL JOIN event_store s ON s.event_id = n.event_id
"""


def event_store_as_of_batch(spark: SparkSession, base: str, batch_no: int = 5) -> DataFrame:
    """The event store as it stood after batch ``batch_no`` of the replay, read from its published versions."""
    root = new_run_dir(spark, "event_store_as_of_batch")
    event_change_batch_replay(spark, base, root)
    return event_replay(spark, root).state_as_of(batch_no).select(*STORE_COLUMNS)
