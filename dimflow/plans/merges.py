"""General keyed merge over the event store: ordered conditional clauses.

A sparse change policy for the event store, written as one merge:

1. ``WHEN MATCHED AND s.deleted THEN DELETE``
2. ``WHEN MATCHED AND s.data IS NULL THEN UPDATE SET event_date = s.event_date``
   (a change without payload keeps the stored payload)
3. ``WHEN MATCHED THEN UPDATE SET *``
4. ``WHEN NOT MATCHED AND s.deleted IS NOT TRUE THEN INSERT *``
   (a delete request for an unknown event is not inserted)

The first true clause wins, so clause 2 shadows clause 3 for changes
without payload. The source is the change feed reduced to one change per
event; NULL keys are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.latest import non_null_key
from dimflow.operators.merge import SOURCE, Delete, Insert, Update, keyed_merge
from dimflow.plans.events import STORE_COLUMNS, reduce_feed
from dimflow.sources.publish import publish_result
from dimflow.sources.tables import read_table


def sparse_event_merge(store: DataFrame, changes: DataFrame) -> DataFrame:
    """The four-clause merge above, on reduced changes (one per event)."""
    def s(c: str):
        return F.col(f"{SOURCE}.{c}")

    return keyed_merge(
        store.select(*STORE_COLUMNS),
        changes.select(*STORE_COLUMNS),
        ["event_id"],
        matched=[
            Delete(condition=s("deleted")),
            Update(condition=s("data").isNull(), assignments={"event_date": s("event_date")}),
            Update(),
        ],
        not_matched=Insert(condition=~F.coalesce(s("deleted"), F.lit(False))),
    )


def keyed_merge_generic(spark: SparkSession, base: str) -> DataFrame:
    """Apply the event change feed to the store with the sparse change policy."""
    changes = read_table(spark, base, "event_changes")
    keyed, quarantine = non_null_key(changes, ["event_id"])
    store = read_table(spark, base, "event_store")
    merged = sparse_event_merge(store, reduce_feed(keyed))
    return publish_result(spark, "keyed_merge_generic", "event_store", merged, quarantine)


KEYED_MERGE_GENERIC_SQL = """
WITH c AS (
  SELECT * FROM event_changes WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_no DESC, change_ts DESC,
    CASE WHEN deleted THEN 2 WHEN NOT deleted THEN 1 ELSE 0 END DESC,
    data DESC NULLS LAST, event_date DESC NULLS LAST) = 1
)
SELECT t.event_id,
       c.event_date,
       CASE WHEN c.data IS NULL THEN t.data ELSE c.data END AS data,
       CASE WHEN c.data IS NULL THEN t.deleted ELSE c.deleted END AS deleted
FROM event_store t JOIN c ON t.event_id = c.event_id WHERE c.deleted IS NOT TRUE
UNION ALL
SELECT t.* FROM event_store t WHERE t.event_id NOT IN (SELECT event_id FROM c)
UNION ALL
SELECT c.event_id, c.event_date, c.data, c.deleted FROM c
WHERE c.event_id NOT IN (SELECT event_id FROM event_store) AND c.deleted IS NOT TRUE
"""
