"""Structured Streaming versions of the change-feed jobs.

A change feed read as a stream (for example a folder where each batch of
changes lands as files) is applied with ``foreachBatch``: every micro-batch
is staged once, partitioned by batch number, and each batch is applied in
ascending order through the same
:class:`~dimflow.operators.changes.BatchReplay` the batch jobs use. The stream's checkpoint records which input was consumed; the
replay's log records which batches were applied. If the job stops after a
state was published but before the checkpoint committed, the restarted
stream offers the micro-batch again and the log makes the repeat a no-op,
so no batch is applied twice or lost. Rows with NULL keys are written to
the quarantine published with each batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dimflow.operators.changes import BatchReplay
from dimflow.operators.latest import latest_per_key
from dimflow.operators.scd import type1_upsert
from dimflow.plans import customers, events


def start_replay_stream(
    stream: DataFrame,
    replay: BatchReplay,
    checkpoint: str,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Apply ``stream`` to ``replay`` batch by batch until the available input is consumed.

    ``after_batch`` is called with each batch number once its state is
    published (a hook for monitoring).
    """

    def each(micro: DataFrame, epoch_id: int) -> None:
        replay.apply_pending(micro, after_batch)

    return (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def file_stream(spark: SparkSession, landing: str, schema: T.StructType) -> DataFrame:
    """Parquet files under ``landing/<batch folder>/`` as a stream.

    Files are taken in the order they were written, so each batch's files
    must be complete before the next batch lands. A trigger takes every file
    available, so it never splits a batch; rows that arrive for a batch after
    it was applied are refused, not skipped.
    """
    return spark.readStream.schema(schema).parquet(f"{landing.rstrip('/')}/*/")


def event_change_stream(
    spark: SparkSession,
    landing: str,
    store_path: str,
    root: str,
    checkpoint: str,
    schema: T.StructType,
    after_batch: Callable[[int], None] | None = None,
) -> DataFrame:
    """Keep the event store current from event change batches landing under ``landing``.

    ``store_path`` is the Parquet store the stream starts from, ``root``
    holds the published store states and ``checkpoint`` the stream's
    progress; pass the same ``root`` and ``checkpoint`` to resume after a stop.
    """
    replay = events.event_replay(spark, root)
    replay.start(initial_path=store_path)
    stream = file_stream(spark, landing, schema)
    query = start_replay_stream(stream, replay, checkpoint, after_batch)
    query.awaitTermination()
    return replay.state()


def customer_upsert_step(state: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """One feed batch as a type 1 upsert of name and location."""
    source = latest_per_key(batch_rows, [customers.KEY], customers.BATCH_ORDER)
    return type1_upsert(
        state, source.select(customers.KEY, "name", "location"), [customers.KEY], small_source=True
    )


def customer_feed_stream(
    spark: SparkSession,
    landing: str,
    locations: DataFrame,
    root: str,
    checkpoint: str,
    schema: T.StructType,
    after_batch: Callable[[int], None] | None = None,
) -> DataFrame:
    """Type 1 upsert of customer names and locations from feed batches landing under ``landing``."""
    replay = BatchReplay(spark, root, [customers.KEY], "batch_no", customer_upsert_step)
    replay.start(customers.locations_as_target(locations))
    stream = file_stream(spark, landing, schema)
    query = start_replay_stream(stream, replay, checkpoint, after_batch)
    query.awaitTermination()
    return replay.state()
