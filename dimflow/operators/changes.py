"""Change feeds: apply deletes, updates and inserts, batch by batch.

A change feed row carries a key, new values and a delete flag. Applying a
reduced batch (one change per key) to a keyed table:

* a matched change flagged for deletion removes the row;
* any other matched change (flag false or NULL) overwrites the update
  columns, NULLs included, and keeps the table's own flag;
* an unmatched change is inserted with all its values, whatever its flag.

:func:`replay` applies the batches of a feed in order, publishing the table
after every batch to a :class:`~dimflow.sources.tables.VersionedTable`. The
log records the last applied batch, so a stopped run resumes at the next
unapplied batch and no batch is applied twice. Each batch reads the state
the previous one wrote, which also keeps the lineage one batch long. The
states of a large table are clustered by key, so it is shuffled once and not
again for every batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.operators.latest import latest_per_key, non_null_key
from dimflow.operators.merge import SOURCE, Delete, Insert, Update, keyed_merge
from dimflow.sources.tables import VersionedTable, read_clustered

BATCH_ATTACHMENT = "batch"
QUARANTINE_ATTACHMENT = "quarantine"
DIGEST_ATTACHMENT = "digest"
BUCKETS_ATTACHMENT = "buckets"
CLUSTERED_ROWS = 1_000_000
_KEYED = "_keyed"


def flag_rank(flag: Column) -> Column:
    """Order of a delete flag when breaking ties: true, then false, then NULL."""
    return F.when(flag, F.lit(2)).when(~flag, F.lit(1)).otherwise(F.lit(0))


def apply_changes(
    table: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    delete_flag: str,
    update_columns: Sequence[str],
    small_batch: bool = False,
    insert_unmatched_deletes: bool = True,
) -> DataFrame:
    """Apply one reduced batch of changes (one row per key) to ``table``.

    With ``insert_unmatched_deletes`` False, a delete of a key that the table
    lacks changes nothing instead of being inserted.

    ``small_batch`` declares the changes much smaller than the table, so
    the merge can leave the table unshuffled (see
    :func:`~dimflow.operators.merge.keyed_merge`).
    """
    deleting = Delete(condition=F.col(f"{SOURCE}.{delete_flag}"))
    updating = Update(assignments={c: F.col(f"{SOURCE}.{c}") for c in update_columns})
    admitted = None if insert_unmatched_deletes else ~F.coalesce(F.col(f"{SOURCE}.{delete_flag}"), F.lit(False))
    inserting = Insert(condition=admitted, values={c: F.col(f"{SOURCE}.{c}") for c in table.columns})
    return keyed_merge(table, changes, list(keys), [deleting, updating], inserting, small_source=small_batch)


Step = Callable[[DataFrame, DataFrame], DataFrame]


def _batch_digests(rows: DataFrame, batch_column: str) -> dict[int, str]:
    """Per batch number, the row count and a hash sum that ignores the rows' order."""
    hashes = F.sum(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]).cast("decimal(38,0)"))
    found = rows.groupBy(batch_column).agg(F.count(F.lit(1)).alias("n"), hashes.alias("h")).collect()
    return {r[0]: f"{r['n']}:{r['h']}" for r in found}


class BatchReplay:
    """Restartable, in-order application of a feed's batches to a table.

    ``step(state, batch_rows)`` returns the next state from the current one
    and the batch's rows with non-NULL keys; rows with a NULL key are
    written to a quarantine folder published with the batch's state.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        batch_column: str,
        step: Step,
        fresh: bool = False,
    ):
        """``fresh`` declares that ``root`` was just created for this run, so
        there is no earlier log to read."""
        self.spark = spark
        self.table = VersionedTable(spark, root)
        self.keys = list(keys)
        self.batch_column = batch_column
        self.step = step
        self._head = None
        self._fresh = fresh
        self._buckets = None

    def head(self) -> tuple[int, str, dict] | None:
        """Newest published ``(version, folder, attachments)``.

        Read from the log once, then kept up to date by :meth:`apply`; a
        replay root has one writer at a time.
        """
        if self._head is None and not self._fresh:
            self._head = self.table.head()
        return self._head

    def last_applied(self) -> int | None:
        head = self.head()
        if head is None:
            return None
        batch = head[2].get(BATCH_ATTACHMENT, "")
        return int(batch) if batch else None

    def start(self, initial: DataFrame | None = None, initial_path: str | None = None) -> None:
        """Record the initial state unless a previous run already did.

        With ``initial_path`` (a Parquet table already holding the state's
        columns) the log points at it and nothing is copied; otherwise
        ``initial`` is written as version 0.
        """
        if self.head() is not None:
            return
        attachments = {BATCH_ATTACHMENT: ""}
        if initial_path is not None:
            self.table.commit(0, initial_path, attachments)
            self._head = (0, initial_path, attachments)
        else:
            self._head = (0, self.table.publish(initial, version=0, attachments=attachments), attachments)
        self._fresh = False

    def _read(self, folder: str, attachments: dict) -> DataFrame:
        """A published state, with its clustering if it has one."""
        buckets = int(attachments.get(BUCKETS_ATTACHMENT) or 0)
        return read_clustered(self.spark, folder, self.keys, buckets) if buckets else self.spark.read.parquet(folder)

    def _clustered(self, state: DataFrame, attachments: dict) -> tuple[DataFrame, int]:
        """The state to merge a batch into and the buckets of the next one: 0 while the table is small."""
        if self._buckets is None:
            partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            self._buckets = int(attachments.get(BUCKETS_ATTACHMENT) or 0)
            if self._buckets < partitions:
                self._buckets = partitions if state.count() >= CLUSTERED_ROWS else 0
        if self._buckets and attachments.get(BUCKETS_ATTACHMENT) != str(self._buckets):
            state = state.repartition(self._buckets, *self.keys)
        return state, self._buckets

    def apply(
        self, batch_no: int, rows: DataFrame, quarantine: str | None = None, digest: str = ""
    ) -> bool:
        """Apply batch ``batch_no`` unless it (or a later batch) is already applied.

        ``quarantine`` names a folder already holding the batch's NULL-key
        rows (as staged by :meth:`run`; it may not exist when the batch has
        none); without it they are written here. ``digest`` identifies the
        batch's rows in the log.
        """
        last = self.last_applied()
        if last is not None and batch_no <= last:
            return False
        version, folder, before = self.head()
        keyed, null_keys = non_null_key(rows, self.keys)
        state, buckets = self._clustered(self._read(folder, before), before)
        if quarantine is None:
            quarantine = self.table.new_folder(f"quarantine-b{batch_no}")
            null_keys.write.mode("errorifexists").parquet(quarantine)
        attachments = {BATCH_ATTACHMENT: str(batch_no), QUARANTINE_ATTACHMENT: quarantine}
        attachments[DIGEST_ATTACHMENT] = digest
        if buckets:
            attachments[BUCKETS_ATTACHMENT] = str(buckets)
        published = self.table.publish(self.step(state, keyed), version + 1, attachments, self.keys, buckets)
        self._head = (version + 1, published, attachments)
        return True

    def run(self, feed: DataFrame, stop_after: int | None = None) -> DataFrame:
        """Apply every batch of ``feed`` not yet applied, in ascending order.

        ``stop_after`` ends the run after that batch, as a stop between
        batches would.
        """
        if stop_after is not None:
            feed = feed.where(F.col(self.batch_column) <= stop_after)
        self.apply_pending(feed)
        return self.state()

    def apply_pending(self, rows: DataFrame, after_batch: Callable[[int], None] | None = None) -> list[int]:
        """Apply the batches in ``rows`` that are not applied yet, in ascending order.

        The pending rows are staged once, partitioned by batch number and by
        whether their key is set, so each batch reads only its own partition
        instead of scanning ``rows`` again, and the NULL-key partition of a
        batch is its quarantine. Only the distinct batch numbers come to the
        Spark driver, with a digest of their rows; each batch is merged by the
        cluster. A batch that was applied before is skipped only if it holds
        the very same rows, as a repeated micro-batch does. Other rows for an
        applied batch, and a batch older than the last applied one, raise
        ``ValueError`` rather than being lost. ``after_batch`` is called with
        each batch number once its state is published. Returns the batch
        numbers applied.
        """
        last = self.last_applied()
        offered = _batch_digests(rows, self.batch_column)
        if last is not None:
            applied = self.applied_digests() if any(n <= last for n in offered) else {}
            never = sorted(n for n in offered if n <= last and n not in applied)
            if never:
                raise ValueError(f"batches {never} arrived after batch {last} was applied")
            changed = sorted(n for n in offered if n <= last and applied[n] != offered[n])
            if changed:
                raise ValueError(f"batches {changed} were applied with other rows than those offered now")
            rows = rows.where(F.col(self.batch_column) > last)
        numbers = sorted(n for n in offered if last is None or n > last)
        if not numbers:
            return []
        keyed = F.lit(True)
        for k in self.keys:
            keyed = keyed & F.col(k).isNotNull()
        staged = self.table.new_folder("staged")
        (
            rows.withColumn(_KEYED, keyed)
            .hint("rebalance", self.batch_column, _KEYED)
            .write.partitionBy(self.batch_column, _KEYED)
            .mode("errorifexists")
            .parquet(staged)
        )
        schema = T.StructType([*rows.schema.fields, T.StructField(_KEYED, T.BooleanType())])
        staged_rows = self.spark.read.schema(schema).parquet(staged)
        for batch_no in numbers:
            batch = staged_rows.where((F.col(self.batch_column) == batch_no) & F.col(_KEYED)).drop(_KEYED)
            quarantine = f"{staged}/{self.batch_column}={batch_no}/{_KEYED}=false"
            self.apply(batch_no, batch, quarantine=quarantine, digest=offered[batch_no])
            if after_batch is not None:
                after_batch(batch_no)
        return numbers

    def applied_digests(self) -> dict[int, str]:
        """Digest of the rows of every batch applied so far, from the log."""
        log = self.table.attachments()
        if log is None:
            return {}
        entry = F.col("attachments")
        values = log.select(entry[BATCH_ATTACHMENT].alias("b"), entry[DIGEST_ATTACHMENT].alias("d")).collect()
        return {int(r["b"]): r["d"] for r in values if r["b"]}

    def applied_batches(self) -> list[int]:
        """Batch numbers applied so far, from the log."""
        return sorted(self.applied_digests())

    def state(self) -> DataFrame:
        return self.spark.read.parquet(self.head()[1])

    def state_as_of(self, batch_no: int) -> DataFrame:
        """The table as it stood after all batches up to ``batch_no``, from the published versions."""
        applied = F.col("attachments")[BATCH_ATTACHMENT]
        log = self.table.attachments().where((applied == "") | (applied.try_cast("int") <= batch_no))
        return self.spark.read.parquet(log.orderBy(F.desc("version")).first()["path"])

    def published_steps(self) -> list[tuple[int, Callable[[], tuple[DataFrame, DataFrame]]]]:
        """Per applied batch, in order, a function that reads the states before and after it."""
        log = self.table.attachments()
        if log is None:
            return []
        states = log.select("version", "path", "attachments").orderBy("version").collect()
        read = lambda *entries: tuple(self._read(e["path"], e["attachments"]) for e in entries)
        return [(int(pair[1]["attachments"][BATCH_ATTACHMENT]), partial(read, *pair)) for pair in zip(states, states[1:])]

    def quarantine_folders(self) -> dict[int, str]:
        """Folder of the quarantined rows of every applied batch.

        A batch without NULL-key rows may have no folder on storage.
        """
        log = self.table.attachments()
        if log is None:
            return {}
        entries = log.select(
            F.col("attachments")[BATCH_ATTACHMENT].alias("b"),
            F.col("attachments")[QUARANTINE_ATTACHMENT].alias("q"),
        ).collect()
        folders = {int(e["b"]): e["q"] for e in entries if e["q"]}
        return folders


def signed_difference(before: DataFrame, after: DataFrame, change: str = "change") -> DataFrame:
    """The rows that turn ``before`` into ``after``, each with ``change`` 'added' or 'removed'.

    Whole rows are compared, NULL equal to NULL, and repeats count: a row that
    occurs n times more often afterwards is added n times. Both tables are
    counted in one aggregate, so rows repeated many times cost little.
    """
    columns = before.columns
    steps = after.select(*columns, F.lit(1).alias("_n")).unionByName(before.select(*columns, F.lit(-1).alias("_n")))
    net = steps.groupBy(*columns).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
    times = F.explode(F.sequence(F.lit(1).cast("long"), F.abs("_n"))).alias("_time")
    kind = F.when(F.col("_n") > 0, F.lit("added")).otherwise(F.lit("removed")).alias(change)
    return net.select(kind, *columns, times).drop("_time")


def presence_before_change(
    changes: DataFrame,
    initial_keys: DataFrame,
    keys: Sequence[str],
    sequence: str,
    delete_flag: str,
    name: str = "present_before",
) -> DataFrame:
    """Whether each change's key is in the table just before the change applies.

    ``changes`` holds at most one change per key and ``sequence`` value, and
    ``initial_keys`` the keys present before the first change. A key is
    present after a change unless it was present and the change deletes it;
    an unmatched delete inserts the key. So after the latest non-delete
    change the key is present, and every later delete toggles presence. That
    closed form needs one window per key over its own changes (at most one
    per batch), not a pass per batch.
    """
    marked = initial_keys.select(*keys).distinct().withColumn("_initially", F.lit(True))
    joined = changes.join(marked, list(keys), "left")
    w = Window.partitionBy(*keys).orderBy(sequence)
    idx = F.row_number().over(w)
    deletes = F.coalesce(F.col(delete_flag), F.lit(False))
    last_keep = F.max(F.when(~deletes, idx)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    initially = F.coalesce(F.col("_initially"), F.lit(False))
    joined = joined.withColumn("_idx", idx).withColumn("_last_keep", last_keep)
    present = F.when(
        F.col("_last_keep").isNotNull(), ((F.col("_idx") - 1 - F.col("_last_keep")) % 2) == 0
    ).otherwise(F.when(((F.col("_idx") - 1) % 2) == 0, initially).otherwise(~initially))
    return joined.withColumn(name, present).drop("_initially", "_idx", "_last_keep")


def reduce_batch_changes(
    changes: DataFrame, keys: Sequence[str], batch_column: str, order: Sequence[Column | str]
) -> DataFrame:
    """One change per key and batch: the greatest ``order``, NULL keys dropped."""
    return latest_per_key(changes, [*keys, batch_column], order)
