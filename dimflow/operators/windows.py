"""Window analytics that need more than one built-in window function.

* :func:`global_row_number` numbers a whole table in one order without the
  single-partition window that ``row_number().over(Window.orderBy(...))``
  implies: rows are range-partitioned on the order, sorted within each
  partition, and numbered from per-partition offsets.
* :func:`interval_overlap_pairs` counts overlapping validity intervals per
  key with an event sweep instead of a self join, so no pairs are built.
* :func:`ranks_by_histogram`, :func:`first_in_partition` and
  :func:`neighbour_value` give window results without sorting a whole
  window partition in one task.
* :class:`OrderedRows` looks back and ahead within a key, across the borders
  of the range partitions.
* :func:`pct_change` is the period-over-period change of a value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.session import ensure_checkpoint_dir

# monotonically_increasing_id() keeps the record index in its lower 33 bits.
_RECORD_INDEX_BITS = 33


def _range_sorted(df: DataFrame, order: Sequence[Column | str], partitions: int | None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order``, with ``_part`` and ``_pos``.

    The result is checkpointed to the session's checkpoint folder, which
    freezes the sampled partition bounds and each row's position, so later
    per-partition counts or sums agree with the positions.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    mask = (1 << _RECORD_INDEX_BITS) - 1
    return (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(mask)))
        .checkpoint()
    )


def _partition_offsets(ranged: DataFrame, amount: Column) -> DataFrame:
    """Per range partition, the total of ``amount`` over all earlier partitions."""
    totals = ranged.groupBy("_part").agg(F.sum(amount).alias("_total"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))


def global_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..N over the whole of ``df`` in ``order``.

    Rows are range-partitioned on the order and sorted within partitions;
    a row's number is its position in its partition plus the row count of
    all earlier partitions. The offsets table has one row per partition
    and is broadcast; no step runs in a single partition.
    """
    ranged = _range_sorted(df, order, partitions)
    offsets = _partition_offsets(ranged, F.lit(1))
    numbered = ranged.join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.col("_offset") + F.col("_pos") + 1).cast("bigint").alias(name), *df.columns
    )


def global_running_sum(
    df: DataFrame,
    order: Sequence[Column | str],
    value: str,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = the sum of ``value`` over all rows before this one in ``order``.

    The exclusive prefix sum over the whole table, computed like
    :func:`global_row_number`: a running sum inside each balanced range
    partition plus the totals of all earlier partitions.
    """
    ranged = _range_sorted(df, order, partitions)
    offsets = _partition_offsets(ranged, F.col(value))
    within = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(value).over(within), F.lit(0)))
    summed = local.join(F.broadcast(offsets), "_part")
    return summed.select(*df.columns, (F.col("_offset") + F.col("_local")).alias(name))


class OrderedRows:
    """The rows of a table by key and order, for values of earlier and later rows of the same key.

    Rows are range-partitioned, so a key with a large share of them is spread
    over many tasks. A look is a running window inside each range partition;
    what lies beyond its border comes from a table with one row per partition.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], partitions: int | None = None):
        self.keys, self.columns = list(keys), df.columns
        self._rows = _range_sorted(df, [*[F.col(k).asc_nulls_first() for k in keys], *order], partitions)

    @property
    def rows(self) -> DataFrame:
        return self._rows.select(*self.columns)

    def look_back(self, name: str, value: Column, where: Column | None = None, own: bool = False) -> OrderedRows:
        """Add ``name``: the ``value`` of the latest earlier row of the key for which ``where`` holds.

        ``own`` includes the row itself. NULL where there is no such row.
        """
        return self._look(name, value, where, own, F.asc, F.max)

    def look_ahead(self, name: str, value: Column, where: Column | None = None, own: bool = False) -> OrderedRows:
        """Add ``name``: the ``value`` of the next later row of the key for which ``where`` holds."""
        return self._look(name, value, where, own, F.desc, F.min)

    def sum_before(self, name: str, value: Column) -> OrderedRows:
        """Add ``name``: the sum of ``value`` over all earlier rows of the key, 0 for its first row."""
        return self._sum(name, value, F.asc, F.max)

    def sum_after(self, name: str, value: Column) -> OrderedRows:
        """Add ``name``: the sum of ``value`` over all later rows of the key, 0 for its last row."""
        return self._sum(name, value, F.desc, F.min)

    def _sum(self, name, value, direction, nearest) -> OrderedRows:
        keyed = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(self.keys)])
        so_far = Window.partitionBy("_part", *self.keys).orderBy(direction("_pos"))
        through = F.sum(value).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
        summed = self._rows.withColumn("_through", F.coalesce(through, F.lit(0)))
        summed = summed.withColumn("_own", F.coalesce(value, F.lit(0)))
        # What the key at a partition's border has there, then also in the partitions passed before.
        last = nearest(F.struct("_pos", keyed.alias("k"), F.col("_through").alias("s")))
        borders = summed.groupBy("_part").agg(last.alias("_l")).select("_part", "_l.k", "_l.s")
        passed = Window.partitionBy("k").orderBy(direction("_part"))
        borders = borders.withColumn("s", F.sum("s").over(passed))
        beyond = borders.select("_part", F.lag(F.struct("k", "s")).over(Window.orderBy(direction("_part"))).alias("_beyond"))
        summed = summed.join(F.broadcast(beyond), "_part", "left")
        carried = F.when(F.col("_beyond.k").eqNullSafe(keyed), F.col("_beyond.s")).otherwise(F.lit(0))
        return self._with(name, summed.withColumn(name, F.col("_through") - F.col("_own") + carried))

    def _with(self, name: str, rows: DataFrame) -> OrderedRows:
        result = object.__new__(OrderedRows)
        result.keys, result.columns = self.keys, [*self.columns, name]
        result._rows = rows.select(*result.columns, "_part", "_pos")
        return result

    def _look(self, name, value, where, own, direction, nearest) -> OrderedRows:
        keyed = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(self.keys)], value.alias("v"))
        found = F.when(F.lit(True) if where is None else where, keyed)
        so_far = Window.partitionBy("_part").orderBy(direction("_pos"))
        inside = F.last(found, ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0 if own else -1))
        # The found row nearest to the border that later looks come from, then the nearest of all partitions passed.
        border = nearest(F.when(found.isNotNull(), F.struct("_pos", found.alias("f"))))["f"]
        borders = self._rows.groupBy("_part").agg(border.alias("_border"))
        passed = Window.orderBy(direction("_part")).rowsBetween(Window.unboundedPreceding, -1)
        beyond = borders.select("_part", F.last("_border", ignorenulls=True).over(passed).alias("_beyond"))
        looked = self._rows.withColumn("_found", inside).join(F.broadcast(beyond), "_part", "left")
        looked = looked.withColumn("_found", F.coalesce("_found", "_beyond"))
        same = F.lit(True)
        for i, k in enumerate(self.keys):
            same = same & F.col(k).eqNullSafe(F.col(f"_found.k{i}"))
        return self._with(name, looked.withColumn(name, F.when(F.col("_found").isNotNull() & same, F.col("_found.v"))))


def interval_overlap_pairs(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    name: str = "overlapping_pairs",
) -> DataFrame:
    """Per key, the number of unordered row pairs whose ``[start, end)`` intervals intersect.

    Each non-empty interval becomes a start event (+1) and an end event (-1).
    Sorted by key, then time, with ends before starts at equal instants
    (half-open intervals that only touch do not overlap), the sum of the
    steps before a start event is the number of earlier intervals of the same
    key still open, i.e. the pairs it closes: every earlier key's steps add
    up to zero. That prefix sum is taken over the whole table with
    :func:`global_running_sum`, so a key with a large share of the rows is
    spread over many tasks, and summing per key gives the pair counts.
    Empty and inverted intervals contain no instant and are left out.
    """
    valid = df.where(F.col(start) < F.col(end)).select(*keys, start, end)
    events = valid.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.col(start).alias("_at"), F.lit(1).alias("_kind"), F.lit(1).alias("_step")),
                F.struct(F.col(end).alias("_at"), F.lit(0).alias("_kind"), F.lit(-1).alias("_step")),
            )
        ),
    )
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col("_at"), F.col("_kind")]
    swept = global_running_sum(events, order, "_step", "_open")
    return swept.where(F.col("_kind") == 1).groupBy(*keys).agg(F.sum("_open").cast("bigint").alias(name))


def pct_change(value: Column, previous: Column) -> Column:
    """``(value - previous) / previous`` as a fraction; NULL when undefined.

    NULL when either side is NULL or ``previous`` is 0 (ANSI division would
    raise there).
    """
    return F.try_divide((value - previous).cast("double"), previous.cast("double"))


def ranks_by_histogram(
    df: DataFrame,
    partition: Sequence[str],
    value: str,
    descending: bool = False,
    nulls_first: bool = True,
    rank: str | None = "rank",
    dense_rank: str | None = None,
    percent_rank: str | None = None,
) -> DataFrame:
    """``rank``, ``dense_rank`` and ``percent_rank`` of ``value`` within ``partition``.

    Same results as the window functions ordered by ``value`` alone, ties
    kept. Rows are first counted per distinct ``(partition, value)`` with a
    partially aggregated ``groupBy``, so ties meet in one row. These counts are
    then summed in order by :class:`OrderedRows`, which spreads a partition
    with millions of distinct values over many tasks, and the ranks are joined
    back on a NULL-safe key.
    """
    v = F.col(value)
    if descending:
        order = v.desc_nulls_first() if nulls_first else v.desc_nulls_last()
    else:
        order = v.asc_nulls_first() if nulls_first else v.asc_nulls_last()
    hist = df.groupBy(*partition, value).agg(F.count(F.lit(1)).alias("_count"))
    ranked = OrderedRows(hist, partition, [order]).sum_before("_before", F.col("_count"))
    if dense_rank:
        ranked = ranked.sum_before("_lower", F.lit(1))
    if percent_rank:
        ranked = ranked.sum_after("_after", F.col("_count"))
    ranked = ranked.rows.withColumn("_rank", (F.col("_before") + 1).cast("int"))
    if dense_rank:
        ranked = ranked.withColumn("_dense", (F.col("_lower") + 1).cast("int"))
    if percent_rank:
        others = F.col("_before") + F.col("_count") + F.col("_after") - 1
        ranked = ranked.withColumn("_pct", F.when(others <= 0, F.lit(0.0)).otherwise(F.col("_before") / others))
    keys = [*partition, value]
    wanted = {"_rank": rank, "_dense": dense_rank, "_pct": percent_rank}
    results = [F.col(c).alias(name) for c, name in wanted.items() if name]
    right = ranked.select(*[F.col(k).alias(f"_h_{k}") for k in keys], *results)
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(right[f"_h_{k}"])
        cond = c if cond is None else cond & c
    return df.join(right, cond, "inner").select(*[df[c] for c in df.columns], *[name for name in wanted.values() if name])


def first_in_partition(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    value: str,
    name: str,
) -> DataFrame:
    """Attach to every row the ``value`` of its partition's first row in ``order``.

    ``order`` must be given as sort keys that grow with priority, e.g. for
    "age descending, NULL last, then id ascending" pass ``[age, -id]``:
    the first row is the one with the greatest key tuple (NULL lowest). The
    winner is found with a partially aggregated ``max`` per partition and
    joined back on a NULL-safe key, so a hot partition is never sorted in
    one task.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.col(value).alias("_v"))
    firsts = df.groupBy(*partition).agg(F.max(packed)["_v"].alias(name))
    right = firsts.select(*[F.col(p).alias(f"_f_{p}") for p in partition], name)
    cond = None
    for p in partition:
        c = df[p].eqNullSafe(right[f"_f_{p}"])
        cond = c if cond is None else cond & c
    return df.join(right, cond, "left").select(*df.columns, name)


def running_last(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    value: str,
    name: str,
    unique_order: bool = False,
) -> DataFrame:
    """``last(value)`` over the default running frame of ``order`` within ``partition``.

    The default frame runs from the partition's first row to the current
    row's last peer, so the result is the value of a row tied with the
    current one. When ``unique_order`` declares that the order has no ties,
    that row is the current row and no window is needed.
    """
    if unique_order:
        return df.withColumn(name, F.col(value))
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.last(value).over(w))


def last_in_partition(df: DataFrame, partition: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Attach to every row the ``value`` of its partition's last row in ascending ``order``, NULL lowest.

    Of rows tied on the whole order, the greatest value counts.
    """
    return first_in_partition(df, partition, [F.col(o) for o in order], value, name)


def neighbour_value(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    offset: int,
    name: str,
) -> DataFrame:
    """``lag`` (``offset`` < 0) or ``lead`` (``offset`` > 0) of ``value`` within ``partition``.

    Same result as ``lag``/``lead`` over ``Window.partitionBy(partition)
    .orderBy(order)``, without gathering a partition in one task: all rows
    are numbered globally in ``(partition, order)`` order (range-partitioned,
    so a partition holding a large share of the rows is spread over many
    tasks), and each row is joined to the row ``offset`` numbers away on that
    unique number. The neighbour counts only if it belongs to the same
    partition (compared NULL-safely). Rows tied on the whole order are
    interchangeable, as they are for the window functions.
    """
    cols = [F.col(p).asc_nulls_first() for p in partition] + [
        F.col(o) if isinstance(o, str) else o for o in order
    ]
    numbered = global_row_number(df, cols, name="_rn")
    other = numbered.select(
        (F.col("_rn") - offset).alias("_rn"),
        *[F.col(p).alias(f"_n_{p}") for p in partition],
        F.col(value).alias("_n_value"),
    )
    joined = numbered.join(other, "_rn", "left")
    same = F.lit(True)
    for p in partition:
        same = same & F.col(p).eqNullSafe(F.col(f"_n_{p}"))
    return joined.select(*df.columns, F.when(same, F.col("_n_value")).alias(name))
