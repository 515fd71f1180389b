"""Slowly changing dimensions, types 0 to 3, as DataFrame transformations.

Each function takes the dimension's current state and a source of changes
and returns the dimension's next state (or, for the staging helpers, the
rows a merge would consume). Sources must hold at most one row per key;
reduce a raw feed with :func:`dimflow.operators.latest.latest_per_key`.

Change detection follows SQL three-valued logic: a comparison with a NULL
side is not a change, so changes to or from NULL are not detected. Types 2
and 3 detect them too with ``null_safe``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.operators.latest import non_null_key
from dimflow.operators.merge import SOURCE, TARGET, Insert, Update, keyed_merge

# The end of an open validity interval: 9999-12-31 00:00:00 UTC.
OPEN_END_TEXT = "9999-12-31 00:00:00Z"


def open_end() -> Column:
    """The timestamp that closes a current version's validity interval."""
    return F.lit(OPEN_END_TEXT).cast("timestamp")


def _differs(a: Column, b: Column, null_safe: bool = False) -> Column:
    """Whether two values are unequal: with a NULL side, only if ``null_safe`` and the other is set."""
    if null_safe:
        return ~a.eqNullSafe(b)
    return a.isNotNull() & b.isNotNull() & (a != b)


# ---------------------------------------------------------------- type 0


def type0_append(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Type 0: keep every target row and append source rows with unseen keys.

    Existing rows are never altered. A source row with a NULL key matches
    nothing and is appended; repeated new keys are all appended. The target
    keys are de-duplicated before the anti join, so a key repeated many times
    in the target costs one row per map task in the shuffle.
    """
    return target.unionByName(type0_new_rows(target, source, keys).select(*target.columns))


def type0_new_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key equals no target key (NULL keys included)."""
    known = target.select(*keys).dropna().distinct()
    # NULL keys match nothing; joined, they would all meet in one task.
    keyed, null_keys = non_null_key(source, keys)
    return keyed.join(known, list(keys), "left_anti").select(*source.columns).unionByName(null_keys)


def not_in(left: DataFrame, right: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """Rows of ``left`` whose key is ``NOT IN`` the keys of ``right``.

    Exact SQL semantics: a NULL among the right keys empties the result; a
    NULL left key survives only when ``right`` is empty. The NULL checks run
    as two scalar subqueries and the membership test as a shuffled anti join
    on de-duplicated keys, so neither side has to fit in one machine's memory.
    """
    right_key = right_key or left_key
    rk = F.col(right_key)
    right_rows = right.select(F.count(F.lit(1))).scalar()
    right_nulls = right.select(F.count_if(rk.isNull())).scalar()
    keys = right.select(rk.alias("_nk")).where(F.col("_nk").isNotNull()).distinct()
    survivors = left.join(keys, left[left_key] == keys["_nk"], "left_anti")
    keep = (right_rows == 0) | ((right_nulls == 0) & F.col(left_key).isNotNull())
    return survivors.where(keep)


# ---------------------------------------------------------------- type 1


def type1_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    small_source: bool = False,
) -> DataFrame:
    """Type 1: overwrite matched rows with the source values and insert the rest.

    A NULL in the source overwrites the target value. ``columns`` limits the
    overwrite to those columns; by default every non-key target column
    present in the source is overwritten.
    """
    if columns is None:
        columns = [c for c in target.columns if c not in keys and c in source.columns]
    sets = {c: F.col(f"{SOURCE}.{c}") for c in columns}
    values = {c: F.col(f"{SOURCE}.{c}") for c in target.columns if c in source.columns}
    return keyed_merge(
        target, source, keys, [Update(assignments=sets)], Insert(values=values), small_source=small_source
    )


# ---------------------------------------------------------------- type 2


def type2_merge(
    dim: DataFrame,
    source: DataFrame,
    key: str,
    tracked: Sequence[str],
    attributes: Sequence[str],
    source_start: str = "effective_ts",
    current: str = "is_current",
    start: str = "effective_ts",
    end: str = "end_ts",
    null_safe: bool = False,
) -> DataFrame:
    """Type 2: close the current version of changed keys and open new versions.

    A current version whose key is in ``source`` and whose ``tracked``
    attributes differ (both sides non-NULL, unless ``null_safe``) is closed: ``current`` becomes
    false and ``end`` the source's ``source_start``. Each key with such a
    version gets one new current version open until 9999-12-31, and so does
    each source key absent from ``dim``. Keys with only closed versions are
    matched and not reopened. Effective times are not compared.

    Plan: the dimension is left-joined to the source (one row per key), so
    when the source is small enough to broadcast the dimension is only
    scanned, never shuffled, and a key with many versions costs nothing
    extra. The matched rows are reduced to one status row per source key
    (partially aggregated, at most one row per source key), and the new
    versions are the source rows whose key was unmatched or had a changed
    current version.
    """
    s_cols = {a: f"_s_{a}" for a in attributes}
    s = source.select(
        F.col(key),
        *[F.col(a).alias(s_cols[a]) for a in attributes],
        F.col(source_start).alias("_s_start"),
        F.lit(True).alias("_s_seen"),
    )
    joined = dim.join(s, key, "left")
    change = F.lit(False)
    for a in tracked:
        change = change | _differs(F.col(a), F.col(s_cols[a]), null_safe)
    changed = F.coalesce(F.col(current), F.lit(False)) & F.col("_s_seen").isNotNull() & change
    joined = joined.withColumn("_changed", changed)

    versions = joined.select(
        *[
            (
                F.when(F.col("_changed"), F.lit(False)).otherwise(F.col(c)).alias(c)
                if c == current
                else F.when(F.col("_changed"), F.col("_s_start")).otherwise(F.col(c)).alias(c)
                if c == end
                else F.col(c)
            )
            for c in dim.columns
        ]
    )
    status = (
        joined.where(F.col("_s_seen").isNotNull())
        .groupBy(key)
        .agg(F.max("_changed").alias("_reopen"))
    )
    opened = (
        s.join(status, key, "left")
        .where(F.col("_reopen").isNull() | F.col("_reopen"))
        .select(key, *s_cols.values(), "_s_start")
    )
    new_values = {a: F.col(s_cols[a]) for a in attributes}
    new_values.update({current: F.lit(True), start: F.col("_s_start"), end: open_end()})
    opened = opened.select(
        *[
            (new_values[c] if c in new_values else F.col(c)).cast(dim.schema[c].dataType).alias(c)
            if c in new_values or c == key
            else F.lit(None).cast(dim.schema[c].dataType).alias(c)
            for c in dim.columns
        ]
    )
    return versions.unionByName(opened)


def type2_staging(
    dim: DataFrame,
    source: DataFrame,
    key: str,
    tracked: Sequence[str],
    current: str = "is_current",
    merge_key: str = "merge_key",
    null_safe: bool = False,
) -> DataFrame:
    """Rows a single-statement type 2 ``MERGE`` consumes.

    Every source row keyed by its own key, plus one NULL-keyed copy per pair
    of a source row and a current version of its key whose ``tracked``
    attributes differ. A merge on ``merge_key`` then updates the old version
    through the keyed copy and inserts the new version through the NULL one.
    """
    keyed = source.select(F.col(key).alias(merge_key), *source.columns)
    cur = dim.where(F.col(current)).select(key, *[F.col(a).alias(f"_d_{a}") for a in tracked])
    pairs = source.join(cur, key)
    change = F.lit(False)
    for a in tracked:
        change = change | _differs(F.col(a), F.col(f"_d_{a}"), null_safe)
    copies = pairs.where(change).select(
        F.lit(None).cast(source.schema[key].dataType).alias(merge_key), *source.columns
    )
    return keyed.unionByName(copies)


def type2_initial(
    source: DataFrame,
    key: str,
    attributes: Sequence[str],
    current: str = "is_current",
    start: str = "effective_ts",
    end: str = "end_ts",
) -> DataFrame:
    """First versions of a type 2 dimension, stamped with the load time.

    The load time is ``current_timestamp()``, one instant for the whole
    query; publish the result before reading it again so the instant stays.
    """
    return source.select(
        key,
        *attributes,
        F.lit(True).alias(current),
        F.current_timestamp().alias(start),
        open_end().alias(end),
    )


# ---------------------------------------------------------------- type 3


def type3_shift(
    table: DataFrame,
    source: DataFrame,
    key: str,
    value: str,
    current: str,
    previous: str,
    insert_columns: Sequence[str] = (),
    null_safe: bool = False,
) -> DataFrame:
    """Type 3, case-insensitive: on a change, move current to previous.

    A matched row changes only when both values are set (unless ``null_safe``)
    and differ after lower-casing; other columns are never updated. New keys are inserted with
    ``current`` = the source value, ``previous`` NULL and ``insert_columns``
    copied from the source.
    """
    s_val, t_cur = F.col(f"{SOURCE}.{value}"), F.col(f"{TARGET}.{current}")
    moved = _differs(F.lower(s_val), F.lower(t_cur), null_safe)
    update = Update(condition=moved, assignments={previous: t_cur, current: s_val})
    values = {key: F.col(f"{SOURCE}.{key}"), current: s_val}
    values.update({c: F.col(f"{SOURCE}.{c}") for c in insert_columns})
    return keyed_merge(table, source, [key], [update], Insert(values=values))


def type3_previous(
    new_value: Column, old_current: Column, old_previous: Column, null_safe: bool = False
) -> Column:
    """Previous value after a case-sensitive type 3 change."""
    return F.when(_differs(new_value, old_current, null_safe), old_current).otherwise(old_previous)


def type3_stage(
    table: DataFrame,
    source: DataFrame,
    key: str,
    value: str,
    current: str,
    previous: str,
    carry: Sequence[str] = (),
    null_safe: bool = False,
) -> DataFrame:
    """Each source row's new ``(current, previous)`` pair against the table.

    ``previous`` becomes the old current value on a case-sensitive change of
    two set values; otherwise it keeps the table's previous value, or NULL
    for a key the table lacks. ``carry`` columns come from the source.
    """
    t = table.select(key, F.col(current).alias("_t_cur"), F.col(previous).alias("_t_prev"))
    joined = source.join(t, key, "left")
    return joined.select(
        key,
        *carry,
        F.col(value).alias(current),
        type3_previous(F.col(value), F.col("_t_cur"), F.col("_t_prev"), null_safe).alias(previous),
    )


def type3_overwrite(
    table: DataFrame,
    source: DataFrame,
    key: str,
    value: str,
    current: str,
    previous: str,
    overwrite: Sequence[str] = (),
    null_safe: bool = False,
) -> DataFrame:
    """Type 3, case-sensitive, applying the staged pair in the same join.

    Every matched row takes the source value as current, the staged
    previous value, and the ``overwrite`` columns from the source. A case-only
    change therefore shifts the value, and a NULL source value erases the
    current value without saving it, unless ``null_safe``.
    """
    s_val, t_cur, t_prev = (
        F.col(f"{SOURCE}.{value}"),
        F.col(f"{TARGET}.{current}"),
        F.col(f"{TARGET}.{previous}"),
    )
    sets = {c: F.col(f"{SOURCE}.{c}") for c in overwrite}
    sets.update({current: s_val, previous: type3_previous(s_val, t_cur, t_prev, null_safe)})
    values = {key: F.col(f"{SOURCE}.{key}"), current: s_val}
    values.update({c: F.col(f"{SOURCE}.{c}") for c in overwrite})
    return keyed_merge(table, source, [key], [Update(assignments=sets)], Insert(values=values))
