"""Keyed merge of a source into a target, returning the target's next state.

This is ``MERGE INTO`` for tables without a transactional format. Each side
gets a presence marker (keys may be NULL, so they cannot tell a missing side
from a NULL key), the sides are joined on plain key equality (NULL keys
never match), one ordered ``when`` chain picks each row's action, and one
``select`` builds every target column, cast to the target's type.
Assignments read the row as it was before the merge; the first matched
clause whose condition holds wins; a matched row with no true clause is
kept; target rows without a source row survive; unmatched source rows are
inserted when the insert clause allows it.

A target row that several source rows match makes the query fail, as standard
SQL ``MERGE`` does. The source rows of each key are numbered for that in one
pass over the sorted keys, and the ``when`` chain raises the error; no job
runs ahead of the merge.

Two physical shapes, chosen by the caller from the expected sizes:

* ``small_source=False`` (default): one full outer join. Both sides are
  shuffled once; the right plan when the source is comparable to the
  target, e.g. a whole feed reduced to one row per key.
* ``small_source=True``: the target is left-joined to the source, which the
  planner broadcasts once it has measured it small, so the target is only
  scanned, never shuffled; unmatched source rows are found with an anti
  join against the matched keys, which are source-sized. The right plan
  for a batch or micro-batch much smaller than the table.

Column references in conditions and assignments use the aliases ``t`` (the
target) and ``s`` (the source), e.g. ``F.col("s.location")``; the insert
clause may only use source columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TARGET = "t"
SOURCE = "s"
_T_SEEN = "_t_seen"
_S_SEEN = "_s_seen"
_ACTION = "_merge_action"
_KEEP, _DROP, _INSERT = -1, -2, -3


@dataclass(frozen=True)
class Update:
    """``WHEN MATCHED [AND condition] THEN UPDATE SET ...``.

    With ``assignments`` None every target column takes the source column of
    the same name (``UPDATE SET *``); otherwise only the listed columns change.
    """

    condition: Column | None = None
    assignments: Mapping[str, Column] | None = None


@dataclass(frozen=True)
class Delete:
    """``WHEN MATCHED [AND condition] THEN DELETE``."""

    condition: Column | None = None


@dataclass(frozen=True)
class Insert:
    """``WHEN NOT MATCHED [AND condition] THEN INSERT ...``.

    With ``values`` None every target column takes the source column of the
    same name (``INSERT *``); otherwise listed columns take their expression
    and the others become NULL.
    """

    condition: Column | None = None
    values: Mapping[str, Column] | None = field(default=None)


def _pairs(on: Sequence[str] | Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    return [(k, k) if isinstance(k, str) else (k[0], k[1]) for k in on]


def keyed_merge(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str] | Sequence[tuple[str, str]],
    matched: Sequence[Update | Delete] = (),
    not_matched: Insert | None = None,
    strict: bool = False,
    small_source: bool = False,
) -> DataFrame:
    """Merge ``source`` into ``target`` and return the target's next state.

    ``on`` names the key columns, either shared names or ``(target, source)``
    pairs. ``matched`` clauses are tried in order. With ``strict`` a key with
    several source rows makes the query fail even if no target row has it;
    NULL keys never count as repeated. ``small_source`` selects the plan (see
    the module notes).
    """
    pairs = _pairs(on)
    source_keys = [sk for _, sk in pairs]
    t = target.withColumn(_T_SEEN, F.lit(True)).alias(TARGET)
    numbered = Window.partitionBy(*source_keys).orderBy(*source_keys)
    s = source.withColumn(_S_SEEN, F.row_number().over(numbered))
    if strict:
        repeated = F.col(_S_SEEN) > 1
        for sk in source_keys:
            repeated = repeated & F.col(sk).isNotNull()
        refusal = F.raise_error(F.lit("MERGE: several source rows have one key")).cast("boolean")
        s = s.where(F.when(repeated, refusal).otherwise(F.lit(True)))
    s = s.alias(SOURCE)
    cond = None
    for tk, sk in pairs:
        c = F.col(f"{TARGET}.{tk}") == F.col(f"{SOURCE}.{sk}")
        cond = c if cond is None else cond & c
    is_matched = F.col(f"{TARGET}.{_T_SEEN}").isNotNull() & F.col(f"{SOURCE}.{_S_SEEN}").isNotNull()

    if not small_source:
        joined = t.join(s, cond, "full_outer")
        return _merge_rows(joined, target, matched, is_matched, not_matched)

    joined = t.join(s, cond, "left")
    updated = _merge_rows(joined, target, matched, is_matched)
    if not_matched is None:
        return updated
    matched_keys = joined.where(is_matched).select(
        *[F.col(f"{SOURCE}.{sk}").alias(sk) for sk in source_keys]
    ).distinct()
    key_match = [F.col(f"{SOURCE}.{sk}") == F.col(f"_m.{sk}") for sk in source_keys]
    unmatched = s.join(matched_keys.alias("_m"), key_match, "left_anti")
    return updated.unionByName(_insert(unmatched, target, not_matched))


def _merge_rows(
    rows: DataFrame,
    target: DataFrame,
    matched: Sequence[Update | Delete],
    is_matched: Column,
    not_matched: Insert | None = None,
) -> DataFrame:
    """Apply the clauses to joined rows in one projection.

    ``rows`` hold target rows (matched or not) and, when ``not_matched`` is
    given, unmatched source rows too, which that clause may insert.
    """
    t_seen = F.col(f"{TARGET}.{_T_SEEN}").isNotNull()
    refusal = F.raise_error(F.lit("MERGE: several source rows match one target row")).cast("int")
    action = F.when(is_matched & (F.col(f"{SOURCE}.{_S_SEEN}") > 1), refusal)
    for i, clause in enumerate(matched):
        c = is_matched if clause.condition is None else is_matched & F.coalesce(clause.condition, F.lit(False))
        action = action.when(c, F.lit(i))
    action = action.when(t_seen, F.lit(_KEEP))
    if not_matched is not None:
        admit = F.lit(True) if not_matched.condition is None else F.coalesce(not_matched.condition, F.lit(False))
        action = action.when(admit, F.lit(_INSERT))
    rows = rows.withColumn(_ACTION, action.otherwise(F.lit(_DROP)))
    dropped = [_DROP] + [i for i, c in enumerate(matched) if isinstance(c, Delete)]
    rows = rows.where(~F.col(_ACTION).isin(dropped))
    out = []
    for f in target.schema.fields:
        old = F.col(f"{TARGET}.{f.name}")
        value = F.when(F.col(_ACTION) == _KEEP, old)
        for i, clause in enumerate(matched):
            if isinstance(clause, Update):
                new = F.col(f"{SOURCE}.{f.name}") if clause.assignments is None else clause.assignments.get(f.name, old)
                value = value.when(F.col(_ACTION) == i, new)
        if not_matched is not None:
            new = F.col(f"{SOURCE}.{f.name}") if not_matched.values is None else not_matched.values.get(f.name, F.lit(None))
            value = value.when(F.col(_ACTION) == _INSERT, new)
        out.append(value.cast(f.dataType).alias(f.name))
    return rows.select(*out)


def _insert(unmatched: DataFrame, target: DataFrame, clause: Insert) -> DataFrame:
    """Unmatched source rows the insert clause admits, as target rows."""
    if clause.condition is not None:
        unmatched = unmatched.where(F.coalesce(clause.condition, F.lit(False)))
    values = []
    for f in target.schema.fields:
        new = F.col(f"{SOURCE}.{f.name}") if clause.values is None else clause.values.get(f.name, F.lit(None))
        values.append(new.cast(f.dataType).alias(f.name))
    return unmatched.select(*values)
