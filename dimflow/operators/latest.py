"""Reduce a change feed to one row per key.

The reduction is a single aggregate, partial before the shuffle: each row is packed into a struct
that leads with the ordering columns, and ``max`` of that struct per key
picks the winner. Struct comparison is field by field with NULL lowest and
strings in binary order, which is exactly the tie-break the merges use.
Because ``max`` is associative, Spark combines rows on the map side before
the shuffle, so a key holding a large share of the feed costs one row per
map task in the exchange, not all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WINNER = "_winner"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    drop_null_keys: bool = True,
) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` tuple.

    ``order`` lists columns (or expressions) compared left to right, NULL
    lowest; the remaining columns of ``df`` break any tie that is left, so
    the result is deterministic. Exact repeated rows collapse to one.
    Rows with a NULL key are removed unless ``drop_null_keys`` is False,
    in which case all NULL keys form one group.
    """
    keys = list(keys)
    if drop_null_keys:
        df = df.where(F.col(keys[0]).isNotNull()) if len(keys) == 1 else df.dropna(subset=keys)
    # Order columns given by name travel once, as sort keys; the rest of the
    # row follows them in the struct.
    source_of = {}
    order_cols = []
    for i, o in enumerate(order):
        order_cols.append((F.col(o) if isinstance(o, str) else o).alias(f"_o{i}"))
        if isinstance(o, str) and o not in source_of:
            source_of[o] = f"_o{i}"
    payload = [c for c in df.columns if c not in keys and c not in source_of]
    packed = F.struct(*order_cols, *[F.col(c) for c in payload])
    winners = df.groupBy(*keys).agg(F.max(packed).alias(_WINNER))
    picked = {c: F.col(f"{_WINNER}.{source_of.get(c, c)}").alias(c) for c in df.columns if c not in keys}
    return winners.select(*[F.col(c) if c in keys else picked[c] for c in df.columns])


def non_null_key(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys are all set and rows with a NULL key."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond), df.where(~cond)
