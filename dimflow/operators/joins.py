"""Joins that stay balanced when a few keys hold most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_PIECE = 1_000_000
_PIECE, _PIECES = "_piece", "_pieces"


def heavy_keys(df: DataFrame, keys: Sequence[str], rows_per_piece: int) -> DataFrame:
    """Keys with more than ``rows_per_piece`` rows, and into how many pieces to split each.

    The counts are combined before the shuffle. At most one key per
    ``rows_per_piece`` rows of ``df`` can be heavy, so the result is small
    enough to send to all tasks.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_piece)
    return counts.select(*keys, F.ceil(F.col("_n") / rows_per_piece).cast("int").alias(_PIECES))


def split_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
    how: str = "inner",
    rows_per_piece: int = ROWS_PER_PIECE,
) -> DataFrame:
    """Join on equal ``keys``, with the left rows of heavy keys split over several tasks.

    Same result as ``left.join(right, keys)`` with ``how`` 'inner' or 'left'.
    Heavy keys are found first. Each of their left rows is dealt to one piece by
    a hash of its values, which gives the same piece if a lost task runs again,
    and each of their right rows is copied to all pieces; other rows are not
    touched. ``condition`` may restrict the pairs further. Columns besides
    ``keys`` need different names on the two sides. Rows equal in every column
    share a piece, so count repeats beforehand where there may be many.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"cannot split a {how} join: right rows are copied")
    heavy = F.broadcast(heavy_keys(left, keys, rows_per_piece))
    pieces = F.coalesce(_PIECES, F.lit(1))
    dealt = left.join(heavy, list(keys), "left").withColumn(
        _PIECE, F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), pieces).cast("int")
    )
    copied = right.join(heavy, list(keys), "left").withColumn(_PIECE, F.explode(F.sequence(F.lit(0), pieces - 1)))
    renamed = copied.select(*[F.col(k).alias(f"_r_{k}") for k in [*keys, _PIECE]], *[c for c in right.columns if c not in keys])
    matches = F.col(_PIECE) == F.col(f"_r_{_PIECE}")
    for k in keys:
        matches = matches & (F.col(k) == F.col(f"_r_{k}"))
    if condition is not None:
        matches = matches & condition
    return dealt.join(renamed, matches, how).select(*left.columns, *[c for c in right.columns if c not in keys])
