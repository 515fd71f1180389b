"""Integer ranges as array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_steps(n: Column) -> Column:
    """``[1, 2, ..., n - 1]``: empty for ``n <= 1``, NULL for a NULL ``n``.

    ``sequence(1, 0)`` would count down to ``[1, 0]``, so small values are
    mapped to an empty array explicitly.
    """
    return (
        F.when(n.isNull(), F.lit(None))
        .when(n > 1, F.sequence(F.lit(1), (n - 1).cast("int")))
        .otherwise(F.array().cast("array<int>"))
    )
