"""Sinks that evaluate a DataFrame without keeping it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def drain(df: DataFrame) -> int:
    """Evaluate every row and column of ``df``, discard them, return the row count.

    The ``noop`` sink forces the whole plan to run (unlike ``count()``, which
    lets column pruning skip reading columns); the count is collected by an
    observation on the same pass.
    """
    seen = Observation("drain")
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    observed.write.format("noop").mode("overwrite").save()
    return int(seen.get["rows"])
