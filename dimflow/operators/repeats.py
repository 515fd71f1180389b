"""Bring repeated rows together in tasks of a bounded size."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import types as T

ROWS_PER_TASK = 250_000


def gather_repeats(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The rows of ``df``, with equal ones in the same partition and about ``rows_per_task`` in each.

    An aggregate over all columns then needs no further shuffle, and its memory
    per task depends neither on the size of the table nor on how many rows one
    input split holds, which is millions in well compressed files. Rows are
    placed by all columns but floating point ones, whose zeros and NaNs have
    several forms that count as equal.
    """
    placed_by = [f"`{f.name}`" for f in df.schema.fields if not isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    if not placed_by:
        return df
    tasks = ceil(df.count() / rows_per_task)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*placed_by)
    return df.repartition(tasks, *placed_by)
