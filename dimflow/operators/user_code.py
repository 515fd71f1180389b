"""Run a user's own Python over partitions and over groups, as streams of Arrow batches.

Both functions take a generator: what it does before its first batch happens
once per partition or group, so that is where connections, models and caches
belong. It may yield record batches, tables or plain dictionaries of columns,
which are brought into the declared schema. Prefer built-in expressions where
they exist; this is for code that has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Output = pa.RecordBatch | pa.Table | Mapping[str, Sequence]


def arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    """The Arrow schema that Spark expects for the DDL text ``schema``."""
    return spark.createDataFrame([], schema).toArrow().schema


def _conform(outputs: Iterable[Output], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Outputs as batches with exactly the columns and types of ``schema``; a missing column is an error."""
    for output in outputs:
        table = pa.table(dict(output)) if isinstance(output, Mapping) else pa.table(output)
        missing = [name for name in schema.names if name not in table.column_names]
        if missing:
            raise ValueError(f"the function gave no column {', '.join(missing)}")
        yield from table.select(schema.names).cast(schema).to_batches()


def map_partitions(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterable[Output]], schema: str) -> DataFrame:
    """The rows that ``function(batches)`` yields, called once for every partition of ``df``.

    Select the needed columns first: Spark cannot see which ones the function
    reads. Partitions without rows may not be offered to it.
    """
    expected = arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _conform(function(batches), expected)

    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[tuple, Iterator[pa.RecordBatch]], Iterable[Output]],
    schema: str,
    order: Sequence[str | Column] = (),
) -> DataFrame:
    """The rows that ``function(key, batches)`` yields, called once for every group of ``keys``.

    A group arrives batch by batch, in ``order``, and is never held whole: rows
    are dealt by key and sorted on disk where they outgrow memory. NULL keys
    form a group. One task still reads all of a group, so aggregate with
    built-in functions wherever the result allows it.
    """
    expected = arrow_schema(df.sparkSession, schema)

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _conform(function(tuple(part.as_py() for part in key), batches), expected)

    columns = [F.col(k) for k in keys]
    dealt = df.repartition(*columns).sortWithinPartitions(*columns, *order)
    return dealt.groupBy(*columns).applyInArrow(run, schema)
