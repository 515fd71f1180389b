"""Delimited-file ingestion with control over input split size.

Reading a large CSV with ``inferSchema`` costs an extra pass over the file;
:func:`infer_schema` runs that pass once so later scans can take the schema
as given. :func:`split_size` scopes ``spark.sql.files.maxPartitionBytes``
(the largest input split) to a block and restores the previous value after
it, because the setting is read when a scan is planned and executed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT_KEY = "spark.sql.files.maxPartitionBytes"
MIB = 1024 * 1024

# Options that keep text values exactly as written: no trimming of spaces,
# an empty field reads as NULL.
_READ_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def reader(spark: SparkSession, schema: T.StructType | None = None):
    """A CSV reader with a header line; with ``schema`` no inference pass runs."""
    r = spark.read.options(**_READ_OPTIONS)
    if schema is None:
        return r.option("inferSchema", "true")
    return r.schema(schema)


def infer_schema(spark: SparkSession, path: str) -> T.StructType:
    """Names from the header line, types from one pass over the values."""
    return reader(spark).csv(path).schema


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read delimited files under ``path`` with a header line."""
    return reader(spark, schema).csv(path)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast every column of ``df`` to the type ``schema`` gives it, in ``schema``'s order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@contextmanager
def split_size(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Cap input splits at ``n_bytes`` for scans planned and run inside the block."""
    previous = spark.conf.get(SPLIT_KEY, None)
    spark.conf.set(SPLIT_KEY, str(int(n_bytes)))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(SPLIT_KEY)
        else:
            spark.conf.set(SPLIT_KEY, previous)


def scan_partitions(df: DataFrame) -> int:
    """Number of input partitions Spark plans for the scan behind ``df``."""
    return df.rdd.getNumPartitions()
