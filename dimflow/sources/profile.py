"""Profile the files behind a file-based DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scan_profile(df: DataFrame) -> DataFrame:
    """Per input file: its path, size in bytes, the input splits that rows were read from, and its rows.

    Splits and rows are observed, not computed: every row says where the split
    begins that it was read from, so compressed files that cannot be cut show a
    single split. Sizes come from a listing, so files without rows are included.
    """
    listed = df.sparkSession.read.format("binaryFile").load(df.inputFiles()).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").cast("bigint").alias("bytes")
    )
    by_split = df.groupBy(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    counted = by_split.count().groupBy("file").agg(F.count(F.lit(1)).alias("splits"), F.sum("count").alias("row_count"))
    return listed.join(counted, "file", "left").select(
        "file",
        "bytes",
        F.coalesce("splits", F.lit(0)).cast("int").alias("splits"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
    )
