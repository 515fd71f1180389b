"""Text files delivered to others, one per receiver and period, with checksums."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.user_code import map_groups
from dimflow.session import new_run_dir
from dimflow.sources.tables import VersionedTable, read_table

COLUMNS = [
    "flight_date", "flight_number", "tail_number", "origin", "dest", "crs_dep_time", "dep_time", "arr_time", "cancelled",
]
FILE_KEYS = ["carrier", "month"]
FILES_SCHEMA = "carrier string, month string, row_count long, bytes long, md5 string"


def csv_field(value: Column, is_text: bool) -> Column:
    """A value as it stands in a delivered line: NULL as nothing, text quoted only where it must be."""
    text = value.cast("string")
    if is_text:
        must = (text == "") | text.rlike('[,"\r\n]')
        text = F.when(must, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)
    return F.coalesce(text, F.lit(""))


def delivery_lines(flights: DataFrame) -> DataFrame:
    """All lines of all files: ``carrier``, ``month``, ``is_row`` (false for the line naming the columns), ``line``."""
    kinds = dict(flights.dtypes)
    keys = [F.col("carrier"), F.date_format("flight_date", "yyyy-MM").alias("month")]
    fields = F.concat_ws(",", *[csv_field(F.col(c), kinds[c] == "string") for c in COLUMNS])
    lines = flights.select(*keys, F.lit(True).alias("is_row"), fields.alias("line"))
    heads = flights.select(*keys).distinct().select("*", F.lit(False).alias("is_row"), F.lit(",".join(COLUMNS)).alias("line"))
    return lines.unionByName(heads)


def checksum(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Lines, size and MD5 of one file, read line by line in the file's order."""
    digest, size, lines = hashlib.md5(usedforsecurity=False), 0, 0
    for batch in batches:
        text = "".join(f"{line}\n" for line in batch.column("line").to_pylist()).encode()
        digest.update(text)
        size, lines = size + len(text), lines + len(batch)
    yield {"carrier": [key[0]], "month": [key[1]], "row_count": [lines - 1], "bytes": [size], "md5": [digest.hexdigest()]}


def deliver(flights: DataFrame, root: str) -> DataFrame:
    """Write one file per carrier and month under ``root`` and list the files written.

    Lines are dealt by file and sorted, so Spark writes each file in one piece.
    The table ``files`` under ``root`` names the folder that holds the current
    file of every carrier and month: a file that is delivered again replaces the
    earlier one there, and the others stay listed.
    """
    spark = flights.sparkSession
    lines = delivery_lines(flights)
    folder = f"{root}/delivery-{uuid.uuid4().hex}"
    ordered = lines.repartition(*FILE_KEYS).sortWithinPartitions(*FILE_KEYS, "is_row", "line")
    ordered.select(*FILE_KEYS, "line").write.partitionBy(*FILE_KEYS).mode("errorifexists").text(folder)
    listed = map_groups(lines, FILE_KEYS, checksum, FILES_SCHEMA, order=["is_row", "line"])
    listed = listed.withColumn("folder", F.lit(folder))

    files = VersionedTable(spark, f"{root}/files")
    if files.head() is not None:
        replaced = lines.where(~F.col("is_row")).select(*FILE_KEYS)
        listed = listed.unionByName(files.read().join(replaced, FILE_KEYS, "left_anti").select(*listed.columns))
    current = spark.read.parquet(files.publish(listed))
    return current.where(F.col("folder") == folder).drop("folder")


def carrier_delivery_files(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Each carrier's flights of each month as one text file; lists the files with size and checksum.

    Pass the ``root`` of earlier deliveries to replace and add to their files.
    """
    return deliver(read_table(spark, base, "flights"), root or new_run_dir(spark, "carrier_delivery_files"))
