"""Tables kept by the values of one column, such as the month, that are published value by value.

Publishing writes to a folder of its own and then logs which values that folder
now stands for. Readers take every value from the newest folder logged for it,
so publishing a month again replaces that month and no other, nobody ever sees
half of a month, and no file that a reader may be using is changed or deleted.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE = "_table"
LOG_SCHEMA = "value string, folder string, version long"


class PartitionedTables:
    """One or more tables that share ``root``, the partition column ``by`` and each publish.

    ``schema`` describes the rows without ``by``. A root has one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, by: str, by_type: str = "string"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.by, self.by_type = by, by_type
        self.schema = T.StructType([*schema.fields, *T.StructType.fromDDL(f"{TABLE} string, `{by}` {by_type}").fields])

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_log")
        except Exception as err:  # nothing has been published yet
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def publish(self, rows: DataFrame, values: list | None = None) -> DataFrame:
        """Replace all values of ``by`` that occur in ``rows``, and those in ``values`` besides.

        The column ``_table`` of ``rows`` names the table that each row belongs
        to. Returns the rows of all tables as written.
        """
        folder = f"{self.root}/part-{uuid.uuid4().hex}"
        rows = rows.select(*self.schema.fieldNames()).hint("rebalance", TABLE, self.by)
        rows.write.partitionBy(TABLE, self.by).mode("errorifexists").parquet(folder)
        written = self.spark.read.schema(self.schema).parquet(folder)
        present = written.select(F.col(self.by).cast("string").alias("value"))
        if values:
            named = self.spark.createDataFrame([(str(v),) for v in values], "value string")
            present = present.unionByName(named)
        newest = self._log().agg(F.max("version")).first()[0]
        version = 0 if newest is None else newest + 1
        entries = present.distinct().select("value", F.lit(folder).alias("folder"), F.lit(version).cast("long").alias("version"))
        entries.coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
        return written

    def published(self) -> list[str | None]:
        """All values published so far, as text."""
        return [row["value"] for row in self._log().select("value").distinct().collect()]

    def read(self, table: str) -> DataFrame:
        """The current rows of ``table``, with ``by`` as last column.

        Only the log's newest folder per value reaches the Spark driver; the
        scans read the partitions of those values alone.
        """
        newest = self._log().groupBy("value").agg(F.max_by("folder", "version").alias("folder"))
        by_folder: dict[str, list] = {}
        for value, folder in newest.collect():
            by_folder.setdefault(folder, []).append(value)
        parts = []
        for folder, values in by_folder.items():
            known = [F.lit(v).cast(self.by_type) for v in values if v is not None]
            wanted = F.col(self.by).isin(known) if known else F.lit(False)
            if None in values:
                wanted = wanted | F.col(self.by).isNull()
            rows = self.spark.read.schema(self.schema).parquet(folder)
            parts.append(rows.where((F.col(TABLE) == table) & wanted).drop(TABLE))
        if not parts:
            return self.spark.createDataFrame([], self.schema).drop(TABLE)
        return reduce(DataFrame.unionByName, parts)
