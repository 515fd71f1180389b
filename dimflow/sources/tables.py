"""Reading warehouse tables and publishing new table states.

Spark cannot ``MERGE`` into plain Parquet, so every merge in this package
returns the next state of a table as a DataFrame. :class:`VersionedTable`
publishes such a state without ever touching the files readers are using:
each state is written to a folder of its own, and only after that write has
committed is a row appended to the table's log naming the folder. Readers
resolve the newest logged folder, so they see the old state or the new one,
never a mix, and a crash between the two steps leaves the old state current.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("published_at", T.TimestampType(), False),
        T.StructField("attachments", T.MapType(T.StringType(), T.StringType()), True),
    ]
)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


class VersionedTable:
    """A table whose states are immutable folders plus an append-only log.

    ``root`` must be a folder on storage every executor can reach.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except Exception as err:  # a table with no published state has no log yet
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise

    def head(self) -> tuple[int, str, dict] | None:
        """``(version, path, attachments)`` of the newest published state, or None."""
        log = self._log()
        if log is None:
            return None
        rows = log.orderBy(F.col("version").desc(), F.col("published_at").desc()).limit(1).collect()
        if not rows:
            return None
        row = rows[0]
        return int(row["version"]), row["path"], dict(row["attachments"] or {})

    def versions(self) -> list[int]:
        """All published versions, ascending (the log is small: one row per publish)."""
        log = self._log()
        if log is None:
            return []
        return sorted({int(r["version"]) for r in log.select("version").distinct().collect()})

    def attachments(self) -> DataFrame | None:
        """The log as a DataFrame, one row per published version."""
        return self._log()

    def read(self) -> DataFrame:
        """The newest published state."""
        head = self.head()
        if head is None:
            raise LookupError(f"no state has been published under {self.root}")
        return self.spark.read.parquet(head[1])

    def new_folder(self, label: str) -> str:
        """A fresh folder for data that a later :meth:`publish` will reference."""
        return f"{self.root}/{label}-{uuid.uuid4().hex}"

    def publish(
        self,
        df: DataFrame,
        version: int | None = None,
        attachments: Mapping[str, str] | None = None,
        clustered_by: Sequence[str] = (),
        buckets: int = 0,
    ) -> str:
        """Write ``df`` as the new state and then log it; returns the state's folder.

        With ``buckets`` the state is clustered for :func:`read_clustered`.
        """
        if version is None:
            head = self.head()
            version = 0 if head is None else head[0] + 1
        folder = self.new_folder(f"v{version}")
        if buckets:
            write_clustered(df, folder, clustered_by, buckets)
        else:
            df.write.mode("errorifexists").parquet(folder)
        self.commit(version, folder, attachments)
        return folder

    def commit(self, version: int, folder: str, attachments: Mapping[str, str] | None = None) -> None:
        """Append the log row that makes ``folder`` the state for ``version``.

        The row is built from literals on the executors (no rows are shipped
        from Python), so a commit costs one small write job.
        """
        pairs = []
        for k, v in (attachments or {}).items():
            pairs += [F.lit(k), F.lit(v)]
        entry = self.spark.range(1).select(
            F.lit(int(version)).cast("bigint").alias("version"),
            F.lit(folder).alias("path"),
            F.current_timestamp().alias("published_at"),
            (F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")).alias("attachments"),
        )
        entry.write.mode("append").parquet(self.log_path)


def write_clustered(df: DataFrame, folder: str, keys: Sequence[str], buckets: int) -> None:
    """Write ``df`` to the new ``folder`` as Parquet files that each hold one bucket of ``keys``."""
    name = f"dimflow_clustered_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, *keys).format("parquet").option("path", folder).saveAsTable(name)
    df.sparkSession.sql(f"DROP TABLE {name}")  # an external table: its files stay


def read_clustered(spark: SparkSession, folder: str, keys: Sequence[str], buckets: int) -> DataFrame:
    """Read what :func:`write_clustered` wrote, so that joins and groups on ``keys`` need not shuffle it.

    Spark uses the buckets if there are at least ``spark.sql.shuffle.partitions`` of them.
    """
    name = f"dimflow_clustered_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(folder).schema.fields)
    by = ", ".join(f"`{k}`" for k in keys)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({by}) INTO {buckets} BUCKETS LOCATION '{folder}'")
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def recreate_table(spark: SparkSession, name: str, ddl: str, location: str) -> None:
    """Drop table ``name`` if present and create it empty with the typed schema ``ddl``.

    The table is external, stored at ``location``; pass a fresh folder so the
    new table starts empty. Dropping an external table removes only its
    catalog entry, never files.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{location}'")


def append_rows(df: DataFrame, table: str, columns: list[str] | None = None) -> None:
    """Append ``df`` to catalog table ``table``.

    Without ``columns`` the rows are inserted by position, as ``INSERT INTO t
    SELECT``; with them, into the named columns, and the table's other columns
    become NULL. Char and varchar widths of the table are enforced on insert.
    """
    spark = df.sparkSession
    if columns is None:
        df.write.insertInto(table)
        return
    view = f"dimflow_insert_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    try:
        cols = ", ".join(columns)
        spark.sql(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def insert_values(spark: SparkSession, table: str, rows: list[tuple]) -> None:
    """Append literal rows to ``table`` by position, as ``INSERT INTO t VALUES``.

    Values are converted to the table's column types (for example an ISO
    string to a timestamp) with explicit casts, since ANSI mode refuses
    implicit ones.
    """
    schema = spark.table(table).schema
    as_text = spark.createDataFrame(
        [tuple(None if v is None else str(v) for v in row) for row in rows],
        T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]),
    )
    typed = as_text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.write.insertInto(table)
