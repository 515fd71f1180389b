"""Publish a job's result tables under the session's shared folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.session import new_run_dir
from dimflow.sources.tables import VersionedTable


@dataclass(frozen=True)
class Published:
    """A published table state and the rows quarantined with it."""

    root: str
    state: DataFrame
    quarantine: DataFrame | None


def publish(
    spark: SparkSession,
    job: str,
    table: str,
    df: DataFrame,
    quarantine: DataFrame | None = None,
    run_dir: str | None = None,
) -> Published:
    """Write ``df`` (and its quarantined rows) as the first state of ``table`` in a run folder.

    The quarantine, when given, is written first to a folder of its own and
    named in the log entry of the new state, so the clean table and the rows
    set aside become visible together. The returned frames are read back
    from storage, which also cuts the lineage of ``df``.
    """
    run_dir = run_dir or new_run_dir(spark, job)
    versioned = VersionedTable(spark, f"{run_dir}/{table}")
    attachments = {}
    if quarantine is not None:
        folder = versioned.new_folder("quarantine")
        quarantine.write.mode("errorifexists").parquet(folder)
        attachments["quarantine"] = folder
    folder = versioned.publish(df, version=0, attachments=attachments)
    rejected = spark.read.parquet(attachments["quarantine"]) if quarantine is not None else None
    return Published(versioned.root, spark.read.parquet(folder), rejected)


def publish_result(
    spark: SparkSession,
    job: str,
    table: str,
    df: DataFrame,
    quarantine: DataFrame | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """:func:`publish`, returning the published state."""
    return publish(spark, job, table, df, quarantine, run_dir).state


_OUTCOME = "_outcome"


def publish_split(
    spark: SparkSession,
    job: str,
    table: str,
    rows: DataFrame,
    reason: str = "reason",
    run_dir: str | None = None,
) -> Published:
    """Publish the rows with a NULL ``reason`` as ``table`` and the others as its quarantine.

    Both parts come from one pass over ``rows``, staged by outcome. The
    accepted rows are then published without the ``reason`` column, as a table
    that can be read even when no row passed; the quarantine keeps the reasons.
    """
    run_dir = run_dir or new_run_dir(spark, job)
    versioned = VersionedTable(spark, f"{run_dir}/{table}")
    staged = versioned.new_folder("split")
    outcome = F.when(F.col(reason).isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    marked = rows.withColumn(_OUTCOME, outcome).hint("rebalance", _OUTCOME)
    marked.write.partitionBy(_OUTCOME).mode("errorifexists").parquet(staged)
    schema = T.StructType([*rows.schema.fields, T.StructField(_OUTCOME, T.StringType())])
    both = spark.read.schema(schema).parquet(staged)
    accepted = both.where(F.col(_OUTCOME) == "accepted").drop(_OUTCOME, reason)
    attachments = {"quarantine": f"{staged}/{_OUTCOME}=quarantined"}
    state = spark.read.parquet(versioned.publish(accepted, version=0, attachments=attachments))
    rejected = both.where(F.col(_OUTCOME) == "quarantined").drop(_OUTCOME)
    return Published(versioned.root, state, rejected)
