"""Calendar spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def days_between(first: Column, last: Column) -> Column:
    """Array of every date from ``first`` to ``last`` inclusive (leap days included)."""
    return F.sequence(first.cast("date"), last.cast("date"), F.expr("INTERVAL 1 DAY"))


def calendar(spark: SparkSession, start: str, days: int) -> DataFrame:
    """``days`` rows of ``(id, date)`` from the ISO date ``start``, generated in parallel."""
    ids = spark.range(days)
    return ids.select("id", F.date_add(F.to_date(F.lit(start)), F.col("id").cast("int")).alias("date"))


def calendar_year(spark: SparkSession, year: int) -> DataFrame:
    """One ``(id, date)`` row per day of ``year``: 365 or 366 rows."""
    days = (dt.date(year + 1, 1, 1) - dt.date(year, 1, 1)).days
    return calendar(spark, f"{year}-01-01", days)
