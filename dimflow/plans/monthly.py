"""Monthly product totals: rankings, period-over-period steps and series.

Table ``monthly_totals`` (``month`` as ``yyyy-MM`` text, ``product``,
``units``) has gaps, repeats, zero and NULL units, and frequent ties.
Every job keeps repeated rows. Steps between a product's rows go by row in
month order, so a missing month is skipped over rather than filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.windows import (
    OrderedRows,
    global_row_number,
    neighbour_value,
    pct_change,
    ranks_by_histogram,
)
from dimflow.sources.tables import read_table


def _totals(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "monthly_totals").select("month", "product", "units")


def monthly_rank(spark: SparkSession, base: str) -> DataFrame:
    """Rank of each row's units within its month, ascending, NULL first, gaps after ties."""
    return ranks_by_histogram(_totals(spark, base), ["month"], "units", rank="rank")


MONTHLY_RANK_SQL = """
SELECT month, product, units,
       (rank() OVER (PARTITION BY month ORDER BY units ASC NULLS FIRST))::INT AS rank
FROM monthly_totals
"""


def monthly_dense_rank(spark: SparkSession, base: str) -> DataFrame:
    """Dense rank of units within the month (no gaps), NULL first."""
    return ranks_by_histogram(_totals(spark, base), ["month"], "units", rank=None, dense_rank="dense_rank")


MONTHLY_DENSE_RANK_SQL = """
SELECT month, product, units,
       (dense_rank() OVER (PARTITION BY month ORDER BY units ASC NULLS FIRST))::INT AS dense_rank
FROM monthly_totals
"""


def monthly_percent_rank(spark: SparkSession, base: str) -> DataFrame:
    """``(rank - 1) / (n - 1)`` within the month; 0 for a single-row month."""
    return ranks_by_histogram(
        _totals(spark, base), ["month"], "units", rank=None, percent_rank="percent_rank"
    )


MONTHLY_PERCENT_RANK_SQL = """
SELECT month, product, units,
       percent_rank() OVER (PARTITION BY month ORDER BY units ASC NULLS FIRST) AS percent_rank
FROM monthly_totals
"""


def _step_order() -> list:
    """A product's rows in month order, then units with NULL first."""
    return [F.col("month").asc(), F.col("units").asc_nulls_first()]


def monthly_prev_units(spark: SparkSession, base: str) -> DataFrame:
    """Units of the product's previous row in month order (NULL for its first row)."""
    df = _totals(spark, base)
    return neighbour_value(df, ["product"], _step_order(), "units", -1, "prev_units")


MONTHLY_PREV_UNITS_SQL = """
SELECT month, product, units,
       lag(units) OVER (PARTITION BY product ORDER BY month, units ASC NULLS FIRST) AS prev_units
FROM monthly_totals
"""


def monthly_next_units(spark: SparkSession, base: str) -> DataFrame:
    """Units of the product's next row in month order (NULL for its last row)."""
    df = _totals(spark, base)
    return neighbour_value(df, ["product"], _step_order(), "units", 1, "next_units")


MONTHLY_NEXT_UNITS_SQL = """
SELECT month, product, units,
       lead(units) OVER (PARTITION BY product ORDER BY month, units ASC NULLS FIRST) AS next_units
FROM monthly_totals
"""


def monthly_pct_change(spark: SparkSession, base: str) -> DataFrame:
    """``(units - prev) / prev`` against the product's previous row; NULL when undefined."""
    df = _totals(spark, base)
    with_prev = neighbour_value(df, ["product"], _step_order(), "units", -1, "_prev")
    return with_prev.select("month", "product", "units", pct_change(F.col("units"), F.col("_prev")).alias("pct_change"))


MONTHLY_PCT_CHANGE_SQL = """
SELECT month, product, units,
       CASE WHEN p IS NULL OR units IS NULL OR p = 0 THEN NULL
            ELSE (units - p)::DOUBLE / p END AS pct_change
FROM (SELECT *, lag(units) OVER (PARTITION BY product ORDER BY month, units ASC NULLS FIRST) AS p
      FROM monthly_totals)
"""


def monthly_row_number(spark: SparkSession, base: str) -> DataFrame:
    """Number every row 1..N by month, product, then units (NULL first)."""
    df = _totals(spark, base)
    numbered = global_row_number(df, ["month", "product", F.col("units").asc_nulls_first()])
    return numbered.select("month", "product", "units", "row_number")


MONTHLY_ROW_NUMBER_SQL = """
SELECT month, product, units,
       row_number() OVER (ORDER BY month, product, units ASC NULLS FIRST) AS row_number
FROM monthly_totals
"""


def top_products_per_month(spark: SparkSession, base: str, places: int = 3) -> DataFrame:
    """Rows ranked in the month's top ``places`` by units (descending, NULL last), ties included."""
    ranked = ranks_by_histogram(
        _totals(spark, base), ["month"], "units", descending=True, nulls_first=False, rank="rank"
    )
    return ranked.where(F.col("rank") <= places)


TOP_PRODUCTS_PER_MONTH_SQL = """
SELECT * FROM (
  SELECT month, product, units,
         (rank() OVER (PARTITION BY month ORDER BY units DESC NULLS LAST))::INT AS rank
  FROM monthly_totals)
WHERE rank <= 3
"""


def product_monthly_series(spark: SparkSession, base: str) -> DataFrame:
    """Each product's ``(month, units)`` values gathered into one ordered array."""
    df = _totals(spark, base)
    series = F.sort_array(F.collect_list(F.struct("month", "units")))
    return df.groupBy("product").agg(series.alias("series"))


PRODUCT_MONTHLY_SERIES_SQL = """
SELECT product,
       list({'month': month, 'units': units} ORDER BY month, units ASC NULLS FIRST) AS series
FROM monthly_totals GROUP BY product
"""


def monthly_running_units(spark: SparkSession, base: str) -> DataFrame:
    """Running total of each product's units in month order, row by row; NULL until a row has units."""
    ordered = OrderedRows(_totals(spark, base), ["product"], _step_order())
    ordered = ordered.sum_before("_before", F.col("units")).look_back("_known", F.lit(True), F.col("units").isNotNull(), own=True)
    total = F.when(F.col("_known"), F.col("_before") + F.coalesce("units", F.lit(0)))
    return ordered.rows.select("month", "product", "units", total.alias("running_units"))


MONTHLY_RUNNING_UNITS_SQL = """
SELECT month, product, units,
       (sum(units) OVER (PARTITION BY product ORDER BY month, units ASC NULLS FIRST
                         ROWS UNBOUNDED PRECEDING))::BIGINT AS running_units
FROM monthly_totals
"""


# ---------------------------------------------------------------- the full calendar

VALID_MONTH = "^[0-9]{4}-(0[1-9]|1[0-2])$"


def filled_calendar(totals: DataFrame) -> DataFrame:
    """``product``, ``month_no`` and ``units`` for every month from a product's first to its last.

    Months are numbered from year 0. Exact repeated rows count once, rows
    without a valid month are left out, and several rows of one month are added
    up. Missing months get NULL units.
    """
    year, month = F.substring("month", 1, 4).cast("int"), F.substring("month", 6, 2).cast("int")
    known = totals.where(F.col("month").rlike(VALID_MONTH)).dropDuplicates()
    known = known.select("product", (year * 12 + month - 1).alias("month_no"), "units")
    spans = known.groupBy("product").agg(F.min("month_no").alias("first"), F.max("month_no").alias("last"))
    blank = spans.select(
        "product", F.explode(F.sequence("first", "last")).alias("month_no"), F.lit(None).cast("long").alias("units")
    )
    return known.unionByName(blank).groupBy("product", "month_no").agg(F.sum("units").alias("units"))


def calendar_growth(totals: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each month of each product next to its last known units and those of a year earlier.

    The last known units are carried over gaps of any length, also from one
    range partition into the next; a year earlier is a join on the month number.
    """
    ordered = OrderedRows(filled_calendar(totals), ["product"], ["month_no"], partitions)
    known = ordered.look_back("last_known_units", F.col("units"), where=F.col("units").isNotNull(), own=True).rows
    earlier = ordered.rows.select("product", (F.col("month_no") + 12).alias("month_no"), F.col("units").alias("year_ago_units"))
    number = F.col("month_no")
    month = F.format_string("%04d-%02d", F.floor(number / 12).cast("int"), number % 12 + 1)
    return known.join(earlier, ["product", "month_no"], "left").select(
        "product",
        month.alias("month"),
        "units",
        "last_known_units",
        "year_ago_units",
        pct_change(F.col("units"), F.col("year_ago_units")).alias("growth"),
    )


def product_calendar_growth(spark: SparkSession, base: str) -> DataFrame:
    """Each product's units against the same month a year earlier, on a calendar without gaps."""
    return calendar_growth(_totals(spark, base))


PRODUCT_CALENDAR_GROWTH_SQL = """
WITH known AS (
  SELECT product, month, sum(units)::BIGINT AS units FROM (SELECT DISTINCT month, product, units FROM monthly_totals)
  WHERE regexp_matches(month, '^[0-9]{4}-(0[1-9]|1[0-2])$') GROUP BY 1, 2
),
days AS (
  SELECT product, unnest(generate_series(min((month || '-01')::DATE), max((month || '-01')::DATE), INTERVAL 1 MONTH)) AS day
  FROM known GROUP BY product
),
filled AS (SELECT days.product, strftime(day, '%Y-%m') AS month, day, units FROM days LEFT JOIN known
           ON known.product = days.product AND known.month = strftime(day, '%Y-%m'))
SELECT f.product, f.month, f.units,
       last_value(f.units IGNORE NULLS) OVER (PARTITION BY f.product ORDER BY f.day) AS last_known_units,
       e.units AS year_ago_units,
       CASE WHEN e.units <> 0 THEN (f.units - e.units)::DOUBLE / e.units END AS growth
FROM filled f LEFT JOIN filled e ON e.product = f.product AND e.day + INTERVAL 12 MONTH = f.day
"""


# ---------------------------------------------------------------- shares of all sales

def product_abc_classes(spark: SparkSession, base: str) -> DataFrame:
    """Products in order of units sold, with their share so far and class A, B or C.

    The running total over all products is carried across range partitions.
    """
    units = F.coalesce(F.sum("units"), F.lit(0)).alias("total_units")
    totals = _totals(spark, base).dropDuplicates().groupBy("product").agg(units, F.lit("all").alias("_all"))
    ordered = OrderedRows(totals, ["_all"], [F.desc("total_units"), F.asc("product")])
    ordered = ordered.sum_before("_before", F.col("total_units")).sum_before("_place", F.lit(1))
    everything = ordered.rows.select(F.sum("total_units")).scalar()
    before = F.col("_before")
    below = lambda percent: 100 * before < percent * F.col("_sold")
    return (
        ordered.rows.withColumn("_sold", everything)
        .withColumn("cumulative_units", before + F.col("total_units"))
        .select(
            (F.col("_place") + 1).cast("long").alias("place"),
            "product",
            "total_units",
            "cumulative_units",
            F.try_divide(F.col("cumulative_units").cast("double"), F.col("_sold")).alias("cumulative_share"),
            F.when(below(80), F.lit("A")).when(below(95), F.lit("B")).otherwise(F.lit("C")).alias("abc_class"),
        )
    )


PRODUCT_ABC_CLASSES_SQL = """
WITH t AS (
  SELECT product, COALESCE(sum(units), 0)::BIGINT AS total_units
  FROM (SELECT DISTINCT month, product, units FROM monthly_totals) GROUP BY 1
),
c AS (
  SELECT *, row_number() OVER w AS place, (sum(total_units) OVER w)::BIGINT AS cumulative_units,
         (sum(total_units) OVER ())::BIGINT AS sold
  FROM t WINDOW w AS (ORDER BY total_units DESC, product ROWS UNBOUNDED PRECEDING)
)
SELECT place, product, total_units, cumulative_units,
       CASE WHEN sold <> 0 THEN cumulative_units::DOUBLE / sold END AS cumulative_share,
       CASE WHEN 100 * (cumulative_units - total_units) < 80 * sold THEN 'A'
            WHEN 100 * (cumulative_units - total_units) < 95 * sold THEN 'B' ELSE 'C' END AS abc_class
FROM c
"""
