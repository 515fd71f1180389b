"""Flight operations jobs: validation, de-duplication, numbering and delay reports.

Table ``flights`` (one row per scheduled leg) has exact repeats, a hub
airport holding a large share of departures, skewed carriers, several
spellings of one airline name, cancelled rows without times and diverted
rows without arrival fields. No column set identifies a row, so every job
takes rows as given, repeats included, unless it removes them explicitly.

Delay statistics count only rows that were not cancelled and have a value.
"""

from __future__ import annotations

import time
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.functions.counting import points_in_ranges
from dimflow.functions.dates import days_between
from dimflow.operators.repeats import ROWS_PER_TASK, gather_repeats
from dimflow.operators.windows import global_row_number, pct_change
from dimflow.session import new_run_dir
from dimflow.sources import csv
from dimflow.sources.partitions import TABLE, PartitionedTables
from dimflow.sources.profile import scan_profile
from dimflow.sources.publish import publish_split
from dimflow.sources.sinks import drain
from dimflow.sources.tables import read_table

# Approximation settings. percentile_approx's rank error is 1/accuracy of
# the group's size; HyperLogLog's relative standard deviation is rsd.
QUANTILE_ACCURACY = 10000
ROUTES_RSD = 0.01


def _flights(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "flights")


def counted(delay: str) -> Column:
    """The delay where it counts: the flight was not cancelled; NULL otherwise."""
    return F.when(~F.col("cancelled"), F.col(delay))


def _month() -> Column:
    return F.date_format("flight_date", "yyyy-MM")


# ---------------------------------------------------------------- validation


def quarantine_reasons() -> Column:
    """Array of the consistency rules a flight row breaks (empty if none)."""
    rules = [
        F.when(F.col("origin") == F.col("dest"), F.lit("same_airports")),
        F.when(
            F.col("cancelled") & (F.col("dep_time").isNotNull() | F.col("dep_delay").isNotNull()),
            F.lit("cancelled_with_times"),
        ),
        F.when(F.col("distance").isNull(), F.lit("no_distance")),
    ]
    return F.filter(F.array(*rules), lambda r: r.isNotNull())


def flights_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rows breaking a consistency rule, once per broken rule, with the reason.

    The clean table (rows breaking no rule) and the quarantined rows are
    written in one pass and published together; returns the quarantined rows.
    """
    flights = _flights(spark, base)
    reasons = quarantine_reasons()
    # A clean row gets one NULL reason; a failing row one row per broken rule.
    outcomes = F.when(F.size(reasons) == 0, F.array(F.lit(None).cast("string"))).otherwise(reasons)
    checked = flights.select(*flights.columns, F.explode(outcomes).alias("reason"))
    return publish_split(spark, "flights_quarantine", "flights_clean", checked).quarantine


FLIGHTS_QUARANTINE_SQL = """
SELECT *, 'same_airports' AS reason FROM flights WHERE origin = dest
UNION ALL
SELECT *, 'cancelled_with_times' FROM flights WHERE cancelled AND (dep_time IS NOT NULL OR dep_delay IS NOT NULL)
UNION ALL
SELECT *, 'no_distance' FROM flights WHERE distance IS NULL
"""


def flights_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct flights row (all columns, NULLs equal)."""
    return gather_repeats(_flights(spark, base)).dropDuplicates()


FLIGHTS_DEDUP_SQL = "SELECT DISTINCT * FROM flights"


# ---------------------------------------------------------------- the table kept by month

CLEAN, REJECTED = "flights", "flights_rejected"


def monthly_flights(spark: SparkSession, root: str, schema: T.StructType) -> PartitionedTables:
    """The published flights under ``root``: ``flights``, and ``flights_rejected`` with ``reasons``.

    ``copies`` says how often the export held a row.
    """
    added = T.StructType.fromDDL("copies long, reasons array<string>")
    return PartitionedTables(spark, root, T.StructType([*schema.fields, *added.fields]), by="month")


def counted_repeats(flights: DataFrame) -> DataFrame:
    """Each distinct row once, with the number of its ``copies``."""
    return gather_repeats(flights).groupBy(*flights.columns).agg(F.count(F.lit(1)).alias("copies"))


def publish_monthly(flights: DataFrame, root: str) -> DataFrame:
    """Publish an export by month and account for its rows: one row per month of the export.

    Months that the export does not hold stay as they were published before.
    Repeats are gathered first, then counted and dropped by one aggregate, and
    clean and rejected rows are written in the same pass.
    """
    judged = counted_repeats(flights).withColumn("reasons", quarantine_reasons()).withColumn("month", _month())
    placed = judged.withColumn(TABLE, F.when(F.size("reasons") == 0, F.lit(CLEAN)).otherwise(F.lit(REJECTED)))
    written = monthly_flights(flights.sparkSession, root, flights.schema).publish(placed)
    return written.groupBy("month").agg(
        F.sum("copies").alias("rows_read"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.count_if(F.col(TABLE) == REJECTED).alias("rejected"),
        F.count_if(F.col(TABLE) == CLEAN).alias("published"),
    )


def flights_monthly_publish(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Per month: rows read, repeats dropped, rows rejected and rows published.

    Pass the ``root`` of an earlier run to publish into the same table.
    """
    return publish_monthly(_flights(spark, base), root or new_run_dir(spark, "flights_monthly_publish"))


FLIGHTS_MONTHLY_PUBLISH_SQL = """
WITH d AS (SELECT DISTINCT * FROM flights),
c AS (
  SELECT strftime(flight_date, '%Y-%m') AS month, count(*) AS kept,
         count(*) FILTER (WHERE origin = dest OR distance IS NULL
           OR (cancelled AND (dep_time IS NOT NULL OR dep_delay IS NOT NULL))) AS rejected
  FROM d GROUP BY 1
)
SELECT month, r.n AS rows_read, r.n - kept AS repeats, rejected, kept - rejected AS published
FROM c JOIN (SELECT strftime(flight_date, '%Y-%m') AS month, count(*) AS n FROM flights GROUP BY 1) r USING (month)
"""


# ---------------------------------------------------------------- connections

# Minutes between a planned arrival and a planned departure that make a connection, and that changing planes takes.
EARLIEST, LATEST, CHANGE = 45, 240, 45
DAY = 1440
# Minutes beyond this are no dates.
FAR = 1 << 52


def planned_times(flights: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Each distinct flight with its planned departure and arrival, in minutes since 1970.

    Cancelled flights and those without a valid departure time are left out.
    """
    hour, minute = F.floor(F.col("crs_dep_time") / 100), F.col("crs_dep_time") % 100
    valid = F.col("crs_dep_time").between(0, 2359) & (minute < 60) & ~F.coalesce("cancelled", F.lit(False))
    departs = F.unix_date("flight_date").cast("long") * DAY + hour * 60 + minute
    number = lambda c: F.when(~F.isnan(c), F.col(c))
    return gather_repeats(flights, rows_per_task).dropDuplicates().where(valid).select(
        "origin",
        "dest",
        _month().alias("month"),
        departs.alias("departs"),
        (departs + number("crs_elapsed_time")).alias("arrives"),
        number("dep_delay").alias("dep_delay"),
        number("arr_delay").alias("arr_delay"),
    )


def _met_and_missed(moves: pd.DataFrame) -> pd.DataFrame:
    """Connections and missed ones per airport and month, among the arrivals and departures of some airports' days."""
    airport = pd.factorize(moves["airport"])[0].astype("int64")
    begin = moves["first"].min()
    width = moves["last"].max() - begin + 1
    first, last = (airport * width + (moves[c] - begin).to_numpy() for c in ("first", "last"))
    moment, leaves = moves["moment"].to_numpy(), moves["departing"].to_numpy(dtype=bool)
    met, missed = points_in_ranges(first[leaves], moment[leaves], first[~leaves], last[~leaves], moment[~leaves])
    arrivals = moves.loc[~leaves, ["airport", "month"]].assign(connections=met, missed=missed)
    return arrivals.groupby(["airport", "month"], as_index=False).sum()


def connections(flights: DataFrame, rows_per_piece: int = ROWS_PER_TASK) -> DataFrame:
    """Planned connections per arriving flight's airport and month, and how many were missed.

    No pairs of flights are built: the departures that an arrival meets, and the
    earlier ones among them that it misses, are counted as points in ranges. So
    the work grows with the flights, however many of them meet at a hub. The
    days of all airports are dealt to pieces of about ``rows_per_piece`` flights.
    """
    timed = planned_times(flights, rows_per_piece)
    departure = F.when(
        F.col("dep_delay").isNotNull() & F.col("departs").isNotNull(),
        F.struct(
            F.col("origin").alias("airport"), F.lit(None).cast("string").alias("month"), F.lit(True).alias("departing"),
            F.col("departs").alias("first"), F.col("departs").alias("last"),
            (F.col("departs") + F.col("dep_delay")).alias("moment"),
        ),
    )
    arrival = F.when(
        F.col("arr_delay").isNotNull() & (F.abs("arrives") < FAR),
        F.struct(
            F.col("dest").alias("airport"), "month", F.lit(False).alias("departing"),
            F.ceil(F.col("arrives") + EARLIEST).alias("first"), F.floor(F.col("arrives") + LATEST).alias("last"),
            (F.col("arrives") + F.col("arr_delay") + CHANGE).alias("moment"),
        ),
    )
    moves = timed.select(F.explode(F.array(departure, arrival)).alias("m")).where("m IS NOT NULL").select("m.*")
    # Connections after midnight are counted with the next day's departures.
    day = lambda minute: F.floor(F.col(minute) / DAY)
    placed = moves.where("airport IS NOT NULL").withColumn("day", F.explode(F.sequence(day("first"), day("last"))))
    pieces = max(1, ceil(flights.count() / rows_per_piece))
    dealt = placed.select(
        F.pmod(F.xxhash64("airport", "day"), F.lit(pieces)).alias("piece"),
        "airport",
        "month",
        "departing",
        F.greatest("first", F.col("day") * DAY).alias("first"),
        F.least("last", F.col("day") * DAY + DAY - 1).alias("last"),
        "moment",
    )
    counted = dealt.groupBy("piece").applyInPandas(_met_and_missed, "airport string, month string, connections long, missed long")
    totals = counted.groupBy("airport", "month").agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed"))
    return totals.where("connections > 0")


def missed_connections(spark: SparkSession, base: str) -> DataFrame:
    """Per airport and month: planned onward connections, and those that delays broke."""
    return connections(_flights(spark, base))


MISSED_CONNECTIONS_SQL = """
WITH f AS (
  SELECT origin, dest, strftime(flight_date, '%Y-%m') AS month,
         epoch(flight_date::TIMESTAMP) / 60 + crs_dep_time // 100 * 60 + crs_dep_time % 100 AS departs,
         CASE WHEN NOT isnan(crs_elapsed_time) THEN crs_elapsed_time END AS lasts,
         CASE WHEN NOT isnan(dep_delay) THEN dep_delay END AS dep_delay,
         CASE WHEN NOT isnan(arr_delay) THEN arr_delay END AS arr_delay
  FROM (SELECT DISTINCT * FROM flights)
  WHERE NOT COALESCE(cancelled, FALSE) AND crs_dep_time BETWEEN 0 AND 2359 AND crs_dep_time % 100 < 60
)
SELECT a.dest AS airport, a.month, count(*) AS connections,
       count(*) FILTER (WHERE d.departs + d.dep_delay - (a.departs + a.lasts + a.arr_delay) < 45) AS missed
FROM f a JOIN f d ON d.origin = a.dest AND d.departs - (a.departs + a.lasts) BETWEEN 45 AND 240
WHERE a.arr_delay IS NOT NULL AND d.dep_delay IS NOT NULL
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- scans


def flights_full_scan_count(spark: SparkSession, base: str) -> DataFrame:
    """Evaluate every column of every row through a discarding sink; report the rows."""
    rows = drain(_flights(spark, base))
    return spark.createDataFrame([(rows,)], "row_count bigint")


FLIGHTS_FULL_SCAN_COUNT_SQL = "SELECT count(*) AS row_count FROM flights"


def flights_scan_profile(spark: SparkSession, base: str) -> DataFrame:
    """Bytes, input splits and rows of each file read for flights."""
    return scan_profile(_flights(spark, base))


# ---------------------------------------------------------------- numbering and calendar

ROW_ORDER = ["flight_date", "carrier", "flight_number", "origin", "crs_dep_time"]
NUMBERED_COLUMNS = [
    "flight_date", "carrier", "flight_number", "origin", "dest", "crs_dep_time", "dep_delay",
    "arr_delay", "cancelled", "airline", "tail_number", "dep_time", "arr_time",
    "cancellation_code", "diverted", "crs_elapsed_time", "air_time", "distance",
]


def flights_row_number(spark: SparkSession, base: str) -> DataFrame:
    """Number all flights 1..N in one global order, without a single-partition step."""
    flights = _flights(spark, base)
    order = ROW_ORDER + [c for c in flights.columns if c not in ROW_ORDER]
    numbered = global_row_number(flights, [F.col(c).asc_nulls_first() for c in order])
    return numbered.select("row_number", *NUMBERED_COLUMNS)


def _flights_row_number_sql() -> str:
    cols = ["flight_date", "airline", "carrier", "flight_number", "tail_number", "origin", "dest",
            "crs_dep_time", "dep_time", "dep_delay", "arr_time", "arr_delay", "cancelled",
            "cancellation_code", "diverted", "crs_elapsed_time", "air_time", "distance"]
    order = ROW_ORDER + [c for c in cols if c not in ROW_ORDER]
    by = ", ".join(f"{c} ASC NULLS FIRST" for c in order)
    return f"SELECT row_number() OVER (ORDER BY {by}) AS row_number, {', '.join(NUMBERED_COLUMNS)} FROM flights"


FLIGHTS_ROW_NUMBER_SQL = _flights_row_number_sql()


def flights_date_bounds(flights: DataFrame) -> tuple[Column, Column]:
    """First and last flight date as scalar subqueries."""
    return (
        flights.select(F.min("flight_date")).scalar(),
        flights.select(F.max("flight_date")).scalar(),
    )


def calendar_days_between(spark: SparkSession, base: str) -> DataFrame:
    """Every date from the first to the last flight date, inclusive."""
    flights = _flights(spark, base)
    bounds = flights.agg(F.min("flight_date").alias("lo"), F.max("flight_date").alias("hi"))
    return bounds.select(F.explode(days_between(F.col("lo"), F.col("hi"))).alias("date"))


CALENDAR_DAYS_BETWEEN_SQL = """
SELECT unnest(range(min(flight_date)::TIMESTAMP, max(flight_date)::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS date
FROM flights
"""


def airport_daily_departures(spark: SparkSession, base: str) -> DataFrame:
    """Departures per origin airport and day, days without departures as zero.

    The airport-by-day spine is generated per airport from the date bounds
    (an ``explode``, not a cross join), then the daily counts are joined on.
    """
    flights = _flights(spark, base)
    lo, hi = flights_date_bounds(flights)
    airports = flights.select("origin").distinct()
    spine = airports.select("origin", F.explode(days_between(lo, hi)).alias("date"))
    daily = flights.groupBy("origin", F.col("flight_date").alias("date")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    joined = spine.join(daily, ["origin", "date"], "left")
    return joined.select("origin", "date", F.coalesce("_n", F.lit(0)).cast("bigint").alias("departures"))


AIRPORT_DAILY_DEPARTURES_SQL = """
WITH days AS (SELECT unnest(range(min(flight_date)::TIMESTAMP, max(flight_date)::TIMESTAMP + INTERVAL 1 DAY,
                                  INTERVAL 1 DAY))::DATE AS date FROM flights),
airports AS (SELECT DISTINCT origin FROM flights),
daily AS (SELECT origin, flight_date AS date, count(*) AS n FROM flights GROUP BY ALL)
SELECT a.origin, d.date, COALESCE(daily.n, 0)::BIGINT AS departures
FROM airports a CROSS JOIN days d LEFT JOIN daily ON daily.origin = a.origin AND daily.date = d.date
"""


# ---------------------------------------------------------------- reports


def carrier_delay_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per carrier: flights, cancellations, mean departure and arrival delay."""
    flights = _flights(spark, base)
    return flights.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("cancelled")).alias("cancelled"),
        F.avg(counted("dep_delay")).alias("avg_dep_delay"),
        F.avg(counted("arr_delay")).alias("avg_arr_delay"),
    )


CARRIER_DELAY_SUMMARY_SQL = """
SELECT carrier, count(*) AS flights, count(*) FILTER (WHERE cancelled) AS cancelled,
       avg(dep_delay) FILTER (WHERE NOT cancelled) AS avg_dep_delay,
       avg(arr_delay) FILTER (WHERE NOT cancelled) AS avg_arr_delay
FROM flights GROUP BY carrier
"""


def carrier_monthly_delay_change(spark: SparkSession, base: str) -> DataFrame:
    """Month-over-month change of each carrier's mean departure delay.

    The window runs over the carrier-by-month aggregate, a few hundred rows
    per carrier at most, never over the flights themselves.
    """
    flights = _flights(spark, base)
    monthly = flights.groupBy("carrier", _month().alias("month")).agg(
        F.avg(counted("dep_delay")).alias("avg_dep_delay")
    )
    prev = F.lag("avg_dep_delay").over(Window.partitionBy("carrier").orderBy("month"))
    with_prev = monthly.withColumn("prev_avg", prev)
    return with_prev.withColumn("pct_change", pct_change(F.col("avg_dep_delay"), F.col("prev_avg")))


CARRIER_MONTHLY_DELAY_CHANGE_SQL = """
SELECT carrier, month, avg_dep_delay, prev_avg,
       CASE WHEN prev_avg IS NULL OR avg_dep_delay IS NULL OR prev_avg = 0 THEN NULL
            ELSE (avg_dep_delay - prev_avg) / prev_avg END AS pct_change
FROM (SELECT *, lag(avg_dep_delay) OVER (PARTITION BY carrier ORDER BY month) AS prev_avg
      FROM (SELECT carrier, strftime(flight_date, '%Y-%m') AS month,
                   avg(dep_delay) FILTER (WHERE NOT cancelled) AS avg_dep_delay
            FROM flights GROUP BY ALL))
"""


def route_traffic_rank(spark: SparkSession, base: str) -> DataFrame:
    """Destinations of each origin ranked by flights, busiest first (dense rank)."""
    flights = _flights(spark, base)
    routes = flights.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("flights"))
    rank = F.dense_rank().over(Window.partitionBy("origin").orderBy(F.col("flights").desc()))
    return routes.withColumn("route_rank", rank)


ROUTE_TRAFFIC_RANK_SQL = """
SELECT origin, dest, flights,
       (dense_rank() OVER (PARTITION BY origin ORDER BY flights DESC))::INT AS route_rank
FROM (SELECT origin, dest, count(*) AS flights FROM flights GROUP BY ALL)
"""


def carrier_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Each spelling of the airline name under a carrier code, with the spelling count."""
    flights = _flights(spark, base)
    names = flights.groupBy("carrier", "airline").agg(F.count(F.lit(1)).alias("row_count"))
    variants = F.count(F.lit(1)).over(Window.partitionBy("carrier"))
    return names.withColumn("variants", variants.cast("bigint"))


CARRIER_NAME_VARIANTS_SQL = """
SELECT carrier, airline, row_count, count(*) OVER (PARTITION BY carrier) AS variants
FROM (SELECT carrier, airline, count(*) AS row_count FROM flights GROUP BY ALL)
"""


def delay_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 95th percentile of departure delay per carrier."""
    flights = _flights(spark, base)
    q = F.percentile_approx(counted("dep_delay"), [0.5, 0.95], QUANTILE_ACCURACY)
    per = flights.groupBy("carrier").agg(q.alias("_q"))
    return per.select(
        "carrier",
        F.col("_q")[0].cast("double").alias("p50_dep_delay"),
        F.col("_q")[1].cast("double").alias("p95_dep_delay"),
    )


def routes_per_carrier_approx(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimate of the distinct (origin, dest) routes per carrier."""
    flights = _flights(spark, base)
    route = F.concat_ws("\u0000", "origin", "dest")
    return flights.groupBy("carrier").agg(
        F.approx_count_distinct(route, rsd=ROUTES_RSD).cast("bigint").alias("routes")
    )


def busiest_origin(flights: DataFrame) -> Column:
    """The origin with the most rows (ties: smallest code), as a scalar subquery."""
    per_origin = flights.groupBy("origin").agg(F.count(F.lit(1)).alias("_n"))
    return per_origin.orderBy(F.col("_n").desc(), F.col("origin").asc()).limit(1).select("origin").scalar()


def hub_share_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Share of each month's departures leaving from the busiest airport."""
    flights = _flights(spark, base)
    hub = busiest_origin(flights)
    monthly = flights.groupBy(_month().alias("month")).agg(
        F.count_if(F.col("origin") == hub).alias("hub_departures"),
        F.count(F.lit(1)).alias("departures"),
    )
    return monthly.select(
        "month",
        hub.alias("hub"),
        "hub_departures",
        "departures",
        (F.col("hub_departures") / F.col("departures")).alias("share"),
    )


HUB_SHARE_BY_MONTH_SQL = """
WITH hub AS (SELECT origin FROM flights GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1)
SELECT strftime(flight_date, '%Y-%m') AS month, (SELECT origin FROM hub) AS hub,
       count(*) FILTER (WHERE origin = (SELECT origin FROM hub)) AS hub_departures,
       count(*) AS departures,
       (count(*) FILTER (WHERE origin = (SELECT origin FROM hub)))::DOUBLE / count(*) AS share
FROM flights GROUP BY 1
"""


# ---------------------------------------------------------------- delimited files

# The flights table's column types, which an ingested file is cast to.
FLIGHTS_DDL = (
    "flight_date DATE, airline STRING, carrier STRING, flight_number INT, tail_number STRING, "
    "origin STRING, dest STRING, crs_dep_time INT, dep_time INT, dep_delay DOUBLE, arr_time INT, "
    "arr_delay DOUBLE, cancelled BOOLEAN, cancellation_code STRING, diverted BOOLEAN, "
    "crs_elapsed_time DOUBLE, air_time DOUBLE, distance DOUBLE"
)
# Input split caps compared when sizing scans of a large delimited file, in MiB:
# the stock default and three hand-picked alternatives.
SPLIT_CAPS_MIB = (128, 384, 160, 178)


def flights_schema() -> T.StructType:
    return T.StructType.fromDDL(FLIGHTS_DDL)


def ingest_flights_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a flights CSV with a header and inferred types, cast to the flights schema.

    Every row and column is evaluated once through the discarding sink (a
    full scan, as the timing harness needs); the conformed frame is returned.
    """
    inferred = csv.infer_schema(spark, path)
    rows = csv.conform(csv.read_csv(spark, path, inferred), flights_schema())
    drain(rows)
    return rows


def split_scan_report(
    spark: SparkSession, path: str, caps_mib: tuple[int, ...] = SPLIT_CAPS_MIB
) -> DataFrame:
    """Scan the CSV under ``path`` once per split cap; report partitions, rows and seconds.

    Schema inference runs once, before and apart from the timed scans. Each
    scan runs inside its own scoped cap, so the setting is restored after it.
    """
    inferred = csv.infer_schema(spark, path)
    report = []
    for cap in caps_mib:
        with csv.split_size(spark, cap * csv.MIB):
            scan = csv.conform(csv.read_csv(spark, path, inferred), flights_schema())
            partitions = csv.scan_partitions(scan)
            started = time.perf_counter()
            rows = drain(scan)
            seconds = time.perf_counter() - started
        report.append((cap, partitions, rows, seconds))
    schema = "split_cap_mib int, partitions int, row_count bigint, seconds double"
    return spark.createDataFrame(report, schema)
