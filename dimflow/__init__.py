"""dimflow: warehouse table maintenance and analytics on Spark.

The package keeps dimension and fact tables current on plain Parquet
(keyed merges, change feeds, slowly changing dimensions of types 0 to 3),
and runs the analytics that sit next to them: window rankings, higher-order
array and map transformations, keyed aggregation, row expansion, calendar
spines and large delimited-file ingestion.

Every operator is a function from DataFrames to a DataFrame built with the
public DataFrame API, so Catalyst plans it and Spark executes it.

Layout:
    sources    reading and publishing tables, CSV ingestion, scan profiling
    operators  merges, SCD types, change feeds, windows, keyed aggregation
    functions  Column-level helpers (tokenizers, guarded ranges, calendars)
    plans      ready-to-run jobs over the warehouse tables, one per report
    streaming  Structured Streaming versions of the change-feed jobs
"""

__version__ = "0.1.0"
