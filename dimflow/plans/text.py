"""Text line jobs: tokenizing, word counts and token indexes.

Table ``text_lines`` (unique ``line_id``) holds NULL and empty lines,
repeated boilerplate, irregular spacing, mixed case, possessives with
U+2019, accented and CJK words and a few very long lines. Tokens and words
are defined in :mod:`dimflow.functions.text`.

Counting jobs explode tokens and aggregate with ``groupBy``; Spark combines
counts on the map side, so a very frequent token costs one row per map task
in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.functions.text import normalized_words, space_tokens
from dimflow.sources.tables import read_table

# Relative standard deviation asked of the distinct-word estimate; the
# estimate stays within 5 % of the exact count far more often than 95 % of runs.
DISTINCT_WORDS_RSD = 0.01


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "text_lines")


def _token_rows(spark: SparkSession, base: str) -> DataFrame:
    lines = _lines(spark, base)
    return lines.select("line_id", F.explode(space_tokens(F.col("line"))).alias("token"))


def _word_rows(spark: SparkSession, base: str) -> DataFrame:
    lines = _lines(spark, base)
    return lines.select(F.explode(normalized_words(F.col("line"))).alias("word"))


def line_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Each line's list of space-separated tokens."""
    return _lines(spark, base).select("line_id", space_tokens(F.col("line")).alias("tokens"))


LINE_TOKENS_SQL = """
SELECT line_id, string_split(line, ' ') AS tokens FROM text_lines
"""


def token_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per token with its 1-based position in the line."""
    lines = _lines(spark, base)
    exploded = lines.select("line_id", F.posexplode(space_tokens(F.col("line"))).alias("pos", "token"))
    return exploded.select("line_id", (F.col("pos") + 1).cast("int").alias("position"), "token")


TOKEN_ROWS_SQL = """
SELECT line_id, generate_subscripts(t, 1)::INT AS position, unnest(t) AS token
FROM (SELECT line_id, string_split(line, ' ') AS t FROM text_lines WHERE line IS NOT NULL)
"""


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every distinct space-separated token."""
    tokens = _token_rows(spark, base)
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))


WORD_COUNT_SQL = """
SELECT token, count(*) AS occurrences
FROM (SELECT unnest(string_split(line, ' ')) AS token FROM text_lines WHERE line IS NOT NULL)
GROUP BY token
"""


def token_totals(spark: SparkSession, base: str) -> DataFrame:
    """Number of lines and of space-separated tokens in the corpus."""
    lines = _lines(spark, base)
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.size(space_tokens(F.col("line")))), F.lit(0)).cast("bigint").alias("tokens"),
    )


TOKEN_TOTALS_SQL = """
SELECT count(*) AS lines, COALESCE(sum(len(string_split(line, ' '))), 0)::BIGINT AS tokens FROM text_lines
"""


def token_line_lists(spark: SparkSession, base: str) -> DataFrame:
    """For every token, the sorted ids of the lines it occurs in, once per occurrence."""
    tokens = _token_rows(spark, base)
    return tokens.groupBy("token").agg(F.sort_array(F.collect_list("line_id")).alias("line_ids"))


TOKEN_LINE_LISTS_SQL = """
SELECT token, list(line_id ORDER BY line_id) AS line_ids
FROM (SELECT line_id, unnest(string_split(line, ' ')) AS token FROM text_lines WHERE line IS NOT NULL)
GROUP BY token
"""


def token_pair_values(spark: SparkSession, base: str) -> DataFrame:
    """Each token occurrence as a ``(token, 1)`` pair, then 2 added to every value."""
    pairs = _token_rows(spark, base).select("token", F.lit(1).cast("bigint").alias("value"))
    return pairs.withColumn("value", F.col("value") + 2)


TOKEN_PAIR_VALUES_SQL = """
SELECT unnest(string_split(line, ' ')) AS token, 3::BIGINT AS value FROM text_lines WHERE line IS NOT NULL
"""


def lines_per_doc(spark: SparkSession, base: str) -> DataFrame:
    """Number of lines of each document, NULL and empty lines included."""
    return _lines(spark, base).groupBy("doc").agg(F.count(F.lit(1)).alias("lines"))


LINES_PER_DOC_SQL = """
SELECT doc, count(*) AS lines FROM text_lines GROUP BY doc
"""


def word_count_normalized(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every normalized word."""
    words = _word_rows(spark, base)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def top_words(spark: SparkSession, base: str, places: int = 20) -> DataFrame:
    """The ``places`` most frequent normalized words, ties broken by the word."""
    counts = word_count_normalized(spark, base)
    top = counts.orderBy(F.col("occurrences").desc(), F.col("word").asc()).limit(places)
    place = F.row_number().over(Window.orderBy(F.col("occurrences").desc(), F.col("word").asc()))
    return top.select(place.cast("int").alias("place"), "word", "occurrences")


def distinct_words_approx(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct normalized words."""
    words = _word_rows(spark, base)
    return words.agg(F.approx_count_distinct("word", rsd=DISTINCT_WORDS_RSD).cast("bigint").alias("distinct_words"))


# Normalized words as DuckDB SQL. RE2's \s is ASCII only, so the Unicode
# White_Space set is written out: tab to carriage return, U+0085 and the
# separator categories (spaces, line and paragraph separators).
_WORDS_SQL = r"""
WITH pieces AS (
  SELECT unnest(regexp_split_to_array(line, '[\t\n\x0B\f\r\x{85}\p{Z}]+')) AS piece
  FROM text_lines WHERE line IS NOT NULL
),
words AS (
  SELECT regexp_replace(lower(piece), '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g') AS word FROM pieces
)"""

WORD_COUNT_NORMALIZED_SQL = _WORDS_SQL + """
SELECT word, count(*) AS occurrences FROM words WHERE word <> '' GROUP BY word
"""

TOP_WORDS_SQL = _WORDS_SQL + """
SELECT (row_number() OVER (ORDER BY occurrences DESC, word))::INT AS place, word, occurrences
FROM (SELECT word, count(*) AS occurrences FROM words WHERE word <> '' GROUP BY word)
ORDER BY occurrences DESC, word LIMIT 20
"""
