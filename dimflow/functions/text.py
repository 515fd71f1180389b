"""Tokenizers as Column expressions, evaluated in the JVM.

Two notions of a token are used:

* **space tokens** - the pieces between single U+0020 spaces. Every space
  cuts, so repeated, leading or trailing spaces give empty tokens, and tabs
  stay inside tokens. An empty line is one empty token; NULL gives NULL.
* **normalized words** - maximal runs of non-whitespace (Unicode
  whitespace), lower-cased, with leading and trailing characters that are
  neither letters nor digits removed; words that end up empty are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware whitespace run, for splitting into words.
WHITESPACE_RUN = r"(?U)\s+"
# Leading or trailing characters that are neither letters nor digits.
EDGE_PUNCTUATION = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def space_tokens(line: Column) -> Column:
    """Array of the space-separated tokens of ``line``, empty tokens kept."""
    return F.split(line, " ", -1)


def normalized_words(line: Column) -> Column:
    """Array of the normalized words of ``line`` (empty for NULL)."""
    pieces = F.split(F.coalesce(line, F.lit("")), WHITESPACE_RUN, -1)
    cleaned = F.transform(pieces, lambda w: F.regexp_replace(F.lower(w), EDGE_PUNCTUATION, ""))
    return F.filter(cleaned, lambda w: w != "")
