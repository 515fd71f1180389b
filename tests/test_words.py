"""Normalized words: Spark jobs against a plain-Python count over the same lines."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from dimflow.functions.text import normalized_words, space_tokens
from dimflow.plans import text
from dimflow.sources.tables import read_table


def python_words(line):
    """Reference normalization written directly from the rule."""
    words = []
    for piece in line.split():
        w = piece.lower()
        start, end = 0, len(w)
        while start < end and not w[start].isalnum():
            start += 1
        while end > start and not w[end - 1].isalnum():
            end -= 1
        if start < end:
            words.append(w[start:end])
    return words


def _reference_counts(spark, base):
    counts = Counter()
    for r in read_table(spark, base, "text_lines").select("line").collect():
        if r.line is not None:
            counts.update(python_words(r.line))
    return counts


def test_word_count_normalized(spark, medium):
    expected = _reference_counts(spark, medium)
    got = {r.word: r.occurrences for r in text.word_count_normalized(spark, medium).collect()}
    assert got == dict(expected)


def test_top_words(spark, medium):
    expected = sorted(_reference_counts(spark, medium).items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
    got = [(r.place, r.word, r.occurrences) for r in text.top_words(spark, medium).orderBy("place").collect()]
    assert got == [(i + 1, w, n) for i, (w, n) in enumerate(expected)]


def test_distinct_words_within_five_percent(spark, medium):
    exact = len(_reference_counts(spark, medium))
    est = text.distinct_words_approx(spark, medium).first().distinct_words
    assert abs(est - exact) <= 0.05 * exact


def test_edge_lines(spark):
    # Made-up lines covering spacing, case, punctuation and Unicode edges.
    lines = [
        ("  Hello,  world\t",),
        ("",),
        (None,),
        ("Alice’s   ROAD road. ...",),
        ("café --- 中文 x",),
    ]
    df = spark.createDataFrame(lines, "line string")
    rows = df.select(space_tokens(F.col("line")).alias("t"), normalized_words(F.col("line")).alias("w")).collect()
    assert rows[0].t == ["", "", "Hello,", "", "world\t"]
    assert rows[0].w == ["hello", "world"]
    assert rows[1].t == [""] and rows[1].w == []
    assert rows[2].t is None and rows[2].w == []
    assert rows[3].w == ["alice’s", "road", "road"]
    assert rows[4].w == ["café", "中文", "x"]
    for (line,), row in zip(lines, rows):
        if line is not None:
            assert row.w == python_words(line)
