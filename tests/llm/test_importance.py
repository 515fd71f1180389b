"""The importance draw against a plain recount, feature by feature."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from dimflow.llm import importance
from tests.llm import corpus

SCHEMA = "doc_id long, text string, weight string, allowed int, place string"


def features(text: str | None) -> list[int]:
    """Buckets of all runs of one to three words."""
    plain = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return [zlib.crc32(run.encode()) % 10_000 for run in runs]


def expected(rows: list[tuple], target: list[str | None], percent: int) -> dict:
    seen, wanted = Counter(), Counter()
    for _, text in rows:
        seen.update(features(text))
    for text in target:
        wanted.update(features(text))
    n_seen, n_wanted = seen.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * n_seen / ((seen[b] + 1) * n_wanted)))
    out = {}
    for doc_id, text in rows:
        own = features(text)
        weight = sum(map(gain, own))
        drawn = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
        out[doc_id] = [len(own), weight, score, None]
    long_enough = [i for i, text in rows if len(features(text)) >= 3 * 20 - 3]
    best = sorted(long_enough, key=lambda i: (-out[i][2], i))[: percent * len(long_enough) // 100]
    for rank, doc_id in enumerate(best, 1):
        out[doc_id][3] = rank
    return {doc_id: tuple(values) for doc_id, values in out.items()}


# Made-up lines: repeated, blank, of one word, of separators only, and with non-ASCII words.
LINED = [
    "one\ntwo\nthree\nfour five\n\n \t\nsix",
    "same line here\nsame line here\nsame line here\n",
    "\n\nA-b_c\r\nÉa 中文 x1\x0bend\n!?\n",
    "a b c d e f\ng h\na b c d e f\ni",
    "a",
    "x" * 70_000 + " " + "é" * 200 + "\n" + "y" * 300 + " z",
]


@pytest.mark.parametrize("percent", [5, 40])
def test_weights_scores_and_ranks_equal_a_plain_recount(spark, percent):
    rows = [(7 * i % 101, text) for i, text in enumerate([*corpus.texts(), *LINED])]
    target = [*corpus.texts()[:3], None, "", "same line here"]
    documents = spark.createDataFrame([(i, t, "w", i, None) for i, t in rows], SCHEMA).repartition(3)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    drawn = importance.resampled(documents, wanted, percent=percent).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in drawn} == expected(rows, target, percent)


def test_joined_checksums_at_every_size():
    sizes = [0, 1, 2, 255, 256, 257, 511, 70_000]
    parts = [bytes([65 + n % 26]) * size for n, size in enumerate(sizes)]
    first = np.array([zlib.crc32(b"left")] * len(parts), np.uint32)
    second = np.array([zlib.crc32(p) for p in parts], np.uint32)
    joined = importance.joined_crc(first, second, np.array(sizes))
    assert joined.tolist() == [zlib.crc32(b"left" + p) for p in parts]


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    text = " ".join(corpus.texts()[0].split()[:30])
    rows = [(None, text), (None, text), (5, text), (5, text), (6, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    target = documents.where("doc_id = 5")
    found = importance.resampled(documents, target, percent=50).collect()
    assert len(found) == 5
    assert all(r.score is None and r["rank"] is None for r in found if r.doc_id is None)
    assert sorted(r["rank"] for r in found if r["rank"]) == [1]
    assert importance.drawn_documents(documents, target, percent=50).collect() == [(5, text), (5, text)]
    assert importance.resampled(documents.limit(0), target).count() == 0
    assert importance.resampled(documents, target.limit(0)).count() == 5


def test_drawn_documents_resemble_the_target(spark):
    """Half the made-up texts speak of boats, the target only does."""
    boats = [f"the boat sails number{i} over the sea with wind and waves " * 4 for i in range(100)]
    bread = [f"the baker bakes number{i} loaves of bread in the hot oven " * 4 for i in range(100)]
    documents = spark.createDataFrame(list(enumerate(boats + bread)), "doc_id long, text string")
    drawn = importance.drawn_documents(documents, spark.createDataFrame([(b,) for b in boats[:5]], "text string"))
    assert [r.doc_id < 100 for r in drawn.collect()] == [True] * 10
