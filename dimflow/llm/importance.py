"""Draw documents that resemble a target corpus, by hashed n-gram importance weights.

A text's words are runs of ASCII letters and digits and of all non-ASCII
characters, A-Z lower-cased. Its features are all runs of one to three
consecutive words, hashed into buckets. A bucket's gain compares how common it
is in the target texts and in the documents; a document's weight is the sum of
its features' gains. Gumbel noise on top of the weights makes taking the
highest scores a weighted draw without replacement.

Most lines of a crawled corpus are repeats, so no line is worked on twice in a
chunk of texts: texts are cut at their newlines, the features of the different
lines are computed once and multiplied by the lines' occurrences, and only the
n-grams that cross from one line into the next are added text by text. Chunks
are settled where they are read, which needs no shuffle of texts or lines.

Odd input: null and blank texts have no features and weight 0. A document
without an id gets a weight, but no score, and is never drawn. Repeated rows
are drawn like any others. Extra columns are ignored, and an empty table gives
an empty result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.words import as_strings, chunked, ranges, split_words
from dimflow.operators.windows import global_row_number
from dimflow.session import ensure_checkpoint_dir
from dimflow.sources.tables import read_table

BUCKETS = 10_000

# Every byte as it counts in a word; ASCII characters that belong to none are spaces.
_PLAIN = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()], np.uint8)


# ---------------------------------------------------------------- checksums of joined words


def _next_byte(crc: np.ndarray) -> np.ndarray:
    """The CRC-32 remainders after one more zero byte."""
    for _ in range(8):
        crc = (crc >> np.uint32(1)) ^ (crc & np.uint32(1)) * np.uint32(0xEDB88320)
    return crc


def _looked_up(table: np.ndarray, crc: np.ndarray, start: np.ndarray | int = 0) -> np.ndarray:
    found = table[start + (crc & np.uint32(255))]
    for lane in (1, 2, 3):
        found ^= table[start + 256 * lane + ((crc >> np.uint32(8 * lane)) & np.uint32(255))]
    return found


def _shift_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """Lookup tables that move a CRC past 0 to 255 bytes, and past 256, 512, 1024... bytes."""
    lanes = (np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]).ravel()
    short = [lanes]
    for _ in range(256):
        short.append(_next_byte(short[-1]))
    far = [short.pop()]
    while len(far) < 23:  # enough for the longest string that Arrow holds
        far.append(_looked_up(far[-1], far[-1]))
    return np.concatenate(short), far


_SHORT, _FAR = _shift_tables()


def joined_crc(first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 of two joined byte strings from the CRC-32 of each and the size of the second."""
    moved = _looked_up(_SHORT, first, (size & 255) << 10)
    for power, table in enumerate(_FAR):
        if not (size >> (8 + power)).any():
            break
        at = np.flatnonzero(size >> (8 + power) & 1)
        moved[at] = _looked_up(table, moved[at])
    return moved ^ second


# ---------------------------------------------------------------- features


@dataclass
class LineFeatures:
    """Buckets of all features of some texts, those inside lines held once per different line."""

    n_words: np.ndarray  # per text
    line: np.ndarray  # per occurrence of a line: which of the different lines it is
    line_text: np.ndarray  # per occurrence of a line: its text
    inner: np.ndarray  # buckets of the features of the different lines
    inner_line: np.ndarray
    crossing: np.ndarray  # buckets of the features that span several lines
    crossing_text: np.ndarray

    def bucket_counts(self) -> np.ndarray:
        """How many features of all texts fall into each bucket."""
        times = np.bincount(self.line, minlength=int(self.inner_line.max(initial=-1)) + 1)
        inside = np.bincount(self.inner, times[self.inner_line], BUCKETS)
        return inside.astype(np.int64) + np.bincount(self.crossing, minlength=BUCKETS)

    def sums(self, gains: np.ndarray) -> np.ndarray:
        """Per text, the sum of ``gains`` over the buckets of its features."""
        n_lines = int(self.line.max(initial=-1)) + 1
        by_line = np.bincount(self.inner_line, gains[self.inner], n_lines)
        total = np.bincount(self.line_text, by_line[self.line], len(self.n_words))
        total = total + np.bincount(self.crossing_text, gains[self.crossing], len(self.n_words))
        return total.astype(np.int64)

    @property
    def n_features(self) -> np.ndarray:
        return sum(np.maximum(self.n_words - shorter, 0) for shorter in (0, 1, 2))


def _plain(texts: pa.Array) -> pa.Array:
    """``texts`` with A-Z in lower case and a space for every character that is part of no word."""
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(_PLAIN[data]))


def line_features(texts: pa.Array) -> LineFeatures:
    """The features of ``texts`` (null ones count as empty)."""
    lists = pc.split_pattern(as_strings(texts), "\n")
    lines_per_text = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    encoded = lists.flatten().dictionary_encode()
    line = encoded.indices.to_numpy(zero_copy_only=False)
    line_text = np.repeat(np.arange(len(texts)), lines_per_text)

    words = split_words(_plain(encoded.dictionary))
    raw = [word.encode() for word in words.vocabulary.to_pylist()]
    alone = np.array([zlib.crc32(word) for word in raw], np.uint32)
    after_space = zlib.crc32(b" ")
    spaced = np.array([zlib.crc32(word, after_space) for word in raw], np.uint32)
    size = np.array([len(word) + 1 for word in raw], np.int64)

    def runs(codes: np.ndarray) -> list[np.ndarray]:
        """Checksums of the runs of one, two and three words that start at each word."""
        found = [alone[codes]]
        for longer in (1, 2):
            last = codes[longer:]
            found.append(joined_crc(found[-1][: len(last)], spaced[last], size[last]))
        return found

    owners = words.owners
    inner = [(crc, owners[: len(crc)], owners[n:]) for n, crc in enumerate(runs(words.codes))]
    held = [first == last for _, first, last in inner]

    # A run that crosses lines takes at most two words from either end of a line.
    begin, end = words.offsets[:-1][line], words.offsets[1:][line]
    head, tail = np.minimum(begin + 2, end), np.maximum(end - 2, np.minimum(begin + 2, end))
    edges = np.stack([begin, tail], 1).ravel(), np.stack([head, end], 1).ravel()
    place = np.repeat(np.arange(len(line)), (head - begin) + (end - tail))
    text = line_text[place]
    outer = [
        (crc, text[: len(crc)], (text[: len(crc)] == text[n:]) & (place[: len(crc)] != place[n:]))
        for n, crc in enumerate(runs(words.codes[ranges(*edges)]))
    ]
    return LineFeatures(
        n_words=np.bincount(line_text, words.counts[line], len(texts)).astype(np.int64),
        line=line,
        line_text=line_text,
        inner=np.concatenate([crc[kept] for (crc, _, _), kept in zip(inner, held)]) % BUCKETS,
        inner_line=np.concatenate([first[kept] for (_, first, _), kept in zip(inner, held)]),
        crossing=np.concatenate([crc[kept] for crc, _, kept in outer]) % BUCKETS,
        crossing_text=np.concatenate([own[kept] for _, own, kept in outer]),
    )


# ---------------------------------------------------------------- weights and the draw


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in chunked(batches):
        total += line_features(batch.column("text")).bucket_counts()
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features per bucket over the whole column ``text``; one number per bucket reaches the Spark driver."""
    counted = texts.select("text").mapInArrow(_counted, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of how much more common it is in the target, rounded down."""
    n_source, n_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = [(t + 1) * n_source / ((s + 1) * n_target) for s, t in zip(source.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weighted_documents(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunked(batches):
            found = line_features(batch.column("text"))
            columns = [pa.array(c, pa.int64()) for c in (found.n_words, found.n_features, found.sums(gains))]
            ids = batch.column("doc_id").cast(pa.int64())
            yield pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", "n_words", "n_features", "weight"])

    return documents.select("doc_id", "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long"
    )


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """1000 times a standard Gumbel value, rounded down, drawn from a hash of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(2.0**32)))).cast("long")


def resampled(
    documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42
) -> DataFrame:
    """Every document's ``n_features``, ``weight``, ``score`` and, if it is drawn, its ``rank``.

    Of the documents with at least ``least_words`` words, ``percent`` percent
    are drawn: the highest scores, ties to the smaller id.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    scored = weighted_documents(documents, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    allowed = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    scored = scored.withColumn("allowed", allowed).checkpoint()
    drawn = scored.where("allowed").count() * percent // 100
    ordered = global_row_number(scored, [F.desc("allowed"), F.desc("score"), F.asc("doc_id")], "place")
    rank = F.when(F.col("allowed") & (F.col("place") <= drawn), F.col("place"))
    return ordered.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))


def drawn_documents(documents: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``documents`` that :func:`resampled` draws, whole."""
    drawn = resampled(documents, target, **options).where(F.col("rank").isNotNull())
    return documents.join(drawn.select("doc_id").distinct(), "doc_id", "left_semi")


def resampled_towards_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """All documents with their weights, and the ranks of the twentieth drawn to resemble ``benchmark``."""
    return resampled(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
