"""Removal of passages that occur earlier in the corpus, by seed and extend.

A window is 20 consecutive words of one document. A word is removed if some
window that covers it also starts earlier: in a document with a smaller id, or
further up in the same one.

1. Seeds: in every window one of its 8-word runs is the anchor, the one with
   the smallest hash (winnowing). Equal windows have equal anchors.
2. Occurrences of an anchor meet by a shuffle on the anchor. Each brings short
   fingerprints of all windows around it, so a match is extended to both sides
   of the anchor without fetching the texts again.
3. Windows that match an earlier occurrence are merged into maximal repeats
   and cut out of the texts.

Before the shuffle each chunk keeps only its first occurrence of every window,
so a passage that a third of all documents share sends one row per chunk.

Null and blank texts have nothing to remove. Rows without an id have no place
in the order: they stay as they are and never count as earlier text. Other ids
should be unique: rows that share an id count as one place, never as repeats of
each other, and lose the same word positions. Extra columns stay as they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.words import chunked, distinct, inside_one_text, mixed, ranges, split_words, window_hashes, word_hashes
from dimflow.sources.tables import read_table

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
_PRINT_BYTES = 6
_RUN = np.dtype([("doc_id", "<i8"), ("start", "<i8"), ("length", "<i4"), ("anchor", "<u8")])


def later_occurrences(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows have an equal one that starts earlier, and which stand for their kind.

    Of equal windows the earliest stands for all; a window that occurs once
    stands for itself.
    """
    later, stands = np.zeros(len(keys), bool), np.ones(len(keys), bool)
    ordered = np.sort(keys)
    twice = distinct(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return later, stands
    at = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys)
    at = at[np.lexsort((starts[at], docs[at], keys[at]))]
    fresh = np.concatenate([[True], keys[at][1:] != keys[at][:-1]])
    first = at[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
    later[at] = (docs[at] != docs[first]) | (starts[at] != starts[first])
    stands[at] = fresh
    return later, stands


def _runs(docs: np.ndarray, starts: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge neighbouring windows of one document and anchor; also where each run begins."""
    if not len(docs):
        return np.empty(0, _RUN), np.empty(0, np.int64)
    fresh = (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + 1) | (anchors[1:] != anchors[:-1])
    begin = np.concatenate([[0], np.flatnonzero(fresh) + 1])
    runs = np.empty(len(begin), _RUN)
    runs["doc_id"], runs["start"], runs["anchor"] = docs[begin], starts[begin], anchors[begin]
    runs["length"] = np.diff(np.append(begin, len(docs)))
    return runs, begin


def _least_of(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    span = 1
    while 2 * span <= size:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (size - span)], values[size - span :]) if size > span else values


def _seeds(buckets: int):
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunked(batches):
            words = split_words(batch.column("text"))
            at = inside_one_text(words.offsets, WINDOW_WORDS)
            if not len(at):
                continue
            hashes = word_hashes(words.vocabulary)[words.codes]
            prints = window_hashes(hashes, WINDOW_WORDS)[at]
            anchors = window_hashes(hashes, ANCHOR_WORDS)
            anchors = _least_of(anchors, WINDOW_WORDS - ANCHOR_WORDS + 1)[at] | np.uint64(1)
            owners = words.owners[at]
            docs = batch.column("doc_id").cast(pa.int64()).to_numpy()[owners]
            starts = at - words.offsets[owners]
            later, stands = later_occurrences(prints, docs, starts)
            # Known repeats travel without fingerprints, under the anchor 0.
            known, _ = _runs(docs[later], starts[later], np.zeros(int(later.sum()), np.uint64))
            asked, begin = _runs(docs[stands], starts[stands], anchors[stands])
            bucket = np.concatenate([mixed(known["doc_id"].view(np.uint64) if len(known) else np.empty(0, np.uint64)), mixed(asked["anchor"])])
            bucket = (bucket % np.uint64(buckets)).astype(np.int64)
            runs = np.concatenate([known, asked])
            begin = np.concatenate([np.zeros(len(known), np.int64), begin])
            order = np.argsort(bucket, kind="stable")
            runs, begin, bucket = runs[order], begin[order], bucket[order]
            sizes = np.where(runs["anchor"] > 0, runs["length"], 0)
            body = prints[stands][ranges(begin, begin + sizes)].view(np.uint8).reshape(-1, 8)[:, :_PRINT_BYTES].tobytes()
            ends = np.concatenate([[0], np.cumsum(sizes)]) * _PRINT_BYTES
            cuts = np.concatenate([[0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, [len(bucket)]])
            pairs = list(zip(cuts[:-1], cuts[1:]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(bucket[cuts[:-1]], pa.int64()),
                    pa.array([runs[a:b].tobytes() for a, b in pairs], pa.binary()),
                    pa.array([body[ends[a] : ends[b]] for a, b in pairs], pa.binary()),
                ],
                names=["bucket", "runs", "prints"],
            )

    return seeds


def _extend(table: pa.Table) -> pa.Table:
    """Match all occurrences of the anchors of one bucket; return the repeats as runs of windows."""
    runs = np.concatenate([np.frombuffer(r.as_py(), _RUN) for r in table.column("runs")])
    body = np.frombuffer(b"".join(p.as_py() for p in table.column("prints")), np.uint8)
    prints = np.zeros((len(body) // _PRINT_BYTES, 8), np.uint8)
    prints[:, :_PRINT_BYTES] = body.reshape(-1, _PRINT_BYTES)
    known, asked = runs[runs["anchor"] == 0], runs[runs["anchor"] > 0]
    sizes = asked["length"].astype(np.int64)
    keys = mixed(prints.reshape(-1).view(np.uint64) ^ np.repeat(mixed(asked["anchor"]), sizes))
    docs = np.repeat(asked["doc_id"], sizes)
    starts = ranges(asked["start"], asked["start"] + sizes)
    later, _ = later_occurrences(keys, docs, starts)
    found, _ = _runs(docs[later], starts[later], np.zeros(int(later.sum()), np.uint64))
    found = np.concatenate([known, found])
    return pa.table({"doc_id": found["doc_id"], "start": found["start"], "length": found["length"].astype(np.int64)})


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Runs of windows that also start earlier: ``doc_id``, first ``start`` and ``length``."""
    buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    seeds = placed.mapInArrow(_seeds(buckets), "bucket long, runs binary, prints binary")
    return seeds.groupBy("bucket").applyInArrow(_extend, "doc_id long, start long, length long")


def cut_words(text: bytes, removed: np.ndarray) -> bytes:
    """``text`` without the marked words; what is left keeps its own white space."""
    parts = re.split(rb"([\x20\x09-\x0D]+)", text)
    lead = 0 if parts[0] else 2  # white space before the first word leaves an empty part
    kept, before = [], parts[1] if lead else b""
    for place, gone in enumerate(removed):
        if not gone:
            kept += [before if kept or lead else b"", parts[lead + 2 * place]]
        after = lead + 2 * place + 1
        before = parts[after] if after < len(parts) else b""
        if gone and kept and b"\n" in before and b"\n" not in kept[-1]:
            before = b"\n"
    return b"".join(kept)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunked(batches):
        n_words, n_removed, texts = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            text, spans = text.as_py(), spans.as_py()
            raw = (text or "").encode()
            count = len(raw.split())
            gone = 0
            if spans:
                edges = np.zeros(count + 1, np.int64)
                for span in spans:
                    edges[min(span["start"], count)] += 1
                    edges[min(span["start"] + span["length"] + WINDOW_WORDS - 1, count)] -= 1
                removed = np.cumsum(edges)[:count] > 0
                gone = int(removed.sum())
                text = cut_words(raw, removed).decode() if gone else text
            n_words.append(count)
            n_removed.append(gone)
            texts.append(text)
        columns = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), *columns], names=["row", "n_words", "n_removed", "kept_text"]
        )


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with ``text`` freed of repeated passages, plus ``n_words`` and ``n_removed``."""
    spans = repeated_spans(documents).groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    spans = spans.withColumnRenamed("doc_id", "_place")
    others = [c for c in documents.columns if c not in ("text", "n_words", "n_removed")]
    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), "text", F.col("doc_id").alias("_place"))
    rows = packed.join(spans, "_place", "left").select("row", "text", "spans")
    kind = rows.schema["row"].dataType.simpleString()
    cut = rows.mapInArrow(_cut, f"row {kind}, n_words long, n_removed long, kept_text string")
    order = [F.col("kept_text").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c in (*others, "text")]
    return cut.select(*order, "n_words", "n_removed")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        digests = [hashlib.sha256(b" ".join((t.as_py() or b"").split())).hexdigest() for t in texts]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in range(3)), pa.array(digests)],
            names=["doc_id", "n_words", "n_removed", "kept_sha256"],
        )


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Per document, how many words repeat earlier text and a digest of the words kept."""
    cut = without_repeats(read_table(spark, base, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", "text").mapInArrow(
        _digests, "doc_id long, n_words long, n_removed long, kept_sha256 string"
    )
