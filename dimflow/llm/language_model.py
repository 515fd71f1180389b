"""A bigram language model whose counts live in a log-frequency Bloom filter.

An n-gram that occurs c times is stored under its hash together with each of
the levels 1 to 1 + log(c), rounded down. Membership is then probed level by
level until one is missing, which gives the count to within half a step; the
only errors are rare overestimates. The filter is built in segments, one per
group of hashes, each as large as its n-grams need, so every n-gram is stored.

For a small corpus every worker holds the whole filter and the exact
vocabulary. Otherwise each chunk of texts sends its n-grams to their segments
once: the segments are built from them and answer with the counts straight
away, so neither the driver nor a worker ever holds more than a part, and what
is sent grows with the corpus.

The probability of a word mixes its own share of the corpus with its share
after the word before it. After a word that the model has never seen, and at
the start of a text, the word's own share counts alone.

Words are lower-cased (A-Z); every text ends with an end token, so a null or
blank text is that token alone. Repeated rows are scored once each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.words import CHUNK_BYTES, chunked, distinct, mixed, split_words, word_hashes
from dimflow.session import ensure_checkpoint_dir
from dimflow.sources.tables import read_table

END = np.uint64(0x5851F42D4C957F2D)
PROBES = 3
LEVEL_BASE = 1.5
BITS_PER_LEVEL = 16
MOST_LEVELS = 150
SEGMENT_TOKENS = 8 << 20
SENT_BYTES = 16 << 20
FEW_BUCKETS, BUCKET_BYTES = 256, 64 << 20
LOOKED_UP = 1 << 20
_KEY_BITS = np.uint64(40)
_KEY_MASK = (np.uint64(1) << _KEY_BITS) - np.uint64(1)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts with their end tokens, and the offsets of each text."""
    words = split_words(texts, lower=True)
    offsets = words.offsets + np.arange(len(words.offsets))
    found = np.full(offsets[-1], END, np.uint64)
    found[np.arange(len(words.codes)) + words.owners] = word_hashes(words.vocabulary)[words.codes]
    return found, offsets


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different values in order and how often each occurs."""
    ordered = np.sort(values)
    begin = np.flatnonzero(np.concatenate([[len(ordered) > 0], ordered[1:] != ordered[:-1]])[: len(ordered)])
    return ordered[begin], np.diff(np.append(begin, len(ordered)))


def pairs(found: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every token with the one before it, and which tokens have one."""
    inner = np.ones(len(found), bool)
    inner[offsets[:-1]] = False
    at = np.flatnonzero(inner)
    return mixed(found[at - 1] * np.uint64(0x9E3779B97F4A7C15) + found[at]), at


def _by_bucket(bucket: np.ndarray, columns: list[np.ndarray]) -> Iterator[tuple]:
    """Values of each bucket as bytes."""
    order = np.argsort(bucket, kind="stable")
    bucket, columns = bucket[order], [c[order] for c in columns]
    cuts = np.concatenate([[0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, [len(bucket)]])
    for begin, end in zip(cuts[:-1], cuts[1:]):
        if end > begin:
            yield int(bucket[begin]), *(c[begin:end].tobytes() for c in columns)


def _joined(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(v.as_py() for v in table.column(column)), kind)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Total count per key."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[begin], np.add.reduceat(counts, begin)


def word_counts(texts: DataFrame, buckets: int) -> DataFrame:
    """Counts of all tokens of ``text``: one row per ``bucket`` of hashes, with ``words`` in order and ``counts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunked(batches):
            words, counts = tally(tokens(batch.column("text"))[0])
            rows = _by_bucket((words % np.uint64(buckets)).astype(np.int64), [words, counts.astype("<i8")])
            yield _rows(rows, ["bucket", "words", "counts"])

    def add(table: pa.Table) -> pa.Table:
        words, counts = _summed(_joined(table, "words", "<u8"), _joined(table, "counts", "<i8"))
        bucket, *sizes = (pa.array([int(x)], pa.int64()) for x in (words[0] % np.uint64(buckets), len(words), counts.sum()))
        columns = [bucket, pa.array([words.tobytes()]), pa.array([counts.tobytes()]), *sizes]
        return pa.table(columns, names=["bucket", "words", "counts", "n_words", "n_tokens"])

    counted = texts.select("text").mapInArrow(count, "bucket long, words binary, counts binary")
    return counted.groupBy("bucket").applyInArrow(add, "bucket long, words binary, counts binary, n_words long, n_tokens long")


def _rows(rows: Iterator[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    kinds = [pa.int64()] + [pa.binary()] * (len(names) - 1)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def placed(hashes: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Segment and key of each n-gram; all its probes fall into that segment."""
    return ((hashes >> _KEY_BITS) % np.uint64(segments)).astype(np.int64), hashes & _KEY_MASK


def _positions(keys: np.ndarray, level: int, size: np.ndarray | np.uint64) -> Iterator[np.ndarray]:
    seed = mixed(keys + mixed(np.array([level], np.uint64)))
    step = mixed(seed) | np.uint64(1)
    for probe in range(PROBES):
        yield ((seed + np.uint64(probe) * step) % size).astype(np.int64)


def segment_of(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """The bits of a segment that holds all these keys, as many as their levels need."""
    levels, level = level_of(counts), 1
    bits = np.zeros(8 * (8 + BITS_PER_LEVEL * int(levels.sum()) // 8), bool)
    while len(keys):
        for place in _positions(keys, level, np.uint64(len(bits))):
            bits[place] = True
        kept = levels > level
        keys, levels, level = keys[kept], levels[kept], level + 1
    return np.packbits(bits, bitorder="little").tobytes()


def _five_bytes(keys: np.ndarray) -> np.ndarray:
    """Keys below 2**40 in five bytes each."""
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]).view("V5").reshape(-1)


def _eight_bytes(short: bytes) -> np.ndarray:
    """The keys that :func:`_five_bytes` wrote."""
    keys = np.zeros((len(short) // 5, 8), np.uint8)
    keys[:, :5] = np.frombuffer(short, np.uint8).reshape(-1, 5)
    return keys.reshape(-1).view("<u8")


class CountFilter:
    """A Bloom filter of (n-gram, level) in segments of different sizes."""

    def __init__(self, segments: int, contents: Iterable[tuple[int, bytes]]):
        bits = bytearray(8)  # segments without content share these
        self.starts, self.sizes = np.zeros(segments, np.int64), np.full(segments, 64, np.uint64)
        for segment, content in contents:
            self.starts[segment], self.sizes[segment] = 8 * len(bits), 8 * len(content)
            bits += content
        self.bits = np.frombuffer(bits, np.uint8)

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """The highest level stored for each n-gram, 0 for none, by probing level after level."""
        segment, keys = placed(hashes, len(self.sizes))
        start, size = self.starts[segment], self.sizes[segment]
        found, open_ = np.zeros(len(hashes), np.uint8), np.arange(len(hashes))
        for level in range(1, MOST_LEVELS + 1):
            hit = np.ones(len(open_), bool)
            for place in _positions(keys[open_], level, size[open_]):
                at = start[open_] + place
                hit &= (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0
            open_ = open_[hit]
            found[open_] = level
            if not len(open_):
                break
        return found

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """About how often each n-gram occurs."""
        return COUNT_AT[self.levels(hashes)]


@dataclass
class KnownCounts:
    """Counts by hash; ``hashes`` are in order and all others count 0."""

    hashes: np.ndarray
    values: np.ndarray

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), self.values.dtype)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.values[at], 0)


def level_of(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)


def count_at(level: int) -> float:
    """The middle of the counts that share a level."""
    if level < 1:
        return 0.0
    low, high = np.ceil(LEVEL_BASE ** (level - 1) - 1e-9), np.ceil(LEVEL_BASE**level - 1e-9) - 1
    return float(max(low, (low + high) / 2))


COUNT_AT = np.array([count_at(level) for level in range(MOST_LEVELS + 1)])


def filter_segments(texts: DataFrame, segments: int) -> DataFrame:
    """Count all words and word pairs of ``text`` and store them: ``segment`` and its ``bits``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunked(batches):
            found, offsets = tokens(batch.column("text"))
            hashes, counts = tally(np.concatenate([found, pairs(found, offsets)[0]]))
            segment, keys = placed(hashes, segments)
            once = counts == 1
            single = {b: k for b, k in _by_bucket(segment[once], [_five_bytes(keys[once])])}
            several = {b: v for b, *v in _by_bucket(segment[~once], [_five_bytes(keys[~once]), counts[~once].astype("<u4")])}
            rows = ((b, single.get(b, b""), *several.get(b, (b"", b""))) for b in sorted(single | several))
            yield _rows(rows, ["segment", "single", "several", "counts"])

    def build(table: pa.Table) -> pa.Table:
        single, several = (_eight_bytes(_joined(table, c, np.uint8).tobytes()) for c in ("single", "several"))
        counts = np.concatenate([np.ones(len(single), np.int64), _joined(table, "counts", "<u4")])
        content = segment_of(*_summed(np.concatenate([single, several]), counts))
        return pa.table({"segment": [table.column("segment")[0].as_py()], "bits": pa.array([content], pa.binary())})

    counted = texts.select("text").mapInArrow(count, "segment long, single binary, several binary, counts binary")
    return counted.groupBy("segment").applyInArrow(build, "segment long, bits binary")


def model_scores(counts: CountFilter | KnownCounts, found: np.ndarray, offsets: np.ndarray, floor: float, pair_share: float) -> np.ndarray:
    """log10 probability of every text: a word's own share mixed with its share after the word before."""
    words, place = np.unique(found, return_inverse=True)
    single = counts.counts(words)[place]
    chance = (single + 0.1) / floor
    hashes, at = pairs(found, offsets)
    after = np.minimum(counts.counts(hashes), np.minimum(single[at], single[at - 1])) / np.maximum(single[at - 1], 1)
    share = np.where(single[at - 1] > 0, pair_share, 0)
    chance[at] = (1 - share) * chance[at] + share * after
    return np.add.reduceat(np.log10(chance), offsets[:-1])


@dataclass
class Scorer:
    """Scores texts by exact word counts and by the model's counts."""

    floor: float
    pair_share: float

    def __call__(
        self, doc_id: pa.Array, found: np.ndarray, offsets: np.ndarray, exact: KnownCounts, model: CountFilter | KnownCounts
    ) -> list[pa.Array]:
        count = exact.counts(found)
        known = np.add.reduceat((count > 0).astype(np.int64), offsets[:-1])
        base = np.add.reduceat(np.log10((count + 0.1) / self.floor), offsets[:-1])
        scores = model_scores(model, found, offsets, self.floor, self.pair_share)
        return [doc_id, *(pa.array(x) for x in (np.diff(offsets), known, base, scores))]


SCORED = {"doc_id": "long", "n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
SCORED_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in SCORED.items())


def _one_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column


def _scored_by_broadcast(rows: DataFrame, vocabulary: DataFrame, stored: DataFrame, segments: int, scorer: Scorer) -> DataFrame:
    """Every worker gets all counts, which are fetched a partition at a time."""
    held = [(np.frombuffer(r.words, "<u8"), np.frombuffer(r.counts, "<i8")) for r in vocabulary.select("words", "counts").toLocalIterator()]
    words, known = (np.concatenate(c) for c in zip(*held)) if held else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    order = np.argsort(words)
    model = CountFilter(segments, ((r.segment, r.bits) for r in stored.toLocalIterator()))
    sent = rows.sparkSession.sparkContext.broadcast((KnownCounts(words[order], known[order]), model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunked(batches):
            scores = scorer(batch.column("doc_id"), *tokens(batch.column("text")), *sent.value)
            yield pa.RecordBatch.from_arrays(scores, names=list(SCORED))

    return rows.mapInArrow(score, SCORED_SCHEMA)


@dataclass
class Questions:
    """What a chunk of texts looks up: its words in buckets of the vocabulary, its n-grams in segments of the filter.

    Answers come back bucket after bucket and then segment after segment. In a
    segment, the n-grams that the chunk holds once come first.
    """

    found: np.ndarray
    offsets: np.ndarray
    buckets: int
    segments: int

    def __post_init__(self):
        self.words = distinct(self.found)
        self.grams, self.counts = tally(np.concatenate([self.found, pairs(self.found, self.offsets)[0]]))
        self.bucket = (self.words % np.uint64(self.buckets)).astype(np.int64)
        self.segment, self.keys = placed(self.grams, self.segments)
        self.by_bucket = np.argsort(self.bucket, kind="stable")
        self.by_segment = np.argsort(2 * self.segment + (self.counts > 1), kind="stable")

    def rows(self) -> Iterator[tuple[int, bytes, bytes]]:
        """Per place its hashes, and how often the chunk holds those n-grams that it holds several times.

        Buckets are the places below 0.
        """
        at = self.by_bucket
        for bucket, words in _by_bucket(self.bucket[at], [self.words[at]]):
            yield bucket - self.buckets, words, b""
        at = self.by_segment
        for segment, keys, counts in _by_bucket(self.segment[at], [_five_bytes(self.keys[at]), self.counts[at].astype("<u4")]):
            counts = np.frombuffer(counts, "<u4")
            yield segment, keys, counts[counts > 1].tobytes()

    def answered(self, answers: bytes) -> tuple[KnownCounts, KnownCounts]:
        """Exact counts and the filter's counts, from the answers in the order of their places."""
        exact, levels = np.empty(len(self.words), np.int64), np.empty(len(self.grams), np.uint8)
        exact[self.by_bucket] = np.frombuffer(answers, "<i8", len(self.words))
        levels[self.by_segment] = np.frombuffer(answers, np.uint8, offset=8 * len(self.words))
        return KnownCounts(self.words, exact), KnownCounts(self.grams, COUNT_AT[levels])


def _segment_answers(keys: list[np.ndarray], counts: list[np.ndarray], learned: np.ndarray) -> Iterator[bytes]:
    """Build one segment from the n-grams of all chunks that are learned from; yield every chunk's levels."""
    taught = [k for k, own in zip(keys, learned) if own]
    often = [np.concatenate([np.ones(len(k) - len(c), np.int64), c]) for k, c, own in zip(keys, counts, learned) if own]
    model = CountFilter(1, [(0, segment_of(*_summed(np.concatenate(taught), np.concatenate(often))))] if taught else [])
    ends = np.cumsum([len(k) for k in keys])
    begin = 0
    while begin < len(keys):  # many small chunks are looked up together
        end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + LOOKED_UP, side="right")))
        levels = model.levels(np.concatenate(keys[begin:end]))
        for part in np.split(levels, np.cumsum([len(k) for k in keys[begin : end - 1]])):
            yield part.tobytes()
        begin = end


def _scored_by_lookup(rows: DataFrame, sizes: dict[bool, int], vocabulary: DataFrame, buckets: int, segments: int, scorer: Scorer) -> DataFrame:
    """Chunks of texts send their n-grams to the segments, which learn from them and answer.

    Texts that are learned from and others are in different chunks; those of
    the others are numbered below 0. ``sizes`` has the bytes of both.
    """
    place = lambda own: F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + sizes.get(own, 0) // CHUNK_BYTES))
    chunk = F.when(F.col("learned"), place(True)).otherwise(-1 - place(False))
    chunks = rows.select("doc_id", "text", chunk.alias("chunk")).groupBy("chunk")

    def questions(table: pa.Table) -> Questions:
        return Questions(*tokens(_one_array(table.column("text"))), buckets, segments)

    def ask(table: pa.Table) -> pa.Table:
        asked = pa.Table.from_batches([_rows(questions(table).rows(), ["place", "hashes", "counts"])])
        return asked.append_column("chunk", pa.array([table.column("chunk")[0].as_py()] * len(asked), pa.int64()))

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        hashes = [h.as_py() for h in asked.column("hashes")]
        if len(asked) and asked.column("place")[0].as_py() < 0:
            words, known = (held.column(c)[0].as_py() if len(held) else b"" for c in ("words", "known"))
            exact = KnownCounts(np.frombuffer(words, "<u8"), np.frombuffer(known, "<i8"))
            found = [exact.counts(np.frombuffer(h, "<u8")).astype("<i8").tobytes() for h in hashes]
        else:
            counts = [np.frombuffer(c.as_py(), "<u4") for c in asked.column("counts")]
            found = list(_segment_answers([_eight_bytes(h) for h in hashes], counts, asked.column("chunk").to_numpy() >= 0))
        return pa.table([_one_array(asked.column("chunk")), _one_array(asked.column("place")), pa.array(found, pa.binary())], names=["chunk", "place", "found"])

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = questions(table)
        counts = own.answered(b"".join(v.as_py() for v in answers.sort_by("place").column("found")))
        return pa.table(scorer(_one_array(table.column("doc_id")), own.found, own.offsets, *counts), names=list(SCORED))

    held = vocabulary.select((F.col("bucket") - buckets).alias("place"), "words", F.col("counts").alias("known"))
    asked = chunks.applyInArrow(ask, "place long, hashes binary, counts binary, chunk long")
    answers = asked.groupBy("place").cogroup(held.groupBy("place")).applyInArrow(answer, "chunk long, place long, found binary")
    return chunks.cogroup(answers.groupBy("chunk")).applyInArrow(score, SCORED_SCHEMA)


def scored_texts(documents: DataFrame, training: Column, pair_share: float = 0.1) -> DataFrame:
    """Learn from the rows where ``training`` holds and score all of ``documents`` (doc_id, text).

    ``base_score`` is the plain unigram score from exact counts, ``score``
    that of the model. Both are the same whether the counts are sent to all
    workers, as for up to :data:`SENT_BYTES` of text, or looked up.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("learned"))
    sizes = {r.learned: r.size or 0 for r in rows.groupBy("learned").agg(F.sum(F.octet_length("text")).alias("size")).collect()}
    size = sum(sizes.values())
    # Every chunk asks every bucket, so there are only as many as keep each one small.
    buckets = max(min(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), FEW_BUCKETS), size // BUCKET_BYTES)
    learned = rows.where("learned")
    vocabulary = word_counts(learned, buckets).checkpoint()
    n_words, n_tokens = vocabulary.agg(F.coalesce(F.sum("n_words"), F.lit(0)), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    segments = max(buckets, -(-n_tokens // SEGMENT_TOKENS))
    scorer = Scorer(n_tokens + 0.1 * (n_words + 1), pair_share)
    if size <= SENT_BYTES:
        stored = filter_segments(learned, segments).checkpoint()
        scores = _scored_by_broadcast(rows.select("doc_id", "text"), vocabulary, stored, segments, scorer)
    else:
        scores = _scored_by_lookup(rows, sizes, vocabulary, buckets, segments, scorer)
    train_tokens = F.lit(n_tokens).cast("long").alias("train_tokens")
    return scores.select("doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score")


def held_out(doc_id: Column) -> Column:
    """True for the tenth of all documents that the model does not learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Language-model score of every document of the corpus."""
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    scores = scored_texts(documents, ~held_out(F.col("doc_id")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *scores.columns[1:])
