"""Token ids on disk: small compressed documents that can be read one by one.

A token table is a folder with two Parquet datasets, so any store that Spark
can write to will do and a lost task is simply written again:

``dictionary``
    one row: a zstandard dictionary trained on serialised id arrays, and its
    SHA-256.
``blocks``
    one row per block of consecutive documents: the hash of the dictionary it
    needs, the first id's place in its partition, and ``payload``.

A payload starts with an index (one entry per document: document id, number
of ids, end of its compressed bytes, all little-endian 64-bit), followed by
the documents. Each is compressed on its own with the shared dictionary, so
reading one short document touches the index and that document's bytes alone.

Documents are stored in ascending order of document id; equal ids are ordered
by a hash of the text. A null text is an empty text and still gets its end id.
Documents without an id come first and are read back without one.
An empty table gives a readable, empty folder. Columns other than ``doc_id``
and ``text`` are not stored.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.llm.tokens import encode_texts, tokenizer_path
from dimflow.llm.words import chunked
from dimflow.session import new_run_dir
from dimflow.sources.tables import read_table

INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("end", "<i8")])
NO_ID = -(2**63)  # stands for a null id in the index
_BLOCKS = "part int, block int, first_id long, start long, n_docs int, n_tokens long, dictionary string, payload binary"


def train_dictionary(
    documents: DataFrame, tokenizer: str, size: int = 64 << 10, samples: int = 1000, longest: int = 20_000
) -> bytes:
    """A zstandard dictionary for serialised ids, from at most ``samples`` texts.

    The sample is the documents with the smallest id hashes among those of at
    most ``longest`` characters, the short ones that a dictionary helps. It
    only affects how well ids compress. Without enough samples the
    dictionary is empty and documents are compressed without one.
    """
    short = documents.where(F.length("text").between(1, longest))
    rows = short.orderBy(F.xxhash64("doc_id"), "doc_id").limit(samples).select("text").toArrow()
    ids, offsets = encode_texts(tokenizer, rows.column("text").combine_chunks())
    serialised = [ids[a:b].astype("<u4").tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
    try:
        return zstandard.train_dictionary(size, serialised).as_bytes()
    except zstandard.ZstdError:  # too little to learn from
        return b""


def _codec(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def _writer(tokenizer: str, end_id: int, dictionary: bytes, block_bytes: int):
    digest = hashlib.sha256(dictionary).hexdigest()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3, **_codec(dictionary)).compress
        part, start = TaskContext.get().partitionId(), 0
        for block, batch in enumerate(chunked(batches, max_bytes=block_bytes)):
            ids, offsets = encode_texts(tokenizer, batch.column("text"))
            frames = [
                compress(np.append(ids[a:b], end_id).astype("<u4").tobytes())
                for a, b in zip(offsets[:-1], offsets[1:])
            ]
            index = np.empty(len(frames), INDEX_ENTRY)
            index["doc_id"] = batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy()
            index["n_tokens"] = np.diff(offsets) + 1
            index["end"] = np.cumsum([len(f) for f in frames])
            total = int(index["n_tokens"].sum())
            row = [part, block, int(index["doc_id"][0]), start, len(frames), total, digest]
            payload = index.tobytes() + b"".join(frames)
            yield pa.RecordBatch.from_arrays(
                [
                    *(pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string()))),
                    pa.array([payload], pa.binary()),
                ],
                names=["part", "block", "first_id", "start", "n_docs", "n_tokens", "dictionary", "payload"],
            )
            start += total

    return write


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int, block_bytes: int = 8 << 20
) -> None:
    """Encode every document, append ``end_id`` and store the ids under ``folder``."""
    spark = documents.sparkSession
    dictionary = train_dictionary(documents, tokenizer)
    stored = [(hashlib.sha256(dictionary).hexdigest(), bytearray(dictionary))]
    spark.createDataFrame(stored, "hash string, bytes binary").coalesce(1).write.parquet(f"{folder}/dictionary")
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = ordered.mapInArrow(_writer(tokenizer, end_id, dictionary, block_bytes), _BLOCKS)
    blocks.write.parquet(f"{folder}/blocks")


def stored_documents(payload: bytes, n_docs: int, dictionary: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Document ids and token ids of one block."""
    decompress = zstandard.ZstdDecompressor(**_codec(dictionary)).decompress
    index = np.frombuffer(payload, INDEX_ENTRY, n_docs)
    begin = body = n_docs * INDEX_ENTRY.itemsize
    for entry in index:
        end = body + int(entry["end"])
        yield int(entry["doc_id"]), np.frombuffer(decompress(payload[begin:end]), "<u4")
        begin = end


def _dictionary(spark: SparkSession, folder: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{folder}/dictionary").first()
    content = bytes(row["bytes"])
    if hashlib.sha256(content).hexdigest() != row["hash"]:
        raise ValueError(f"the dictionary in {folder} does not match its hash")
    return row["hash"], content


def read_document(spark: SparkSession, folder: str, doc_id: int) -> np.ndarray | None:
    """Token ids of one document: one block is read, one document decompressed."""
    needed, dictionary = _dictionary(spark, folder)
    blocks = spark.read.parquet(f"{folder}/blocks").where(F.col("first_id") <= doc_id)
    row = blocks.orderBy(F.desc("first_id"), F.desc("part"), F.desc("block")).first()
    if row is None:
        return None
    if row["dictionary"] != needed:
        raise ValueError("the block was written with another dictionary")
    payload, body = bytes(row["payload"]), row["n_docs"] * INDEX_ENTRY.itemsize
    index = np.frombuffer(payload, INDEX_ENTRY, row["n_docs"])
    at = int(np.searchsorted(index["doc_id"], doc_id))
    if at == len(index) or index["doc_id"][at] != doc_id:
        return None
    begin = int(index["end"][at - 1]) if at else 0
    decompress = zstandard.ZstdDecompressor(**_codec(dictionary)).decompress
    return np.frombuffer(decompress(payload[body + begin : body + int(index["end"][at])]), "<u4")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Read every stored document back: its place among all ids, length and CRC-32.

    A block knows its place within its partition; the totals of the
    partitions before it, one number per partition, are added here.
    """
    needed, dictionary = _dictionary(spark, folder)
    blocks = spark.read.parquet(f"{folder}/blocks")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, n_docs, used, payload = (batch.column(c)[row].as_py() for c in range(4))
                if used != needed:
                    raise ValueError("the block was written with another dictionary")
                found = [(d, len(i), zlib.crc32(i.tobytes())) for d, i in stored_documents(payload, n_docs, dictionary)]
                doc_ids, lengths, sums = (np.array(x, np.int64) for x in zip(*found))
                starts = start + np.cumsum(lengths) - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, mask=doc_ids == NO_ID), *(pa.array(x) for x in (starts, lengths, sums))],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    placed = blocks.join(F.broadcast(before), "part").select(
        (F.col("before") + F.col("start")).alias("start"), "n_docs", "dictionary", "payload"
    )
    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Write the whole corpus as token files and describe every document as read back."""
    folder = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, base, "documents"), folder, tokenizer_path(), end_id=1)
    return token_digests(spark, folder)
