"""Best-fit packing of documents into fixed-length training sequences.

Documents longer than a sequence are cut into full pieces and a rest; nothing
else is ever cut. Pieces are then packed longest first, each into the open
sequence with the least room that still holds it. A segment tree over the
possible remaining capacities finds that sequence in a number of steps that
depends on the sequence length, not on the number of open sequences.

Pieces are dealt at random into groups of bounded size and each group is
packed on its own, so no task sees the whole corpus. A group leaves a few
sequences partly filled; with groups of 100,000 pieces that is far less than
0.1 % of all sequences.

A null or empty text is a document of its end id alone. Repeated rows are
packed once each. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.tokens import encode_texts, tokenizer_path
from dimflow.llm.words import chunked
from dimflow.session import ensure_checkpoint_dir
from dimflow.sources.tables import read_table

SEQUENCE_TOKENS = 2048
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenSequences:
    """Open sequences by remaining capacity, under a segment tree of non-empty capacities."""

    def __init__(self, size: int):
        self.size = size
        self.width = 1 << size.bit_length()
        self.tree = bytearray(2 * self.width)
        self.stacks: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, capacity: int, sequence: int) -> None:
        """Register ``sequence`` as having ``capacity`` tokens left."""
        self.stacks[capacity].append(sequence)
        node = self.width + capacity
        while node and not self.tree[node]:
            self.tree[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (capacity, sequence) of the tightest fit for ``length``, if any."""
        node = self.width + length
        while not self.tree[node]:
            while node & 1:  # the right-hand child: nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node + (not self.tree[2 * node])
        capacity = node - self.width
        sequence = self.stacks[capacity].pop()
        if not self.stacks[capacity]:
            while node and not (node < self.width and (self.tree[2 * node] or self.tree[2 * node + 1])):
                self.tree[node] = 0
                node >>= 1
        return capacity, sequence


def best_fit(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, packed longest first."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, fresh = OpenSequences(size), 0
    for item in np.argsort(-lengths, kind="stable"):
        length = int(lengths[item])
        found = opened.take(length)
        if found is None:
            found, fresh = (size, fresh), fresh + 1
        capacity, sequence = found
        sequences[item], offsets[item] = sequence, size - capacity
        if capacity > length:
            opened.add(capacity - length, sequence)
    return sequences, offsets


def document_pieces(documents: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's ids with ``end_id``, cut where longer than ``size``: place, length and CRC-32."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunked(batches):
            ids, offsets = encode_texts(tokenizer, batch.column("text"))
            rows = []
            doc_ids = batch.column("doc_id").to_pylist()
            for doc_id, begin, end in zip(doc_ids, offsets[:-1].tolist(), offsets[1:].tolist()):
                own = np.append(ids[begin:end], end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(own), size)):
                    part = own[start : start + size]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            columns = zip(*rows)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return documents.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = 100_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces`` (a column ``length`` is needed).

    ``pieces`` is read twice, once to count it, so it should be stored.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    dealt = pieces.select(*columns, F.pmod(F.xxhash64("doc_id", "piece", F.lit(7)), F.lit(groups)).alias("_group"))

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        group = table.column("_group")[0].as_py()
        sequences, offsets = best_fit(table.column("length").to_numpy(), size)
        out = table.drop_columns("_group").append_column("sequence_id", pa.array(sequences + (group << 36)))
        return out.append_column("offset", pa.array(offsets))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*columns).schema)
    return dealt.groupBy("_group").applyInArrow(packed, f"{schema}, sequence_id long, offset long")


def packed_documents(documents: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Which part of which document stands where in which training sequence."""
    ensure_checkpoint_dir(documents.sparkSession)
    return pack(document_pieces(documents, tokenizer, end_id, size).checkpoint(), size)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Pack the whole corpus into sequences of 2048 tokens."""
    return packed_documents(read_table(spark, base, "documents"), tokenizer_path(), end_id=0)
