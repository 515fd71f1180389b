"""Word-level helpers that work on whole Arrow batches of texts.

A word is a maximal run of characters other than space and the ASCII control
characters 9 to 13, the same set that ``bytes.split()`` splits on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 8 << 20
CHUNK_ROWS = 1 << 18
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The words of several texts: ``vocabulary[codes[offsets[i]:offsets[i + 1]]]`` is text i."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum over each text's words of a value given per vocabulary entry."""
        total = np.concatenate([[0], np.cumsum(values[self.codes])])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def chunked(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds at most ``max_bytes`` of text, or one longer text.

    No slice has more than :data:`CHUNK_ROWS` rows.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(total, total[start] + max_bytes, side="right")) - 1
            end = min(max(end, start + 1), start + CHUNK_ROWS)
            yield batch.slice(start, end - start)
            start = end


def as_strings(texts: pa.Array) -> pa.Array:
    """``texts`` as a non-null string array (null texts become empty)."""
    return texts.cast(pa.string()).fill_null("")


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split every text into words; ``lower`` lower-cases A-Z first."""
    texts = as_strings(texts)
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    blank = pc.index(encoded.dictionary, pa.scalar("", pa.string())).as_py()
    if blank >= 0:  # white space at the ends of a text leaves empty strings
        kept = codes != blank
        offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
        codes = codes[kept]
    return Words(codes, offsets, encoded.dictionary)


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of every vocabulary entry, equal on every machine."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(w) for w in vocabulary.to_pylist()), np.uint64, len(vocabulary))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, in order; sorting beats hashing for large arrays."""
    ordered = np.sort(values)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive entries, built by doubling.

    The result is shorter by ``size - 1``; windows that cross from one text
    into the next are included and left to the caller to mask.
    """
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    done, result, power, base = 0, None, hashes, _ODD
    span, rest = 1, size
    while rest:
        if rest & 1:
            part = power[done : done + len(hashes) - size + 1]
            result = part if result is None else result * base + part
            done += span
        rest >>= 1
        if rest:
            power = mixed(power[:-span] * base + power[span:]) if len(power) > span else power[:0]
            span *= 2
    return mixed(result)


def inside_one_text(offsets: np.ndarray, size: int) -> np.ndarray:
    """Positions of all windows of ``size`` words that lie in one text."""
    return ranges(offsets[:-1], np.maximum(offsets[1:] - size + 1, offsets[:-1]))


def ranges(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All integers of the half-open ranges, one range after another."""
    sizes = end - begin
    return np.repeat(begin - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
