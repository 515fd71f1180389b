"""Find credentials in texts, also where they are encoded, several layers deep.

A text is searched as it stands first. Then a worklist unwraps it: URL escapes,
Unicode escapes and base64 (whatever its bytes were compressed with) are
replaced in place by what they stand for, which gives further layers that are
searched and unwrapped in the same way until nothing new appears. A layer seen
before is not followed again, so an archive that holds itself comes to an end.
What surrounds an encoded piece stays around it, so ``password%3D`` or a key
name in front of an encoded value still counts.

Every finding is reported as a span of the original text. A match that begins
or ends inside a decoded piece is traced to the characters its bytes came from,
or to the whole piece where compression leaves no such relation.

Odd input: a null or blank text has no findings, rows without an id and
repeated rows are searched like any others, extra columns are ignored and an
empty table gives an empty result. Unwrapping stops at :data:`ROOM` times the
text's size, or :data:`LEAST_ROOM` characters if that is more, which only
decompression bombs reach; ``complete`` is false for such a text.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession

from dimflow.llm.words import as_strings, chunked
from dimflow.sources.tables import read_table

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Texts without a match hold neither a finding nor anything to unwrap.
WORTH_A_LOOK = r"(?i:passw|secret|token|api_?key)|AKIA|%[0-9A-Fa-f]{2}|\\[uUx]|&#|[A-Za-z0-9+/_-]{16}"

ROOM, LEAST_ROOM = 64, 1 << 26

Span = tuple[int, int, int]  # place of the kind in KINDS, start, end


def findings(text: str) -> list[Span]:
    """All matches of the patterns, leftmost first and without overlap within a kind."""
    found = [(0, *m.span()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(1, *m.span()) for m in _ACCESS.finditer(text)]
    return found + [(2, *m.span()) for m in _HEX.finditer(text)]


# ---------------------------------------------------------------- decoders


@dataclass(frozen=True)
class Piece:
    """An encoded part ``[start, end)`` of a layer and the text it stands for.

    ``ratio`` says how many characters of the part hold how many bytes of the
    text in ``encoding``; it is None where they cannot be told apart.
    """

    start: int
    end: int
    text: str
    encoding: str = "utf-8"
    ratio: tuple[int, int] | None = None


class OutOfRoom(Exception):
    """Unwrapping a text would take more memory than it may."""


def _inflated(data: bytes, room: int) -> bytes:
    return zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(data, room)


# How compressed data begins, and what opens it.
OPENERS: tuple[tuple[tuple[bytes, ...], Callable[[bytes, int], bytes]], ...] = (
    ((b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"), _inflated),
    ((b"BZh",), lambda data, room: bz2.BZ2Decompressor().decompress(data, room)),
    ((b"\xfd7zXZ\x00",), lambda data, room: lzma.LZMADecompressor().decompress(data, room)),
    ((b"\x28\xb5\x2f\xfd",), lambda data, room: zstandard.ZstdDecompressor().stream_reader(data).read(room)),
)
_UNREADABLE = re.compile(r"[\x00-\x08\x0e-\x1f\x7f-\x9f\ufffd]")


def readable(data: bytes, room: int) -> tuple[str, str, bool] | None:
    """The text in ``data``, its encoding and whether it was compressed; None if there is no text."""
    seen: set[bytes] = set()
    while opener := next((opener for starts, opener in OPENERS if data.startswith(starts)), None):
        digest = xxhash.xxh3_128_digest(data)
        if digest in seen:
            return None
        seen.add(digest)
        try:
            opened = opener(data, room)
        except (zlib.error, OSError, EOFError, ValueError, lzma.LZMAError, zstandard.ZstdError):
            break
        if len(opened) >= room:
            raise OutOfRoom
        data = opened
    wide = len(data) > 1 and data[1::2].count(0) > len(data) // 4
    encoding = "utf-16-le" if wide else "utf-8"
    try:
        text = data.decode(encoding)
    except UnicodeDecodeError:
        return None
    return None if not text or _UNREADABLE.search(text) else (text, encoding, bool(seen))


_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")


def url_pieces(text: str, room: int) -> Iterator[Piece]:
    for m in _URL.finditer(text):
        data = bytes.fromhex(m[0].replace("%", ""))
        if found := readable(data, room):
            yield Piece(*m.span(), found[0], found[1], None if found[2] else (3, 1))


_ESCAPES = re.compile(
    r"(?P<units>(?:\\u[0-9A-Fa-f]{4})+)|(?P<bytes>(?:\\x[0-9A-Fa-f]{2})+)"
    r"|\\u\{(?P<braced>[0-9A-Fa-f]{1,6})\}|\\U(?P<long>[0-9A-Fa-f]{8})"
    r"|&#(?P<decimal>[0-9]{1,7});|&#[xX](?P<hex>[0-9A-Fa-f]{1,6});"
)


def unicode_pieces(text: str, room: int) -> Iterator[Piece]:
    for m in _ESCAPES.finditer(text):
        kind, digits = m.lastgroup, m[m.lastgroup]
        if kind == "units":
            data = bytes.fromhex(digits.replace("\\u", ""))
            yield Piece(*m.span(), data.decode("utf-16-be", "replace"), "utf-16-be", (3, 1))
        elif kind == "bytes":
            if found := readable(bytes.fromhex(digits.replace("\\x", "")), room):
                yield Piece(*m.span(), found[0], found[1], None if found[2] else (4, 1))
        else:
            code = int(digits, 10 if kind == "decimal" else 16)
            if code <= 0x10FFFF and not 0xD800 <= code < 0xE000:
                yield Piece(*m.span(), chr(code))


# Long runs may be wrapped into lines.
_BASE64 = re.compile(
    r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{60,76}\r?\n)*[A-Za-z0-9+/_-]{16,}"
)


def base64_pieces(text: str, room: int) -> Iterator[Piece]:
    for m in _BASE64.finditer(text):
        run = "".join(m[0].split())
        run = run[: len(run) - (len(run) % 4 == 1)]
        data = base64.b64decode(run.replace("-", "+").replace("_", "/") + "=" * (-len(run) % 4))
        if found := readable(data, room):
            end = m.end()
            while end < min(m.end() + 2, len(text)) and text[end] == "=":
                end += 1
            yield Piece(m.start(), end, found[0], found[1], None if found[2] or "\n" in m[0] else (4, 3))


DECODERS = (url_pieces, unicode_pieces, base64_pieces)


# ---------------------------------------------------------------- layers


@dataclass
class Layer:
    """A text in which the encoded ``pieces`` of the layer below are replaced by what they stand for."""

    text: str
    below: Layer | None = None
    pieces: list[Piece] = field(default_factory=list)
    starts: list[int] = field(default_factory=list)  # where each piece's text begins in this layer

    def unwrapped(self, pieces: list[Piece]) -> Layer:
        parts, starts, length, done = [], [], 0, 0
        for piece in pieces:
            between = self.text[done : piece.start]
            starts.append(length + len(between))
            parts += [between, piece.text]
            length = starts[-1] + len(piece.text)
            done = piece.end
        return Layer("".join([*parts, self.text[done:]]), self, pieces, starts)

    def is_new(self, start: int, end: int) -> bool:
        """Whether ``[start, end)`` holds decoded text; if not, the layer below has it too."""
        last = bisect_right(self.starts, end - 1) - 1
        return last >= 0 and start < self.starts[last] + len(self.pieces[last].text)

    def _below(self, at: int, is_end: bool) -> int:
        """Where a match that starts (or ends) at ``at`` starts (or ends) in the layer below."""
        place = bisect_right(self.starts, at - is_end) - 1
        if place < 0:
            return at
        piece, inside = self.pieces[place], at - self.starts[place]
        if at - is_end >= self.starts[place] + len(piece.text):
            return piece.end + inside - len(piece.text)
        if piece.ratio is None:
            return piece.end if is_end else piece.start
        chars, size = piece.ratio
        passed = len(piece.text[:inside].encode(piece.encoding)) * chars
        return min(piece.end, piece.start - (-passed // size)) if is_end else piece.start + passed // size

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The span of the original text that ``[start, end)`` of this layer comes from."""
        layer = self
        while layer.below is not None:
            start, end = layer._below(start, False), layer._below(end, True)
            layer = layer.below
        return start, end


def layers(text: str, room: int) -> Iterator[Layer]:
    """Every different text that unwrapping ``text`` leads to, however deep."""
    known = {xxhash.xxh3_128_digest(text.encode())}
    work = [Layer(text)]
    while work:
        layer = work.pop()
        for decode in DECODERS:
            pieces = list(decode(layer.text, room))
            if not pieces:
                continue
            inner = layer.unwrapped(pieces)
            digest = xxhash.xxh3_128_digest(inner.text.encode())
            if digest in known:
                continue
            known.add(digest)
            room -= len(inner.text)
            if room <= 0:
                raise OutOfRoom
            work.append(inner)
            yield inner


def all_findings(text: str) -> tuple[list[Span], list[Span], bool]:
    """Findings in the plain text, those in all layers, and whether all layers could be unwrapped."""
    plain = findings(text)
    found, complete = set(plain), True
    try:
        for layer in layers(text, max(ROOM * len(text), LEAST_ROOM)):
            found.update(
                (kind, *layer.origin(start, end)) for kind, start, end in findings(layer.text) if layer.is_new(start, end)
            )
    except OutOfRoom:
        complete = False
    by_place = lambda span: (span[1], span[0], span[2])
    return sorted(plain, key=by_place), sorted(found, key=by_place), complete


def as_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


# ---------------------------------------------------------------- the job

_NOTHING = (0, 0, 0, hashlib.sha256(b"").hexdigest(), "", True)
SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, complete boolean"


def _searched(text: str) -> tuple:
    plain, found, complete = all_findings(text)
    counts = [sum(kind == place for kind, _, _ in plain) for place in range(len(KINDS))]
    return (*counts, hashlib.sha256(as_text(plain).encode()).hexdigest(), as_text(found), complete)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.bool_()]
    for batch in chunked(batches):
        texts = as_strings(batch.column("text"))
        rows = [_NOTHING] * len(texts)
        for place in pc.indices_nonzero(pc.match_substring_regex(texts, WORTH_A_LOOK)).to_pylist():
            rows[place] = _searched(texts[place].as_py())
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
        ids = batch.column("doc_id").cast(pa.int64())
        yield pa.RecordBatch.from_arrays([ids, *columns], names=[part.split()[0] for part in SCHEMA.split(", ")])


def scanned(documents: DataFrame) -> DataFrame:
    """Per document, how many secrets stand in the plain text and the spans of all, decoded ones included.

    ``base_sha256`` identifies the plain findings: it is the digest of their
    spans, written like those in ``spans`` as ``kind:start:end`` with commas.
    """
    return documents.select("doc_id", "text").mapInArrow(_scan, SCHEMA)


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """The secrets in all documents."""
    return scanned(read_table(spark, base, "documents"))
