"""N-best SentencePiece segmentation of whole texts, and decoding.

A segmentation's score is the log probability of its pieces. A model of merged
pairs has no probabilities, but lists its pieces from the most to the least
frequent, so a piece's place in that order gives its probability by the
Zipf-Mandelbrot law, 1 / (place + shift). The piece lattice of a text falls apart wherever a word begins, because no piece continues past a
space. Forward and backward Viterbi passes therefore run once over many
different words at the same time, and show for each word its best segmentation
and how much the second best would lose.

Only the few words with the smallest losses can take part in a text's n best
segmentations. For these an A* search runs backwards through the word's
lattice; the forward Viterbi score of a position is exactly what the rest of
the way can still bring, so paths come out best first.

Characters that the model lacks are written as byte pieces. A null text counts
as empty and has one segmentation without pieces. A text with fewer than n
segmentations has fewer rows. Repeated rows are segmented once each.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dimflow.llm.words import CHUNK_BYTES, as_strings, chunked, mixed
from dimflow.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
LONG_WORD = 64
CELLS = 250_000
MOST_WORDS = 400_000
PLACE_SHIFT = 100
_WORD = re.compile("▁*[^▁]+|▁+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


@functools.lru_cache(maxsize=2)
def load_model(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def plain_pieces(model: SentencePieceProcessor) -> dict[str, int]:
    """Ids of all pieces that stand for their own text."""
    ids = range(model.get_piece_size())
    return {model.id_to_piece(i): i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}


def words_of(normalized: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of normalized texts, each with the spaces before it, and where each text begins."""
    split = [_WORD.findall(text) for text in normalized]
    words = pa.array(list(itertools.chain.from_iterable(split)), pa.string()).dictionary_encode()
    return words, np.cumsum([0, *map(len, split)])


def _codes(words: list[str], size: int) -> np.ndarray:
    """Character codes of words of equal size, one row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), size).astype(np.uint64)


class Pieces:
    """A model's pieces with their log probabilities, by text and by hash, and the byte pieces."""

    def __init__(self, path: str):
        self.model = load_model(path)
        self.ids = plain_pieces(self.model)
        places = np.array([-self.model.get_score(i) for i in range(self.model.get_piece_size())])
        chances = 1 / (np.maximum(places, 0) + PLACE_SHIFT)
        plain = list(self.ids.values())
        self.scores = np.log(chances / chances[plain].sum())
        self.longest = max(map(len, self.ids))
        self.first_byte = self.model.piece_to_id("<0x00>")
        self.byte_score = float(self.scores[plain].min()) - 10
        by_size = [[p for p in self.ids if len(p) == size] for size in range(1, self.longest + 1)]
        hashes = np.concatenate([self.hashes(_codes(group, size)) for size, group in enumerate(by_size, 1)])
        order = np.argsort(hashes)
        self.known = hashes[order]
        self.maybe = np.zeros(1 << 22, bool)  # few other hashes share their first 22 bits with a piece
        self.maybe[hashes >> np.uint64(42)] = True
        self.known_ids = np.array([self.ids[p] for group in by_size for p in group])[order]

    @staticmethod
    def hashes(codes: np.ndarray) -> np.ndarray:
        """One hash per row of character codes."""
        total = np.zeros(len(codes), np.uint64)
        for column in codes.T:
            total = total * _BASE + column + np.uint64(1)
        return mixed(total)

    def edges(self, codes: np.ndarray) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """By span of characters: piece id (or minus the character code) and score in each row of codes.

        The score is -inf where a row has no piece; spans without any piece are left out.
        """
        found, size = {}, codes.shape[1]
        for begin in range(size):
            total = np.zeros(len(codes), np.uint64)
            for end in range(begin + 1, min(size, begin + self.longest) + 1):
                total = total * _BASE + codes[:, end - 1] + np.uint64(1)
                hashes = mixed(total)
                at = np.flatnonzero(self.maybe[hashes >> np.uint64(42)])
                place = np.minimum(np.searchsorted(self.known, hashes[at]), len(self.known) - 1)
                known = self.known[place] == hashes[at]
                at, pieces = at[known], self.known_ids[place[known]]
                if end == begin + 1:
                    code = codes[:, begin].astype(np.int64)
                    ids = -code - 1
                    scores = self.byte_score * (1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))
                elif len(at):
                    ids, scores = np.zeros(len(codes), np.int64), np.full(len(codes), -np.inf)
                else:
                    continue
                ids[at], scores[at] = pieces, self.scores[pieces]
                found[begin, end] = ids, scores
        return found

    def ending_at(self, word: str, end: int) -> Iterator[tuple[int, int, float]]:
        """Start, id (or minus the character code) and score of every piece of ``word`` that ends there."""
        for start in range(max(0, end - self.longest), end):
            found = self.ids.get(word[start:end])
            if found is not None:
                yield start, found, float(self.scores[found])
            elif start == end - 1:
                yield start, -ord(word[start]) - 1, self.byte_score * len(word[start].encode())

    def spelled(self, piece: int) -> list[int]:
        """A piece id, or the byte pieces of a character without one."""
        return [piece] if piece >= 0 else [self.first_byte + b for b in chr(-piece - 1).encode()]


@functools.lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def best_of_words(pieces: Pieces, words: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Ids and score of every word's best segmentation and the loss of its second best."""
    ids: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
    scores, losses = np.zeros(len(words)), np.full(len(words), np.inf)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    for row in np.flatnonzero(sizes > LONG_WORD).tolist():
        (scores[row], best), *others = n_best_of_word(pieces, words[row], 2)
        ids[row] = np.array(best, np.int32)
        losses[row] = scores[row] - others[0][0] if others else np.inf
    for size in np.unique(sizes[sizes <= LONG_WORD]).tolist():
        rows = np.flatnonzero(sizes == size)
        for part in np.array_split(rows, -(-len(rows) * size // CELLS)):
            codes = _codes([words[i] for i in part], size)
            edges = pieces.edges(codes)
            forward, back = np.full((size + 1, len(part)), -np.inf), np.zeros((size + 1, len(part)), np.int64)
            backward = np.full((size + 1, len(part)), -np.inf)
            forward[0] = backward[size] = 0
            for (a, b), (_, score) in sorted(edges.items(), key=lambda e: e[0][1]):
                better = forward[a] + score > forward[b]
                forward[b] = np.where(better, forward[a] + score, forward[b])
                back[b] = np.where(better, a, back[b])
            for (a, b), (_, score) in sorted(edges.items(), key=lambda e: -e[0][0]):
                backward[a] = np.maximum(backward[a], backward[b] + score)
            taken = np.zeros((size + 1, len(part)), np.int64)  # where the best piece that starts here ends
            place = np.full(len(part), size)
            while (place > 0).any():
                live = np.flatnonzero(place > 0)
                start = back[place[live], live]
                taken[start, live], place[live] = place[live], start
            second, chosen = np.full(len(part), -np.inf), np.zeros((len(part), size), np.int64)
            for (a, b), (piece, score) in edges.items():
                best = taken[a] == b
                second = np.maximum(second, np.where(best, -np.inf, forward[a] + score + backward[b]))
                chosen[best, a] = piece[best]
            scores[part], losses[part] = forward[size], forward[size] - second
            ends = np.cumsum((chosen != 0).sum(axis=1))
            values = chosen[chosen != 0].astype(np.int32)
            for row, begin, end in zip(part.tolist(), [0, *ends.tolist()], ends.tolist()):
                ids[row] = values[begin:end]
            for row in part[(chosen < 0).any(axis=1)].tolist():
                ids[row] = np.array([i for x in ids[row].tolist() for i in pieces.spelled(x)], np.int32)
    return ids, scores, losses


def n_best_of_word(pieces: Pieces, word: str, n: int) -> list[tuple[float, list[int]]]:
    """The n best (score, ids) of one word, by A* from its end with forward scores as heuristic."""
    forward = [0.0]
    for end in range(1, len(word) + 1):
        forward.append(max(forward[start] + score for start, _, score in pieces.ending_at(word, end)))
    order = itertools.count()  # equal estimates: first come, first served
    heap: list[tuple] = [(-forward[-1], next(order), len(word), None, 0.0)]
    found: list[tuple[float, list[int]]] = []
    while heap and len(found) < n:
        estimate, _, place, path, done = heapq.heappop(heap)
        if place:
            for start, piece, score in pieces.ending_at(word, place):
                heapq.heappush(heap, (-(forward[start] + score + done), next(order), start, (piece, path), score + done))
            continue
        ids = []
        while path:
            piece, path = path
            ids += pieces.spelled(piece)
        found.append((-estimate, ids))
    return found


class SeenWords:
    """Segmentations of the words met so far; forgets them all beyond :data:`MOST_WORDS`."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.scores, self.losses = np.zeros(0), np.zeros(0)
        self.options: dict[str, list[tuple[float, list[int]]]] = {}

    def places_of(self, words: list[str]) -> np.ndarray:
        """Where the arrays hold these different words, after adding the new ones."""
        if len(self.places) > MOST_WORDS:
            self.forget()
        new = [w for w in words if w not in self.places]
        if new:
            ids, scores, losses = best_of_words(self.pieces, new)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.ids = np.concatenate([self.ids, *ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))])
            self.scores, self.losses = np.concatenate([self.scores, scores]), np.concatenate([self.losses, losses])
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))

    def n_best(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        if len(self.options.get(word, ())) < n:
            self.options[word] = n_best_of_word(self.pieces, word, n)
        return self.options[word][:n]


def n_best_texts(seen: SeenWords, texts: list[str], n: int) -> Iterator[list[tuple[float, np.ndarray]]]:
    """For each normalized text its n best segmentations as (score, ids), best first."""
    coded, starts = words_of(texts)
    words = coded.dictionary.to_pylist()
    places = seen.places_of(words)
    values, ends, scores, losses = seen.ids, seen.ends, seen.scores, seen.losses
    for own in np.split(coded.indices.to_numpy(), starts[1:-1]):
        codes = places[own]
        begin, end = ends[codes], ends[codes + 1]
        steps = np.concatenate([[0], np.cumsum(end - begin)])
        best = values[np.repeat(begin - steps[:-1], end - begin) + np.arange(steps[-1])]
        total = float(scores[codes].sum())
        ranked: list[tuple[float, dict[int, list[int]]]] = [(0.0, {})]
        # Changing any other word loses more than each of these alternatives.
        for place in np.argsort(losses[codes], kind="stable")[: n - 1].tolist():
            top, *others = seen.n_best(words[own[place]], n)
            more = [(loss + top[0] - score, kept | {place: ids}) for loss, kept in ranked for score, ids in others]
            ranked = sorted(ranked + more, key=lambda r: r[0])[:n]
        out = []
        for loss, changed in ranked:
            made, done = [], 0
            for place in sorted(changed):
                made += [best[done : steps[place]], np.array(changed[place], np.int32)]
                done = steps[place + 1]
            out.append((total - loss, np.concatenate([*made, best[done:]]).astype(np.int32)))
        yield out


def segmented_batches(batches: Iterator[pa.RecordBatch], path: str, n: int) -> Iterator[pa.RecordBatch]:
    """``doc_id``, ``rank``, ``score``, ``ids`` and ``normalized`` of each text's n best segmentations."""
    seen = SeenWords(load_pieces(path))
    for batch in chunked(batches, max_bytes=CHUNK_BYTES // 4):
        texts = seen.pieces.model.normalize(as_strings(batch.column("text")).to_pylist())
        found = list(n_best_texts(seen, texts, n))
        place = np.repeat(np.arange(len(found)), [len(f) for f in found])
        rank, score, ids = zip(*((rank, score, ids) for own in found for rank, (score, ids) in enumerate(own, 1)))
        lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)]).astype(np.int32), np.concatenate(ids))
        columns = [pa.array(rank, pa.int32()), pa.array(score, pa.float64()), lists, pa.array(texts, pa.string()).take(pa.array(place))]
        names = ["doc_id", "rank", "score", "ids", "normalized"]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(place)), *columns], names=names)


def segmented(documents: DataFrame, path: str, n: int = 3) -> DataFrame:
    """``doc_id``, ``rank`` (from 1), ``score`` and ``ids`` of each text's n best segmentations.

    ``normalized`` is the text as the model sees it, with spaces marked.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, rank int, score double, ids array<int>, normalized string"
    return rows.mapInArrow(lambda batches: segmented_batches(batches, path, n), schema)


@functools.lru_cache(maxsize=2)
def piece_bytes(path: str) -> pa.Array:
    """What every piece of the model decodes to; control pieces to nothing."""
    model = load_model(path)
    size = model.get_piece_size()
    spelled = {i: piece.encode() for piece, i in plain_pieces(model).items()}
    spelled |= {i: bytes([int(model.id_to_piece(i)[3:-1], 16)]) for i in range(size) if model.is_byte(i)}
    return pa.array([spelled.get(i, b"") for i in range(size)], pa.binary())


def decoded_texts(path: str, ids: pa.Array) -> pa.Array:
    """The texts that lists of piece ids stand for; a null list stands for an empty one."""
    pieces = pa.ListArray.from_arrays(ids.offsets, piece_bytes(path).take(ids.values))
    joined = pc.binary_join(pieces, b"").to_pylist()
    texts = pa.array([(own or b"").decode(errors="replace") for own in joined], pa.string())
    return unmarked(texts)


def unmarked(normalized: pa.Array) -> pa.Array:
    """Normalized texts with plain spaces and without the mark at their start."""
    return pc.replace_substring(pc.replace_substring_regex(normalized, "^▁", ""), "▁", " ")


def decoded(segments: DataFrame, path: str) -> DataFrame:
    """``segments`` with the ``text`` that its ``ids`` stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = decoded_texts(path, batch.column("ids"))
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "text"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in segments.schema)
    return segments.mapInArrow(decode, f"{kinds}, text string")


def segmentation_digests(spark: SparkSession, base: str) -> DataFrame:
    """Score, length and checksum of the three best segmentations of every document.

    ``restored`` tells whether decoding gives the normalized text again.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in segmented_batches(batches, path, 3):
            ids = batch.column("ids")
            ends, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False)
            sums = [zlib.crc32(values[a:b].astype("<u4").tobytes()) for a, b in zip(ends[:-1], ends[1:])]
            restored = pc.equal(decoded_texts(path, ids), unmarked(batch.column("normalized")))
            columns = [*batch.columns[:3], pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64()), restored]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "rank", "score", "n_pieces", "ids_crc32", "restored"])

    rows = read_table(spark, base, "documents").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(digest, "doc_id long, rank int, score double, n_pieces long, ids_crc32 long, restored boolean")
