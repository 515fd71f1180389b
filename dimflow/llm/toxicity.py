"""Toxicity by a weighted finite-state grammar over clauses.

Words are first mapped to symbols: insults and their stems are learned from
labelled documents, threats, targets, negations and verbs of speech come from
short lists. Five small transducers then read each clause. Each may rewrite a
symbol and weigh it: an insult that is negated or reported counts less, one
aimed at somebody counts more, and a threat counts only when it has a target.
They are composed into one machine before any text is read. A clause's weight
is the sum over its matches, and a logistic curve fitted on the labelled
documents turns a document's clause weights into a probability.

Null, blank and unlabelled texts get a score like any other; without any label
no insult is known and threats alone count. Extra columns are ignored.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.words import chunked, split_words
from dimflow.session import ensure_checkpoint_dir
from dimflow.sources.tables import read_table

OTHER, INSULT, THREAT, TARGET, NEGATION, SPEECH, SOFTENED, AIMED = "oitngsfa"
SYMBOLS = (OTHER, INSULT, THREAT, TARGET, NEGATION, SPEECH, SOFTENED, AIMED)

# Words with a fixed role, in English, German, French and Spanish.
FIXED = {
    THREAT: "kill hurt destroy beat stab shoot töten umbringen tuer frapper matar golpear",
    TARGET: "you your u he she they him her them du dich ihr euch tu toi vous ils eres usted ustedes ellos",
    NEGATION: "not never no isn't aren't don't nicht kein keine nie pas jamais nunca",
    SPEECH: "said says called calls wrote quoted sagte sagt nannte schrieb dit disait appelle dijo dice llamó",
}
FIXED_SYMBOLS = {word: symbol for symbol, words in FIXED.items() for word in words.split()}
FIXED_STRENGTH = 3.0
CLAUSE_ENDS = set(".,;:!?")

STEM_LETTERS = (4, 5, 6)
TRAINING_DOCUMENTS = 20_000


@dataclass(frozen=True)
class Transducer:
    """``arcs[state, symbol]`` is (next state, symbol written, weight); others keep all three."""

    arcs: dict
    start: object = 0

    def step(self, state: object, symbol: str) -> tuple[object, str, float]:
        return self.arcs.get((state, symbol), (state, symbol, 1.0))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One machine that feeds what ``first`` writes to ``second`` and multiplies the weights."""
    start = (first.start, second.start)
    arcs, open_, seen = {}, [start], {start}
    while open_:
        state = open_.pop()
        for symbol in SYMBOLS:
            one, passed, weight = first.step(state[0], symbol)
            other, written, more = second.step(state[1], passed)
            arcs[state, symbol] = ((one, other), written, weight * more)
            if (one, other) not in seen:
                seen.add((one, other))
                open_.append((one, other))
    return Transducer(arcs, start)


def clause_grammar() -> Transducer:
    """Negation, reported speech, target, threat and insult transducers as one."""
    near = 3  # words that a negation reaches
    negation = {(0, NEGATION): (near, NEGATION, 1.0)}
    for left in range(1, near + 1):
        negation |= {(left, s): (left - 1, s, 1.0) for s in SYMBOLS}
        negation |= {(left, s): (left - 1, SOFTENED, 0.5) for s in (INSULT, THREAT)}
        negation[left, NEGATION] = (near, NEGATION, 1.0)
    reported = {(0, SPEECH): (1, SPEECH, 1.0)} | {(1, s): (1, SOFTENED, 0.5) for s in (INSULT, THREAT)}
    aimed = {(0, TARGET): (1, TARGET, 1.0), (1, INSULT): (1, AIMED, 1.5)}
    threat = {(0, TARGET): (1, TARGET, 1.0), (0, THREAT): (0, OTHER, 1.0), (1, THREAT): (1, AIMED, 1.0)}
    # The last machine decides what counts: everything but matches weighs nothing.
    insult = {(0, s): (0, s, 0.0) for s in (OTHER, THREAT, TARGET, NEGATION, SPEECH)}
    grammar = Transducer(negation)
    for arcs in (reported, aimed, threat, insult):
        grammar = compose(grammar, Transducer(arcs))
    numbers: dict = {}
    number = lambda state: numbers.setdefault(state, len(numbers))
    start = number(grammar.start)
    arcs = {(number(a), s): (number(b), w, x) for (a, s), (b, w, x) in grammar.arcs.items()}
    return Transducer(arcs, start)


def clause_weight(grammar: Transducer, clause: Iterable[tuple[str, float]]) -> float:
    """Sum of match weights over (symbol, strength) pairs of one clause."""
    state, total = grammar.start, 0.0
    for symbol, strength in clause:
        state, _, weight = grammar.arcs[state, symbol]
        total += weight * strength
    return total


def bare(word: str) -> str:
    """A word in lower case without punctuation around it."""
    return word.strip(string.punctuation + "¿¡«»“”„’").lower()


def word_patterns(word: str) -> list[str]:
    """The word itself and its stems, marked by a star, longest first."""
    return [word, *(word[:n] + "*" for n in reversed(STEM_LETTERS) if len(word) >= n)]


def classify(word: str, lexicon: dict[str, float]) -> tuple[str, float]:
    """Symbol and strength of a word: fixed roles first, then the longest learned pattern."""
    if word in FIXED_SYMBOLS:
        return FIXED_SYMBOLS[word], FIXED_STRENGTH
    for pattern in word_patterns(word):
        if pattern in lexicon:
            return INSULT, lexicon[pattern]
    return OTHER, 0.0


def document_weights(texts: pa.Array, lexicon: dict[str, float], grammar: Transducer) -> np.ndarray:
    """Total clause weight of every text; only clauses with an insult or a threat are read."""
    words = split_words(texts)
    vocabulary = words.vocabulary.to_pylist()
    known = [classify(bare(w), lexicon) for w in vocabulary]
    hot = np.fromiter((s in (INSULT, THREAT) for s, _ in known), bool, len(known))
    ends = np.fromiter((w[-1:] in CLAUSE_ENDS for w in vocabulary), bool, len(known))
    total = np.zeros(len(words.offsets) - 1)
    if not len(words.codes):
        return total
    owners = words.owners
    close = ends[words.codes]
    close[words.offsets[1:][words.counts > 0] - 1] = True
    last = np.flatnonzero(close)
    for clause in np.unique(np.searchsorted(last, np.flatnonzero(hot[words.codes]))):
        begin = last[clause - 1] + 1 if clause else 0
        codes = words.codes[begin : last[clause] + 1]
        total[owners[begin]] += clause_weight(grammar, [known[c] for c in codes])
    return total


def _pattern_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each word and stem occurs."""
    for batch in chunked(batches):
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        counts: dict[str, list[int]] = {}
        for text, label in zip(batch.column("text").to_pylist(), toxic):
            found = {bare(w) for w in re.split(r"[\x20\x09-\x0D]+", text or "")} - {""}
            for pattern in {p for w in found for p in word_patterns(w)}:
                counts.setdefault(pattern, [0, 0])[not label] += 1
        columns = list(zip(*((p, t, c) for p, (t, c) in counts.items()))) or [(), (), ()]
        kinds = (pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["pattern", "toxic", "clean"])


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Words and stems that mark toxic documents, with their log-odds.

    A pattern must occur in at least 1 % of the toxic documents, four or more, and be 20
    times as frequent there as in clean ones. There can be no more of them than
    a hundred times the patterns of an average toxic document.
    """
    sizes = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    n_toxic, n_clean = int(sizes[0]), int(sizes[1] - sizes[0])
    if not n_toxic or not n_clean:
        return {}
    counted = labelled.select("text", "toxic").mapInArrow(_pattern_counts, "pattern string, toxic long, clean long")
    rate = lambda count, size: (F.col(count) + 0.5) / (size + 1)
    counts = counted.groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    weighed = counts.where(F.col("toxic") >= max(4, 0.01 * n_toxic)).withColumn(
        "weight", F.log(rate("toxic", n_toxic) / rate("clean", n_clean))
    )
    return {row["pattern"]: row["weight"] for row in weighed.where(F.col("weight") >= math.log(20)).collect()}


def fit_curve(weights: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Intercept and slope of P(toxic) over log(1 + clause weight), by penalised Newton steps."""
    if not labels.any() or labels.all():
        return -4.0, 4.0
    inputs = np.stack([np.ones(len(weights)), np.log1p(weights)], axis=1)
    penalty = np.array([0.01, 0.01])
    beta = np.array([-2.0, 2.0])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ beta, -30, 30)))
        slope = inputs.T @ (labels - chance) - penalty * beta
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.diag(penalty)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -1, 1)
    return float(beta[0]), float(max(beta[1], 0.1))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float]
    intercept: float
    slope: float

    def score(self, texts: pa.Array, grammar: Transducer) -> np.ndarray:
        weights = document_weights(texts, self.lexicon, grammar)
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * np.log1p(weights), -30, 30)))


def fit(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn the lexicon and the curve from about ``most`` labelled documents at most.

    Where there are more, those with the smallest id hashes are used.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, most / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    labelled = documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic").checkpoint()
    lexicon = learn_lexicon(labelled)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = clause_grammar()
        for batch in chunked(batches):
            weights = document_weights(batch.column("text"), lexicon, grammar)
            yield pa.RecordBatch.from_arrays([pa.array(weights), batch.column("toxic")], names=["weight", "toxic"])

    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(weigh, "weight double, toxic int").toPandas()
    return ToxicityModel(lexicon, *fit_curve(rows["weight"].to_numpy(float), rows["toxic"].to_numpy(float)))


def scored(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``toxicity``, the probability that a text is toxic."""
    others = [c for c in documents.columns if c not in ("text", "toxicity")]
    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = clause_grammar()
        for batch in chunked(batches):
            scores = pa.array(model.score(batch.column("text"), grammar))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"), scores], names=["row", "text", "toxicity"])

    kind = packed.schema["row"].dataType.simpleString()
    out = packed.mapInArrow(score, f"row {kind}, text string, toxicity double")
    columns = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c != "toxicity"]
    return out.select(*columns, "toxicity")


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, base: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document of the corpus and whether it reaches ``threshold``."""
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    model = fit(documents, read_table(spark, base, "labels").where(~held_out(F.col("doc_id"))))
    return scored(documents, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
    )
