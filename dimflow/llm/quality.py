"""Quality rules as weak supervision.

Every rule looks at one measured property of a text and votes "good" or
"bad", or abstains. How far each rule can be trusted is not set by hand: an
expectation-maximisation fit over the votes of the whole corpus estimates how
often it votes each way on good and on bad texts, and a text is kept when its
posterior probability of being good is high enough. A text therefore does not
have to pass every rule.

Odd input: a null or blank text has no words, all its measures are 0 and every
rule abstains, so its posterior is the estimated share of good texts. Extra
columns pass through untouched, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.words import Words, as_strings, chunked, distinct, inside_one_text, mixed, split_words, window_hashes
from dimflow.session import ensure_checkpoint_dir
from dimflow.sources.tables import read_table

ABSTAIN, GOOD, BAD = 0, 1, 2

# One line per rule: the measure, up to which value it votes good, from which value it votes bad.
RULES = (
    ("symbol_share", 0.02, 0.10),
    ("capital_share", 0.10, 0.50),
    ("shouting_share", 0.02, 0.30),
    ("repeat_share", 0.05, 0.30),
    ("duplicate_line_share", 0.00, 0.60),
    ("sameness", 0.60, 0.90),
    ("fragment_share", 0.30, 0.80),
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_window_words(words: Words, size: int = 3) -> np.ndarray:
    """Per text, how many words lie in a ``size``-word window that the text holds twice or more."""
    at = inside_one_text(words.offsets, size)
    keys = window_hashes(words.codes.astype(np.uint64) + np.uint64(1), size)[at]
    keys = mixed(keys ^ mixed(words.owners[at].astype(np.uint64)))
    ordered = np.sort(keys)
    twice = distinct(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(words.codes), bool)
    if len(twice):
        found = twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys
        for shift in range(size):
            covered[at[found] + shift] = True
    total = np.concatenate([[0], np.cumsum(covered)])
    return total[words.offsets[1:]] - total[words.offsets[:-1]]


def line_measures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: lines holding a word, those equal to an earlier one, those ending a sentence."""
    lists = pc.split_pattern(texts, "\n")
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    owners = np.repeat(np.arange(len(texts)), sizes)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    wordy = pc.match_substring_regex(encoded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    ended = pc.match_substring_regex(encoded.dictionary, r"[.?:;!…。]\s*$").to_numpy(zero_copy_only=False)
    kept = wordy[codes]
    owners, codes = owners[kept], codes[kept]
    n_lines = np.bincount(owners, minlength=len(texts))
    different = distinct(owners * max(len(encoded.dictionary), 1) + codes) // max(len(encoded.dictionary), 1)
    n_distinct = np.bincount(different, minlength=len(texts))
    return n_lines, n_lines - n_distinct, np.bincount(owners, weights=ended[codes], minlength=len(texts))


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """All measures the rules and the base filter use, one value per text."""
    texts = as_strings(texts)
    words = split_words(texts)
    vocabulary = words.vocabulary
    by_word = lambda values: words.per_text(values.to_numpy(zero_copy_only=False).astype(np.int64))
    n_lines, n_dup_lines, n_ended = line_measures(texts)
    n_words = words.counts
    each = np.maximum(n_words, 1)
    symbols = by_word(pc.count_substring_regex(vocabulary, r"[#*$%&|<>]"))
    repeats = repeated_window_words(words)
    seen = distinct(words.owners * max(len(vocabulary), 1) + words.codes) // max(len(vocabulary), 1)
    capitals = pc.and_(pc.utf8_is_upper(vocabulary), pc.greater(pc.utf8_length(vocabulary), 1))
    out = {
        "n_words": n_words,
        "word_chars": by_word(pc.utf8_length(vocabulary)),
        "n_symbols": symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": repeats,
        "symbol_share": symbols / each,
        "capital_share": by_word(capitals) / each,
        "shouting_share": by_word(pc.ends_with(vocabulary, "!")) / each,
        "repeat_share": repeats / each,
        "duplicate_line_share": n_dup_lines / np.maximum(n_lines, 1),
        # Share of words that are repeats, out of what a text of this length usually has.
        "sameness": 1 - np.bincount(seen, minlength=len(texts)) / np.minimum(each, 20 + each**0.9),
        "fragment_share": 1 - n_ended / np.maximum(n_lines, 1),
    }
    return out


def votes(measures: dict[str, np.ndarray]) -> np.ndarray:
    """The rules' votes as one number per text, two bits a rule."""
    packed = np.zeros(len(measures["n_words"]), np.int64)
    for place, (name, good, bad) in enumerate(RULES):
        value = measures[name]
        vote = np.where(value >= bad, BAD, np.where(value <= good, GOOD, ABSTAIN))
        packed |= np.where(measures["n_words"] > 0, vote, ABSTAIN) << (2 * place)
    return packed


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunked(batches):
        found = measure(batch.column("text"))
        columns = [pa.array(found[name], pa.int64()) for name in MEASURES]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), *columns, pa.array(votes(found), pa.int64())],
            names=["doc_id", *MEASURES, "votes"],
        )


def measured_documents(documents: DataFrame) -> DataFrame:
    """Per document its base measures and the packed votes of :data:`RULES`."""
    schema = "doc_id long, " + ", ".join(f"{name} long" for name in MEASURES) + ", votes long"
    return documents.select("doc_id", "text").mapInArrow(_measured, schema)


def fit_rules(
    patterns: np.ndarray, counts: np.ndarray, rounds: int = 60, false_alarms: float = 0.002
) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over distinct vote patterns.

    Returns the log-odds of "good" for every pattern and, per rule, the
    estimated share of votes "good" and "bad" on good and on bad texts. The rules'
    limits are set so wide that good texts hardly ever trip one, so a vote
    "bad" on a good text is never rated likelier than ``false_alarms``. That
    also keeps the two classes from changing places.
    """
    cast = np.stack([(patterns >> (2 * rule)) & 3 for rule in range(len(RULES))], axis=1)
    shown = cast[:, :, None] == [GOOD, BAD]  # an abstention says nothing either way
    prior = np.array([[0.998, 0.002], [0.70, 0.30]])  # votes good and bad, on good and on bad texts
    strength = 10 + 0.02 * counts.sum()
    chances = np.repeat(prior[None], len(RULES), axis=0)
    good_share = 0.8
    odds = np.zeros(len(patterns))
    for _ in range(rounds):
        logs = np.log(chances)
        evidence = np.einsum("prv,rv->p", shown, logs[:, 0] - logs[:, 1])
        odds = evidence + np.log(good_share / (1 - good_share))
        good = counts / (1 + np.exp(-np.clip(odds, -500, 500)))
        weight = np.stack([good, counts - good])
        tally = np.einsum("cp,prv->rcv", weight, shown) + strength * prior
        chances = tally / tally.sum(axis=2, keepdims=True)
        chances[:, 0, 1] = np.minimum(chances[:, 0, 1], false_alarms)
        good_share = (good.sum() + 8) / (counts.sum() + 10)
    return odds, chances


def posteriors(measured: DataFrame) -> dict[int, float]:
    """Probability of being good per vote pattern, fitted on the whole table ``measured``.

    The fit reads the number of documents per pattern, at most 3 ** rules rows
    whatever the size of the corpus.
    """
    tally = measured.groupBy("votes").count().toPandas()
    odds, _ = fit_rules(tally["votes"].to_numpy(np.int64), tally["count"].to_numpy(float))
    return {int(v): float(1 / (1 + np.exp(-np.clip(o, -500, 500)))) for v, o in zip(tally["votes"], odds)}


def good_documents(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that :func:`with_verdict` keeps, each judged by its own text.

    Texts are measured again where they are read, which costs less than bringing
    verdicts and texts together by a shuffle.
    """
    good = {votes for votes, chance in posteriors(measured_documents(documents)).items() if chance >= least}

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunked(batches):
            found = measure(batch.column("text"))
            failed = (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
            yield batch.filter(pa.array(~failed & np.isin(votes(found), list(good))))

    return documents.mapInArrow(keep, documents.schema)


def judged_documents(documents: DataFrame) -> DataFrame:
    """Measures, votes and ``quality``, the posterior probability that a document is good."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    measured = measured_documents(documents).checkpoint()
    rows = list(posteriors(measured).items())
    posterior = spark.createDataFrame(rows, "votes long, quality double")
    return measured.join(F.broadcast(posterior), "votes")


def with_verdict(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """Add ``base_failed`` (too short or mostly repeated) and ``kept``."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged_documents(documents).withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("quality") >= least)
    )


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every document's measures, whether it fails the base filter and whether it is kept."""
    judged = with_verdict(read_table(spark, base, "documents"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept", "quality")
