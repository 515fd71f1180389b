"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. All but
the last keep the columns of ``documents``. :func:`run` writes each result and
reads it again, so a lost executor or a failed stage never costs more than the
stage itself:

1. toxicity: documents that the clause grammar scores as toxic go
2. quality: documents that the weighted quality rules reject go
3. near-duplicates: one document of each group stays
4. repeated passages: text that also occurs earlier is cut out
5. packing: documents become sequences of 2048 tokens
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import near_duplicates, packing, quality, repeated_text, tokens, toxicity
from dimflow.session import new_run_dir
from dimflow.sources.tables import read_table

TOXIC_FROM = 0.7


def beside_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns out of the operators' way in ``_row``."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_row"))


def restored(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that :func:`beside_text` put away, as they were."""
    return rows.select(*[F.col(c) if c in ("doc_id", "text") else F.col("_row")[c].alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is below :data:`TOXIC_FROM`."""
    labels = read_table(spark, sf_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    model = toxicity.fit(docs, labels)
    return restored(toxicity.scored(beside_text(docs), model).where(F.col("toxicity") < TOXIC_FROM), docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base filter and are more likely good than not."""
    return quality.good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur earlier in the corpus."""
    cut = restored(repeated_text.without_repeats(beside_text(docs)), docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.packed_documents(docs, tokens.tokenizer_path(), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; return the packed pieces."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
