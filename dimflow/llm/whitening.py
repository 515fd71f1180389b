"""Whitening of embeddings by the principal components of their covariance.

Entries are scaled to integers, so counts and sums are exact. The covariance
is added up from one small matrix per task. Its eigenvectors are first found in
single precision, which is fast but leaves errors around 1e-6, and then
corrected in double precision by matrix products alone (Ogita and Aishima).
Each correction squares the error, so a few are enough. Vectors whose eigenvalues lie too close to
be told apart at the present accuracy are turned as a group instead: the
matrix restricted to their span is small and is solved directly.

Odd input: rows whose vector is null, empty, or holds a null, NaN or infinite
entry are left out, and so are vectors of another length than the most frequent
one (of several, the greatest). Entries must stay below 2**40 in size. Repeated
rows count as often as they occur, rows without an id are kept, extra columns
are ignored. Along a component without variance there is nothing to scale, so
``whitened`` is null there. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.sources.tables import read_table

SCALE, SHIFT = 64, 1_000_000
ROWS_AT_ONCE = 1 << 14
# The sums of all tasks are added up in this many tasks before they meet on the Spark driver.
SUM_TASKS = 8
# Rounding errors divided by a smaller gap than this would turn vectors too far for a linear correction.
CLOSE = np.finfo(float).eps ** 0.5
SCHEMA = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


# ---------------------------------------------------------------- eigenvectors


def close_groups(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Places of ascending ``values``, cut wherever neighbours are more than ``gap`` apart."""
    return np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > gap) + 1)


def refined(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One correction of approximate eigenvectors (columns) of a symmetric matrix.

    Returns the eigenvalues, ascending, and the corrected vectors.
    """
    size = np.linalg.norm(matrix)
    lost = np.eye(len(matrix)) - vectors.T @ vectors  # how far the vectors are from orthonormal
    image = vectors.T @ matrix @ vectors
    image = (image + image.T) / 2  # rounding must not turn two vectors by different angles
    values = np.diag(image) / (1 - np.diag(lost))
    order = np.argsort(values)
    values, vectors = values[order], vectors[:, order]
    lost, image = lost[np.ix_(order, order)], image[np.ix_(order, order)]
    doubt = 2 * (np.linalg.norm(image - np.diag(values)) + size * np.linalg.norm(lost))
    groups = close_groups(values, max(doubt, size * CLOSE))

    group = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
    apart = group[:, None] != group[None, :]
    gaps = np.where(apart, values[None, :] - values[:, None], 1.0)
    change = np.where(apart, (image + values[None, :] * lost) / gaps, lost / 2)
    vectors = vectors + vectors @ change

    for places in groups:
        if len(places) > 1:
            span = np.linalg.qr(vectors[:, places])[0]
            inside = span.T @ matrix @ span
            middle = np.trace(inside) / len(places) * np.eye(len(places))
            values[places], turn = np.linalg.eigh((inside + inside.T) / 2 - middle)
            values[places] += middle[0, 0]
            vectors[:, places] = span @ turn
    return values, vectors


def principal_components(covariance: np.ndarray, rounds: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) to double precision."""
    largest = np.abs(covariance).max(initial=0.0)
    if largest == 0:
        return np.zeros(len(covariance)), np.eye(len(covariance))
    scaled = covariance / largest
    vectors = np.linalg.eigh(scaled.astype(np.float32))[1].astype(np.float64)
    for _ in range(rounds):
        values, vectors = refined(scaled, vectors)
    vectors = vectors / np.linalg.norm(vectors, axis=0)
    return values[::-1] * largest, vectors[:, ::-1]


# ---------------------------------------------------------------- passes over the vectors


def scaled_vectors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and scaled entries (whole numbers held as doubles) of the usable vectors."""
    for whole in batches:
        for start in range(0, whole.num_rows, ROWS_AT_ONCE):
            batch = whole.slice(start, ROWS_AT_ONCE)
            batch = batch.filter(pc.equal(pc.list_value_length(batch.column("vector")), length))
            entries = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            matrix = entries.reshape(-1, length)
            usable = np.isfinite(matrix).all(axis=1)
            yield batch.column("vec_id").filter(pa.array(usable)), np.floor(SCALE * matrix[usable]) + SHIFT


def _totals(length: int) -> Callable:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length + 1, np.int64)
        for _, vectors in scaled_vectors(batches, length):
            total[:-1] += vectors.astype(np.int64).sum(axis=0)
            total[-1] += len(vectors)
        yield pa.RecordBatch.from_arrays([pa.array(range(length + 1)), pa.array(total)], names=["place", "total"])

    return add


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for packed in batch.column("products").to_pylist():
            part = np.frombuffer(packed)
            total = part if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["products"])


def mean_products(vectors: DataFrame, length: int, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Mean outer product of ``centred(entries)``: a covariance, if the results have mean 0."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, entries in scaled_vectors(batches, length):
            moved = centred(entries)
            total = moved.T @ moved if total is None else total + moved.T @ moved
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["products"])

    parts = vectors.mapInArrow(multiply, "products binary").repartition(SUM_TASKS)
    sums = [np.frombuffer(row["products"]) for row in parts.mapInArrow(_summed, "products binary").collect()]
    total = np.sum(sums, axis=0)
    return total.reshape(int(len(total) ** 0.5), -1) / n


def whitened(vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row per usable vector and component, from a table with ``vec_id`` and ``vector``.

    ``deviation`` is the squared distance from the mean times n squared, exact
    (null where it would not fit into 64 bits), ``whitened`` the coordinate with
    unit variance, ``explained`` the component's share of the variance, and
    ``identity_error`` the largest difference between the covariance of all
    whitened coordinates and the identity.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "vector")
    sizes = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("length")).count()
    usual = sizes.orderBy(F.desc("count"), F.desc("length")).first()
    length = usual["length"] if usual else 1
    rows = vectors.mapInArrow(_totals(length), "place long, total long").groupBy("place").agg(F.sum("total")).collect()
    totals = np.zeros(length + 1, np.int64)
    for place, total in rows:
        totals[place] = total
    sums, n = totals[:-1], int(totals[-1])
    if n == 0:
        return spark.createDataFrame([], SCHEMA)

    mean = sums / n
    covariance = mean_products(vectors, length, n, lambda entries: entries - mean)
    values, axes = principal_components(covariance)
    variance = np.trace(covariance)
    values, axes = values[:components], axes[:, :components]
    spread = values > variance * length * np.finfo(float).eps
    scale = np.sqrt(np.where(spread, values, 1.0))
    project = lambda entries: (entries - mean) @ axes / scale
    error = None
    if spread.any():
        measured = mean_products(vectors, length, n, lambda entries: project(entries)[:, spread])
        error = float(np.abs(measured - np.eye(int(spread.sum()))).max())
    explained = pa.array(values / variance if variance > 0 else [None] * len(values), pa.float64())

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for ids, entries in scaled_vectors(batches, length):
            away = ((n * (entries - mean)) ** 2).sum(axis=1)
            exact = ((n * entries.astype(np.int64) - sums) ** 2).sum(axis=1)
            each = np.repeat(np.arange(len(ids)), count)
            number = np.tile(np.arange(count), len(ids))
            yield pa.RecordBatch.from_arrays(
                [
                    ids.cast(pa.int64()).take(pa.array(each)),
                    pa.array(number + 1, pa.int32()),
                    pa.array(np.full(len(each), n)),
                    pa.array(exact, mask=away > 2.0**62).take(pa.array(each)),
                    pa.array(project(entries).ravel(), mask=~spread[number]),
                    explained.take(pa.array(number)),
                    pa.array([error] * len(each), pa.float64()),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(transform, SCHEMA)


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The first 32 whitened coordinates of every embedding."""
    return whitened(read_table(spark, base, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
