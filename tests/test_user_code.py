"""User functions over partitions and groups."""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from dimflow.operators.user_code import map_groups, map_partitions


@pytest.fixture
def small_batches(spark):
    """At most 100 rows in an Arrow batch."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "100")
    yield
    spark.conf.set(key, before)


def test_set_up_runs_once_per_partition(spark, small_batches):
    def numbered(batches):
        run = uuid.uuid4().hex  # the set-up
        for place, batch in enumerate(batches):
            yield {"batch": [place] * len(batch), "run": [run] * len(batch), "id": batch.column("id"), "spare": [0] * len(batch)}

    found = map_partitions(spark.range(0, 3000, 1, 3), numbered, "id int, run string, batch long")
    rows = found.groupBy("run").agg(F.countDistinct("batch").alias("batches"), F.sum("id").alias("total")).collect()
    assert len(rows) == 3 and all(r.batches == 10 for r in rows)
    assert sum(r.total for r in rows) == sum(range(3000))
    assert found.columns == ["id", "run", "batch"]


def test_all_kinds_of_output_are_taken_and_missing_columns_refused(spark):
    def three_kinds(batches):
        for batch in batches:
            yield batch
            yield pa.table({"id": pc.add(batch.column("id"), 100)})
            yield {"id": []}

    found = map_partitions(spark.range(2).coalesce(1), three_kinds, "id double")
    assert sorted(r.id for r in found.collect()) == [0.0, 1.0, 100.0, 101.0]
    with pytest.raises(Exception, match="gave no column name"):
        map_partitions(spark.range(2), three_kinds, "name string").collect()


def test_a_large_group_is_streamed_in_order(spark, small_batches):
    def follow(key, batches):
        rows, largest, last, rising = 0, 0, -1, True
        for batch in batches:
            values = batch.column("v").to_pylist()
            rows, largest = rows + len(values), max(largest, len(values))
            rising = rising and last <= values[0] and values == sorted(values)
            last = values[-1]
        yield {"k": [key[0]], "n": [rows], "largest": [largest], "rising": [rising]}

    df = spark.range(5000).select(F.when(F.col("id") % 10 > 0, "hot").alias("k"), (-F.col("id") % 977 + 977).alias("v"))
    found = map_groups(df.repartition(5), ["k"], follow, "k string, n long, largest long, rising boolean", order=["v"])
    assert sorted(map(tuple, found.collect()), key=str) == [("hot", 4500, 100, True), (None, 500, 100, True)]
    assert map_groups(df.limit(0), ["k"], follow, "k string, n long, largest long, rising boolean").count() == 0
