"""The split join against Spark's own join, with a key that holds half the rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from dimflow.operators.joins import heavy_keys, split_join


def tables(spark):
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 31 > 0, F.col("id") % 50).cast("int")
    left = spark.range(2000).select(key.alias("k"), F.col("id").alias("a"))
    right = spark.range(60).select((F.col("id") % 40).cast("int").alias("k"), F.col("id").alias("b"))
    return left.repartition(3), right.unionByName(spark.createDataFrame([(None, -1)], "k int, b long"))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("close", [False, True])
def test_same_rows_as_a_plain_join(spark, how, close):
    left, right = tables(spark)
    condition = F.col("a") % 3 == F.col("b") % 3 if close else None
    on = (left["k"] == right["k"]) & condition if close else left["k"] == right["k"]
    plain = left.join(right, on, how).select(left["k"], "a", "b")
    found = split_join(left, right, ["k"], condition, how, rows_per_piece=100)
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, plain.collect()))
    assert split_join(left.limit(0), right, ["k"], how=how).count() == 0


def test_a_key_with_half_the_rows_is_spread(spark):
    left, right = tables(spark)
    assert [tuple(r) for r in heavy_keys(left, ["k"], 100).collect()] == [(7, 11)]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        joined = split_join(left, right, ["k"], rows_per_piece=100).where("k = 7").groupBy(F.spark_partition_id()).count()
        assert joined.count() >= 4
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    with pytest.raises(ValueError, match="right rows are copied"):
        split_join(left, right, ["k"], how="full")
