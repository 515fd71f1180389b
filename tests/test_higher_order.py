"""Higher-order array and map functions: one case for each rule about NULLs, lengths and keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dimflow.plans import skills


def evaluate(spark, kind, value, expression):
    """``expression`` over a column ``x`` that holds one value."""
    return spark.createDataFrame([(value,)], f"x {kind}").select(expression.alias("y")).first()["y"]


@pytest.mark.parametrize(
    ("values", "odd", "times_ten", "below_ten", "total"),
    [
        ([12, 5], [5], [120, 50], False, 17.0),
        ([2, None], [], [20, None], None, None),
        ([12, None], [], [120, None], False, None),
        ([], [], [], True, 0.0),
        (None, None, None, None, None),
    ],
)
def test_number_arrays(spark, values, odd, times_ten, below_ten, total):
    run = lambda expression: evaluate(spark, "array<bigint>", values, expression)
    assert run(F.filter("x", lambda n: n % 2 == 1)) == odd
    assert run(F.transform("x", skills.times(10))) == times_ten
    assert run(F.forall("x", lambda n: n < 10)) is below_ten
    assert run(skills.total(F.col("x"))) == total


@pytest.mark.parametrize(
    ("values", "starts"), [(["weld", None, "joinery"], True), (["weld", None], None), (["weld"], False), ([], False)]
)
def test_exists_has_three_values(spark, values, starts):
    assert evaluate(spark, "array<string>", values, F.exists("x", lambda s: s.startswith("j"))) is starts


def test_zip_with_pads_the_shorter_side(spark):
    df = spark.createDataFrame([([4], ["weld", "saw"])], "n array<bigint>, s array<string>")
    joined = F.zip_with("n", "s", lambda n, s: F.concat_ws("/", n.cast("string"), s))
    assert df.select(joined.alias("y")).first()["y"] == ["4/weld", "saw"]


def test_upper_cased_keys_that_collide_keep_the_greatest_key(spark):
    keys = F.map_keys("x")
    greatest = F.map_filter("x", lambda k, v: ~F.exists(keys, lambda o: (F.upper(o) == F.upper(k)) & (o > k)))
    upper = F.transform_keys(greatest, lambda k, v: F.upper(k))
    assert evaluate(spark, "map<string,bigint>", {"saw": 7, "Saw": 2, "oil": 1}, upper) == {"SAW": 7, "OIL": 1}
    assert evaluate(spark, "map<string,bigint>", {}, upper) == {}
    assert evaluate(spark, "map<string,bigint>", None, upper) is None


def test_map_zip_with_is_null_where_a_key_is_missing(spark):
    df = spark.createDataFrame([({"saw": 3, "oil": 1}, {"saw": 4})], "a map<string,bigint>, b map<string,bigint>")
    added = F.map_zip_with("a", "b", lambda k, a, b: a + b)
    assert df.select(added.alias("y")).first()["y"] == {"saw": 7, "oil": None}
