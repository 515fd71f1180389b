"""Units on a filled calendar, and reference checks, on small tables with known answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from dimflow.operators.references import Rule, judged_keys, keys_of, report
from dimflow.plans import monthly


def test_known_units_are_carried_over_gaps_and_partitions(spark):
    """A hot product over two hundred years, on more range partitions than products."""
    month = lambda n: f"{1800 + n // 12:04d}-{n % 12 + 1:02d}"
    hot = [("hot", month(n), n if n % 40 == 0 else None) for n in range(2400) if n % 5 == 0]
    rows = hot + hot[:3] + [("b", "2024-01", None), ("b", "2025-03", 8), ("b", "2025-03", 2), ("b", "24-1", 1), ("c", "2024-13", 5)]
    found = {}
    for r in monthly.calendar_growth(spark.createDataFrame(rows, "product string, month string, units long"), partitions=17).collect():
        found[r["product"], r.month] = (r.units, r.last_known_units, r.year_ago_units, r.growth)
    known = lambda n: n if n >= 0 and n % 40 == 0 else None
    for n in range(2396):
        before = known(n - 12)
        growth = (n - before) / before if before and known(n) is not None else None
        assert found.pop(("hot", month(n))) == (known(n), n // 40 * 40, before, growth), n
    assert found.pop(("b", "2025-03")) == (10, 10, None, None)
    assert len(found) == 14 and set(found.values()) == {(None, None, None, None)}


def test_a_year_ago_of_zero_gives_no_growth(spark):
    rows = [("a", "2023-01", 0), ("a", "2024-01", 7), ("a", "2025-01", 14)]
    found = monthly.calendar_growth(spark.createDataFrame(rows, "product string, month string, units long"))
    assert [r.growth for r in found.where("month LIKE '%-01'").orderBy("month").collect()] == [None, None, 1.0]


def test_every_rule_reports_even_with_nothing_to_check(spark):
    orders = spark.createDataFrame([(1,), (1,), (2,), (None,)], "customer int")
    customers = spark.createDataFrame([(1,), (None,)], "id long")
    keys = [keys_of(orders, "customer", "refers", "customer"), keys_of(customers, "customer", "exists", "id")]
    rules = [
        Rule("order_customer", "customer", F.col("refers"), F.col("exists") == 0),
        Rule("nothing_here", "product", F.col("refers"), F.col("exists") == 0),
    ]
    judged = judged_keys(keys, ["refers", "exists"], rules)
    assert sorted(map(tuple, report(judged, rules).collect())) == [("nothing_here", 0, 0), ("order_customer", 4, 2)]
    assert sorted(map(str, judged.where("failed > 0").select("key").collect())) == ["Row(key='2')", "Row(key=None)"]
