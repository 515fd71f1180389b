"""Check rules between tables, such as references to missing rows, in one pass.

Every table contributes the keys it holds or refers to, tagged with the entity
the key belongs to and with the role it plays there. One aggregate counts the
roles per key, for all rules together; a rule then only looks at the counts of
one key. Rows are combined before the shuffle, so a key that most rows refer to
costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``checked`` items of a key of ``entity`` are examined, all of which break the rule where ``broken`` holds.

    Both are expressions over the roles' counts.
    """

    name: str
    entity: str
    checked: Column
    broken: Column


def keys_of(df: DataFrame, entity: str, role: str, key: str) -> DataFrame:
    """One row per row of ``df``: its key of ``entity`` in the given role, as text."""
    return df.select(F.lit(entity).alias("entity"), F.col(key).cast("string").alias("key"), F.lit(role).alias("role"))


def judged_keys(keys: Sequence[DataFrame], roles: Sequence[str], rules: Sequence[Rule]) -> DataFrame:
    """``rule``, ``key``, ``checked`` and ``failed`` for every rule and key with something to check.

    A NULL key refers to nothing: it never counts as present in another role.
    """
    tagged = reduce(DataFrame.unionByName, keys)
    counted = tagged.groupBy("entity", "key").agg(*[F.count_if(F.col("role") == r).alias(r) for r in roles])
    verdicts = F.array(
        *[
            F.when(
                F.col("entity") == rule.entity,
                F.struct(
                    F.lit(rule.name).alias("rule"),
                    rule.checked.cast("long").alias("checked"),
                    F.when(rule.broken | F.col("key").isNull(), rule.checked).otherwise(0).cast("long").alias("failed"),
                ),
            )
            for rule in rules
        ]
    )
    each = counted.select("key", F.explode(verdicts).alias("v")).where(F.col("v").isNotNull())
    return each.select("v.rule", "key", "v.checked", "v.failed").where("checked > 0")


def report(judged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows checked and failed per rule, with zeros for a rule that had nothing to check."""
    none = judged.sparkSession.createDataFrame([(r.name, 0, 0) for r in rules], "rule string, checked long, failed long")
    found = judged.select("rule", "checked", "failed").unionByName(none)
    return found.groupBy("rule").agg(F.sum("checked").alias("checked"), F.sum("failed").alias("failed"))
