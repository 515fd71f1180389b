"""Skill profile jobs: higher-order functions over arrays and maps.

Table ``skill_profiles`` holds per profile a ``skills`` array, a parallel
``ratings`` array (lengths may differ), the current ``skills_map`` and the
``prior_skills_map``. Arrays and maps may be NULL, empty or hold NULL
elements, and map keys may differ only in case.

All array and map work runs row by row inside the JVM with Spark's
higher-order functions, so no Python runs and nothing is shuffled, except
for :func:`skill_popularity`, which aggregates across profiles.
Three-valued logic is kept: a predicate over a NULL element is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.sources.tables import read_table


def _profiles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "skill_profiles")


def times(factor: int):
    """A reusable element function: multiply by ``factor``."""
    return lambda x: x * factor


def plus(amount: int):
    """A reusable element function: add ``amount``."""
    return lambda x: x + amount


def skill_name_lengths(spark: SparkSession, base: str) -> DataFrame:
    """Length in characters of every skill, position by position."""
    df = _profiles(spark, base)
    return df.select("profile_id", F.transform("skills", F.length).alias("skill_lengths"))


SKILL_NAME_LENGTHS_SQL = """
SELECT profile_id, list_transform(skills, lambda x: length(x)::INT) AS skill_lengths FROM skill_profiles
"""


def ratings_scaled(spark: SparkSession, base: str) -> DataFrame:
    """Every rating times ten, and plus ten, element by element."""
    df = _profiles(spark, base)
    return df.select(
        "profile_id",
        F.transform("ratings", times(10)).alias("ratings_x10"),
        F.transform("ratings", plus(10)).alias("ratings_plus10"),
    )


RATINGS_SCALED_SQL = """
SELECT profile_id, list_transform(ratings, lambda x: x * 10) AS ratings_x10,
       list_transform(ratings, lambda x: x + 10) AS ratings_plus10
FROM skill_profiles
"""


def odd_ratings(spark: SparkSession, base: str) -> DataFrame:
    """The odd ratings of each profile, in order; NULL elements dropped."""
    df = _profiles(spark, base)
    return df.select("profile_id", F.filter("ratings", lambda x: x % 2 == 1).alias("odd_ratings"))


ODD_RATINGS_SQL = """
SELECT profile_id, list_filter(ratings, lambda x: x % 2 = 1) AS odd_ratings FROM skill_profiles
"""


def has_j_skill(spark: SparkSession, base: str) -> DataFrame:
    """Whether some skill starts with lower-case ``j``: true, false or unknown."""
    df = _profiles(spark, base)
    return df.select("profile_id", F.exists("skills", lambda s: s.startswith("j")).alias("has_j_skill"))


HAS_J_SKILL_SQL = """
SELECT profile_id,
       CASE WHEN skills IS NULL THEN NULL
            WHEN len(list_filter(skills, lambda x: starts_with(x, 'j'))) > 0 THEN TRUE
            WHEN len(list_filter(skills, lambda x: x IS NULL)) > 0 THEN NULL
            ELSE FALSE END AS has_j_skill
FROM skill_profiles
"""


def ratings_all_below(spark: SparkSession, base: str) -> DataFrame:
    """Whether every rating is below 5, and below 10, in three-valued logic."""
    df = _profiles(spark, base)
    return df.select(
        "profile_id",
        F.forall("ratings", lambda r: r < 5).alias("all_below_5"),
        F.forall("ratings", lambda r: r < 10).alias("all_below_10"),
    )


def _all_below_sql(n: int) -> str:
    return f"""CASE WHEN ratings IS NULL THEN NULL
            WHEN len(list_filter(ratings, lambda x: x >= {n})) > 0 THEN FALSE
            WHEN len(list_filter(ratings, lambda x: x IS NULL)) > 0 THEN NULL
            ELSE TRUE END"""


RATINGS_ALL_BELOW_SQL = f"""
SELECT profile_id, {_all_below_sql(5)} AS all_below_5, {_all_below_sql(10)} AS all_below_10
FROM skill_profiles
"""


def total(ratings: Column) -> Column:
    """Left fold of the ratings into a double sum (NULL if any element is NULL)."""
    return F.aggregate(ratings, F.lit(0.0), lambda acc, r: acc + r)


def ratings_total(spark: SparkSession, base: str) -> DataFrame:
    """Sum of the ratings as a double, and the sum plus a finishing bonus of 100."""
    df = _profiles(spark, base)
    return df.select(
        "profile_id",
        total(F.col("ratings")).alias("rating_total"),
        F.aggregate("ratings", F.lit(0.0), lambda acc, r: acc + r, plus(100)).alias("rating_total_plus_100"),
    )


RATINGS_TOTAL_SQL = """
SELECT profile_id, t AS rating_total, t + 100 AS rating_total_plus_100 FROM (
  SELECT profile_id,
         CASE WHEN ratings IS NULL THEN NULL
              WHEN len(list_filter(ratings, lambda x: x IS NULL)) > 0 THEN NULL
              ELSE COALESCE(list_sum(ratings), 0)::DOUBLE END AS t
  FROM skill_profiles)
"""


def skill_rating_labels(spark: SparkSession, base: str) -> DataFrame:
    """``rating --> skill`` labels by position, and each rating added to itself plus ten."""
    df = _profiles(spark, base)
    labels = F.zip_with(
        "ratings", "skills", lambda r, s: F.concat_ws(" --> ", r.cast("string"), s)
    )
    sums = F.transform("ratings", lambda r: r + plus(10)(r))
    return df.select("profile_id", labels.alias("labels"), sums.alias("rating_sums"))


SKILL_RATING_LABELS_SQL = """
SELECT profile_id,
       CASE WHEN ratings IS NULL OR skills IS NULL THEN NULL ELSE
         list_transform(range(1, greatest(len(ratings), len(skills)) + 1),
           lambda i: concat_ws(' --> ', ratings[i]::VARCHAR, skills[i])) END AS labels,
       list_transform(ratings, lambda r: r + (r + 10)) AS rating_sums
FROM skill_profiles
"""


def skill_profile_flatten(spark: SparkSession, base: str) -> DataFrame:
    """One row per position of the parallel skill and rating lists (NULL lists count as empty)."""
    df = _profiles(spark, base)
    empty_skills = F.array().cast("array<string>")
    empty_ratings = F.array().cast("array<bigint>")
    zipped = F.arrays_zip(
        F.coalesce("skills", empty_skills).alias("skill"),
        F.coalesce("ratings", empty_ratings).alias("rating"),
    )
    exploded = df.select("profile_id", "emp_id", F.posexplode(zipped).alias("pos", "pair"))
    return exploded.select(
        "profile_id",
        "emp_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("pair.skill").alias("skill"),
        F.col("pair.rating").alias("rating"),
    )


SKILL_PROFILE_FLATTEN_SQL = """
SELECT profile_id, emp_id, i::INT AS position, COALESCE(skills, [])[i] AS skill, COALESCE(ratings, [])[i] AS rating
FROM (SELECT *, unnest(range(1, greatest(len(COALESCE(skills, [])), len(COALESCE(ratings, []))) + 1)) AS i
      FROM skill_profiles)
"""


def _entries(df: DataFrame, map_col: Column, value_name: str) -> DataFrame:
    return df.select("profile_id", F.explode(map_col).alias("skill", value_name))


def high_rated_skills(spark: SparkSession, base: str) -> DataFrame:
    """Entries of the current skill map rated above 8."""
    df = _profiles(spark, base)
    return _entries(df, F.map_filter("skills_map", lambda k, v: v > 8), "rating")


HIGH_RATED_SKILLS_SQL = """
SELECT profile_id, e.key AS skill, e.value AS rating
FROM (SELECT profile_id, unnest(map_entries(skills_map)) AS e FROM skill_profiles)
WHERE e.value > 8
"""


def skills_containing_e(spark: SparkSession, base: str) -> DataFrame:
    """Entries of the current skill map whose name contains lower-case ``e``."""
    df = _profiles(spark, base)
    return _entries(df, F.map_filter("skills_map", lambda k, v: k.contains("e")), "rating")


SKILLS_CONTAINING_E_SQL = """
SELECT profile_id, e.key AS skill, e.value AS rating
FROM (SELECT profile_id, unnest(map_entries(skills_map)) AS e FROM skill_profiles)
WHERE contains(e.key, 'e')
"""


def skill_rating_combined(spark: SparkSession, base: str) -> DataFrame:
    """Current and prior ratings key by key, and their sum."""
    df = _profiles(spark, base)
    combined = F.map_zip_with(
        "skills_map",
        "prior_skills_map",
        lambda k, now, prior: F.struct(
            now.alias("rating_now"), prior.alias("rating_prior"), (now + prior).alias("combined")
        ),
    )
    exploded = df.select("profile_id", F.explode(combined).alias("skill", "r"))
    return exploded.select("profile_id", "skill", "r.rating_now", "r.rating_prior", "r.combined")


SKILL_RATING_COMBINED_SQL = """
WITH p AS (SELECT * FROM skill_profiles WHERE skills_map IS NOT NULL AND prior_skills_map IS NOT NULL),
k AS (SELECT profile_id, unnest(list_distinct(list_concat(map_keys(skills_map), map_keys(prior_skills_map)))) AS skill FROM p)
SELECT k.profile_id, k.skill, p.skills_map[k.skill] AS rating_now, p.prior_skills_map[k.skill] AS rating_prior,
       p.skills_map[k.skill] + p.prior_skills_map[k.skill] AS combined
FROM k JOIN p USING (profile_id)
"""


def skill_keys_upper(spark: SparkSession, base: str) -> DataFrame:
    """Upper-cased skill names; of keys that collide, the binary-greatest original wins.

    Losing entries are removed inside the row before ``transform_keys``, so
    the upper-cased map never holds a duplicate key.
    """
    df = _profiles(spark, base)
    m = F.col("skills_map")
    keys = F.map_keys(m)
    winners = F.map_filter(
        m,
        lambda k, v: ~F.exists(keys, lambda other: (F.upper(other) == F.upper(k)) & (other > k)),
    )
    upper = F.transform_keys(winners, lambda k, v: F.upper(k))
    return _entries(df, upper, "rating")


SKILL_KEYS_UPPER_SQL = """
SELECT profile_id, upper(e.key) AS skill, arg_max(e.value, e.key) AS rating
FROM (SELECT profile_id, unnest(map_entries(skills_map)) AS e FROM skill_profiles)
GROUP BY profile_id, upper(e.key)
"""


def skill_ratings_x100(spark: SparkSession, base: str) -> DataFrame:
    """Every current rating times 100, names unchanged."""
    df = _profiles(spark, base)
    scaled = F.transform_values("skills_map", lambda k, v: times(100)(v))
    return _entries(df, scaled, "rating_x100")


SKILL_RATINGS_X100_SQL = """
SELECT profile_id, e.key AS skill, e.value * 100 AS rating_x100
FROM (SELECT profile_id, unnest(map_entries(skills_map)) AS e FROM skill_profiles)
"""


def skill_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Per skill, ignoring case: profiles listing it and its mean current rating."""
    df = _profiles(spark, base)
    entries = _entries(df, F.col("skills_map"), "rating").withColumn("skill", F.lower("skill"))
    return entries.groupBy("skill").agg(
        F.countDistinct("profile_id").cast("bigint").alias("profiles"),
        F.avg("rating").alias("avg_rating"),
    )


SKILL_POPULARITY_SQL = """
SELECT lower(e.key) AS skill, count(DISTINCT profile_id)::BIGINT AS profiles, avg(e.value) AS avg_rating
FROM (SELECT profile_id, unnest(map_entries(skills_map)) AS e FROM skill_profiles)
GROUP BY 1
"""
