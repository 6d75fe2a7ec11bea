"""Analyses of the prize table: one row per prize, its laureates nested as an array.

``(category, year)`` is not a key: many prizes share it and rows may repeat. Categories
are compared as exact strings. Nested records are reshaped in place wherever the result
keeps one row per prize, so those jobs need no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.udfs import keep_struct_fields_udf
from quarry.operators.nested import (
    count_rows_and_elements,
    flatten_elements,
    mean_array_length,
    prune_elements,
    prune_elements_per_row,
)
from quarry.operators.quality import drop_exact_repeats, key_collisions
from quarry.sources import output_dir, read_table, write_table
from quarry.sources.tables import LAUREATE


def _prizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "prizes")


PRIZES_PER_CATEGORY_SQL = "SELECT category, count(*) AS count FROM prizes GROUP BY category"


def prizes_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of prize rows per category."""
    return _prizes(spark, base_dir).groupBy("category").agg(F.count(F.lit(1)).alias("count"))


_SHARING_SQL = """
SELECT category, avg(len(laureates)) AS nlaureates_avg FROM prizes GROUP BY category
"""
PRIZE_SHARING_BY_CATEGORY_SQL = _SHARING_SQL + "ORDER BY nlaureates_avg DESC NULLS LAST\n"


def _sharing(spark: SparkSession, base_dir: str) -> DataFrame:
    return mean_array_length(_prizes(spark, base_dir), ["category"], "laureates", "nlaureates_avg")


def prize_sharing_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean number of laureates per prize in each category, largest first."""
    return _sharing(spark, base_dir).orderBy(F.desc_nulls_last("nlaureates_avg"), F.asc("category"))


MOST_SHARED_CATEGORY_SQL = f"""
SELECT * FROM ({_SHARING_SQL}) s WHERE nlaureates_avg IS NOT NULL
ORDER BY nlaureates_avg DESC, category ASC LIMIT 1
"""


def most_shared_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The category with the highest mean number of laureates per prize."""
    known = _sharing(spark, base_dir).where(F.col("nlaureates_avg").isNotNull())
    return known.orderBy(F.desc("nlaureates_avg"), F.asc("category")).limit(1)


LAUREATES_PER_CATEGORY_SQL = """
SELECT category, count(*) AS prizes, CAST(coalesce(sum(len(laureates)), 0) AS BIGINT) AS n_laureates
FROM prizes GROUP BY category
"""


def laureates_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prizes and laureate entries per category."""
    return count_rows_and_elements(_prizes(spark, base_dir), ["category"], "laureates", "prizes", "n_laureates")


LAUREATE_FIRSTNAMES_PRUNE_SQL = """
SELECT category, overAllMotivation, year,
       list_transform(laureates, lambda x: CASE WHEN x IS NULL THEN NULL
                                           ELSE struct_pack(firstname := x.firstname) END) AS laureates
FROM prizes
"""


def laureate_firstnames_prune(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prize table unchanged except that each laureate keeps only its first name."""
    return prune_elements(_prizes(spark, base_dir), "laureates", ["firstname"])


def laureate_firstnames_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same first-name pruning, done by a Python UDF over each whole array."""
    prune = keep_struct_fields_udf(LAUREATE, ["firstname"])
    return _prizes(spark, base_dir).withColumn("laureates", prune(F.col("laureates")))


LAUREATE_FIRSTNAMES_REGROUP_ROWID_SQL = """
SELECT category, year, list_transform(laureates, lambda x: struct_pack(firstname := x.firstname)) AS laureates
FROM prizes WHERE len(laureates) > 0
"""


def laureate_firstnames_regroup_rowid(spark: SparkSession, base_dir: str) -> DataFrame:
    """First names regrouped per original prize row; rows without laureates dropped."""
    return prune_elements_per_row(_prizes(spark, base_dir), ["category", "year"], "laureates", ["firstname"])


LAUREATES_FLAT_SQL = """
SELECT p.category, p.year, CAST(t.i - 1 AS INTEGER) AS position,
       p.laureates[t.i].id AS laureate_id, p.laureates[t.i].firstname AS firstname,
       p.laureates[t.i].surname AS surname, p.laureates[t.i].motivation AS motivation,
       p.laureates[t.i].share AS share
FROM prizes p, range(1, coalesce(len(p.laureates), 0) + 1) t(i)
"""


def laureates_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per laureate entry, with its prize's category and year and its position."""
    fields = {
        "laureate_id": "id",
        "firstname": "firstname",
        "surname": "surname",
        "motivation": "motivation",
        "share": "share",
    }
    return flatten_elements(_prizes(spark, base_dir), ["category", "year"], "laureates", fields)


REPEAT_LAUREATES_SQL = """
WITH flat AS (
  SELECT p.category, p.year, p.laureates[t.i].id AS laureate_id
  FROM prizes p, range(1, coalesce(len(p.laureates), 0) + 1) t(i))
SELECT laureate_id, count(*) AS entries, count(DISTINCT {'c': category, 'y': year}) AS category_years,
       min(year) AS first_year, max(year) AS last_year
FROM flat WHERE laureate_id IS NOT NULL
GROUP BY laureate_id HAVING count(DISTINCT {'c': category, 'y': year}) >= 2
"""


def repeat_laureates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Laureates honoured in more than one (category, year), with the span of their awards.

    ``entries`` counts every appearance of the id, ``category_years`` the distinct
    (category, year) pairs among them, so an entry repeated in a copied prize row or in
    two prizes of the same category and year is not a second award. Two aggregations,
    each partial per task: first to distinct (id, category, year), then per id.
    """
    flat = flatten_elements(_prizes(spark, base_dir), ["category", "year"], "laureates", {"laureate_id": "id"})
    awards = (
        flat.where(F.col("laureate_id").isNotNull())
        .groupBy("laureate_id", "category", "year")
        .agg(F.count(F.lit(1)).alias("entries"))
    )
    per_laureate = awards.groupBy("laureate_id").agg(
        F.sum("entries").alias("entries"),
        F.count(F.lit(1)).alias("category_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return per_laureate.where(F.col("category_years") >= 2)


PRIZE_GAP_YEARS_SQL = """
WITH span AS (SELECT category, min(year) AS first_year, max(year) AS last_year FROM prizes GROUP BY category),
     every AS (SELECT category, unnest(range(first_year, last_year + 1)) AS year FROM span)
SELECT e.category, CAST(e.year AS INTEGER) AS year FROM every e
WHERE NOT EXISTS (SELECT 1 FROM prizes p WHERE p.category = e.category AND p.year = e.year)
"""


def prize_gap_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Years between a category's first and last prize in which it has no prize row.

    Categories are exact strings. The table is reduced to its distinct (category, year)
    pairs, partial per task; each category's span is a range of at most a few hundred
    years, expanded from one row per category; the gaps are the span's years missing
    from the pairs.
    """
    pairs = _prizes(spark, base_dir).select("category", "year").distinct()
    spans = pairs.groupBy("category").agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    every = spans.select("category", F.explode(F.sequence("first_year", "last_year")).alias("year"))
    return every.join(pairs, ["category", "year"], "left_anti")


PRIZE_KEY_COLLISIONS_SQL = """
SELECT category, year, CAST(sum(c) AS BIGINT) AS prizes, count(*) AS distinct_prizes
FROM (SELECT category, overAllMotivation, year, laureates, count(*) AS c FROM prizes GROUP BY ALL) d
GROUP BY category, year HAVING sum(c) >= 2
"""


def prize_key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """(category, year) pairs held by more than one row: the assumed key does not hold."""
    return key_collisions(_prizes(spark, base_dir), ["category", "year"], "prizes", "distinct_prizes")


INGEST_PRIZES_SQL = "SELECT DISTINCT * FROM prizes"


def ingest_prizes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the nested prize table with exact repeated rows removed."""
    clean = drop_exact_repeats(_prizes(spark, base_dir))
    return write_table(clean, out_dir or output_dir(spark, "ingest_prizes"))
