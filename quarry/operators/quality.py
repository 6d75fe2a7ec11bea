"""Data-quality operators: exact repeats, invalid values and assumed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULLs compare equal, nested values element by element.

    Planned as a hash aggregation on every column with a partial step per task, so
    copies of one row collapse before the shuffle however many there are.
    """
    return df.distinct()


def split_valid(df: DataFrame, valid: Column) -> tuple[DataFrame, DataFrame]:
    """Rows where ``valid`` is true, and the rest (where it is false or NULL)."""
    flag = F.coalesce(valid, F.lit(False))
    return df.where(flag), df.where(~flag)


def key_collisions(df: DataFrame, keys: list[str], rows_name: str, distinct_name: str) -> DataFrame:
    """Key values held by two or more rows, with their row and distinct-row counts.

    Rows are first counted per distinct full row (copies collapse map-side), then per
    key, so neither step gathers the rows of one key in a single place.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("__copies").cast("bigint").alias(rows_name),
        F.count(F.lit(1)).alias(distinct_name),
    )
    return per_key.where(F.col(rows_name) >= 2)
