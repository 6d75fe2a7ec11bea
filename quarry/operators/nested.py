"""Operators over arrays of structs: lengths, in-place pruning and flattening.

Rewriting an array in place (``transform``) is a per-row expression with no shuffle;
it is the default way to change the shape of nested records. Flattening uses
``posexplode`` so that each element keeps its position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import (
    keep_struct_fields,
    keep_struct_fields_nulls_as_structs,
    laureate_count,
)


def mean_array_length(df: DataFrame, by: list[str], array: str, name: str) -> DataFrame:
    """Mean number of elements per group; NULL arrays are left out, empty ones count 0."""
    return df.groupBy(*by).agg(F.avg(laureate_count(array)).alias(name))


def count_rows_and_elements(
    df: DataFrame, by: list[str], array: str, rows_name: str, elements_name: str
) -> DataFrame:
    """Rows and total array elements per group; NULL arrays add no elements."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias(rows_name),
        F.sum(F.coalesce(laureate_count(array), F.lit(0))).cast("bigint").alias(elements_name),
    )


def prune_elements(df: DataFrame, array: str, fields: list[str]) -> DataFrame:
    """The same rows with each array element reduced to ``fields``; NULL elements stay."""
    return df.withColumn(array, keep_struct_fields(array, fields))


def prune_elements_per_row(df: DataFrame, keep: list[str], array: str, fields: list[str]) -> DataFrame:
    """Split-and-regroup by original row, computed in place.

    Exploding a row's array and collecting it back on the row's identity gives the row's
    own elements in their order; that is exactly an in-place rewrite of the row, without
    the explode, the generated row id or the shuffle. Rows with NULL or empty arrays
    produce no element and are dropped, and a NULL element becomes a struct of NULLs, as
    an exploded NULL element would.
    """
    return df.where(F.array_size(array) > 0).select(
        *keep, keep_struct_fields_nulls_as_structs(array, fields).alias(array)
    )


def flatten_elements(
    df: DataFrame, keep: list[str], array: str, fields: dict[str, str], position: str = "position"
) -> DataFrame:
    """One row per array element, with its 0-based position and chosen fields.

    ``fields`` maps output names to struct field names. NULL and empty arrays give no
    row; a NULL element gives a row whose fields are all NULL.
    """
    exploded = df.select(*keep, F.posexplode(array).alias(position, "__e"))
    return exploded.select(
        *keep, position, *[F.col("__e").getField(f).alias(out) for out, f in fields.items()]
    )
