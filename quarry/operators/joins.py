"""Joins of a large fact table with dimensions and grouped results.

They are plain left joins: adaptive execution broadcasts small sides by their size in bytes
and splits the partitions of hot keys at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.storage import output_dir, write_table


def join_bounded(
    fact: DataFrame,
    small: DataFrame,
    key: str | list[str],
    max_rows: int = 100_000,
) -> DataFrame:
    """``fact LEFT JOIN small USING (key)``, broadcasting ``small`` only when it is small.

    ``small`` is meant to be a grouped result, such as one mean per continent: one row
    per key, narrow, and usually a handful of rows however large ``fact`` grows. Its
    row count is checked first with a bounded action (it stops after ``max_rows + 1``
    rows); within the bound it is broadcast, so the fact is never shuffled on a key
    with few values. Beyond the bound it is joined like any dimension.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        small = F.broadcast(small)
    return fact.join(small, key, "left")


def keyed_left_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    renamed_key: str,
) -> DataFrame:
    """Left join on ``fact[fact_key] == dim[dim_key]`` keeping both keys.

    The dimension key is renamed to ``renamed_key`` so that the result has no ambiguous
    column and can be written out; it is NULL where the fact row has no match.
    """
    right = dim.withColumnRenamed(dim_key, renamed_key).withColumn(fact_key, F.col(renamed_key))
    return fact.join(right, fact_key, "left")


def reference_flags(
    fact: DataFrame,
    checks: dict[str, tuple[DataFrame, str]],
    work_dir: str | None = None,
) -> DataFrame:
    """Add one boolean per check telling whether the fact's key is missing from a table.

    ``checks`` maps an output column to ``(dimension, key)``; a NULL key counts as
    missing. The work runs on keys, not fact rows, until the last step:

    1. one grouping-sets aggregation gives the distinct fact values of every checked
       key in a single scan; they are stored under ``work_dir``;
    2. per check, the stored values are anti-joined to the dimension's keys, and the
       missing ones are stored too, so Spark knows their size in bytes;
    3. each set of missing keys is joined back to the fact, which Spark need not shuffle
       while the set is small enough to broadcast.

    A key listed twice in a dimension cannot duplicate fact rows, since only missing
    keys, each once, are joined back. ``work_dir`` defaults to a new folder under the
    session's shared checkpoint folder.
    """
    spark = fact.sparkSession
    work = work_dir or output_dir(spark, "reference_flags")
    keys = sorted({key for _, key in checks.values()})
    grouped = fact.groupingSets([[k] for k in keys], *keys).agg(
        *[F.grouping(k).alias(f"__g_{k}") for k in keys]
    )
    distinct_keys = write_table(grouped, f"{work}/fact_keys")
    out = fact
    for flag, (dim, key) in checks.items():
        marker = f"__missing_{flag}"
        values = distinct_keys.where((F.col(f"__g_{key}") == 0) & F.col(key).isNotNull()).select(key)
        missing = values.join(dim.select(key).where(F.col(key).isNotNull()), key, "left_anti")
        stored = write_table(missing.withColumn(marker, F.lit(True)), f"{work}/missing_{flag}")
        out = (
            out.join(stored, key, "left")
            .withColumn(flag, F.coalesce(F.col(marker), F.col(key).isNull()))
            .drop(marker)
        )
    return out
