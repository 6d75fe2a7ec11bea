"""Running values along the rows of each key, without one task per key.

A plain window puts all rows of a key into one task. Here the rows are range-partitioned by key
and order, so that a key with most of the rows is cut into many blocks. A window runs inside each
block, and what came before a block is added from the totals of the earlier blocks of its key.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from quarry.sources.storage import output_dir, write_table

BLOCK = "__block"

COMBINED: dict[str, tuple[Callable[[Column], Column], Callable[[Column, Column], Column]]] = {
    "sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)),
    "max": (F.max, F.greatest),
}
"""Aggregates over many rows, and over the results of two sets of rows."""


def in_blocks(df: DataFrame, key: str, order: str, blocks: int | None = None) -> DataFrame:
    """``df`` stored with the number of each row's block; rows of one key and order share a block.

    ``blocks`` sets their number; by default it is that of shuffle partitions, or fewer where
    adaptive execution joins small ones.
    """
    columns = [key, order]
    ranged = df.repartitionByRange(blocks, *columns) if blocks else df.repartitionByRange(*columns)
    numbered = ranged.withColumn(BLOCK, F.spark_partition_id())
    return write_table(numbered, output_dir(df.sparkSession, "blocks"))


def with_earlier(
    blocked: DataFrame, key: str, order: str, values: dict[str, tuple[str, Column]]
) -> DataFrame:
    """Rows with aggregates over all rows of the same ``key`` whose ``order`` is smaller.

    ``blocked`` comes from ``in_blocks`` with the same key and order, and may have columns added.

    ``values`` maps a new column to ``"sum"`` or ``"max"`` and what to aggregate; it is NULL where no
    earlier row has a value. ``order`` is a whole number, or of any type if no two rows of a key share
    it. Neither may be NULL.
    """
    totals = blocked.groupBy(key, BLOCK).agg(
        *(COMBINED[how][0](value).alias(name) for name, (how, value) in values.items())
    )
    earlier = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    # Only the first key of a block has rows in earlier blocks, so there is at most one row per block.
    carried = totals.select(
        key, BLOCK, *(COMBINED[how][0](name).over(earlier).alias(f"__{name}") for name, (how, _) in values.items())
    ).where(reduce(or_, (F.col(f"__{name}").isNotNull() for name in values)))
    in_block = Window.partitionBy(key, BLOCK).orderBy(order)
    if isinstance(blocked.schema[order].dataType, IntegralType):
        smaller = in_block.rangeBetween(Window.unboundedPreceding, -1)
    else:
        smaller = in_block.rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.select(
        "*", *(COMBINED[how][0](value).over(smaller).alias(name) for name, (how, value) in values.items())
    )
    joined = local.join(F.broadcast(carried), [key, BLOCK], "left")
    return joined.select(
        *blocked.columns,
        *(COMBINED[how][1](F.col(name), F.col(f"__{name}")).alias(name) for name, (how, _) in values.items()),
    )
