"""Grouped means with a support threshold, ranking and top-k.

``rating_stats_by_title`` aggregates the fact table by its join key *before* joining the
dimension. Partial aggregation happens map-side, so a key holding a large share of the
ratings costs one partial row per task instead of a hot shuffle partition, and the join
that follows involves one row per distinct key instead of one per rating. The result is
the same as joining first and grouping by ``(key, title)``: a dimension row listed twice
contributes the key's counts twice, and an unknown key groups under a NULL title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def grouped_count_mean(
    df: DataFrame, keys: list[str], value: str, count_name: str, mean_name: str
) -> DataFrame:
    """Non-NULL count and mean of ``value`` per group of ``keys``."""
    return df.groupBy(*keys).agg(
        F.count(value).alias(count_name), F.avg(value).alias(mean_name)
    )


def rating_stats_by_title(
    ratings: DataFrame,
    books: DataFrame,
    key: str = "isbn",
    title: str = "book_title",
    value: str = "book_rating",
    count_name: str = "Num_ratings",
    mean_name: str = "Average_book_rating",
) -> DataFrame:
    """Count and mean of ``value`` per ``(key, title)`` after a left join to ``books``."""
    per_key = ratings.groupBy(key).agg(
        F.count(value).alias("__n"), F.sum(value).cast("bigint").alias("__s")
    )
    titled = per_key.join(books.select(key, title), key, "left")
    grouped = titled.groupBy(key, title).agg(
        F.sum("__n").cast("bigint").alias(count_name), F.sum("__s").alias("__s")
    )
    return grouped.select(
        key,
        title,
        count_name,
        F.try_divide(F.col("__s").cast("double"), F.col(count_name)).alias(mean_name),
    )


def rank_by_mean(
    stats: DataFrame,
    count_col: str,
    mean_col: str,
    tie_keys: list[str],
    min_count_exclusive: int = 20,
    ascending: bool = False,
) -> DataFrame:
    """Groups with strictly more than ``min_count_exclusive`` values, sorted by mean.

    Ties are broken by ``tie_keys`` ascending with NULL first, so the order is total.
    """
    order = F.asc_nulls_first(mean_col) if ascending else F.desc_nulls_last(mean_col)
    return stats.where(F.col(count_col) > min_count_exclusive).orderBy(
        order, *[F.asc_nulls_first(k) for k in tie_keys]
    )


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a bounded top-k, not a full sort."""
    return df.orderBy(*order).limit(k)
