"""Column statistics: summaries, extremes, correlation, means and histograms.

Each statistic is one aggregation over the input, so Spark computes partial results
map-side and shuffles a single row per task; nothing is collected to the driver except
where a function returns a Python value by name (``exact_quantiles_of``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from quarry.operators.quantiles import exact_quantiles_of

SUMMARY_COLUMNS = [
    "column_name",
    "n",
    "mean",
    "stddev",
    "min",
    "q25",
    "q50",
    "q75",
    "max",
    "min_text",
    "max_text",
]
QUARTILES = [0.25, 0.5, 0.75]


def _null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


def summary(
    df: DataFrame, columns: list[str] | None = None, exact: bool = False, accuracy: int = 10000
) -> DataFrame:
    """One typed row per column: count, mean, sample stddev, min, quartiles, max.

    Numeric columns get every statistic as double; text columns get only the count and
    their smallest and largest value in binary order. NULLs are ignored. Quartiles are
    ``percentile_approx`` values (actual column values within ``1 / accuracy`` of the
    wanted rank) unless ``exact`` is set, in which case they are exact discrete
    quantiles from ``exact_quantiles_of``, computed for all columns together.
    """
    columns = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in columns if isinstance(types[c], NumericType)]
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs.append(F.count(col).alias(f"n{i}"))
        if c in numeric:
            aggs += [
                F.avg(col).alias(f"mean{i}"),
                F.stddev_samp(col).alias(f"sd{i}"),
                F.min(col).cast("double").alias(f"min{i}"),
                F.max(col).cast("double").alias(f"max{i}"),
            ]
            if not exact:
                aggs.append(
                    F.percentile_approx(col, QUARTILES, accuracy).cast("array<double>").alias(f"q{i}")
                )
        else:
            text = col.cast(StringType())
            aggs += [F.min(text).alias(f"mint{i}"), F.max(text).alias(f"maxt{i}")]
    wide = df.agg(*aggs)

    exact_values = exact_quantiles_of(df, {c: QUARTILES for c in numeric}) if exact else {}
    rows = []
    for i, c in enumerate(columns):
        if c in numeric:
            if exact:
                qs = [F.lit(v).cast("double") for v in exact_values[c]]
            else:
                qs = [F.col(f"q{i}")[j] for j in range(3)]
            stats = [F.col(f"mean{i}"), F.col(f"sd{i}"), F.col(f"min{i}"), *qs, F.col(f"max{i}")]
            text = [_null("string"), _null("string")]
        else:
            stats = [_null("double")] * 7
            text = [F.col(f"mint{i}"), F.col(f"maxt{i}")]
        values = [F.lit(c), F.col(f"n{i}"), *stats, *text]
        rows.append(F.struct(*[v.alias(name) for v, name in zip(values, SUMMARY_COLUMNS)]))
    return wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def extremes(df: DataFrame, value: str, by: list[str] | None = None, prefix: str = "") -> DataFrame:
    """Largest and smallest non-NULL ``value``, overall or per group of ``by``."""
    aggs = [F.max(value).alias(f"max_{prefix or value}"), F.min(value).alias(f"min_{prefix or value}")]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation over rows where both are non-NULL.

    NULL when fewer than two such rows exist or either side is constant, where
    ``corr`` would divide by zero.
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlation(df: DataFrame, a: str, b: str, nulls_as_zero: bool = False, name: str = "corr") -> DataFrame:
    """One-row correlation of ``a`` and ``b``; optionally reading NULL as zero."""
    x, y = F.col(a), F.col(b)
    if nulls_as_zero:
        x, y = F.coalesce(x, F.lit(0)), F.coalesce(y, F.lit(0))
    return df.agg(pearson(x.cast("double"), y.cast("double")).alias(name))


def means(df: DataFrame, columns: list[str], prefix: str = "avg_") -> DataFrame:
    """One-row mean of each column, NULLs ignored."""
    return df.agg(*[F.avg(c).alias(f"{prefix}{c}") for c in columns])


def weighted_mean(value: str, weight: str) -> Column:
    """Mean of ``value`` weighted by ``weight``, over rows where both are known.

    NULL when no such row exists or the weights sum to zero. An aggregate expression,
    so it is computed partially per task like ``avg``.
    """
    both = F.col(value).isNotNull() & F.col(weight).isNotNull()
    w = F.col(weight).cast("double")
    total = F.sum(F.when(both, F.col(value).cast("double") * w))
    return F.try_divide(total, F.sum(F.when(both, w)))


def rounded_mean(df: DataFrame, column: str, places: int, name: str) -> DataFrame:
    """One-row mean of ``column`` rounded half-to-even to ``places`` decimals."""
    return df.agg(F.bround(F.avg(column), places).alias(name))


def histogram(df: DataFrame, value: Column, name: str, count_name: str = "count") -> DataFrame:
    """Number of rows per distinct value of ``value``; NULL is a value of its own."""
    return df.groupBy(value.alias(name)).agg(F.count(F.lit(1)).alias(count_name))
