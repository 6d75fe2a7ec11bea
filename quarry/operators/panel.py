"""Per-entity time series over a panel: one row per entity and period.

All windows partition by the entity, so each entity's rows are ordered inside one task
and no global order is needed. To keep a window partition small even when one row is
repeated many times, the windows run over *runs*: rows reduced to the columns the
result depends on, counted, and each run kept at most as many times as a frame can
reach back. Copies are interchangeable, so this gives the same values as the window
over all rows; afterwards each run is expanded back to its number of copies, in
bounded chunks spread over tasks. A window partition therefore grows with the number
of distinct (time, value) pairs of an entity, never with the number of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

COPIES = "__copies"
COPY = "__copy"


def entity_order(entity: str, order: list[str]) -> WindowSpec:
    """Window over ``entity`` ordered ascending by ``order`` with NULLs first."""
    return Window.partitionBy(entity).orderBy(*[F.asc_nulls_first(c) for c in order])


def runs(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values of ``columns`` with their number of rows (partial counts per task)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(COPIES))


def replicate(df: DataFrame, copies: Column, key: list[str], chunk: int = 4096) -> DataFrame:
    """Repeat each row ``copies`` times.

    Rows are first split into chunks of at most ``chunk`` copies, which are spread over
    tasks by ``key`` and chunk number; each chunk is then expanded in its own task, so
    a row with a very large count neither builds one huge array nor lands on one task.
    """
    n = "__n"
    chunks = (
        df.withColumn(n, copies.cast("long"))
        .withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(n) - 1) / chunk))))
        .withColumn(n, F.least(F.col(n) - F.col("__chunk") * chunk, F.lit(chunk).cast("long")))
    )
    spread = chunks.repartition(*[F.col(k) for k in key], F.col("__chunk"))
    return spread.withColumn(COPY, F.explode(F.sequence(F.lit(1).cast("long"), F.col(n)))).drop(
        n, "__chunk", COPY
    )


def _capped_window(
    df: DataFrame, entity: str, time: str, value: str, reach: int
) -> tuple[DataFrame, WindowSpec]:
    """Runs of (entity, time, value), each kept ``min(copies, reach + 1)`` times."""
    capped = runs(df, [entity, time, value]).withColumn(
        COPY, F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.col(COPIES), F.lit(reach + 1).cast("long"))))
    )
    return capped, entity_order(entity, [time, value, COPY])


def _expand_capped(df: DataFrame, key: list[str], reach: int) -> DataFrame:
    # The last kept copy of a run stands for itself and every copy beyond the cap: a
    # frame reaching ``reach`` rows back from any of them sees only copies of the run.
    last = F.least(F.col(COPIES), F.lit(reach + 1).cast("long"))
    weight = F.when(F.col(COPY) == last, F.col(COPIES) - F.col(COPY) + 1).otherwise(F.lit(1))
    return replicate(df, weight, key).drop(COPIES, COPY)


def previous_row_change(df: DataFrame, entity: str, time: str, value: str, name: str) -> DataFrame:
    """Rows ``(entity, time, value, name)``: value minus the entity's previous row's value.

    Rows are ordered by time then value, NULLs first; the previous row is taken whatever
    the time gap. NULL on an entity's first row and where either value is NULL. Rows
    tied on time and value have the same value, so the order among them cannot change
    a difference.
    """
    capped, w = _capped_window(df, entity, time, value, 1)
    changed = capped.withColumn(name, F.col(value) - F.lag(value).over(w))
    return _expand_capped(changed, [entity, time, value], 1).select(entity, time, value, name)


def moving_average_rows(df: DataFrame, entity: str, time: str, value: str, rows: int, name: str) -> DataFrame:
    """Rows ``(entity, time, value, name)``: mean of non-NULL ``value`` over the current
    row and up to ``rows`` rows before it, ordered by time then value, NULLs first.

    NULL times sort first and are ordinary rows of the frame.
    """
    capped, w = _capped_window(df, entity, time, value, rows)
    averaged = capped.withColumn(name, F.avg(value).over(w.rowsBetween(-rows, 0)))
    return _expand_capped(averaged, [entity, time, value], rows).select(entity, time, value, name)


def moving_average_span(df: DataFrame, entity: str, time: str, value: str, span: int, name: str) -> DataFrame:
    """Rows ``(entity, time, value, name)``: mean of non-NULL ``value`` over the entity's
    rows with time in ``[t - span, t]``.

    The frame is by time value, so missing periods shorten it instead of pulling in
    older rows. Rows with NULL time are averaged only with each other. Each run
    enters the frame weighted by its number of copies.
    """
    counted = runs(df, [entity, time, value])
    w = Window.partitionBy(entity).orderBy(F.asc_nulls_first(time)).rangeBetween(-span, 0)
    total = F.sum(F.col(value).cast("double") * F.col(COPIES)).over(w)
    known = F.sum(F.when(F.col(value).isNotNull(), F.col(COPIES))).over(w)
    averaged = counted.withColumn(name, F.try_divide(total, known))
    return replicate(averaged, F.col(COPIES), [entity, time, value]).select(entity, time, value, name)


def exact_step_change(
    df: DataFrame, entity: str, time: str, value: str, step: int, prev_name: str, diff_name: str
) -> DataFrame:
    """Pair each row with the entity's rows exactly ``step`` time units earlier.

    One output row per pair, or one row with NULL previous value when no earlier row
    exists. Both sides are runs of distinct ``(entity, time, value)`` with counts, so
    the join involves one row per distinct value and the pairs are expanded after it.
    """
    counted = runs(df.select(entity, time, value), [entity, time, value])
    earlier = counted.where(F.col(time).isNotNull()).select(
        entity,
        (F.col(time) + F.lit(step)).alias("__at"),
        F.col(value).alias(prev_name),
        F.col(COPIES).alias("__earlier"),
    )
    current = counted.withColumn("__at", F.col(time))
    joined = current.join(earlier, [entity, "__at"], "left")
    pairs = F.col(COPIES) * F.coalesce(F.col("__earlier"), F.lit(1))
    expanded = replicate(joined, pairs, [entity, time, value, prev_name])
    return expanded.select(
        entity, time, value, prev_name, (F.col(value) - F.col(prev_name)).alias(diff_name)
    )


def largest_change_per_entity(df: DataFrame, entity: str, time: str, diff: str, name: str) -> DataFrame:
    """Per entity, its largest known ``diff`` (not NULL or NaN) and the time where it occurs.

    Ties go to the smallest time, NULL first. One aggregation: the minimum of the pair
    ``(-diff, time)`` picks both at once, with partial aggregation map-side.
    """
    best = F.min(F.struct((-F.col(diff)).alias("neg"), F.col(time).alias("t")))
    return (
        df.where(F.col(diff).isNotNull() & ~F.isnan(diff))
        .groupBy(entity)
        .agg(best.alias("__best"))
        .select(entity, F.col("__best.t").alias(time), (-F.col("__best.neg")).alias(name))
    )


def ordered_by(df: DataFrame, first: list[Column], spread: list[str]) -> DataFrame:
    """Sort by ``first``, then by ``spread`` so that a low-cardinality sort key can still
    be range-partitioned over many tasks.

    Rows equal in every sort column (copies of one row) are finally ordered by the
    partition they come from, so a row with very many copies is split over several
    range partitions instead of landing in one. The partition of a row is fixed, also
    when a task is recomputed, and the order among identical rows is invisible.
    """
    part = "__part"
    keyed = df.withColumn(part, F.spark_partition_id())
    return keyed.orderBy(*first, *[F.asc_nulls_first(c) for c in spread], F.col(part)).drop(part)
