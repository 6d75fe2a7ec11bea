"""Column-level expressions, all built from native Spark functions.

Every function takes and returns ``Column`` objects, so they run inside whole-stage
code generation and compose with ``select``/``withColumn``. Column names may hold
hyphens or mixed case: pass a ``Column`` or a plain name, never SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_above(c: ColumnLike, threshold: float) -> Column:
    """1 when ``c > threshold`` and 0 otherwise, NULL included; NaN counts as above."""
    return F.when(_col(c) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def flag_above_keep_null(c: ColumnLike, threshold: float) -> Column:
    """The comparison cast to int: 1 above, 0 at or below, NULL when ``c`` is NULL."""
    return (_col(c) > F.lit(threshold)).cast("int")


def natural_log(c: ColumnLike) -> Column:
    """Natural logarithm as double; NULL for NULL, zero and negative inputs."""
    return F.log(_col(c).cast("double"))


def replace_literal(c: ColumnLike, old: str, new: str) -> Column:
    """Replace every occurrence of the literal ``old`` by ``new``; case-sensitive."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def replace_pattern(c: ColumnLike, pattern: str, new: str) -> Column:
    """Replace every match of the Java regular expression ``pattern`` by ``new``."""
    return F.regexp_replace(_col(c), pattern, new)


def floor_bin(c: ColumnLike, width: int) -> Column:
    """Lower edge of the bin ``[lo, lo + width)`` holding ``c``, as int; NULL stays NULL."""
    return (F.floor(_col(c) / F.lit(width)) * F.lit(width)).cast("int")


def location_country(location: ColumnLike) -> Column:
    """The country part of a free-text "city, region, country" location.

    The text after the last comma (the whole text if there is none), blanks around it
    removed and lower-cased; empty and ``n/a`` give NULL.
    """
    part = F.lower(F.trim(F.element_at(F.split(_col(location), ","), -1)))
    return F.when(~part.isin("", "n/a"), part)


def utc_day(ts: ColumnLike) -> Column:
    """The UTC calendar day of an instant, as a timestamp at 00:00 UTC.

    Computed from epoch seconds so that the result does not depend on the session
    time zone.
    """
    seconds = F.unix_micros(_col(ts))
    day_micros = F.lit(86_400_000_000)
    return F.timestamp_micros(seconds - F.pmod(seconds, day_micros))


def epoch_day(ts: ColumnLike) -> Column:
    """Number of whole UTC days since 1970-01-01 of an instant, as bigint."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("bigint")


def in_range(c: ColumnLike, lo: int, hi: int) -> Column:
    """True when ``lo <= c <= hi``, False otherwise, NULL when ``c`` is NULL."""
    return _col(c).between(lo, hi)


def year_number(c: ColumnLike) -> Column:
    """A year written as text, read as int.

    The value must consist of one to four ASCII digits after surrounding blanks are
    removed, and must not be zero (zero marks an unknown year); anything else is NULL.
    """
    trimmed = F.trim(_col(c))
    number = F.when(trimmed.rlike(r"\A[0-9]{1,4}\z"), trimmed.cast("int"))
    return F.when(number != 0, number)


def laureate_count(laureates: ColumnLike) -> Column:
    """Number of elements of an array, NULL elements included; NULL for a NULL array.

    ``array_size`` is NULL for a NULL array whatever the ANSI setting, whereas ``size``
    may return -1, which would corrupt a mean.
    """
    return F.array_size(_col(laureates))


def keep_struct_fields(array: ColumnLike, fields: list[str]) -> Column:
    """Rewrite every element of an array of structs to keep only ``fields``.

    Length and order are preserved, NULL elements stay NULL, and NULL or empty arrays
    pass through unchanged. The rewrite is a per-row expression: no shuffle.
    """

    def prune(x: Column) -> Column:
        return F.when(x.isNull(), F.lit(None)).otherwise(
            F.struct(*[x.getField(f).alias(f) for f in fields])
        )

    return F.transform(_col(array), prune)


def keep_struct_fields_nulls_as_structs(array: ColumnLike, fields: list[str]) -> Column:
    """Like ``keep_struct_fields`` but a NULL element becomes a struct of NULL fields."""
    return F.transform(_col(array), lambda x: F.struct(*[x.getField(f).alias(f) for f in fields]))
