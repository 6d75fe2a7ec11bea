"""Exact discrete quantiles without gathering a column into one task.

``percentile_disc`` keeps every distinct value of a group in one aggregation buffer,
which for a global quantile means one task holding the whole column. Here the wanted
rank is narrowed instead. Each *target* (a column and a probability) keeps a slice of
its column, an open interval of values known to contain the wanted rank. One round is
two aggregations shared by every target still open:

1. ``percentile_approx`` over each target's slice proposes three cut points: the wanted
   rank itself, and one on either side within the sketch's rank error;
2. conditional counts give the number of slice values below and at each cut point.

Either the rank falls on a cut point (done), or the slice shrinks to the part between,
below or above them, excluding the cut points themselves, so it always shrinks. With a
relative rank error of ``1 / accuracy`` a round cuts the slice to about
``4 / accuracy`` of its size, until the rank falls on a cut point. The number of passes
over the data is therefore a few per round for all columns together, not per column and
probability.

The result is the smallest value ``v`` with at least ``q * n`` of the ``n`` non-NULL
values at or below it, which is the SQL ``percentile_disc`` definition.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class _Target:
    column: str
    rank: int  # 1-based rank within the slice
    size: int  # rows in the slice
    low: object = None  # exclusive lower bound, None for none
    high: object = None  # exclusive upper bound, None for none
    value: object = None
    done: bool = False

    def inside(self) -> Column:
        col = F.col(self.column)
        cond = col.isNotNull()
        if self.low is not None:
            cond = cond & (col > F.lit(self.low))
        if self.high is not None:
            cond = cond & (col < F.lit(self.high))
        return cond


def _rank(q: float, n: int) -> int:
    return max(1, math.ceil(q * n))


def _round(df: DataFrame, open_targets: list[_Target], accuracy: int) -> None:
    """Narrow every open target once: shared sketch pass, then shared count pass.

    Targets in the same slice share one sketch and each other's cut points.
    """
    slices: dict[tuple, list[_Target]] = {}
    for t in open_targets:
        slices.setdefault((t.column, t.low, t.high), []).append(t)
    groups = list(slices.values())

    sketches = []
    for i, group in enumerate(groups):
        size = group[0].size
        slack = 2 * size / accuracy
        wanted = {rank for t in group for rank in (t.rank - slack, t.rank, t.rank + slack)}
        shares = sorted({min(max(rank / size, 0.0), 1.0) for rank in wanted})
        value = F.when(group[0].inside(), F.col(group[0].column))
        sketches.append(F.percentile_approx(value, shares, accuracy).alias(f"p{i}"))
    proposed = df.agg(*sketches).first()
    cuts = [list(dict.fromkeys(proposed[f"p{i}"])) for i in range(len(groups))]

    counts = []
    for i, group in enumerate(groups):
        col, inside = F.col(group[0].column), group[0].inside()
        for j, cut in enumerate(cuts[i]):
            counts.append(F.count(F.when(inside & (col < F.lit(cut)), 1)).alias(f"below{i}_{j}"))
            counts.append(F.count(F.when(inside & (col <= F.lit(cut)), 1)).alias(f"upto{i}_{j}"))
    row = df.agg(*counts).first()

    for i, group in enumerate(groups):
        for t in group:
            passed = 0
            for j, cut in enumerate(cuts[i]):
                below, upto = row[f"below{i}_{j}"], row[f"upto{i}_{j}"]
                if t.rank <= below:
                    t.high, t.size = cut, below
                    break
                if t.rank <= upto:
                    t.value, t.done = cut, True
                    break
                t.low, passed = cut, upto
            t.size, t.rank = t.size - passed, t.rank - passed


def exact_quantiles_of(
    df: DataFrame,
    probs_by_column: dict[str, list[float]],
    accuracy: int = 100_000,
) -> dict[str, list]:
    """Exact discrete quantiles of several columns at once (NULLs ignored).

    Returns, per column, one value per probability, None when the column has no value.
    """
    columns = list(probs_by_column)
    if not columns:
        return {}
    scan = df.select(*columns)
    totals = scan.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    targets = {
        (c, j): _Target(c, _rank(q, totals[f"n{i}"]), totals[f"n{i}"])
        for i, c in enumerate(columns)
        for j, q in enumerate(probs_by_column[c])
        if totals[f"n{i}"] > 0
    }
    while True:
        open_targets = [t for t in targets.values() if not t.done]
        if not open_targets:
            break
        _round(scan, open_targets, accuracy)
    return {
        c: [targets[(c, j)].value if (c, j) in targets else None for j in range(len(probs_by_column[c]))]
        for c in columns
    }


def exact_quantiles(
    df: DataFrame, column: str, probs: list[float], accuracy: int = 100_000
) -> list:
    """Exact discrete quantiles of one column; None when it has no value."""
    return exact_quantiles_of(df, {column: probs}, accuracy)[column]
