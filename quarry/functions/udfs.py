"""Python user-defined functions, for the analyses that ask for one explicitly.

The native expressions in ``quarry.functions.columns`` compute the same results inside
the JVM and are the default; these exist so that a job can run the replacement or the
pruning as Python code, for example to show the cost of leaving whole-stage codegen.

Both are Arrow-batched: values cross to the Python worker in columnar batches, not one
pickled row at a time. Bodies are closures over plain values so that they are pickled
by value and executors never need to import this package.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType


def replace_literal_udf(old: str, new: str):
    """A vectorised UDF replacing every literal ``old`` with ``new``; NULL stays NULL."""

    @F.pandas_udf(StringType())
    def replace(values: pd.Series) -> pd.Series:
        return values.str.replace(old, new, regex=False)

    return replace


def keep_struct_fields_udf(element_type: StructType, fields: list[str]):
    """A UDF that keeps only ``fields`` in each struct of an array column.

    Length and order are kept, NULL elements stay NULL, and NULL arrays stay NULL.
    """
    kept = StructType([element_type[f] for f in fields])
    names = list(fields)

    def prune(items):
        if items is None:
            return None
        return [None if e is None else tuple(e[n] for n in names) for e in items]

    return F.udf(prune, ArrayType(kept), useArrow=True)
