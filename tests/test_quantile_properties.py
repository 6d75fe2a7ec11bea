"""Exact quantiles by iterative narrowing agree with sorting the whole column."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators.quantiles import exact_quantiles_of

VALUES = st.lists(st.one_of(st.none(), st.integers(min_value=-50, max_value=50)), min_size=0, max_size=400)
PROBS = st.lists(st.floats(min_value=0.0, max_value=1.0, allow_nan=False), min_size=1, max_size=4)


def _brute(values, q):
    known = sorted(v for v in values if v is not None)
    if not known:
        return None
    return known[max(1, math.ceil(q * len(known))) - 1]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=VALUES, b=VALUES, probs=PROBS, accuracy=st.sampled_from([4, 10, 100]))
def test_narrowing_matches_sorting(spark, a, b, probs, accuracy):
    n = max(len(a), len(b))
    rows = [(a[i] if i < len(a) else None, float(b[i]) if i < len(b) and b[i] is not None else None) for i in range(n)]
    df = spark.createDataFrame(rows, "a int, b double")
    got = exact_quantiles_of(df, {"a": probs, "b": probs}, accuracy=accuracy)
    assert got["a"] == [_brute(a, q) for q in probs]
    assert got["b"] == [_brute([None if v is None else float(v) for v in b], q) for q in probs]
