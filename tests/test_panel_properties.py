"""Panel windows over counted runs agree with Spark's windows over every row.

Series are drawn at random with NULL periods, NULL values, gaps and repeated rows, and
each operator is compared with the same window computed directly on all rows.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators import panel

ROW = st.tuples(
    st.sampled_from(["a", "b"]),
    st.one_of(st.none(), st.sampled_from([1950, 1955, 1960, 1970, 1975, 2000])),
    st.one_of(st.none(), st.integers(min_value=-5, max_value=5)),
    st.integers(min_value=1, max_value=12),
)
SERIES = st.lists(ROW, min_size=1, max_size=12)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(drawn):
    return [(e, y, v) for e, y, v, copies in drawn for _ in range(copies)]


def _key(r):
    return tuple((v is None, "" if v is None else v if isinstance(v, str) else round(v, 6)) for v in r)


def _same(out, df, expr):
    plain = df.select("entity", "year", "value", expr.alias("x")).collect()
    return sorted(map(tuple, out.collect()), key=_key) == sorted(map(tuple, plain), key=_key)


@SETTINGS
@given(drawn=SERIES, reach=st.integers(min_value=0, max_value=4))
def test_row_windows_match(spark, drawn, reach):
    df = spark.createDataFrame(_rows(drawn), "entity string, year int, value int")
    w = Window.partitionBy("entity").orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("value"))
    avg = panel.moving_average_rows(df, "entity", "year", "value", reach, "x")
    assert _same(avg, df, F.avg("value").over(w.rowsBetween(-reach, 0)))
    change = panel.previous_row_change(df, "entity", "year", "value", "x")
    assert _same(change, df, F.col("value") - F.lag("value").over(w))


@SETTINGS
@given(drawn=SERIES, span=st.sampled_from([0, 5, 20, 25]))
def test_span_window_matches(spark, drawn, span):
    df = spark.createDataFrame(_rows(drawn), "entity string, year int, value int")
    w = Window.partitionBy("entity").orderBy(F.asc_nulls_first("year")).rangeBetween(-span, 0)
    out = panel.moving_average_span(df, "entity", "year", "value", span, "x")
    assert _same(out, df, F.avg("value").over(w))


@SETTINGS
@given(drawn=SERIES)
def test_exact_step_matches_self_join(spark, drawn):
    df = spark.createDataFrame(_rows(drawn), "entity string, year int, value int")
    out = panel.exact_step_change(df, "entity", "year", "value", 5, "prev", "diff")
    r, p = df.alias("r"), df.alias("p")
    joined = r.join(
        p, (F.col("r.entity") == F.col("p.entity")) & (F.col("p.year") == F.col("r.year") - 5), "left"
    ).select(
        "r.entity", "r.year", "r.value", F.col("p.value").alias("prev"), (F.col("r.value") - F.col("p.value")).alias("diff")
    )
    assert sorted(map(tuple, out.collect()), key=_key) == sorted(map(tuple, joined.collect()), key=_key)
