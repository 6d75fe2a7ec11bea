"""Operator semantics on small hand-built inputs, including NULLs, gaps and repeats."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.functions import columns as C
from quarry.functions.udfs import keep_struct_fields_udf, replace_literal_udf
from quarry.operators import nested, panel, quality, ranking, stats
from quarry.operators.joins import join_bounded, keyed_left_join, reference_flags
from quarry.operators.quantiles import exact_quantiles, exact_quantiles_of

SERIES = [
    (None, 1000),
    (None, 3000),
    (1950, 10),
    (1955, 20),
    (1960, None),
    (1970, 40),
    (1975, 50),
    (1980, 60),
    (2010, 70),
]
# year, value, 4 rows back, 5 rows back, 20 years back, 25 years back, change from previous row
EXPECTED = [
    (None, 1000, 1000, 1000, 2000, 2000, None),
    (None, 3000, 2000, 2000, 2000, 2000, 2000),
    (1950, 10, 1336.67, 1336.67, 10, 10, -2990),
    (1955, 20, 1007.5, 1007.5, 15, 15, 10),
    (1960, None, 1007.5, 1007.5, 15, 15, None),
    (1970, 40, 767.5, 814, 23.33, 23.33, None),
    (1975, 50, 30, 624, 36.67, 30, 10),
    (1980, 60, 42.5, 36, 50, 42.5, 10),
    (2010, 70, 55, 48, 70, 70, 10),
]


@pytest.fixture
def series(spark):
    return spark.createDataFrame([("k", y, v) for y, v in SERIES], "entity string, year int, value int")


def _approx(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 0.006)


def test_windows_on_series_with_gaps_and_nulls(spark, series):
    results = {
        "r4": panel.moving_average_rows(series, "entity", "year", "value", 4, "r4"),
        "r5": panel.moving_average_rows(series, "entity", "year", "value", 5, "r5"),
        "y20": panel.moving_average_span(series, "entity", "year", "value", 20, "y20"),
        "y25": panel.moving_average_span(series, "entity", "year", "value", 25, "y25"),
        "delta": panel.previous_row_change(series, "entity", "year", "value", "delta"),
    }
    by_key = {name: {(r["year"], r["value"]): r[name] for r in df.collect()} for name, df in results.items()}
    for e in EXPECTED:
        assert all(len(v) == len(SERIES) for v in by_key.values())
        got = tuple(by_key[name][e[:2]] for name in ["r4", "r5", "y20", "y25", "delta"])
        assert all(_approx(g, w) for g, w in zip(got, e[2:])), (e[:2], got, e[2:])


def test_windows_over_many_copies_match_plain_windows(spark):
    # Hand-made series where one row is repeated far beyond any frame, plus NULLs.
    base = [("a", 1950, 1), ("a", 1955, 2), ("a", 1955, 3), ("a", None, 4), ("a", 1960, None), ("b", 1950, 9)]
    rows = base + [("a", 1955, 2)] * 9000 + [("a", None, None)] * 7 + [("b", 1950, 9)] * 3
    df = spark.createDataFrame(rows, "entity string, year int, value int").repartition(4)
    w = Window.partitionBy("entity").orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("value"))

    def key(r):
        return tuple((v is None, "" if v is None else v if isinstance(v, str) else round(v, 6)) for v in r)

    def plain(expr):
        return sorted((tuple(r) for r in df.select("entity", "year", "value", expr.alias("x")).collect()), key=key)

    def ours(out):
        return sorted((tuple(r) for r in out.collect()), key=key)

    span = Window.partitionBy("entity").orderBy(F.asc_nulls_first("year")).rangeBetween(-5, 0)
    assert ours(panel.moving_average_rows(df, "entity", "year", "value", 4, "x")) == plain(
        F.avg("value").over(w.rowsBetween(-4, 0))
    )
    assert ours(panel.previous_row_change(df, "entity", "year", "value", "x")) == plain(
        F.col("value") - F.lag("value").over(w)
    )
    assert ours(panel.moving_average_span(df, "entity", "year", "value", 5, "x")) == plain(
        F.avg("value").over(span)
    )


def test_heavy_run_is_expanded_over_several_tasks(spark):
    rows = [("k", 2000, 1)] * 20000 + [("k", 1995, 2)]
    df = spark.createDataFrame(rows, "entity string, year int, value int").repartition(8)
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        out = panel.previous_row_change(df, "entity", "year", "value", "d")
        sizes = out.rdd.glom().map(len).collect()
    finally:
        spark.conf.set(key, before)
    assert sum(sizes) == 20001
    # The run is cut into chunks of at most 4096 copies, each expanded in its own task.
    assert max(sizes) <= 2 * 4096


def test_exact_step_change_gives_null_across_gaps_and_repeats_pairs(spark):
    rows = [("c", 1950, 40.0), ("c", 1955, 45.0), ("c", 1955, 45.0), ("c", 1965, 50.0), ("c", None, 1.0)]
    df = spark.createDataFrame(rows, "country string, year int, life double")
    out = panel.exact_step_change(df, "country", "year", "life", 5, "prev", "diff")
    got = sorted((r["year"] or 0, r["prev"], r["diff"]) for r in out.collect())
    assert got == [(0, None, None), (1950, None, None), (1955, 40.0, 5.0), (1955, 40.0, 5.0), (1965, None, None)]
    rows2 = [("c", 1950, 40.0), ("c", 1950, 40.0), ("c", 1955, 45.0)]
    out2 = panel.exact_step_change(
        spark.createDataFrame(rows2, "country string, year int, life double"), "country", "year", "life", 5, "prev", "diff"
    )
    assert sorted((r["year"], r["prev"]) for r in out2.collect() if r["year"] == 1955) == [(1955, 40.0), (1955, 40.0)]


def test_sorted_copies_spread_over_range_partitions(spark):
    rows = [("c", 2000, 5)] * 3000 + [("c", 1990, 1), ("d", 2000, 7)]
    df = spark.createDataFrame(rows, "country string, year int, pop int").repartition(12)
    out = panel.ordered_by(df, [F.asc_nulls_first("year")], ["country", "pop"])
    assert [tuple(r) for r in out.collect()] == [("c", 1990, 1)] + [("c", 2000, 5)] * 3000 + [("d", 2000, 7)]
    # Adaptive execution would merge these small partitions into one; look at the
    # range partitioning itself.
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        fresh = panel.ordered_by(df, [F.asc_nulls_first("year")], ["country", "pop"])
        sizes = fresh.rdd.glom().map(len).collect()
    finally:
        spark.conf.set(key, before)
    assert max(sizes) < 3000


def test_largest_change_per_entity_breaks_ties_by_smallest_time(spark):
    rows = [("a", 1960, 3.0), ("a", 1955, 3.0), ("a", None, 3.0), ("a", 1950, 1.0), ("b", 1950, None)]
    rows += [("a", 1965, float("nan")), ("c", 1950, float("nan"))]
    df = spark.createDataFrame(rows, "country string, year int, d double")
    out = {r["country"]: (r["year"], r["m"]) for r in panel.largest_change_per_entity(df, "country", "year", "d", "m").collect()}
    assert out == {"a": (None, 3.0)}


NESTED = [
    (1, [("p", "x"), ("q", "y")]),
    (2, []),
    (3, None),
    (4, [None, (None, "z")]),
]
NESTED_SCHEMA = "k int, a array<struct<f:string,g:string>>"


def _as_lists(rows, col="a"):
    out = {}
    for r in rows:
        v = r[col]
        out[r["k"]] = None if v is None else [None if e is None else e.asDict() for e in v]
    return out


def test_prune_keeps_length_order_and_nulls(spark):
    df = spark.createDataFrame(NESTED, NESTED_SCHEMA)
    got = _as_lists(nested.prune_elements(df, "a", ["f"]).collect())
    assert got == {1: [{"f": "p"}, {"f": "q"}], 2: [], 3: None, 4: [None, {"f": None}]}
    element = df.schema["a"].dataType.elementType
    udf = keep_struct_fields_udf(element, ["f"])
    assert _as_lists(df.withColumn("a", udf("a")).collect()) == got


def test_per_row_regroup_drops_empty_and_nulls_elements_become_structs(spark):
    df = spark.createDataFrame(NESTED, NESTED_SCHEMA)
    got = _as_lists(nested.prune_elements_per_row(df, ["k"], "a", ["f"]).collect())
    assert got == {1: [{"f": "p"}, {"f": "q"}], 4: [{"f": None}, {"f": None}]}


def test_flatten_and_lengths(spark):
    df = spark.createDataFrame(NESTED, NESTED_SCHEMA)
    flat = nested.flatten_elements(df, ["k"], "a", {"first": "f"}).collect()
    assert sorted((r["k"], r["position"], r["first"]) for r in flat) == [
        (1, 0, "p"), (1, 1, "q"), (4, 0, None), (4, 1, None)
    ]
    lengths = {r["k"]: r["n"] for r in df.select("k", C.laureate_count("a").alias("n")).collect()}
    assert lengths == {1: 2, 2: 0, 3: None, 4: 2}
    counts = nested.count_rows_and_elements(df.withColumn("g", F.lit(1)), ["g"], "a", "rows", "els").first()
    assert (counts["rows"], counts["els"]) == (4, 4)
    mean = nested.mean_array_length(df.withColumn("g", F.lit(1)), ["g"], "a", "m").first()["m"]
    assert math.isclose(mean, 4 / 3)


def test_flags(spark):
    df = spark.createDataFrame([(50.0,), (50.1,), (None,), (float("nan"),)], "x double")
    got = df.select(C.flag_above("x", 50).alias("a"), C.flag_above_keep_null("x", 50).alias("b")).collect()
    assert [(r["a"], r["b"]) for r in got] == [(0, 0), (1, 1), (0, None), (1, 1)]


def test_correlation_skips_or_zeroes_nulls_and_is_null_when_constant(spark):
    df = spark.createDataFrame([(1, 2), (2, 4), (3, 6), (4, None)], "a int, b int")
    assert math.isclose(stats.correlation(df, "a", "b").first()["corr"], 1.0)
    assert math.isclose(stats.correlation(df, "a", "b", nulls_as_zero=True).first()["corr"], -0.2)
    const = spark.createDataFrame([(1, 2), (2, 2), (3, 2)], "a int, b int")
    assert stats.correlation(const, "a", "b").first()["corr"] is None
    one = spark.createDataFrame([(1, 2)], "a int, b int")
    assert stats.correlation(one, "a", "b").first()["corr"] is None


def test_summary_of_one_to_four(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "c")], "x int, s string")
    for exact in (False, True):
        rows = {r["column_name"]: r for r in stats.summary(df, exact=exact).collect()}
        x = rows["x"]
        assert (x["n"], x["mean"], x["min"], x["q25"], x["q50"], x["q75"], x["max"]) == (4, 2.5, 1, 1, 2, 3, 4)
        assert math.isclose(x["stddev"], 1.290994, rel_tol=1e-6)
        s = rows["s"]
        assert (s["n"], s["min_text"], s["max_text"], s["mean"]) == (3, "a", "c", None)


def test_summary_of_empty_and_single_value(spark):
    empty = spark.createDataFrame([], "x int")
    r = stats.summary(empty, exact=True).first()
    assert r["n"] == 0 and r["mean"] is None and r["q50"] is None
    one = spark.createDataFrame([(7,)], "x int")
    r = stats.summary(one).first()
    assert r["n"] == 1 and r["stddev"] is None and r["q25"] == 7.0


def test_exact_quantiles_match_brute_force_with_ties(spark):
    values = [float(v % 37) for v in range(2000)] + [5.0] * 900
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    probs = [0.01, 0.25, 0.5, 0.75, 1.0]
    got = exact_quantiles(df, "x", probs, accuracy=10)
    s = sorted(values)
    assert got == [s[max(1, math.ceil(q * len(s))) - 1] for q in probs]


def test_exact_quantiles_of_several_columns_share_rounds(spark):
    rows = [(i * 7919 % 1009, float(i % 5) if i % 3 else None, None) for i in range(3000)]
    df = spark.createDataFrame(rows, "a bigint, b double, c int")
    probs = {"a": [0.0001, 0.25, 0.5, 0.75, 0.999, 1.0], "b": [0.25, 0.5, 0.75], "c": [0.5]}
    got = exact_quantiles_of(df, probs, accuracy=40)

    def brute(i, q):
        s = sorted(r[i] for r in rows if r[i] is not None)
        return s[max(1, math.ceil(q * len(s))) - 1]

    assert got == {
        "a": [brute(0, q) for q in probs["a"]],
        "b": [brute(1, q) for q in probs["b"]],
        "c": [None],
    }


def test_replacement_literal_regex_and_udf(spark):
    df = spark.createDataFrame([("Afghanistan",), ("Bulgaria",), (None,), ("Ánga a",)], "c string")
    udf = replace_literal_udf("a", "L")
    got = df.select(
        C.replace_literal("c", "a", "L").alias("lit"),
        C.replace_pattern("c", "[aA]", "L").alias("rx"),
        udf("c").alias("py"),
    ).collect()
    assert [(r["lit"], r["rx"], r["py"]) for r in got] == [
        ("AfghLnistLn", "LfghLnistLn", "AfghLnistLn"),
        ("BulgLriL", "BulgLriL", "BulgLriL"),
        (None, None, None),
        ("ÁngL L", "ÁngL L", "ÁngL L"),
    ]


def test_rounding_log_and_year_parsing(spark):
    df = spark.createDataFrame([(0.25, 100, " 1999 "), (0.125, 0, "0"), (2.675, -1, "19x9")], "x double, y int, t string")
    rows = df.select(
        F.bround("x", 1).alias("r1"), F.bround("x", 2).alias("r2"), C.natural_log("y").alias("ln"), C.year_number("t").alias("yr")
    ).collect()
    assert rows[0]["r1"] == 0.2 and rows[1]["r2"] == 0.12 and rows[2]["r2"] == 2.68
    assert math.isclose(rows[0]["ln"], 4.605170, rel_tol=1e-6)
    assert rows[1]["ln"] is None and rows[2]["ln"] is None
    assert [r["yr"] for r in rows] == [1999, None, None]


def test_location_country_takes_the_last_part(spark):
    # Made-up locations covering missing parts, case, blanks and placeholders.
    rows = [
        ("kyiv, kyiv, Ukraine ",),
        ("no commas here",),
        ("a, b, ",),
        ("a, b, n/a",),
        ("a, b, N/A",),
        ("x,,  Peru",),
        ("",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "loc string")
    got = [r[0] for r in df.select(C.location_country("loc")).collect()]
    assert got == ["ukraine", "no commas here", None, None, None, "peru", None, None]


def test_utc_day_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2004-03-01T23:30:00Z",)], "s string").select(F.to_timestamp("s").alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        micros = df.select(F.unix_micros(C.utc_day("t")).alias("m")).first()["m"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert micros % 86_400_000_000 == 0
    assert micros // 86_400_000_000 == df.select(C.epoch_day("t").alias("d")).first()["d"]


# Ratings with the hyphenated column names of a raw book-crossing export.
@pytest.fixture
def star(spark):
    books = spark.createDataFrame([("b1", "Same"), ("b2", "Same"), ("b3", "Edge")], "ISBN string, `Book-Title` string")
    users = spark.createDataFrame([(1, 30), (2, None), (3, 35)], "`User-ID` bigint, Age int")
    ratings = (
        [(1, "b1", 8)] * 21 + [(1, "b2", 2)] * 21 + [(2, "b3", 10)] * 20 + [(2, "b3", None)] + [(9, "b4", 8)] * 21
    )
    fact = spark.createDataFrame(ratings, "`User-ID` bigint, ISBN string, `Book-Rating` int")
    return fact, books, users


def test_ranking_with_support_threshold(star):
    fact, books, _ = star
    st = ranking.rating_stats_by_title(fact, books, "ISBN", "Book-Title", "Book-Rating", "n", "avg")
    best = ranking.rank_by_mean(st, "n", "avg", ["ISBN", "Book-Title"], 20).collect()
    assert [(r["ISBN"], r["Book-Title"], r["n"], r["avg"]) for r in best] == [
        ("b1", "Same", 21, 8.0), ("b4", None, 21, 8.0), ("b2", "Same", 21, 2.0)
    ]
    worst = ranking.rank_by_mean(st, "n", "avg", ["ISBN", "Book-Title"], 20, ascending=True).collect()
    assert [r["ISBN"] for r in worst] == ["b2", "b1", "b4"]


def test_histograms_and_enrichment(star):
    fact, books, users = star
    hist = {r["v"]: r["count"] for r in stats.histogram(fact, F.col("Book-Rating"), "v").collect()}
    assert hist == {2: 21, 8: 42, 10: 20, None: 1}
    per_user = {r["bin"]: r["count"] for r in stats.histogram(users, C.floor_bin("Age", 10), "bin").collect()}
    assert per_user == {30: 2, None: 1}
    enriched = fact.join(books, "ISBN", "left").join(users, "User-ID", "left")
    assert enriched.count() == 84
    unknown = enriched.where(F.col("ISBN") == "b4").collect()
    assert len(unknown) == 21 and all(r["Book-Title"] is None and r["Age"] is None for r in unknown)
    weighted = {r["bin"]: r["count"] for r in stats.histogram(enriched, C.floor_bin("Age", 10), "bin").collect()}
    assert weighted == {30: 42, None: 42}


def test_partition_of_a_hot_key_is_split_at_run_time(spark):
    changed = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    old = {name: spark.conf.get(name) for name in changed}
    fact = spark.range(200_000, numPartitions=8).selectExpr("if(id % 3 = 0, id, 7) AS user_id", "id AS v")
    users = spark.range(1000).selectExpr("id AS reader", "id AS age")
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        joined = keyed_left_join(fact, users, "user_id", "reader", "user_key")
        assert len(joined.collect()) == 200_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)


def test_quartiles_order_nan_last(spark):
    df = spark.createDataFrame([(3.0,), (float("nan"),), (1.0,), (2.0,), (None,)], "x double")
    assert exact_quantiles(df, "x", [0.25, 0.5, 0.75]) == [1.0, 2.0, 3.0]
    same = spark.createDataFrame([(5,)] * 9, "x int")
    assert exact_quantiles(same, "x", [0.25, 0.75]) == [5, 5]


def test_bounded_join_broadcasts_or_not_with_the_same_rows(spark):
    fact = spark.createDataFrame(
        [("a", 1)] * 300 + [("b", 2), (None, 3), ("c", 4)], "k string, v int"
    )
    means = fact.groupBy("k").agg(F.avg("v").alias("m")).where(F.col("k").isNotNull())
    plain = sorted(map(tuple, fact.join(means, "k", "left").collect()), key=str)
    small = join_bounded(fact, means, "k")
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, small.collect()), key=str) == plain
    salted = join_bounded(fact, means, "k", max_rows=1)
    assert sorted(map(tuple, salted.collect()), key=str) == plain


def test_weighted_mean_skips_unknowns_and_zero_weights(spark):
    df = spark.createDataFrame(
        [("x", 10.0, 1), ("x", 20.0, 3), ("x", None, 100), ("x", 99.0, None), ("y", 5.0, 0), ("z", None, None)],
        "g string, v double, w bigint",
    )
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(stats.weighted_mean("v", "w").alias("m")).collect()}
    assert got == {"x": 17.5, "y": None, "z": None}


def test_reference_flags(spark):
    fact = spark.createDataFrame([(1, "a"), (2, "z"), (9, "a"), (9, "z")], "u bigint, b string")
    books = spark.createDataFrame([("a",), ("a",)], "b string")
    users = spark.createDataFrame([(1,), (2,)], "u bigint")
    out = reference_flags(fact, {"mb": (books, "b"), "mu": (users, "u")}).collect()
    want = [(1, "a", False, False), (2, "z", True, False), (9, "a", False, True), (9, "z", True, True)]
    assert sorted((r["u"], r["b"], r["mb"], r["mu"]) for r in out) == want
    with_null = fact.union(spark.createDataFrame([(1, None)], "u bigint, b string"))
    flags = reference_flags(with_null, {"mb": (books, "b")}).where(F.col("b").isNull()).collect()
    assert [(r["u"], r["mb"]) for r in flags] == [(1, True)]


def test_repeats_quarantine_and_key_collisions(spark):
    rows = [("m", 1950, [("a",)]), ("m", 1950, [("a",)]), ("m", 1950, None), ("p", 1908, [("b",)]), ("p", 1908, [("b",)])]
    df = spark.createDataFrame(rows, "c string, y int, l array<struct<f:string>>")
    assert quality.drop_exact_repeats(df).count() == 3
    got = sorted(tuple(r) for r in quality.key_collisions(df, ["c", "y"], "n", "d").collect())
    assert got == [("m", 1950, 3, 2), ("p", 1908, 2, 1)]
    vals = spark.createDataFrame([(1,), (None,), (11,), (-1,), (10,)], "r int")
    good, bad = quality.split_valid(vals, F.col("r").isNull() | C.in_range("r", 0, 10))
    assert sorted(r["r"] or 0 for r in good.collect()) == [0, 1, 10]
    assert sorted(r["r"] for r in bad.collect()) == [-1, 11]
