"""Every operator accepts an empty input and gives the empty (or all-NULL) answer."""

from pyspark.sql import functions as F

from quarry.operators import nested, panel, quality, ranking, stats
from quarry.operators.joins import join_bounded, reference_flags
from quarry.operators.quantiles import exact_quantiles_of

PANEL = "entity string, year int, value int"
NESTED = "k int, a array<struct<f:string,g:string>>"
FACT = "u bigint, b string, r int"


def test_panel_operators_on_empty(spark):
    df = spark.createDataFrame([], PANEL)
    assert panel.previous_row_change(df, "entity", "year", "value", "x").count() == 0
    assert panel.moving_average_rows(df, "entity", "year", "value", 4, "x").count() == 0
    assert panel.moving_average_span(df, "entity", "year", "value", 20, "x").count() == 0
    assert panel.exact_step_change(df, "entity", "year", "value", 5, "p", "d").count() == 0
    assert panel.largest_change_per_entity(df, "entity", "year", "value", "m").count() == 0


def test_nested_operators_on_empty(spark):
    df = spark.createDataFrame([], NESTED)
    assert nested.mean_array_length(df, ["k"], "a", "m").count() == 0
    assert nested.count_rows_and_elements(df, ["k"], "a", "rows", "elements").count() == 0
    assert nested.prune_elements(df, "a", ["f"]).count() == 0
    assert nested.prune_elements_per_row(df, ["k"], "a", ["f"]).count() == 0
    assert nested.flatten_elements(df, ["k"], "a", {"first": "f"}).count() == 0


def test_statistics_on_empty(spark):
    df = spark.createDataFrame([], PANEL)
    assert stats.extremes(df, "value").collect()[0][:] == (None, None)
    assert stats.extremes(df, "value", by=["entity"]).count() == 0
    assert stats.correlation(df, "year", "value").first()[0] is None
    assert stats.means(df, ["year", "value"]).first()[:] == (None, None)
    assert stats.rounded_mean(df, "value", 1, "m").first()[0] is None
    assert stats.histogram(df, F.col("value"), "v").count() == 0
    assert exact_quantiles_of(df, {"year": [0.5], "value": [0.25, 1.0]}) == {"year": [None], "value": [None, None]}


def test_quality_and_ranking_on_empty(spark):
    df = spark.createDataFrame([], FACT)
    assert quality.drop_exact_repeats(df).count() == 0
    valid, invalid = quality.split_valid(df, F.col("r") > 0)
    assert valid.count() == 0 and invalid.count() == 0
    assert quality.key_collisions(df, ["u"], "rows", "distinct").count() == 0
    assert ranking.grouped_count_mean(df, ["b"], "r", "n", "m").count() == 0
    books = spark.createDataFrame([], "b string, t string")
    stats_by_title = ranking.rating_stats_by_title(df, books, key="b", title="t", value="r")
    assert stats_by_title.count() == 0
    assert ranking.rank_by_mean(stats_by_title, "Num_ratings", "Average_book_rating", ["b"]).count() == 0
    assert ranking.top_k(df, [F.desc("r")], 10).count() == 0


def test_joins_on_empty(spark):
    fact = spark.createDataFrame([], FACT)
    dim = spark.createDataFrame([("x", 1)], "b string, w int")
    users = spark.createDataFrame([(1,)], "u bigint")
    assert join_bounded(fact, dim, "b").count() == 0
    assert reference_flags(fact, {"mb": (dim, "b"), "mu": (users, "u")}).count() == 0
    # An empty dimension leaves every fact row unmatched but present.
    some = spark.createDataFrame([(1, "x", 3)], FACT)
    assert join_bounded(some, dim.limit(0), "b").collect()[0]["w"] is None
