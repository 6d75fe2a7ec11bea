"""Different routes to the same answer agree on the real tables.

Each check compares two jobs or operators that must coincide, on the whole table or on
a slice of it selected by Spark where the equivalence needs it (gap-free series).
"""

import pytest
from pyspark.sql import functions as F

from quarry.operators import panel
from quarry.plans import books, country, prizes
from quarry.sources import read_table


def _multiset(df):
    return sorted(map(repr, df.collect()))


def test_udf_and_native_replacement_agree(spark, sf_dir):
    assert _multiset(country.country_replace_udf(spark, sf_dir)) == _multiset(
        country.country_replace_native(spark, sf_dir)
    )


def test_udf_and_native_pruning_agree(spark, sf_dir):
    assert _multiset(prizes.laureate_firstnames_udf(spark, sf_dir)) == _multiset(
        prizes.laureate_firstnames_prune(spark, sf_dir)
    )


@pytest.fixture
def gap_free(spark, sf_dir):
    """Countries with one row for each of the twelve periods, 1952 to 2007, nothing else."""
    panel_rows = read_table(spark, sf_dir, "country_stats")
    complete = (
        panel_rows.groupBy("country")
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("year").alias("years"), F.min("year").alias("lo"))
        .where((F.col("n") == 12) & (F.col("years") == 12) & (F.col("lo") == 1952))
        .select("country")
    )
    rows = panel_rows.join(complete, "country", "left_semi")
    assert rows.count() > 0
    return rows


def test_previous_row_and_exact_step_agree_without_gaps(gap_free):
    lag = panel.previous_row_change(gap_free, "country", "year", "lifeExp", "d")
    step = panel.exact_step_change(gap_free, "country", "year", "lifeExp", 5, "prev", "d")
    assert _multiset(lag.select("country", "year", "d")) == _multiset(step.select("country", "year", "d"))


def test_four_rows_and_twenty_years_agree_without_gaps(gap_free):
    rows = panel.moving_average_rows(gap_free, "country", "year", "pop", 4, "m")
    span = panel.moving_average_span(gap_free, "country", "year", "pop", 20, "m")
    as_rounded = [(F.round("m", 4)).alias("m")]
    assert _multiset(rows.select("country", "year", *as_rounded)) == _multiset(
        span.select("country", "year", *as_rounded)
    )


def test_histograms_count_every_row(spark, sf_dir):
    ratings = books.ratings_row_count(spark, sf_dir).first()[0]
    assert books.rating_histogram(spark, sf_dir).agg(F.sum("count")).first()[0] == ratings
    assert books.rated_age_histogram(spark, sf_dir).agg(F.sum("ratings")).first()[0] == ratings
    users = read_table(spark, sf_dir, "book_users").count()
    assert books.user_age_histogram(spark, sf_dir).agg(F.sum("users")).first()[0] == users
    by_country = books.ratings_by_reader_country(spark, sf_dir).agg(F.sum("n_rows")).first()[0]
    assert by_country == ratings


def test_gaps_to_the_continent_mean_cancel_out(spark, sf_dir):
    gaps = country.pop_gap_to_continent_mean(spark, sf_dir).where(F.col("continent_mean_pop").isNotNull())
    per_continent = gaps.groupBy("continent").agg(
        F.sum("pop_gap").alias("total"), F.max(F.abs("pop_gap")).alias("largest")
    )
    for r in per_continent.collect():
        assert abs(r["total"]) <= 1e-6 * max(1.0, r["largest"]) * 1000
