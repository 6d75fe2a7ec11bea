"""Physical-plan properties: pushdown, pruning, no needless shuffles, bounded top-k."""

import contextlib
import io
import os

import pytest

from quarry.plans import books, country, prizes


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_filters_reach_the_scan(spark, base):
    assert "EqualTo(continent,Asia)" in plan(country.asia_pop_extremes(spark, base))
    assert "EqualTo(country,Dorbababaia)" in plan(country.pop_moving_avg_years(spark, base))


def test_only_needed_columns_are_read(spark, base):
    text = plan(books.book_rating_stats(spark, base))
    assert "ReadSchema: struct<isbn:string,book_rating:int>" in text
    assert "ReadSchema: struct<isbn:string,book_title:string>" in text
    assert "ReadSchema: struct<country:string,year:int>" in plan(country.year_natural_log(spark, base))


def test_python_runs_only_in_the_udf_jobs(spark, base):
    assert "ArrowEvalPython" in plan(country.country_replace_udf(spark, base))
    assert "ArrowEvalPython" in plan(prizes.laureate_firstnames_udf(spark, base))
    for job in (country.country_replace_native, country.country_replace_regex, prizes.laureate_firstnames_prune):
        text = plan(job(spark, base))
        assert "EvalPython" not in text and "BatchEvalPython" not in text


def test_in_place_nested_rewrites_do_not_shuffle(spark, base):
    for job in (prizes.laureate_firstnames_prune, prizes.laureate_firstnames_regroup_rowid, prizes.laureates_flat):
        assert "Exchange" not in plan(job(spark, base))


def test_top_k_is_planned_without_a_full_sort(spark, base):
    for job in (books.top_rated_books, books.preview_book_ratings, country.life_exp_increase_top_country):
        assert "TakeOrderedAndProject" in plan(job(spark, base))


def test_rankings_aggregate_partially_before_the_shuffle(spark, base):
    text = plan(books.highest_rated_books(spark, base))
    assert "partial_count" in text and "partial_sum" in text
