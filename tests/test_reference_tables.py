"""Charts, trends, the gap-free panel, unique books and published tables."""

from datetime import datetime

import pytest

from quarry.plans import books, country, publish
from quarry.sources import SCHEMAS, read_table, table_path
from tests.oracle import assert_matches


@pytest.mark.parametrize(
    "job,sql",
    [
        (books.monthly_book_chart, books.MONTHLY_BOOK_CHART_SQL),
        (country.life_exp_trend_fit, country.LIFE_EXP_TREND_FIT_SQL),
    ],
    ids=["monthly_book_chart", "life_exp_trend_fit"],
)
def test_matches_sql(spark, sf_dir, job, sql):
    assert_matches(job(spark, sf_dir), sql, sf_dir)


def test_unique_books_count_all_rows(spark, sf_dir):
    stored = books.unique_books(spark, sf_dir)
    assert_matches(stored.select("isbn", "n_rows", "n_titles"), books.UNIQUE_BOOKS_COUNTS_SQL, sf_dir)


def write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(str(folder), name))
    return str(folder)


def test_unique_books_take_one_whole_row(spark, tmp_path):
    rows = [  # made-up books
        (" 12x", None, "A", "1", None, None, None, None),
        ("12X ", "Two", "C", "2", None, None, None, None),
        ("12x", "Two", "B", "3", None, None, None, None),
        ("é", None, None, None, None, None, None, None),
    ]
    found = {tuple(r) for r in books.unique_books(spark, write(spark, tmp_path, "books", rows)).collect()}
    none = (None,) * 4
    assert found == {("12X", "Two", "B", "3", *none, 3, 1), ("é", None, None, None, *none, 1, 0)}


def test_previous_place_needs_the_month_just_before(spark, tmp_path):
    months = [datetime(2004, m, 15) for m in (1, 2, 4)]
    write(spark, tmp_path, "books", [])
    folder = write(spark, tmp_path, "book_ratings", [(1, "a", None, m, m) for m in months])
    found = books.monthly_book_chart(spark, folder).orderBy("month").collect()
    assert [(r["month"].month, r["rank"], r["previous_rank"]) for r in found] == [(1, 1, None), (2, 1, 1), (4, 1, None)]


def test_gaps_are_filled_between_known_years(spark, tmp_path):
    rows = [  # made-up measures
        (" Aa", "North", 1950, 10, None, None),
        ("Aa", None, 1960, 20, 50.0, float("nan")),
        ("Aa ", None, 1960, 20, 52.0, 7.0),
        ("Aa", None, 1967, None, 58.0, None),
        ("Bb", None, None, 99, 1.0, 1.0),
    ]
    found = country.complete_country_panel(spark, write(spark, tmp_path, "country_stats", rows)).collect()
    assert len(found) == 24
    by_key = {(r["country"], r["year"]): tuple(r)[1:2] + tuple(r)[3:] for r in found}
    assert by_key["Aa", 1952] == ("North", 12.0, None, None, 1)
    assert by_key["Aa", 1962] == ("North", None, 53.0, None, 1)
    assert by_key["Aa", 1967] == ("North", None, 58.0, None, 0)
    assert by_key["Bb", 1952] == (None, None, None, None, 0)


def test_published_tables_are_replaced_not_doubled(spark, data_root):
    for size in ("sf0.001", "odd", "odd"):
        folder = f"{data_root}/{size}"
        assert_matches(publish.publish_tables(spark, folder, "published"), publish.PUBLISHED_ROWS_SQL, folder)
    for name in SCHEMAS:
        stored, raw = spark.table(f"published.{name}"), read_table(spark, folder, name)
        assert stored.schema == raw.schema
        assert stored.exceptAll(raw).isEmpty() and raw.exceptAll(stored).isEmpty()
