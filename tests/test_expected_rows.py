"""Jobs on a few made-up rows, against results worked out by hand."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from quarry.plans import books, prizes
from quarry.sources import SCHEMAS, table_path
from quarry.streaming import ratings as streamed

T1, T2, T3 = (datetime(2004, 1, day) for day in (1, 2, 3))


def laureate(key):
    return (key, "First", "Last", None, "1")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """All names, titles and ratings are made up."""
    base = str(tmp_path_factory.mktemp("tables"))
    rows = {
        "prizes": [
            ("physics", None, 1901, [laureate("1"), laureate("2")]),
            ("physics", None, 1901, [laureate("2")]),
            ("physics", None, 1904, [laureate("1"), None]),
            ("peace", None, 1950, None),
            ("peace", None, None, [laureate(None)]),
        ],
        "books": [
            ("b1", "One", "Ann", "1999", "P", None, None, None),
            ("b1", "ONE", "Ann", "1999", "P", None, None, None),
            ("b2", "Two", "Ann", "1990", "P", None, None, None),
            ("b3", "Three", "Bob", "0", "P", None, None, None),
            ("b4", "Four", None, "soon", "P", None, None, None),
        ],
        "book_ratings": [
            (1, "b1", 8, T1, T3),
            (1, "b2", None, T1, T1),
            (2, "b1", 5, T2, T2),
            (2, "b3", None, T2, T2),
            (2, "gone", 9, T2, T2),
        ],
    }
    for name, content in rows.items():
        spark.createDataFrame(content, SCHEMAS[name]).write.parquet(table_path(base, name))
    return base


def rows_of(df):
    return {tuple(row) for row in df.collect()}


def test_laureates_of_several_years(spark, folder):
    found = prizes.repeat_laureates(spark, folder).collect()
    assert [(r["laureate_id"], r["entries"], r["category_years"]) for r in found] == [("1", 2, 2)]


def test_years_without_a_prize(spark, folder):
    assert rows_of(prizes.prize_gap_years(spark, folder)) == {("physics", 1902), ("physics", 1903)}


def test_author_rating_stats(spark, folder):
    assert rows_of(books.author_rating_stats(spark, folder)) == {("Ann", 2, 2, 6.5), ("Bob", 1, 0, None)}


def test_books_per_decade(spark, folder):
    assert rows_of(books.publication_decade_histogram(spark, folder)) == {(1990, 2), (None, 2)}


def test_ratings_per_reader(spark, folder):
    assert rows_of(books.user_rating_activity(spark, folder)) == {(1, 2, 1, 8.0), (2, 3, 2, 7.0)}


def test_preview_follows_arrival(spark, folder):
    found = [(r["user_id"], r["isbn"]) for r in books.preview_book_ratings(spark, folder, 4).collect()]
    assert found == [(1, "b2"), (2, "b1"), (2, "b3"), (2, "gone")]


def test_readers_of_running_tables_fail_on_a_wrong_path(spark, tmp_path):
    for read in (streamed.read_ingested_ratings, streamed.read_rating_histogram):
        with pytest.raises(AnalysisException):
            read(spark, str(tmp_path / "mistyped")).collect()
