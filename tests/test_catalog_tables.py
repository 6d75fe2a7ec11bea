"""Jobs on tables of the session's catalog, by name."""

import pytest
from pyspark.errors import AnalysisException

from quarry.plans import books, prizes
from quarry.sources import SCHEMAS, read_table


@pytest.fixture(scope="module")
def database(spark, data_root):
    spark.sql("CREATE DATABASE library")
    for name in SCHEMAS:
        read_table(spark, f"{data_root}/sf0.001", name).write.saveAsTable(f"library.{name}")
    yield "library"
    spark.sql("DROP DATABASE library CASCADE")


@pytest.mark.parametrize("job", [books.highest_rated_books, prizes.prizes_per_category])
def test_jobs_give_the_same_rows_as_from_a_folder(spark, data_root, database, job):
    expected = sorted(map(repr, job(spark, f"{data_root}/sf0.001").collect()))
    assert expected
    assert sorted(map(repr, job(spark, database).collect())) == expected


def test_ingested_ratings_and_their_quarantine_are_found_by_name(spark, database):
    stored = books.ingest_book_ratings(spark, database, "library.clean_ratings")
    raw = spark.table("library.book_ratings")
    impossible = raw.where("book_rating not between 0 and 10")
    assert spark.table("library.clean_ratings").count() == stored.count()
    assert stored.count() == raw.where("book_rating is null or book_rating between 0 and 10").distinct().count()
    assert spark.table("library.clean_ratings_quarantine").count() == impossible.count() > 0
    with pytest.raises(AnalysisException):
        books.ingest_book_ratings(spark, database, "library.clean_ratings")
