import pytest

from quarry.operators.near_keys import one_edit_apart
from quarry.plans import books
from tests.oracle import assert_matches

UNORDERED = [
    (books.book_rating_stats, books.BOOK_RATING_STATS_SQL),
    (books.ratings_users_keyed_join, books.RATINGS_USERS_KEYED_JOIN_SQL),
    (books.rating_histogram, books.RATING_HISTOGRAM_SQL),
    (books.user_age_histogram, books.USER_AGE_HISTOGRAM_SQL),
    (books.rated_age_histogram, books.RATED_AGE_HISTOGRAM_SQL),
    (books.age_band_mean_rating, books.AGE_BAND_MEAN_RATING_SQL),
    (books.ratings_row_count, books.RATINGS_ROW_COUNT_SQL),
    (books.user_rating_activity, books.USER_RATING_ACTIVITY_SQL),
    (books.orphan_ratings, books.ORPHAN_RATINGS_SQL),
    (books.ratings_by_reader_country, books.RATINGS_BY_READER_COUNTRY_SQL),
    (books.author_rating_stats, books.AUTHOR_RATING_STATS_SQL),
    (books.publication_decade_histogram, books.PUBLICATION_DECADE_HISTOGRAM_SQL),
    (books.rating_enrichment, books.RATING_ENRICHMENT_SQL),
    (books.isbn_repairs, books.ISBN_REPAIRS_SQL),
]

ORDERED = [
    (books.highest_rated_books, books.HIGHEST_RATED_BOOKS_SQL),
    (books.lowest_rated_books, books.LOWEST_RATED_BOOKS_SQL),
    (books.top_rated_books, books.TOP_RATED_BOOKS_SQL),
    (books.preview_book_ratings, books.PREVIEW_BOOK_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", UNORDERED, ids=[j.__name__ for j, _ in UNORDERED])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_matches(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", ORDERED, ids=[j.__name__ for j, _ in ORDERED])
def test_matches_sql_in_order(spark, sf_dir, job, sql):
    assert_matches(job(spark, sf_dir), sql, sf_dir, ordered=True)


def test_strings_one_edit_apart(spark):
    """All pairs by hand: inserted, deleted and replaced characters at any place, none and two."""
    listed = ["0123456789", "012345678X", "", "é", "aab", "ab", "ba"]
    wanted = ["0123456780", "123456789", "01234567899", "a", "aé", "aaab", "abab", "éé", "xx"]
    expected = {
        ("0123456780", "0123456789"), ("0123456780", "012345678X"), ("123456789", "0123456789"),
        ("01234567899", "0123456789"), ("a", ""), ("a", "é"), ("a", "ab"), ("a", "ba"), ("aé", "é"), ("aé", "ab"),
        ("aaab", "aab"), ("abab", "aab"), ("éé", "é"),
    }
    left, right = (spark.createDataFrame([(x,) for x in side], "isbn string") for side in (wanted, listed))
    found = one_edit_apart(left, right, "isbn", "near").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_ingest_books_matches_sql(spark, sf_dir):
    assert_matches(books.ingest_books(spark, sf_dir), books.INGEST_BOOKS_SQL, sf_dir)


def test_ingest_ratings_splits_clean_and_quarantine(spark, sf_dir, tmp_path):
    raw = books.read_table(spark, sf_dir, "book_ratings")
    clean, quarantine = books.clean_ratings(raw, str(tmp_path / "run"))
    assert_matches(clean, books.INGEST_BOOK_RATINGS_SQL, sf_dir)
    assert_matches(quarantine, books.QUARANTINED_BOOK_RATINGS_SQL, sf_dir)
    again, _ = books.clean_ratings(raw, str(tmp_path / "rerun"))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, clean.collect()))
    assert_matches(books.ingest_book_ratings(spark, sf_dir), books.INGEST_BOOK_RATINGS_SQL, sf_dir)


def test_rating_summary_quartiles_within_rank_tolerance(spark, sf_dir):
    import math

    from tests.oracle import duck_rows

    rows = {r["column_name"]: r for r in books.rating_summary_stats(spark, sf_dir).collect()}
    assert set(rows) == {"user_id", "isbn", "book_rating"}
    isbn = rows["isbn"]
    _, (text,) = duck_rows("SELECT count(isbn), min(isbn), max(isbn) FROM book_ratings", sf_dir)
    assert (isbn["n"], isbn["min_text"], isbn["max_text"]) == text
    assert isbn["mean"] is None and isbn["q50"] is None
    for name in ("user_id", "book_rating"):
        r = rows[name]
        _, got = duck_rows(f"SELECT {name} FROM book_ratings WHERE {name} IS NOT NULL", sf_dir)
        values = sorted(v for (v,) in got)
        n = len(values)
        assert r["n"] == n and r["min"] == values[0] and r["max"] == values[-1]
        assert math.isclose(r["mean"], sum(values) / n, rel_tol=1e-9)
        for q, f in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            target = math.ceil(q * n)
            lo = sum(1 for v in values if v < r[f]) + 1
            hi = sum(1 for v in values if v <= r[f])
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (name, f)
