"""Analyses of the book-ratings star schema: one rating fact, book and reader dimensions.

The fact table is large and skewed (one best-selling book can hold a large share of
all ratings); the dimensions grow with the number of books and readers. Aggregations
over the fact therefore pre-aggregate by the join key before touching a dimension, and
joins that must keep every fact row leave hot keys to adaptive execution, which splits them.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import epoch_day, floor_bin, in_range, location_country, year_number
from quarry.operators.joins import keyed_left_join, reference_flags
from quarry.operators.near_keys import one_edit_apart
from quarry.operators.quality import drop_exact_repeats, split_valid
from quarry.operators.stats import histogram, summary
from quarry.operators.ranking import rank_by_mean, rating_stats_by_title, top_k
from quarry.sources import is_table_name, output_dir, read_table, write_table

STATS_COLUMNS = ["isbn", "book_title", "Num_ratings", "Average_book_rating"]


def _ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "book_ratings")


def enrich_ratings(ratings: DataFrame, books: DataFrame, users: DataFrame) -> DataFrame:
    """Every rating with its book title and its reader's location and age."""
    with_books = ratings.join(books.select("isbn", "book_title"), "isbn", "left")
    with_users = with_books.join(users.select("user_id", "location", "age"), "user_id", "left")
    return with_users.select(*ratings.columns, "book_title", "location", "age")


RATING_ENRICHMENT_SQL = """
SELECT r.user_id, r.isbn, r.book_rating, r.rating_time, r.ingest_time,
       b.book_title, u.location, u.age
FROM book_ratings r
LEFT JOIN books b ON r.isbn = b.isbn
LEFT JOIN book_users u ON r.user_id = u.user_id
"""


def rating_enrichment(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every rating paired with its book title and reader attributes."""
    enriched = enrich_ratings(
        _ratings(spark, base_dir),
        read_table(spark, base_dir, "books"),
        read_table(spark, base_dir, "book_users"),
    )
    return write_table(enriched, out_dir or output_dir(spark, "rating_enrichment"))


CHANGED_RATINGS_SQL = """
WITH ends AS (
  SELECT user_id, isbn,
         min({t: rating_time, i: ingest_time, k: coalesce(book_rating, -2147483648), r: book_rating}) AS f,
         max({t: rating_time, i: ingest_time, k: coalesce(book_rating, -2147483648), r: book_rating}) AS l
  FROM book_ratings GROUP BY user_id, isbn)
SELECT user_id, isbn, f.r AS first_rating, l.r AS last_rating, f.t AS first_time, l.t AS last_time
FROM ends WHERE f.r <> l.r
"""


def changed_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readers who changed their mind: first and latest rating of a book are known and differ.

    Both ends come from one aggregation per reader and book, so repeats cost nothing after the
    partial step. Structs compare field by field, with NULL ratings lowest.
    """
    row = F.struct("rating_time", "ingest_time", "book_rating")
    ends = _ratings(spark, base_dir).groupBy("user_id", "isbn").agg(
        F.min(row).alias("first"), F.max(row).alias("last")
    )
    return ends.where(F.col("first.book_rating") != F.col("last.book_rating")).select(
        "user_id",
        "isbn",
        F.col("first.book_rating").alias("first_rating"),
        F.col("last.book_rating").alias("last_rating"),
        F.col("first.rating_time").alias("first_time"),
        F.col("last.rating_time").alias("last_time"),
    )


RATINGS_USERS_KEYED_JOIN_SQL = """
SELECT r.user_id, r.isbn, r.book_rating, u.user_id AS user_key, u.location, u.age
FROM book_ratings r LEFT JOIN book_users u ON r.user_id = u.user_id
"""


def ratings_users_keyed_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings with reader attributes, keeping the reader key as ``user_key``."""
    ratings = _ratings(spark, base_dir).select("user_id", "isbn", "book_rating")
    users = read_table(spark, base_dir, "book_users").select("user_id", "location", "age")
    joined = keyed_left_join(ratings, users, "user_id", "user_id", "user_key")
    return joined.select("user_id", "isbn", "book_rating", "user_key", "location", "age")


BOOK_RATING_STATS_SQL = """
SELECT r.isbn, b.book_title, count(r.book_rating) AS Num_ratings,
       avg(r.book_rating) AS Average_book_rating
FROM book_ratings r LEFT JOIN books b ON r.isbn = b.isbn
GROUP BY r.isbn, b.book_title
"""


def book_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean rating of every book, with no support threshold."""
    stats = rating_stats_by_title(
        _ratings(spark, base_dir).select("isbn", "book_rating"), read_table(spark, base_dir, "books")
    )
    return stats.select(*STATS_COLUMNS)


def _ranked(spark: SparkSession, base_dir: str, ascending: bool) -> DataFrame:
    # The reader join of the enriched rows cannot change these groups: user_id is unique
    # in book_users, so each rating keeps exactly one row. It is left out of the plan.
    stats = book_rating_stats(spark, base_dir)
    return rank_by_mean(
        stats, "Num_ratings", "Average_book_rating", ["isbn", "book_title"], 20, ascending
    )


HIGHEST_RATED_BOOKS_SQL = """
SELECT r.isbn, b.book_title, count(r.book_rating) AS Num_ratings,
       avg(r.book_rating) AS Average_book_rating
FROM book_ratings r
LEFT JOIN books b ON r.isbn = b.isbn
LEFT JOIN book_users u ON r.user_id = u.user_id
GROUP BY r.isbn, b.book_title
HAVING count(r.book_rating) > 20
ORDER BY Average_book_rating DESC, isbn ASC NULLS FIRST, book_title ASC NULLS FIRST
"""


def highest_rated_books(spark: SparkSession, base_dir: str) -> DataFrame:
    """Books with more than 20 ratings, best mean first."""
    return _ranked(spark, base_dir, ascending=False)


LOWEST_RATED_BOOKS_SQL = """
SELECT r.isbn, b.book_title, count(r.book_rating) AS Num_ratings,
       avg(r.book_rating) AS Average_book_rating
FROM book_ratings r
LEFT JOIN books b ON r.isbn = b.isbn
LEFT JOIN book_users u ON r.user_id = u.user_id
GROUP BY r.isbn, b.book_title
HAVING count(r.book_rating) > 20
ORDER BY Average_book_rating ASC, isbn ASC NULLS FIRST, book_title ASC NULLS FIRST
"""


def lowest_rated_books(spark: SparkSession, base_dir: str) -> DataFrame:
    """Books with more than 20 ratings, worst mean first."""
    return _ranked(spark, base_dir, ascending=True)


TOP_RATED_BOOKS_SQL = HIGHEST_RATED_BOOKS_SQL + "LIMIT 10\n"


def top_rated_books(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-rated books with more than 20 ratings (a bounded top-k)."""
    stats = book_rating_stats(spark, base_dir).where(F.col("Num_ratings") > 20)
    order = [
        F.desc_nulls_last("Average_book_rating"),
        F.asc_nulls_first("isbn"),
        F.asc_nulls_first("book_title"),
    ]
    return top_k(stats, order, k)


RATING_HISTOGRAM_SQL = """
SELECT book_rating, count(*) AS count FROM book_ratings GROUP BY book_rating
"""


def rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of ratings holding each rating value, NULL as a value of its own."""
    return histogram(_ratings(spark, base_dir), F.col("book_rating"), "book_rating")


USER_AGE_HISTOGRAM_SQL = """
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_bin, count(*) AS users
FROM book_users GROUP BY 1
"""


def user_age_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readers per ten-year age bin, each reader once; NULL age is its own bin."""
    users = read_table(spark, base_dir, "book_users")
    return histogram(users, floor_bin("age", 10), "age_bin", "users")


def _ratings_per_user(ratings: DataFrame) -> DataFrame:
    # One partial row per reader and task: a very active reader cannot unbalance the
    # join to book_users that follows.
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count("book_rating").alias("__n"),
        F.sum("book_rating").cast("bigint").alias("__s"),
    )


RATED_AGE_HISTOGRAM_SQL = """
SELECT CAST(floor(u.age / 10) * 10 AS INTEGER) AS age_bin, count(*) AS ratings
FROM book_ratings r LEFT JOIN book_users u ON r.user_id = u.user_id
GROUP BY 1
"""


def rated_age_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings per ten-year age bin of their reader; unknown readers go to the NULL bin."""
    per_user = _ratings_per_user(_ratings(spark, base_dir).select("user_id", "book_rating"))
    users = read_table(spark, base_dir, "book_users").select("user_id", "age")
    binned = per_user.join(users, "user_id", "left").withColumn("age_bin", floor_bin("age", 10))
    return binned.groupBy("age_bin").agg(F.sum("__rows").cast("bigint").alias("ratings"))


AGE_BAND_MEAN_RATING_SQL = """
SELECT CAST(floor(u.age / 10) * 10 AS INTEGER) AS age_bin,
       count(r.book_rating) AS n_ratings, avg(r.book_rating) AS avg_rating
FROM book_ratings r LEFT JOIN book_users u ON r.user_id = u.user_id
GROUP BY 1
"""


def age_band_mean_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean of known ratings per ten-year age band of the raters."""
    per_user = _ratings_per_user(_ratings(spark, base_dir).select("user_id", "book_rating"))
    users = read_table(spark, base_dir, "book_users").select("user_id", "age")
    binned = per_user.join(users, "user_id", "left").withColumn("age_bin", floor_bin("age", 10))
    grouped = binned.groupBy("age_bin").agg(
        F.sum("__n").cast("bigint").alias("n_ratings"), F.sum("__s").alias("__s")
    )
    return grouped.select(
        "age_bin",
        "n_ratings",
        F.try_divide(F.col("__s").cast("double"), F.col("n_ratings")).alias("avg_rating"),
    )


RATINGS_ROW_COUNT_SQL = "SELECT count(*) AS n FROM book_ratings"


def ratings_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of rows of the rating fact, as a one-row table."""
    return _ratings(spark, base_dir).agg(F.count(F.lit(1)).alias("n"))


PREVIEW_BOOK_RATINGS_SQL = """
SELECT * FROM book_ratings
ORDER BY ingest_time, user_id, isbn, rating_time, book_rating NULLS FIRST
LIMIT 20
"""


def preview_book_ratings(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` ratings in arrival order (a bounded top-k, no full sort)."""
    order = [
        F.asc("ingest_time"),
        F.asc("user_id"),
        F.asc("isbn"),
        F.asc("rating_time"),
        F.asc_nulls_first("book_rating"),
    ]
    return top_k(_ratings(spark, base_dir), order, n)


USER_RATING_ACTIVITY_SQL = """
SELECT user_id, count(*) AS n_rows, count(book_rating) AS n_ratings,
       avg(book_rating) AS avg_rating
FROM book_ratings GROUP BY user_id
"""


def user_rating_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reader: rating rows, known ratings and their mean."""
    return (
        _ratings(spark, base_dir)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("book_rating").alias("n_ratings"),
            F.avg("book_rating").alias("avg_rating"),
        )
    )


ORPHAN_RATINGS_SQL = """
SELECT r.*, b.isbn IS NULL AS missing_book, u.user_id IS NULL AS missing_user
FROM book_ratings r
LEFT JOIN (SELECT DISTINCT isbn FROM books) b ON r.isbn = b.isbn
LEFT JOIN (SELECT DISTINCT user_id FROM book_users) u ON r.user_id = u.user_id
WHERE b.isbn IS NULL OR u.user_id IS NULL
"""


def orphan_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings whose book or reader is missing from the dimension tables, flagged."""
    ratings = _ratings(spark, base_dir)
    flagged = reference_flags(
        ratings,
        {
            "missing_book": (read_table(spark, base_dir, "books"), "isbn"),
            "missing_user": (read_table(spark, base_dir, "book_users"), "user_id"),
        },
    )
    return flagged.where(F.col("missing_book") | F.col("missing_user"))


INGEST_BOOKS_SQL = """
SELECT *,
       CASE WHEN regexp_full_match(trim(year_of_publication), '[0-9]{1,4}')
                 AND CAST(trim(year_of_publication) AS INTEGER) <> 0
            THEN CAST(trim(year_of_publication) AS INTEGER) END AS publication_year
FROM (SELECT DISTINCT * FROM books) b
"""


def ingest_books(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the book dimension without exact repeats, with the year read as a number."""
    clean = drop_exact_repeats(read_table(spark, base_dir, "books"))
    typed = clean.withColumn("publication_year", year_number("year_of_publication"))
    return write_table(typed, out_dir or output_dir(spark, "ingest_books"))


INGEST_BOOK_RATINGS_SQL = """
SELECT DISTINCT * FROM book_ratings WHERE book_rating IS NULL OR book_rating BETWEEN 0 AND 10
"""

QUARANTINED_BOOK_RATINGS_SQL = """
SELECT * FROM book_ratings WHERE book_rating NOT BETWEEN 0 AND 10
"""

RATING_RANGE = (0, 10)


def clean_ratings(ratings: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split ratings into stored clean and quarantined tables.

    A rating outside 0 to 10 is impossible and goes, with all its repeats, to
    the quarantine; a NULL rating is valid. The valid rows are stored once each;
    re-ratings of the same reader and book are all kept. The two tables are the folders
    ``clean`` and ``quarantine`` under ``out_dir`` or, if that is a ``database.table``,
    the table itself and one whose name ends in ``_quarantine``.
    """
    clean_to, quarantined_to = f"{out_dir}/clean", f"{out_dir}/quarantine"
    if is_table_name(out_dir):
        clean_to, quarantined_to = out_dir, f"{out_dir}_quarantine"
    lo, hi = RATING_RANGE
    valid, invalid = split_valid(ratings, F.col("book_rating").isNull() | in_range("book_rating", lo, hi))
    quarantine = write_table(invalid, quarantined_to)
    clean = write_table(drop_exact_repeats(valid), clean_to)
    return clean, quarantine


def ingest_book_ratings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the clean rating fact (impossible ratings set aside) and return it."""
    clean, _ = clean_ratings(_ratings(spark, base_dir), out_dir or output_dir(spark, "ingest_book_ratings"))
    return clean


def rating_summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, mean, stddev, extremes and approximate quartiles of the rating fact's
    reader, book and rating columns."""
    return summary(_ratings(spark, base_dir), ["user_id", "isbn", "book_rating"])


RATINGS_BY_READER_COUNTRY_SQL = """
WITH u AS (
  SELECT user_id,
         CASE WHEN lower(trim(string_split(location, ',')[-1])) NOT IN ('', 'n/a')
              THEN lower(trim(string_split(location, ',')[-1])) END AS reader_country
  FROM book_users)
SELECT u.reader_country, count(DISTINCT r.user_id) AS readers, count(*) AS n_rows,
       count(r.book_rating) AS n_ratings, avg(r.book_rating) AS avg_rating
FROM book_ratings r LEFT JOIN u ON r.user_id = u.user_id
GROUP BY u.reader_country
"""


def ratings_by_reader_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reader country: readers who rated, rating rows, known ratings and their mean.

    The country is the last part of the reader's location, lower-cased; readers missing
    from book_users or without a country form the NULL group. Ratings are reduced to one
    row per reader before the join, so the join and the final grouping see one row per
    reader however many ratings a reader made.
    """
    per_user = _ratings_per_user(_ratings(spark, base_dir).select("user_id", "book_rating"))
    users = read_table(spark, base_dir, "book_users").select(
        "user_id", location_country("location").alias("reader_country")
    )
    joined = per_user.join(users, "user_id", "left")
    grouped = joined.groupBy("reader_country").agg(
        F.count(F.lit(1)).alias("readers"),
        F.sum("__rows").cast("bigint").alias("n_rows"),
        F.sum("__n").cast("bigint").alias("n_ratings"),
        F.sum("__s").alias("__s"),
    )
    mean = F.try_divide(F.col("__s").cast("double"), F.col("n_ratings"))
    return grouped.select("reader_country", "readers", "n_rows", "n_ratings", mean.alias("avg_rating"))


AUTHOR_RATING_STATS_SQL = """
WITH a AS (SELECT DISTINCT isbn, book_author FROM books)
SELECT a.book_author, count(DISTINCT r.isbn) AS n_books, count(r.book_rating) AS Num_ratings,
       avg(r.book_rating) AS Average_book_rating
FROM book_ratings r JOIN a ON r.isbn = a.isbn
GROUP BY a.book_author
"""


def author_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author: books rated, known ratings and their mean, over the author's books.

    Authors are exact strings as the book table writes them; an isbn listed under two
    authors counts for both, and ratings of books missing from the book table have no
    author and are left out. Ratings are reduced to one row per isbn first (partial
    aggregation per task), so a best-selling book costs one row in the join.
    """
    per_isbn = (
        _ratings(spark, base_dir)
        .groupBy("isbn")
        .agg(F.count("book_rating").alias("__n"), F.sum("book_rating").cast("bigint").alias("__s"))
    )
    authors = read_table(spark, base_dir, "books").select("isbn", "book_author").distinct()
    grouped = per_isbn.join(authors, "isbn").groupBy("book_author").agg(
        F.count(F.lit(1)).alias("n_books"),
        F.sum("__n").cast("bigint").alias("Num_ratings"),
        F.sum("__s").alias("__s"),
    )
    mean = F.try_divide(F.col("__s").cast("double"), F.col("Num_ratings"))
    return grouped.select("book_author", "n_books", "Num_ratings", mean.alias("Average_book_rating"))


PUBLICATION_DECADE_HISTOGRAM_SQL = """
WITH y AS (
  SELECT isbn,
         CASE WHEN regexp_full_match(trim(year_of_publication), '[0-9]{1,4}')
                   AND CAST(trim(year_of_publication) AS INTEGER) <> 0
              THEN CAST(trim(year_of_publication) AS INTEGER) END AS publication_year
  FROM books)
SELECT CAST(floor(publication_year / 10) * 10 AS INTEGER) AS decade, count(DISTINCT isbn) AS books
FROM y GROUP BY 1
"""


def publication_decade_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Books per decade of publication, each isbn once per decade; unknown years
    (zero, blank or not a year) form the NULL decade."""
    books = read_table(spark, base_dir, "books")
    decades = books.select("isbn", floor_bin(year_number("year_of_publication"), 10).alias("decade"))
    return decades.distinct().groupBy("decade").agg(F.count(F.lit(1)).alias("books"))


MONTHLY_BOOK_CHART_SQL = """
WITH readers AS (
  SELECT CAST(date_trunc('month', rating_time) AS DATE) AS month, isbn,
         count(DISTINCT user_id) AS n_readers
  FROM book_ratings GROUP BY 1, 2),
chart AS (
  SELECT month, isbn, n_readers,
         CAST(row_number() OVER (PARTITION BY month ORDER BY n_readers DESC, isbn) AS INTEGER) AS rank
  FROM readers QUALIFY rank <= 10),
titles AS (SELECT isbn, min(book_title) AS book_title FROM books GROUP BY isbn)
SELECT c.month, c.rank, c.isbn, t.book_title, c.n_readers, p.rank AS previous_rank
FROM chart c
LEFT JOIN chart p ON p.isbn = c.isbn AND p.month + INTERVAL 1 MONTH = c.month
LEFT JOIN titles t ON t.isbn = c.isbn
"""


def monthly_book_chart(spark: SparkSession, base_dir: str, places: int = 10) -> DataFrame:
    """The most-read books of each UTC month, with their place in the month before.

    A reader counts once per book and month. Spark keeps only the best ``places`` books of a
    month per task before the ranking's shuffle. Of several titles the first by sort order is shown.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), epoch_day("rating_time").cast("int"))
    readers = (
        _ratings(spark, base_dir)
        .select(F.trunc(day, "MM").alias("month"), "isbn", "user_id")
        .distinct()
        .groupBy("month", "isbn")
        .agg(F.count(F.lit(1)).alias("n_readers"))
    )
    best_first = Window.partitionBy("month").orderBy(F.desc("n_readers"), "isbn")
    chart = readers.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= places)
    earlier = Window.partitionBy("isbn").orderBy("month")
    is_next = F.lag("month").over(earlier) == F.add_months("month", -1)
    titles = read_table(spark, base_dir, "books").groupBy("isbn").agg(F.min("book_title").alias("book_title"))
    return (
        chart.withColumn("previous_rank", F.when(is_next, F.lag("rank").over(earlier)))
        .join(titles, "isbn", "left")
        .select("month", "rank", "isbn", "book_title", "n_readers", "previous_rank")
    )


UNIQUE_BOOKS_COUNTS_SQL = """
SELECT upper(trim(isbn, ' ')) AS isbn, count(*) AS n_rows, count(DISTINCT book_title) AS n_titles
FROM books GROUP BY 1
"""


def unique_books(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store one row per ISBN, whatever its case and surrounding spaces.

    The other columns come from one row of that ISBN, the first by sort order among those with
    a title, so neither row order nor files matter. ``n_titles`` above 1 marks a conflict.
    """
    books = read_table(spark, base_dir, "books")
    title, *details = [name for name in books.columns if name != "isbn"]
    isbn = F.translate(F.trim("isbn"), ascii_lowercase, ascii_uppercase)
    per_title = (
        books.withColumn("isbn", isbn)
        .groupBy("isbn", title)
        .agg(F.count(F.lit(1)).alias("rows"), F.min(F.struct(*details)).alias("details"))
    )
    row = F.struct(F.col(title).isNull().alias("untitled"), title, "details")
    unique = per_title.groupBy("isbn").agg(
        F.min(row).alias("row"), F.sum("rows").alias("n_rows"), F.count(title).alias("n_titles")
    )
    chosen = unique.select("isbn", f"row.{title}", "row.details.*", "n_rows", "n_titles")
    return write_table(chosen, out_dir or output_dir(spark, "unique_books"))


ISBN_REPAIRS_SQL = """
WITH listed AS (SELECT DISTINCT isbn FROM books),
missing AS (
  SELECT isbn, count(*) AS n_ratings FROM book_ratings
  WHERE isbn NOT IN (SELECT isbn FROM listed) GROUP BY isbn),
near AS (
  SELECT m.isbn, l.isbn AS candidate FROM missing m JOIN listed l
  ON abs(length(m.isbn) - length(l.isbn)) <= 1 AND levenshtein(m.isbn, l.isbn) = 1)
SELECT m.isbn, any_value(m.n_ratings) AS n_ratings, count(n.candidate) AS n_candidates,
       CASE WHEN count(n.candidate) = 1 THEN min(n.candidate) END AS repaired_isbn
FROM missing m LEFT JOIN near n ON n.isbn = m.isbn GROUP BY m.isbn
"""


def isbn_repairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rated ISBNs that the book table lacks, with the listed one they were meant to be.

    Candidates are the listed ISBNs one character away. With several, or none, ``repaired_isbn`` is
    NULL, so that no rating is moved by a guess.
    """
    listed = read_table(spark, base_dir, "books").select("isbn").distinct()
    rated = _ratings(spark, base_dir).groupBy("isbn").agg(F.count(F.lit(1)).alias("n_ratings"))
    # Stored, as Spark would otherwise compare every rating with the book table before counting.
    rated = write_table(rated, output_dir(spark, "isbn_repairs/rated"))
    missing = rated.join(listed, "isbn", "left_anti")
    near = (
        one_edit_apart(missing, listed, "isbn", "candidate")
        .groupBy("isbn")
        .agg(F.count(F.lit(1)).alias("n"), F.min("candidate").alias("candidate"))
    )
    return missing.join(near, "isbn", "left").select(
        "isbn",
        "n_ratings",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_candidates"),
        F.when(F.col("n") == 1, F.col("candidate")).alias("repaired_isbn"),
    )
