"""Streaming jobs over the rating table, run from start to end of the available files.

Each job gets a folder of its own under the shared output folder (or ``out_dir``)
holding ``checkpoint`` (stream progress) and ``table`` (the sink). Running a job again
with the same ``out_dir`` resumes from the checkpoint: files already processed are not
read again, and new files in the source are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources import output_dir, read_table, table_path
from quarry.streaming import ratings as streams
from quarry.streaming.ledger import publish


def _folders(spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, str]:
    out = out_dir or output_dir(spark, job)
    return f"{out}/table", f"{out}/checkpoint"


# Files that one micro-batch takes at most, so a long backlog is worked off in steps.
FILES_PER_BATCH = 1000


def _source(base_dir: str) -> dict:
    # A stream reads folders. Written as a pattern, the table's own path names the table
    # whether it is a single file or a folder of part files.
    pattern = f"{table_path(base_dir, 'book_ratings')[:-1]}[t]"
    return {"source": pattern, "max_files_per_trigger": FILES_PER_BATCH}


RATING_HISTOGRAM_STREAM_SQL = """
SELECT book_rating, count(*) AS count FROM book_ratings GROUP BY book_rating
"""


def rating_histogram_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Frequency of each rating value, maintained while ratings arrive."""
    table, checkpoint = _folders(spark, "rating_histogram_stream", out_dir)
    streams.run_rating_histogram(spark, sink=table, checkpoint=checkpoint, **_source(base_dir))
    return streams.read_rating_histogram(spark, table)


BOOK_RATING_STATS_STREAM_SQL = """
SELECT isbn, count(*) AS n_rows, count(book_rating) AS n_ratings, avg(book_rating) AS avg_rating
FROM book_ratings GROUP BY isbn
"""


def book_rating_stats_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-book row count, known-rating count and mean, maintained while ratings arrive."""
    table, checkpoint = _folders(spark, "book_rating_stats_stream", out_dir)
    streams.run_book_rating_stats(spark, sink=table, checkpoint=checkpoint, **_source(base_dir))
    return streams.read_book_rating_stats(spark, table)


DAILY_RATING_COUNTS_STREAM_SQL = """
SELECT date_trunc('day', rating_time) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE book_rating BETWEEN 1 AND 10) AS n_explicit
FROM book_ratings GROUP BY 1
"""


def daily_rating_counts_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ratings and explicit ratings per UTC day of rating time, late rows included.

    Each run also stores the days that are finished, as a new version under ``table_finished``.
    """
    table, checkpoint = _folders(spark, "daily_rating_counts_stream", out_dir)
    streams.run_daily_rating_counts(spark, sink=table, checkpoint=checkpoint, **_source(base_dir))
    publish(streams.read_finished_daily_rating_counts(spark, table), f"{table}_finished")
    return streams.read_daily_rating_counts(spark, table)


FINISHED_DAILY_RATING_COUNTS_SQL = """
SELECT date_trunc('day', rating_time) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE book_rating BETWEEN 1 AND 10) AS n_explicit
FROM book_ratings GROUP BY 1
HAVING date_trunc('day', rating_time) + INTERVAL 21 DAY <= (SELECT max(ingest_time) FROM book_ratings)
"""


def finished_daily_rating_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily counts of the days that are final under the 20-day lateness bound.

    Each run stores them as a new version under ``table_finished``.
    """
    table, checkpoint = _folders(spark, "finished_daily_rating_counts", out_dir)
    streams.run_daily_rating_counts(spark, sink=table, checkpoint=checkpoint, **_source(base_dir))
    return publish(streams.read_finished_daily_rating_counts(spark, table), f"{table}_finished")


HIGHEST_RATED_BOOKS_STREAM_SQL = """
SELECT r.isbn, b.book_title, count(r.book_rating) AS Num_ratings,
       avg(r.book_rating) AS Average_book_rating
FROM book_ratings r LEFT JOIN books b ON r.isbn = b.isbn
GROUP BY r.isbn, b.book_title
HAVING count(r.book_rating) > 20
ORDER BY Average_book_rating DESC, isbn ASC NULLS FIRST, book_title ASC NULLS FIRST
"""


def highest_rated_books_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ranking of books with more than 20 ratings, kept current while ratings arrive.

    Each run stores the ranking as a new version under ``table_ranking``.
    """
    table, checkpoint = _folders(spark, "highest_rated_books_stream", out_dir)
    books = read_table(spark, base_dir, "books")
    streams.run_highest_rated_books(spark, sink=table, checkpoint=checkpoint, **_source(base_dir))
    ranking = streams.read_highest_rated_books(spark, table, books)
    return streams.by_mean(publish(ranking, f"{table}_ranking"))


CURRENT_BOOK_RATINGS_SQL = """
SELECT user_id, isbn, book_rating, rating_time, ingest_time FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, isbn
                               ORDER BY rating_time DESC, ingest_time DESC,
                                        book_rating DESC NULLS LAST) AS rn
  FROM book_ratings) r
WHERE rn = 1
"""


def current_book_ratings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest rating of each reader for each book, merged in as ratings arrive.

    Each run merges what arrived since the last one into the stored table, one row per reader and
    book, and keeps the result as a new version under ``table_merged``.
    """
    table, checkpoint = _folders(spark, "current_book_ratings", out_dir)
    streams.run_current_book_ratings(spark, sink=table, checkpoint=checkpoint, **_source(base_dir))
    return streams.publish_current_book_ratings(spark, table, f"{table}_merged")


RATINGS_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM book_ratings"


def ratings_stream_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Arriving ratings appended to a table, each distinct row once."""
    table, checkpoint = _folders(spark, "ratings_stream_ingest", out_dir)
    streams.run_ratings_ingest(spark, sink=table, checkpoint=checkpoint, **_source(base_dir))
    return streams.read_ingested_ratings(spark, table)
