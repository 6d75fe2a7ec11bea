"""What readers do over time: the order of their books, their sessions, how long they stay.

A reader's books are put in order of their earliest rating, whatever the rating's value. Repeated
rows and later re-ratings change nothing there. Orders along a reader or a book are worked out in
blocks, so that neither a best-seller nor a reader with most of the ratings has to fit one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import epoch_day
from quarry.operators.panel import COPIES, replicate, runs
from quarry.operators.sequences import in_blocks, with_earlier
from quarry.sources import output_dir, read_table, write_table


def _ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "book_ratings")


def _month(time: str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), epoch_day(time).cast("int")), "MM")


RUNNING_BOOK_MEANS_SQL = """
SELECT user_id, isbn, book_rating, rating_time, ingest_time,
       count(book_rating) OVER earlier AS n_before, avg(book_rating) OVER earlier AS mean_before
FROM book_ratings
WINDOW earlier AS (PARTITION BY isbn ORDER BY epoch_us(rating_time)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def running_book_means(spark: SparkSession, base_dir: str, blocks: int | None = None) -> DataFrame:
    """Every rating with the number and mean of its book's ratings before that moment.

    For training models on ratings without showing them later ones. All known ratings of the book
    count, repeats included; those of the same moment don't count for each other. Exact repeats are
    counted once with their number and expanded at the end.
    """
    ratings = _ratings(spark, base_dir)
    counted = runs(ratings, ratings.columns).withColumn("__micros", F.unix_micros("rating_time"))
    known = F.when(F.col("book_rating").isNotNull(), F.col(COPIES))
    earlier = with_earlier(
        in_blocks(counted, "isbn", "__micros", blocks),
        "isbn",
        "__micros",
        {"n_before": ("sum", known), "__sum": ("sum", F.col("book_rating") * F.col(COPIES))},
    )
    means = earlier.select(
        *ratings.columns,
        F.coalesce("n_before", F.lit(0)).cast("long").alias("n_before"),
        F.try_divide(F.col("__sum").cast("double"), F.col("n_before")).alias("mean_before"),
        COPIES,
    )
    return replicate(means, F.col(COPIES), ["isbn", "user_id", "rating_time"]).drop(COPIES)


READING_SESSIONS_SQL = """
WITH started AS (
  SELECT user_id, isbn, rating_time,
         coalesce(rating_time - lag(rating_time) OVER reader > INTERVAL 24 HOUR, true) AS starts
  FROM book_ratings WINDOW reader AS (PARTITION BY user_id ORDER BY rating_time)),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY user_id ORDER BY rating_time) AS session
  FROM started)
SELECT user_id, min(rating_time) AS session_start, max(rating_time) AS session_end,
       count(*) AS n_rows, count(DISTINCT isbn) AS n_books
FROM numbered GROUP BY user_id, session
"""


def reading_sessions(
    spark: SparkSession, base_dir: str, gap_hours: int = 24, blocks: int | None = None
) -> DataFrame:
    """Each reader's ratings in sessions: bursts with at most ``gap_hours`` between neighbours.

    A session may run over midnight and last for days. A row starts one if the reader's moment before
    is too far back; the session of any other row is the latest one started until then. Both the
    moment before and the latest start are running maxima.
    """
    rows = (
        _ratings(spark, base_dir)
        .groupBy("user_id", F.unix_micros("rating_time").alias("at"), "isbn")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    blocked = in_blocks(rows, "user_id", "at", blocks)
    follows = with_earlier(blocked, "user_id", "at", {"before": ("max", F.col("at"))})
    is_start = F.col("before").isNull() | (F.col("at") - F.col("before") > gap_hours * 3_600_000_000)
    started = follows.withColumn("started", F.when(is_start, F.col("at")))
    sessions = with_earlier(started, "user_id", "at", {"latest": ("max", F.col("started"))})
    return (
        sessions.groupBy("user_id", F.coalesce("started", "latest").alias("session"))
        .agg(F.max("at").alias("end"), F.sum("rows").alias("n_rows"), F.count_distinct("isbn").alias("n_books"))
        .select(
            "user_id",
            F.timestamp_micros("session").alias("session_start"),
            F.timestamp_micros("end").alias("session_end"),
            "n_rows",
            "n_books",
        )
    )


READ_NEXT_BOOKS_SQL = """
WITH firsts AS (SELECT user_id, isbn, min(rating_time) AS first_time FROM book_ratings GROUP BY ALL),
turns AS (
  SELECT isbn, lead(isbn) OVER (PARTITION BY user_id ORDER BY first_time, isbn) AS next_isbn FROM firsts),
counted AS (
  SELECT isbn, next_isbn, count(*) AS n_readers FROM turns WHERE next_isbn IS NOT NULL GROUP BY ALL)
SELECT isbn, CAST(row_number() OVER (PARTITION BY isbn ORDER BY n_readers DESC, next_isbn) AS INTEGER) AS rank,
       next_isbn, n_readers
FROM counted QUALIFY rank <= 10
"""


def first_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reader's books once: ``user_id`` and ``place``, the time and ISBN that order them."""
    return (
        _ratings(spark, base_dir)
        .groupBy("user_id", "isbn")
        .agg(F.min("rating_time").alias("at"))
        .select("user_id", F.struct("at", "isbn").alias("place"))
    )


def numbered_first_ratings(spark: SparkSession, base_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """``first_ratings`` with numbers for ISBNs, and the table of both: ``number`` and ``isbn``.

    Numbers ascend as the ISBNs do, so they order a reader's books alike, and take a fraction of the
    room wherever rows are shuffled or stored.
    """
    ratings = _ratings(spark, base_dir)
    isbns = ratings.select("isbn").distinct().orderBy("isbn")
    numbers = write_table(
        isbns.select(F.monotonically_increasing_id().alias("number"), "isbn"), output_dir(spark, f"{job}/numbers")
    )
    firsts = (
        ratings.select("user_id", "isbn", "rating_time")
        .join(numbers, "isbn")
        .groupBy("user_id", "number")
        .agg(F.min("rating_time").alias("at"))
        .select("user_id", F.struct("at", F.col("number").alias("isbn")).alias("place"))
    )
    return firsts, numbers


def book_turns(firsts: DataFrame, blocks: int | None = None) -> DataFrame:
    """How many readers turned from one book to the next: ``isbn``, ``next_isbn``, ``n_readers``.

    ``firsts`` has the columns of ``first_ratings``, with ISBNs or their numbers. A reader's first book
    comes with a NULL ``isbn``.
    """
    blocked = in_blocks(firsts, "user_id", "place", blocks)
    turns = with_earlier(blocked, "user_id", "place", {"before": ("max", F.col("place"))})
    return turns.groupBy(F.col("before.isbn").alias("isbn"), F.col("place.isbn").alias("next_isbn")).agg(
        F.count(F.lit(1)).alias("n_readers")
    )


def read_next_books(
    spark: SparkSession, base_dir: str, places: int = 10, blocks: int | None = None
) -> DataFrame:
    """For every book, the books that most of its readers turned to directly afterwards.

    Work is linear in the ratings, as each reader gives one turn per book. Ties go to the smaller
    ISBN. Spark keeps only the best ``places`` of a book per task before the ranking's shuffle.
    """
    best_first = Window.partitionBy("isbn").orderBy(F.desc("n_readers"), "next_isbn")
    return (
        book_turns(first_ratings(spark, base_dir), blocks)
        .where(F.col("isbn").isNotNull())
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= places)
        .select("isbn", "rank", "next_isbn", "n_readers")
    )


STEPS_KEPT = 0.85

STEPS_TOGETHER = 100_000
"""Steps from one book that a task takes together, on average at most."""


def book_influence(
    spark: SparkSession, base_dir: str, tolerance: float = 1e-4, blocks: int | None = None
) -> DataFrame:
    """How much each book set readers off: its share of an endless walk back through their books.

    From a book, the walk picks one of its readers and goes to the book that this reader had directly
    before. With probability 1 - ``STEPS_KEPT``, or from a reader's first book, it goes to any book.
    Shares are worked out in rounds on the counted turns between books. Each round is stored, and the
    last one is that in which no share changed by more than ``tolerance`` of itself. The steps stay on
    the executors' disks, dealt out by book, so that a round moves shares only. Steps from a best-seller
    are dealt out in several parts.
    """
    firsts, numbers = numbered_first_ratings(spark, base_dir, "book_influence")
    turns = write_table(book_turns(firsts, blocks), output_dir(spark, "book_influence/turns"))
    n = F.col("n_readers")
    onwards = F.sum(F.when(F.col("isbn").isNotNull(), n).otherwise(0))
    books = turns.groupBy(F.col("next_isbn").alias("book")).agg(
        F.sum(n).alias("n_readers"),
        (STEPS_KEPT * onwards / F.sum(n)).alias("stays"),
        F.ceil(F.count(F.lit(1)) / STEPS_TOGETHER).cast("int").alias("parts"),
    )
    books = write_table(books, output_dir(spark, "book_influence/books"))
    steps = (
        turns.where(F.col("isbn").isNotNull())
        .select(F.col("isbn").alias("before"), F.col("next_isbn").alias("book"), n.alias("turned"))
        .join(books, "book")
        .select(
            "book",
            F.pmod(F.hash("before"), "parts").alias("part"),
            "before",
            (STEPS_KEPT * F.col("turned") / n).alias("chance"),
        )
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "book", "part")
        .persist(StorageLevel.DISK_ONLY)
    )
    n_books = books.count()
    shares = books.withColumn("influence", F.lit(1 / max(n_books, 1)))
    change = 1.0
    while n_books and change > tolerance:
        moved = shares.agg(F.sum(F.col("influence") * F.col("stays"))).first()[0]
        parts = F.explode(F.expr("sequence(0, parts - 1)")).alias("part")
        arrived = (
            steps.join(shares.select("book", parts, "influence"), ["book", "part"])
            .groupBy(F.col("before").alias("book"))
            .agg(F.sum(F.col("influence") * F.col("chance")).alias("arrived"))
        )
        share = F.coalesce("arrived", F.lit(0.0)) + (1 - moved) / n_books
        shares = write_table(
            shares.withColumnRenamed("influence", "earlier")
            .join(arrived, "book", "left")
            .select("book", "n_readers", "stays", "parts", "earlier", share.alias("influence")),
            output_dir(spark, "book_influence/shares"),
        )
        change = shares.agg(F.max(F.abs(F.col("influence") / F.col("earlier") - 1))).first()[0]
        shares = shares.drop("earlier")
    steps.unpersist()
    return shares.join(numbers, F.col("book") == F.col("number")).select("isbn", "n_readers", "influence")


READER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', rating_time) AS DATE) AS month FROM book_ratings),
since AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM active),
counted AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
         count(*) AS n_readers
  FROM since GROUP BY ALL)
SELECT *, n_readers / max(n_readers) OVER (PARTITION BY cohort_month) AS share FROM counted
"""


def reader_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the readers who began in the same UTC month, how many were active each month after.

    ``share`` is taken of all readers of that month; all of them are active in it.
    """
    active = _ratings(spark, base_dir).select("user_id", _month("rating_time").alias("month")).distinct()
    began = F.min("month").over(Window.partitionBy("user_id"))
    later = F.months_between("month", "cohort_month").cast("int")
    counted = (
        active.withColumn("cohort_month", began)
        .groupBy("cohort_month", later.alias("months_later"))
        .agg(F.count(F.lit(1)).alias("n_readers"))
    )
    everyone = F.max("n_readers").over(Window.partitionBy("cohort_month"))
    return counted.withColumn("share", F.col("n_readers") / everyone)


SKETCH_BITS = 14
"""Sketches of 2**14 counters, 16 KB at most, err by 0.8 percent (one standard deviation)."""


def monthly_reader_sketches(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store one HyperLogLog sketch of the different readers of each UTC month."""
    sketches = (
        _ratings(spark, base_dir)
        .groupBy(_month("rating_time").alias("month"))
        .agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("readers"))
    )
    return write_table(sketches, out_dir or output_dir(spark, "monthly_reader_sketches"))


def readers_between_months(sketches: DataFrame) -> DataFrame:
    """Different readers in every run of months, from the stored sketches alone.

    Each sketch goes to every month that a run may start with; from there, sketches are merged
    month by month.
    """
    months = sketches.select(F.col("month").alias("first_month"))
    since = F.sequence(F.min("month").over(Window.partitionBy()), "month", F.expr("INTERVAL 1 MONTH"))
    runs_until = sketches.withColumn("since", since).select("month", "readers", F.explode("since").alias("first_month"))
    run = Window.partitionBy("first_month").orderBy("month")
    return runs_until.join(months, "first_month", "left_semi").select(
        "first_month",
        F.col("month").alias("last_month"),
        F.hll_sketch_estimate(F.hll_union_agg("readers").over(run)).alias("n_readers"),
    )


def readers_in_any_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """About how many different readers were active in every run of UTC months."""
    return readers_between_months(monthly_reader_sketches(spark, base_dir))
