"""Streaming jobs over the rating fact.

Each ``run_*`` function starts a query over the Parquet rating files in folder ``source``,
processes everything available (``availableNow``), then stops; run it again with the
same ``checkpoint`` and it continues with files that arrived since. ``read_*`` functions
return the current result from the sink. ``max_files_per_trigger`` caps the files per
micro-batch, so a large backlog is worked off in several bounded batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from quarry.functions.columns import epoch_day, in_range, utc_day
from quarry.operators.ranking import rank_by_mean
from quarry.sources.tables import BOOK_RATINGS
from quarry.streaming.ledger import (
    BATCH,
    append_batch,
    latest_per_key,
    ledger_rows,
    newest_batch_published,
    newest_version,
    publish,
    read_or_empty,
    settled_rows,
)

RATING_COLUMNS = BOOK_RATINGS.fieldNames()
# Days per storage partition of the de-duplicated copy: coarse enough that a table
# spanning years has few partition folders, fine enough that a micro-batch, whose
# rows share recent rating days, compares against a small part of what is stored.
BLOCK_DAYS = 30
DAY_PARTITION = "rating_day_block"


def rating_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The rating files in ``source``, a folder or a pattern, as a stream with the declared schema."""
    reader = spark.readStream.schema(BOOK_RATINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(
    stream: DataFrame,
    mode: str,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
) -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )
    query.awaitTermination()


# Running counts per rating value ------------------------------------------------------

HISTOGRAM_SCHEMA = StructType([StructField("book_rating", IntegerType()), StructField("count", LongType())])


def run_rating_histogram(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None,
) -> None:
    """Maintain the number of ratings per rating value (NULL a value of its own)."""
    counts = rating_stream(spark, source, max_files_per_trigger).groupBy("book_rating").agg(
        F.count(F.lit(1)).alias("count")
    )
    _run(counts, "update", lambda df, b: append_batch(df, sink, b), checkpoint, "rating_histogram")


def read_rating_histogram(spark: SparkSession, sink: str, snapshot: str | None = None) -> DataFrame:
    return latest_per_key(spark, sink, HISTOGRAM_SCHEMA, ["book_rating"], snapshot)


# Running count and mean per book ------------------------------------------------------

BOOK_STATS_STATE = StructType(
    [
        StructField("isbn", StringType()),
        StructField("n_rows", LongType()),
        StructField("n_ratings", LongType()),
        StructField("sum_rating", LongType()),
    ]
)


def _per_book(stream: DataFrame) -> DataFrame:
    return stream.groupBy("isbn").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("book_rating").alias("n_ratings"),
        F.sum("book_rating").cast("bigint").alias("sum_rating"),
    )


def run_book_rating_stats(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None,
) -> None:
    """Maintain rows, known ratings and their sum per book."""
    per_book = _per_book(rating_stream(spark, source, max_files_per_trigger))
    _run(per_book, "update", lambda df, b: append_batch(df, sink, b), checkpoint, "book_rating_stats")


def read_book_rating_stats(spark: SparkSession, sink: str, snapshot: str | None = None) -> DataFrame:
    state = latest_per_key(spark, sink, BOOK_STATS_STATE, ["isbn"], snapshot)
    mean = F.try_divide(F.col("sum_rating").cast("double"), F.col("n_ratings"))
    return state.select("isbn", "n_rows", "n_ratings", mean.alias("avg_rating"))


# Ratings per UTC day of rating time ---------------------------------------------------

DAILY_SCHEMA = StructType(
    [
        StructField("day", TimestampType()),
        StructField("n_rows", LongType()),
        StructField("n_explicit", LongType()),
        StructField("last_arrival", TimestampType()),
    ]
)
DAILY_COLUMNS = ["day", "n_rows", "n_explicit"]


def run_daily_rating_counts(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None,
) -> None:
    """Maintain rows and explicit (1 to 10) ratings per UTC day of rating time.

    The state holds one row per day, so it is bounded by the time span, and a row that
    arrives weeks after its rating time still updates its own day. Each day also keeps
    the newest arrival time among its rows, which tells readers how far arrival has
    progressed.
    """
    daily = (
        rating_stream(spark, source, max_files_per_trigger)
        .groupBy(utc_day("rating_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(in_range("book_rating", 1, 10), 1)).alias("n_explicit"),
            F.max("ingest_time").alias("last_arrival"),
        )
    )
    _run(daily, "update", lambda df, b: append_batch(df, sink, b), checkpoint, "daily_rating_counts")


def read_daily_rating_counts(spark: SparkSession, sink: str, snapshot: str | None = None) -> DataFrame:
    return latest_per_key(spark, sink, DAILY_SCHEMA, ["day"], snapshot).select(*DAILY_COLUMNS)


def read_finished_daily_rating_counts(
    spark: SparkSession, sink: str, lateness_days: int = 20, snapshot: str | None = None
) -> DataFrame:
    """The daily counts of days that can no longer change under the lateness bound.

    A rating arrives at most ``lateness_days`` after its rating time, so a day is
    finished once some row has arrived ``lateness_days`` days after the day's end. The
    newest arrival is one number read from the state (one row per day). Rows that break
    the bound are still counted, in the running counts, so a day reported here can
    change only if the data breaks its promise.
    """
    state = latest_per_key(spark, sink, DAILY_SCHEMA, ["day"], snapshot)
    newest = state.agg(F.max(F.unix_micros("last_arrival"))).first()[0]
    if newest is None:
        return state.select(*DAILY_COLUMNS).limit(0)
    settle = (lateness_days + 1) * 86_400_000_000
    return state.where(F.unix_micros("day") + F.lit(settle) <= F.lit(newest)).select(*DAILY_COLUMNS)


# Ranking of books by mean rating ------------------------------------------------------


def ranking_from_state(per_book: DataFrame, books: DataFrame, min_count_exclusive: int = 20) -> DataFrame:
    """Ranking rows from per-book counts and sums joined to the book titles."""
    titled = per_book.join(books.select("isbn", "book_title"), "isbn", "left")
    grouped = titled.groupBy("isbn", "book_title").agg(
        F.sum("n_ratings").cast("bigint").alias("Num_ratings"), F.sum("sum_rating").alias("__s")
    )
    stats = grouped.select(
        "isbn",
        "book_title",
        "Num_ratings",
        F.try_divide(F.col("__s").cast("double"), F.col("Num_ratings")).alias("Average_book_rating"),
    )
    return stats.where(F.col("Num_ratings") > min_count_exclusive)


def run_highest_rated_books(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep the per-book counts behind the ranking of books up to date.

    The stream keeps one count and sum per isbn and, in update mode, stores only the
    books a micro-batch changed, so a batch writes in proportion to its own size, not to
    the number of books seen so far. The ranking itself is built when it is read.
    """
    per_book = _per_book(rating_stream(spark, source, max_files_per_trigger))
    _run(per_book, "update", lambda df, b: append_batch(df, sink, b), checkpoint, "highest_rated_books")


def read_highest_rated_books(
    spark: SparkSession, sink: str, books: DataFrame, snapshot: str | None = None
) -> DataFrame:
    """The current ranking: newest counts per book, joined to titles, more than 20 ratings."""
    state = latest_per_key(spark, sink, BOOK_STATS_STATE, ["isbn"], snapshot)
    return by_mean(ranking_from_state(state, books))


def by_mean(ranked: DataFrame) -> DataFrame:
    """Ranking rows in order, best mean first."""
    return rank_by_mean(ranked, "Num_ratings", "Average_book_rating", ["isbn", "book_title"], 20)


# Latest rating per reader and book ----------------------------------------------------

CURRENT_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("isbn", StringType()),
        StructField(
            "latest",
            StructType(
                [
                    StructField("rating_time", TimestampType()),
                    StructField("ingest_time", TimestampType()),
                    StructField("book_rating", IntegerType()),
                ]
            ),
        ),
    ]
)


def _latest(df: DataFrame) -> DataFrame:
    # Newest rating time, then newest arrival, then the larger rating (NULL lowest):
    # struct comparison orders field by field with NULL below any value.
    newest = F.max(F.struct("rating_time", "ingest_time", "book_rating")).alias("latest")
    return df.groupBy("user_id", "isbn").agg(newest)


def merge_latest_ratings(batch: DataFrame, sink: str, batch_id: int) -> None:
    """Upsert one micro-batch: store each key's newest row of the batch.

    Readers take the newest stored row per key, so the stored table behaves as if each
    batch had replaced older rows of its keys; storing a batch twice changes nothing.
    """
    append_batch(_latest(batch), sink, batch_id)


def run_current_book_ratings(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None,
) -> None:
    """Keep the latest rating of each reader for each book as ratings arrive."""
    stream = rating_stream(spark, source, max_files_per_trigger)
    _run(stream, "append", lambda df, b: merge_latest_ratings(df, sink, b), checkpoint, "current_book_ratings")


def read_current_book_ratings(spark: SparkSession, sink: str, snapshot: str | None = None) -> DataFrame:
    stored = ledger_rows(spark, sink, CURRENT_SCHEMA, snapshot)
    return _latest(stored.select("user_id", "isbn", "latest.*")).select(
        "user_id", "isbn", "latest.book_rating", "latest.rating_time", "latest.ingest_time"
    )


def publish_current_book_ratings(spark: SparkSession, sink: str, folder: str) -> DataFrame:
    """Merge the batches stored since the last version into it and publish the result in ``folder``.

    For use between runs of the stream, when every stored batch is complete. Older batches are not
    read again; without new ones the last version stays.
    """
    upto = newest_batch_published(spark, folder)
    stored = ledger_rows(spark, sink, CURRENT_SCHEMA)
    fresh = stored if upto is None else stored.where(F.col(BATCH) > upto)
    newest = fresh.agg(F.max(BATCH)).first()[0]
    if upto is not None and newest is None:
        return newest_version(spark, folder)
    rows = fresh.select("user_id", "isbn", "latest.*")
    if upto is not None:
        rows = rows.unionByName(newest_version(spark, folder))
    merged = _latest(rows).select(
        "user_id", "isbn", "latest.book_rating", "latest.rating_time", "latest.ingest_time"
    )
    return publish(merged, folder, newest)


def compact_current_book_ratings(spark: SparkSession, sink: str, out: str, snapshot: str | None = None) -> str:
    """Store the newest rating per reader and book of the settled batches in ``out``.

    The newest row is a maximum, which older and newer batches cannot change in any
    order, so ``out`` can stand in for those batches as ``snapshot`` of the reader.
    """
    rows = settled_rows(spark, sink, CURRENT_SCHEMA, snapshot)
    reduced = rows.groupBy("user_id", "isbn").agg(F.max("latest").alias("latest"), F.max(BATCH).alias(BATCH))
    reduced.write.mode("errorifexists").parquet(out)
    return out


# De-duplicated append of arriving ratings ---------------------------------------------


def _same_row(left: DataFrame, right: DataFrame) -> list:
    return [left[c].eqNullSafe(right[c]) for c in RATING_COLUMNS]


def insert_new_ratings(batch: DataFrame, sink: str) -> None:
    """Append the batch's rows that are not stored yet, each once.

    The sink is partitioned by blocks of ``BLOCK_DAYS`` UTC days of rating time. Exact
    repeats share their block, so only the stored blocks present in the batch are read
    and compared, via a null-safe anti-join. Large blocks are written by several tasks. A replayed batch finds its rows already stored and appends nothing.
    """
    spark = batch.sparkSession
    block = F.floor(epoch_day("rating_time") / F.lit(BLOCK_DAYS)).cast("bigint")
    fresh = batch.distinct().withColumn(DAY_PARTITION, block)
    stored_schema = StructType([*BOOK_RATINGS.fields, StructField(DAY_PARTITION, LongType())])
    stored = read_or_empty(spark, sink, stored_schema)
    # The batch's blocks are few (its rating-time span divided by BLOCK_DAYS), so they
    # are listed on the driver and the stored table is filtered by value: Spark then
    # prunes partition folders and reads only those blocks, not the whole table.
    blocks = [r[0] for r in batch.select(block.alias(DAY_PARTITION)).distinct().collect()]
    known = [b for b in blocks if b is not None]
    in_blocks = F.col(DAY_PARTITION).isin(known)
    if len(known) < len(blocks):
        in_blocks = in_blocks | F.col(DAY_PARTITION).isNull()
    candidates = stored.where(in_blocks)
    new_rows = fresh.join(candidates, _same_row(fresh, candidates), "left_anti")
    new_rows.hint("rebalance", DAY_PARTITION).write.mode("append").partitionBy(DAY_PARTITION).parquet(sink)


def run_ratings_ingest(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None,
) -> None:
    """Continuously append arriving ratings to ``sink``, dropping exact repeats."""
    stream = rating_stream(spark, source, max_files_per_trigger)
    _run(stream, "append", lambda df, b: insert_new_ratings(df, sink), checkpoint, "ratings_ingest")


def read_ingested_ratings(spark: SparkSession, sink: str) -> DataFrame:
    stored_schema = StructType([*BOOK_RATINGS.fields, StructField(DAY_PARTITION, LongType())])
    return spark.read.schema(stored_schema).parquet(sink).select(*RATING_COLUMNS)
