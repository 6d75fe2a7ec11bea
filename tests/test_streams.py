import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from quarry.plans import streams as jobs
from quarry.sources import read_table, table_path
from quarry.streaming import ratings as streams
from quarry.streaming.ledger import (
    BATCH,
    append_batch,
    compact_latest,
    newest_batch_published,
    newest_version,
    publish,
    settled_rows,
)
from tests.oracle import assert_matches

JOBS = [
    (jobs.rating_histogram_stream, jobs.RATING_HISTOGRAM_STREAM_SQL, False),
    (jobs.book_rating_stats_stream, jobs.BOOK_RATING_STATS_STREAM_SQL, False),
    (jobs.daily_rating_counts_stream, jobs.DAILY_RATING_COUNTS_STREAM_SQL, False),
    (jobs.finished_daily_rating_counts, jobs.FINISHED_DAILY_RATING_COUNTS_SQL, False),
    (jobs.highest_rated_books_stream, jobs.HIGHEST_RATED_BOOKS_STREAM_SQL, True),
    (jobs.current_book_ratings, jobs.CURRENT_BOOK_RATINGS_SQL, False),
    (jobs.ratings_stream_ingest, jobs.RATINGS_STREAM_INGEST_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", JOBS, ids=[j.__name__ for j, _, _ in JOBS])
def test_whole_table_as_one_stream(spark, sf_dir, job, sql, ordered, tmp_path):
    assert_matches(job(spark, sf_dir, str(tmp_path / "out")), sql, sf_dir, ordered=ordered)


@pytest.fixture(scope="module")
def tables_of_several_files(spark, data_root, tmp_path_factory):
    """The small tables that streams need, each as a folder of several files."""
    base = str(tmp_path_factory.mktemp("tables"))
    for name in ("book_ratings", "books"):
        table = read_table(spark, f"{data_root}/sf0.001", name)
        table.repartition(3).write.parquet(table_path(base, name))
    return base


@pytest.mark.parametrize("job,sql,ordered", JOBS, ids=[j.__name__ for j, _, _ in JOBS])
def test_tables_of_several_files_give_the_same(
    spark, data_root, tables_of_several_files, job, sql, ordered, tmp_path
):
    result = job(spark, tables_of_several_files, str(tmp_path / "out"))
    assert_matches(result, sql, f"{data_root}/sf0.001", ordered=ordered)


def test_stored_results_after_two_deliveries(spark, split_source, tmp_path):
    base, first, second = split_source
    folder, out = str(tmp_path / "tables"), str(tmp_path / "out")
    read_table(spark, base, "books").write.parquet(table_path(folder, "books"))
    for delivery in (first, second, None):
        if delivery:
            spark.read.parquet(delivery).write.mode("append").parquet(table_path(folder, "book_ratings"))
        jobs.current_book_ratings(spark, folder, f"{out}/current")
        merged = newest_version(spark, f"{out}/current/table_merged")
        assert merged.count() == merged.select("user_id", "isbn").distinct().count() > 0
        jobs.highest_rated_books_stream(spark, folder, f"{out}/ranking")
        ranking = newest_version(spark, f"{out}/ranking/table_ranking")
        assert ranking.where("Num_ratings <= 20").isEmpty() and not ranking.isEmpty()
    assert_matches(merged, jobs.CURRENT_BOOK_RATINGS_SQL, base)


def test_merged_batches_are_not_read_again(spark, split_source, tmp_path):
    base, first, second = split_source
    folder, out = str(tmp_path / "tables"), str(tmp_path / "out")
    spark.read.parquet(first).write.parquet(table_path(folder, "book_ratings"))
    jobs.current_book_ratings(spark, folder, out)
    # Made-up row in a batch that was merged: it would show if that batch were read once more.
    late = "named_struct('rating_time', timestamp'2999-01-01', 'ingest_time', timestamp'2999-01-01', 'book_rating', 1)"
    append_batch(spark.range(1).selectExpr("id AS user_id", "'unread' AS isbn", f"{late} AS latest"), f"{out}/table", 0)
    unchanged = jobs.current_book_ratings(spark, folder, out)
    assert unchanged.inputFiles() == newest_version(spark, f"{out}/table_merged").inputFiles()
    spark.read.parquet(second).write.mode("append").parquet(table_path(folder, "book_ratings"))
    assert_matches(jobs.current_book_ratings(spark, folder, out), jobs.CURRENT_BOOK_RATINGS_SQL, base)


def test_half_written_versions_are_not_read(spark, tmp_path):
    folder = str(tmp_path / "table")
    publish(spark.range(3), folder, 7)
    spark.range(1).write.parquet(f"{folder}/version=9999999999999999999")
    assert newest_version(spark, folder).count() == 3
    assert newest_batch_published(spark, folder) == 7


def test_finished_days_are_stored(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    jobs.daily_rating_counts_stream(spark, base, str(tmp_path))
    stored = newest_version(spark, str(tmp_path / "table_finished"))
    assert_matches(stored, jobs.FINISHED_DAILY_RATING_COUNTS_SQL, base)


def test_wrong_path_fails(spark, tmp_path):
    with pytest.raises(AnalysisException):
        newest_version(spark, str(tmp_path / "mistyped"))


RUNNERS = {
    "rating_histogram_stream": (streams.run_rating_histogram, streams.read_rating_histogram),
    "book_rating_stats_stream": (streams.run_book_rating_stats, streams.read_book_rating_stats),
    "daily_rating_counts_stream": (streams.run_daily_rating_counts, streams.read_daily_rating_counts),
    "current_book_ratings": (streams.run_current_book_ratings, streams.read_current_book_ratings),
    "ratings_stream_ingest": (streams.run_ratings_ingest, streams.read_ingested_ratings),
}


@pytest.fixture(scope="module")
def split_source(spark, data_root, tmp_path_factory):
    """The odd rating table written as two deliveries of several files each."""
    base = f"{data_root}/odd"
    raw = read_table(spark, base, "book_ratings")
    part = F.pmod(F.xxhash64(*raw.columns), F.lit(3)) == 0
    first = str(tmp_path_factory.mktemp("first"))
    second = str(tmp_path_factory.mktemp("second"))
    raw.where(~part).repartition(3).write.mode("append").parquet(first)
    raw.where(part).repartition(2).write.mode("append").parquet(second)
    return base, first, second


@pytest.mark.parametrize("name", list(RUNNERS))
def test_restart_and_batch_split_do_not_change_result(spark, split_source, name, tmp_path):
    base, first, second = split_source
    run, read = RUNNERS[name]
    source = str(tmp_path / "source")
    sink, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    spark.read.parquet(first).write.parquet(source)
    run(spark, source, sink, checkpoint, max_files_per_trigger=1)
    # A second delivery lands in the source folder; the job resumes from its checkpoint.
    spark.read.parquet(second).write.mode("append").parquet(source)
    run(spark, source, sink, checkpoint, max_files_per_trigger=1)
    run(spark, source, sink, checkpoint, max_files_per_trigger=1)
    sql = getattr(jobs, f"{name.upper()}_SQL")
    assert_matches(read(spark, sink), sql, base)


def test_ranking_stream_restart(spark, split_source, tmp_path):
    base, first, second = split_source
    source = str(tmp_path / "source")
    sink, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    books = read_table(spark, base, "books")
    spark.read.parquet(first).write.parquet(source)
    streams.run_highest_rated_books(spark, source, sink, checkpoint, max_files_per_trigger=2)
    spark.read.parquet(second).write.mode("append").parquet(source)
    streams.run_highest_rated_books(spark, source, sink, checkpoint, max_files_per_trigger=2)
    result = streams.read_highest_rated_books(spark, sink, books)
    assert_matches(result, jobs.HIGHEST_RATED_BOOKS_STREAM_SQL, base, ordered=True)


def test_replayed_batches_change_nothing(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    batch = read_table(spark, base, "book_ratings")
    ingest_sink, latest_sink = str(tmp_path / "ingest"), str(tmp_path / "latest")
    for _ in range(2):
        streams.insert_new_ratings(batch, ingest_sink)
        streams.merge_latest_ratings(batch, latest_sink, 0)
    assert_matches(streams.read_ingested_ratings(spark, ingest_sink), jobs.RATINGS_STREAM_INGEST_SQL, base)
    assert_matches(streams.read_current_book_ratings(spark, latest_sink), jobs.CURRENT_BOOK_RATINGS_SQL, base)


COMPACTABLE = {
    "rating_histogram_stream": (
        streams.run_rating_histogram,
        streams.read_rating_histogram,
        lambda spark, sink, out, snap: compact_latest(spark, sink, streams.HISTOGRAM_SCHEMA, ["book_rating"], out, snap),
    ),
    "book_rating_stats_stream": (
        streams.run_book_rating_stats,
        streams.read_book_rating_stats,
        lambda spark, sink, out, snap: compact_latest(spark, sink, streams.BOOK_STATS_STATE, ["isbn"], out, snap),
    ),
    "current_book_ratings": (
        streams.run_current_book_ratings,
        streams.read_current_book_ratings,
        streams.compact_current_book_ratings,
    ),
}


@pytest.mark.parametrize("name", list(COMPACTABLE))
def test_compaction_between_deliveries_keeps_the_result(spark, split_source, name, tmp_path):
    base, first, second = split_source
    run, read, compact = COMPACTABLE[name]
    source = str(tmp_path / "source")
    sink, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    spark.read.parquet(first).write.parquet(source)
    run(spark, source, sink, checkpoint, max_files_per_trigger=1)
    snap1 = compact(spark, sink, str(tmp_path / "snap1"), None)
    spark.read.parquet(second).write.mode("append").parquet(source)
    run(spark, source, sink, checkpoint, max_files_per_trigger=1)
    # A second compaction builds on the first; the newest batch is left to the ledger.
    snap2 = compact(spark, sink, str(tmp_path / "snap2"), snap1)
    sql = getattr(jobs, f"{name.upper()}_SQL")
    for snapshot in (None, snap1, snap2):
        assert_matches(read(spark, sink, snapshot), sql, base)


def test_settled_rows_leave_out_the_newest_batch(spark, tmp_path):
    sink = str(tmp_path / "ledger")
    for batch_id in range(3):
        append_batch(spark.createDataFrame([("k", batch_id)], "key string, v int"), sink, batch_id)
    rows = settled_rows(spark, sink, StructType([StructField("key", StringType()), StructField("v", IntegerType())]))
    assert sorted(r[BATCH] for r in rows.collect()) == [0, 1]


def test_finished_days_wait_for_the_lateness_window(spark, tmp_path):
    import datetime as dt

    # Made-up ratings: day 1 is finished only once something arrives 21 days after it began.
    day1, day2 = dt.datetime(2004, 1, 1, 12), dt.datetime(2004, 1, 5, 9)
    rows = [
        (1, "a", 5, day1, day1 + dt.timedelta(minutes=5)),
        (2, "b", 0, day2, day2 + dt.timedelta(days=3)),
    ]
    source = str(tmp_path / "source")
    sink, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    schema = "user_id bigint, isbn string, book_rating int, rating_time timestamp, ingest_time timestamp"
    spark.createDataFrame(rows, schema).write.parquet(source)
    streams.run_daily_rating_counts(spark, source, sink, checkpoint)
    assert streams.read_finished_daily_rating_counts(spark, sink).count() == 0
    edge = dt.datetime(2004, 1, 22) - dt.timedelta(microseconds=1)
    spark.createDataFrame([(3, "c", 7, day2, edge)], schema).write.mode("append").parquet(source)
    streams.run_daily_rating_counts(spark, source, sink, checkpoint)
    assert streams.read_finished_daily_rating_counts(spark, sink).count() == 0
    spark.createDataFrame([(4, "d", 7, day2, dt.datetime(2004, 1, 22))], schema).write.mode("append").parquet(source)
    streams.run_daily_rating_counts(spark, source, sink, checkpoint)
    finished = streams.read_finished_daily_rating_counts(spark, sink).collect()
    assert [(r["day"], r["n_rows"], r["n_explicit"]) for r in finished] == [(dt.datetime(2004, 1, 1), 1, 1)]
