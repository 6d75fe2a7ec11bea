"""Jobs on what readers do over time, on given tables and on small ratings made up here."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.sequences import BLOCK, in_blocks, with_earlier
from quarry.plans import predictions, readers
from quarry.sources import write_table
from tests.oracle import assert_matches, duck_rows

START = datetime(2004, 5, 1, 23, 0)
RATINGS = "user_id long, isbn string, book_rating int, rating_time timestamp, ingest_time timestamp"

IN_BLOCKS = [
    (readers.running_book_means, readers.RUNNING_BOOK_MEANS_SQL),
    (readers.reading_sessions, readers.READING_SESSIONS_SQL),
    (readers.read_next_books, readers.READ_NEXT_BOOKS_SQL),
]


def stored_ratings(spark, folder, rows):
    """A folder with ratings of (reader, book, score, hours after the start)."""
    at = [(u, b, s, START + timedelta(hours=h), START) for u, b, s, h in rows]
    spark.createDataFrame(at, RATINGS).write.parquet(f"{folder}/book_ratings.parquet")
    return str(folder)


@pytest.mark.parametrize("blocks", [None, 7])
@pytest.mark.parametrize("job,sql", IN_BLOCKS, ids=[job.__name__ for job, _ in IN_BLOCKS])
def test_matches_sql(spark, sf_dir, job, sql, blocks):
    assert_matches(job(spark, sf_dir, blocks=blocks), sql, sf_dir)


def test_retention_matches_sql(spark, sf_dir):
    assert_matches(readers.reader_retention(spark, sf_dir), readers.READER_RETENTION_SQL, sf_dir)


def test_one_key_is_spread_over_blocks(spark):
    """A key with nearly all rows, repeated and missing values, and keys with a single row."""
    rows = [("hot", k // 3, k % 7 if k % 5 else None) for k in range(3000)] + [(f"k{k}", k, k) for k in range(9)]
    df = spark.createDataFrame(rows, "key string, at long, value int")
    blocked = in_blocks(df, "key", "at", 6)
    assert blocked.where("key = 'hot'").select(BLOCK).distinct().count() > 3
    values = {"total": ("sum", F.col("value")), "last": ("max", F.col("at"))}
    for row in with_earlier(blocked, "key", "at", values).collect():
        earlier = [value for key, at, value in rows if key == row["key"] and at < row["at"]]
        known = [value for value in earlier if value is not None]
        assert row["total"] == (sum(known) if known else None)
        assert row["last"] == (row["at"] - 1 if earlier else None)


def test_sessions_end_after_more_than_the_gap(spark, tmp_path):
    hours = [0, 2, 26, 50 + 1 / 3600, 50 + 1 / 3600]
    base = stored_ratings(spark, tmp_path, [(1, f"b{k % 2}", None, h) for k, h in enumerate(hours)])
    found = [tuple(row)[3:] for row in readers.reading_sessions(spark, base).orderBy("session_start").collect()]
    assert found == [(3, 2), (2, 2)]


def test_next_books_count_each_reader_once(spark, tmp_path):
    rows = [(1, "a", 5, 0), (1, "b", 5, 1), (1, "a", 9, 2), (1, "c", 5, 3), (2, "b", 5, 0), (2, "a", 5, 0), (3, "a", 1, 0)]
    base = stored_ratings(spark, tmp_path, rows)
    found = sorted(map(tuple, readers.read_next_books(spark, base).collect()))
    assert found == [("a", 1, "b", 2), ("b", 1, "c", 1)]


def test_influence_matches_an_exact_solution(spark, tmp_path):
    rng = np.random.default_rng(3)
    orders = {reader: rng.permutation(12)[: rng.integers(1, 9)].tolist() for reader in range(40)}
    rows = [(u, f"b{b:02}", None, h) for u, books in orders.items() for h, b in enumerate(books)]
    base = stored_ratings(spark, tmp_path, rows)
    chances = np.zeros((12, 12))
    for books in orders.values():
        for before, book in zip([None, *books], books, strict=False):
            readers_of_book = sum(book in other for other in orders.values())
            chances[:, book] += 1 / 12 / readers_of_book if before is None else np.eye(12)[before] / readers_of_book
    steps = 0.85 * chances + 0.15 / 12
    exact = np.linalg.solve(np.vstack([steps - np.eye(12), np.ones(12)])[1:], [0] * 11 + [1])
    found = {row["isbn"]: row["influence"] for row in readers.book_influence(spark, base).collect()}
    assert np.allclose([found[f"b{b:02}"] for b in range(12)], exact, rtol=1e-3)


def test_influence_deals_out_steps_once(spark, tmp_path, monkeypatch):
    plans = []

    def noted(df, target):
        if "/shares/" in target:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_table(df, target)

    monkeypatch.setattr(readers, "write_table", noted)
    monkeypatch.setattr(readers, "STEPS_TOGETHER", 2)
    rows = [(u, f"b{(u * k) % 7}", None, k) for u in range(1, 7) for k in range(1, 6)]
    found = readers.book_influence(spark, stored_ratings(spark, tmp_path, rows)).collect()
    assert abs(sum(row["influence"] for row in found) - 1) < 1e-9
    assert plans and all("InMemoryTableScan" in plan for plan in plans)


def test_influence_is_equal_where_nobody_went_on(spark, tmp_path):
    base = stored_ratings(spark, tmp_path, [(k, f"b{k % 4}", 3, k) for k in range(9)])
    assert {round(row["influence"], 9) for row in readers.book_influence(spark, base).collect()} == {0.25}


def test_readers_of_any_period_are_close_to_exact(spark, sf_dir):
    exact = """
    WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', rating_time) AS DATE) AS month FROM book_ratings),
    months AS (SELECT DISTINCT month FROM active)
    SELECT f.month, l.month, count(DISTINCT user_id) FROM months f JOIN months l ON f.month <= l.month
    JOIN active a ON a.month BETWEEN f.month AND l.month GROUP BY ALL
    """
    expected = {(first, last): n for first, last, n in duck_rows(exact, sf_dir)[1]}
    found = {tuple(row)[:2]: row["n_readers"] for row in readers.readers_in_any_period(spark, sf_dir).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[run] - n) <= max(2, 0.05 * n) for run, n in expected.items())


def test_periods_leave_out_months_without_rows(spark, tmp_path):
    base = stored_ratings(spark, tmp_path, [(1, "a", 1, 0), (2, "a", 1, 24 * 70), (1, "a", 1, 24 * 70)])
    found = sorted(map(tuple, readers.readers_in_any_period(spark, base).collect()))
    may, july = date(2004, 5, 1), date(2004, 7, 1)
    assert found == [(may, may, 1), (may, july, 2), (july, july, 2)]


def errors(rows):
    """Root mean squared errors of the predictions, and of the mean of the held-out scores."""
    scores = np.array([row["book_rating"] for row in rows], float)
    predicted = np.array([row["predicted_rating"] for row in rows])
    assert predicted.min() >= 1 and predicted.max() <= 10
    return np.sqrt(((scores - predicted) ** 2).mean()), scores.std()


def test_predictions_learn_levels(spark, tmp_path):
    """Every score is the reader's level plus the book's; then scores at random."""
    rng = np.random.default_rng(5)
    reader_levels, book_levels = rng.integers(-2, 3, 50), rng.integers(-2, 3, 50)
    picks = [(u, int(b)) for u in range(50) for b in rng.permutation(50)[:25]]
    hours = rng.permutation(len(picks)).tolist()
    rows = [(u, f"b{b}", int(5 + reader_levels[u] + book_levels[b]), h) for (u, b), h in zip(picks, hours, strict=True)]
    own, plain = errors(predictions.predicted_ratings(spark, stored_ratings(spark, tmp_path / "levels", rows)).collect())
    assert own < 0.1 * plain
    rows = [(u, b, int(rng.integers(1, 11)), h) for u, b, _, h in rows]
    own, plain = errors(predictions.predicted_ratings(spark, stored_ratings(spark, tmp_path / "random", rows)).collect())
    assert own < 1.1 * plain


def test_the_latest_score_is_held_out(spark, tmp_path):
    rows = [(1, "a", 4, 0), (1, "a", 6, 5), (1, "b", 7, 5), (1, "c", 0, 9), (2, "a", 9, 0), (3, "a", 11, 0), (3, "b", None, 1)]
    base = stored_ratings(spark, tmp_path, rows)
    found = predictions.predicted_ratings(spark, base).collect()
    assert [tuple(row)[:3] for row in found] == [(1, "b", 7)]
