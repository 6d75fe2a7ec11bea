"""Recommended books on ratings made up here, against giving everyone the most-read books."""

from collections import Counter

import numpy as np

from quarry.plans.recommendations import reader_recommendations
from tests.test_readers import stored_ratings


def hits(rows):
    return sum(row["isbn"] == row["held_out_isbn"] for row in rows)


def check_and_count_popular_hits(histories, rows):
    """Check what must hold for any choice; return the hits of the ten most-read new books."""
    last = {u: books[-1] if len(books) > 1 else None for u, books in histories.items()}
    used = {u: set(books) - {last[u]} for u, books in histories.items()}
    readers = Counter(book for books in used.values() for book in books)
    most_read = sorted(readers, key=lambda book: (-readers[book], book))
    given = {u: {} for u in histories}
    for row in rows:
        assert row["held_out_isbn"] == last[row["user_id"]]
        given[row["user_id"]][row["rank"]] = row["isbn"]
    popular_hits = 0
    for u, own in used.items():
        new = [book for book in most_read if book not in own]
        n = min(10, len(new))
        assert sorted(given[u]) == list(range(1, n + 1))
        assert len(set(given[u].values())) == n and set(given[u].values()) <= set(new)
        popular_hits += last[u] in new[:10]
    return popular_hits


def recommended(spark, folder, histories):
    rows = [(u, b, None, h) for u, books in histories.items() for h, b in enumerate(books)]
    return reader_recommendations(spark, stored_ratings(spark, folder, rows)).collect()


def test_groups_with_books_of_their_own_are_found(spark, tmp_path):
    rng = np.random.default_rng(1)
    histories = {
        u: [f"g{u % 10}-{b:02}" for b in rng.permutation(40)[: rng.integers(5, 12)]] for u in range(1500)
    }
    rows = recommended(spark, tmp_path, histories)
    assert hits(rows) >= 3 * check_and_count_popular_hits(histories, rows)


def test_readers_without_taste_get_the_most_read_books(spark, tmp_path):
    rng = np.random.default_rng(2)
    chances = 1 / np.arange(1, 301)
    histories = {
        u: [f"b{b:03}" for b in rng.choice(300, rng.integers(1, 9), replace=False, p=chances / chances.sum())]
        for u in range(1500)
    }
    histories[9999] = [f"b{b:03}" for b in range(250)]
    rows = recommended(spark, tmp_path, histories)
    assert hits(rows) >= 0.9 * check_and_count_popular_hits(histories, rows)


def test_few_books_and_no_rows(spark, tmp_path):
    histories = {1: ["a", "b", "c"], 2: ["c"], 3: ["b", "a"]}
    rows = recommended(spark, tmp_path / "few", histories)
    check_and_count_popular_hits(histories, rows)
    assert recommended(spark, tmp_path / "none", {}) == []


def test_repeats_and_ties_in_time(spark, tmp_path):
    """The same moment: the larger ISBN is last. Later ratings of a known book don't move it."""
    rows = [(1, "a", 5, 0), (1, "b", 5, 0), (1, "a", 7, 9), (1, "a", 7, 9), (2, "b", 1, 0), (2, "c", 1, 1), (3, "c", 1, 0)]
    found = reader_recommendations(spark, stored_ratings(spark, tmp_path, rows)).collect()
    assert {row["held_out_isbn"] for row in found if row["user_id"] == 1} == {"b"}
    assert {row["isbn"] for row in found if row["user_id"] == 1} == {"b", "c"}


def test_lists_of_books_are_taken_apart_at_the_readers(spark, tmp_path):
    """A row for each reader and possible book would be far more to shuffle than the lists they come from."""
    rows = [(u, b, 5, h) for u in range(5) for h, b in enumerate("abcd"[: u + 1])]
    found = reader_recommendations(spark, stored_ratings(spark, tmp_path, rows))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Generate explode(arrays_zip") < plan.index("RepartitionByExpression [user_id")
