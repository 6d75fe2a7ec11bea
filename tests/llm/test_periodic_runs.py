"""Periodic runs against a plain search for every period."""

import hashlib
import random

import pytest

from quarry.llm.periodic_runs import collapsed, run_report, text_runs, with_runs


def plain_runs(words, min_words):
    """For every period, the longest stretches that keep it; the smallest period of each wins."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for place in range(period, len(words) + 1):
            if place == len(words) or words[place] != words[place - period]:
                if place - start >= max(min_words, 2 * period):
                    found.setdefault((start, place - start), period)
                start = place - period + 1
    return sorted((*run, period) for run, period in found.items())


@pytest.mark.parametrize("min_words", [2, 5, 12])
def test_runs_match_a_plain_search(min_words):
    rng = random.Random(min_words)
    for _ in range(600):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(50))]
        if rng.random() < 0.5:
            words += words[: rng.randrange(1, 15)] * rng.randrange(1, 5) + words[:4]
        runs = text_runs(words, min_words)
        assert sorted((start, length, period) for start, length, period in runs) == plain_runs(words, min_words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert collapsed(words, runs) == b" ".join(x for k, x in enumerate(words) if k not in dropped)


def test_long_texts_that_repeat_throughout():
    assert text_runs([b"a"] * 60_000) == [(0, 60_000, 1)]
    words = [b"%d" % k for k in range(9_000)]
    assert text_runs(words * 6) == [(0, 54_000, 9_000)]


def test_report_of_odd_rows(spark):
    loop = "x " + "a b c\n" * 5 + "d"
    rows = [(1, loop, 7), (1, loop, 7), (2, None, None), (3, "", 0), (4, " \n\t", 0), (None, "é" * 9, 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = sorted(map(tuple, run_report(documents).collect()), key=str)
    empty = hashlib.sha256(b"").hexdigest()
    looped = (1, 1, 1, 15, 3, 5000, hashlib.sha256(b"1,15,3\n").hexdigest())
    looped = (*looped, hashlib.sha256(b"x a b c d").hexdigest())
    none = [(k, 0, None, None, None, None, empty, empty) for k in (2, 3, 4)]
    last = (None, 0, None, None, None, None, empty, hashlib.sha256(("é" * 9).encode()).hexdigest())
    assert found == sorted([looped, looped, *none, last], key=str)
    assert with_runs(documents.limit(0)).count() == 0
