"""Predicted scores: what a reader will think of a book, learned from past scores."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import output_dir, read_table, write_table

ROUNDS = 5


def split_scores(ratings: DataFrame) -> DataFrame:
    """The last score (1 to 10) of each reader for each book: ``user_id``, ``isbn``, ``book_rating``.

    ``held_out`` marks the last score of every reader who scored two books or more.
    """
    scored = ratings.where(F.col("book_rating").between(1, 10))
    latest = F.max(F.struct("rating_time", "ingest_time", "book_rating")).alias("last")
    scores = scored.groupBy("user_id", "isbn").agg(latest).select("user_id", "isbn", "last.*")
    by_reader = scores.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("books"),
        F.max(F.struct("rating_time", "ingest_time", "book_rating", "isbn")).alias("final"),
    )
    final = by_reader.where(F.col("books") > 1).select("user_id", F.col("final.isbn").alias("final_isbn"))
    held_out = F.coalesce(F.col("isbn") == F.col("final_isbn"), F.lit(False))
    return scores.join(final, "user_id", "left").select("user_id", "isbn", "book_rating", held_out.alias("held_out"))


def pull_to_zero(groups: DataFrame) -> float:
    """How many values of zero to add to each group, so that its mean predicts further values best.

    The variance within groups over that between their true means, estimated from each group's number
    ``n``, sum ``s`` and sum of squares ``q``. Infinite where the groups don't differ beyond chance.
    """
    n, s, q = F.col("n"), F.col("s"), F.col("q")
    row = groups.agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum(n).alias("n"),
        F.sum(n * n).alias("nn"),
        F.sum(s).alias("s"),
        F.sum(s * s / n).alias("explained"),
        F.sum(q).alias("q"),
    ).first()
    if row["groups"] < 2 or row["n"] == row["groups"]:
        return math.inf
    within = max(0.0, row["q"] - row["explained"]) / (row["n"] - row["groups"])
    between = (row["explained"] - row["s"] ** 2 / row["n"]) / (row["groups"] - 1) - within
    usual_size = (row["n"] - row["nn"] / row["n"]) / (row["groups"] - 1)
    return within * usual_size / between if between > 0 else math.inf


def fitted_levels(scores: DataFrame, mean: float, rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame]:
    """How far above the mean each reader scores, and each book is scored.

    The two are fitted in turn to what the other leaves over. Each result is stored as sums per reader
    or book. A level is the mean of the remainders, pulled to zero where there are few.
    """

    def level(name: str, key: str, other: DataFrame | None, other_key: str, other_name: str) -> DataFrame:
        rest: Column = F.col("book_rating") - mean
        rows = scores
        if other is not None:
            rows = scores.join(other, other_key)
            rest = rest - F.col(other_name)
        groups = rows.groupBy(key).agg(
            F.count(F.lit(1)).alias("n"), F.sum(rest).alias("s"), F.sum(rest * rest).alias("q")
        )
        groups = write_table(groups, output_dir(scores.sparkSession, f"predicted_ratings/{name}"))
        return groups.select(key, (F.col("s") / (F.col("n") + pull_to_zero(groups))).alias(name))

    readers = None
    for _ in range(rounds):
        books = level("book_level", "isbn", readers, "user_id", "reader_level")
        readers = level("reader_level", "user_id", books, "isbn", "book_level")
    return readers, books


def predicted_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reader's latest score beside the one predicted from all other scores.

    A prediction is the mean score plus the reader's and the book's level, kept within 1 to 10. A
    book that nobody else scored has no level of its own.
    """
    ratings = read_table(spark, base_dir, "book_ratings")
    scores = write_table(split_scores(ratings), output_dir(spark, "predicted_ratings/scores"))
    known = scores.where(~F.col("held_out"))
    mean = known.agg(F.avg("book_rating")).first()[0] or 0.0
    readers, books = fitted_levels(known, mean)
    levels = F.coalesce("reader_level", F.lit(0.0)) + F.coalesce("book_level", F.lit(0.0))
    return (
        scores.where("held_out")
        .join(readers, "user_id", "left")
        .join(books, "isbn", "left")
        .select(
            "user_id",
            "isbn",
            "book_rating",
            F.greatest(F.lit(1.0), F.least(F.lit(10.0), mean + levels)).alias("predicted_rating"),
        )
    )
