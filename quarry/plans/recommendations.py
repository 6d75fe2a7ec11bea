"""Books to recommend: what readers of the same books turned to, and what everybody reads.

A reader's last book is kept apart, so that the choice can be tested on it. All other books give

* each book's share of all reading, and
* how many readers had two books one directly after the other.

For a reader and a book, the second number is summed over the reader's own books and set against the
number that the book's share alone would give. How far to trust the difference is learned from the
data: where readers pick books whatever they read before, everyone gets the most-read books.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.sequences import in_blocks, with_earlier
from quarry.plans.readers import book_turns, numbered_first_ratings
from quarry.sources import output_dir, write_table

NEIGHBOURS = 20
"""Books that each book speaks for, so that work stays linear in the ratings."""

CHUNK = 1000


def hold_out_last(firsts: DataFrame) -> DataFrame:
    """``firsts`` with ``last_isbn``: the reader's last book, NULL for readers of a single one."""
    ends = firsts.groupBy("user_id").agg(F.max("place").alias("last"), F.count(F.lit(1)).alias("books"))
    last = ends.select("user_id", F.when(F.col("books") > 1, F.col("last.isbn")).alias("last_isbn"))
    return firsts.join(last, "user_id")


def by_popularity(used: DataFrame) -> DataFrame:
    """Every book with its number of readers and its ``place`` among all, the most-read one first."""
    books = used.groupBy("isbn").agg(F.count(F.lit(1)).alias("n_readers"))
    order = F.struct((-F.col("n_readers")).alias("fewer"), "isbn")
    blocked = in_blocks(books.select("*", F.lit(0).alias("all"), order.alias("order")), "all", "order")
    better = with_earlier(blocked, "all", "order", {"better": ("sum", F.lit(1))})
    return better.select("isbn", "n_readers", (F.coalesce("better", F.lit(0)) + 1).alias("place"))


def neighbours(turns: DataFrame, books: DataFrame, n_used: int) -> tuple[DataFrame, DataFrame, float]:
    """What was read next to each book, and how much that says.

    Returns ``books`` with ``n_turns``, all turns from or to the book; up to ``NEIGHBOURS`` books for
    each ``near_place``, as arrays ``places``, ``readers`` and ``turned``; and the variance of a pair's
    true frequency over the one expected from the books' shares. It comes from sums over the pairs seen
    and over single books, so pairs never seen count without being formed.
    """
    spark = turns.sparkSession
    pairs = (
        turns.where(F.col("isbn").isNotNull())
        .groupBy(F.least("isbn", "next_isbn").alias("a"), F.greatest("isbn", "next_isbn").alias("b"))
        .agg(F.sum("n_readers").alias("turned"))
    )
    pairs = write_table(pairs, output_dir(spark, "reader_recommendations/pairs"))
    ends = pairs.select(F.explode(F.array("a", "b")).alias("isbn"), "turned")
    totals = ends.groupBy("isbn").agg(F.sum("turned").alias("n_turns"))
    known = books.join(totals, "isbn", "left").fillna(0, ["n_turns"])
    known = write_table(known, output_dir(spark, "reader_recommendations/totals"))

    n, share = F.col("n_turns").cast("double"), F.col("n_readers") / n_used
    alone = known.agg(
        F.sum(n * n).alias("nn"),
        F.sum(share * share).alias("ss"),
        F.sum(n * n * share * share).alias("own"),
    ).first()
    book = F.struct("place", "n_readers", "n_turns")
    known_pairs = pairs.join(known.select(F.col("isbn").alias("a"), book.alias("one")), "a").join(
        known.select(F.col("isbn").alias("b"), book.alias("other")), "b"
    )
    known_pairs = write_table(known_pairs.drop("a", "b"), output_dir(spark, "reader_recommendations/known_pairs"))
    both_ways = F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other")))
    expected = known_pairs.select("turned", F.explode(both_ways).alias("pair")).select(
        F.col("pair.one.place").alias("near_place"), "pair.one.n_turns", "pair.other.place", "pair.other.n_readers", "turned"
    )
    turned, usual = F.col("turned"), n * share
    seen = expected.agg(F.sum(turned * turned - 2 * turned * usual - turned)).first()[0] or 0.0
    squares = (alone["nn"] or 0.0) * (alone["ss"] or 0.0) - (alone["own"] or 0.0)
    spread = max(0.0, (seen + squares) / squares) if squares > 0 else 0.0

    best_first = Window.partitionBy("near_place").orderBy(F.desc(likelihood(turned, usual, share, spread)), "place")
    near = (
        expected.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= NEIGHBOURS)
        .groupBy("near_place")
        .agg(F.sort_array(F.collect_list(F.struct("place", "n_readers", "turned"))).alias("near"))
        .select(
            "near_place",
            F.col("near.place").cast("array<int>").alias("places"),
            F.col("near.n_readers").cast("array<int>").alias("readers"),
            F.col("near.turned").cast("array<int>").alias("turned"),
        )
    )
    return known, near, spread


def likelihood(turned: Column, usual: Column, share: Column, spread: float) -> Column:
    """How likely a book comes next, given the turns seen and those usual for its share.

    The ratio of the two is pulled towards one: fully where ``spread`` is zero.
    """
    return share * (1 + spread * turned) / (1 + spread * usual)


def most_read(books: DataFrame) -> DataFrame:
    """Each ``chunk`` of up to ``CHUNK`` places with the ``readers`` of its books, in order of place."""
    return (
        books.groupBy(((F.col("place") - 1) / CHUNK).cast("int").alias("chunk"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "n_readers"))).alias("books"))
        .select("chunk", F.col("books.n_readers").cast("array<int>").alias("readers"))
    )


def recommended_books(firsts: DataFrame, numbers: DataFrame, places: int = 10) -> DataFrame:
    """The best ``places`` new books for each reader of ``firsts``, and the book kept apart.

    ``firsts`` and ``numbers`` come from ``numbered_first_ratings``.
    """
    spark = firsts.sparkSession
    split = write_table(hold_out_last(firsts), output_dir(spark, "reader_recommendations/books"))
    isbn = F.col("place.isbn")
    used = split.where(~isbn.eqNullSafe(F.col("last_isbn")))
    books = write_table(by_popularity(used.select(isbn.alias("isbn"))), output_dir(spark, "reader_recommendations/shares"))
    n_used, n_books = used.count(), books.count()
    known, near, spread = neighbours(book_turns(used.select("user_id", "place")), books, n_used)
    own = used.select("user_id", "last_isbn", isbn.alias("isbn")).join(known.select("isbn", "place", "n_turns"), "isbn")
    own = write_table(own.drop("isbn"), output_dir(spark, "reader_recommendations/own"))

    # The most-read books, as many as hold enough that are new to the reader.
    reaches = [places]
    while reaches[-1] < n_books:
        reaches.append(2 * reaches[-1])
    readers = own.groupBy("user_id", "last_isbn").agg(
        F.sum("n_turns").alias("n_turns"),
        *(F.count_if(F.col("place") <= reach).alias(f"upto_{reach}") for reach in reaches),
    )
    enough = [F.when(reach - F.col(f"upto_{reach}") >= places, reach) for reach in reaches]
    reach = F.least(F.coalesce(*enough, F.lit(n_books)), F.lit(n_books))
    readers = readers.select("user_id", "last_isbn", "n_turns", reach.alias("reach"))
    readers = write_table(readers, output_dir(spark, "reader_recommendations/readers"))
    chunks = readers.select("user_id", "reach", F.explode(F.expr(f"sequence(0, int((reach - 1) div {CHUNK}))")).alias("chunk"))
    first, last = f"chunk * {CHUNK} + 1", f"int(least(reach, (chunk + 1) * {CHUNK}))"
    popular = chunks.join(most_read(books), "chunk").select(
        "user_id",
        F.expr(f"sequence({first}, {last})").alias("places"),
        F.expr(f"slice(readers, 1, {last} - chunk * {CHUNK})").alias("readers"),
        F.expr(f"array_repeat(0, {last} - chunk * {CHUNK})").alias("turned"),
    )

    # Whole lists go to the readers and are taken apart there. Readers of one book get the same list, and
    # repeated lists take hardly any room in a compressed shuffle. The own book comes last, without counts.
    none = F.array().cast("array<int>")
    lists = own.select("user_id", F.col("place").alias("near_place")).join(near, "near_place", "left").select(
        "user_id",
        F.concat(F.coalesce("places", none), F.array(F.col("near_place").cast("int"))).alias("places"),
        *(F.coalesce(counts, none).alias(counts) for counts in ("readers", "turned")),
    )
    candidates = (
        lists.unionByName(popular)
        .repartition("user_id")
        .select("user_id", F.explode(F.arrays_zip("places", "readers", "turned")).alias("book"))
        .groupBy("user_id", F.col("book.places").alias("place"))
        .agg(
            F.max("book.readers").alias("n_readers"),
            F.sum("book.turned").alias("turned"),
            F.bool_or(F.col("book.turned").isNull()).alias("is_own"),
        )
        .where(~F.col("is_own"))
        .join(readers.select("user_id", "n_turns"), "user_id")
    )
    share = F.col("n_readers") / n_used
    chance = likelihood(F.col("turned"), F.col("n_turns") * share, share, spread)
    best_first = Window.partitionBy("user_id").orderBy(F.desc("chance"), "place")
    best = candidates.withColumn("chance", chance).withColumn("rank", F.row_number().over(best_first))
    named = books.select("place", F.col("isbn").alias("number")).join(numbers, "number").drop("number", "n_readers")
    held_out = numbers.select(F.col("number").alias("last_isbn"), F.col("isbn").alias("held_out_isbn"))
    return (
        best.where(F.col("rank") <= places)
        .select("user_id", "rank", "place")
        .join(named, "place")
        .join(readers.join(held_out, "last_isbn", "left").select("user_id", "held_out_isbn"), "user_id")
        .select("user_id", "rank", "isbn", "held_out_isbn")
    )


def reader_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten books for every reader that they haven't read, best first.

    ``held_out_isbn`` is the reader's last book, of which the choice knows nothing: a row that names it
    is a hit. Readers of a single book have none. Where fewer than ten new books exist, all are given.
    """
    return recommended_books(*numbered_first_ratings(spark, base_dir, "reader_recommendations"))
