"""Pairs of strings that are one edit apart, from an index of strings with one character left out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortened(key: Column) -> Column:
    """The string with each of its characters left out in turn."""
    places = F.when(F.length(key) > 0, F.sequence(F.lit(1), F.length(key))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda k: F.concat(F.substring(key, F.lit(1), k - 1), F.substr(key, k + 1)))


def one_edit_apart(left: DataFrame, right: DataFrame, key: str, near: str) -> DataFrame:
    """Each ``key`` of ``left`` with each ``key`` of ``right`` (as ``near``) one edit away.

    An edit inserts, deletes or replaces one character. Strings of equal length meet where the same
    place is left out of both; others where the longer one without a character is the shorter one.
    Hashes of these forms are joined, so no string is compared with all others, and the pairs found
    are checked. Both sides should hold each string once; NULL matches nothing.
    """

    def replaced(column: Column) -> Column:
        return F.transform(_shortened(column), lambda text, place: F.xxhash64(F.lit("="), place, text))

    def marked(texts: Column, mark: str) -> Column:
        return F.transform(texts, lambda text: F.xxhash64(F.lit(mark), text))

    mine, theirs = F.col(key), F.col(near)
    wanted = F.concat(replaced(mine), marked(_shortened(mine), "-"), marked(F.array(mine), "+"))
    listed = F.concat(replaced(theirs), marked(F.array(theirs), "-"), marked(_shortened(theirs), "+"))
    asked = left.select(key, F.explode(wanted).alias("__form"))
    index = right.select(F.col(key).alias(near)).select(near, F.explode(listed).alias("__form"))
    return asked.join(index, "__form").select(key, near).distinct().where(F.levenshtein(mine, theirs) == 1)
