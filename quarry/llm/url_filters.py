"""Host and path rules for web addresses, applied with a sort-merge range join.

With its host reversed (``org.example/es/``), a rule covers one interval of sorted keys, and
rules nest: two intervals are disjoint or one lies in the other. A url becomes one key for its
host and one for each domain above it. Keys and rules are cut into ranges and sorted together.
One sweep per range then keeps a stack of the rules it is inside of, whose top is the longest
match. A rule is copied only into the ranges that it reaches, and equal keys may be spread over
several ranges, so a busy host is shared by many tasks.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import corpus_table, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SAMPLED_KEYS = 20_000
"""Keys that the range limits are taken from; they balance the ranges and decide nothing else."""

LANGUAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
"""Host, path and verdict; a rule also covers all subdomains of its host."""

DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def range_key(labels: Column, path: Column) -> Column:
    """Sort key of a reversed host and a path; the slash between them ends the host."""
    return F.concat(F.array_join(labels, "."), F.lit("/"), path)


def swept(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The longest rule for each url key; rows come sorted by range, key and kind, rules first."""
    active: list[tuple[str, str, str]] = []
    current = None
    for batch in rows:
        found = []
        for place, key, is_url, host, path, verdict in batch.itertuples(index=False, name=None):
            if place != current:
                current, active = place, []
            while active and not key.startswith(active[-1][0]):
                active.pop()
            if not is_url:
                active.append((key, f"{host}{path}", verdict))
            elif active:
                found.append((host, path, len(active[-1][1]), *active[-1][1:]))
        yield pd.DataFrame(found, columns=["host", "path", "size", "rule", "verdict"])


def longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule for each ``(host, path)`` of ``urls`` that any of ``rules`` fits.

    ``rules`` has ``host``, ``path`` and ``verdict``; a rule's path must be empty or begin with a
    slash, and of equal rules the first verdict in alphabetical order counts. A rule fits its
    host and all subdomains, if the url's path starts with the rule's. Returns ``host``,
    ``path``, ``rule`` and ``verdict``.
    """
    spark = urls.sparkSession
    labels = F.reverse(F.split("host", r"\."))
    levels = F.expr("explode(sequence(1, size(labels)))")
    keys = stored(
        urls.select("host", "path")
        .filter("host != ''")
        .distinct()
        .withColumn("labels", labels)
        .select("*", levels.alias("level"))
        .select(range_key(F.slice("labels", 1, F.col("level")), F.col("path")).alias("key"), "host", "path"),
        "url_filters",
    )
    sample = keys.select("key").orderBy(F.xxhash64("key", "host"), "key").limit(SAMPLED_KEYS)
    sampled = sorted(row["key"] for row in sample.collect())
    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    limits = [sampled[len(sampled) * k // ranges] for k in range(1, ranges)] if sampled else []

    def place_urls(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = 0
        for batch in batches:
            places = []
            for key in batch["key"]:
                first, last = bisect_left(limits, key), bisect_right(limits, key)
                places.append(first + turn % (last - first + 1))
                turn += 1
            yield batch.assign(range=places, is_url=True, verdict=None)[PLACED]

    def place_rules(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            reach = [
                range(bisect_left(limits, key), bisect_right(limits, key + chr(0x10FFFF)) + 1)
                for key in batch["key"]
            ]
            yield batch.assign(range=reach, is_url=False).explode("range")[PLACED]

    schema = "range int, key string, is_url boolean, host string, path string, verdict string"
    by_rule = (
        rules.filter("host is not null and path is not null and verdict is not null")
        .groupBy("host", "path")
        .agg(F.min("verdict").alias("verdict"))
        .select(range_key(labels, F.col("path")).alias("key"), "host", "path", "verdict")
    )
    return (
        keys.mapInPandas(place_urls, schema)
        .union(by_rule.mapInPandas(place_rules, schema))
        .repartition("range")
        .sortWithinPartitions("range", "key", "is_url")
        .mapInPandas(swept, "host string, path string, size int, rule string, verdict string")
        .groupBy("host", "path")
        .agg(F.max(F.struct("size", "rule", "verdict")).alias("longest"))
        .select("host", "path", "longest.rule", "longest.verdict")
    )


PLACED = ["range", "key", "is_url", "host", "path", "verdict"]


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page with its host, path, longest rule and verdict; ``allow`` where no rule fits."""
    url = F.col("url")
    pages = corpus_table(spark, base_dir, "pages").select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    rules = spark.createDataFrame(LANGUAGE_RULES, "host string, path string, verdict string")
    return pages.join(longest_rules(pages, rules), ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(DEFAULT_VERDICT)).alias("verdict")
    )
