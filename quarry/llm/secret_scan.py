"""Secrets in texts, judged by how many owners hold the same value.

Patterns find candidates. Their hashes are then counted over the whole corpus by distinct
repositories and owners: a value that many owners hold is a widely copied example, while one
that a single owner holds looks like a live credential. Everything runs as DataFrame
expressions; only candidates, never texts, are shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import corpus_table, stored

COPIED_OWNERS = 3
"""Owners that must hold a value before it counts as a copied example."""


class Kind(NamedTuple):
    """A pattern, the group that holds the value, and its least length.

    Spans of a ``sure`` kind always count. Others count only where no sure span overlaps them
    and the value is not a copied example.
    """

    name: str
    pattern: str
    group: int
    min_length: int
    sure: bool


KINDS = [
    Kind(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
        True,
    ),
    Kind("access", "AKIA[A-Z0-9]{14,}", 0, 18, True),
    Kind("hex", "[0-9a-f]{16,}", 0, 16, True),
    Kind(
        "opaque",
        r"(?<![\w+/=-])(?=[\w+/=-]{24})(?=[\w+/=-]*[0-9])(?=[\w+/=-]*[a-z])(?=[\w+/=-]*[A-Z])"
        r"[\w+/=-]+",
        0,
        24,
        False,
    ),
]


def matches_of(text: Column, kind: Kind) -> Column:
    """Each match of the kind in a text, with the length of the text before it since the last."""
    gaps = F.transform(F.split(text, kind.pattern, -1), F.length)
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.when(text.rlike(kind.pattern), F.arrays_zip(gaps.alias("gap"), matches.alias("match")))


def candidate_spans(texts: DataFrame) -> DataFrame:
    """One row per candidate: ``row``, ``owner``, ``repository``, ``kind``, ``start``, ``end``,
    ``value_hash``. ``texts`` has the first three and one column of matches for each kind.
    """
    parts = []
    for number, kind in enumerate(KINDS):
        found = texts.filter(F.col(kind.name).isNotNull()).select(
            "row", "owner", "repository", F.posexplode(kind.name).alias("at", "found")
        )
        so_far = Window.partitionBy("row").orderBy("at")
        size = F.coalesce(F.length("found.match"), F.lit(0))
        value = F.regexp_extract("found.match", kind.pattern, kind.group)
        parts.append(
            found.select(
                "*",
                F.lit(number).alias("kind"),
                F.sum(F.col("found.gap") + size).over(so_far).alias("end"),
                size.alias("size"),
                value.alias("value"),
            )
            .filter(F.length("value") >= kind.min_length)
            .select(
                *("row", "owner", "repository", "kind"),
                (F.col("end") - F.col("size")).alias("start"),
                "end",
                F.xxhash64("value").alias("value_hash"),
            )
        )
    spans = parts[0]
    for part in parts[1:]:
        spans = spans.union(part)
    return spans


def judged_spans(spans: DataFrame, copied_owners: int) -> DataFrame:
    """``spans`` that count, with the number of owners and repositories that hold each value."""
    spread = (
        spans.groupBy("value_hash", "owner", "repository")
        .agg(F.count("*").alias("spans"))
        .groupBy("value_hash", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("value_hash")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    sure = F.col("kind").isin([number for number, kind in enumerate(KINDS) if kind.sure])
    by_start = Window.partitionBy("row").orderBy("start")
    before = F.max(F.when(sure, F.col("end"))).over(
        by_start.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    after = F.min(F.when(sure, F.col("start"))).over(
        by_start.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    )
    clear = F.coalesce(before <= F.col("start"), F.lit(True)) & F.coalesce(
        after >= F.col("end"), F.lit(True)
    )
    return (
        spans.withColumn("clear", clear)
        .join(spread, "value_hash")
        .withColumn("copied", F.col("owners") >= copied_owners)
        .filter(sure | (F.col("clear") & ~F.col("copied")))
        .drop("clear")
    )


def found_secrets(
    documents: DataFrame, owner: Column, repository: Column, copied_owners: int = COPIED_OWNERS
) -> DataFrame:
    """``doc_id`` and ``spans`` for every row of ``documents``.

    ``spans`` is an array, by start and then kind, of ``start``, ``kind`` (a number in
    ``KINDS``), ``end`` (exclusive), ``owners``, ``repositories`` and ``copied``. Positions count
    code points. A null text is empty; a null owner or repository counts as one of its own. Rows
    that repeat a document are judged one by one, and each keeps its row.
    """
    text = F.coalesce("text", F.lit(""))
    found = stored(
        documents.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
            F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
            *(matches_of(text, kind).alias(kind.name) for kind in KINDS),
        ),
        "secrets/found",
    )
    spans = stored(candidate_spans(found), "secrets/spans")
    by_row = (
        judged_spans(spans, copied_owners)
        .groupBy("row")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("start", "kind", "end", "owners", "repositories", "copied"))
            ).alias("spans")
        )
    )
    return found.select("doc_id", "row").join(by_row, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*(F.lit(kind.name) for kind in KINDS))
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ","
    )


def how_many(values: Column, wanted: int | bool) -> Column:
    """How often an array holds a value."""
    return F.size(F.filter(values, lambda x: x == wanted)).cast("long")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its secrets and how many of them look live or copied.

    A document's source stands for the owner, its texts in one language for a repository.
    """
    documents = corpus_table(spark, base_dir, "documents")
    source = F.col("source")
    found = found_secrets(documents, source, F.concat_ws("/", source, F.col("lang")))
    sure = [number for number, kind in enumerate(KINDS) if kind.sure]
    return found.select(
        "doc_id",
        *(
            how_many(F.col("spans.kind"), number).alias(f"n_{KINDS[number].name}")
            for number in sure
        ),
        F.sha2(written(F.filter("spans", lambda x: x["kind"].isin(sure))), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        how_many(F.col("spans.copied"), False).alias("n_live"),
        how_many(F.col("spans.copied"), True).alias("n_copied"),
    )
