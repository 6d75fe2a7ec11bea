"""Removal of boilerplate lines that many sites share.

Each line becomes a hash, and a HyperLogLog sketch per hash collects the distinct sites that
hold it. Sketches merge while rows are aggregated, so a line that a third of all documents hold
costs one small sketch per task. Only lines whose estimate is close to the limit are counted
exactly. A text without a line of its own is a copy of another rather than a page with
boilerplate on it; it stays whole, for near-duplicate removal to judge. So that an article
doesn't vanish if each of its copies was edited, lines that came up together first in one text
stay there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import corpus_table, same_columns, stored, unused

MIN_SITES = 10
SKETCH_BITS = 10
CLOSE = 0.2
"""Estimates this far from the limit (as a share of it) are counted exactly: over five times
the standard error of a sketch of 2**10 counters."""


def line_hash(line: Column) -> Column:
    """Hash of a line without the white space around it; null for a blank line."""
    bare = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def widespread_lines(texts: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes (``line``) of lines that at least ``min_sites`` distinct sites hold.

    ``first_id`` is the smallest ``doc_id`` with the line. ``texts`` has ``doc_id``, ``site`` and
    ``lines``, an array of hashes. A null site is one site.
    """
    lines = texts.select(
        "doc_id", F.coalesce("site", F.lit("")).alias("site"), F.explode("lines").alias("line")
    ).filter("line is not null")
    estimates = stored(
        lines.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"),
            F.min("doc_id").alias("first_id"),
        )
        .filter(F.col("sites") >= (1 - CLOSE) * min_sites),
        "line_dedup/estimates",
    )
    is_close = F.col("sites") <= (1 + CLOSE) * min_sites
    exact = (
        lines.join(estimates.filter(is_close).select("line", "first_id"), "line")
        .select("line", "first_id", "site")
        .distinct()
        .groupBy("line", "first_id")
        .agg(F.count("*").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    columns = ("line", "first_id")
    return estimates.filter(~is_close).select(*columns).union(exact.select(*columns))


def without_places(values: Column, places: Column) -> Column:
    """An array without the elements at ``places`` (ascending, from 0), in linear time.

    The stretches between the places are taken out whole. A lambda binds both arrays, as Spark would
    otherwise work them out again for each stretch.
    """

    def stretches(both: Column) -> Column:
        edges = both["edges"]
        return F.flatten(
            F.transform(
                F.sequence(F.lit(0), F.size(edges) - 2),
                lambda k: F.slice(both["values"], edges[k] + 2, edges[k + 1] - edges[k] - 1),
            )
        )

    edges = F.concat(F.array(F.lit(-1)), places, F.array(F.size(values)))
    return F.transform(F.array(F.struct(values.alias("values"), edges.alias("edges"))), stretches)[0]


def without_boilerplate(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``documents`` with widespread lines cut from ``text``, and two columns more at the end.

    They count the lines of the text and those cut (under names that ``documents`` doesn't
    have). ``source`` is the site. A text of widespread lines only stays whole. Two or more
    widespread lines that no text with a smaller ``doc_id`` holds stay too. Blank lines are never
    cut, and a null text or one without ``doc_id`` stays as it is. All rows and other columns stay too.
    Time grows in proportion to a text's length.
    """
    split = F.split("text", "\n", -1)
    key, text_key = F.col("doc_id").cast("long"), F.xxhash64("text")
    hashed = stored(
        documents.select(
            key.alias("doc_id"),
            text_key.alias("text_key"),
            F.col("source").cast("string").alias("site"),
            F.transform(split, line_hash).alias("lines"),
        ),
        "line_dedup/lines",
    )
    spread = stored(widespread_lines(hashed, min_sites), "line_dedup/widespread")
    is_first = F.col("doc_id") == F.col("first_id")
    new = F.when(is_first, F.col("line"))
    found = (
        hashed.withColumn("filled", F.size(F.filter("lines", lambda line: line.isNotNull())))
        .select("doc_id", "text_key", "filled", F.posexplode("lines").alias("place", "line"))
        .join(spread, "line")
        .groupBy("doc_id", "text_key")
        .agg(
            F.max("filled").alias("filled"),
            F.collect_set("place").alias("all"),
            F.collect_set(F.when(~is_first, F.col("place"))).alias("known"),
            (F.min(new) < F.max(new)).alias("several_new"),
        )
        .filter(F.col("filled") > F.size("all"))
    )
    unwanted = F.sort_array(F.when(F.col("several_new"), F.col("known")).otherwise(F.col("all")))
    cut, owner, owned = (unused(documents, name) for name in ("cut_lines", "cut_owner", "cut_text"))
    total, removed = unused(documents, "n_lines"), unused(documents, "n_cut_lines")
    found = found.select(F.col("doc_id").alias(owner), F.col("text_key").alias(owned), unwanted.alias(cut))
    joined = documents.join(found, (key == F.col(owner)) & (text_key == F.col(owned)), "left")
    is_cut = F.size(cut) > 0
    text = F.when(is_cut, F.array_join(without_places(split, F.col(cut)), "\n")).otherwise(F.col("text"))
    lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(split)).cast("long")
    return joined.select(
        *(text.alias("text") if column == "text" else F.col(f"`{column}`") for column in documents.columns),
        lines.alias(total),
        F.when(is_cut, F.size(cut)).otherwise(0).cast("long").alias(removed),
    )


def trimmed_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with widespread lines cut from ``text``; all columns as before."""
    return without_boilerplate(documents).select(*same_columns(documents))


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without boilerplate lines, and how many lines were cut."""
    documents = corpus_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return without_boilerplate(documents)
