"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its word shingles. Two small collections of band hashes are computed
per set, and every pair of one band from each makes a table key: ``bands ** 2`` tables for the
cost of ``2 * bands`` bands. Documents that share a key are candidates, and no link counts
before the full sets confirm it.

Equal sets are merged first. The documents of a bucket are then compared with its hub, the
member that shares most keys with others, so a group of n near copies costs n comparisons. What
its hub does not settle is compared within the group in blocks, less the pairs that the
triangle inequality of the Jaccard distance rules out. Only links between different components
leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import DisjointSets, connected
from quarry.llm.tables import corpus_table, same_columns, stored, stored_ids, unused
from quarry.llm.words import LOWER, known_hashes, shingles

SHINGLE_WORDS = 3
MIN_PERCENT = 85
BANDS = 10
BAND_WIDTH = 3
BLOCK_SHINGLES = 2_000_000
"""Shingles that one side of a comparison in blocks holds, on average at most."""


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text, A-Z read as a-z."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    return shingles(known_hashes.of(words), size)


def band_hashes(shingle_hashes: np.ndarray, multipliers: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` MinHash values of the set."""
    lowest = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingle_hashes), 8192):
        part = shingle_hashes[start : start + 8192, None] * multipliers
        lowest = np.minimum(lowest, part.min(axis=0))
    return np.array(
        [xxhash.xxh3_64_intdigest(band.tobytes()) for band in lowest.reshape(-1, width)], np.uint64
    ).view(np.int64)


def sketches(documents: DataFrame, size: int, bands: int, width: int) -> DataFrame:
    """Per document the size of its set, a digest of it, and the two collections of bands.

    Digest and bands are null for a document without words.
    """
    multipliers = np.random.default_rng(7).integers(0, 2**63, 2 * bands * width).astype(np.uint64)
    multipliers = multipliers * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, left, right = [], [], [], []
            for text in batch.column(1):
                own = shingle_set(text.as_py(), size)
                both = band_hashes(own, multipliers, width) if len(own) else None
                counts.append(len(own))
                digests.append(None if both is None else xxhash.xxh3_128_digest(own.tobytes()))
                left.append(None if both is None else both[:bands])
                right.append(None if both is None else both[bands:])
            long_list = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(left, long_list),
                    pa.array(right, long_list),
                ],
                ["doc_id", "n_shingles", "digest", "left", "right"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch,
        "doc_id long, n_shingles long, digest binary, left array<long>, right array<long>",
    )


def shared_bands(sets: DataFrame) -> DataFrame:
    """``doc_id`` with the bands of both collections that another document has too.

    A table key can only be shared if both of its bands are, so all others are left out before
    any key is made.
    """
    bands = sets.select(
        "doc_id", F.size("left").alias("half"), F.posexplode(F.concat("left", "right"))
    ).toDF("doc_id", "half", "place", "band")
    common = bands.groupBy("place", "band").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    entry = F.struct("place", "band")
    is_left = F.col("place") < F.col("half")
    return (
        bands.join(common, ["place", "band"])
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(is_left, entry)).alias("left"),
            F.collect_list(F.when(~is_left, entry)).alias("right"),
        )
    )


def hub_pairs(sets: DataFrame) -> DataFrame:
    """``(doc_id, hub)`` for each document and each hub of a bucket that it is in.

    ``sets`` has one row per distinct set. Every two documents with a common key are both
    paired with the hub of that key's bucket (the hub itself has no pair with itself).
    """
    keys = (
        stored(shared_bands(sets), "near_duplicates/bands")
        .select("doc_id", "right", F.explode("left").alias("x"))
        .select("doc_id", "x", F.explode("right").alias("y"))
        .select("doc_id", F.xxhash64("x.place", "y.place", "x.band", "y.band").alias("key"))
    )
    buckets = keys.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    members = stored(keys.join(buckets, "key"), "near_duplicates/buckets")
    score = members.groupBy("doc_id").agg(F.sum("members").alias("score"))
    hubs = (
        members.join(score, "doc_id")
        .groupBy("key")
        .agg(F.max(F.struct("score", "doc_id")).alias("top"))
        .select("key", F.col("top.doc_id").alias("hub"))
    )
    return members.join(hubs, "key").filter("doc_id != hub").select("doc_id", "hub").distinct()


def full_sets(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The full shingle sets of the documents in ``wanted`` (``doc_id``), as 64-bit hashes."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [shingle_set(text.as_py(), size).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(own, pa.binary())], ["doc_id", "hashes"]
            )

    texts = documents.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id")
    return texts.mapInArrow(build, "doc_id long, hashes binary").dropDuplicates(["doc_id"])


def shared_shingles(one: bytes, other: bytes) -> int:
    """Size of the intersection of two full sets."""
    a, b = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    return int((b[np.minimum(at, len(b) - 1)] == a).sum())


def compared_with_hubs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` with the number of shared shingles and the sizes of both sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, hub = batch.column(2), batch.column(3)
            common = [
                shared_shingles(a.as_buffer(), b.as_buffer()) for a, b in zip(own, hub, strict=True)
            ]
            sizes = [pa.array([len(x.as_buffer()) // 8 for x in c], pa.int64()) for c in (own, hub)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(common, pa.int64()), *sizes],
                ["doc_id", "hub", "common", "size", "hub_size"],
            )

    hub_sets = sets.select(F.col("doc_id").alias("hub"), F.col("hashes").alias("hub_hashes"))
    return (
        pairs.join(sets, "doc_id")
        .join(hub_sets, "hub")
        .select("doc_id", "hub", "hashes", "hub_hashes")
        .mapInArrow(compare, "doc_id long, hub long, common long, size long, hub_size long")
    )


def links_in_block(group: pd.DataFrame, min_percent: int) -> pd.DataFrame:
    """Links that join components among the rows of one block of a hub's group.

    Rows with ``asking`` are compared with all others. Those that aren't ``open`` are known to
    be linked with the hub, and so with each other. ``distance`` is the Jaccard distance from
    the hub: two documents whose distances differ by more than the largest distance of a link
    cannot be linked.
    """
    group = group.sort_values(["doc_id", "asking"]).drop_duplicates("doc_id", keep="last")
    ids, is_open = group["doc_id"].to_numpy(), group["open"].to_numpy(bool)
    distance = group["distance"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in group["hashes"]]
    sizes = np.array([len(x) for x in sets])
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    ends = np.cumsum(sizes)
    found, joined = [], DisjointSets(len(ids) + 1)
    for k in np.flatnonzero(~is_open):
        joined.union(k, len(ids))
    marked = np.zeros(len(names), bool)
    slack = 1 - min_percent / 100 + 1e-9
    for k in np.flatnonzero(group["asking"].to_numpy(bool)):
        if not (np.abs(distance - distance[k]) <= slack).sum() > 1:
            continue
        own = flat[ends[k] - sizes[k] : ends[k]]
        marked[own] = True
        common = np.bincount(owner[marked[flat]], minlength=len(ids))
        marked[own] = False
        linked = 100 * common >= min_percent * (sizes + sizes[k] - common)
        for other in np.flatnonzero(linked):
            if joined.union(k, other):
                found.append((ids[k], ids[other]))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def blocks_for(size: Column) -> Column:
    """Number of blocks that sets of these sizes are dealt over."""
    return F.ceil(F.sum(size) / BLOCK_SHINGLES).cast("int")


def block_of(blocks: str, side: str) -> Column:
    """The block of a document, by a hash that differs between the sides."""
    return F.pmod(F.xxhash64("doc_id", F.lit(side)), F.col(blocks)).cast("int")


def links_beside_hubs(compared: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Links among documents of a hub's group that the comparison with the hub left open."""
    union = F.col("size") + F.col("hub_size") - F.col("common")
    rows = compared.select(
        "doc_id",
        "hub",
        "size",
        (1 - F.col("common") / union).alias("distance"),
        (100 * F.col("common") < min_percent * union).alias("open"),
    )
    groups = (
        rows.groupBy("hub")
        .agg(
            F.count("*").alias("rows"),
            blocks_for(F.col("size")).alias("blocks"),
            blocks_for(F.when(F.col("open"), F.col("size"))).alias("open_blocks"),
        )
        .filter("rows > 1 and open_blocks > 0")
        .drop("rows")
    )
    rows = rows.join(groups, "hub")
    asking = rows.filter("open").select(
        "hub",
        "doc_id",
        "distance",
        "open",
        F.lit(True).alias("asking"),
        block_of("open_blocks", "asking").alias("asks"),
        F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"),
    )
    asked = rows.select(
        "hub",
        "doc_id",
        "distance",
        "open",
        F.lit(False).alias("asking"),
        F.explode(F.expr("sequence(0, open_blocks - 1)")).alias("asks"),
        block_of("blocks", "asked").alias("block"),
    )
    sides = asking.union(asked)
    return (
        sides.join(sets, "doc_id")
        .groupBy("hub", "asks", "block")
        .applyInPandas(lambda group: links_in_block(group, min_percent), "a long, b long")
    )


def near_duplicate_components(
    documents: DataFrame,
    min_percent: int = MIN_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_width: int = BAND_WIDTH,
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``documents``.

    Documents are linked when their shingle sets share at least ``min_percent`` percent of
    their union. ``component_id`` is the smallest ``doc_id`` that links lead to. A document of
    fewer words than a shingle is one shingle; one without words is linked with nothing. Rows
    that repeat a ``doc_id`` must repeat its text. A link is missed only if no table key is
    shared: at the default settings once in about 7,000 links at exactly the limit of 85
    percent, and far more rarely above it.
    """
    sketched = stored(
        sketches(documents, shingle_words, bands, band_width), "near_duplicates/sketches"
    )
    sets = (
        sketched.filter("digest is not null and doc_id is not null")
        .groupBy("digest")
        .agg(*(F.min(name).alias(name) for name in ("doc_id", "left", "right")))
    )
    pairs = stored(hub_pairs(sets), "near_duplicates/pairs")
    wanted = pairs.select("doc_id").union(pairs.select("hub")).distinct()
    wanted = stored_ids(wanted, "near_duplicates/wanted")
    full = stored(full_sets(documents, wanted, shingle_words), "near_duplicates/sets")
    compared = stored(compared_with_hubs(pairs, full), "near_duplicates/compared")
    links = compared.filter(
        100 * F.col("common") >= min_percent * (F.col("size") + F.col("hub_size") - F.col("common"))
    ).select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    links = links.union(links_beside_hubs(compared, full, min_percent))
    found = connected(stored(links, "near_duplicates/links"))
    by_digest = (
        sets.select("digest", "doc_id")
        .join(found, F.col("doc_id") == F.col("id"), "left")
        .select("digest", F.coalesce("component", "doc_id").alias("component"))
    )
    return sketched.join(by_digest, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def one_per_component(
    documents: DataFrame,
    min_percent: int = MIN_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
) -> DataFrame:
    """The rows of ``documents`` without all but one document of each near-duplicate group.

    The one with the smallest ``doc_id`` stays. All columns stay as they are. A lower
    ``min_percent`` needs more ``bands``: at 80 percent, 14 miss one link in about 11,000 at the limit.
    """
    name = unused(documents, "copied_id")
    copies = (
        near_duplicate_components(documents, min_percent, shingle_words, bands)
        .filter("doc_id != component_id")
        .select(F.col("doc_id").alias(name))
        .distinct()
    )
    copies = stored_ids(copies, "near_duplicates/copies")
    kept = documents.join(copies, documents["doc_id"] == copies[name], "left_anti")
    return kept.select(*same_columns(documents))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its near-duplicate group and whether it is the one to keep."""
    documents = corpus_table(spark, base_dir, "documents")
    return near_duplicate_components(documents).select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
