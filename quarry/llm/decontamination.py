"""Benchmark passages in training documents, found with a positional inverted index.

The index is split by documents: each segment holds some documents and, for every term in
them, the sorted positions where it stands. A search sends the benchmark to all segments. Within
one it looks a phrase up from its rarest term: that term's positions, less the term's offset in
the phrase, are intersected with those of the next rarest until none or all terms are done.
Nothing is shuffled, and frequent words cost little, as rare ones go first.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import corpus_table, same_columns, stored, stored_ids, unused
from quarry.llm.words import LOWER, known_hashes

WINDOW_WORDS = 10
NEAR_WORDS = 100
"""Positions left free between two documents, more than any proximity search reaches."""

NEAR_TERMS = 5
NEAR_FOUND = 4
"""How many of a stretch's rarest terms a proximity search looks for, and must find."""

STRETCH_WORDS = 50
"""Longer items are searched for in equal stretches of at most this length."""

SEGMENT_WORDS = 2_000_000
BLOCK_WORDS = 5_000_000
"""Words of benchmark items that are searched for in one pass over the index."""

TERMS = bytes(
    lower if chr(lower).isalnum() or lower >= 128 else 32
    for lower in (LOWER[byte] for byte in range(256))
)
"""Translation table of UTF-8 bytes: A-Z to a-z, other ASCII but digits and a-z to a space."""

SEGMENT = {
    "segment": pa.string(),
    "doc_ids": pa.list_(pa.int64()),
    "starts": pa.list_(pa.int32()),
    "n_words": pa.list_(pa.int32()),
    "terms": pa.binary(),
    "ends": pa.binary(),
    "positions": pa.binary(),
}
SEGMENT_SCHEMA = (
    "segment string, doc_ids array<long>, starts array<int>, n_words array<int>,"
    " terms binary, ends binary, positions binary"
)


def term_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's terms: runs of letters, digits and characters beyond ASCII."""
    terms = (text or "").encode("utf-8", "surrogatepass").translate(TERMS).split()
    return known_hashes.of(terms)


def segment(doc_ids: list[int | None], words: list[np.ndarray]) -> pa.RecordBatch:
    """One segment of the index: its documents and the positions of every term in them."""
    lengths = np.array([len(x) for x in words], np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths + NEAR_WORDS)[:-1]])
    flat = np.concatenate(words)
    places = np.arange(len(flat)) + np.repeat(np.arange(len(words)) * NEAR_WORDS, lengths)
    order = np.argsort(flat, kind="stable")
    flat = flat[order]
    last = np.flatnonzero(np.append(flat[1:] != flat[:-1], True)) if len(flat) else order
    parts = (flat[last], (last + 1).astype(np.int32), places[order].astype(np.int32))
    row = [uuid.uuid4().hex, doc_ids, starts, lengths, *(x.tobytes() for x in parts)]
    return pa.RecordBatch.from_arrays(
        [pa.array([x], kind) for x, kind in zip(row, SEGMENT.values(), strict=True)], list(SEGMENT)
    )


def positional_index(documents: DataFrame) -> DataFrame:
    """The stored positional index of all ``documents``, one row per segment."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words, total = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                ids.append(doc_id.as_py())
                words.append(term_hashes(text.as_py()))
                total += len(words[-1])
                if total >= SEGMENT_WORDS:
                    yield segment(ids, words)
                    ids, words, total = [], [], 0
        if ids:
            yield segment(ids, words)

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return stored(texts.mapInArrow(build, SEGMENT_SCHEMA), "positional_index")


class Item(NamedTuple):
    """A benchmark item as term hashes, with those to look for when its words were changed.

    ``rare`` has them for each stretch that holds enough, with the stretch's length.
    """

    item_id: str
    terms: np.ndarray
    rare: list[tuple[int, np.ndarray]]


class Postings:
    """The terms of one segment."""

    def __init__(self, row: dict) -> None:
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.ends = np.concatenate([[0], np.frombuffer(row["ends"], np.int32)])
        self.positions = np.frombuffer(row["positions"], np.int32)

    def lists(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the positions of each term begin, and how many there are."""
        if not len(self.terms):
            return np.zeros(len(terms), int), np.zeros(len(terms), int)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        begin = self.ends[at]
        return begin, np.where(self.terms[at] == terms, self.ends[at + 1] - begin, 0)

    def phrase_starts(self, begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Positions where the terms of these lists follow each other."""
        order = np.argsort(counts, kind="stable")
        starts: np.ndarray | None = None
        for offset in order:
            own = self.positions[begins[offset] : begins[offset] + counts[offset]]
            if starts is None:
                starts = own - offset
            else:
                at = np.searchsorted(own, starts + offset)
                starts = starts[own[np.minimum(at, len(own) - 1)] == starts + offset]
            if not len(starts):
                break
        return starts

    def near(self, begins: np.ndarray, counts: np.ndarray, reach: int, needed: int) -> np.ndarray:
        """Positions in these lists with ``needed`` of the lists at most ``reach`` away.

        As few lists may be missing, one of the shortest must take part; only their positions count.
        """
        order = np.argsort(counts, kind="stable")
        lists = [self.positions[begins[k] : begins[k] + counts[k]] for k in order]
        found = np.concatenate(lists[: len(lists) - needed + 1])
        present = np.zeros(len(found), int)
        for own in lists:
            present += np.searchsorted(own, found - reach) < np.searchsorted(own, found + reach, "right")
        return found[present >= needed]


def term_counts(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How often each of the terms stands in all documents of the index."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for number in range(batch.num_rows):
                row = batch.slice(number, 1).to_pylist()[0]
                total += Postings({**row, "positions": b""}).lists(terms)[1]
        known = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(total[known])], ["term", "n"])

    found = index.select("terms", "ends").mapInArrow(count, "term long, n long")
    found = found.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(terms), np.int64)
    counts[found["term"].to_numpy()] = found["n"].to_numpy()
    return counts


def with_rare_terms(index: DataFrame, block: list[tuple[str, np.ndarray]]) -> list[Item]:
    """The items of a block with the terms of each stretch that are rarest in all documents.

    Terms that no document holds can't be found, so they are passed over.
    """
    if not block:
        return []
    known = np.unique(np.concatenate([terms for _, terms in block]))
    counts = term_counts(index, known)
    items = []
    for item_id, terms in block:
        rare = []
        for stretch in np.array_split(terms, -(-len(terms) // STRETCH_WORDS)):
            own = np.unique(stretch)
            held = counts[np.searchsorted(known, own)]
            own, held = own[held > 0], held[held > 0]
            if len(own) >= NEAR_TERMS:
                rare.append((len(stretch), own[np.argsort(held, kind="stable")[:NEAR_TERMS]]))
        items.append(Item(item_id, terms, rare))
    return items


def items_in_segment(row: dict, items: list[Item], window: int) -> pa.RecordBatch:
    """What one segment's documents hold of the items."""
    postings = Postings(row)
    starts = np.array(row["starts"], np.int64)
    size = int(starts[-1] + row["n_words"][-1] + NEAR_WORDS)
    hit = np.zeros(size + 1, np.int32)
    exact: list[set[str]] = [set() for _ in starts]
    near: list[set[str]] = [set() for _ in starts]

    def documents_at(positions: np.ndarray) -> Iterable[int]:
        return np.unique(np.searchsorted(starts, positions, "right") - 1).tolist()

    for item_id, terms, rare in items:
        begins, counts = postings.lists(terms)
        width = min(window, len(terms))
        for first in np.flatnonzero(sliding_window_view(counts, width).min(axis=1) > 0):
            part = slice(first, first + width)
            found = postings.phrase_starts(begins[part], counts[part])
            np.add.at(hit, found, 1)
            np.add.at(hit, found + width, -1)
            for place in documents_at(found):
                exact[place].add(item_id)
        for reach, sought in rare:
            begins, counts = postings.lists(sought)
            if np.count_nonzero(counts) >= NEAR_FOUND:
                for place in documents_at(postings.near(begins, counts, reach, NEAR_FOUND)):
                    near[place].add(item_id)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], np.cumsum(hit) > 0, [False]])))
    begin, end = edges[::2], edges[1::2]
    owner = np.searchsorted(starts, begin, "right") - 1
    spans = [[] for _ in starts]
    for place, a, b in zip(owner, begin - starts[owner], end - starts[owner], strict=True):
        spans[place].append({"start": a, "end": b})
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(row["doc_ids"], pa.int64()),
            pa.array(row["n_words"], pa.int64()),
            pa.array(spans, pa.list_(span)),
            pa.array([sorted(x) for x in exact], pa.list_(pa.string())),
            pa.array(map(sorted, map(set.difference, near, exact)), pa.list_(pa.string())),
            pa.array([row["segment"]] * len(starts)),
            pa.array(range(len(starts)), pa.int32()),
        ],
        ["doc_id", "n_words", "spans", "items", "near_items", "segment", "place"],
    )


def item_blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[str, np.ndarray]]]:
    """The items with words, as term hashes, in blocks of a bounded number of words."""
    block, total = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        terms = term_hashes(row["text"])
        if len(terms):
            block.append((row["item_id"] or "", terms))
            total += len(terms)
        if total >= block_words:
            yield block
            block, total = [], 0
    yield block


def benchmark_passages(
    index: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """What each indexed document holds of the benchmark ``items`` (``item_id``, ``text``).

    ``spans`` are the words of the document (from, to) inside an occurrence of ``window``
    consecutive words of an item; a shorter item counts as a whole. ``items`` are the ids of
    items that occur so, ``near_items`` of those that don't but have a stretch of which four of the five
    rarest words stand close together, in any order; rare is what all documents together seldom hold.
    Items without words are ignored and a null id is an empty one. Documents without words have no
    spans. Items are searched for in blocks of a bounded number of words, so the driver never holds
    more than two blocks. Each takes one pass over the index, which is stored, and the passes are merged.
    """

    def search(block: list[Item]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number in range(batch.num_rows):
                    yield items_in_segment(batch.slice(number, 1).to_pylist()[0], block, window)

        return index.mapInArrow(
            run,
            "doc_id long, n_words long, spans array<struct<start int, end int>>,"
            " items array<string>, near_items array<string>, segment string, place int",
        )

    passes: list[DataFrame] = []
    for block in item_blocks(items, block_words):
        if passes:
            passes[-1] = stored(passes[-1], "benchmark_pass")
        passes.append(search(with_rare_terms(index, block)))
    if len(passes) == 1:
        return passes[0].drop("segment", "place")
    lists = ("spans", "items", "near_items")
    return (
        reduce(DataFrame.union, passes)
        .groupBy("segment", "place")
        .agg(
            *(F.first(name).alias(name) for name in ("doc_id", "n_words")),
            *(F.array_distinct(F.flatten(F.collect_list(name))).alias(name) for name in lists),
        )
        .drop("segment", "place")
        .withColumn("near_items", F.array_except("near_items", "items"))
    )


def words_in(spans: str) -> Column:
    """Number of different words in the column of spans of that name."""

    def add(done: Column, span: Column) -> Column:
        new = span["end"] - F.greatest(span["start"], done["reach"])
        return F.struct(
            (done["words"] + F.greatest(new, F.lit(0))).alias("words"),
            F.greatest(done["reach"], span["end"]).alias("reach"),
        )

    none = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("reach"))
    return F.aggregate(F.array_sort(spans), none, add, lambda done: done["words"])


def clean_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no passage of a benchmark item.

    All columns stay as they are.
    """
    name = unused(documents, "leaking_id")
    leaking = (
        benchmark_passages(positional_index(documents), items)
        .filter(F.size("spans") > 0)
        .select(F.col("doc_id").alias(name))
        .distinct()
    )
    leaking = stored_ids(leaking, "leaking_documents")
    kept = documents.join(leaking, documents["doc_id"] == leaking[name], "left_anti")
    return kept.select(*same_columns(documents))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the number of its words and items in benchmark passages."""
    index = positional_index(corpus_table(spark, base_dir, "documents"))
    found = benchmark_passages(index, corpus_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        words_in("spans").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
