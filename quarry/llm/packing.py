"""Packing of tokenized documents into sequences of a fixed length.

Documents are cut into pieces that fit a sequence. Shortest-pack-first then works on the
histogram of piece lengths alone: lengths are placed longest first, each into the pack with
the most room, and whole counts of equal packs are placed at once. The resulting patterns are
joined back to the pieces by their rank among pieces of equal length. The work on the driver
depends on the sequence length only, never on the number of documents.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import corpus_table, stored
from quarry.llm.token_ids import Encoder, read_definition

SEQUENCE_TOKENS = 2048
END_ID = 1


class Slot(NamedTuple):
    """Where pieces of one length go: ranks from ``first_rank`` up to ``end_rank``.

    The piece of rank ``first_rank + i`` lies in sequence ``first_sequence + i``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    offset: int


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Counts of packs and the piece lengths that each holds, in placing order."""
    packs: list[tuple[int, int, int, list[int]]] = []  # minus the room, order, count, lengths
    full: list[tuple[int, list[int]]] = []
    order = 0

    def put(room: int, count: int, lengths: list[int]) -> None:
        nonlocal order
        order += 1
        if room:
            heapq.heappush(packs, (-room, order, count, lengths))
        else:
            full.append((count, lengths))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room, count, lengths = capacity, left, []
            if packs and -packs[0][0] >= length:
                room, _, count, lengths = heapq.heappop(packs)
                room = -room
            if count > left:
                put(room, count - left, lengths)
                count = left
            put(room - length, count, [*lengths, length])
            left -= count
    return full + [(count, lengths) for _, _, count, lengths in sorted(packs)]


def slots_of(patterns: list[tuple[int, list[int]]]) -> list[Slot]:
    """The patterns as ranges of ranks for each length."""
    used: Counter[int] = Counter()
    slots, sequence = [], 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            slots.append(Slot(length, used[length], used[length] + count, sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    return slots


def token_pieces(
    documents: DataFrame, definition: str, capacity: int, end_id: int, with_ids: bool
) -> DataFrame:
    """The pieces of each document, at most ``capacity`` tokens long.

    ``task`` and ``number`` count the pieces of equal length within one task. With
    ``with_ids`` each piece also carries its ids (little-endian unsigned 32-bit).
    """
    end = end_id.to_bytes(4, "little")
    columns = {
        "doc_id": "long",
        "start": "long",
        "length": "long",
        "ids_crc32": "long",
        "doc_tokens": "long",
        "task": "long",
        "number": "long",
    } | ({"ids": "binary"} if with_ids else {})

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = Encoder.of(definition), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(*batch.columns, strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                for start in range(0, len(ids), 4 * capacity):
                    part = ids[start : start + 4 * capacity]
                    size = len(part) // 4
                    row = (doc_id.as_py(), start // 4, size, zlib.crc32(part), len(ids) // 4)
                    rows.append((*row, task, seen[size], part))
                    seen[size] += 1
            if rows:
                kinds = [pa.int64()] * 7 + [pa.binary()] * with_ids
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds)],
                    list(columns),
                )

    schema = ", ".join(f"{name} {kind}" for name, kind in columns.items())
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, schema)


def packed(
    documents: DataFrame,
    definition: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    with_ids: bool = False,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens; one row per piece.

    A document is its token ids and ``end_id``; a null text counts as empty, so it is the end id
    alone. ``sequence_id`` and ``offset`` say where a piece lies; pieces in a sequence leave no
    gaps. Rows that repeat a document are packed as often as they occur.
    """
    pieces = stored(token_pieces(documents, definition, capacity, end_id, with_ids), "packing")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    histogram = {
        row["length"]: row["pieces"]
        for row in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()
    }
    slots = documents.sparkSession.createDataFrame(
        slots_of(packing_patterns(histogram, capacity)),
        "length long, first_rank long, end_rank long, first_sequence long, offset long",
    )
    before = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bases = counts.select(
        "length", "task", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("base")
    )
    rank = F.col("base") + F.col("number")
    return (
        pieces.join(bases, ["length", "task"])
        .withColumn("rank", rank)
        .join(F.broadcast(slots), "length")
        .filter("rank >= first_rank and rank < end_rank")
        .select(
            *("doc_id", "start", "length", "ids_crc32", "doc_tokens"),
            (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
            "offset",
            *["ids"] * with_ids,
        )
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 2048 tokens."""
    return packed(corpus_table(spark, base_dir, "documents"), read_definition())
