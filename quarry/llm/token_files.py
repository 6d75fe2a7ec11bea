"""Token ids as flat binary files that a training loader can map into memory.

A store is a folder with numbered parts. Part ``n`` has three files: ``ids`` (unsigned 16- or
32-bit integers, nothing else), ``ends`` (for each document the 64-bit number of ids up to its
end within the part) and ``documents`` (64-bit document ids). All are little-endian. The
``parts`` table, in Parquet, names the files of each part and its base: the number of ids and
of documents in all parts before it, from prefix sums over the parts.

Tasks write files under names of their own and report them in the rows they return. A task
that runs again after a lost executor writes new files, and only reported files count.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import corpus_table
from quarry.llm.token_ids import Encoder, read_definition
from quarry.sources.storage import output_dir, write_table

END_ID = 2
NO_ID = -(2**63)
"""Stands in the files for a null ``doc_id``."""

PART = {
    "part": "long",
    "ids": "string",
    "ends": "string",
    "documents": "string",
    "n_ids": "long",
    "n_documents": "long",
}


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of an address such as ``file:/a`` or ``hdfs://host/a``."""
    parts = urlparse(path)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    return fs.FileSystem.from_uri(path)


def read_array(path: str, kind: str) -> np.ndarray:
    """A flat file as an array; mapped into memory where the file is on a mounted disk."""
    system, plain = file_system(path)
    if isinstance(system, fs.LocalFileSystem):
        size = system.get_file_info(plain).size
        return np.memmap(plain, kind, "r") if size else np.zeros(0, kind)
    with system.open_input_file(plain) as file:
        return np.frombuffer(file.read(), kind)


def write_token_files(
    documents: DataFrame, definition: str, folder: str, end_id: int = END_ID, n_parts: int | None = None
) -> DataFrame:
    """Write the ids of all documents, in ascending ``doc_id`` order, to the new ``folder``.

    A null text counts as empty. Each document ends with ``end_id``. Rows that repeat a
    ``doc_id`` stand next to each other, and rows without one come first. There are at most ``n_parts``
    parts, by default as many as Spark makes of the input's size. Returns the table of parts with their
    bases.
    """
    spark = documents.sparkSession
    largest = max(end_id, *json.loads(definition)["model"]["vocab"].values())
    kind = "<u2" if largest < 2**16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(definition)
        paths = [f"{folder}/{name}-{uuid.uuid4().hex}.bin" for name in ("ids", "ends", "documents")]
        system, plain = file_system(folder)
        system.create_dir(plain, recursive=True)
        files = [system.open_output_stream(file_system(path)[1]) for path in paths]
        n_ids = n_documents = 0
        for batch in batches:
            ends = []
            for text in batch.column(1):
                ids = np.frombuffer(encoder.encode(text.as_py() or ""), "<u4").astype(kind)
                files[0].write(ids.tobytes() + np.array([end_id], kind).tobytes())
                n_ids += len(ids) + 1
                ends.append(n_ids)
            files[1].write(np.array(ends, "<i8").tobytes())
            files[2].write(np.array(batch.column(0).fill_null(NO_ID), "<i8").tobytes())
            n_documents += len(ends)
        for file in files:
            file.close()
        if n_documents:
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist(
                [dict(zip(PART, (part, *paths, n_ids, n_documents), strict=True))]
            )

    columns = ", ".join(f"{name} {kind}" for name, kind in PART.items())
    ordered = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*([n_parts] if n_parts else []), "doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    written = write_table(ordered.mapInArrow(write, columns), f"{folder}/written")
    parts = written.toPandas().sort_values("part", ignore_index=True)
    parts["id_kind"] = kind
    for name in ("n_ids", "n_documents"):
        parts[name.replace("n_", "first_")] = list(accumulate(parts[name], initial=0))[:-1]
    schema = f"{columns}, id_kind string, first_ids long, first_documents long"
    return write_table(spark.createDataFrame(parts, schema), f"{folder}/parts")


def read_token_files(parts: DataFrame) -> DataFrame:
    """One row per stored document: where its ids start among all, how many, their CRC-32.

    ``start`` counts the ids of all documents before it. The checksum is taken over the ids as
    little-endian unsigned 32-bit integers, whatever width the files have.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                ids = read_array(part["ids"], part["id_kind"])
                ends = np.array(read_array(part["ends"], "<i8"))
                names = np.array(read_array(part["documents"], "<i8"))
                starts = np.concatenate([[0], ends[:-1]])
                sums = [
                    zlib.crc32(ids[a:b].astype("<u4").tobytes())
                    for a, b in zip(starts, ends, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names, mask=names == NO_ID),
                        pa.array(starts + part["first_ids"]),
                        pa.array(ends - starts),
                        pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    columns = "doc_id long, start long, n_tokens long, ids_crc32 long"
    # Range partitions of a given number stay apart, though the table of parts is small.
    return parts.repartitionByRange(max(1, parts.count()), "part").mapInArrow(read, columns)


class TokenFiles:
    """Ids of single documents of a store, by their place in ``doc_id`` order."""

    def __init__(self, parts: DataFrame) -> None:
        self.parts = parts.orderBy("part").toPandas()
        self.first = self.parts["first_documents"].to_numpy()

    def __len__(self) -> int:
        return int(self.parts["n_documents"].sum())

    def __getitem__(self, place: int) -> np.ndarray:
        if not 0 <= place < len(self):
            raise IndexError(place)
        part = self.parts.iloc[int(np.searchsorted(self.first, place, "right")) - 1]
        ends = read_array(part["ends"], "<i8")
        at = place - part["first_documents"]
        return read_array(part["ids"], part["id_kind"])[ends[at - 1] if at else 0 : ends[at]]


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ids of every document to token files and describe each as read back."""
    folder = output_dir(spark, "token_files")
    documents = corpus_table(spark, base_dir, "documents")
    return read_token_files(write_token_files(documents, read_definition(), folder))
