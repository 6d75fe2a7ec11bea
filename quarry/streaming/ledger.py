"""Append-only sinks for micro-batch output, their latest-wins readers and compaction.

A ledger is a Parquet folder partitioned by ``batch_id``; each micro-batch appends its
rows under its own id. Readers reduce it to the newest row per key. Because the ledger
only grows, ``compact_latest`` stores that reduction as a *snapshot* in a new folder;
a reader given the snapshot reads it plus only the batches written after it, which
partition pruning on ``batch_id`` keeps to the recent folders.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"
VERSIONS = StructType([StructField("version", LongType()), StructField("upto", LongType())])


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch's rows under ``path``, tagged with its batch id."""
    df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(BATCH).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one with ``schema`` before any write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def publish(df: DataFrame, folder: str, upto: int | None = None) -> DataFrame:
    """Store ``df`` as the newest version of the table in ``folder`` and return it as stored.

    A version counts once its number stands in ``<folder>_versions``, which happens after all its
    rows are written, so one that a lost run left half-written is never read. ``upto`` notes the
    newest batch that the version holds.
    """
    spark = df.sparkSession
    version = time.time_ns()
    path = f"{folder}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    noted = spark.range(1).select(F.lit(version).alias("version"), F.lit(upto).cast("long").alias("upto"))
    noted.write.mode("append").parquet(f"{folder}_versions")
    return spark.read.schema(df.schema).parquet(path)


def newest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that were published last in ``folder``; fails if nothing was."""
    versions = spark.read.parquet(f"{folder}_versions")
    return spark.read.parquet(f"{folder}/version={versions.agg(F.max('version')).first()[0]}")


def newest_batch_published(spark: SparkSession, folder: str) -> int | None:
    """The newest batch that the last version in ``folder`` holds; None before any version."""
    versions = read_or_empty(spark, f"{folder}_versions", VERSIONS)
    return versions.agg(F.max(F.struct("version", "upto")).alias("last")).select("last.upto").first()[0]


def with_batch(schema: StructType) -> StructType:
    """``schema`` plus the batch id column of a ledger."""
    return StructType([*schema.fields, StructField(BATCH, LongType())])


def ledger_rows(spark: SparkSession, path: str, schema: StructType, snapshot: str | None = None) -> DataFrame:
    """Rows of the ledger at ``path`` with their batch id, read through ``snapshot``.

    Without a snapshot every batch is read. With one, the snapshot's rows stand for all
    batches up to the newest batch id it holds, and only later batches are read from
    ``path``. Fails if there is no table at ``path``.
    """
    ledger = spark.read.schema(with_batch(schema)).parquet(path)
    if snapshot is None:
        return ledger
    base = spark.read.schema(with_batch(schema)).parquet(snapshot)
    upto = base.agg(F.max(BATCH)).first()[0]
    if upto is None:
        return ledger
    return base.unionByName(ledger.where(F.col(BATCH) > F.lit(upto)))


def _newest(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    newest = F.max_by(F.struct(*values, F.col(BATCH)), F.col(BATCH)).alias("__row")
    return rows.groupBy(*keys).agg(newest).select(
        *keys, *[F.col(f"__row.{v}").alias(v) for v in [*values, BATCH]]
    )


def latest_per_key(
    spark: SparkSession, path: str, schema: StructType, keys: list[str], snapshot: str | None = None
) -> DataFrame:
    """For each key, the row written by the newest batch.

    A replayed batch writes the same rows again under the same batch id, so whichever
    copy is picked the result is the same.
    """
    values = [f.name for f in schema.fields if f.name not in keys]
    return _newest(ledger_rows(spark, path, schema, snapshot), keys, values).drop(BATCH)


def settled_rows(spark: SparkSession, path: str, schema: StructType, snapshot: str | None = None) -> DataFrame:
    """Ledger rows of every batch but the newest one seen.

    Micro-batches are written one after another, so only the newest batch can still be
    in the middle of being written; everything older is complete.
    """
    rows = ledger_rows(spark, path, schema, snapshot)
    newest = rows.agg(F.max(BATCH)).first()[0]
    if newest is None:
        return rows
    return rows.where(F.col(BATCH) < F.lit(newest))


def compact_latest(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: list[str],
    out: str,
    snapshot: str | None = None,
) -> str:
    """Store the newest row per key of the settled batches in the new folder ``out``.

    The stored rows keep their batch ids, so ``out`` is itself a ledger and can be
    passed as ``snapshot`` to the readers and to the next compaction. Nothing is
    removed from ``path``. Returns ``out``.
    """
    values = [f.name for f in schema.fields if f.name not in keys]
    _newest(settled_rows(spark, path, schema, snapshot), keys, values).write.mode("errorifexists").parquet(out)
    return out
