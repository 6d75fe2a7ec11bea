"""Readers of the corpus tables and small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.storage import output_dir, write_table
from quarry.sources.tables import table_path


BROADCAST_IDS = 1_000_000


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` (``documents``, ``pages``, ``benchmark``, ``labels``) of a folder."""
    return spark.read.parquet(table_path(base_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new shared folder and read back, which cuts its lineage."""
    return write_table(df, output_dir(df.sparkSession, job))


def stored_ids(ids: DataFrame, job: str) -> DataFrame:
    """Stored single-column rows, to be broadcast in joins while there are few of them.

    Up to ``BROADCAST_IDS`` rows (some 16 MB) spare the other side of a join, such as whole
    texts, a shuffle. Beyond that Spark chooses the join as usual.
    """
    table = stored(ids, job)
    return F.broadcast(table) if table.count() <= BROADCAST_IDS else table


def unused(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores added until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def same_columns(df: DataFrame) -> Sequence[Column]:
    """The columns of ``df`` by name, quoted so that dots in names are taken literally."""
    return [F.col("`" + column.replace("`", "``") + "`") for column in df.columns]
