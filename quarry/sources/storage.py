"""Where jobs write their tables, and how.

Jobs that store a result write it under the shared folder the cluster names in
``spark.checkpoint.dir``: on a cluster that folder lives on shared storage that every
executor and the driver can reach, and it is the same place Spark keeps checkpoints. A
local session without the setting gets a fresh temporary folder; a cluster session
without it is refused, because a machine-local folder would not survive the loss of the
machine that wrote it.

Each run writes into a new folder of its own and never deletes anything, so a rerun
cannot destroy the output of an earlier one and a reader never sees a half-replaced
table.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a temporary one on local masters."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage for job output"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-"))
    return sc.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/quarry/{job}/run-{uuid.uuid4().hex}"


def is_table_name(target: str) -> bool:
    """Whether ``target`` reads ``database.table`` rather than the path of a folder."""
    return re.fullmatch(r"\w+\.\w+", target) is not None


def write_table(df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder or a new catalog table and return it as stored.

    ``target`` is a path or ``database.table``; one that exists already is an error.
    Reading the written files back cuts the lineage: later actions scan the stored
    table instead of recomputing the job, and a lost executor costs a file re-read
    rather than a recomputation from the sources.
    """
    writer = df.write.mode("errorifexists").format("parquet")
    if is_table_name(target):
        writer.saveAsTable(target)
        return df.sparkSession.table(target)
    writer.save(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)
