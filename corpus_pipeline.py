"""From raw documents to packed training sequences, in five stored stages.

Each stage takes what the one before it kept: it drops documents of low quality, cuts
boilerplate lines, keeps one document of each near-duplicate group, drops documents that hold
benchmark passages, and packs the rest into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import clean_documents
from quarry.llm.line_dedup import trimmed_documents
from quarry.llm.near_duplicates import one_per_component
from quarry.llm.packing import packed
from quarry.llm.quality_rules import good_documents
from quarry.llm.tables import corpus_table, stored
from quarry.llm.token_ids import read_definition


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base checks and the rules learned from the labels."""
    return good_documents(docs, corpus_table(spark, sf_dir, "labels"))


def cut_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that many sources share."""
    return trimmed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts share 80 percent of their runs of five words."""
    return one_per_component(docs, min_percent=80, shingle_words=5, bands=14)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return clean_documents(docs, corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packed(docs, read_definition())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", cut_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each stored and read again."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_pipeline/{name}")
    return docs
