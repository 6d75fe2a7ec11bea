"""A manifest of hashes that proves each document of a data set, and checks received copies.

Every document is a leaf. The leaves of a source, by ``doc_id``, form a tree in which each three
neighbours become their common hash; the roots of all sources, by source, form another tree above
them. A document's proof holds the hashes beside its path to the root, so a copy can be checked
with the proof and the root alone.

Trees are cut into superblocks of 2,187 neighbouring nodes. Going up, each superblock is reduced
to one node, until a single one remains. Going down, the nodes of a superblock are grouped together
with the outer hashes that lead from their common node to the root, so that one task reduces them
again, completes their proofs and recomputes the root from the copies. A source with most of the
documents is thus spread over many groups, and only hashes are shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import stored

FAN = 3
"""Nodes that become one."""

BLOCK = FAN**7
"""Nodes of a superblock, a power of ``FAN``."""

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def hashed(text: str) -> str:
    """Lower-case hexadecimal SHA-256 of a text in UTF-8."""
    return sha256(text.encode()).hexdigest()


def leaf_hash(fields: Sequence[Column]) -> Column:
    """Hash of a row's fields, each written as its number of bytes, a colon and its value.

    A null field is written as ``-``.
    """
    texts = [field.cast("string") for field in fields]
    return F.sha2(
        F.concat(*(F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in texts)), 256
    )


def placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with their ``place`` in their ``tree`` from 0, and the tree's ``total`` of nodes.

    Range partitions are numbered one by one, and the counts of those before are added, so no task
    sees a whole tree. Rows alike in all of ``order`` are told apart by their place in the input.
    """
    sorted_by = ("tree", *order, "input_row")
    ranged = stored(
        nodes.withColumn("input_row", F.monotonically_increasing_id())
        .repartitionByRange(*sorted_by)
        .sortWithinPartitions(*sorted_by)
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("part", F.spark_partition_id())
        .drop("input_row"),
        "manifest/ordered",
    )
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        ranged.groupBy("tree", "part")
        .agg(F.min("row").alias("first"), F.count("*").alias("rows"))
        .select(
            "tree",
            "part",
            (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
            F.sum("rows").over(tree).alias("total"),
        )
    )
    return (
        ranged.join(parts, ["tree", "part"])
        .withColumn("place", F.col("row") + F.col("shift"))
        .drop("row", "part", "shift")
    )


def levels_of(nodes: pd.DataFrame, block: int) -> list[list[str]]:
    """The nodes of a superblock and those above them, level by level.

    The last level has one node. In a tree of more than one superblock, all have the same height.
    """
    levels, width = [nodes["node"].tolist()], 1
    while len(levels[-1]) > 1 or nodes["total"].iloc[0] > block > width:
        last = levels[-1]
        levels.append([hashed("".join(last[k : k + FAN])) for k in range(0, len(last), FAN)])
        width *= FAN
    return levels


def path_of(place: int, levels: Sequence[Sequence[str]]) -> list[str]:
    """Hashes beside the path from a node of the lowest level to the top: for each level those
    before it and those after it, joined."""
    path = []
    for level in levels[:-1]:
        first = place - place % FAN
        path += ["".join(level[first:place]), "".join(level[place + 1 : first + FAN])]
        place //= FAN
    return path


def folded(node: str, path: Sequence[str]) -> str:
    """The root that follows from a node and the hashes beside its path."""
    for before, after in zip(path[::2], path[1::2], strict=True):
        node = hashed(before + node + after)
    return node


def tree_tables(nodes: DataFrame, block: int) -> tuple[list[DataFrame], DataFrame]:
    """Tables of the nodes at each height of superblocks, and the root ``node`` of each ``tree``.

    ``height`` is the number of the table in which the tree fits one superblock; tables above it
    don't hold the tree.
    """

    def reduced(nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("place", ignore_index=True)
        return pd.DataFrame(
            {
                "tree": nodes["tree"].iloc[:1],
                "place": nodes["place"].iloc[:1] // block,
                "total": -(-nodes["total"].iloc[:1] // block),
                "node": levels_of(nodes, block)[-1],
            }
        )

    tables, roots = [nodes], []
    while not roots or tables[-1].head(1):
        above = stored(
            tables[-1]
            .select("tree", "place", "total", "node")
            .groupBy("tree", F.expr(f"place div {block}"))
            .applyInPandas(reduced, "tree string, place long, total long, node string"),
            "manifest/nodes",
        )
        roots.append(above.filter("total = 1").select("tree", "node", F.lit(len(roots)).alias("height")))
        tables.append(above.filter("total > 1"))
    return tables[: len(roots)], reduce(DataFrame.union, roots)


def with_paths(nodes: pd.DataFrame, outer: pd.DataFrame, block: int) -> pd.DataFrame:
    """The nodes of a superblock with the hashes beside their whole ``path`` to the root.

    ``outer`` has one row with the path of the superblock's common node.
    """
    nodes = nodes.sort_values("place", ignore_index=True)
    levels = levels_of(nodes, block)
    onwards = list(outer["path"].iloc[0])
    return nodes.assign(path=[path_of(k, levels) + onwards for k in range(len(nodes))])


def exchanged(
    nodes: DataFrame,
    outer: DataFrame,
    block: int,
    finish: Callable[[pd.DataFrame], pd.DataFrame],
    columns: str,
) -> DataFrame:
    """``finish`` applied to the nodes of each superblock with their paths to the root.

    ``outer`` has the path of each superblock's common node.
    """

    def exchange(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        return finish(with_paths(nodes, outer, block))

    return (
        nodes.withColumn("block", F.expr(f"place div {block}"))
        .groupBy("tree", "block")
        .cogroup(outer.groupBy("tree", "block"))
        .applyInPandas(exchange, columns)
    )


def outer_paths(tables: Sequence[DataFrame], tops: DataFrame, block: int) -> DataFrame:
    """``tree``, ``block`` and outer ``path`` of every superblock of the lowest table.

    ``tops`` has the ``path`` of each tree's root and the ``height`` of the table to start from.
    """

    def finish(found: pd.DataFrame) -> pd.DataFrame:
        return found[["tree", "place", "path"]].rename(columns={"place": "block"})

    def starting(height: int) -> DataFrame:
        here = tops.filter(F.col("height") == height)
        return here.select("tree", F.lit(0).cast("long").alias("block"), "path")

    outer = starting(len(tables) - 1)
    for height in range(len(tables) - 1, 0, -1):
        found = exchanged(
            tables[height], outer, block, finish, "tree string, block long, path array<string>"
        )
        outer = stored(found, "manifest/paths").union(starting(height - 1))
    return outer


def proven_documents(
    documents: DataFrame, received: Mapping[str, Column] | None = None, block: int = BLOCK
) -> DataFrame:
    """Every document with its proof, and whether its received copy fits the manifest.

    ``received`` gives the fields of the copy that may differ from those of ``documents``. Columns
    of the result: ``doc_id``; ``leaf``, ``subroot`` (of its source) and ``root``; ``proof_sha256``,
    the hash of all hashes in the proof; ``folded_root``, the root that follows from the copy and the
    proof; ``verified``, whether it is the manifest's. Null fields have a form of their own. Repeated
    rows are leaves of their own, side by side. Null sources form one tree, before all others, and
    null ids come first in theirs. Texts of any length are hashed where they are read. Other columns
    are ignored, and an empty table gives no rows.
    """
    copy = {name: F.col(name) for name in FIELDS} | dict(received or {})
    leaves = stored(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            # The prefix keeps a null source apart from an empty one and sorts it first.
            F.coalesce(F.concat(F.lit("1"), F.col("source").cast("string")), F.lit("0")).alias("tree"),
            leaf_hash([F.col(name) for name in FIELDS]).alias("node"),
            leaf_hash([copy[name] for name in FIELDS]).alias("copy"),
        ),
        "manifest/leaves",
    )
    tables, subroots = tree_tables(
        stored(placed(leaves, ["doc_id", "node"]), "manifest/placed"), block
    )
    sources = subroots.select(F.col("tree").alias("source"), "node", "height", F.lit("").alias("tree"))
    sources = stored(placed(sources, ["source"]), "manifest/sources")
    top_tables, top = tree_tables(sources, block)
    top = top.select("tree", "height", F.array().cast("array<string>").alias("path"), "node")
    root = next((row["node"] for row in top.collect()), None)

    def finish_sources(found: pd.DataFrame) -> pd.DataFrame:
        return found[["source", "height", "path"]].rename(columns={"source": "tree"})

    def finish_documents(found: pd.DataFrame) -> pd.DataFrame:
        roots = [folded(leaf, path) for leaf, path in zip(found["copy"], found["path"], strict=True)]
        return pd.DataFrame(
            {
                "doc_id": found["doc_id"],
                "leaf": found["node"],
                "tree": found["tree"],
                "proof_sha256": [hashed("".join(path)) for path in found["path"]],
                "folded_root": roots,
            }
        )

    source_tops = stored(
        exchanged(
            sources,
            outer_paths(top_tables, top, block),
            block,
            finish_sources,
            "tree string, height int, path array<string>",
        ),
        "manifest/source_paths",
    )
    proven = exchanged(
        tables[0],
        outer_paths(tables, source_tops, block),
        block,
        finish_documents,
        "doc_id long, leaf string, tree string, proof_sha256 string, folded_root string",
    )
    return proven.join(subroots.select("tree", F.col("node").alias("subroot")), "tree").select(
        "doc_id",
        "leaf",
        "subroot",
        F.lit(root).cast("string").alias("root"),
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == F.lit(root)).alias("verified"),
    )
