"""Manifests against a tree that is built in one piece."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from quarry.llm.merkle_manifest import proven_documents


def hashed(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return hashed(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields))


def root_and_paths(nodes):
    """The root of a tree, and for each leaf what stands before and after it on each level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places, strict=True):
            first = place // 3 * 3
            path.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 3])))
        places = [place // 3 for place in places]
        nodes = [hashed(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: one source with most of them, a null, an empty and a single one."""
    sources = ["hot"] * 100 + [None] * 4 + [""] * 3 + ["é"] * 10 + ["z"]
    rows = [(k, x, "en", k, f"text\n{k}" * (k % 4), "x") for k, x in enumerate(sources)]
    return [*rows, (200, "hot", None, None, None, None), rows[5], rows[5], (None, "hot", "en", 1, "no id", "x")]


@pytest.mark.parametrize("block", [3, 9, 2187])
def test_proofs_match_a_tree_in_one_piece(spark, rows, block):
    documents = spark.createDataFrame(
        rows, "doc_id long, source string, lang string, n_chars long, text string, tree string"
    )
    received = {"text": F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))}
    found = proven_documents(documents.repartition(5), received, block).collect()

    def order(row):
        return row[1] is not None, (row[1] or "").encode(), row[0] is not None, row[0] or 0

    trees = [list(group) for _, group in groupby(sorted(rows, key=order), key=lambda row: row[1])]
    built = [root_and_paths([leaf(*row[:5]) for row in tree]) for tree in trees]
    root, tops = root_and_paths([subroot for subroot, _ in built])
    expected = []
    for tree, (subroot, paths), top in zip(trees, built, tops, strict=True):
        for row, path in zip(tree, paths, strict=True):
            is_changed = row[0] is not None and row[0] % 2 == 0 and row[4] is not None
            node = leaf(*row[:4], row[4].replace("\n", "") if is_changed else row[4])
            for before, after in path + top:
                node = hashed(before, node, after)
            proof = hashed(*(x for pair in path + top for x in pair))
            expected.append((row[0], leaf(*row[:5]), subroot, root, proof, node, node == root))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert {row["verified"] for row in found} == {True, False}


def test_single_and_no_documents(spark):
    columns = "doc_id long, source string, lang string, n_chars long, text string"
    one = spark.createDataFrame([(1, None, None, None, None)], columns)
    row = proven_documents(one).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == leaf(1, None, None, None, None)
    assert row["proof_sha256"] == hashed("") and row["verified"]
    assert proven_documents(one.limit(0)).count() == 0
