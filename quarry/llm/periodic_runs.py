"""Stretches of a text that repeat themselves word for word with a fixed period.

A run is a stretch of words in which every word equals the one a period before it, for at least
two periods, and that can't be extended. Runs are found with a suffix automaton. Its suffix links
form a tree, where the states from a prefix up to the root stand for all strings that end there.
The access operation of a link-cut tree goes up that path once for each word and marks it with the
word's place. On its way it meets segments of states that were last marked together, and the
distance to that earlier place gives a square (a string twice in a row) wherever a string of that
length lies on the segment. Each square is extended to its run.

A run's words all lie in strings of half the least run length that occur twice or more in the
text. Only stretches of such strings enter the automaton; most texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import mixed, spaced_words

MIN_WORDS = 12

Run = tuple[int, int, int]
"""First word, number of words, period."""


def suffix_automaton(words: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Length of the longest string and suffix link of each state, and the state of each prefix."""
    lengths, links, edges, prefixes = [0], [-1], [{}], [0]
    for word in words:
        new, state = len(lengths), prefixes[-1]
        lengths.append(lengths[state] + 1)
        links.append(0)
        edges.append({})
        while state >= 0 and word not in edges[state]:
            edges[state][word] = new
            state = links[state]
        if state >= 0:
            target = edges[state][word]
            if lengths[target] > lengths[state] + 1:
                longer, target = target, len(lengths)
                lengths.append(lengths[state] + 1)
                links.append(links[longer])
                edges.append(edges[longer].copy())
                links[longer] = target
                while state >= 0 and edges[state].get(word) == longer:
                    edges[state][word] = target
                    state = links[state]
            links[new] = target
        prefixes.append(new)
    return lengths, links, prefixes[1:]


class MarkedPaths:
    """A rooted tree whose paths to the root are marked one after another.

    A link-cut tree over fixed edges. Nodes last marked together form a path, kept as a splay tree
    ordered by depth; its root holds the mark, and its ``up`` is the node above the path. Node 0
    stands for none, so node ``k`` of ``parents`` has the number ``k + 1`` here.
    """

    def __init__(self, parents: Sequence[int]) -> None:
        self.up = [0, *(parent + 1 for parent in parents)]
        self.above, self.below, self.marks = ([0] * len(self.up) for _ in range(3))

    def rotate(self, node: int) -> None:
        """Put ``node`` in the place of the node over it in their splay tree."""
        up, above, below = self.up, self.above, self.below
        over = up[node]
        top = up[over]
        if above[over] == node:
            moved = above[over] = below[node]
            below[node] = over
        else:
            moved = below[over] = above[node]
            above[node] = over
        if moved:
            up[moved] = over
        if above[top] == over:
            above[top] = node
        elif below[top] == over:
            below[top] = node
        up[over], up[node] = node, top
        self.marks[node] = self.marks[over]

    def splay(self, node: int) -> None:
        """Make ``node`` the root of its splay tree."""
        up, above, below = self.up, self.above, self.below
        while (over := up[node]) and (above[over] == node or below[over] == node):
            top = up[over]
            if top and (above[top] == over or below[top] == over):
                self.rotate(over if (above[top] == over) == (above[over] == node) else node)
            self.rotate(node)

    def access(self, node: int, mark: int) -> list[tuple[int, int]]:
        """Mark the path from ``node`` to the root.

        Returns the segments that it meets, from ``node`` upwards: the mark that each had (0 for
        none) and its lowest node on the path.
        """
        segments, joined, node = [], 0, node + 1
        while node:
            self.splay(node)
            segments.append((self.marks[node], node - 1))
            self.marks[self.below[node]] = self.marks[node]
            self.below[node] = joined
            joined, node = node, self.up[node]
        self.marks[joined] = mark
        return segments


def squares(words: Sequence[int]) -> Iterator[tuple[int, int]]:
    """End (exclusive) and period of each string that stands twice in a row.

    Strings that are themselves repetitions of a shorter one are left out.
    """
    lengths, links, prefixes = suffix_automaton(words)
    paths = MarkedPaths(links)
    for end, state in enumerate(prefixes, 1):
        segments = paths.access(state, end)
        shorter = [lengths[lowest] for _, lowest in segments[1:]] + [0]
        for (mark, lowest), least in zip(segments, shorter, strict=True):
            if mark and least < end - mark <= lengths[lowest]:
                yield end, end - mark


def runs_of(words: Sequence[int]) -> Iterator[Run]:
    """Every run of a word sequence, whatever its length."""
    reached: dict[int, int] = {}
    for end, period in squares(words):
        if end <= reached.get(period, 0):
            continue
        start = end - 2 * period
        while start and words[start - 1] == words[start - 1 + period]:
            start -= 1
        while end < len(words) and words[end] == words[end - period]:
            end += 1
        reached[period] = end
        yield start, end - start, period


def repeated_stretches(numbers: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Bounds of the stretches made up of strings of ``size`` words that occur twice or more."""
    if len(numbers) <= size:
        return
    strings = np.zeros(len(numbers) - size + 1, np.uint64)
    for k in range(size):
        strings = mixed(strings + numbers[k : k + len(strings)] + np.uint64(1))
    order = np.argsort(strings)
    same = strings[order[1:]] == strings[order[:-1]]
    repeated = np.concatenate([order[1:][same], order[:-1][same]])
    if len(repeated):
        covered = np.zeros(len(numbers) + 2, np.int64)
        repeated = np.unique(repeated)
        covered[repeated + 1] += 1
        covered[repeated + size + 1] -= 1
        edges = np.flatnonzero(np.diff(covered.cumsum() > 0))
        yield from zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)


def text_runs(words: Sequence[bytes], min_words: int = MIN_WORDS) -> list[Run]:
    """Runs of at least ``min_words`` words, by start and then period."""
    known: dict[bytes, int] = {}
    numbers = [known.setdefault(word, len(known)) for word in words]
    found = []
    for first, last in repeated_stretches(np.array(numbers, np.uint64), max(1, min_words // 2)):
        found += [
            (first + start, length, period)
            for start, length, period in runs_of(numbers[first:last])
            if length >= min_words
        ]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: Sequence[bytes], runs: Sequence[Run]) -> bytes:
    """The words joined by single spaces, with only the first period of each run."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(word for word, keep in zip(words, kept.tolist(), strict=True) if keep)


def with_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` and the ``collapsed`` text for every row of ``documents``.

    ``runs`` is an array of ``start``, ``length`` and ``period`` in words, which are separated by
    spaces and the controls U+0009 to U+000D. A null, empty or blank text has no runs and collapses
    to an empty one. Repeated rows each give a row, and other columns are ignored. Memory grows with
    a text's longest stretch of repeated strings, and time little faster than its length.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column(1):
                words = spaced_words(text.as_py())
                runs.append(text_runs(words, min_words))
                texts.append(collapsed(words, runs[-1]))
            names = ("start", "length", "period")
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(
                        [[dict(zip(names, run, strict=True)) for run in found] for found in runs],
                        pa.list_(pa.struct([(name, pa.int64()) for name in names])),
                    ),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "runs", "collapsed"],
            )

    columns = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, columns)


def sha256_of(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document its number of runs, its longest one, and digests of all runs and of the rest.

    Of equally long runs the one with the smallest start counts, then the smallest period. The
    digests are taken over a line ``start,length,period`` for each run, and over the collapsed text.
    """
    longest = F.array_max(
        F.transform(
            "runs",
            lambda x: F.struct(
                x["length"].alias("length"), (-x["start"]).alias("start"), (-x["period"]).alias("period")
            ),
        )
    )
    lines = F.transform("runs", lambda x: F.concat_ws(",", x["start"], x["length"], x["period"]))
    return (
        with_runs(documents)
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("longest.start")).alias("start"),
            F.col("longest.length").alias("length"),
            (-F.col("longest.period")).alias("period"),
            F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
            sha256_of(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "")).alias(
                "runs_sha256"
            ),
            sha256_of(F.col("collapsed")).alias("collapsed_sha256"),
        )
    )
