"""Learned quality rules: a decision list over text statistics.

Sequential covering learns the list from labelled documents: it grows a conjunction of
thresholds that picks out low-quality rows, prunes it on rows held back, removes the rows it
covers, and starts again. The rules then become one ordered Spark ``CASE WHEN`` expression, so
the verdict on the whole corpus needs no model at run time and can be read by a person.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import corpus_table, same_columns, stored, unused
from quarry.llm.words import spaced_words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LABELLED = 20_000
"""Labelled documents that a list is learned from at most; which ones, a hash decides."""

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
SYMBOLS = "#*$%&|<>"
FEATURES = {
    "mean_word_chars": "{s}.word_chars / {s}.n_words",
    "symbols_per_100_words": "100 * {s}.n_symbols / {s}.n_words",
    "repeated_lines_per_100": "100 * {s}.n_dup_lines / {s}.n_lines",
    "repeated_words_per_100": "100 * {s}.n_repeat_words / {s}.n_words",
}


class Condition(NamedTuple):
    """``feature`` above (or at most) ``threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, table: pd.DataFrame) -> np.ndarray:
        values = table[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def column(self, features: Column) -> Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def text_statistics(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Words, their characters, symbols, lines with words, repeated lines, repeated words.

    A repeated word lies in a run of three words that the text holds more than once. A null
    text counts as an empty one: all zero.
    """
    text = text or ""
    words = spaced_words(text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    runs = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(runs)) < len(runs):
        seen = Counter(runs)
        end = 0
        for start, run in enumerate(runs):
            if seen[run] > 1:
                repeated += start + 3 - max(start, end)
                end = start + 3
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\r\v\f")),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
    )


def statistics_of(text: str) -> Column:
    """``text_statistics`` of the column of that name, as a struct.

    Declared nondeterministic, or Spark would work them out once for a filter on them and again for the
    columns, with two Python workers for each task.
    """

    def batches(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame(map(text_statistics, batch), columns=STATISTICS, dtype="int64")

    kind = ", ".join(f"{name} long" for name in STATISTICS)
    return F.pandas_udf(batches, kind).asNondeterministic()(text)


def fails_base(statistics: Column) -> Column:
    """True for texts too short to judge or mostly made of repeated phrases."""
    return (statistics["n_words"] < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * statistics["n_words"]
    )


def features_of(statistics: str) -> Column:
    """The learner's features as a struct, from the statistics column of that name.

    A share of nothing (no words, no lines) is null, and no rule holds for it.
    """
    parts = (
        f"cast({formula.format(s=f'`{statistics}`').replace(' / ', ' / nullif(')}, 0) as double)"
        for formula in FEATURES.values()
    )
    return F.struct(*(F.expr(part).alias(name) for part, name in zip(parts, FEATURES, strict=True)))


def best_condition(table: pd.DataFrame, reject: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold with the largest information gain for the rejected rows."""
    total, bad = len(reject), int(reject.sum())
    best: tuple[float, Condition | None] = (1e-9, None)
    if bad in (0, total):
        return best
    base = math.log2(bad / total)
    for feature in table.columns:
        values = table[feature].to_numpy()
        order = np.argsort(values, kind="stable")
        values, hits = values[order], np.cumsum(reject[order])
        cuts = np.flatnonzero(values[1:] > values[:-1])
        for above in (False, True):
            covered = total - cuts - 1 if above else cuts + 1
            caught = bad - hits[cuts] if above else hits[cuts]
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(caught > 0, caught * (np.log2(caught / covered) - base), 0.0)
            if len(gain) and gain.max() > best[0]:
                cut = cuts[int(gain.argmax())]
                middle = float(values[cut] + values[cut + 1]) / 2
                best = float(gain.max()), Condition(feature, above, middle)
    return best


def covers(rule: Rule, table: pd.DataFrame) -> np.ndarray:
    """Rows for which every condition of the rule holds."""
    return np.logical_and.reduce([np.ones(len(table), bool), *(c.holds(table) for c in rule)])


def grown_rule(table: pd.DataFrame, reject: np.ndarray, max_conditions: int) -> Rule:
    """A conjunction grown until it covers no kept row or nothing improves it."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        inside = covers(rule, table)
        _, condition = best_condition(table[inside], reject[inside])
        if condition is None:
            break
        rule += (condition,)
    return rule


def pruned_rule(rule: Rule, table: pd.DataFrame, reject: np.ndarray) -> Rule:
    """The shortest beginning of the rule that does best on rows it was not grown on."""

    def worth(part: Rule) -> float:
        inside = covers(part, table)
        return (2 * reject[inside].sum() - inside.sum()) / max(1, inside.sum())

    return max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=())


def learn_rules(
    table: pd.DataFrame,
    reject: np.ndarray,
    min_precision: float = 0.9,
    max_conditions: int = 4,
) -> list[Rule]:
    """Learn an ordered list of rules that pick out the rows marked in ``reject``.

    ``table`` holds one numeric column per feature. Every third rejected and every third
    kept row is held back to prune and to judge the rules; with fewer than nine rejected
    rows all rows serve both purposes. The list is empty when one class is missing or no
    rule reaches ``min_precision``. Rows with a missing feature are left out.
    """
    known = table.notna().all(axis=1).to_numpy()
    table, reject = table[known].reset_index(drop=True), np.asarray(reject, bool)[known]
    held = np.zeros(len(table), bool)
    if reject.sum() >= 9:
        for rows in (np.flatnonzero(reject), np.flatnonzero(~reject)):
            held[rows[2::3]] = True
    grow, prune = ~held, held if held.any() else ~held
    rules: list[Rule] = []
    for _ in count():
        if not reject[grow].any():
            break
        rule = grown_rule(table[grow], reject[grow], max_conditions)
        rule = pruned_rule(rule, table[prune], reject[prune])
        inside = covers(rule, table)
        if not rule or reject[inside].mean() < min_precision:
            break
        rules.append(rule)
        table, reject = table[~inside], reject[~inside]
        grow, prune = grow[~inside], prune[~inside]
    return rules


def rejected_by(rules: list[Rule], features: Column) -> Column:
    """Number (from 1) of the first rule that holds, or null: an ordered ``CASE WHEN``."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column(features)
        verdict = F.when(holds, number).otherwise(verdict)
    return verdict


def rules_from_labels(
    documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> list[Rule]:
    """Learn rules from the labelled documents that pass the base checks.

    ``labels`` has ``doc_id`` and ``quality`` (0 is low; rows with a null are ignored, and of
    several labels the lowest counts). A document id that occurs in several rows counts once.
    """
    sample = (
        labels.filter("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    # Stored first, as Spark would otherwise work out the statistics of all texts before the join.
    labelled = stored(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "labelled_documents")
    judged = (
        labelled.select("doc_id", "quality", statistics_of("text").alias("s"))
        .filter(~fails_base(F.col("s")))
        .select("doc_id", "quality", features_of("s").alias("f"))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.min("f").alias("f"))
        .select("doc_id", "quality", "f.*")
        .toPandas()
        .sort_values("doc_id")
    )
    return learn_rules(judged[list(FEATURES)].astype(float), judged["quality"].to_numpy() == 0)


def judged(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with three columns more: the text's statistics, ``base_failed``, ``rule``.

    They are structs and names that no column of ``documents`` has; the last three columns.
    """
    statistics = unused(documents, "statistics")
    rules = rules_from_labels(documents, labels)
    known = documents.withColumn(statistics, statistics_of("text"))
    failed, rule = unused(known, "base_failed"), unused(known, "rule")
    return known.withColumn(failed, fails_base(F.col(f"`{statistics}`"))).withColumn(
        rule, rejected_by(rules, features_of(statistics))
    )


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass the base checks and that no learned rule rejects.

    Null, empty and very short texts fail the base checks. All columns stay as they are.
    """
    table = judged(documents, labels)
    _, failed, rule = table.columns[-3:]
    kept = table.filter(~F.col(failed) & F.col(rule).isNull())
    return kept.select(*same_columns(documents))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its statistics, the base checks and the verdict of the learned list."""
    documents = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    table = judged(documents, corpus_table(spark, base_dir, "labels"))
    return table.select(
        "doc_id",
        *(f"statistics.{name}" for name in ("n_words", "word_chars", "n_symbols")),
        *(f"statistics.{name}" for name in ("n_dup_lines", "n_repeat_words")),
        "base_failed",
        (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"),
        "rule",
    )
