"""Personal data in texts: known forms, and identifiers that stand where such data stands.

Patterns find addresses, card and phone numbers by their form. They seed a search for identifiers
of unknown form, such as customer numbers. The two words before a span are its context. A context
counts as a pattern for personal data if most of its occurrences in the whole corpus are followed
by known spans; then whatever identifier follows it is personal data too. New values vouch for the
other contexts that they stand in, and so on, until nothing new is found. These rounds run on the
graph of contexts and values as joins and aggregations; texts are read twice, and never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import corpus_table, stored
from quarry.llm.words import known_hashes, mixed

MIN_VALUES = 5
"""Different known values that a context needs before it counts as a pattern."""

MIN_SHARE = 0.5
"""Share of a context's occurrences that known values must follow."""

FILTER_BITS = 20
"""Contexts are counted if these bits of their hash are those of a context in the graph."""

WORD = re.compile(r"[^\W\d_]+")
CONTEXT = re.compile(r"([^\W\d_]+)[\W_]+([^\W\d_]+)[\W_]+\Z")
CONTEXT_CHARS = 200
"""Characters before a span in which its two words must lie."""

IDENTIFIER = re.compile(r"(?<!\S)[^\s\d@]*+[\d@]\S*")
"""A string without white space that has a digit or an at sign."""


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    doubled = (sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def digits_of(text: str) -> str:
    """The digits of a text."""
    return "".join(filter(str.isdigit, text))


class Form(NamedTuple):
    """A kind of personal data: a character that each has (if any), a pattern, a last check.

    The patterns take in what can't begin a match as well, so that long runs of letters or digits
    are read once; such matches lack the group ``rest``.
    """

    name: str
    needs: str
    pattern: re.Pattern[str]
    is_valid: Callable[[str], bool]


FORMS = [
    Form(
        "email",
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(?P<rest>@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda match: True,
    ),
    Form(
        "ip",
        ".",
        re.compile(r"[0-9]++(?P<rest>(?:\.[0-9]++){3})?"),
        lambda match: all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in match.split(".")),
    ),
    Form(
        "card",
        "",
        re.compile(r"[0-9](?P<rest>(?:[\x20-]?[0-9])++)?"),
        lambda match: 16 <= len(digits_of(match)) <= 19 and luhn(digits_of(match)),
    ),
    Form(
        "phone",
        "+",
        re.compile(r"\+[0-9](?P<rest>[\x20().0-9-]+[0-9])"),
        lambda match: 8 <= len(digits_of(match)) <= 15,
    ),
]
OTHER = len(FORMS)
"""Number of the kind of spans that only their context gives away."""

SPAN = "kind: int, start: int, end: int"
MENTION = "start: int, end: int, context: long, value: long, known: boolean"


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end (exclusive) of spans of the known forms, by kind and start."""
    return [
        (kind, *match.span())
        for kind, form in enumerate(FORMS)
        if form.needs in text
        for match in form.pattern.finditer(text)
        if match["rest"] and form.is_valid(match[0])
    ]


def identifiers(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Start and end of possible identifiers that no known span overlaps.

    They have six characters or more, and an at sign or four digits. Marks around them don't count.
    """
    taken = iter(sorted((start, end) for _, start, end in known))
    start, end = next(taken, (len(text), 0))
    for match in IDENTIFIER.finditer(text):
        while end and end <= match.start():
            start, end = next(taken, (len(text), 0))
        value = match[0].strip("\"'`.,;:!?()[]{}<>*#%&$|")
        if match.end() <= start and len(value) > 5 and ("@" in value or len(digits_of(value)) > 3):
            first = text.index(value, match.start())
            yield first, first + len(value)


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of pairs of words, given the hash of each."""
    return mixed(mixed(first) + second).view(np.int64)


def mentions(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int, bool]]:
    """Start, end, hash of the context, hash of the value, and whether its form is known.

    Only spans with two words before them, and no digits between.
    """
    spans = {(start, end): True for _, start, end in known}
    spans.update(dict.fromkeys(identifiers(text, known), False))
    for (start, end), is_known in spans.items():
        words = CONTEXT.search(text[max(0, start - CONTEXT_CHARS) : start])
        if words:
            first, second = known_hashes.of([word.lower().encode() for word in words.groups()])
            context = pair_hash(np.array([first]), np.array([second]))[0]
            value = "".join(filter(str.isalnum, text[start:end])).lower()
            yield start, end, int(context), xxhash.xxh3_64_intdigest(value) - 2**63, is_known


def found_mentions(documents: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``spans`` of known forms and ``mentions`` of each document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
        mention = pa.struct(
            [
                ("start", pa.int32()),
                ("end", pa.int32()),
                ("context", pa.int64()),
                ("value", pa.int64()),
                ("known", pa.bool_()),
            ]
        )

        def column(rows: list[list[tuple]], kind: pa.StructType) -> pa.Array:
            names = [field.name for field in kind]
            return pa.array([[dict(zip(names, x, strict=True)) for x in row] for row in rows], pa.list_(kind))

        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column(1)]
            spans = [known_spans(text) for text in texts]
            others = [list(mentions(*pair)) for pair in zip(texts, spans, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), column(spans, span), column(others, mention)],
                ["doc_id", "spans", "mentions"],
            )

    columns = f"doc_id long, spans array<struct<{SPAN}>>, mentions array<struct<{MENTION}>>"
    found = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, columns)
    return stored(found.withColumn("row", F.monotonically_increasing_id()), "personal_data/found")


def context_counts(documents: DataFrame, contexts: DataFrame) -> DataFrame:
    """How often each of ``contexts`` stands anywhere in the texts: ``context`` and ``total``.

    Tasks get a table of fixed size that lets pass all wanted contexts and few others, so that each
    batch of texts gives a short list of counts.
    """
    low_bits = F.col("context").bitwiseAND(2**FILTER_BITS - 1)
    wanted = np.zeros(2**FILTER_BITS, bool)
    wanted[contexts.select(low_bits.alias("bits")).distinct().toPandas()["bits"].to_numpy(int)] = True
    packed = np.packbits(wanted).tobytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
        for batch in batches:
            found = []
            for text in batch.column(0):
                words = " ".join(WORD.findall(text.as_py() or "")).lower().encode().split(b" ")
                hashes = known_hashes.of(words)
                pairs = pair_hash(hashes[:-1], hashes[1:])
                found.append(pairs[wanted[pairs & (2**FILTER_BITS - 1)]])
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], ["context", "total"])

    counts = documents.select("text").mapInArrow(count, "context long, total long")
    return counts.groupBy("context").agg(F.sum("total").alias("total")).join(contexts, "context")


def telling_contexts(
    documents: DataFrame, found: DataFrame, min_values: int, min_share: float
) -> DataFrame:
    """The contexts (``context``) that known values, or values found through them, mostly follow."""
    edges = stored(
        found.select(F.explode("mentions").alias("x"))
        .groupBy("x.context", "x.value")
        .agg(F.count("*").alias("times"), F.max("x.known").alias("known")),
        "personal_data/edges",
    )
    frequent = edges.groupBy("context").agg(F.count("*").alias("n"), F.sum("times").alias("times"))
    frequent = stored(frequent.filter(F.col("n") >= min_values), "personal_data/contexts")
    # A context that any identifiers follow too seldom can't become a pattern in any round.
    totals = context_counts(documents, frequent).filter(F.col("times") >= min_share * F.col("total"))
    totals = stored(totals.select("context", "total"), "personal_data/totals")
    edges = stored(edges.join(totals, "context"), "personal_data/graph")
    values = edges.filter("known").select("value").distinct()
    size = -1
    while True:
        telling = stored(
            edges.join(values, "value")
            .groupBy("context", "total")
            .agg(F.count("*").alias("n"), F.sum("times").alias("times"))
            .filter((F.col("n") >= min_values) & (F.col("times") >= min_share * F.col("total")))
            .select("context"),
            "personal_data/telling",
        )
        if telling.count() == size:
            return telling
        size = telling.count()
        through = edges.join(telling, "context").select("value")
        values = edges.filter("known").select("value").union(through).distinct()


def personal_spans(
    documents: DataFrame, min_values: int = MIN_VALUES, min_share: float = MIN_SHARE
) -> DataFrame:
    """``doc_id`` and ``spans`` for every row of ``documents``.

    ``spans`` is an array, by kind and then start, of ``kind`` (a number in ``FORMS``, or ``OTHER``),
    ``start`` and ``end`` (exclusive) in code points. A null text is empty. Repeated rows each keep
    their row, but a value counts once for its context however often it is copied. Very long texts
    take time in proportion to their length. Other columns are ignored.
    """
    found = found_mentions(documents)
    telling = telling_contexts(documents, found, min_values, min_share)
    others = (
        found.select("row", F.explode("mentions").alias("x"))
        .filter("not x.known")
        .select("row", "x.start", "x.end", "x.context")
        .join(telling, "context")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct(F.lit(OTHER).alias("kind"), "start", "end"))).alias("others"))
    )
    spans = F.when(F.col("others").isNull(), F.col("spans")).otherwise(F.concat("spans", "others"))
    return found.select("row", "doc_id", "spans").join(others, "row", "left").select("doc_id", spans.alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*(F.lit(name) for name in [*(form.name for form in FORMS), "other"]))
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ","
    )


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its spans of personal data and how many there are of each known form."""
    found = personal_spans(corpus_table(spark, base_dir, "documents"))

    def number(kind: int) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")

    known = F.filter("spans", lambda x: x["kind"] != OTHER)
    return found.select(
        "doc_id",
        *(number(kind).alias(f"n_{form.name}") for kind, form in enumerate(FORMS)),
        F.sha2(written(known), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        number(OTHER).alias("n_other"),
    )
