"""Spans of personal data against plain patterns, and identifiers that only their context gives away.

All addresses, numbers and names here are made up.
"""

import random
import re

from quarry.llm.personal_data import FORMS, OTHER, known_spans, personal_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_known_forms_match_plain_patterns():
    rng = random.Random(8)
    bits = ["a", "Z9", "1", "2", "0", ".", ".", "@", "-", "+", "_", " ", "(", "é", "1.2.3", "@b.c", "4111111111111111"]
    for _ in range(20_000):
        text = "".join(rng.choice(bits) for _ in range(rng.randrange(20)))
        expected = [
            (kind, *match.span())
            for kind, form in enumerate(FORMS)
            for match in re.finditer(PLAIN[form.name], text)
            if form.is_valid(match[0])
        ]
        assert known_spans(text) == expected


def test_checks_of_each_form():
    text = "4111 1111-1111 1111, 4111111111111112, 256.1.1.1 1.2.3.004 +1 (23) 456-78 +12 34567"
    found = [(FORMS[kind].name, text[start:end]) for kind, start, end in known_spans(text)]
    assert found == [("ip", "1.2.3.004"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (23) 456-78")]


def test_runs_of_letters_and_digits_take_linear_time():
    for text, expected in [("a" * 10**6, 0), ("1" * 10**5, 0), ("1." * 10**5, 25_000), ("+1(" * 10**5, 0)]:
        assert len(known_spans(text)) == expected


def test_identifiers_of_unknown_form_are_found_through_their_contexts(spark):
    """Customer numbers follow words that addresses follow, and vouch for another context."""
    texts = [f"Please write to ann{k}@mail.example today" for k in range(8)]
    texts += [f"Please write to CN-{k}00{k}7 today" for k in range(6)]
    texts += [f"é account holder: CN-{k}00{k}7." for k in range(6)]
    texts += ["Our account holder: ZX-99881 called", "see page number 12345678 there", None, ""]
    texts += [f"see page number {k}2345678 there" for k in range(9)]
    texts += ["see page number ann1@mail.example there", texts[8]]
    documents = spark.createDataFrame([(k, x, 1) for k, x in enumerate(texts)], "doc_id long, text string, value int")
    found = {row["doc_id"]: row["spans"] for row in personal_spans(documents).collect()}
    values = {texts[k][x["start"] : x["end"]] for k, spans in found.items() for x in spans if x["kind"] == OTHER}
    assert values == {"ZX-99881", *(f"CN-{k}00{k}7" for k in range(6))}
    assert len(found) == len(texts) and found[22] == found[23] == []
    assert personal_spans(documents.limit(0)).count() == 0


def test_identifiers_after_common_words_are_left_alone(spark):
    """Where addresses follow words that mostly precede others, the words tell nothing."""
    texts = [f"we sent it to the ann{k}@mail.example and to the shop and to the bank" for k in range(9)]
    texts.append("we sent it to the 99-8877-66 and")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = [x["kind"] for row in personal_spans(documents).collect() for x in row["spans"]]
    assert spans == [0] * 9
