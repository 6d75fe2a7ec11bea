"""Corpus operators against brute force, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import (
    decontamination,
    license_scan,
    line_dedup,
    main_text,
    near_duplicates,
    packing,
    quality_rules,
    secret_scan,
    token_files,
    url_filters,
)
from quarry.llm.components import DisjointSets
from quarry.llm.token_ids import Encoder, read_definition
from quarry.sources.storage import output_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, kept int"
WORDS = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in "nrstl"]


def made_up_text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: plain, copied, edited, empty, null, blank, very long and repeated."""
    rng = random.Random(5)
    texts = [made_up_text(rng, 120) for _ in range(12)]
    for text in texts[:4]:
        words = text.split()
        texts.append(text)
        for place in (3, 60, 117):
            texts.append(" ".join(words[:place] + ["changed"] + words[place + 1 :]))
    texts += [None, "", " \n\t ", "one", "two words", "TWO  words", made_up_text(rng, 30_000)]
    texts += ["é ü " * 40, "a\n\n  b   c \n", "tail  "]
    out = [(k, x, "en", f"s{k % 3}", "x", 1) for k, x in enumerate(texts)]
    return [*out, out[0], (99, texts[1], None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_match_all_pairs(documents, rows):
    sets, component = {}, {}
    for doc_id, text, *_ in rows:
        words = (text or "").lower().split()
        runs = set(zip(words, words[1:], words[2:], strict=False))
        sets[doc_id] = runs or ({tuple(words)} if words else set())
        component[doc_id] = doc_id
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates.near_duplicate_components(documents).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in found} == component
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in found)
    kept = near_duplicates.one_per_component(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {a for a in sets if component[a] == a}


def test_pipeline_drops_a_copy_with_words_added(spark):
    """100 words and 20 more share 83 percent of their runs of five words."""
    words = [f"w{k}" for k in range(120)]
    rows = [(1, " ".join(words[:100])), (2, " ".join(words)), (3, "another text")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r["doc_id"] for r in kept.collect()} == {1, 3}


def test_links_beside_a_hub_are_found():
    """Two documents that are close to each other but not to their hub."""
    import pandas as pd

    sets = [np.arange(a, a + 100, dtype=np.uint64) for a in (0, 4, 40)]
    group = pd.DataFrame(
        {"doc_id": [1, 2, 3], "open": True, "distance": [0.3, 0.35, 0.6], "hashes": [x.tobytes() for x in sets]}
    )
    group["asking"] = True
    assert near_duplicates.links_in_block(group, 85).to_numpy().tolist() == [[1, 2]]


def test_links_beside_a_hub_do_not_depend_on_the_number_of_blocks(spark, monkeypatch):
    """A chain of sets, each linked with the next only: no link may be lost in any blocks."""
    places = random.Random(2).sample(range(1, 81), 80)
    sets = {k: set(range(6 * a, 6 * a + 100)) for k, a in enumerate([0, *places])}
    linked = {(a, b) for a in sets for b in sets if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    compared = [(k, 0, len(sets[k] & sets[0]), 100, 100) for k in sets if k]
    compared = spark.createDataFrame(compared, "doc_id long, hub long, common long, size long, hub_size long")
    hashes = [(k, np.array(sorted(x), np.uint64).tobytes()) for k, x in sets.items()]
    hashes = spark.createDataFrame(hashes, "doc_id long, hashes binary")

    def components(links):
        found = DisjointSets(len(sets))
        for a, b in links:
            found.union(a, b)
        return [found.find(k) for k in sets]

    with_hub = [(a, b) for a, b in linked if b == 0]
    for size in (10_000, 4_000, 1_000):
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", size)
        found = near_duplicates.links_beside_hubs(compared, hashes, 85).collect()
        assert {(r["a"], r["b"]) for r in found} <= linked
        assert components([*with_hub, *found]) == components(linked)


def test_encoder_gives_the_ids_of_whole_texts(rows):
    definition = read_definition()
    encoder, plain = Encoder(definition), Tokenizer.from_str(definition)
    rng = random.Random(1)
    bits = [" ", "  ", "\n", "\t", "a", "B9", "'s", ".", ",", "é", "\x1f", "　", "<|endoftext|>"]
    texts = ["".join(rng.choice(bits) for _ in range(12)) for _ in range(3000)]
    for text in [*texts, *(row[1] or "" for row in rows)]:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids


def test_packing_loses_no_token(documents, rows):
    definition = read_definition()
    plain = Tokenizer.from_str(definition)
    ids = {r[0]: [*plain.encode(r[1] or "", add_special_tokens=False).ids, 1] for r in rows}
    pieces = packing.packed(documents, definition, capacity=64, with_ids=True).collect()
    assert sum(p["length"] for p in pieces) == sum(len(ids[r[0]]) for r in rows)
    places = defaultdict(list)
    for p in pieces:
        part = ids[p["doc_id"]][p["start"] : p["start"] + p["length"]]
        assert np.frombuffer(p["ids"], "<u4").tolist() == part
        assert zlib.crc32(bytes(p["ids"])) == p["ids_crc32"]
        places[p["sequence_id"]].append((p["offset"], p["length"]))
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= 64


def test_token_files_round_trip(spark, documents, rows):
    definition = read_definition()
    plain = Tokenizer.from_str(definition)
    parts = token_files.write_token_files(documents, definition, output_dir(spark, "test"))
    store = token_files.TokenFiles(parts)
    ordered = sorted(rows, key=lambda r: r[0])
    found = token_files.read_token_files(parts).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == [r[0] for r in ordered]
    start = 0
    for place, row in enumerate(ordered):
        ids = [*plain.encode(row[1] or "", add_special_tokens=False).ids, 2]
        assert store[place].tolist() == ids
        assert (found[place]["start"], found[place]["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_token_files_are_read_by_several_tasks(spark):
    """Four parts of a store, each read by a task of its own."""
    documents = spark.createDataFrame([(k, "some words " * 50) for k in range(400)], "doc_id long, text string")
    parts = token_files.write_token_files(documents, read_definition(), output_dir(spark, "test"), n_parts=4)
    assert parts.count() == 4
    found = token_files.read_token_files(parts).groupBy(F.spark_partition_id()).count().collect()
    assert len(found) == 4 and sum(row["count"] for row in found) == 400


def test_benchmark_passages_in_one_or_many_passes(spark, documents, rows):
    passage = " ".join(rows[2][1].split()[20:45]).upper()
    items = [(1, passage), (2, "two words"), (3, None), (None, "..."), (4, "no such words here")]
    items = spark.createDataFrame(items, "item_id long, text string")
    index = decontamination.positional_index(documents)
    for block_words in (10, 1000):
        found = decontamination.benchmark_passages(index, items, block_words=block_words)
        found = found.select("doc_id", "items", decontamination.words_in("spans").alias("hit"))
        hits = {r["doc_id"]: (r["items"], r["hit"]) for r in found.collect() if r["hit"]}
        assert found.count() == len(rows)
        assert hits[2] == (["1"], 25)
        short = {r[0] for r in rows if r[1] in ("two words", "TWO  words")}
        assert {k for k in hits if hits[k][0] == ["2"]} == short
    assert 2 not in {r["doc_id"] for r in decontamination.clean_documents(documents, items).collect()}


def test_benchmark_items_with_a_changed_word_are_near(spark):
    """The changed word is in no document, or only in one of another segment."""
    words = [f"item{k}" for k in range(15)]
    changed = " ".join([*words[:7], "other", *words[8:]])
    items = spark.createDataFrame([("a", " ".join(words))], "item_id string, text string")
    for last in ("nothing", "item7"):
        rows = [(1, changed), (2, "plain text " * 20), (3, " ".join(words[:3])), (4, last)]
        for parts in (1, 4):
            documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
            found = decontamination.benchmark_passages(decontamination.positional_index(documents), items)
            near = {r["doc_id"]: r["near_items"] for r in found.collect()}
            assert near == {1: ["a"], 2: [], 3: [], 4: []}


def test_long_and_much_changed_benchmark_items_are_near(spark):
    """Two changed words of 25, and every ninth of 300; other documents hold some of the words."""
    short, long = ([f"{name}{k}" for k in range(n)] for name, n in (("short", 25), ("long", 300)))
    changed = ["new" if k in (8, 16) else word for k, word in enumerate(short)]
    rows = [(1, " ".join(changed)), (2, " ".join("new" if k % 9 == 8 else word for k, word in enumerate(long)))]
    rows += [(3, " and ".join(long[::40])), (4, " ".join(short[:3])), (5, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("s", " ".join(short)), ("l", " ".join(long))], "item_id string, text string")
    index = decontamination.positional_index(documents)
    for block_words in (10, 1000):
        found = decontamination.benchmark_passages(index, items, block_words=block_words).collect()
        assert {r["doc_id"]: r["near_items"] for r in found} == {1: ["s"], 2: ["l"], 3: [], 4: [], 5: []}
        assert not any(r["items"] for r in found)


def plainly_hit(texts, items, window=10):
    """Words of each text inside an occurrence of an item's window, and the items, by comparing all."""
    for words in texts:
        hit, held = set(), set()
        for item_id, item in items:
            width = min(window, len(item))
            windows = {tuple(item[k : k + width]) for k in range(len(item) - width + 1)} if item else set()
            for k in range(len(words) - width + 1):
                if tuple(words[k : k + width]) in windows:
                    hit.update(range(k, k + width))
                    held.add(item_id)
        yield len(words), len(hit), sorted(held)


def test_benchmark_passages_match_a_comparison_of_all_windows(spark, tmp_path):
    rng = random.Random(12)
    words = [rng.choice("ab") + rng.choice("xyz") for _ in range(400)]
    texts = [" ".join(rng.choices(words[:4], k=rng.randrange(60))) for _ in range(60)]
    passages = [" ".join(words[k : k + 25]) for k in range(0, 300, 50)]
    texts += [f"{rng.choice(texts[:60])}, {p.upper()}! {rng.choice(texts[:60])}" for p in passages] + [None, "", "é ax"]
    items = [(f"i{k}", p) for k, p in enumerate([*passages, "AX ay", "é", None, "", texts[3]])]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    expected = plainly_hit(map(split, texts), [(key, split(text)) for key, text in items])
    found = decontamination.document_contamination(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, (n_words, n_hit, held) in zip(found, expected, strict=True):
        assert (row["n_words"], row["n_hit"], row["n_items"], row["contaminated"]) == (n_words, n_hit, len(held), n_hit > 0)
        assert row["items_sha256"] == hashlib.sha256(",".join(held).encode()).hexdigest()


def test_widespread_lines_are_cut_but_copies_stay_whole(spark):
    shared = "All rights are yours."
    rows = [(k, f"{shared}\nown text number {k} is long enough to stay", f"s{k}") for k in range(12)]
    rows += [(20, shared, "s1"), (21, None, None), (22, "", "s2")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r for r in line_dedup.without_boilerplate(documents).collect()}
    assert found[3]["text"] == "own text number 3 is long enough to stay"
    assert (found[3]["n_lines"], found[3]["n_cut_lines"]) == (2, 1)
    assert [found[k]["text"] for k in (20, 21, 22)] == [shared, None, ""]
    same = line_dedup.without_boilerplate(documents, min_sites=13)
    assert same.filter("n_cut_lines > 0").count() == 0


def test_shared_lines_are_cut_whatever_their_share(spark):
    """Short pages under a long notice, and an article of which each copy has one edited line."""
    notice = "This long notice stands on every page of every site and says nothing new at all."
    rows = [(k, f"{notice}\nown {k}\n{notice}", f"s{k}") for k in range(12)]
    article = [f"Line {k} of an article that many sites copied." for k in range(15)]
    for k in range(12):
        copy = [*article[:k], f"edited {k}", *article[k + 1 :]]
        rows.append((100 + k, "\n".join([notice, *copy]), f"s{k}"))
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r for r in line_dedup.without_boilerplate(documents).collect()}
    assert [found[k]["text"] for k in range(12)] == [f"own {k}" for k in range(12)]
    assert {found[k]["n_cut_lines"] for k in range(12)} == {2}
    assert found[100]["text"].split("\n") == ["edited 0", *article[1:]]
    assert "edited 5" in found[105]["text"] and article[7] not in found[105]["text"]


def plainly_trimmed(rows, min_sites):
    """Each text without widespread lines, and how many were cut."""
    sites, first = defaultdict(set), {}
    for doc_id, text, site, *_ in rows:
        for line in filter(str.strip, (text or "").split("\n")):
            sites[line.strip()].add(site or "")
            first[line.strip()] = min(first.get(line.strip(), doc_id), doc_id)
    spread = {line for line in sites if len(sites[line]) >= min_sites}
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        filled = [line.strip() for line in lines if line.strip()]
        new = {line for line in filled if line in spread and first[line] == doc_id}
        unwanted = spread - new if len(new) > 1 else spread
        if all(line in spread for line in filled):
            unwanted = set()
        kept = [line for line in lines if line.strip() not in unwanted]
        yield doc_id, text if len(kept) == len(lines) else "\n".join(kept), len(lines) - len(kept)


def test_widespread_lines_match_a_plain_count(spark):
    rng = random.Random(9)
    lines = [f"line {k}" for k in range(30)] + ["", "  ", " line 3\t"]
    rows = [
        (k, "\n".join(rng.choice(lines[: rng.choice([5, 33])]) for _ in range(rng.randrange(1, 9))), f"s{k % 9}", k, "x")
        for k in range(150)
    ]
    rows += [(150, None, "s1", 0, None), (151, "", None, 0, None), rows[7], (152, "own\n" + "line 1\n" * 3000, None, 0, "")]
    columns = "doc_id long, text string, source string, n_lines int, cut_owner string"
    documents = spark.createDataFrame(rows, columns)
    found = line_dedup.without_boilerplate(documents, min_sites=7)
    assert found.columns == [*documents.columns, "n_lines_", "n_cut_lines"]
    found = [(row["doc_id"], row["text"], row["n_cut_lines"]) for row in found.collect()]
    assert sorted(found, key=str) == sorted(plainly_trimmed(rows, 7), key=str)
    assert sum(cut > 0 for _, _, cut in found) > 20


def test_texts_of_many_shared_lines_take_linear_time(spark):
    def seconds(n_lines):
        text = "\n".join(f"shared {k}" for k in range(n_lines))
        rows = [(k, f"{text}\nown {k}", f"s{k}") for k in range(12)]
        documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
        start = time.perf_counter()
        assert line_dedup.without_boilerplate(documents).filter("n_cut_lines > 0").count() == 11
        return time.perf_counter() - start

    seconds(500)
    assert seconds(24_000) < 8 * max(1.0, seconds(3_000))


def test_statistics_are_worked_out_once_for_filter_and_columns(spark):
    texts = spark.range(9).select(F.col("id").cast("string").alias("text"))
    known = texts.withColumn("s", quality_rules.statistics_of("text"))
    judged = known.filter(~quality_rules.fails_base(F.col("s"))).select(quality_rules.features_of("s"))
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_quality_rules_on_held_out_rows(spark):
    """Made-up junk words carry symbols; the learned list must reject unseen junk only."""
    rng = random.Random(3)
    texts = [made_up_text(rng, 80) for _ in range(120)]
    texts = [x.replace(" ", "### ") if k % 4 == 0 else x for k, x in enumerate(texts)]
    rows = [(k, x, "y") for k, x in enumerate(texts)] + [(200, None, "y"), (201, "", "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, statistics string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(60)], "doc_id long, quality int")
    kept = quality_rules.good_documents(documents, labels)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {k for k in range(120) if k % 4}
    assert quality_rules.good_documents(documents, labels.limit(0)).count() == 120


def test_repeated_words_count_each_word_once():
    assert quality_rules.text_statistics("a b c d a b c\nx\nx\n") == (9, 9, 0, 3, 1, 6)
    assert quality_rules.text_statistics("a a a a")[-1] == 4
    assert quality_rules.text_statistics(None) == (0, 0, 0, 0, 0, 0)


def test_secrets_copied_by_many_owners(spark):
    """All credentials here are made up."""
    copied, own = "token = 'abcdef0123456789abcd'", "xK9" * 10
    rows = [(k, f"é {copied}", f"o{k}") for k in range(3)]
    rows += [(10, f"key {own} end", "o1"), (11, None, None), (12, "password: short", "o1")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, owner string")
    found = secret_scan.found_secrets(documents, F.col("owner"), F.col("owner"))
    spans = {r["doc_id"]: [(x["start"], x["kind"], x["end"], x["copied"]) for x in r["spans"]] for r in found.collect()}
    assert spans[0] == [(2, 0, 31, True), (11, 2, 31, True)]
    assert spans[10] == [(4, 3, 34, False)]
    assert spans[11] == spans[12] == []


def test_longest_url_rule(spark):
    urls = [("a.example.org", "/es/x"), ("example.org", "/fr/"), ("notexample.org", "/es/"), ("x.net", "/"), ("", "")]
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("org", "/", "block"), (None, "/", "x")]
    found = url_filters.longest_rules(
        spark.createDataFrame(urls * 3, "host string, path string"),
        spark.createDataFrame(rules, "host string, path string, verdict string"),
    )
    assert {(r["host"], r["rule"], r["verdict"]) for r in found.collect()} == {
        ("a.example.org", "example.org/es/", "block"),
        ("example.org", "org/", "allow"),
        ("notexample.org", "org/", "allow"),
    }


def test_licences_by_exact_wording():
    scanner = license_scan.Scanner(license_scan.TEMPLATES)
    for line, expected in [
        ("Released under the MIT License.", "MIT"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Released under the BSD 2-Clause License.", "BSD-2-Clause"),
        ("Released under the BSD 3-Clause License.", "BSD-3-Clause"),
        ("Released under the BSD License.", None),
        ("A driving licence is not enough to fly a plane.", None),
    ]:
        found = scanner.license_of(line)
        assert (found and found[0]) == expected


def test_licences_across_line_breaks_and_within_prose():
    scanner = license_scan.Scanner(license_scan.TEMPLATES)
    prose = "fifteen other words of plain prose stand around the notice and must not hide it "
    gpl = (
        "# it under the terms of the GNU {}General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or\n"
        "# (at your option) any later version."
    )
    head = "# This program is free software: you can redistribute it and/or modify\n"
    mpl = "// subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL was not"
    mpl = f"// This Source Code Form is {mpl[3:]}\n// distributed with this file, You can obtain one at x"
    for text, expected in [
        (head + gpl.format(""), ["GPL-3.0"]),
        (head + gpl.format("Lesser "), ["LGPL-3.0"]),
        (head + gpl.format("Affero "), ["AGPL-3.0"]),
        ("SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT", "Apache-2.0"]),
        ("Not released under the MIT License.", []),
        (f"{prose}It is no longer licensed under the GNU GPL version 2. {prose}", []),
        ("Released under the ISC License.", ["ISC"]),
        ("Released under CC0 1.0.", ["CC0-1.0"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("Licensed under the EUPL, Version 1.2.", ["EUPL-1.2"]),
        ("the public domain of a text is not a licence", []),
        (mpl, ["MPL-2.0"]),
        ("Released under the GNU GPL version 3.", ["GPL-3.0"]),
        (f"{prose}Released under the MIT License. {prose}", ["MIT"]),
        (f"Released under the MIT License. {prose}Licensed under CC BY 4.0.", ["MIT", "CC-BY-4.0"]),
        (f"{prose}a driving licence costs MIT students 3 coins", []),
    ]:
        assert [x.license_id for x in scanner.passages(text)] == expected
    assert scanner.passages("é\nReleased under the MIT License.\n")[0][:2] == (2, 33)


def test_many_notices_in_one_line_take_linear_time():
    scanner = license_scan.Scanner(license_scan.TEMPLATES)

    def seconds(times):
        start = time.perf_counter()
        assert len(scanner.passages("Released under the MIT License. Some more words follow it. " * times)) == times
        return time.perf_counter() - start

    assert seconds(800) < 16 * seconds(100)


def test_licences_of_odd_rows(spark):
    notice = "é Released under the MIT License."
    rows = [(1, notice, 1), (1, notice, 1), (2, None, None), (3, "", 0), (None, notice, 0), (4, "x" * 100_000, 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, passages int")
    found = [(r["doc_id"], [x["license_id"] for x in r["passages"]]) for r in license_scan.licensed_passages(documents).collect()]
    assert sorted(found, key=str) == sorted([(1, ["MIT"]), (1, ["MIT"]), (2, []), (3, []), (None, ["MIT"]), (4, [])], key=str)


def test_main_text_without_page_furniture():
    tree = main_text.labelled_tree()
    page = """<body><header><h1>Site</h1></header><div id="cookie-banner">We use cookies.</div>
    <article><h1>Title</h1><p>One &amp; <b>two</b><br>three.<p>Short.<div class="ad">Buy</div></article>
    <div class="comments"><p>A long comment by a reader of this page, kind as ever.</p></div>"""
    assert main_text.main_text(page, tree) == "Title\n\nOne & two three.\n\nShort."
    for odd in (None, "", "<", "<!-- open", "<script>x"):
        assert main_text.main_text(odd, tree) in ("", "<")


def test_main_text_in_elements_named_like_furniture():
    tree = main_text.labelled_tree()
    long = "a paragraph of the article with some words to read " * 4
    section = f"<section id='discussion'><h2>Discussion</h2><p>C {long}</section>"
    article = f"<h1>Title</h1><p>A {long}<h2 id='related-work'>Related work</h2><p>B {long}{section}"
    comments = f"<div class='comments'><p>X {long}<p>Y {long}</div><div class='sidebar'><p>Z {long}</div>"
    for page in (
        f"<article>{article}</article>{comments}",
        f"<div class='content has-sidebar'>{article}</div><div class='footer'>F</div>",
        f"<div class='content has-sidebar'><div>{article}</div>{comments}</div>",
    ):
        found = [x.split()[0] for x in main_text.main_text(page, tree).split("\n\n")]
        assert found == ["Title", "A", "Related", "B", "Discussion", "C"]


LONG = "a paragraph with some words to read " * 5


@pytest.mark.parametrize(
    "page,expected",
    [
        (f"<article><h1>T</h1><p>A {LONG}<div class=comments><p>X {LONG}<p>Y {LONG}</div></article>", "TA"),
        (f"<div><h1>T</h1><p>A {LONG}</div><div id=disqus><h2>Z</h2><p>X {LONG}<p>Y {LONG}</div>", "TA"),
        (f"<div class=has-comments><h1>T</h1><p>A {LONG}</div><div id=comments><p>X {LONG * 2}</div>", "TA"),
        (f"<div role=alert><p>X {LONG}</div><article><h1>T</h1><p>A {LONG}</article>", "TA"),
        (f"<div class=notice><p>X {LONG}</div><article><h1>T</h1><p>A {LONG}</article>", "TA"),
        (f"<article><h1>T</h1><p>A {LONG}<p>B<ul><li><a>C c</a><li><a>D</a></ul><p>E {LONG}</article>", "TABCDE"),
        (f"<ul><li><a>X</a></ul><article><h1>T</h1><p>A {LONG}<ul><li><a>B b b</a><li><a>C</a></ul></article>", "TABC"),
        (f"<article><h1>T</h1><p>A {LONG}<div class=related><ul><li><a>X x</a></ul></div></article>", "TA"),
    ],
)
def test_main_text_of_pages_that_the_tree_has_not_seen(page, expected):
    """Comments, notices and links to other pages go, however long; lists of references stay."""
    found = main_text.main_text(page, main_text.labelled_tree())
    assert "".join(block[0] for block in found.split("\n\n")) == expected


@pytest.mark.parametrize(
    "part", ["<a ", "<p>x<a>y</a>", "<a>x</a>", "<div class=ad>x", "<div></x>", '<a b="', "<!", "<script ", "<!--", "<"]
)
def test_broken_pages_take_linear_time(part):
    """Eight times the page takes far less than 64 times as long."""
    tree = main_text.labelled_tree()

    def seconds(times):
        start = time.perf_counter()
        main_text.main_text(part * times, tree)
        return time.perf_counter() - start

    seconds(100)
    assert seconds(40_000) < 0.05 + 25 * min(seconds(5_000) for _ in range(3))


def test_pages_with_nulls_repeats_and_other_columns(spark):
    rows = [(1, "u", "<p>" + LONG, "x"), (1, "u", "<p>" + LONG, "x"), (2, None, None, None), (None, "", "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted(map(tuple, main_text.extracted_text(pages).collect()), key=str)
    text = LONG.strip()
    assert found == sorted([(1, "u", text, len(text))] * 2 + [(2, None, "", 0), (None, "", "", 0)], key=str)
    assert main_text.extracted_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("columns", ["doc_id long, text string, source string, lang string"])
def test_empty_tables(spark, columns):
    none = spark.createDataFrame([], columns)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.one_per_component(none).count() == 0
    assert packing.packed(none, read_definition()).count() == 0
    assert decontamination.clean_documents(none, items).count() == 0
    assert line_dedup.trimmed_documents(none).count() == 0
    assert license_scan.licensed_passages(none).count() == 0
    assert secret_scan.found_secrets(none, F.col("source"), F.col("lang")).count() == 0
    parts = token_files.write_token_files(none, read_definition(), output_dir(spark, "test"))
    assert token_files.read_token_files(parts).count() == 0


def test_tokenizer_path_comes_from_the_environment():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])
