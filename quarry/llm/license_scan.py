"""Licences of documents by conditional compression.

A passage that repeats a licence compresses far better when the licence's text is the
dictionary. Each candidate passage is compressed alone and with every template as a raw
zstandard dictionary, and the template that saves most is the likely licence. An exact
comparison of the wording then confirms it: what sets the licence apart from its relatives
(its name and version) must be there, word by word.

Candidates are the line around each word that speaks of licensing and, since notices are wrapped
over lines or stand within longer ones, the stretch of words around it that fits a template best.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import corpus_table

MIN_SAVED = 0.25
"""Least share of a passage's compressed size that a template must save."""

MIN_WORDING = 0.6
"""Least share of a passage's words that must stand in the template in the same order."""

CANDIDATE = re.compile(
    r"licen[sc]|copyright|permission is hereby|redistribution and use|creativecommons|\b[AL]?GPL\b|\bCC[ -]BY|SPDX"
    r"|\bCC0\b|public domain|\bEUPL\b",
    re.IGNORECASE,
)
WORD = re.compile(r"\w+(?:\.\d+)*")
BREAK = re.compile(r"[ \t]*\r?\n[\s#*/;%!>|-]*")
"""A line break with the marks of a comment around it."""


NEGATED = re.compile(
    r"\b(?:not|never|no longer)\s+(?:\w+\s+)?(?:released|licen[sc]ed|covered|available|distributed|under)\b"
    r"(?:\W+\w+){0,6}\W*\Z",
    re.IGNORECASE,
)
"""Words up to the name of a licence that say that it doesn't hold."""

JOINED = re.compile(r"(?:\s*(?:,|/|\bor\b|\band\b)\s*[\w.-]+){0,9}", re.IGNORECASE)
"""Further names behind that of a licence."""


class Template(NamedTuple):
    """A licence, words that its passages must hold in this order, and its usual wordings."""

    license_id: str
    must_hold: str
    wordings: str


TEMPLATES = [
    Template(
        "MIT",
        r"\bMIT\b|permission is hereby granted, free of charge",
        "Released under the MIT License.\nLicensed under the MIT License.\n"
        "This project is licensed under the terms of the MIT license.\nSPDX-License-Identifier: MIT\n"
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction,"
        " including without limitation the rights to use, copy, modify, merge, publish, distribute,"
        " sublicense, and/or sell copies of the Software",
    ),
    Template(
        "Apache-2.0",
        r"\bApache\b.*\b2\.0\b",
        "Licensed under the Apache License, Version 2.0.\nReleased under the Apache License 2.0.\n"
        "SPDX-License-Identifier: Apache-2.0\n"
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0",
    ),
    Template(
        "GPL-3.0",
        r"(?<!Lesser )(?<!Affero )(?:General Public License|\bGPL).*\b3\b",
        "This work is licensed under the GNU General Public License, version 3.\n"
        "Released under the GNU GPL version 3.\nSPDX-License-Identifier: GPL-3.0-only\n"
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation, either"
        " version 3 of the License, or (at your option) any later version.",
    ),
    Template(
        "GPL-2.0",
        r"(?<!Lesser )(?<!Affero )(?:General Public License|\bGPL).*\b2\b",
        "This work is licensed under the GNU General Public License, version 2.\n"
        "Released under the GNU GPL version 2.\nSPDX-License-Identifier: GPL-2.0-only\n"
        "This program is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation; either"
        " version 2 of the License, or (at your option) any later version.",
    ),
    Template(
        "BSD-3-Clause",
        r"\bBSD[ -]3\b|\b(?:3|three)[ -]clause BSD|\b(?:new|modified|revised) BSD|neither the name of",
        "Released under the BSD 3-Clause License.\nReleased under the 3-Clause BSD License.\n"
        "SPDX-License-Identifier: BSD-3-Clause\n"
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met: 1. Redistributions of source code"
        " must retain the above copyright notice, this list of conditions and the following disclaimer."
        " 2. Redistributions in binary form must reproduce the above copyright notice, this list of"
        " conditions and the following disclaimer in the documentation and/or other materials provided"
        " with the distribution. 3. Neither the name of the copyright holder nor the names of its"
        " contributors may be used to endorse or promote products derived from this software without"
        " specific prior written permission.\n"
        "Neither the name of the copyright holder nor the names of its contributors may be used to"
        " endorse or promote products derived from this software without specific prior written"
        " permission.",
    ),
    Template(
        "BSD-2-Clause",
        r"\bBSD[ -]2\b|\b(?:2|two)[ -]clause BSD|\bsimplified BSD"
        r"|provided with the distribution\W+this software is provided",
        "Released under the BSD 2-Clause License.\nReleased under the 2-Clause BSD License.\n"
        "SPDX-License-Identifier: BSD-2-Clause\n"
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met: 1. Redistributions of source code"
        " must retain the above copyright notice, this list of conditions and the following disclaimer."
        " 2. Redistributions in binary form must reproduce the above copyright notice, this list of"
        " conditions and the following disclaimer in the documentation and/or other materials provided"
        " with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS",
    ),
    Template(
        "MPL-2.0",
        r"\b(?:Mozilla Public License|MPL)\b.*\b2\.0\b",
        "Released under the Mozilla Public License, version 2.0.\nSPDX-License-Identifier: MPL-2.0\n"
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at"
        " http://mozilla.org/MPL/2.0/.",
    ),
    Template(
        "CC-BY-NC-4.0",
        r"\bCC[ -]BY[ -]NC[ -]4\.0|NonCommercial 4\.0",
        "Licensed under CC BY-NC 4.0.\nThis work is licensed under CC BY-NC 4.0.\n"
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International"
        " License.",
    ),
    Template(
        "CC-BY-SA-4.0",
        r"\bCC[ -]BY[ -]SA[ -]4\.0|ShareAlike 4\.0",
        "Licensed under CC BY-SA 4.0.\nThis work is licensed under CC BY-SA 4.0.\n"
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International"
        " License.",
    ),
    Template(
        "CC-BY-4.0",
        r"\bCC[ -]BY[ -]4\.0|(?<!-)Attribution 4\.0",
        "Licensed under CC BY 4.0.\nThis work is licensed under CC BY 4.0.\n"
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    Template(
        "LGPL-3.0",
        r"(?:Lesser General Public License|\bLGPL).*\b3\b",
        "This work is licensed under the GNU Lesser General Public License, version 3.\n"
        "Released under the GNU LGPL version 3.\nSPDX-License-Identifier: LGPL-3.0-only\n"
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU Lesser General Public License as published by the Free Software Foundation, either"
        " version 3 of the License, or (at your option) any later version.",
    ),
    Template(
        "LGPL-2.1",
        r"(?:Lesser General Public License|\bLGPL).*\b2\.1\b",
        "This work is licensed under the GNU Lesser General Public License, version 2.1.\n"
        "Released under the GNU LGPL version 2.1.\nSPDX-License-Identifier: LGPL-2.1-only\n"
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU Lesser General Public License as published by the Free Software Foundation; either"
        " version 2.1 of the License, or (at your option) any later version.",
    ),
    Template(
        "AGPL-3.0",
        r"(?:Affero General Public License|\bAGPL).*\b3\b",
        "This work is licensed under the GNU Affero General Public License, version 3.\n"
        "Released under the GNU AGPL version 3.\nSPDX-License-Identifier: AGPL-3.0-only\n"
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU Affero General Public License as published by the Free Software Foundation, either"
        " version 3 of the License, or (at your option) any later version.",
    ),
    Template(
        "ISC",
        r"\bISC\b|with or without fee is hereby granted",
        "Released under the ISC License.\nLicensed under the ISC license.\nSPDX-License-Identifier: ISC\n"
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this permission"
        " notice appear in all copies.",
    ),
    Template(
        "CC0-1.0",
        r"\bCC0\b|waived all copyright",
        "Released under CC0 1.0.\nThis work is dedicated to the public domain under CC0 1.0 Universal.\n"
        "SPDX-License-Identifier: CC0-1.0\n"
        "To the extent possible under law, the author has waived all copyright and related or"
        " neighboring rights to this work.",
    ),
    Template(
        "Unlicense",
        r"\bUnlicense\b|unencumbered software released into the public domain",
        "Released under the Unlicense.\nSPDX-License-Identifier: Unlicense\n"
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "EUPL-1.2",
        r"(?:\bEUPL|European Union Public Licen[cs]e)\b.*\b1\.2\b",
        "Licensed under the EUPL, Version 1.2.\nReleased under the European Union Public Licence 1.2.\n"
        "SPDX-License-Identifier: EUPL-1.2\nLicensed under the EUPL, Version 1.2 or later.",
    ),
]
"""Public notices as their licences word them."""


class Passage(NamedTuple):
    """Where a text names a licence, and how much of its size and wording the template holds."""

    start: int
    end: int
    license_id: str
    saved: float
    wording: float


class Scanner:
    """Compares passages with all templates."""

    def __init__(self, templates: list[Template]) -> None:
        self.alone = zstandard.ZstdCompressor(level=3)
        self.templates = [
            (
                template.license_id,
                re.compile(template.must_hold, re.IGNORECASE | re.DOTALL),
                [WORD.findall(line.lower()) for line in template.wordings.split("\n")],
                zstandard.ZstdCompressor(
                    level=3,
                    dict_data=zstandard.ZstdCompressionDict(
                        template.wordings.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
                    ),
                ),
            )
            for template in templates
        ]
        self.longest_line = max(len(line) for x in templates for line in x.wordings.split("\n"))
        self.names = [
            (x.license_id, re.compile(rf"(?<![\w-]){re.escape(x.license_id)}(?![\w-]|\.\d)")) for x in templates
        ]
        self.reach = max(len(wording) for x in self.templates for wording in x[2])
        self.known: dict[str, tuple[str, float, float] | None] = {}

    def license_of(self, passage: str) -> tuple[str, float, float] | None:
        """The licence that a passage names, the share of its size saved, and of its wording."""
        data = passage.encode("utf-8", "surrogatepass")
        size = len(self.alone.compress(data))
        saved = [1 - len(x[-1].compress(data)) / size for x in self.templates]
        words = WORD.findall(passage.lower())
        for place in sorted(range(len(saved)), key=lambda k: -saved[k]):
            license_id, must_hold, wordings, _ = self.templates[place]
            if saved[place] < MIN_SAVED:
                return None
            same = max(same_words(words, wording) for wording in wordings)
            if must_hold.search(passage) and same >= MIN_WORDING:
                return license_id, saved[place], same
        return None

    def line_license(self, line: str) -> tuple[str, float, float] | None:
        """``license_of`` a line, remembered."""
        if line not in self.known:
            if len(self.known) > 10_000:
                self.known.clear()
            self.known[line] = self.license_of(line)
        return self.known[line]

    def stretch(self, text: str, at: int, begin: int) -> Passage | None:
        """The words around position ``at``, from ``begin`` on, that hold most of a wording."""
        spans, middle = words_around(text, at, begin, self.reach)
        if not spans:
            return None
        words = [text[a:b].lower() for a, b in spans]
        around = BREAK.sub(" ", text[spans[0][0] : spans[-1][1]])
        best, most = None, 0
        for license_id, must_hold, wordings, compressor in self.templates:
            if not must_hold.search(around):
                continue
            for wording in wordings:
                low = max(0, middle - len(wording))
                found = best_run(words[low : middle + len(wording)], wording)
                if found is None or found[2] <= most or found[2] < MIN_WORDING * len(wording):
                    continue
                start, end = spans[low + found[0]][0], spans[low + found[1] - 1][1]
                # One word more in front tells "Lesser General" from "General".
                lead = spans[max(0, low + found[0] - 1)][0]
                passage = BREAK.sub(" ", text[start:end])
                if not start <= at < end or not must_hold.search(
                    BREAK.sub(" ", text[lead:end]), len(BREAK.sub(" ", text[lead:start]))
                ):
                    continue
                data = passage.encode("utf-8", "surrogatepass")
                saved = 1 - len(compressor.compress(data)) / len(self.alone.compress(data))
                if saved >= MIN_SAVED:
                    best, most = Passage(start, end, license_id, saved, found[2] / len(wording)), found[2]
        return best

    def line_around(self, text: str, start: int, end: int, free: int) -> tuple[int, int] | None:
        """Where the line around a candidate begins and ends; None if no template is as long."""
        low, high = max(free, start - self.longest_line), end + self.longest_line
        begin, stop = text.rfind("\n", low, start) + 1, text.find("\n", end, high)
        if not begin and low > free or stop < 0 and high < len(text):
            return None
        return begin or free, len(text) if stop < 0 else stop

    def passages(self, text: str) -> list[Passage]:
        """All passages of a text that name a licence, in order and without overlap.

        A passage that names several by their identifiers, such as "MIT OR Apache-2.0", is given for
        each. One that says that a licence doesn't hold is left out.
        """
        found: list[Passage] = []
        done = free = 0
        while anchor := CANDIDATE.search(text, done):
            best = self.stretch(text, anchor.start(), free)
            line = self.line_around(text, *anchor.span(), free)
            named = line and self.line_license(text[line[0] : line[1]])
            if named and (best is None or fills(text, best, *line)):
                best = Passage(*line, *named)
            done = anchor.end()
            if best:
                free = best.end
                done = max(done, free)
                if not NEGATED.search(text, max(0, best.start - 30), best.end):
                    passage = text[best.start : JOINED.match(text, best.end).end()]
                    others = [name for name, known in self.names if name != best.license_id and known.search(passage)]
                    found += [best, *(best._replace(license_id=name) for name in others)]
        return found


def fills(text: str, passage: Passage, begin: int, end: int) -> bool:
    """Whether a passage holds all words of the line from ``begin`` to ``end``, and no others."""
    return begin <= passage.start and passage.end <= end and not (
        WORD.search(text, begin, passage.start) or WORD.search(text, passage.end, end)
    )


def words_around(text: str, at: int, begin: int, count: int) -> tuple[list[tuple[int, int]], int]:
    """Where up to ``count`` words before and after ``at`` stand, and how many are before.

    Words before ``begin`` are left out.
    """
    for _ in range(50):
        if at > begin and WORD.match(text[at - 1]):
            at -= 1
    width = 12 * count
    while True:
        low = max(begin, at - width)
        before = [x.span() for x in WORD.finditer(text, low, at)]
        if low == begin or len(before) > count:
            break
        width *= 2
    before = before[-count:]
    return before + [x.span() for x in islice(WORD.finditer(text, at), count)], len(before)


def best_run(words: list[str], wording: list[str]) -> tuple[int, int, int] | None:
    """The run of ``words`` (from, to) that follows a wording best, and how many words it shares.

    Each shared word counts for the run and each other word in it against it.
    """
    best, start, total, shared, last = None, 0, 0, 0, 0
    for block in SequenceMatcher(None, words, wording, autojunk=False).get_matching_blocks()[:-1]:
        total -= block.a - last
        if total <= 0:
            start, total, shared = block.a, 0, 0
        total, shared, last = total + block.size, shared + block.size, block.a + block.size
        if best is None or total > best[0]:
            best = total, start, last, shared
    return best and best[1:]


def same_words(words: list[str], wording: list[str]) -> float:
    """Share of the shorter word list that both hold in the same order."""
    blocks = SequenceMatcher(None, words, wording, autojunk=False).get_matching_blocks()
    return sum(block.size for block in blocks) / max(1, min(len(words), len(wording)))


def licensed_passages(documents: DataFrame, templates: list[Template] = TEMPLATES) -> DataFrame:
    """``doc_id`` and ``passages`` for every row of ``documents``.

    Each passage is a line or a stretch of words that names a licence: ``start`` and ``end`` (in code points, end
    exclusive), ``license_id``, ``saved`` and ``wording``. Null and empty texts have none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates)
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64()]
        for batch in batches:
            rows = [
                [found._asdict() for found in scanner.passages(text.as_py() or "")]
                for text in batch.column(1)
            ]
            kind = pa.list_(pa.struct(list(zip(Passage._fields, kinds, strict=True))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, kind)], ["doc_id", "passages"]
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan,
        "doc_id long, passages array<struct<start long, end long, license_id string,"
        " saved double, wording double>>",
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the licences it names and where."""
    found = licensed_passages(corpus_table(spark, base_dir, "documents"))
    names = F.array_sort(F.array_distinct("passages.license_id"))
    return found.select("doc_id", names.alias("licenses"), "passages")
