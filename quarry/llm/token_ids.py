"""Token ids of texts in bulk, with the ``tokenizers`` library.

A byte-level BPE tokenizer never joins a word with the space after it. A text may therefore be
cut before each space that a word follows, and each distinct word is encoded once per worker
and looked up from then on. That gives the same ids as encoding whole texts, several times
faster.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

import numpy as np
from tokenizers import Tokenizer

WORDS_KEPT = 500_000
"""Distinct words that a worker remembers before it starts anew."""

SPACE = "\u0120"
"""How a byte-level vocabulary writes a space."""

BEFORE_WORD = re.compile(r"(?= \S)")


def read_definition(path: str | None = None) -> str:
    """A tokenizer's JSON definition; by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def splits_before_words(definition: str) -> bool:
    """Whether texts may be cut before a space that a word follows without changing ids."""
    parts = json.loads(definition)
    first = parts.get("pre_tokenizer") or {}
    return (
        not parts.get("normalizer")
        and first.get("type") == "ByteLevel"
        and first.get("use_regex", True)
        and not first.get("add_prefix_space")
        and not any(
            " " in x["content"] or x["lstrip"] or x["rstrip"] for x in parts.get("added_tokens", [])
        )
    )


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids, without special tokens added.

    A special token's string in a text becomes that token, as the library does by default.
    """

    _loaded: dict[str, Encoder] = {}

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = splits_before_words(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.begins_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins_word[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
        self.parts: dict[str, bytes] = {}
        self.words: dict[str, bytes | None] = {}

    @classmethod
    def of(cls, definition: str) -> Encoder:
        """The worker's encoder for a definition, loaded once."""
        name = hashlib.sha256(definition.encode()).hexdigest()
        if name not in cls._loaded:
            cls._loaded[name] = cls(definition)
        return cls._loaded[name]

    def whole(self, text: str) -> np.ndarray:
        """Ids of a text encoded in one go."""
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, "<u4")

    def part(self, text: str) -> bytes:
        """Ids of a part that does not follow a space of its own."""
        if text not in self.parts:
            self.parts[text] = self.whole(text).tobytes()
        return self.parts[text]

    def learn(self, new: set[str]) -> None:
        """Encode words, each with the space before it, in one go.

        Only the first token of such a word begins with a space, which tells them apart. A
        full stop or comma after a letter is a token of its own.
        """
        for word in [x for x in new if not x or x[0].isspace()]:
            self.words[word] = None
            new.discard(word)
        ended = {x for x in new if x[-1] in ".," and x[-2:-1].isalpha() and x[-2] < "\u0250"}
        plain = list((new - ended) | {x[:-1] for x in ended}.difference(self.words))
        if plain:
            ids = self.whole(" " + " ".join(plain))
            starts = np.flatnonzero(self.begins_word[ids]) * 4
            ids, ends = ids.tobytes(), [*starts[1:].tolist(), None]
            for word, start, end in zip(plain, starts.tolist(), ends, strict=True):
                self.words[word] = ids[start:end]
        for word in ended:
            self.words[word] = self.words[word[:-1]] + self.part(word[-1])

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self.whole(text).tobytes()
        if len(self.words) + len(self.parts) > WORDS_KEPT:
            self.words.clear()
            self.parts.clear()
        first, *rest = text.split(" ")
        if new := set(rest).difference(self.words):
            self.learn(new)
        try:
            return self.part(first) + b"".join(map(self.words.__getitem__, rest))
        except TypeError:  # several blanks in a row: only the last belongs to the word after it
            return b"".join(map(self.part, BEFORE_WORD.split(text)))
