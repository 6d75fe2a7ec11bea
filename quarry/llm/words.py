"""Words of a text and their 64-bit hashes, computed in bulk with numpy."""

from __future__ import annotations

import numpy as np
import xxhash

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
"""Translation table of bytes that lower-cases A-Z and nothing else."""

HASHES_KEPT = 250_000


class WordHashes(dict):
    """64-bit hash of each word, remembered; forgets all once it holds too many."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > HASHES_KEPT:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


known_hashes = WordHashes()
"""The hashes that a worker remembers, for all operators together."""


def spaced_words(text: str | None) -> list[bytes]:
    """Runs of characters other than space and the controls U+0009 to U+000D, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled so that every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    Fewer words than ``size`` make one shingle of the whole sequence; no words, none.
    """
    if not len(hashes):
        return hashes
    width = min(size, len(hashes))
    out = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        out = mixed(out + hashes[k : k + len(out)])
    return np.unique(out)
