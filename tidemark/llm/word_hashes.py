"""Hashes of words that are the same in every task, remembered for a bounded number of words."""

from __future__ import annotations

import numpy as np
import xxhash

KNOWN_WORDS = 500_000
SPREAD = np.uint64(0x9E3779B97F4A7C15)
MIXED = np.uint64(0xD6E8FEB86659FD93)


class WordHashes(dict):
    """The hash of each word by its bytes, computed when it is first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIXED
    values = (values ^ (values >> np.uint64(32))) * MIXED
    return values ^ (values >> np.uint64(32))
