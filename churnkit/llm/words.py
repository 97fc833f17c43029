"""Words and word shingles, the same in every operator that compares texts.

A word is a run of ASCII letters and digits and of any characters beyond ASCII;
A-Z count as a-z. Everything else separates words.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; pure ASCII texts take Spark's faster ``lower``."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, in order; none for null."""
    return text.encode("utf-8").translate(_WORD_BYTES).split() if text else []


def word_hashes(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def scramble(x: np.ndarray) -> np.ndarray:
    """A 64-bit mixing step: nearby inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words; one for the whole of a shorter, non-empty text."""
    length = min(length, len(hashes))
    if not length:
        return hashes
    out = np.zeros(len(hashes) - length + 1, np.uint64)
    for i in range(length):
        out = scramble(out * _MIX + hashes[i : i + len(out)])
    return out
