"""Short text fingerprints whose likeness estimates how many word shingles two texts share.

One-permutation MinHash: every shingle is hashed once. The first bits of the hash name one of
BINS bins, and each bin keeps its smallest hash. An empty bin copies from another one, tried in
an order of its own, so that two texts copy alike as far as they are alike. Only a few bits of
each bin are stored, after mixing in its number: so copies of one hash differ from bin to bin, and
different hashes agree by chance in each bin on its own, which the likeness allows for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemarts.llm.tokenizing import WordMemory

SHINGLE_WORDS = 5
BIN_BITS = 9
BINS = 1 << BIN_BITS
KEPT_BITS = 4  # one hexadecimal digit a bin

# The fingerprint of a text without words; no digits, so it has nothing in common with others.
EMPTY = "-" * BINS


def _tries() -> np.ndarray:
    """For each bin, all bins in the order in which it looks for one to copy."""
    draw = np.random.Generator(np.random.PCG64(20240101))
    return np.argsort(draw.random((BINS, BINS)), axis=1).astype(np.uint16)


TRIES = _tries()
BIN_MARKS = np.arange(1, BINS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
WORD_HASHES = WordMemory(xxhash.xxh64_intdigest)


def _shingle_hashes(words: list[bytes]) -> np.ndarray:
    codes = np.fromiter(map(WORD_HASHES.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE_WORDS, len(words))
    total = len(words) - width + 1
    hashes = np.zeros(total, dtype=np.uint64)
    for shift in range(width):
        hashes = (hashes ^ codes[shift : shift + total]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> np.uint64(32)


def fingerprint_of(data: bytes | None) -> str:
    """The fingerprint of a UTF-8 text: BINS hexadecimal digits, or EMPTY.

    Words are separated by ASCII white space, and A-Z count as a-z. A text with fewer words
    than a shingle is one shingle; None is an empty text.
    """
    words = (data or b"").lower().split()
    if not words:
        return EMPTY
    hashes = np.sort(_shingle_hashes(words))
    bins, first = np.unique(hashes >> np.uint64(64 - BIN_BITS), return_index=True)
    smallest = np.zeros(BINS, dtype=np.uint64)
    smallest[bins] = hashes[first]
    filled = np.zeros(BINS, dtype=bool)
    filled[bins] = True
    empty = np.flatnonzero(~filled)
    for tries in (TRIES[:, :16], TRIES):  # most bins find one soon
        usable = filled[tries[empty]]
        source = tries[empty, usable.argmax(axis=1)]
        done = filled[source]
        smallest[empty[done]] = smallest[source[done]]
        empty = empty[~done]
    mixed = (smallest ^ BIN_MARKS) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
    digits = (mixed >> np.uint64(64 - KEPT_BITS)).astype(np.uint8)
    return (digits[::2] << KEPT_BITS | digits[1::2]).tobytes().hex()


def fingerprint(text: Column | str) -> Column:
    """The fingerprints of a text column. Null counts as an empty text."""

    @F.arrow_udf("string")
    def _fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py()) for t in texts], pa.string())

    column = F.col(text) if isinstance(text, str) else text
    return _fingerprint(column.cast("binary"))


def likeness_of(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated share of common shingles, for rows of fingerprint digits."""
    chance = 1 / (1 << KEPT_BITS)
    equal = (one == other).mean(axis=1)
    return np.clip((equal - chance) / (1 - chance), 0, 1)


def likeness(one: Column | str, other: Column | str) -> Column:
    """Likeness of two fingerprint columns, from 0 to 1: the estimated share of five-word
    shingles that both texts have among those that either has. Two texts without words are
    alike (1); null gives null."""

    @F.arrow_udf("double")
    def _likeness(left: pa.Array, right: pa.Array) -> pa.Array:
        known = np.array([a.is_valid and b.is_valid for a, b in zip(left, right)], dtype=bool)
        rows = [
            np.frombuffer("".join(side.filter(pa.array(known)).to_pylist()).encode(), np.uint8).reshape(-1, BINS)
            for side in (left, right)
        ]
        found = np.zeros(len(known))
        found[known] = likeness_of(*rows)
        return pa.array(found, mask=~known)

    return _likeness(one, other)
