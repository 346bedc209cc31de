"""Hashed word and character n-grams of UTF-8 texts, computed on whole byte arrays."""

from __future__ import annotations

import numpy as np

_GENERATOR = np.random.Generator(np.random.PCG64(20_240_607))
#: A random number for each byte at each of 64 places in a word.  Longer words use them again, times 3, 5 and so on.
_PLACES = 64
_BYTE_CODES = _GENERATOR.integers(0, 1 << 63, (_PLACES, 256), dtype=np.uint64)
#: Odd factors that tell the members of an n-gram apart.
_FACTORS = _GENERATOR.integers(0, 1 << 62, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES[:, WHITE] = 0


def as_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where each word begins; ASCII white space separates words."""
    inside = ~WHITE[data]
    inside[1:] &= WHITE[data[:-1]]
    return np.flatnonzero(inside)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    if not len(starts):
        return np.empty(0, np.uint64)
    used = data[starts[0] :]
    lengths = np.diff(starts, append=len(data))
    place = np.arange(len(used)) - np.repeat(starts - starts[0], lengths)
    codes = _BYTE_CODES[place % _PLACES, used]
    far = np.flatnonzero(place >= _PLACES)
    codes[far] *= (2 * (place[far] // _PLACES) + 1).astype(np.uint64)
    hashes = np.add.reduceat(codes, starts - starts[0])
    return hashes ^ (hashes >> np.uint64(29))


def windows(values: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every ``n`` consecutive values."""
    count = max(0, len(values) - n + 1)
    mixed = np.zeros(count, np.uint64)
    for i in range(n):
        mixed += values[i : i + count] * _FACTORS[i]
    return mixed ^ (mixed >> np.uint64(31))


def features(text: str, buckets: int, char_grams: int = 4) -> np.ndarray:
    """Bucket of every word, word pair and run of ``char_grams`` bytes in the text, repeats included.

    ``buckets`` is a power of two.  Case and punctuation count.  All pairs of a
    word with itself share one bucket, so that stuttering texts look alike.
    """
    data = as_bytes(text)
    words = word_hashes(data, word_starts(data))
    grams = np.zeros(max(0, len(data) - char_grams + 1), np.uint32)
    for i in range(char_grams):
        grams = (grams ^ data[i : i + len(grams)]) * np.uint32(0x01000193)
    pairs = windows(words, 2)
    pairs[words[1:] == words[:-1]] = 1
    shift = np.uint64(64 - buckets.bit_length() + 1)
    mixed = np.concatenate([words, pairs]) * _FACTORS[15] >> shift
    return np.concatenate([mixed.astype(np.int64), ((grams ^ (grams >> np.uint32(15))) & np.uint32(buckets - 1)).astype(np.int64)])
