"""Hashes of the words of many texts at once, with array operations only."""

from __future__ import annotations

import numpy as np

# Texts are best given in slices of about this many characters.
SLICE_CHARS = 1 << 20
# Every word's key has this bit; the key of a text's end has all.
WORD = np.uint64(1 << 63)
END = np.uint64(0xFFFF_FFFF_FFFF_FFFF)


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]))


SPREAD = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A to Z are read in lower case
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE_VALUES[_IS_SPACE] = 0
_POWERS, _INVERSE = (_powers(base, 2 * SLICE_CHARS) for base in (SPREAD, pow(SPREAD, -1, 1 << 64)))


def word_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all texts' words, each text closed by a key for its end, and the keys' number by text.

    A word's key is a polynomial in its bytes modulo 2^64, taken from running sums over all
    bytes at once."""
    encoded = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)
    longer = len(data) > len(_POWERS)
    powers = _powers(SPREAD, len(data)) if longer else _POWERS
    inverse = _powers(pow(SPREAD, -1, 1 << 64), len(data)) if longer else _INVERSE
    space = _IS_SPACE[data]
    sums = np.cumsum(_BYTE_VALUES[data] * powers[:len(data)])
    first = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    last = np.flatnonzero(~space[:-1] & space[1:])
    keys = (sums[last] - sums[first - 1]) * inverse[first]
    keys = (keys ^ keys >> np.uint64(32)) * np.uint64(SPREAD) | WORD
    ends = np.searchsorted(first, np.cumsum([len(t) + 1 for t in encoded]))
    return np.insert(keys, ends, END), np.diff(ends, prepend=0) + 1
