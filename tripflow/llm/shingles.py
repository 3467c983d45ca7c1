"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

from tripflow.llm.anchors import _mixed

_BASE = np.uint64(0x9E3779B97F4A7C15)
_LINK = np.uint64(0xD1342543DE82EF95)
#: Bytes hashed at once, which bounds the memory for a long text.
_BLOCK = 1 << 16
_POWERS = np.cumprod(np.full(_BLOCK, _BASE))
#: Spaces, tabs and line breaks end a word; other Unicode spaces are part of it.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word, with A to Z in lower case."""
    data = np.frombuffer(text, np.uint8)
    found, value, size = [np.zeros(0, np.uint64)], 0, 0  # value and size: of a word that a block's end cuts
    for at in range(0, len(data), _BLOCK):
        block = _LOWER[data[at : at + _BLOCK]]
        space = _IS_SPACE[block]
        edge = np.diff(np.concatenate(([True], space, [True])).astype(np.int8))
        start = np.flatnonzero(edge == -1)
        sizes = np.flatnonzero(edge == 1) - start
        values = np.zeros(0, np.uint64)
        if len(start):
            first = np.cumsum(sizes) - sizes
            letters = block[~space].astype(np.uint64) + np.uint64(1)
            values = np.add.reduceat(letters * _POWERS[np.arange(len(letters)) - np.repeat(first, sizes)], first)
        if size and not space[0]:
            values[0] = (value + int(values[0]) * pow(int(_BASE), size, 1 << 64)) % (1 << 64)
            sizes[0] += size
        elif size:
            values, sizes = np.append(np.uint64(value), values), np.append(size, sizes)
        value, size = 0, 0
        if not space[-1] and at + _BLOCK < len(data):
            value, size = int(values[-1]), int(sizes[-1])
            values, sizes = values[:-1], sizes[:-1]
        found.append(_mixed(values + sizes.astype(np.uint64)))
    return np.concatenate(found)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Distinct runs of ``words`` words, sorted; a shorter text is one run, no words none."""
    hashes = word_hashes(text)
    width = min(words, len(hashes))
    if not width:
        return hashes
    runs = hashes[: len(hashes) - width + 1]
    for k in range(1, width):
        runs = _mixed(runs * _LINK + hashes[k : len(hashes) - width + 1 + k])
    return np.unique(runs)
