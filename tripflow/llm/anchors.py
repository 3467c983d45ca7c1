"""Content-chosen anchors: where to look for strings that two texts may share.

Every window of `length` bytes names one anchor, the place inside it whose next GRAM bytes
hash lowest (the first such place on a tie). Equal windows name the same place, so equal
strings can only meet among windows with equal anchors, and neighbouring windows mostly
share theirs: a text needs about one anchor for every `length` / 2 bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Bytes hashed at an anchor; a power of two, at most half the window length.
GRAM = 64
_PLACE_BITS = np.uint64(26)
#: A text is scanned in blocks of so many bytes, which bounds the memory of a task.
BLOCK = 1 << 22
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


class Runs(NamedTuple):
    """Runs of window starts [first, last] that share an anchor at `place`."""

    first: np.ndarray
    last: np.ndarray
    place: np.ndarray
    gram: np.ndarray


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    return x ^ (x >> np.uint64(27))


def gram_hashes(data: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """A 64-bit hash of the `gram` bytes from each place on, by doubling."""
    h = (data.astype(np.uint64) + np.uint64(1)) * _MIX[0]
    size = 1
    while size < gram:
        h = _mixed(h[:-size] * _MIX[2] + h[size:])
        size *= 2
    return h


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[: len(x) - (width - size)], x[width - size :]) if size < width else x


def anchor_runs(data: np.ndarray, length: int, gram: int = GRAM) -> Runs:
    """The runs of all windows of `length` bytes in a text, in order."""
    parts = []
    for at in range(0, len(data) - length + 1, BLOCK):
        block = data[at : at + BLOCK + length - 1]
        hashes = gram_hashes(block, gram)
        places = np.arange(len(hashes), dtype=np.uint64)
        least = _sliding_least((hashes >> _PLACE_BITS << _PLACE_BITS) | places, length - gram + 1)
        place = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        parts.append((first + at, last + at, place[first] + at, hashes[place[first]]))
    if not parts:
        empty = np.zeros(0, np.int64)
        return Runs(empty, empty, empty, empty.astype(np.uint64))
    return Runs(*(np.concatenate(x) for x in zip(*parts)))
