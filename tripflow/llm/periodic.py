"""Runs: stretches of a text that repeat the same few words over and over.

A run has period q if words q apart are the same; it is as long as it can be. Every run of two
periods or more holds a Lyndon word of its period's length that is the longest one from its
start on, in the alphabet's order or in the opposite one. So the lengths of the longest Lyndon
words at each place, under both orders, name all runs:

1. Only stretches whose five-word shingles occur again in the text can hold a run of six words
   and four periods; the rest of the text is left out.
2. Suffixes are grouped by their first word, and the groups refined from the highest to the
   lowest (the first phase of Baier's suffix sorting). When a group's turn comes, its common
   prefix is the longest Lyndon word of its suffixes.
3. Where three such words of one length follow each other, the first is extended to both sides
   by common extensions with the text one period on. That is the run.

Texts do not meet, so nothing is shuffled. Time and memory grow with a text's length.
"""

from __future__ import annotations

from array import array
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tripflow.llm.anchors import _mixed

#: A run has at least so many words and so many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Each shingle of so many words of such a run occurs again one period on.
SHINGLE = 5
_LINK = np.uint64(0xD1342543DE82EF95)

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


class Run(NamedTuple):
    """Words ``start`` to ``start`` + ``length`` - 1, which repeat every ``period`` words."""

    start: int
    length: int
    period: int


def collapsed(text: Column) -> Column:
    """The runs of each text, by start and then period, and the text without their repeats.

    Words are what spaces, tabs and line breaks separate, numbered from 0. A word goes if a
    run holds it after its first period; the others are joined by single spaces. A NULL or
    empty text has no runs and an empty text left.
    """

    @arrow_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def collapse(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            words = (text or "").encode().split()
            runs = find_runs(words)
            rows.append({"runs": [run._asdict() for run in runs], "collapsed": b" ".join(without_repeats(words, runs)).decode()})
        return pa.array(rows, _FOUND)

    return collapse(text)


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def find_runs(words: list[bytes]) -> list[Run]:
    """All runs of a text, by start and then period."""
    if len(words) < LEAST_WORDS:
        return []
    numbers: dict[bytes, int] = {}
    symbols = np.fromiter(map(numbers.setdefault, words, count()), np.int32, len(words))
    found = set()
    for first, last in repeating_stretches(symbols):
        part = symbols[first:last]
        for order in (part, -part):
            found.update(Run(start + first, length, period) for start, length, period in _runs_by_roots(part, lyndon_lengths(order)))
    return sorted(found, key=lambda run: (run.start, run.period))


def repeating_stretches(symbols: np.ndarray) -> list[tuple[int, int]]:
    """Where shingles that occur twice or more cover the text, as pairs of first and last + 1."""
    size = len(symbols) - SHINGLE + 1
    shingles = np.zeros(size, np.uint64)
    for k in range(SHINGLE):
        shingles = _mixed((shingles + symbols[k : k + size].astype(np.uint64) + np.uint64(1)) * _LINK)
    order = np.argsort(shingles)
    same = np.diff(shingles[order]) == 0
    again = np.zeros(size, bool)
    again[order[:-1][same]] = again[order[1:][same]] = True
    edges = np.diff(np.concatenate(([0], again.astype(np.int8), [0])))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + SHINGLE - 1
    apart = starts[1:] > ends[:-1]
    return list(zip(starts[np.concatenate(([True], apart))].tolist(), ends[np.concatenate((apart, [True]))].tolist())) if len(starts) else []


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word from each place on, by refining groups of suffixes."""
    size = len(symbols)
    order = np.argsort(symbols, kind="stable")
    cuts = np.flatnonzero(np.diff(symbols[order])) + 1
    members: list[list[int]] = [part.tolist() for part in np.split(order, cuts)]
    groups = len(members)
    group = array("i", np.repeat(np.arange(groups, dtype=np.int32), [len(m) for m in members])[np.argsort(order)].tobytes())
    left = array("i", map(len, members))  # suffixes still in each group
    prefix = array("i", [1]) * groups  # length of what a group's suffixes have in common
    lower = array("i", range(-1, groups - 1))
    higher = array("i", range(1, groups + 1))
    before = array("i", range(-1, size - 1))  # the nearest place to the left in a lower group, once done
    done = bytearray(size + 1)  # the last one stands for the place before the text
    lengths = np.zeros(size, np.int32)
    now = groups - 1
    while now >= 0:
        here = [i for i in members[now] if group[i] == now]
        members[now] = []
        length = prefix[now]
        lengths[here] = length
        for i in here:
            done[i] = 1
        followed: dict[tuple[int, int], list[int]] = {}
        at, times = -1, 0
        for i in here:
            j = before[i]
            while done[j]:
                j = before[j]
            before[i] = j
            if j == at:
                times += 1
                continue
            if at >= 0:
                followed.setdefault((-times, group[at]), []).append(at)
            at, times = j, 1
        if at >= 0:
            followed.setdefault((-times, group[at]), []).append(at)
        for (minus_times, old), places in sorted(followed.items()) if len(followed) > 1 else followed.items():
            longer = prefix[old] - minus_times * length
            if len(places) == left[old]:
                prefix[old] = longer
                continue
            new = len(members)
            members.append(places)
            left.append(len(places))
            left[old] -= len(places)
            prefix.append(longer)
            above = higher[old]
            lower.append(old)
            higher.append(above)
            higher[old] = new
            lower[above] = new
            for j in places:
                group[j] = new
        now = lower[now]
    return lengths


def _runs_by_roots(symbols: np.ndarray, lengths: np.ndarray) -> list[Run]:
    """The runs that hold three Lyndon words of one length in a row."""
    place = np.arange(len(symbols))
    next_root = place + lengths
    third = next_root + lengths
    inside = third < len(symbols)
    place, next_root, third = place[inside], next_root[inside], third[inside]
    roots = place[(lengths[next_root] == lengths[place]) & (lengths[third] == lengths[place])]
    runs, ends = [], {}
    for root in roots.tolist():
        period = int(lengths[root])
        if root + period <= ends.get(period, 0):
            continue  # lies in the run found last
        end = root + period + common_extension(symbols[root:], symbols[root + period :])
        start = root - common_extension(symbols[:root][::-1], symbols[: root + period][::-1])
        ends[period] = end
        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
            runs.append(Run(start, end - start, period))
    return runs


def common_extension(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements two arrays share, looked for in steps that double."""
    size = min(len(a), len(b))
    at, step = 0, 8
    while at < size:
        differ = a[at : at + step][: size - at] != b[at : at + step][: size - at]
        if differ.any():
            return at + int(differ.argmax())
        at += step
        step *= 2
    return size
