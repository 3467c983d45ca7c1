"""Fingerprints of the phrases that a Lempel-Ziv parse finds in a text.

The parse cuts a text into the shortest phrases that are new to it, as a compressor would.
Texts that compress well together share phrases, so the overlap of their phrase sets, which
minimum hashes estimate, is a likeness in the sense of compression.
"""

from __future__ import annotations

import base64
from bisect import bisect_right
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tripflow.llm.anchors import _mixed
from tripflow.llm.runs import common_prefix

#: Minimum hashes of a fingerprint, one byte each; 0 stands for none.
BINS = 256
#: Shorter phrases occur in any text of a language and tell nothing.
LEAST_PHRASE = 3
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Phrases(NamedTuple):
    """A parsed text: where its phrases start, its end, and the trie of phrases in order of their making."""

    text: bytes
    starts: list[int]
    trie: dict[int, int]


def parse(text: bytes, like: Phrases | None = None) -> Phrases:
    """Cut a text into phrases; the start that it shares with ``like`` is not parsed again."""
    starts, trie = [0], {}
    if like:
        whole = bisect_right(like.starts, common_prefix(text, like.text), hi=len(like.trie) + 1)
        starts, trie = like.starts[:whole], dict(islice(like.trie.items(), whole - 1))
    find, add = trie.get, starts.append
    node, newest = 0, len(trie) << 8
    for end, byte in enumerate(memoryview(text)[starts[-1] :], starts[-1] + 1):
        step = node + byte
        node = find(step)
        if node is None:
            trie[step] = newest = newest + 256
            node = 0
            add(end)
    if starts[-1] != len(text):
        add(len(text))
    return Phrases(text, starts, trie)


def signature(phrases: Phrases) -> bytes:
    """The minimum hashes of a text's phrases."""
    text, edges = phrases.text, np.array(phrases.starts)
    start, size = edges[:-1], np.diff(edges)
    if not text:
        return bytes(BINS)
    place = np.arange(len(text)) - np.repeat(start, size)
    powers = np.cumprod(np.full(int(size.max()), _BASE))
    value = (np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * powers[place]
    hashes = _mixed(np.add.reduceat(value, start) * _BASE)
    if (size >= LEAST_PHRASE).any():
        hashes = hashes[size >= LEAST_PHRASE]
    hashes = np.sort(hashes)[::-1]
    chosen = np.zeros(BINS, np.uint64)
    chosen[(hashes & np.uint64(BINS - 1)).astype(np.int64)] = hashes
    least = np.where(chosen > 0, _mixed(chosen * _BASE) % np.uint64(255) + np.uint64(1), 0).astype(np.uint8)
    return least.tobytes()


def likeness_of(a: bytes, b: bytes) -> float:
    """Share of the minimum hashes that two signatures have in common; 1 for two empty ones."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    filled = int(np.count_nonzero(x | y))
    return float(np.count_nonzero((x == y) & (x > 0)) / filled) if filled else 1.0


def compared(text: Column, *others: Column) -> Column:
    """A struct of the text's fingerprint and, for each other text k, fingerprint_k and likeness_k.

    A NULL text counts as empty. Equal texts have equal fingerprints.
    """
    fields = [StructField("fingerprint", StringType())]
    for k in range(len(others)):
        fields += [StructField(f"fingerprint_{k}", StringType()), StructField(f"likeness_{k}", DoubleType())]

    @pandas_udf(StructType(fields))
    def compare(*columns):
        import pandas as pd

        rows, recent = [], {}
        for texts in zip(*columns):
            data = [(t or "").encode() for t in texts]
            phrases = recent[data[0]][0] if data[0] in recent else parse(data[0])
            found = {}
            for t in data:
                if t not in found:
                    parsed = recent[t][0] if t in recent else phrases if t == data[0] else parse(t, phrases)
                    found[t] = (parsed, recent[t][1] if t in recent else signature(parsed))
            recent = found
            first, *rest = (found[t][1] for t in data)
            rows.append([_printed(first), *(v for s in rest for v in (_printed(s), likeness_of(first, s)))])
        return pd.DataFrame(rows, columns=[f.name for f in fields])

    return compare(text, *others)


def _printed(signature: bytes) -> str:
    return base64.b64encode(signature).decode()
