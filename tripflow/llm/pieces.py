"""Encoding to sentencepiece ids and back, by way of a table of distinct words.

A sentencepiece model writes each space as a marker. Where no piece has a marker behind
another character, a word with the markers before it is segmented on its own, wherever it
stands. So each task keeps a table of the distinct marked words it has met, segments every one
of them once, and joins their ids back by position. Texts meet only their own task: nothing is
shuffled, and a lost task is simply run again.

Models whose pieces cross markers, or which rewrite characters first, get whole texts instead.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

MARK = "▁"
#: Characters of words that a worker's table holds before it starts anew: about 100 MB.
TABLE_CHARS = 4_000_000
#: Characters or ids that are cut up at once, which bounds the memory of a very long text.
BLOCK = 1_000_000
#: Words that are looked up together.
BLOCK_WORDS = 200_000

_MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
_WORD_END = re.compile(f"(?<=[^ {MARK}])[ {MARK}]")


def encoded(text: Column, model_path: str) -> Column:
    """The ids of each whole text, without begin or end ids; NULL and empty texts have none."""

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, sizes = word_table(model_path).encode(texts.to_pylist())
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes], dtype=np.int32)), pa.array(ids))

    return encode(text)


def decoded(ids: Column, model_path: str) -> Column:
    """The text of each list of ids; NULL where the list is NULL."""

    @arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        table = word_table(model_path)
        return pa.array((None if not x.is_valid else table.decode(x.values.to_numpy()) for x in lists), pa.string())

    return decode(ids)


def marked_words(text: str) -> list[str]:
    """The words of a text, each without the one marker that always stands before it."""
    if MARK in text or "  " in text or text.startswith(" "):
        return [word[1:] for word in _MARKED_WORD.findall(MARK + text.replace(" ", MARK))]
    return text.split(" ")


def text_blocks(text: str) -> Iterator[str]:
    """A text in parts of bounded length, cut at markers, which are left out."""
    at = 0
    while len(text) - at > BLOCK and (end := _WORD_END.search(text, at + BLOCK)):
        yield text[at : end.start()]
        at = end.end()
    yield text[at:]


class WordTable:
    """A model and the ids of the marked words met so far."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        self.begins_word = np.array([piece.startswith(MARK) for piece in pieces])
        plain = "ﬁ  Å "  # a ligature, two spaces and a sign that normal forms rewrite
        as_written = self.model.normalize(plain) == MARK + plain.replace(" ", MARK)
        self.words_stand_alone = as_written and not any(MARK in piece.lstrip(MARK) for piece in pieces)
        self._start_anew()

    def _start_anew(self) -> None:
        a_word, and_marker = self.model.encode(["a", "a "])
        self.ids, self.held = {"": _packed(and_marker[len(a_word) :])}, 0

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, list[int]]:
        """The ids of all texts, one after the other, and how many each has."""
        if not self.words_stand_alone:
            whole = [self.model.encode(text or "") for text in texts]
            return np.array([i for ids in whole for i in ids], np.int32), [len(ids) for ids in whole]
        ids, sizes, words, ends = [], [0] * len(texts), [], []
        for row, text in enumerate(texts):
            for block in text_blocks(text) if text else ():
                words += marked_words(block)
                ends.append((row, len(words)))
                if len(words) > BLOCK_WORDS:
                    ids.append(self._segmented(words, ends, sizes))
                    words, ends = [], []
        return np.frombuffer(b"".join([*ids, self._segmented(words, ends, sizes)]), np.int32), sizes

    def _segmented(self, words: list[str], ends: list[tuple[int, int]], sizes: list[int]) -> bytes:
        """Ids of the words; adds to ``sizes`` those of each row, whose words end where ``ends`` says."""
        if new := list(set(words) - self.ids.keys()):
            self.ids.update(zip(new, map(_packed, self.model.encode(new, num_threads=1))))
            self.held += sum(map(len, new)) + len(new)
        found = list(map(self.ids.__getitem__, words))
        at = 0
        for row, end in ends:
            sizes[row] += sum(map(len, found[at:end])) // 4
            at = end
        if self.held > TABLE_CHARS:
            self._start_anew()
        return b"".join(found)

    def decode(self, ids: np.ndarray) -> str:
        """Each part but the first begins with a marker, which the model takes off."""
        if len(ids) <= BLOCK or not self.words_stand_alone:
            return self.model.decode(ids.tolist())
        starts = np.flatnonzero(self.begins_word[ids])
        cuts = np.unique(starts[np.searchsorted(starts, np.arange(BLOCK, starts[-1] + 1, BLOCK))]) if len(starts) else []
        return " ".join(self.model.decode(part.tolist()) for part in np.split(ids, cuts))


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


@lru_cache(maxsize=2)
def word_table(path: str) -> WordTable:
    """The worker's table for a model file; loaded once per Python worker."""
    return WordTable(path)
