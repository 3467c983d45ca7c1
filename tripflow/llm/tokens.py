"""Exact token ids of whole texts, computed from a cache of space-separated chunks.

The byte-level tokenizers used here split a text before any space that a visible character
follows, whatever stands on either side. A text can therefore be cut there and each chunk
encoded on its own; most chunks repeat, so most of the work becomes a dictionary lookup.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Callable
from functools import lru_cache

TOKENIZER_FILE = "byte_bpe_50k.json"
MODEL_FILE = "piece_bpe_32k.model"
#: Chunks that a worker remembers, in each of two generations: up to about 100 MB.
CACHE_CHUNKS = 300_000
#: Chunks longer than this are encoded but not remembered.
CACHE_CHARS = 64

_CUT = re.compile(r" (?=\S)")
_SPACE_RUN = re.compile(r"\s \s")
#: ASCII marks, which form one unit; an apostrophe can start another one.
_MARKS = string.punctuation.replace("'", "")
#: Byte-level vocabularies write bytes without a visible Latin-1 character as U+0100 and on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
_BYTE_LETTERS = {b: 256 + k for k, b in enumerate(_HIDDEN)}
_SPACE_LETTER = chr(_BYTE_LETTERS[32])


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def cut_chunks(text: str, special: tuple[str, ...] = ()) -> list[str]:
    """Chunks of a text whose tokens, concatenated, are the text's tokens.

    Every chunk but the first stands for itself with one space before it. A text that
    holds a special token's string stays whole, because such a string is cut out before
    spaces are looked at.
    """
    if any(s in text for s in special):
        return [text]
    return _CUT.split(text) if _SPACE_RUN.search(text) else text.split(" ")


class Recent(dict):
    """Remembers what was computed lately: two generations, so that hot keys survive a flush."""

    def __init__(self, compute: Callable[[str], bytes], size: int):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= CACHE_CHARS:
            self[key] = value
        return value

    def trim(self) -> None:
        if len(self) > self.size:
            self.older = dict(self)
            self.clear()


class ChunkEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer file gives them."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.chunks = Recent(self._encode_chunk, CACHE_CHUNKS)
        self.runs = Recent(self._encode_run, CACHE_CHUNKS)

    def encode_whole(self, text: str) -> bytes:
        """Ids of a text straight from the tokenizer."""
        return _pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """Ids of a text, without begin, end or padding tokens."""
        first, *rest = cut_chunks(text, self.special)
        ids = self.encode_whole(first) + b"".join(map(self.chunks.__getitem__, rest))
        self.chunks.trim()
        self.runs.trim()
        return ids

    def count(self, text: str) -> int:
        """Number of tokens of a pre-token, which may have a space before it."""
        return len(self._encode_chunk(text[1:]) if text[:1] == " " else self.encode_whole(text)) // 4

    def _encode_chunk(self, chunk: str) -> bytes:
        """A chunk with the space before it: letters, marks and a line break are units."""
        if chunk.isalpha():
            return self._encode_run(" " + chunk)
        line, newline, next_line = chunk.partition("\n")
        ids = self._encode_line(" ", line)
        if ids and newline:
            following = self._encode_line("", next_line)
            ids = following and ids + self.runs[newline] + following
        return ids or self.encode_whole(" " + chunk)

    def _encode_line(self, space: str, line: str) -> bytes:
        """Ids of letters with marks behind them, or marks alone; nothing for other lines."""
        word = line.rstrip(_MARKS)
        marks = line[len(word) :]
        if not word:
            return self.runs[space + marks] if marks else b""
        if not word.isalpha():
            return b""
        ids = self.chunks[word] if space else self.runs[word]
        return ids + self.runs[marks] if marks else ids

    def _encode_run(self, run: str) -> bytes:
        """One unit that the tokenizer merges on its own."""
        if run.isascii() and run != "\n":
            letters = run.replace(" ", _SPACE_LETTER)
        else:
            letters = run.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return _pack([t.id for t in self.model.tokenize(letters)])


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def encoder(path: str) -> ChunkEncoder:
    """The worker's encoder for a tokenizer file; loaded once per Python worker."""
    return ChunkEncoder(path)
