"""Collocations: phrases whose words occur together more often than their parts would by chance.

Phrases are counted level by level, as a phrase cannot be more frequent than the phrases in it:

1. Words are counted by language.
2. For each further length, a trie of the frequent phrases that are a word shorter goes to
   every task. The task turns its texts into word numbers and follows the trie from all places
   at once, a word further in each step. Only where the phrases without the first and without the last word
   are both frequent can a new one be; those are counted in the task, and Spark adds the tasks'
   counts up.

A trie is made of double arrays (`PhraseTrie`) and holds a bounded number of phrases, the most
frequent ones. Where a corpus has more, the trie rules nothing out: phrases that it does not know
are counted too. That sends more rows, but never changes the result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.frames import stored

#: Occurrences that make a phrase a candidate.
LEAST = 10
#: A candidate goes if a longer one has so many percent of its occurrences.
INSIDE_PERCENT = 50
#: Words or pairs in all tries of a broadcast together: up to about 200 MB in each worker.
TRIE_PHRASES = 1_500_000
#: Different words, or places in texts, that a task counts at a time.
HELD_WORDS = 200_000
HELD_PLACES = 1_000_000
#: Rows that a task hands to Spark at a time.
ROWS_OUT = 20_000
#: Texts of a batch that are held as Python strings at a time.
TEXTS_IN = 500
#: Bytes of a text that are cut into words at once.
BLOCK = 1 << 22

#: These end a piece of text; no phrase goes across. The mark put in their place is never part of UTF-8.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_MARK = b"\xff"
_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_PLAIN = bytes.maketrans(_UPPER + b"\t" + PIECE_ENDS, _LOWER + b" " + _MARK * len(PIECE_ENDS))
_COUNTS = "lang string, phrase string, times long"
#: At most 1,000,000, as no part is rarer than the whole; exact for counts of up to 16 digits.
_SCORE = "(cast(a as decimal(16,0)) * cast(a as decimal(16,0)) * 1000000BD) div (cast(l as decimal(16,0)) * cast(r as decimal(16,0)))"


def collocations(docs: DataFrame, top: int, lang_column: str = "lang", text_column: str = "text", least: int = LEAST, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` phrases of two and three words of each language, by score.

    Columns lang, rank, phrase, a (its occurrences), l and r (those of its two parts), n (words
    of the language) and score: 1,000,000 a² / (l r), rounded down, at the cut where that is
    least. A NULL language counts as ``und``; NULL and empty texts have no words. Repeated rows
    count as often as they occur.
    """
    texts = docs.select(F.coalesce(docs[lang_column], F.lit("und")).alias("lang"), docs[text_column].alias("text")).where("text is not null")
    words = stored(_sums(texts.mapInArrow(_word_counts, _COUNTS)), "words")
    frequent = [words.where(F.col("times") >= least)]
    for size in (2, 3):
        tries = docs.sparkSession.sparkContext.broadcast(_tries(frequent[-1], least, trie_phrases))
        found = texts.mapInArrow(lambda batches, tries=tries, size=size: _phrase_counts(batches, tries.value, size), _COUNTS)
        frequent.append(stored(_sums(found).where(F.col("times") >= least), f"phrases-{size}"))
    sizes = words.groupBy("lang").agg(F.sum("times").alias("n"))
    return _ranked(_scored(*frequent), sizes, top)


def _sums(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "phrase").agg(F.sum("times").alias("times"))


def _scored(words: DataFrame, pairs: DataFrame, triples: DataFrame) -> DataFrame:
    """Candidates that no longer one stands for, with the counts and score of their worst cut."""
    pairs_in = F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)))
    covers = triples.select("lang", pairs_in.alias("phrase"), "times").groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    covered = F.coalesce(100 * F.col("longer") >= INSIDE_PERCENT * F.col("times"), F.lit(False))
    alone = pairs.join(covers, ["lang", "phrase"], "left").where(~covered).select("lang", "phrase", "times", F.lit(2).alias("size"))
    candidates = alone.union(triples.select("lang", "phrase", "times", F.lit(3)))

    cuts = candidates.withColumnRenamed("times", "a").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - size)")})
    parts = words.union(pairs)
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r")), ["lang", "rest"])
    worst = F.min(F.struct(F.expr(_SCORE).alias("score"), "cut", "l", "r")).alias("worst")
    return cuts.groupBy("lang", "phrase", "a").agg(worst).select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score")


def _ranked(scored: DataFrame, sizes: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _tries(phrases: DataFrame, least: int, bound: int) -> defaultdict[str, PhraseTrie]:
    """A trie for each language, of the most frequent words or pairs that fit in."""
    at_least = least
    while phrases.where(F.col("times") >= at_least).count() > bound:
        at_least *= 2
    parts = [F.substring_index("phrase", " ", 1).alias("first"), F.when(F.contains("phrase", F.lit(" ")), F.substring_index("phrase", " ", -1)).alias("second")]
    rows = phrases.where(F.col("times") >= at_least).select("lang", *parts).toArrow()
    tries = {lang: rows.filter(pc.equal(rows["lang"], lang)) for lang in pc.unique(rows["lang"]).to_pylist()}
    complete = at_least == least
    none = pa.array([], pa.string())
    return defaultdict(partial(PhraseTrie, none, none, complete), {lang: PhraseTrie(found["first"].combine_chunks(), found["second"].combine_chunks(), complete) for lang, found in tries.items()})


class DoubleArray:
    """The child of state s by symbol c is at place ``base[s]`` + c, if ``check`` has s there. State 0 has none."""

    def __init__(self, parents: np.ndarray, symbols: np.ndarray, states: int, alphabet: int):
        """Give each parent a base at which the places of all its children are free."""
        order = np.lexsort((symbols, parents))
        symbols = symbols[order]
        parents, starts, children = np.unique(parents[order], return_index=True, return_counts=True)
        alone = children == 1
        self.base = np.zeros(states, np.int32)
        self.check = np.zeros(3 * alphabet + int(children[~alone].sum()) * 3 // 2, np.int32)
        draw = np.random.default_rng(0)
        for k in (k for k in np.argsort(-children, kind="stable").tolist() if not alone[k]):
            row = symbols[starts[k] : starts[k] + children[k]]
            while True:
                bases = draw.integers(1, len(self.check) - alphabet, 32)
                free = np.flatnonzero(~self.check[bases[:, None] + row].any(axis=1))
                if len(free):
                    break
                self.check = np.concatenate((self.check, np.zeros(len(self.check) // 8 + alphabet, np.int32)))
            self.base[parents[k]] = bases[free[0]]
            self.check[bases[free[0]] + row] = parents[k]
        # States with one child take places of their own behind all others.
        self.base[parents[alone]] = len(self.check) + np.arange(alone.sum()) - symbols[starts[alone]]
        self.check = np.concatenate((self.check, parents[alone].astype(np.int32), np.zeros(alphabet, np.int32)))

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The place of each state's child by the symbol beside it, or 0."""
        places = self.base[states] + symbols
        return np.where((self.check[places] == states) & (states > 0), places, 0)


class PhraseTrie:
    """Frequent words, numbered from 1, and which of them frequently follow which.

    A step from word to word goes through two double arrays, by the upper and the lower digits
    of the second word's number; small alphabets leave few places empty. An incomplete trie may
    lack frequent phrases.
    """

    DIGITS = 9

    def __init__(self, first: pa.Array, second: pa.Array, complete: bool = True):
        self.complete = complete
        words = pc.unique(pa.concat_arrays([first, second]).drop_null())
        paired = pc.is_valid(second)
        a, b = (pc.index_in(x.filter(paired), words).to_numpy(zero_copy_only=False).astype(np.int64) + 1 for x in (first, second))
        self.words = pa.concat_arrays([pa.array([b""], pa.binary()), words.cast(pa.binary())])
        upper = len(self.words) // (1 << self.DIGITS) + 1
        pairs = np.unique(a * upper + (b >> self.DIGITS))
        self.upper = DoubleArray(pairs // upper, pairs % upper, len(self.words), upper)
        middle = self.upper.step(a, b >> self.DIGITS)
        self.lower = DoubleArray(middle, b & ((1 << self.DIGITS) - 1), len(self.upper.check), 1 << self.DIGITS)

    @cached_property
    def number(self) -> dict[bytes, int]:
        """Made in each worker, as it takes more room than the words."""
        return dict(zip(self.words[1:].to_pylist(), count(1)))

    def follow(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Whether each word is frequently followed by the one at the same place."""
        return self.lower.step(self.upper.step(states, words >> self.DIGITS), words & ((1 << self.DIGITS) - 1)) > 0


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    """Language and text of each row."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_IN):
            part = batch.slice(at, TEXTS_IN)
            yield from zip(part.column(0).to_pylist(), part.column(1).to_pylist())
    pa.default_memory_pool().release_unused()


def _words_of(text: str) -> Iterator[list[bytes]]:
    """The words of a text in blocks, with a mark between pieces."""
    data, at = text.encode().translate(_PLAIN), 0
    while at < len(data):
        end = data.find(b" ", at + BLOCK)
        end = len(data) if end < 0 else end
        yield data[at:end].replace(_MARK, b" " + _MARK + b" ").split()
        at = end


def _rows(lang: str, phrases: pa.Array, times) -> Iterator[pa.RecordBatch]:
    columns = [pa.array([lang], pa.string()).take(pa.array(np.zeros(len(phrases), np.int32))), phrases.cast(pa.string()), pa.array(times, pa.int64())]
    rows = pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "times"])
    yield from (rows.slice(at, ROWS_OUT) for at in range(0, len(phrases), ROWS_OUT))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: defaultdict[str, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            del counts[_MARK]
            yield from _rows(lang, pa.array(counts.keys(), pa.binary()), list(counts.values()))
        held.clear()

    for lang, text in _texts(batches):
        for words in _words_of(text):
            held[lang].update(words)
            if sum(map(len, held.values())) > HELD_WORDS:
                yield from counted()
    yield from counted()


class _Places:
    """The word numbers of texts in one language, waiting to be counted."""

    def __init__(self, trie: PhraseTrie):
        self.trie, self.numbers, self.size = trie, [], 0
        self.further: dict[bytes, int] = {}  # words that an incomplete trie lacks

    def add(self, words: list[bytes]) -> None:
        known = self.trie.number
        if self.trie.complete:
            numbers = map(known.get, words, repeat(0))
        else:
            first = len(self.trie.words)
            numbers = (0 if word == _MARK else known.get(word) or self.further.setdefault(word, first + len(self.further)) for word in words)
        self.numbers.append(np.fromiter(numbers, np.int32, len(words)))
        self.size += len(words)

    def end_text(self) -> None:
        self.numbers.append(np.zeros(1, np.int32))

    def counted(self, size: int) -> tuple[pa.Array, np.ndarray]:
        """Phrases of ``size`` words that may be frequent, and how often each was met."""
        numbers, trie = np.concatenate([*self.numbers, np.zeros(size, np.int32)]), self.trie
        a, b = numbers[:-1], numbers[1:]
        follows = (a > 0) & (b > 0)
        if size == 2:
            place = np.flatnonzero(follows)
        else:
            if trie.complete:
                follows[follows] = trie.follow(a[follows], b[follows])
            place = np.flatnonzero(follows[:-1] & follows[1:])
        code = np.zeros(len(place), np.int64)
        for k in range(size):  # three numbers of 21 bits at most
            code = (code << 21) | numbers[place + k]
        code, times = np.unique(code, return_counts=True)
        words = pa.concat_arrays([trie.words, pa.array(self.further, pa.binary())])
        parts = [words.take(pa.array((code >> (21 * k)) & ((1 << 21) - 1))) for k in reversed(range(size))]
        return pc.binary_join_element_wise(*parts, b" "), times


def _phrase_counts(batches: Iterator[pa.RecordBatch], tries: defaultdict[str, PhraseTrie], size: int) -> Iterator[pa.RecordBatch]:
    held: dict[str, _Places] = {}
    for lang, text in _texts(batches):
        places = held.get(lang) or held.setdefault(lang, _Places(tries[lang]))
        for words in _words_of(text):
            places.add(words)
        places.end_text()
        if len(places.further) > HELD_WORDS or sum(p.size for p in held.values()) > HELD_PLACES:
            for name in list(held):
                yield from _rows(name, *held.pop(name).counted(size))
    for name, places in held.items():
        yield from _rows(name, *places.counted(size))


COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\n\x0B\f\r]')) AS piece FROM documents)
),
phrases AS (
    SELECT lang, size, array_to_string(words[head : head + size - 1], ' ') AS phrase, count(*) AS times
    FROM (SELECT lang, words, size, unnest(range(1, len(words) - size + 2)) AS head FROM pieces, (VALUES (1), (2), (3)) AS sizes(size))
    GROUP BY ALL
),
sizes AS (SELECT lang, sum(times) AS n FROM phrases WHERE size = 1 GROUP BY lang),
candidates AS (
    SELECT p.lang, p.phrase, p.times AS a, p.size, string_split(p.phrase, ' ') AS words FROM phrases AS p
    WHERE p.size > 1 AND p.times >= 10 AND NOT EXISTS (
        SELECT 1 FROM phrases AS q
        WHERE q.size = 3 AND p.size = 2 AND q.times >= 10 AND q.lang = p.lang AND contains(' ' || q.phrase || ' ', ' ' || p.phrase || ' ') AND 100 * q.times >= 50 * p.times)
),
cuts AS (
    SELECT c.lang, c.phrase, c.a, f.times AS l, r.times AS r, (1000000::HUGEINT * c.a * c.a) // (f.times::HUGEINT * r.times) AS score,
           row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY (1000000::HUGEINT * c.a * c.a) // (f.times::HUGEINT * r.times), k) AS place
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) AS c
    JOIN phrases AS f ON f.lang = c.lang AND f.phrase = array_to_string(c.words[1 : k], ' ')
    JOIN phrases AS r ON r.lang = c.lang AND r.phrase = array_to_string(c.words[k + 1 : c.size], ' ')
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank FROM cuts WHERE place = 1
)
SELECT lang, rank, phrase, a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n::BIGINT AS n, score::BIGINT AS score
FROM ranked JOIN sizes USING (lang) WHERE rank <= 2000
"""
