"""Token counts without token ids.

A text is a bag of pre-tokens that the tokenizer never merges across. Pieces are counted once
for each distinct pre-token of the corpus, and a text's count is the sum over its bag. The
most frequent pre-tokens, a bounded number, are looked up where the text is; the others
meet their counts in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import keyed_texts, stored, with_fields
from tripflow.llm.tokens import cut_chunks, encoder

#: The frequent pre-tokens that every task gets, and their longest: at most about 10 MB.
FREQUENT = 200_000
FREQUENT_CHARS = 24
#: Distinct pre-tokens that a task holds before it hands on their frequencies.
HELD = 400_000


def token_counts(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns id, text_hash, n_bytes and n_tokens, without begin, end or padding tokens.

    NULL and empty texts have none. Rows that repeat an id and its text give one row.
    """
    texts = keyed_texts(docs, id_column, text_column)
    keys = texts.schema.fields[:2]
    bag = texts.select("text").mapInArrow(lambda batches: _frequencies(batches, tokenizer_path), "piece string, times long")
    pieces = bag.groupBy("piece").agg(F.sum("times").alias("times"))
    counted = stored(pieces.mapInArrow(lambda batches: _counted(batches, tokenizer_path), "piece string, times long, n long"), "pre-tokens")

    common = counted.where(F.char_length("piece") <= FREQUENT_CHARS).orderBy(F.desc("times"), "piece").limit(FREQUENT).select("piece", "n")
    known = docs.sparkSession.sparkContext.broadcast({row.piece: row.n for row in common.toLocalIterator()})
    schema = with_fields(keys, "n_bytes long, piece string, times long, n long")
    split = texts.mapInArrow(lambda batches: _looked_up(batches, tokenizer_path, known), schema)
    rare = split.where("piece is not null").select("id", "text_hash", "piece", "times").join(counted.select("piece", "n"), "piece")
    rare = rare.select("id", "text_hash", F.lit(None).cast("long").alias("n_bytes"), (F.col("times") * F.col("n")).alias("n"))
    sums = split.where("piece is null").select("id", "text_hash", "n_bytes", "n").union(rare)
    rows = F.count("n_bytes")
    return sums.groupBy("id", "text_hash").agg(F.first("n_bytes", ignorenulls=True).alias("n_bytes"), (F.sum("n") / rows).cast("long").alias("n_tokens"))


def pre_tokens(text: str, special: tuple[str, ...]) -> list[str]:
    first, *rest = cut_chunks(text, special)
    return [first, *(" " + chunk for chunk in rest)] if first else [" " + chunk for chunk in rest]


def _frequencies(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    special, held = encoder(path).special, Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            held.update(pre_tokens(text, special))
            if len(held) > HELD:
                yield _bag(held)
                held = Counter()
    if held:
        yield _bag(held)


def _bag(held: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["piece", "times"])


def _counted(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    tokens = encoder(path)
    for batch in batches:
        n = pa.array((tokens.count(piece) for piece in batch.column(0).to_pylist()), pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns, n], names=["piece", "times", "n"])


def _looked_up(batches: Iterator[pa.RecordBatch], path: str, known) -> Iterator[pa.RecordBatch]:
    """For each text a row with the sum over frequent pre-tokens, and a row for each other one."""
    special, find = encoder(path).special, known.value.get
    names = ["id", "text_hash", "n_bytes", "piece", "times", "n"]
    for batch in batches:
        size, owner, piece, times, n = pc.binary_length(batch.column(2)).to_pylist(), [], [], [], []
        n_bytes = []
        for row, text in enumerate(batch.column(2).to_pylist()):
            found = pre_tokens(text, special)
            counts = list(map(find, found))
            rare = Counter(p for p, c in zip(found, counts) if c is None) if None in counts else {}
            owner += [row] * (len(rare) + 1)
            n_bytes += [size[row], *[None] * len(rare)]
            piece += [None, *rare.keys()]
            times += [None, *rare.values()]
            n += [sum(filter(None, counts)), *[None] * len(rare)]
        where = pa.array(owner, pa.int64())
        numbers = [pa.array(x, pa.int64()) for x in (n_bytes, times, n)]
        columns = [batch.column(0).take(where), batch.column(1).take(where), numbers[0], pa.array(piece, pa.string()), *numbers[1:]]
        yield pa.RecordBatch.from_arrays(columns, names=names)
