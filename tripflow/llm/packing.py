"""Pack documents into as few fixed-length sequences as possible.

The plan only needs to know how many pieces there are of each length, at most one number for
each length up to the capacity. Large pieces are dealt to equal groups by length and rounded
up to the longest of their group (linear grouping), which leaves a few sizes. For these, the
fullest configurations are chosen one after another. Real pieces then take the places of the
rounded ones, and small pieces fill the gaps by best fit, largest first.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.frames import keyed_texts, stored, with_fields
from tripflow.llm.tokens import encoder

CAPACITY = 2048
END_ID = 0
#: Pieces over this share of the capacity are large.
LARGE = 1 / 6
GROUPS = 48


class Slots(NamedTuple):
    """Places for `count` pieces of one length, ranked from `rank`; sequence ids go up by one."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


def packed(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, id_column: str = "doc_id", text_column: str = "text", end_id: int = END_ID
) -> DataFrame:
    """One row for each piece: id, piece, start, length, ids_crc32, sequence_id and offset.

    Every text ends with ``end_id``, so NULL and empty texts are pieces of one token. Only texts
    over the capacity are cut; their first piece takes the remainder. Each row of ``docs`` is
    packed, repeated ones too.
    """
    texts = keyed_texts(docs, id_column, text_column)
    fields = with_fields(texts.schema.fields[:1], "piece int, start long, length int, ids_crc32 long, block int, rank long")
    pieces = stored(texts.mapInArrow(lambda batches: _pieces(batches, tokenizer_path, capacity, end_id), fields), "pieces")
    counts = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    # At most one row for each length up to the capacity.
    totals = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = plan(totals, capacity)
    ranked = pieces.join(bases, ["length", "block"]).withColumn("rank", F.col("rank") + F.col("base")).drop("block", "base")
    ranked = ranked.select("id", "piece", "start", "length", "ids_crc32", "rank")
    return ranked.mapInArrow(lambda batches: _placed(batches, slots), with_fields(fields.fields[:5], "sequence_id long, offset long"))


def plan(totals: dict[int, int], capacity: int) -> list[Slots]:
    """Places for all pieces, given how many there are of each length."""
    used: dict[int, int] = defaultdict(int)
    slots: list[Slots] = []
    #: Runs of sequences that are equally full: room left -> (first sequence, how many).
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sequences = 0

    def put(length: int, count: int, sequence: int, offset: int) -> None:
        slots.append(Slots(length, used[length], count, sequence, offset))
        used[length] += count

    large = {length: n for length, n in totals.items() if length > capacity * LARGE}
    groups = _equal_groups(large, GROUPS)
    sizes = [group[0][0] for group in groups]
    left = [sum(n for _, n in group) for group in groups]
    while any(left):
        configuration = _fullest(sizes, left, capacity)
        times = min(left[k] // n for k, n in configuration.items())
        # Real pieces for each place, as runs over the sequences of this configuration.
        runs = {(0, times): 0}
        for k, n in configuration.items():
            left[k] -= n * times
            for _ in range(n):
                runs = _filled(runs, groups[k], lambda length, count, first, offset: put(length, count, sequences + first, offset))
        for (first, count), full in runs.items():
            room[capacity - full].append((sequences + first, count))
        sequences += times

    for length in sorted(totals.keys() - large.keys(), reverse=True):
        n = totals[length]
        while n:
            best = min((r for r in room if r >= length and room[r]), default=None)
            if best is None:
                per = capacity // length
                times = -(-n // per)
                room[capacity].append((sequences, times))
                sequences += times
                continue
            first, count = room[best].pop()
            taken = min(n, count)
            put(length, taken, first, capacity - best)
            room[best - length].append((first, taken))
            if count > taken:
                room[best].append((first + taken, count - taken))
            if not room[best]:
                del room[best]
            n -= taken
    return slots


def _equal_groups(counts: dict[int, int], groups: int) -> list[list[list[int]]]:
    """Lengths with their counts, longest first, in groups of nearly equal size."""
    total, done, found = sum(counts.values()), 0, []
    size = max(1, -(-total // groups))
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            if done % size == 0:
                found.append([])
            taken = min(n, size - done % size)
            found[-1].append([length, taken])
            done, n = done + taken, n - taken
    return found


def _fullest(sizes: list[int], left: list[int], capacity: int) -> dict[int, int]:
    """The configuration with the largest size left that fills a sequence best."""
    largest = next(k for k, n in enumerate(left) if n)
    reached: dict[int, dict[int, int]] = {sizes[largest]: {largest: 1}}
    for k in range(largest, len(sizes)):
        for full, chosen in list(reached.items()):
            n = chosen.get(k, 0)
            while n < left[k] and (full := full + sizes[k]) <= capacity:
                n += 1
                if full not in reached:
                    reached[full] = {**chosen, k: n}
    return reached[max(reached)]


def _filled(runs: dict[tuple[int, int], int], group: list[list[int]], put) -> dict[tuple[int, int], int]:
    """Give each sequence of some runs one piece of a group, and split runs where the length changes."""
    after = {}
    for (first, count), full in runs.items():
        while count:
            length, n = group[0]
            taken = min(n, count)
            put(length, taken, first, full)
            after[first, taken] = full + length
            first, count = first + taken, count - taken
            group[0][1] -= taken
            if not group[0][1]:
                group.pop(0)
    return after


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """Pieces with their rank among those of the same length in this partition."""
    tokens, end = encoder(path), np.array([end_id], "<u4").tobytes()
    block, ranks = TaskContext.get().partitionId(), defaultdict(int)
    names = ["id", "piece", "start", "length", "ids_crc32", "block", "rank"]
    for batch in batches:
        rows = []
        for row, text in enumerate(batch.column(2).to_pylist()):
            ids = tokens.encode(text) + end
            n = len(ids) // 4
            start, stop = 0, n % capacity or min(n, capacity)
            piece = 0
            while start < n:
                length = stop - start
                rows.append((row, piece, start, length, zlib.crc32(ids[4 * start : 4 * stop]), block, ranks[length]))
                ranks[length] += 1
                piece, start, stop = piece + 1, stop, stop + capacity
        if rows:
            owner, piece, start, length, crc, blocks, rank = zip(*rows)
            columns = [batch.column(0).take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int32())]
            columns += [pa.array(crc, pa.int64()), pa.array(blocks, pa.int32()), pa.array(rank, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=names)


def _placed(batches: Iterator[pa.RecordBatch], slots: list[Slots]) -> Iterator[pa.RecordBatch]:
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    key = (table[:, 0] << 48) + table[:, 1]
    for batch in batches:
        length, rank = batch.column(3).to_numpy().astype(np.int64), batch.column(5).to_numpy()
        slot = table[np.searchsorted(key, (length << 48) + rank, side="right") - 1]
        columns = [*batch.columns[:5], pa.array(slot[:, 3] + rank - slot[:, 1]), pa.array(slot[:, 4])]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:5], "sequence_id", "offset"])
