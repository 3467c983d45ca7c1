"""Exact removal of long strings that occur more than once in a corpus.

Every string of `length` bytes that starts at two places, in one text or in two, is a
repeat, and each byte that some repeat covers is removed.

The search is a merge sort of suffixes, thinned out so that it scales:

1. Each text is cut into stretches of window starts with the same anchor (`anchors`). Equal
   windows have equal anchors, so only stretches whose anchor text occurs again matter.
2. Stretches that are equal as a whole are counted by hash, with partial sums before the
   shuffle; thousands of copies of a text end there, and one example goes on.
3. For stretches that only resemble others, the suffixes from their anchors are sorted in
   each task, sent as front-coded runs, and merged by a loser tree that yields the common
   prefixes of neighbours. Two windows that start `d` bytes before their anchors are equal if
   those `d` bytes are equal and the suffixes share the other `length - d`.
4. Where very many different stretches have one anchor, as around a common footer, no single
   task could hold them. They are cut into shorter ones first. The windows of a shorter
   stretch share more text than the anchor, and only stretches with equal shared text meet:
   those inside the footer turn out equal as a whole, those outside are alone, and only those
   across its edges are cut again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tripflow.llm.anchors import _mixed, anchor_runs, gram_hashes
from tripflow.llm.frames import free_name, keyed_texts, same_text, shuffle_partitions, squeezed, stored, unsqueezed, with_fields
from tripflow.llm.runs import front_coded, merge_runs

LENGTH = 400
#: Texts whose suffixes are sorted as one run, which bounds the memory of a task.
RUN_TEXTS = 2048
#: Different stretches with the same shared text that are merged; more are cut into shorter ones.
CROWD = 512
#: Into how many parts a stretch of a crowd is cut at a time, at most.
CUTS = 8
#: Stretches merged at once, about, which bounds the memory of a task.
PART_STRETCHES = 4096
_STEP = np.uint64(0x9E3779B97F4A7C15)


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """Columns id, text_hash and spans (start and end in bytes) of texts with repeats.

    Spans may overlap and come in no order. NULL and empty texts have none. Rows that repeat
    an id and its text are repeats of each other.
    """
    texts = keyed_texts(docs, id_column, text_column).where(F.octet_length("text") >= length)
    packed = texts.select("id", "text_hash", squeezed("text").alias("packed"))
    keys = texts.schema.fields[:2]
    stretch = with_fields(keys, "first int, last int, place int, gram long, whole long")
    marks = _marked(texts.mapInArrow(lambda batches: _stretches(batches, length), stretch))
    marks = _with_pieces_of_crowds(marks, packed, length, stretch)

    parts = max(shuffle_partitions(docs), marks.where("open").count() // PART_STRETCHES)
    runs = _with_texts(marks.where("open"), packed).mapInArrow(
        lambda batches: _sorted_runs(batches, length, parts),
        with_fields(keys, "part int, run long, rank int, first int, last int, place int, shared int, rest binary, left binary"),
    )
    partial = (
        runs.repartition(shuffle_partitions(docs), "part")
        .sortWithinPartitions("part", "run", "rank")
        .mapInArrow(lambda batches: _merged_spans(batches, length), with_fields(keys, "start int, end int"))
    )
    whole = marks.where("repeated").select("id", "text_hash", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    return whole.unionByName(partial).groupBy("id", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _marked(stretches: DataFrame) -> DataFrame:
    """Stretches that are repeated as a whole, and one of each kind that may share windows with others.

    The latter are open, or crowded where more than CROWD kinds have one ``gram``.
    """
    own = F.xxhash64("id", "text_hash", "first")
    kinds = stretches.groupBy("gram", "whole").agg(F.count("*").alias("times"), F.min(own).alias("example"))
    grams = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.sum("times").alias("total")).where("total > 1")
    shared = kinds.join(grams, "gram")
    marks = (
        stretches.join(shared, ["gram", "whole"])
        .withColumn("repeated", F.col("times") > 1)
        .withColumn("open", (F.col("kinds") > 1) & (F.col("example") == own))
        .where("repeated or open")
        .withColumn("crowded", F.col("open") & (F.col("kinds") > CROWD))
        .withColumn("open", F.col("open") & ~F.col("crowded"))
        .select("id", "text_hash", "first", "last", "place", "gram", "repeated", "open", "crowded")
    )
    return stored(marks, "repeat-marks")


def _with_pieces_of_crowds(marks: DataFrame, packed: DataFrame, length: int, stretch: StructType) -> DataFrame:
    """``marks``, and those of the pieces of crowded stretches, which are cut until none is crowded.

    That ends with pieces of one window at the latest: they are equal if what they share is.
    """
    width = 1
    while width * CUTS < length:
        width *= CUTS
    crowded, near = marks.where("crowded"), None
    while crowded.take(1):
        near = near or stored(_with_texts(crowded, packed).drop("places"), "crowded-texts")
        pieces = _with_texts(crowded, near).mapInArrow(lambda batches, width=width: _pieces(batches, length, width), stretch)
        found = _marked(stored(pieces, "stretch-pieces"))
        marks, crowded, width = marks.unionByName(found), found.where("crowded"), width // CUTS
    return marks


def _with_texts(marks: DataFrame, packed: DataFrame) -> DataFrame:
    places = marks.groupBy("id", "text_hash").agg(F.collect_set(F.struct("first", "last", "place", "gram")).alias("places"))
    return places.join(packed, same_text(places, packed)).select(places["id"], places["text_hash"], "places", packed["packed"])


def cut_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH, whole_characters: bool = False
) -> DataFrame:
    """``docs`` with a column ``cut``: the bytes kept, and how many bytes and runs were removed.

    With ``whole_characters``, what is left of characters that a cut went through goes as well,
    so that the bytes kept are text.

    All columns of ``docs`` but the text come back. A column of that name already there
    stays, and the new one gets underscores before its name.
    """
    spans = repeated_spans(docs, id_column, text_column, length)
    text = F.coalesce(docs[text_column], F.lit(""))
    key, packed, cut = (free_name(docs, name) for name in ("text_key", "packed_text", "cut"))
    rest = [c for c in docs.columns if c != text_column]
    wide = docs.select(*rest, F.xxhash64(text).alias(key), squeezed(text).alias(packed))
    joined = wide.join(spans, wide[id_column].eqNullSafe(spans["id"]) & (wide[key] == spans["text_hash"]), "left")
    return joined.select(*(wide[c] for c in rest), _without(whole_characters)(wide[packed], spans["spans"]).alias(cut))


def _without(whole_characters: bool):
    """A function of packed texts and their spans: what is left without the spans."""

    @pandas_udf(StructType([StructField("kept", BinaryType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())]))
    def without(packed, spans):
        import pandas as pd

        rows = []
        for data, found in zip(packed, spans):
            text, at, parts, removed = unsqueezed(data), 0, [], 0
            merged = merged_spans([(s["start"], s["end"]) for s in found] if found is not None else [])
            for start, end in merged:
                parts.append(text[at:start])
                removed += end - start
                at = end
            kept = b"".join([*parts, text[at:]])
            rows.append((kept.decode(errors="ignore").encode() if whole_characters else kept, removed, len(merged)))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    return without


def merged_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    names = ["id", "text_hash", "first", "last", "place", "gram", "whole"]
    for batch in batches:
        owners, found, wholes = [], [], []
        for row, text in enumerate(batch.column(2).cast(pa.binary())):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            runs = anchor_runs(data, length)
            view = memoryview(data)
            wholes += [xxhash.xxh3_64_intdigest(view[a : b + length]) for a, b in zip(runs.first.tolist(), runs.last.tolist())]
            owners.append(np.full(len(runs.first), row))
            found.append(runs)
        if not wholes:
            continue
        owner = pa.array(np.concatenate(owners))
        first, last, place, gram = (np.concatenate(x) for x in zip(*found))
        columns = [batch.column(0).take(owner), batch.column(1).take(owner)]
        columns += [pa.array(x.astype(np.int32)) for x in (first, last, place)]
        columns += [pa.array(gram.view(np.int64)), pa.array(np.array(wholes, np.uint64).view(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, names=names)


def _pieces(batches: Iterator[pa.RecordBatch], length: int, width: int) -> Iterator[pa.RecordBatch]:
    """Stretches cut where the distance of a window from its anchor is a multiple of ``width``.

    ``gram`` becomes a hash of the text that all windows at these distances have in common.
    """
    names = ["id", "text_hash", "first", "last", "place", "gram", "whole"]
    for batch in (b.slice(k, RUN_TEXTS) for b in batches for k in range(0, b.num_rows, RUN_TEXTS)):
        pieces = []
        for row, (places, packed) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3))):
            text = memoryview(unsqueezed(packed.as_py()))
            for p in places:
                first, last, place = p["first"], p["last"], p["place"]
                for near in range((place - last) // width * width, place - first + 1, width):
                    start, end = place - near - width + 1, place - near
                    gram = xxhash.xxh3_64_intdigest(text[end : start + length], (p["gram"] + near) % 2**64)
                    start, end = max(first, start), min(last, end)
                    pieces.append((row, start, end, place, gram, xxhash.xxh3_64_intdigest(text[start : end + length])))
        row, first, last, place, gram, whole = zip(*pieces)
        columns = [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row))]
        columns += [pa.array(x, pa.int32()) for x in (first, last, place)]
        columns += [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (gram, whole)]
        yield pa.RecordBatch.from_arrays(columns, names=names)


def _sorted_runs(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    """One sorted run for each part and RUN_TEXTS texts; the bytes left of an anchor travel along."""
    names = ["id", "text_hash", "part", "run", "rank", "first", "last", "place", "shared", "rest", "left"]
    run = TaskContext.get().partitionId() << 32
    for batch in (b.slice(k, RUN_TEXTS) for b in batches for k in range(0, b.num_rows, RUN_TEXTS)):
        items = []
        for row, (places, packed) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
            text = unsqueezed(packed)
            for p in places:
                first, last, place = p["first"], p["last"], p["place"]
                items.append((p["gram"] % parts, text[place : last + length], row, first, last, place, text[first:place]))
        items.sort()
        coded = [x for _, part in groupby(items, key=lambda x: x[0]) for x in front_coded(item[1] for item in part)]
        part, _, row, first, last, place, left = zip(*items)
        owner = pa.array(row)
        columns = [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(part, pa.int32()), pa.array([run] * len(items), pa.int64())]
        columns += [pa.array(x, pa.int32()) for x in (range(len(items)), first, last, place, [shared for shared, _ in coded])]
        columns += [pa.array([rest for _, rest in coded], pa.binary()), pa.array(left, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=names)
        run += 1


def _merged_spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of repeats in each part; the rows come sorted by part, run and rank."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        part = batch.column(2).to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for begin, end in zip(edges, edges[1:]):
            if waiting and end > begin and waiting[-1].column(2)[0].as_py() != part[begin]:
                yield _spans_of_part(pa.Table.from_batches(waiting), length)
                waiting = []
            if end > begin:
                waiting.append(batch.slice(begin, end - begin))
    if waiting:
        yield _spans_of_part(pa.Table.from_batches(waiting), length)


def _spans_of_part(part: pa.Table, length: int) -> pa.RecordBatch:
    run = part["run"].to_numpy()
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(run)]
    coded = list(zip(part["shared"].to_pylist(), part["rest"].to_pylist()))
    merged = np.array([(shared, edges[k] + at) for shared, k, at in merge_runs([coded[a:b] for a, b in zip(edges, edges[1:])])])
    shared, order = merged[:, 0], merged[:, 1]
    place = part["place"].to_numpy()[order].astype(np.int64)
    nearest = place - part["last"].to_numpy()[order]
    lefts = part["left"].take(pa.array(order)).to_pylist()
    hits = repeated_windows(shared, lefts, nearest, length)
    edge = np.diff(np.pad(hits, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, near = np.nonzero(edge == 1)
    far = np.nonzero(edge == -1)[1] - 1
    owner = pa.array(order[row])
    columns = [part[c].take(owner).combine_chunks() for c in ("id", "text_hash")]
    columns += [pa.array(x.astype(np.int32)) for x in (place[row] - far, place[row] - near + length)]
    return pa.RecordBatch.from_arrays(columns, names=["id", "text_hash", "start", "end"])


def repeated_windows(shared: np.ndarray, lefts: list[bytes], nearest: np.ndarray, length: int) -> np.ndarray:
    """Which windows occur again, by item (in suffix order) and distance from its anchor.

    ``shared`` has the common prefix of each suffix with the one before it, ``lefts`` the
    bytes before each anchor, and ``nearest`` the least distance of a window of the item.
    """
    farthest = np.array([len(x) for x in lefts])
    widest = int(farthest.max(initial=0))
    before = np.zeros((len(lefts), widest), np.uint8)
    for row, left in enumerate(lefts):
        before[row, : len(left)] = np.frombuffer(left, np.uint8)[::-1]
    hits = np.zeros((len(lefts), widest + 1), bool)
    left_hash = np.zeros(len(lefts), np.uint64)
    for distance in range(widest + 1):
        if distance:
            left_hash = _mixed((left_hash + before[:, distance - 1] + np.uint64(1)) * _STEP)
        item = np.flatnonzero((nearest <= distance) & (distance <= farthest))
        suffix_class = np.cumsum(shared < length - distance).astype(np.uint64)[item]
        # The two terms are made differently, or a left byte and a class could swap places.
        key = left_hash[item] + suffix_class * _STEP
        order = np.argsort(key)
        again = np.flatnonzero(np.diff(key[order]) == 0)
        hits[item[order[again]], distance] = True
        hits[item[order[again + 1]], distance] = True
    return hits
