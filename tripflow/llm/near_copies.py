"""Groups of texts whose word shingles overlap by a given share.

MinHash with tensored banding: a text gets two small collections of band hashes, `left` and
`right`, and its table keys are all pairs of one of each. GROUPS x GROUPS keys so need only
2 x GROUPS bands. A pair is only formed where both halves occur in another text as well.

Texts with equal shingle sets are one class from the start. Under each key, every class is
compared with the most central one, whose bands are the most common: in a family of copies
that is the text they come from. Then every pair of classes in different groups that could
still be alike is compared as well; the rarest shingles of the classes find these pairs.
All links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.anchors import _mixed
from tripflow.llm.frames import free_name, keyed_texts, same_text, squeezed, stored, unsqueezed, with_fields
from tripflow.llm.graph import components
from tripflow.llm.shingles import shingle_set

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Bands in each half and minimum hashes in a band. A pair at 85 % shares a key with a
#: probability over 0.9999, one at 80 % over 0.9996.
GROUPS = 12
ROWS = 3
#: Shingles hashed at once, which bounds the memory for a long text.
_BLOCK = 4096
#: Slots in which shingles are counted to tell rare ones.
_SLOTS = 1 << 20
_SEEDS = np.random.default_rng(20240131).integers(1, 2**63, (2, 2 * GROUPS * ROWS), dtype=np.uint64)


def near_copy_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Columns id, text_hash, n_shingles and component_id (the group's smallest id) for each row.

    Texts without words are linked with nothing and keep their own id. Rows that repeat an id
    stay separate rows of one group if their texts are alike.
    """
    texts = keyed_texts(docs, id_column, text_column)
    keys = texts.schema.fields[:2]
    prints = texts.mapInArrow(lambda batches: _prints(batches, words), with_fields(keys, "n_shingles long, class binary, bands array<long>"))
    prints = stored(prints, "near-copy-prints")
    classes = (
        prints.where("n_shingles > 0")
        .groupBy("class")
        .agg(F.first("n_shingles").alias("size"), F.first("bands").alias("bands"), F.min(F.struct("id", "text_hash")).alias("example"))
    )
    members = stored(_members(classes), "near-copy-members")
    central = members.groupBy("key").agg(F.max(F.struct("centre", "class")).alias("pivot"))
    pairs = members.join(central, "key").select(F.col("class").alias("a"), F.col("pivot.class").alias("b")).where("a != b").distinct()
    involved = members.select("class").distinct().join(classes.select("class", "example.*"), "class")
    examples = stored(involved.join(texts, same_text(involved, texts)).select("class", squeezed(texts["text"]).alias("packed")), "near-copy-texts")

    compared = stored(_compared(pairs, examples, words), "near-copy-links")
    links = compared.where(_alike("both_ab", "size_a", "size_b", percent)).select("a", "b")
    groups = stored(components(links), "near-copy-groups")
    late = stored(_compared(_left_open(examples, groups, words, percent), examples, words), "near-copy-links")
    late = late.where(_alike("both_ab", "size_a", "size_b", percent)).select("a", "b")
    if not late.isEmpty():
        groups = components(links.union(late))
    least = (
        classes.select("class", "example.id")
        .join(groups.withColumnRenamed("node", "class"), "class", "left")
        .withColumn("component", F.coalesce("component", "class"))
    )
    named = least.groupBy("component").agg(F.min("id").alias("component_id")).join(least, "component").select("class", "component_id")
    joined = prints.join(named, "class", "left")
    own = F.when(joined["n_shingles"] > 0, joined["component_id"]).otherwise(joined["id"])
    return joined.select("id", "text_hash", "n_shingles", own.alias("component_id"))


def without_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Of rows that repeat this id, one with the least text hash stays; texts without words all stay.
    """
    groups = near_copy_groups(docs, id_column, text_column, words, percent)
    keep = groups.where("n_shingles > 0").groupBy("component_id").agg(F.min(F.struct("id", "text_hash")).alias("kept")).select("kept.*")
    keep = keep.union(groups.where("n_shingles = 0").select("id", "text_hash").distinct())
    key = free_name(docs, "text_key")
    keyed = docs.withColumn(key, F.xxhash64(F.coalesce(docs[text_column], F.lit(""))))
    kept = keyed.join(keep, keyed[id_column].eqNullSafe(keep["id"]) & (keyed[key] == keep["text_hash"]), "left_semi")
    return kept.dropDuplicates([id_column, key]).select(*docs.columns)


def _prints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, classes, bands = [], [], []
        for text in batch.column(2).cast(pa.binary()):
            shingles = shingle_set(text.as_buffer(), words)
            sizes.append(len(shingles))
            classes.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            bands.append(band_hashes(shingles).view(np.int64))
        columns = [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "text_hash", "n_shingles", "class", "bands"])


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """2 x GROUPS hashes, each of ROWS minimum hashes of the set; the first half is `left`."""
    if not len(shingles):
        return np.zeros(0, np.uint64)
    least = np.full(_SEEDS.shape[1], np.iinfo(np.uint64).max)
    flip, odd = _SEEDS[0], _SEEDS[1] | np.uint64(1)
    for at in range(0, len(shingles), _BLOCK):
        np.minimum(least, ((shingles[at : at + _BLOCK, None] ^ flip) * odd).min(axis=0), out=least)
    rows = least.reshape(2 * GROUPS, ROWS)
    band = rows[:, 0]
    for k in range(1, ROWS):
        band = _mixed(band * _SEEDS[1, 0] + rows[:, k])
    return band


def _members(classes: DataFrame) -> DataFrame:
    """Classes under the keys that they share with others, with how common their bands are."""
    bands = classes.select("class", "size", F.posexplode("bands").alias("slot", "band"))
    common = bands.groupBy("slot", "band").agg(F.count("*").alias("times")).where("times > 1")
    halves = (
        bands.join(common, ["slot", "band"])
        .groupBy("class")
        .agg(F.first("size").alias("size"), F.sum("times").alias("centre"), F.collect_list(F.struct("slot", "band")).alias("halves"))
    )
    left = F.filter("halves", lambda h: h["slot"] < GROUPS)
    right = F.filter("halves", lambda h: h["slot"] >= GROUPS)
    sides = halves.select("class", "size", "centre", left.alias("left"), right.alias("right")).where("size(left) > 0 and size(right) > 0")
    keyed = sides.select("class", "size", "centre", "right", F.explode("left").alias("l")).select(
        "class", "size", "centre", "l", F.explode("right").alias("r")
    )
    keyed = keyed.select("class", "size", "centre", F.xxhash64("l.slot", "l.band", "r.slot", "r.band").alias("key"))
    return keyed.join(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "key")


def _alike(both: str, size: str, other: str, percent: int) -> Column:
    return F.expr(f"100 * {both} >= {percent} * ({size} + {other} - {both})")


def _left_open(examples: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """All pairs of classes in different groups that can still be alike, by an exact prefix filter.

    With the shingles of each set in one common order, rare ones first, two sets that are alike
    share one of their first few. What follows the first that they share bounds the overlap.
    Most classes under a shingle are of one group, so only the others are joined with all.
    """
    times = _shingle_counts(examples, words)
    first = examples.mapInArrow(
        lambda batches: _rarest(batches, words, percent, times), "class binary, size long, shingles array<long>"
    )
    first = first.join(groups.withColumnRenamed("node", "class"), "class", "left")
    first = first.select("class", "size", F.coalesce("component", "class").alias("component"), F.posexplode("shingles").alias("place", "shingle"))
    first = stored(first.withColumn("rest", F.col("size") - F.col("place")).drop("place"), "near-copy-shingles")
    main = (
        first.groupBy("shingle", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("shingle")
        .agg(F.max(F.struct("n", "component")).alias("most"), F.count("*").alias("groups"))
        .where("groups > 1")
        .select("shingle", F.col("most.component").alias("main"))
    )
    shared = first.join(main, "shingle")
    others = shared.where("component != main").select("shingle", *(F.col(c).alias(f"{c}_x") for c in ("class", "size", "component", "rest")))
    apart = (F.col("component") != F.col("component_x")) & _alike("least(rest, rest_x)", "size", "size_x", percent)
    found = shared.join(others, (shared["shingle"] == others["shingle"]) & apart)
    return found.select(F.least("class", "class_x").alias("a"), F.greatest("class", "class_x").alias("b")).distinct()


def _shingle_counts(examples: DataFrame, words: int) -> np.ndarray:
    """How often shingles of each of _SLOTS slots occur: a bounded measure of how rare they are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(_SLOTS, np.int64)
        for batch in batches:
            for packed in batch.column(1):
                np.add.at(times, _slots(shingle_set(unsqueezed(packed.as_py()), words)), 1)
        slots = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(times[slots])], names=["slot", "times"])

    found = examples.mapInArrow(count, "slot long, times long").groupBy("slot").agg(F.sum("times").alias("times")).toArrow()
    times = np.zeros(_SLOTS, np.int64)
    times[found["slot"].to_numpy()] = found["times"].to_numpy()
    return times


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(_SLOTS)).astype(np.int64)


def _rarest(batches: Iterator[pa.RecordBatch], words: int, percent: int, times: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The first shingles of each set, one more than a set that is alike may lack."""
    for batch in batches:
        sizes, found = [], []
        for packed in batch.column(1):
            shingles = shingle_set(unsqueezed(packed.as_py()), words)
            most = len(shingles) * (100 - percent) // 100 + 1
            sizes.append(len(shingles))
            found.append(shingles[np.argsort(times[_slots(shingles)], kind="stable")[:most]].view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int64()))], names=["class", "size", "shingles"])


def _compared(pairs: DataFrame, examples: DataFrame, words: int) -> DataFrame:
    """Pairs with their set sizes and the size of the intersection."""
    left = pairs.join(examples.select(F.col("class").alias("a"), F.col("packed").alias("packed_a")), "a")
    both = left.join(examples.select(F.col("class").alias("b"), F.col("packed").alias("packed_b")), "b")
    return both.select("a", "b", "packed_a", "packed_b").mapInArrow(
        lambda batches: _counts(batches, words), "a binary, b binary, size_a long, size_b long, both_ab long"
    )


def _counts(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=256)
    def shingles(packed: bytes) -> np.ndarray:
        return shingle_set(unsqueezed(packed), words)

    for batch in batches:
        sizes, others, shared = [], [], []
        for a, b in zip(batch.column(2), batch.column(3)):
            x, y = shingles(a.as_py()), shingles(b.as_py())
            sizes.append(len(x))
            others.append(len(y))
            shared.append(len(np.intersect1d(x, y, assume_unique=True)))
        columns = [batch.column(0), batch.column(1), *(pa.array(v, pa.int64()) for v in (sizes, others, shared))]
        yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "size_a", "size_b", "both_ab"])
