"""Token ids in files, stored as byte planes.

Ids are written in the order of the documents' ids. A chunk holds whole documents; its ids are
cut into blocks of BLOCK_IDS, and each block is transposed: first the low bytes of all
ids, then the next bytes, and so on, each plane compressed with zstandard. High planes are
nearly constant and take almost no room. Beside the planes, a chunk has its index: its place,
and each document's number of ids. Chunks are rows of Parquet files, so that Spark commits
only whole files whatever happens to an executor, on any storage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tripflow.llm.frames import keyed_texts, shuffle_partitions, with_fields
from tripflow.llm.tokens import encoder

BLOCK_IDS = 1 << 14
#: A chunk is closed once it holds so many ids.
CHUNK_IDS = 1 << 17
PLANES = 4
END_ID = 0


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = END_ID) -> None:
    """Encode all texts, add ``end_id`` to each, and write them below ``path``.

    NULL texts count as empty. Documents with the same id stand side by side in the order of
    their texts' hashes; a NULL id comes first.
    """
    texts = keyed_texts(docs, id_column, text_column)
    ordered = texts.repartitionByRange(shuffle_partitions(docs), "id", "text_hash").sortWithinPartitions("id", "text_hash")
    schema = with_fields([], "shard int, first long, n_ids long, sizes array<int>, planes array<binary>")
    schema = schema.add("ids", ArrayType(texts.schema["id"].dataType))
    ordered.mapInArrow(lambda batches: _chunks(batches, tokenizer_path, end_id, schema), schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Columns id, start (the ids of all documents before it) and tokens (little-endian unsigned 32-bit ids)."""
    chunks = spark.read.parquet(path)
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition that was written.
    starts = F.broadcast(shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    placed = chunks.join(starts, "shard").select("ids", "sizes", (F.col("base") + F.col("first")).alias("first"), "planes")
    id_field = [StructField("id", chunks.schema["ids"].dataType.elementType)]
    return placed.mapInArrow(_documents, with_fields(id_field, "start long, tokens binary"))


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of each block of ids."""
    packer = zstandard.ZstdCompressor(level=1)
    blocks = (ids[at : at + BLOCK_IDS] for at in range(0, len(ids), BLOCK_IDS))
    return [packer.compress(plane.tobytes()) for block in blocks for plane in block.astype("<u4").view(np.uint8).reshape(-1, PLANES).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    opener = zstandard.ZstdDecompressor()
    found = [np.frombuffer(opener.decompress(plane), np.uint8) for plane in planes]
    blocks = [np.stack(found[k : k + PLANES], axis=1).reshape(-1).view("<u4") for k in range(0, len(found), PLANES)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def _chunks(batches: Iterator[pa.RecordBatch], path: str, end_id: int, schema: StructType) -> Iterator[pa.RecordBatch]:
    tokens, end = encoder(path), np.array([end_id], "<u4").tobytes()
    shard, first, held, ids, total = TaskContext.get().partitionId(), 0, [], [], 0

    def closed() -> pa.RecordBatch:
        planes = to_planes(np.frombuffer(b"".join(held), "<u4"))
        columns = [pa.array([shard], pa.int32()), pa.array([first], pa.int64()), pa.array([total], pa.int64())]
        columns += [pa.array([[len(x) // 4 for x in held]], pa.list_(pa.int32())), pa.array([planes], pa.list_(pa.binary()))]
        return pa.RecordBatch.from_arrays([*columns, pa.array([ids], pa.list_(id_type))], names=schema.names)

    for batch in batches:
        id_type = batch.column(0).type
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            held.append(tokens.encode(text) + end)
            ids.append(doc)
            total += len(held[-1]) // 4
            if total >= CHUNK_IDS:
                yield closed()
                first, held, ids, total = first + total, [], [], 0
    if held:
        yield closed()


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            sizes = np.array(batch.column(1)[row].as_py(), np.int64)
            data = from_planes(batch.column(3)[row].as_py()).tobytes()
            ends = np.cumsum(sizes)
            starts = ends - sizes
            parts = [data[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
            columns = [batch.column(0)[row].values, pa.array(starts + batch.column(2)[row].as_py()), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "tokens"])
