"""Helpers that the operators on documents share."""

from __future__ import annotations

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, StructField, StructType

from tripflow.session import fresh_dir


#: Bytes of rows that a Python worker gets at once. Rows alone are no bound, as texts may be long.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Keep small what a Python worker of this session holds at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame below the shared folder and read it back: lineage ends here."""
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_fields(fields: list[StructField], ddl: str) -> StructType:
    """A schema of known fields and further ones."""
    return StructType([*fields, *StructType.fromDDL(ddl).fields])


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Columns id, text_hash and text; a NULL text counts as empty.

    Rows are told apart by id and text together, so an id that occurs with several texts,
    or a NULL id, does no harm.
    """
    bound_batches(docs.sparkSession)
    text = F.coalesce(docs[text_column], F.lit(""))
    return docs.select(docs[id_column].alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def same_text(left: DataFrame, right: DataFrame) -> Column:
    return left["id"].eqNullSafe(right["id"]) & (left["text_hash"] == right["text_hash"])


@pandas_udf(BinaryType())
def squeezed(text):
    """The UTF-8 bytes of each text, compressed for a shuffle."""
    packer = zstandard.ZstdCompressor(level=1)
    return text.map(lambda t: packer.compress(t.encode()))


def unsqueezed(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)
