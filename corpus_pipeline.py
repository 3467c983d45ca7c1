"""From raw documents to packed training sequences.

Each stage takes all that the one before kept; its result is written and read again. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import languages, mixing, near_copies, packing, repeats
from tripflow.llm.frames import free_name, stored
from tripflow.llm.tokens import default_tokenizer_path

#: Passages of so many bytes that occur elsewhere too are cut: some 35 words, so that one of over
#: 50 words is found even where its words are short.
PASSAGE_BYTES = 200

#: Sources weigh as their words to this power, which lifts small ones a little.
SOURCE_POWER = 0.8


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; the others go."""
    dictionaries = languages.fit(docs)
    found = free_name(docs, "found")
    return docs.withColumn(found, languages.identified(F.col("text"), dictionaries)).where(~F.col(f"{found}.rejected")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def unrepeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere too."""
    cut = repeats.cut_repeats(docs, length=PASSAGE_BYTES, whole_characters=True)
    text = F.col(f"{cut.columns[-1]}.kept").cast("string")
    return cut.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, each time as a row."""
    mix = mixing.mixed(docs, mixing.by_size(SOURCE_POWER))
    copies = F.col(f"{mix.columns[-1]}.copies")
    return mix.withColumn(mix.columns[-1], F.explode(F.array_repeat(F.lit(1), copies))).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in training sequences."""
    return packing.packed(docs, default_tokenizer_path()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language identification", known_language),
    ("near-copy removal", one_of_each_group),
    ("repeated-passage removal", unrepeated_text),
    ("source mixing", mixed_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
