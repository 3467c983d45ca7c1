"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language gets a
dictionary of raw labelled text; a text is compressed with each of them, and the shortest
result names its language. A narrow lead over the second rejects the text. Case is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from tripflow.llm.frames import bound_batches

UNKNOWN = "und"
#: Bound of the sample that is fitted: texts of a language, texts in all, and characters of a
#: text. With many languages each gets fewer texts, but always one.
TEXTS = 96
ALL_TEXTS = 200 * TEXTS
CHARACTERS = 1500
LEVEL = 9
#: A text is rejected if the best result is not at least this share shorter than the second.
MARGIN = 0.004
#: Bytes compressed at once, each time with the dictionary anew: what it saves grows with the text.
BLOCK = 1 << 15

Dictionaries = dict[str, bytes]


def fit(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> Dictionaries:
    """Dictionaries of all labelled languages, from a seeded sample of their texts.

    The sample's size is bounded, so it may come to the driver. Rows without a language or
    a text are left out.
    """
    bound_batches(labelled.sparkSession)
    rows = labelled.select(F.col(lang_column).alias("lang"), F.lower(F.substring(text_column, 1, CHARACTERS)).alias("text")).where("lang is not null and text != ''")
    each = max(1, min(TEXTS, ALL_TEXTS // max(1, rows.select("lang").distinct().count())))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    sample = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= each)
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "place").select("lang", "text").collect():
        texts.setdefault(row.lang, []).append(row.text)
    return {lang: "\n".join(found).encode() for lang, found in texts.items()}


def identified(text: Column, dictionaries: Dictionaries, margin: float = MARGIN) -> Column:
    """A struct of lang, score (the lead over the second language, 0 to 1) and rejected.

    Texts that are NULL or have no letter are `und`, with score 0, and rejected.
    """

    kind = StructType([StructField("lang", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())])

    @pandas_udf(kind)
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        packers = compressors(dictionaries)  # once for each task
        for texts in batches:
            rows = []
            for value in texts:
                lang, score = best_language(value, packers)
                rows.append((lang, score, lang == UNKNOWN or score < margin))
            yield pd.DataFrame(rows, columns=["lang", "score", "rejected"])

    return identify(text)


def compressors(dictionaries: Dictionaries) -> dict[str, zstandard.ZstdCompressor]:
    found = {}
    for lang, content in dictionaries.items():
        content = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=LEVEL)
        found[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False)
    return found


def best_language(text: str | None, packers: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    if text is None or not packers or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    data = text.lower().encode()
    blocks = [data[at : at + BLOCK] for at in range(0, len(data), BLOCK)]
    sizes = sorted((sum(len(packer.compress(block)) for block in blocks), lang) for lang, packer in packers.items())
    return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
