"""The text-range prefilter keeps every row that the parsed time range keeps."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tripflow.functions.casts import parse_time, text_time_range


def made_up_time_texts(n: int, seed: int = 5) -> list[str]:
    """Canonical time texts near the bounds, plus malformed variants of them."""
    rng = random.Random(seed)
    base = dt.datetime(2020, 1, 15)
    out = []
    for _ in range(n):
        t = base + dt.timedelta(seconds=rng.randint(-3 * 86400, 3 * 86400))
        text = t.strftime("%Y-%m-%d %H:%M:%S")
        kind = rng.randint(0, 9)
        if kind == 1:
            text = text.replace("-0", "-", 1)
        elif kind == 2:
            text = " " + text
        elif kind == 3:
            text = text + " "
        elif kind == 4:
            text = text.replace(" ", "T")
        elif kind == 5:
            text = text[:10]
        elif kind == 6:
            text = text.replace(" 0", " ", 1)
        elif kind == 7:
            text = text + ".5"
        elif kind == 8:
            text = "+" + text
        out.append(text)
    out += ["2020-01-15 24:00:00", "2020-02-30 10:00:00", "2020-01-15 23:59:60", "", "2020-1-15 1:2:3"]
    return out


def test_text_range_keeps_every_parsed_match(spark):
    texts = made_up_time_texts(3000)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    start, end = "2020-01-15", "2020-01-16"
    parsed = parse_time("s")
    in_parsed = (parsed >= F.to_timestamp(F.lit(start))) & (parsed < F.to_timestamp(F.lit(end)))
    flags = df.select(
        F.coalesce(in_parsed, F.lit(False)).alias("parsed"), text_time_range("s", start, end).alias("text")
    )
    assert flags.where(F.col("parsed") & ~F.col("text")).count() == 0
    assert flags.where(F.col("parsed")).count() > 0
