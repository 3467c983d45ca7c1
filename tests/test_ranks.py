"""Exact percentiles by rank, and the test of fares built on them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tripflow.operators.ranks import exact_percentile


@pytest.mark.parametrize("fraction", [0.0, 0.3, 0.999, 1.0])
def test_percentiles_equal_the_built_in_ones(spark, fraction):
    """One group holds most rows and spans all blocks; others have one value, ties or only NULLs."""
    rows = spark.range(3000).select(
        F.when(F.col("id") < 2900, "big").when(F.col("id") < 2998, F.concat(F.lit("g"), F.col("id") % 7)).when(F.col("id") == 2998, "nulls").alias("name"),
        F.when(F.col("id") != 2998, F.pmod(F.xxhash64("id"), F.lit(500)) / 7).alias("x"),
    )
    expected = rows.where("x is not null").groupBy("name").agg(F.percentile("x", fraction).alias("p"))
    found = exact_percentile(rows, ["name"], "x", fraction, "p", blocks=5)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
