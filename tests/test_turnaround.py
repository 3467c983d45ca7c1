"""The next event of a key, with one key over many blocks, and the waits built on it."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tripflow.operators.following import with_next_time
from tripflow.plans import turnaround


@pytest.mark.parametrize("blocks", [1, 4, 9])
def test_next_time_matches_a_plain_search(spark, blocks):
    chance = random.Random(5)
    # Wanted rows are rare in the busy key, so that whole blocks go without one.
    rows = [("busy", chance.randrange(900), chance.random() < 0.01) for _ in range(800)]
    rows += [(f"k{chance.randrange(30)}", chance.randrange(20), chance.random() < 0.5) for _ in range(120)]
    rows += [(None, 3, True), ("busy", None, True), ("busy", None, False), ("k1", 7, None), ("k1", 7, None)]
    found = with_next_time(spark.createDataFrame(rows, "k string, t int, w boolean"), "k", "t", F.col("w"), "next", blocks)
    expected = [
        (k, t, w, None if k is None or t is None else min((u for j, u, v in rows if j == k and v and u is not None and u >= t), default=None))
        for k, t, w in rows
    ]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_an_empty_table_has_no_next_times(spark):
    events = spark.createDataFrame([], "k string, t int, w boolean")
    assert with_next_time(events, "k", "t", F.col("w"), "next").collect() == []


def test_zone_turnaround_matches_reference_sql(spark, any_dir):
    assert_same_rows(turnaround.zone_turnaround(spark, any_dir), turnaround.ZONE_TURNAROUND_SQL, any_dir)
