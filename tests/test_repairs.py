"""Cases with answers worked out by hand: rounding, decoding, reruns of loads and tables."""

from __future__ import annotations

import datetime as dt
import gzip
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tripflow.functions.casts import epoch_millis_to_timestamp
from tripflow.functions.expressions import growth_percent
from tripflow.plans.analytics import fhv_trips_for_bases
from tripflow.plans.core import fact_trips
from tripflow.plans.marts import monthly_zone_revenue
from tripflow.plans.rides import mask_text, merge_children
from tripflow.sinks import loads
from tripflow.sinks.loads import append_snapshot, read_sink, upsert_by_key
from tripflow.sinks.tables import as_table


def test_growth_is_rounded_once_and_away_from_zero(spark):
    rows = [("112.344996", "100"), ("87.655", "100"), ("5", "0"), (None, "1"), ("-50", "-100")]
    df = spark.createDataFrame(rows, "c string, p string").select(F.col("c").cast("decimal(18,6)"), F.col("p").cast("decimal(18,6)"))
    assert [r[0] for r in df.select(growth_percent("c", "p")).collect()] == [12.34, -12.35, None, None, -50.0]


def test_epoch_milliseconds_are_truncated_and_never_overflow(spark):
    df = spark.createDataFrame([("1700000000000.9999999",), ("99999999999999999",), ("x",)], "v string")
    got = [r[0] for r in df.select(epoch_millis_to_timestamp("v")).collect()]
    assert got == [dt.datetime(2023, 11, 14, 22, 13, 20), None, None]


def test_masks_have_no_letter_or_digit(spark):
    # A made-up name.
    mask = spark.createDataFrame([("Rider 7",)], "n string").select(mask_text("n", "secret")).first()[0]
    assert mask and not any(c.isalnum() for c in mask)


def test_children_of_untouched_parents_stay(spark, tmp_path):
    schema = "parent_row_id string, list_idx int, name string"
    path = str(tmp_path / "children")
    merge_children(spark, path, spark.createDataFrame([("a1", 0, "x"), ("b1", 0, "y")], schema), spark.createDataFrame([("a1",), ("b1",)], "row_id string"))
    merge_children(spark, path, spark.createDataFrame([("b2", 0, "z")], schema), spark.createDataFrame([("a1",), ("b2",)], "row_id string"))
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [("a1", 0, "x"), ("b2", 0, "z")]


def test_a_late_load_splits_the_version_it_falls_into(spark, tmp_path):
    target = str(tmp_path / "history")
    for day, value in ((1, "a"), (3, "a"), (5, "a"), (2, "b")):
        load = spark.createDataFrame([("k", dt.datetime(2024, 1, day), value)], "key string, ts timestamp, v string")
        history = append_snapshot(spark, target, load, "key", "ts", ["v"])
    got = sorted((r.valid_from.day, r.valid_to and r.valid_to.day, r.v) for r in history.collect())
    assert got == [(1, 2, "a"), (2, 3, "b"), (3, None, "a")]


def test_marts_can_read_the_stored_fact(spark, data_dir):
    fact_trips(spark, data_dir)
    planned = sorted(map(repr, monthly_zone_revenue(spark, data_dir).collect()))
    assert sorted(map(repr, monthly_zone_revenue(spark, data_dir, fact_table="fact_trips").collect())) == planned


SESSION = """
import sys
from tripflow.session import build_session
from tripflow.sinks.tables import as_table
spark = build_session("local[1]", **{"spark.sql.warehouse.dir": sys.argv[1]})
for n in (3, 5):
    assert as_table(spark.range(n).toDF("id"), "numbers").count() == n
"""


def test_a_table_can_be_written_again_by_another_session(tmp_path):
    for _ in range(2):
        subprocess.run([sys.executable, "-c", SESSION, str(tmp_path / "warehouse")], check=True, timeout=120, cwd=str(tmp_path), env=_environment())


def test_a_table_version_outlives_its_replacement(spark):
    first = as_table(spark.range(3).toDF("id"), "replaced_numbers")
    second = as_table(spark.range(5).toDF("id"), "replaced_numbers")
    assert (first.count(), second.count(), spark.table("replaced_numbers").count()) == (3, 5, 5)


def _environment() -> dict[str, str]:
    import os
    import pathlib

    import tripflow

    return os.environ | {"PYTHONPATH": str(pathlib.Path(tripflow.__file__).parent.parent)}


def test_upsert_interrupted_between_removing_and_moving_a_day_loses_no_rows(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "counts")

    def rows(*values):
        return spark.createDataFrame(values, "k int, day string, n int")

    upsert_by_key(spark, target, rows((1, "2024-05-01", 10), (2, "2024-05-02", 20)), ["k"], F.col("day"))
    put_in_place = loads._put_in_place

    def interrupted(spark, target, staging):
        # The day's old rows are gone and the new ones are not there yet.
        gone = spark.read.parquet(staging).where("k < 0").select("k", "n", "day", loads.SINK_PARTITION)
        gone.write.mode("overwrite").parquet(f"{target}/{loads.SINK_PARTITION}=2024-05-01")
        raise RuntimeError("stopped")

    batch = rows((3, "2024-05-01", 30))
    monkeypatch.setattr(loads, "_put_in_place", interrupted)
    with pytest.raises(RuntimeError, match="stopped"):
        upsert_by_key(spark, target, batch, ["k"], F.col("day"))
    monkeypatch.setattr(loads, "_put_in_place", put_in_place)
    upsert_by_key(spark, target, batch, ["k"], F.col("day"))
    got = sorted(tuple(r) for r in read_sink(spark, target).select("k", "day", "n").collect())
    assert got == [(1, "2024-05-01", 10), (2, "2024-05-02", 20), (3, "2024-05-01", 30)]
