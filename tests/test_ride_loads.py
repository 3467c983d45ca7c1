"""Loads of ride records: a backlog of runs in one pass, and tables without rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import normalized
from tripflow.plans import rides
from tripflow.sinks.loads import CursorLoad
from tripflow.sources.tables import RawTables


def test_a_backlog_loads_as_its_runs_do_in_order(spark, any_dir, tmp_path):
    landed = rides.api_rides_landed(RawTables(spark, any_dir).api_rides())
    columns = [c for c in landed.columns if c not in ("_cursor", "fetched_at")]
    runs = [r[0] for r in landed.select(F.col("fetched_at").cast("string")).distinct().orderBy("fetched_at").collect()]
    one_by_one, at_once = (CursorLoad(f"{tmp_path}/{name}", f"{tmp_path}/{name}_state", "_cursor", columns, "2023-06-01 00:00:00") for name in ("each", "all"))
    for run in runs:
        one_by_one.run(spark, landed.where(F.col("fetched_at").cast("string") == run))
    at_once.run_backlog(spark, landed.where(F.col("fetched_at").cast("string") <= runs[3]), "fetched_at")
    assert at_once.run_backlog(spark, landed.where(F.col("fetched_at").cast("string") <= runs[3]), "fetched_at") == 0
    at_once.run_backlog(spark, landed.where(F.col("fetched_at").cast("string") > runs[3]), "fetched_at")
    expected, found = (spark.read.parquet(load.target).select(*landed.columns).collect() for load in (one_by_one, at_once))
    assert normalized(found) == normalized(expected) and len(found) > 100


def test_no_newer_rides_keep_all_columns(spark, any_dir):
    loaded = rides.incremental_cursor_load(spark, any_dir, initial_value="2099-01-01 00:00:00")
    assert loaded.count() == 0 and loaded.columns[-1] == "fetched_at"


@pytest.mark.parametrize("job", [rides.ride_merge_load, rides.ride_snapshot_history, rides.incremental_cursor_load])
def test_empty_tables_give_empty_results(spark, any_dir, tmp_path, job):
    for table in ("nested_rides", "api_rides"):
        spark.read.parquet(f"{any_dir}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert job(spark, str(tmp_path)).count() == 0
