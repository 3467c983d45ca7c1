"""Queries without a fixed SQL answer, checked against brute-force versions,
round trips, stated bounds and laws on the test tables."""

from __future__ import annotations

import json
import os
import re
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripflow.functions.expressions import file_period
from tripflow.plans.core import FACT_TRIPS_SQL
from tripflow.plans import analytics, marts, rides
from tripflow.plans.analytics import raw_trips_by_service
from tripflow.sinks.loads import read_sink
from tripflow.sources.tables import RawTables, table_path


def pdf(data_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, table))


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


# --- approximate aggregates within their stated bounds ---------------------


def test_approx_distinct_within_five_percent(spark, any_dir):
    approx = {(r.service, r.year, r.month): r.approx_distinct for r in analytics.approx_distinct_pickup_zones(spark, any_dir).collect()}
    raw = raw_trips_by_service(RawTables(spark, any_dir), ["source_file", "PULocationID"])
    exact = {
        (r.service, r.year, r.month): r.n
        for r in raw.withColumns(dict(zip(["year", "month"], file_period("source_file"))))
        .groupBy("service", "year", "month")
        .agg(F.count_distinct("PULocationID").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


def _rank_bounds_hold(values: list[float], v: float, p: float) -> bool:
    n = len(values)
    le = sum(1 for x in values if x <= v) / n
    lt = sum(1 for x in values if x < v) / n
    return le >= p - 0.01 and lt <= p + 0.01 and v in values


def test_approx_fare_percentiles_within_rank_bounds(spark, data_dir):
    fact_paid = marts.paid_trips(marts.fact_trips_plan(RawTables(spark, data_dir)))
    groups: dict = {}
    for r in fact_paid.select("service_type", "year", "month", F.col("fare_amount").cast("double")).collect():
        groups.setdefault((r.service_type, r.year, r.month), []).append(r.fare_amount)
    approx = marts.approx_monthly_fare_percentiles(spark, data_dir).collect()
    assert len(approx) == len(groups)
    for r in approx:
        values = groups[(r.service_type, r.year, r.month)]
        for p, v in ((0.97, r.fare_p97), (0.95, r.fare_p95), (0.90, r.fare_p90)):
            assert _rank_bounds_hold(values, float(v), p)


def test_approx_travel_time_within_rank_bounds(spark, data_dir):
    exact = marts.fhv_travel_time_p90(spark, data_dir).count()
    approx = marts.approx_fhv_travel_time_p90(spark, data_dir)
    assert approx.count() == exact
    dim = marts._with_duration(marts.dim_fhv_trips_plan(RawTables(spark, data_dir)))
    groups: dict = {}
    for r in dim.select(*marts.TRAVEL_GROUP, "trip_duration").collect():
        groups.setdefault(tuple(r[:4]), []).append(r.trip_duration)
    for r in approx.collect():
        values = [v for v in groups[(r.year, r.month, r.pickup_locationid, r.dropoff_locationid)] if v is not None]
        if not values:
            assert r.p90_approx is None
        else:
            assert _rank_bounds_hold(values, r.p90_approx, 0.9)


# --- loads checked against brute force --------------------------------------


def _brute_force_cursor_load(rides_pdf: pd.DataFrame, initial: str) -> pd.DataFrame:
    data_cols = [c for c in rides_pdf.columns if c != "fetched_at"]
    last = pd.Timestamp(initial)
    loaded = []
    for run in sorted(rides_pdf["fetched_at"].unique()):
        batch = rides_pdf[rides_pdf["fetched_at"] == run].copy()
        batch["_cursor"] = pd.to_datetime(batch["Trip_Dropoff_DateTime"], format="%Y-%m-%d %H:%M:%S", errors="coerce")
        batch = batch[batch["_cursor"].notna() & (batch["_cursor"] >= last)]
        batch = batch.drop_duplicates(subset=data_cols)
        if loaded:
            done = pd.concat(loaded)
            at_last = done[done["_cursor"] == last][data_cols]
            seen = {tuple(x) for x in at_last.astype(object).where(at_last.notna(), None).itertuples(index=False)}
            keep = [tuple(x) not in seen for x in batch[data_cols].astype(object).where(batch[data_cols].notna(), None).itertuples(index=False)]
            batch = batch[keep]
        if len(batch):
            loaded.append(batch)
            last = batch["_cursor"].max()
    return pd.concat(loaded) if loaded else rides_pdf.iloc[0:0]


def test_incremental_cursor_load_matches_brute_force_and_reruns_add_nothing(spark, any_dir):
    root = scratch()
    got = rides.incremental_cursor_load(spark, any_dir, target=root)
    n = got.count()
    want = _brute_force_cursor_load(pdf(any_dir, "api_rides"), "2023-06-01 00:00:00")
    assert n == len(want)
    # Replaying every run against the same target adds nothing.
    again = rides.incremental_cursor_load(spark, any_dir, target=root)
    assert again.count() == n


def test_ride_merge_keeps_latest_load_per_ride(spark, any_dir):
    merged = rides.ride_merge_load(spark, any_dir, target=os.path.join(scratch(), "merged"))
    got = {(r.record_hash, r.load_time) for r in merged.collect()}
    raw = pdf(any_dir, "nested_rides")
    latest = raw.groupby("record_hash")["extracted_at"].max()
    want = {(h, t.tz_convert("UTC").tz_localize(None).to_pydatetime()) for h, t in latest.items()}
    assert got == want


def test_keyed_insert_reports_rejections(spark, data_dir):
    path = os.path.join(scratch(), "keyed")
    table = rides.keyed_ride_insert(spark, data_dir, path)
    report = spark.read.parquet(f"{path}_load_report").first()
    assert report.inserted == table.count() == table.select("record_hash").distinct().count()
    assert report.offered == pdf(data_dir, "nested_rides").shape[0]
    # Offering the same rows again inserts nothing.
    rides.keyed_ride_insert(spark, data_dir, path)
    assert spark.read.parquet(path).count() == report.inserted


# --- round trips --------------------------------------------------------------


# --- nested documents and masking --------------------------------------------


def test_normalized_rides_keep_every_row_with_unique_ids(spark, any_dir):
    parents = rides.nested_ride_normalize(spark, any_dir)
    n = pdf(any_dir, "nested_rides").shape[0]
    assert parents.count() == n
    assert parents.select("row_id").distinct().count() == n
    children = rides.nested_ride_passengers(spark, any_dir)
    orphans = children.join(parents, children.parent_row_id == parents.row_id, "left_anti")
    assert orphans.count() == 0
    raw = pdf(any_dir, "nested_rides")
    expected_children = sum(len(p) for p in raw["passengers"] if p is not None)
    assert children.count() == expected_children


def test_masks_are_consistent_distinct_and_hide_names(spark, any_dir):
    masked = rides.passenger_name_masking(spark, any_dir).select("record_hash", "list_idx", "name_masked")
    names = rides.nested_ride_passengers(spark, any_dir).select("record_hash", "list_idx", "name")
    pairs = {(r.name, r.name_masked) for r in names.join(masked, ["record_hash", "list_idx"]).collect()}
    by_name: dict = {}
    by_mask: dict = {}
    for name, mask in pairs:
        by_name.setdefault(name, set()).add(mask)
        by_mask.setdefault(mask, set()).add(name)
        if name is None:
            assert mask is None
            continue
        assert name not in mask
        for word in name.split():
            assert word not in mask
    assert all(len(v) == 1 for v in by_name.values())
    assert all(len(v) == 1 for v in by_mask.values())


def _detect(values: list) -> str:
    present = [v for v in values if v is not None]
    if not present:
        return "null"
    checks_ = [
        ("timestamp", lambda v: re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", v) is not None),
        ("bigint", lambda v: re.fullmatch(r"[+-]?[0-9]+", v) is not None),
        ("double", lambda v: re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v) is not None),
        ("boolean", lambda v: v.lower() in ("true", "false")),
    ]
    for kind, ok in checks_:
        if all(ok(v) for v in present):
            return kind
    return "string"


def test_text_type_detection_matches_brute_force(spark, any_dir):
    got = {r.column_name: (r.detected_type, r.non_null) for r in rides.text_type_detection(spark, any_dir).collect()}
    raw = pdf(any_dir, "api_rides")
    text_cols = [c for c in raw.columns if raw[c].dtype == object and c != "fetched_at"]
    want = {}
    for c in text_cols:
        values = [None if v is None or (isinstance(v, float) and pd.isna(v)) else v for v in raw[c]]
        want[c] = (_detect(values), sum(v is not None for v in values))
    assert got == want


def test_column_name_mapping_of_api_rides(spark, data_dir):
    got = dict(rides.column_name_normalization(spark, data_dir).collect())
    assert got["Trip_Dropoff_DateTime"] == "trip_dropoff_date_time"
    assert got["End_Lat"] == "end_lat"
    assert got["mta_tax"] == "mta_tax"
    assert len(set(got.values())) == len(got)


# --- builds, suites and plans ------------------------------------------------


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_broadcasts_zones_and_stays_in_the_jvm(spark, data_dir):
    plan = _plan(marts.fact_trips_plan(RawTables(spark, data_dir)))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan


def test_raw_time_windows_reach_the_parquet_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(analytics.trips_on_day_of(RawTables(spark, data_dir).yellow(), "2020-01-15"))
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2020-01-15 00:00:00)" in plan
    assert "LessThan(tpep_pickup_datetime,2020-01-16 00:00:00)" in plan
    growth = _plan(marts.quarterly_revenue_growth_literal(spark, data_dir))
    assert "GreaterThanOrEqual(lpep_pickup_datetime,2019-01-01 00:00:00)" in growth


def test_model_plans_broadcast_zones_and_stay_in_the_jvm(spark, data_dir):
    tables = RawTables(spark, data_dir)
    dim_fhv = _plan(marts.dim_fhv_trips_plan(tables))
    assert dim_fhv.count("BroadcastHashJoin") == 2
    fact = marts.fact_trips_plan(tables)
    for mart in (
        marts.monthly_zone_revenue_of(fact),
        marts.monthly_fare_percentiles_of(fact),
        marts.quarterly_revenue_growth_of(fact),
        marts.fhv_travel_time_p90_of(marts.dim_fhv_trips_plan(tables)),
    ):
        plan = _plan(mart)
        assert "EvalPython" not in plan and "SortMergeJoin" not in plan


def test_broadcast_falls_back_to_a_shuffle_above_the_bounds(spark, data_dir):
    from tripflow.operators.relational import bounded_broadcast

    zones = RawTables(spark, data_dir).zones()
    small = bounded_broadcast(zones)
    assert "ResolvedHint" in small._jdf.queryExecution().analyzed().toString()
    big = bounded_broadcast(zones, max_bytes=0)
    assert "ResolvedHint" not in big._jdf.queryExecution().analyzed().toString()


def test_snapshot_appended_per_load_equals_the_one_shot_history(spark, any_dir):
    from tripflow.plans.rides import TRACKED
    from tripflow.sinks.loads import append_snapshot, snapshot_versions

    rides_df = RawTables(spark, any_dir).nested_rides()
    target = os.path.join(scratch(), "history")
    runs = [r[0] for r in rides_df.select("extracted_at").distinct().orderBy("extracted_at").collect()]
    for run in runs[:3]:
        append_snapshot(spark, target, rides_df.where(F.col("extracted_at") == run), "record_hash", "extracted_at", TRACKED)
    append_snapshot(
        spark, target, rides_df.where(F.col("extracted_at") > runs[2]), "record_hash", "extracted_at", TRACKED
    )
    got = read_sink(spark, target)
    want = snapshot_versions(rides_df, "record_hash", "extracted_at", TRACKED)
    cols = ["record_hash", "valid_from", "valid_to", *TRACKED]
    assert sorted(map(repr, got.select(*cols).collect())) == sorted(map(repr, want.select(*cols).collect()))
