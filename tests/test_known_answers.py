"""Small inputs built in the test, with answers known in advance."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tripflow.plans.analytics import distance_band_counts_of
from tripflow.plans.core import build_dim_zones, build_fact_trips
from tripflow.plans.marts import (
    discrete_fare_percentile_of,
    monthly_fare_percentiles_of,
    quarterly_revenue_growth_literal_of,
    quarterly_revenue_growth_of,
)
from tripflow.plans.rides import ride_parents, ride_passengers
from tripflow.plans.staging import stage_cab_trips
from tripflow.streaming.arrival import drop_late_counts, late_side_output, with_watermark

# Made-up raw green trips for the tests below.
GREEN_DDL = (
    "VendorID int, lpep_pickup_datetime string, lpep_dropoff_datetime string, store_and_fwd_flag string, "
    "RatecodeID int, PULocationID int, DOLocationID int, passenger_count int, trip_distance double, "
    "fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "ehail_fee double, improvement_surcharge double, total_amount double, payment_type int, "
    "trip_type int, congestion_surcharge double, source_file string"
)


def green_row(vendor=2, pickup="2019-10-01 10:00:00", dropoff="2019-10-01 10:10:00", pu=1, do=2,
              distance=1.5, fare=10.0, tip=1.0, total=12.0, payment=1, extra=0.5):
    return (vendor, pickup, dropoff, "N", 1, pu, do, 1, distance, fare, extra, 0.5, tip, 0.0, None, 0.3,
            total, payment, 1, 0.0, "green_tripdata_2019-10.csv.gz")


def zones_df(spark):
    rows = [
        (1, "North", "Alpha", "Yellow Zone"),
        (2, "South", "Beta", "Boro Zone"),
        (3, "South", "Beta", "Boro Zone"),
        (264, "Unknown", "NV", "N/A"),
        (265, "Unknown", "NA", "N/A"),
    ]
    return spark.createDataFrame(rows, "locationid int, borough string, zone string, service_zone string")


def test_continuous_percentile_interpolates(spark):
    fact = spark.createDataFrame(
        [("Green", dt.datetime(2020, 4, 1, 12), Decimal(v), Decimal(1), "Cash") for v in range(5, 55, 5)],
        "service_type string, pickup_datetime timestamp, fare_amount decimal(38,9), "
        "trip_distance decimal(38,9), payment_type_description string",
    )
    row = monthly_fare_percentiles_of(fact).first()
    assert row.fare_p95 == pytest.approx(47.75)
    disc = discrete_fare_percentile_of(fact).first()
    assert disc.fare_p95_disc == Decimal("50.000000000")
    assert disc.fare_p90_disc == Decimal("45.000000000")


def test_payment_decoding_and_null_code(spark):
    raw = spark.createDataFrame(
        [green_row(pickup=f"2019-10-01 10:00:0{i}", payment=p) for i, p in enumerate([1, 6, 7, None])],
        GREEN_DDL,
    )
    got = {(r.payment_type, r.payment_type_description) for r in stage_cab_trips(raw, "green").collect()}
    assert got == {(1, "Credit card"), (6, "Voided trip"), (7, "EMPTY"), (0, "EMPTY")}


def test_distance_band_edges(spark):
    rows = [green_row(pickup=f"2019-10-01 10:00:0{i}", distance=d) for i, d in enumerate([1.0, 3.0, 7.0, 10.0, 10.01, None])]
    got = dict(distance_band_counts_of(spark.createDataFrame(rows, GREEN_DDL), "2019-10-01", "2019-11-01").collect())
    assert got == {"0-1": 1, "1-3": 1, "3-7": 1, "7-10": 1, "10+": 1}


def test_band_counts_report_empty_bands(spark):
    rows = [green_row(distance=2.0)]
    got = dict(distance_band_counts_of(spark.createDataFrame(rows, GREEN_DDL), "2019-10-01", "2019-11-01").collect())
    assert got == {"0-1": 0, "1-3": 1, "3-7": 0, "7-10": 0, "10+": 0}


def test_fact_drops_unknown_unlisted_and_null_zones(spark):
    rows = [
        green_row(pickup="2019-10-01 10:00:00", pu=1, do=2),
        green_row(pickup="2019-10-01 10:00:01", pu=264, do=2),
        green_row(pickup="2019-10-01 10:00:02", pu=0, do=2),
        green_row(pickup="2019-10-01 10:00:03", pu=None, do=2),
        green_row(pickup="2019-10-01 10:00:04", pu=1, do=265),
    ]
    staged = stage_cab_trips(spark.createDataFrame(rows, GREEN_DDL), "green")
    empty = staged.limit(0)
    fact = build_fact_trips(staged, empty, build_dim_zones(zones_df(spark))).collect()
    assert [(r.pickup_locationid, r.dropoff_locationid, r.pickup_zone, r.dropoff_zone) for r in fact] == [
        (1, 2, "Alpha", "Beta")
    ]


def test_zone_dimension_renames_boro_only(spark):
    got = {r.locationid: r.service_zone for r in build_dim_zones(zones_df(spark)).collect()}
    assert got == {1: "Yellow Zone", 2: "Green Zone", 3: "Green Zone", 264: "N/A", 265: "N/A"}


def test_dedupe_is_the_same_under_any_partitioning(spark):
    rows = [
        green_row(pickup="2019-10-01 10:00:00", fare=12.0),
        green_row(pickup="2019-10-01 10:00:00", fare=11.0),
        green_row(pickup="2019-10-01 10:00:00", fare=11.0),
        green_row(vendor=None, pickup="2019-10-01 10:00:00", fare=1.0),
    ]
    raw = spark.createDataFrame(rows, GREEN_DDL)
    results = set()
    for n in (1, 3, 7):
        staged = stage_cab_trips(raw.repartition(n).orderBy(F.rand(n)), "green").collect()
        assert len(staged) == 1
        results.add((staged[0].tripid, staged[0].fare_amount))
    assert results == {
        (hashlib.md5(b"2-2019-10-01 10:00:00").hexdigest(), Decimal("11.000000000"))
    }


def _fact_for_growth(spark, rows):
    return spark.createDataFrame(
        rows, "service_type string, pickup_datetime timestamp, total_amount decimal(38,9)"
    )


def test_growth_by_same_quarter_and_literal_lag(spark):
    rows = []
    for q in range(4):
        month = 1 + 3 * q
        rows.append(("Green", dt.datetime(2019, month, 5), Decimal(100)))
        rows.append(("Green", dt.datetime(2020, month, 5), Decimal(50)))
        rows.append(("Yellow", dt.datetime(2019, month, 5), Decimal(200)))
    fact = _fact_for_growth(spark, rows)
    default = {(r.service_type, r.year_quarter): r.yoy_growth_percentage for r in quarterly_revenue_growth_of(fact).collect()}
    assert default[("Green", "2020-Q1")] == -50.0
    assert default[("Yellow", "2019-Q1")] is None
    literal = {
        (r.service_type, r.year_quarter): r.yoy_growth_percentage
        for r in quarterly_revenue_growth_literal_of(fact).collect()
    }
    assert literal[("Yellow", "2019-Q1")] == 300.0
    assert literal[("Green", "2019-Q1")] is None


@pytest.mark.parametrize("blocks", [1, 2, 5])
def test_late_event_dropped_in_arrival_order(spark, blocks):
    arrivals = ["10:00", "10:01", "10:05", "10:02", "10:10"]
    base = dt.datetime(2026, 3, 2)
    events = spark.createDataFrame(
        [
            (i, base + dt.timedelta(seconds=i), 7, dt.datetime.fromisoformat(f"2026-03-02 {t}:00"))
            for i, t in enumerate(arrivals)
        ],
        "msg_offset long, publish_time timestamp, test_data int, event_timestamp timestamp",
    )
    marked = with_watermark(events, 5.0, blocks=blocks)
    late = [r.event_timestamp.strftime("%H:%M") for r in late_side_output(marked).collect()]
    assert late == ["10:02"]
    counts = {r.window_start.strftime("%H:%M"): (r.num_hits, r.dropped) for r in drop_late_counts(marked).collect()}
    assert counts == {"10:00": (1, 0), "10:01": (1, 0), "10:05": (1, 0), "10:02": (0, 1), "10:10": (1, 0)}


def test_nested_ride_gives_one_parent_and_three_children(spark):
    # A made-up ride document shaped like an extraction run's records.
    ride = spark.createDataFrame(
        [
            (
                "Harbour Cars",
                "ride-77",
                ("2031-02-03 06:10:00", "2031-02-03 06:41:30"),
                ((12.5, 55.25), None),
                [("Ida", 2.0), (None, None), ("Tor", 5.0)],
                dt.datetime(2031, 2, 4),
                "r1",
            )
        ],
        "vendor_name string, record_hash string, time struct<pickup:string,dropoff:string>, "
        "coordinates struct<start:struct<lon:double,lat:double>,end:struct<lon:double,lat:double>>, "
        "passengers array<struct<name:string,rating:double>>, extracted_at timestamp, row_id string",
    ).withColumn("load_time", F.col("extracted_at"))
    parents = ride_parents(ride).collect()
    assert len(parents) == 1
    data_columns = [c for c in parents[0].asDict() if c not in ("load_time", "row_id")]
    assert len(data_columns) == 8
    children = ride_passengers(ride).orderBy("list_idx").collect()
    assert [(c.list_idx, c.name, c.parent_row_id) for c in children] == [(0, "Ida", "r1"), (1, None, "r1"), (2, "Tor", "r1")]
