"""Core models: zone dimension, cab trip fact and for-hire trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.casts import text_time_range
from tripflow.functions.expressions import rename_service_zone
from tripflow.operators.relational import bounded_broadcast, union_tagged
from tripflow.plans.staging import (
    STG_FHV_TRIPS_SQL,
    STG_GREEN_TRIPS_SQL,
    STG_YELLOW_TRIPS_SQL,
    stage_cab_trips,
    stage_fhv_trips,
)
from tripflow.sinks.tables import as_table
from tripflow.sources.tables import RawTables

UNKNOWN_BOROUGH = "Unknown"


def build_dim_zones(zones: DataFrame) -> DataFrame:
    """Every zone, with the service zone word 'Boro' renamed 'Green'."""
    return zones.select(
        F.col("locationid").cast("int").alias("locationid"),
        "borough",
        "zone",
        rename_service_zone("service_zone").alias("service_zone"),
    )


def known_zones(dim_zones: DataFrame) -> DataFrame:
    """Zones a trip may start or end in: all but the 'Unknown' borough."""
    return dim_zones.where(F.col("borough") != UNKNOWN_BOROUGH).select(
        "locationid", "borough", "zone"
    )


def attach_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Inner-join pickup and dropoff ids to ``zones`` and add their names.

    The dimension is small and bounded, so both joins are broadcast hash
    joins and the fact is never shuffled for them.
    """
    z = bounded_broadcast(zones)
    pu = z.select(
        F.col("locationid").alias("_pu_id"),
        F.col("borough").alias("pickup_borough"),
        F.col("zone").alias("pickup_zone"),
    )
    do = z.select(
        F.col("locationid").alias("_do_id"),
        F.col("borough").alias("dropoff_borough"),
        F.col("zone").alias("dropoff_zone"),
    )
    return (
        trips.join(pu, trips["pickup_locationid"] == pu["_pu_id"], "inner")
        .join(do, F.col("dropoff_locationid") == do["_do_id"], "inner")
        .drop("_pu_id", "_do_id")
    )


FACT_COLUMNS = (
    "tripid",
    "vendorid",
    "service_type",
    "ratecodeid",
    "pickup_locationid",
    "pickup_borough",
    "pickup_zone",
    "dropoff_locationid",
    "dropoff_borough",
    "dropoff_zone",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "payment_type_description",
)


def build_fact_trips(stg_green: DataFrame, stg_yellow: DataFrame, dim_zones: DataFrame) -> DataFrame:
    """Green and yellow staged trips, tagged by service, with both zones known."""
    trips = union_tagged([(stg_green, "Green"), (stg_yellow, "Yellow")], "service_type")
    return attach_zones(trips, known_zones(dim_zones)).select(*FACT_COLUMNS)


DIM_FHV_COLUMNS = (
    "year",
    "month",
    "pickup_datetime",
    "dropoff_datetime",
    "dispatching_base_num",
    "affiliated_base_number",
    "sr_flag",
    "pickup_locationid",
    "pickup_borough",
    "pickup_zone",
    "dropoff_locationid",
    "dropoff_borough",
    "dropoff_zone",
)


def build_dim_fhv_trips(stg_fhv: DataFrame, dim_zones: DataFrame) -> DataFrame:
    """For-hire trips with both zones known, plus pickup year and month."""
    with_period = stg_fhv.withColumns(
        {
            "year": F.year("pickup_datetime").cast("int"),
            "month": F.month("pickup_datetime").cast("int"),
        }
    )
    return attach_zones(with_period, known_zones(dim_zones)).select(*DIM_FHV_COLUMNS)


# --- plans over raw tables -------------------------------------------------


def fact_trips_plan(
    tables: RawTables, pickup_from: str | None = None, pickup_until: str | None = None
) -> DataFrame:
    """The trip fact from the raw tables.

    ``pickup_from`` and ``pickup_until`` keep only trips picked up in
    [pickup_from, pickup_until). The pickup text is part of the deduplication
    key, so the bounds are applied to the raw rows (as text ranges the
    Parquet scan can use) before staging, which keeps or drops whole key
    groups and changes no surviving row.
    """
    green, yellow = tables.green(), tables.yellow()
    if pickup_from is not None or pickup_until is not None:
        green = green.where(text_time_range("lpep_pickup_datetime", pickup_from, pickup_until))
        yellow = yellow.where(text_time_range("tpep_pickup_datetime", pickup_from, pickup_until))
    return build_fact_trips(
        stage_cab_trips(green, "green"),
        stage_cab_trips(yellow, "yellow"),
        build_dim_zones(tables.zones()),
    )


def dim_fhv_trips_plan(
    tables: RawTables, pickup_from: str | None = None, pickup_until: str | None = None
) -> DataFrame:
    """The for-hire trip table, optionally only pickups in [pickup_from, pickup_until)."""
    fhv = tables.fhv()
    if pickup_from is not None or pickup_until is not None:
        fhv = fhv.where(text_time_range("pickup_datetime", pickup_from, pickup_until))
    return build_dim_fhv_trips(stage_fhv_trips(fhv), build_dim_zones(tables.zones()))


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone dimension, written as table ``dim_zones``."""
    return as_table(build_dim_zones(RawTables(spark, data_dir).zones()), "dim_zones")


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip fact from the raw files, written as table ``fact_trips``."""
    return as_table(fact_trips_plan(RawTables(spark, data_dir)), "fact_trips")


def dim_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trip table from the raw files, written as table ``dim_fhv_trips``."""
    return as_table(dim_fhv_trips_plan(RawTables(spark, data_dir)), "dim_fhv_trips")


# --- reference SQL (DuckDB) over the raw tables, used to test the plans ----


DIM_ZONES_SQL = """
SELECT locationid, borough, zone, replace(service_zone, 'Boro', 'Green') AS service_zone
FROM zones
"""

_KNOWN_ZONES_SQL = "SELECT locationid, borough, zone FROM zones WHERE borough <> 'Unknown'"

FACT_TRIPS_SQL = f"""
WITH g AS ({STG_GREEN_TRIPS_SQL}),
     y AS ({STG_YELLOW_TRIPS_SQL}),
     z AS ({_KNOWN_ZONES_SQL}),
     t AS (SELECT *, 'Green' AS service_type FROM g UNION ALL SELECT *, 'Yellow' AS service_type FROM y)
SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid,
       t.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       t.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
       t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count,
       t.trip_distance, t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
       t.tolls_amount, t.ehail_fee, t.improvement_surcharge, t.total_amount,
       t.payment_type, t.payment_type_description
FROM t
JOIN z AS pz ON t.pickup_locationid = pz.locationid
JOIN z AS dz ON t.dropoff_locationid = dz.locationid
"""

DIM_FHV_TRIPS_SQL = f"""
WITH f AS ({STG_FHV_TRIPS_SQL}),
     z AS ({_KNOWN_ZONES_SQL})
SELECT CAST(year(f.pickup_datetime) AS INTEGER) AS year,
       CAST(month(f.pickup_datetime) AS INTEGER) AS month,
       f.pickup_datetime, f.dropoff_datetime, f.dispatching_base_num,
       f.affiliated_base_number, f.sr_flag,
       f.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       f.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone
FROM f
JOIN z AS pz ON f.pickup_locationid = pz.locationid
JOIN z AS dz ON f.dropoff_locationid = dz.locationid
"""
