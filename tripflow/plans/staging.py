"""Staging models: conform the raw trip tables of each service.

Cab trips (green, yellow) lose rows without a vendor, keep one row per
(vendor, pickup text), gain a trip key, typed columns and a decoded payment
type. For-hire trips are only filtered and cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.casts import MONEY, parse_time, to_money
from tripflow.functions.expressions import payment_type_description, trip_key
from tripflow.operators.relational import first_per_key
from tripflow.sources.tables import RawTables

AMOUNTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
)

STAGED_CAB_COLUMNS = (
    "tripid",
    "vendorid",
    "ratecodeid",
    "pickup_locationid",
    "dropoff_locationid",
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


def dedupe_cab_trips(raw: DataFrame, pickup_col: str) -> DataFrame:
    """Rows with a vendor, one per (vendor, pickup text).

    The surviving row is the least by the remaining columns in table order,
    NULLs first, so the result does not depend on partitioning and exact
    repeats collapse.
    """
    keys = ["VendorID", pickup_col]
    rest = [c for c in raw.columns if c not in keys]
    return first_per_key(
        raw.where(F.col("VendorID").isNotNull()),
        keys,
        [F.col(c).asc_nulls_first() for c in rest],
    )


def stage_cab_trips(raw: DataFrame, service: str) -> DataFrame:
    """Stage raw green or yellow trips (``service`` is 'green' or 'yellow')."""
    prefix = {"green": "lpep", "yellow": "tpep"}[service]
    pickup, dropoff = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"
    kept = dedupe_cab_trips(raw, pickup)
    if service == "green":
        return kept.select(*staged_cab_columns(pickup, dropoff, F.col("trip_type"), to_money("ehail_fee")))
    return kept.select(*staged_cab_columns(pickup, dropoff, F.lit(1), F.lit(0)))


def staged_cab_columns(pickup: str, dropoff: str, trip_type: Column, ehail_fee: Column) -> list[Column]:
    """The staged columns of raw cab rows whose time texts are in ``pickup`` and ``dropoff``."""
    return [
        trip_key("VendorID", pickup).alias("tripid"),
        F.col("VendorID").cast("bigint").alias("vendorid"),
        F.col("RatecodeID").cast("bigint").alias("ratecodeid"),
        F.col("PULocationID").cast("bigint").alias("pickup_locationid"),
        F.col("DOLocationID").cast("bigint").alias("dropoff_locationid"),
        parse_time(pickup).alias("pickup_datetime"),
        parse_time(dropoff).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        to_money("trip_distance").alias("trip_distance"),
        trip_type.cast("bigint").alias("trip_type"),
        *[to_money(c).alias(c) for c in AMOUNTS],
        ehail_fee.cast(MONEY).alias("ehail_fee"),
        to_money("improvement_surcharge").alias("improvement_surcharge"),
        to_money("total_amount").alias("total_amount"),
        F.coalesce(F.col("payment_type"), F.lit(0)).cast("bigint").alias("payment_type"),
        payment_type_description("payment_type").alias("payment_type_description"),
    ]


def stage_fhv_trips(raw: DataFrame) -> DataFrame:
    """Stage raw for-hire trips: drop rows without a dispatching base; no dedup."""
    staged = raw.where(F.col("dispatching_base_num").isNotNull()).select(
        F.col("PULocationID").cast("bigint").alias("pickup_locationid"),
        F.col("DOLocationID").cast("bigint").alias("dropoff_locationid"),
        parse_time("pickup_datetime").alias("pickup_datetime"),
        parse_time("dropoff_datetime").alias("dropoff_datetime"),
        F.col("dispatching_base_num"),
        F.col("affiliated_base_number"),
        F.col("sr_flag"),
    )
    return staged


def stg_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged green trips, registered as the view ``stg_green_trips``."""
    df = stage_cab_trips(RawTables(spark, data_dir).green(), "green")
    df.createOrReplaceTempView("stg_green_trips")
    return df


def stg_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged yellow trips, registered as the view ``stg_yellow_trips``."""
    df = stage_cab_trips(RawTables(spark, data_dir).yellow(), "yellow")
    df.createOrReplaceTempView("stg_yellow_trips")
    return df


def stg_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged for-hire trips, registered as the view ``stg_fhv_trips``."""
    df = stage_fhv_trips(RawTables(spark, data_dir).fhv())
    df.createOrReplaceTempView("stg_fhv_trips")
    return df


# --- reference SQL (DuckDB) over the raw tables, used to test the plans ----

_PAYMENT_CASE = (
    "CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' "
    "WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END"
)

STG_GREEN_TRIPS_SQL = f"""
SELECT md5(CAST(VendorID AS VARCHAR) || '-' || lpep_pickup_datetime) AS tripid,
       CAST(VendorID AS BIGINT) AS vendorid,
       CAST(RatecodeID AS BIGINT) AS ratecodeid,
       CAST(PULocationID AS BIGINT) AS pickup_locationid,
       CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
       try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
       try_strptime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_datetime,
       store_and_fwd_flag,
       CAST(passenger_count AS BIGINT) AS passenger_count,
       CAST(round(trip_distance, 9) AS DECIMAL(38,9)) AS trip_distance,
       CAST(trip_type AS BIGINT) AS trip_type,
       CAST(round(fare_amount, 9) AS DECIMAL(38,9)) AS fare_amount,
       CAST(round(extra, 9) AS DECIMAL(38,9)) AS extra,
       CAST(round(mta_tax, 9) AS DECIMAL(38,9)) AS mta_tax,
       CAST(round(tip_amount, 9) AS DECIMAL(38,9)) AS tip_amount,
       CAST(round(tolls_amount, 9) AS DECIMAL(38,9)) AS tolls_amount,
       CAST(round(ehail_fee, 9) AS DECIMAL(38,9)) AS ehail_fee,
       CAST(round(improvement_surcharge, 9) AS DECIMAL(38,9)) AS improvement_surcharge,
       CAST(round(total_amount, 9) AS DECIMAL(38,9)) AS total_amount,
       CAST(coalesce(payment_type, 0) AS BIGINT) AS payment_type,
       {_PAYMENT_CASE} AS payment_type_description
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY VendorID, lpep_pickup_datetime
        ORDER BY lpep_dropoff_datetime NULLS FIRST, store_and_fwd_flag NULLS FIRST,
                 RatecodeID NULLS FIRST, PULocationID NULLS FIRST, DOLocationID NULLS FIRST,
                 passenger_count NULLS FIRST, trip_distance NULLS FIRST, fare_amount NULLS FIRST,
                 extra NULLS FIRST, mta_tax NULLS FIRST, tip_amount NULLS FIRST,
                 tolls_amount NULLS FIRST, ehail_fee NULLS FIRST, improvement_surcharge NULLS FIRST,
                 total_amount NULLS FIRST, payment_type NULLS FIRST, trip_type NULLS FIRST,
                 congestion_surcharge NULLS FIRST, source_file NULLS FIRST) AS rn
    FROM green_trips
    WHERE VendorID IS NOT NULL
) AS kept
WHERE rn = 1
"""

STG_YELLOW_TRIPS_SQL = f"""
SELECT md5(CAST(VendorID AS VARCHAR) || '-' || tpep_pickup_datetime) AS tripid,
       CAST(VendorID AS BIGINT) AS vendorid,
       CAST(RatecodeID AS BIGINT) AS ratecodeid,
       CAST(PULocationID AS BIGINT) AS pickup_locationid,
       CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
       try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
       try_strptime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_datetime,
       store_and_fwd_flag,
       CAST(passenger_count AS BIGINT) AS passenger_count,
       CAST(round(trip_distance, 9) AS DECIMAL(38,9)) AS trip_distance,
       CAST(1 AS BIGINT) AS trip_type,
       CAST(round(fare_amount, 9) AS DECIMAL(38,9)) AS fare_amount,
       CAST(round(extra, 9) AS DECIMAL(38,9)) AS extra,
       CAST(round(mta_tax, 9) AS DECIMAL(38,9)) AS mta_tax,
       CAST(round(tip_amount, 9) AS DECIMAL(38,9)) AS tip_amount,
       CAST(round(tolls_amount, 9) AS DECIMAL(38,9)) AS tolls_amount,
       CAST(0 AS DECIMAL(38,9)) AS ehail_fee,
       CAST(round(improvement_surcharge, 9) AS DECIMAL(38,9)) AS improvement_surcharge,
       CAST(round(total_amount, 9) AS DECIMAL(38,9)) AS total_amount,
       CAST(coalesce(payment_type, 0) AS BIGINT) AS payment_type,
       {_PAYMENT_CASE} AS payment_type_description
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY VendorID, tpep_pickup_datetime
        ORDER BY tpep_dropoff_datetime NULLS FIRST, store_and_fwd_flag NULLS FIRST,
                 RatecodeID NULLS FIRST, PULocationID NULLS FIRST, DOLocationID NULLS FIRST,
                 passenger_count NULLS FIRST, trip_distance NULLS FIRST, fare_amount NULLS FIRST,
                 extra NULLS FIRST, mta_tax NULLS FIRST, tip_amount NULLS FIRST,
                 tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST,
                 total_amount NULLS FIRST, payment_type NULLS FIRST, source_file NULLS FIRST) AS rn
    FROM yellow_trips
    WHERE VendorID IS NOT NULL
) AS kept
WHERE rn = 1
"""

STG_FHV_TRIPS_SQL = """
SELECT CAST(PULocationID AS BIGINT) AS pickup_locationid,
       CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
       try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
       try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_datetime,
       dispatching_base_num,
       affiliated_base_number,
       sr_flag
FROM fhv_trips
WHERE dispatching_base_num IS NOT NULL
"""
