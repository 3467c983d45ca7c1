"""Ride documents and API ride records: normalization, picking, keyed,
merge, snapshot and cursor-incremental loads, masking and type detection."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.casts import parse_time
from tripflow.operators.nested import (
    child_rows,
    detect_text_types,
    flatten_structs,
    normalize_columns,
    normalized_names,
    source_row_id,
)
from tripflow.session import fresh_dir, use_utc
from tripflow.sinks.loads import CursorLoad, append_snapshot, insert_new_keys, merge_by_key, path_exists
from tripflow.sinks.tables import as_table
from tripflow.sources.tables import API_RIDES, NESTED_RIDES, RawTables, table_path

PARENT_COLUMNS = (
    "vendor_name",
    "record_hash",
    "time__pickup",
    "time__dropoff",
    "coordinates__start__lon",
    "coordinates__start__lat",
    "coordinates__end__lon",
    "coordinates__end__lat",
    "load_time",
    "row_id",
)
CHILD_COLUMNS = ("record_hash", "load_time", "list_idx", "name", "rating", "parent_row_id")


def read_landed_rides(spark: SparkSession, path: str) -> DataFrame:
    """Ride documents with ``row_id`` (stable per stored row) and ``load_time``."""
    use_utc(spark)
    raw = spark.read.parquet(path)
    return raw.select(
        "*",
        source_row_id().alias("row_id"),
        F.col("extracted_at").alias("load_time"),
    )


def ride_parents(landed: DataFrame) -> DataFrame:
    """Parent table: nested fields as '__' path columns; the list is left out."""
    flat = flatten_structs(landed.drop("extracted_at"))
    return flat.select(*PARENT_COLUMNS)


def ride_passengers(landed: DataFrame) -> DataFrame:
    """Child table: one row per passenger with its parent row id and position."""
    return child_rows(
        landed,
        "passengers",
        ["record_hash", "load_time", F.col("row_id").alias("parent_row_id")],
    ).select(*CHILD_COLUMNS)


def nested_ride_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten ride documents into tables ``rides`` and ``rides__passengers`` in one load."""
    landed = read_landed_rides(spark, table_path(data_dir, NESTED_RIDES))
    as_table(ride_passengers(landed), "rides__passengers")
    return as_table(ride_parents(landed), "rides")


def nested_ride_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = read_landed_rides(spark, table_path(data_dir, NESTED_RIDES))
    return ride_passengers(landed)


def pick_ride_columns(rides: DataFrame) -> DataFrame:
    """Nested paths picked into named, typed columns."""
    passengers = F.col("passengers")
    return rides.select(
        "record_hash",
        "vendor_name",
        parse_time("time.pickup").alias("pickup_time"),
        parse_time("time.dropoff").alias("dropoff_time"),
        F.col("coordinates.start.lon").alias("start_lon"),
        F.col("coordinates.start.lat").alias("start_lat"),
        F.col("coordinates.end.lon").alias("end_lon"),
        F.col("coordinates.end.lat").alias("end_lat"),
        F.when(passengers.isNotNull(), F.size(passengers)).cast("int").alias("passenger_count"),
        "extracted_at",
    )


def ride_coordinates_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    return pick_ride_columns(RawTables(spark, data_dir).nested_rides())


# First offered row per key: earliest extraction, then least dropoff time
# (NULLs first); the remaining columns only make the choice deterministic.
PICK_ORDER = (
    "extracted_at",
    "dropoff_time",
    "pickup_time",
    "vendor_name",
    "start_lon",
    "start_lat",
    "end_lon",
    "end_lat",
    "passenger_count",
)


def keyed_ride_insert(spark: SparkSession, data_dir: str, table_path_: str | None = None) -> DataFrame:
    """Insert picked rides into a table keyed by record_hash; later keys are rejected."""
    path = table_path_ or fresh_dir(spark, "rides_keyed")
    picked = pick_ride_columns(RawTables(spark, data_dir).nested_rides())
    order = [F.col(c).asc_nulls_first() for c in PICK_ORDER]
    report = insert_new_keys(spark, path, picked, "record_hash", order)
    spark.createDataFrame(
        [(report.offered, report.inserted, report.rejected)],
        "offered bigint, inserted bigint, rejected bigint",
    ).write.mode("append").parquet(f"{path}_load_report")
    return spark.read.parquet(path)


def mask_text(c: Column | str, secret: str) -> Column:
    """Keyed one-way mask: equal texts give equal masks, NULL stays NULL.

    The mask is the keyed SHA-256 written in marks, so it can never contain a
    word or a digit of the name, and it cannot be reversed without the secret.
    """
    c = F.col(c) if isinstance(c, str) else c
    digest = F.sha2(F.concat(F.lit(secret), F.lit("\x1f"), c), 256)
    parts = [F.conv(F.substring(digest, i, 15), 16, 10) for i in (1, 16, 31, 46)]
    return F.when(c.isNotNull(), F.translate(F.concat_ws("", *parts), "0123456789", "!#$%&*+=?@"))


DEFAULT_MASK_SECRET_CONF = "spark.tripflow.maskSecret"


def mask_secret(spark: SparkSession) -> str:
    """The masking secret from the session conf; without one, masks only join within a run."""
    return spark.conf.get(DEFAULT_MASK_SECRET_CONF, None) or secrets.token_hex(32)


def passenger_name_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = read_landed_rides(spark, table_path(data_dir, NESTED_RIDES))
    secret = mask_secret(spark)
    return ride_passengers(landed).select(
        "record_hash", "list_idx", mask_text("name", secret).alias("name_masked"), "rating"
    )


MERGE_COLUMNS = PARENT_COLUMNS[:-1]


def merge_children(spark: SparkSession, path: str, incoming: DataFrame, parents: DataFrame) -> None:
    """Keep the children of all current parents: earlier ones of untouched rides and new ones."""
    both = incoming
    if path_exists(spark, path):
        both = spark.read.schema(incoming.schema).parquet(path).unionByName(incoming).dropDuplicates(["parent_row_id", "list_idx"])
    current = both.join(parents.select(F.col("row_id").alias("parent_row_id")), "parent_row_id", "left_semi")
    staging = fresh_dir(spark, "ride_children")
    current.select(*incoming.columns).write.parquet(staging)
    spark.read.schema(incoming.schema).parquet(staging).write.mode("overwrite").parquet(path)


def ride_merge_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge ride loads by record_hash (latest load wins); children follow their parents."""
    target = target or fresh_dir(spark, "rides_merged")
    landed = read_landed_rides(spark, table_path(data_dir, NESTED_RIDES))
    merged = merge_by_key(spark, target, ride_parents(landed), "record_hash", "load_time", ["row_id"])
    merge_children(spark, f"{target}__passengers", ride_passengers(landed), merged)
    return merged.select(*MERGE_COLUMNS)


TRACKED = ("vendor_name", "time", "coordinates", "passengers")


def ride_snapshot_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Version history of each ride, appended load by load under ``target``.

    The stored rides form one load here; each later load passed to
    :func:`tripflow.sinks.loads.append_snapshot` closes the versions it
    supersedes and rewrites only the key buckets it touches.
    """
    target = target or fresh_dir(spark, "ride_history")
    rides = RawTables(spark, data_dir).nested_rides()
    history = append_snapshot(spark, target, rides, "record_hash", "extracted_at", TRACKED)
    return history.select(
        "record_hash",
        "valid_from",
        "valid_to",
        "vendor_name",
        F.col("time.pickup").alias("time__pickup"),
        F.col("time.dropoff").alias("time__dropoff"),
        F.col("coordinates.end.lon").alias("coordinates__end__lon"),
        F.col("coordinates.end.lat").alias("coordinates__end__lat"),
        "passengers",
    )


# --- API ride records ------------------------------------------------------


def column_name_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source column names of the API rides with their snake-case names."""
    names = RawTables(spark, data_dir).api_rides().columns
    return spark.createDataFrame(normalized_names(names), "original_name string, normalized_name string")


def text_type_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect_text_types(RawTables(spark, data_dir).api_rides())


API_CURSOR_SOURCE = "Trip_Dropoff_DateTime"


def api_rides_landed(rides: DataFrame) -> DataFrame:
    """API rides with normalized names plus the parsed cursor ``_cursor``."""
    return normalize_columns(rides.withColumn("_cursor", parse_time(API_CURSOR_SOURCE)), keep=["_cursor"])


def incremental_cursor_load(
    spark: SparkSession,
    data_dir: str,
    initial_value: str = "2023-06-01 00:00:00",
    target: str | None = None,
) -> DataFrame:
    """Load all API fetch runs, each only past the cursor that the runs before it leave."""
    root = target or fresh_dir(spark, "api_rides_incremental")
    rides = api_rides_landed(RawTables(spark, data_dir).read(API_RIDES))
    data_columns = [c for c in rides.columns if c not in ("_cursor", "fetched_at")]
    load = CursorLoad(f"{root}/rides", f"{root}/_cursor_state", "_cursor", data_columns, initial_value)
    load.run_backlog(spark, rides, "fetched_at")
    if not path_exists(spark, load.target):  # no ride is newer than the initial value
        return rides.drop("_cursor").limit(0)
    return spark.read.parquet(load.target).drop("_cursor")


# --- reference SQL (DuckDB) over the raw tables, used to test the plans ----

RIDE_COORDINATES_PICK_SQL = """
SELECT record_hash, vendor_name,
       try_strptime("time".pickup, '%Y-%m-%d %H:%M:%S') AS pickup_time,
       try_strptime("time".dropoff, '%Y-%m-%d %H:%M:%S') AS dropoff_time,
       coordinates."start".lon AS start_lon, coordinates."start".lat AS start_lat,
       coordinates."end".lon AS end_lon, coordinates."end".lat AS end_lat,
       CAST(len(passengers) AS INTEGER) AS passenger_count, extracted_at
FROM nested_rides
"""

KEYED_RIDE_INSERT_SQL = f"""
SELECT record_hash, vendor_name, pickup_time, dropoff_time, start_lon, start_lat, end_lon, end_lat,
       passenger_count, extracted_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY record_hash
        ORDER BY extracted_at, dropoff_time NULLS FIRST, pickup_time NULLS FIRST, vendor_name NULLS FIRST,
                 start_lon NULLS FIRST, start_lat NULLS FIRST, end_lon NULLS FIRST, end_lat NULLS FIRST,
                 passenger_count NULLS FIRST) AS rn
    FROM ({RIDE_COORDINATES_PICK_SQL}) AS p
    WHERE record_hash IS NOT NULL
) AS r
WHERE rn = 1
"""

RIDE_SNAPSHOT_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT record_hash, extracted_at, vendor_name, "time", coordinates, passengers FROM nested_rides),
     l AS (
        SELECT *, lag(extracted_at) OVER w AS p_ts, lag(vendor_name) OVER w AS p_vendor,
               lag("time") OVER w AS p_time, lag(coordinates) OVER w AS p_coordinates,
               lag(passengers) OVER w AS p_passengers
        FROM d
        WINDOW w AS (PARTITION BY record_hash ORDER BY extracted_at, vendor_name NULLS FIRST,
                     "time" NULLS FIRST, coordinates NULLS FIRST, passengers NULLS FIRST)),
     v AS (
        SELECT * FROM l
        WHERE p_ts IS NULL
           OR NOT (vendor_name IS NOT DISTINCT FROM p_vendor AND "time" IS NOT DISTINCT FROM p_time
                   AND coordinates IS NOT DISTINCT FROM p_coordinates
                   AND passengers IS NOT DISTINCT FROM p_passengers))
SELECT record_hash, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY record_hash ORDER BY extracted_at) AS valid_to,
       vendor_name, "time".pickup AS time__pickup, "time".dropoff AS time__dropoff,
       coordinates."end".lon AS coordinates__end__lon, coordinates."end".lat AS coordinates__end__lat,
       passengers
FROM v
"""

COLUMN_NAME_NORMALIZATION_SQL = r"""
SELECT column_name AS original_name,
       lower(regexp_replace(regexp_replace(column_name, '([a-z0-9])([A-Z])', '\1_\2', 'g'),
                            '([A-Z])([A-Z][a-z])', '\1_\2', 'g')) AS normalized_name
FROM (DESCRIBE api_rides)
"""

# The text columns of the API ride records.
API_TEXT_COLUMNS = (
    "Payment_Type",
    "Rate_Code",
    "Trip_Dropoff_DateTime",
    "Trip_Pickup_DateTime",
    "store_and_forward",
    "vendor_name",
)


def _detect_sql(c: str) -> str:
    n = f"count({c})"
    return f"""
    SELECT '{c}' AS column_name,
           CASE WHEN {n} = 0 THEN 'null'
                WHEN count(*) FILTER (WHERE try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL) = {n} THEN 'timestamp'
                WHEN count(*) FILTER (WHERE regexp_full_match({c}, '[+-]?[0-9]+')) = {n} THEN 'bigint'
                WHEN count(*) FILTER (WHERE regexp_full_match({c}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')) = {n}
                     THEN 'double'
                WHEN count(*) FILTER (WHERE lower({c}) IN ('true', 'false')) = {n} THEN 'boolean'
                ELSE 'string' END AS detected_type,
           {n} AS non_null
    FROM api_rides"""


TEXT_TYPE_DETECTION_SQL = " UNION ALL ".join(_detect_sql(c) for c in API_TEXT_COLUMNS)
