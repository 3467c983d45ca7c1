"""Ad-hoc analytical queries over the raw trip tables.

Literals of the original questions (days, months, zone names, thresholds)
are parameters with the project's values as defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.casts import fractional_hours_between, parse_time, text_time_range
from tripflow.functions.expressions import file_period
from tripflow.operators.relational import bounded_broadcast
from tripflow.plans.staging import STG_GREEN_TRIPS_SQL, stage_cab_trips
from tripflow.sources.tables import RawTables


def _ts(value: str | dt.date | dt.datetime) -> F.Column:
    return F.to_timestamp(F.lit(str(value)))


def in_range(c: F.Column | str, start, end) -> F.Column:
    """Half-open [start, end) on a timestamp column."""
    c = F.col(c) if isinstance(c, str) else c
    return (c >= _ts(start)) & (c < _ts(end))


def _next_day(day: str) -> str:
    return str(dt.date.fromisoformat(str(day)) + dt.timedelta(days=1))


# Trip distance bands in miles: <=1, (1,3], (3,7], (7,10], >10.
DISTANCE_BANDS = ("0-1", "1-3", "3-7", "7-10", "10+")


def distance_band(d: F.Column) -> F.Column:
    """Band of a trip distance: <=1, (1,3], (3,7], (7,10], >10; NULL for NULL."""
    return (
        F.when(d <= 1, "0-1")
        .when(d <= 3, "1-3")
        .when(d <= 7, "3-7")
        .when(d <= 10, "7-10")
        .when(d > 10, "10+")
    )


def distance_band_counts_of(green: DataFrame, start: str, end: str) -> DataFrame:
    """Trips per distance band in one pass; empty bands report 0."""
    pickup = parse_time("lpep_pickup_datetime")
    dropoff = parse_time("lpep_dropoff_datetime")
    counts = (
        green.where(text_time_range("lpep_pickup_datetime", start=start))
        .where(text_time_range("lpep_dropoff_datetime", end=end))
        .where((pickup >= _ts(start)) & (dropoff < _ts(end)))
        .select(distance_band(F.col("trip_distance")).alias("band"))
        .where(F.col("band").isNotNull())
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    bands = green.sparkSession.createDataFrame([(b,) for b in DISTANCE_BANDS], "band string")
    # At most five rows, one per band.
    return bands.join(F.broadcast(counts), "band", "left").select(
        "band", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")
    )


def top_pickup_times_by_distance_of(green: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pickup timestamps with the longest trip; ties go to the earlier time."""
    return (
        green.select(parse_time("lpep_pickup_datetime").alias("pickup_datetime"), "trip_distance")
        .where(F.col("pickup_datetime").isNotNull() & F.col("trip_distance").isNotNull())
        .groupBy("pickup_datetime")
        .agg(F.max("trip_distance").alias("max_distance"))
        .orderBy(F.col("max_distance").desc(), F.col("pickup_datetime").asc())
        .limit(k)
    )


def busy_pickup_zones_day_of(
    green: DataFrame, zones: DataFrame, day: str, min_total: float
) -> DataFrame:
    """Pickup zone names whose trips that day total more than ``min_total``."""
    trips = green.where(text_time_range("lpep_pickup_datetime", day, _next_day(day))).where(
        in_range(parse_time("lpep_pickup_datetime"), day, _next_day(day))
    )
    z = bounded_broadcast(zones.select("locationid", "zone"))
    return (
        trips.join(z, trips["PULocationID"] == z["locationid"], "left")
        .groupBy("zone")
        .agg(F.sum("total_amount").cast("double").alias("total_amount_sum"))
        .where(F.col("total_amount_sum") > min_total)
    )


def largest_tip_dropoff_zone_of(
    green: DataFrame, zones: DataFrame, pickup_zone: DataFrame, start: str, end: str
) -> DataFrame:
    """Dropoff zone(s) of the largest tip from a named pickup zone in [start, end).

    ``pickup_zone`` is a one-row DataFrame holding the zone name. The zone
    filter is a semi-join on ids, and the maximum tip is a one-row aggregate
    joined back by value, so no step gathers the trips in one place.
    """
    z = bounded_broadcast(zones.select("locationid", "zone"))
    # The named zone and its ids are subsets of the zone lookup, bounded above.
    ids = z.join(F.broadcast(pickup_zone.select("zone").distinct()), "zone", "left_semi")
    candidates = (
        green.where(text_time_range("lpep_pickup_datetime", start, end))
        .where(in_range(parse_time("lpep_pickup_datetime"), start, end))
    ).join(
        F.broadcast(ids.select(F.col("locationid").alias("_pu"))),
        F.col("PULocationID") == F.col("_pu"),
        "left_semi",
    )
    top = candidates.agg(F.max("tip_amount").alias("_m")).where(F.col("_m").isNotNull())
    # ``top`` is a one-row aggregate.
    best = candidates.join(F.broadcast(top), F.col("tip_amount") == F.col("_m"), "inner")
    return (
        best.join(z, best["DOLocationID"] == z["locationid"], "left")
        .select(F.col("zone").alias("dropoff_zone"), F.col("tip_amount"))
        .distinct()
    )


def zero_fare_vendor_trips_of(yellow: DataFrame) -> DataFrame:
    return yellow.where((F.col("fare_amount") == 0) & F.col("VendorID").isNotNull()).agg(
        F.count(F.lit(1)).alias("trips")
    )


def trips_on_day_of(yellow: DataFrame, day: str) -> DataFrame:
    pickup = parse_time("tpep_pickup_datetime")
    return (
        yellow.where(text_time_range("tpep_pickup_datetime", day, _next_day(day)))
        .where(in_range(pickup, day, _next_day(day)))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def longest_trip_hours_of(yellow: DataFrame) -> DataFrame:
    hours = fractional_hours_between(
        parse_time("tpep_pickup_datetime"), parse_time("tpep_dropoff_datetime")
    )
    return yellow.agg(F.max(hours).cast("double").alias("max_hours"))


def least_frequent_pickup_zone_of(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone name(s) with the fewest trips among zones that have trips."""
    z = bounded_broadcast(zones.select("locationid", "zone"))
    counts = (
        yellow.join(z, yellow["PULocationID"] == z["locationid"], "inner")
        .groupBy("zone")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    fewest = counts.agg(F.min("trips").alias("_min"))
    # ``fewest`` is a one-row aggregate.
    return counts.join(F.broadcast(fewest), F.col("trips") == F.col("_min"), "inner").select(
        "zone", "trips"
    )


def fhv_trips_for_bases_of(fhv: DataFrame, from_date: str, to_date: str, bases: list[str]) -> DataFrame:
    dropoff_day = F.to_date(parse_time("dropoff_datetime"))
    return fhv.where(text_time_range("dropoff_datetime", from_date, _next_day(to_date))).where(
        dropoff_day.between(F.lit(from_date).cast("date"), F.lit(to_date).cast("date"))
        & F.col("dispatching_base_num").isin(*bases)
    ).agg(F.count(F.lit(1)).alias("trips"))


def raw_trips_by_service(tables: RawTables, columns: list[str]) -> DataFrame:
    """The three raw trip tables stacked, with a 'service' column."""
    parts = [
        tables.green().select(*columns).withColumn("service", F.lit("green")),
        tables.yellow().select(*columns).withColumn("service", F.lit("yellow")),
        tables.fhv().select(*columns).withColumn("service", F.lit("fhv")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _with_file_period(df: DataFrame) -> DataFrame:
    year, month = file_period("source_file")
    return df.withColumns({"year": year, "month": month})


def rows_per_service_period_of(raw: DataFrame) -> DataFrame:
    return (
        _with_file_period(raw)
        .groupBy("service", "year", "month")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def approx_distinct_pickup_zones_of(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct pickup ids per service and file month."""
    return (
        _with_file_period(raw)
        .groupBy("service", "year", "month")
        .agg(F.approx_count_distinct("PULocationID", rsd).cast("bigint").alias("approx_distinct"))
    )


def recent_days_window_of(staged: DataFrame, as_of: str, days: int) -> DataFrame:
    """Staged trips picked up in the ``days`` days before ``as_of`` (midnight UTC)."""
    start = dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=days)
    return staged.where(in_range("pickup_datetime", start, as_of))


def source_freshness_of(
    tables: RawTables, as_of: str, error_after_hours: float
) -> DataFrame:
    """Per raw source: newest pickup up to ``as_of``, its age in hours, and a status."""
    sources = [
        (tables.green(), "green", "lpep_pickup_datetime"),
        (tables.yellow(), "yellow", "tpep_pickup_datetime"),
        (tables.fhv(), "fhv", "pickup_datetime"),
    ]
    # Pickups after as_of are ignored; the same bound as a text range reaches the scan.
    until = (dt.datetime.fromisoformat(str(as_of)) + dt.timedelta(seconds=1)).strftime("%Y-%m-%d %H:%M:%S")
    parts = [
        df.where(text_time_range(col, end=until)).select(F.lit(name).alias("service"), parse_time(col).alias("pickup"))
        for df, name, col in sources
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    limit = _ts(as_of)
    newest = stacked.where(F.col("pickup") <= limit).groupBy("service").agg(
        F.max("pickup").alias("newest_pickup")
    )
    services = tables.spark.createDataFrame([(s,) for _, s, _ in sources], "service string")
    age = (F.unix_micros(limit) - F.unix_micros("newest_pickup")) / F.lit(3_600_000_000.0)
    return (
        services.join(newest, "service", "left")
        .withColumn("age_hours", age.cast("double"))
        .withColumn(
            "status",
            F.when(F.col("age_hours") <= error_after_hours, "pass").otherwise("error"),
        )
        .select("service", "newest_pickup", "age_hours", "status")
    )


# --- jobs over raw tables --------------------------------------------------


def distance_band_counts(
    spark: SparkSession, data_dir: str, start: str = "2019-10-01", end: str = "2019-11-01"
) -> DataFrame:
    """Green trips of one month per distance band."""
    return distance_band_counts_of(RawTables(spark, data_dir).green(), start, end)


def top_pickup_times_by_distance(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return top_pickup_times_by_distance_of(RawTables(spark, data_dir).green(), k)


def busy_pickup_zones_day(
    spark: SparkSession, data_dir: str, day: str = "2019-10-18", min_total: float = 13000.0
) -> DataFrame:
    t = RawTables(spark, data_dir)
    return busy_pickup_zones_day_of(t.green(), t.zones(), day, min_total)


# Default pickup zone of the largest-tip question, by location id.
DEFAULT_TIP_ZONE_ID = 74


def largest_tip_dropoff_zone(
    spark: SparkSession,
    data_dir: str,
    pickup_zone: str | None = None,
    start: str = "2019-10-01",
    end: str = "2019-11-01",
) -> DataFrame:
    """Dropoff zone of the month's largest tip from ``pickup_zone`` (default: zone 74's name)."""
    t = RawTables(spark, data_dir)
    if pickup_zone is None:
        name = t.zones().where(F.col("locationid") == DEFAULT_TIP_ZONE_ID).select("zone")
    else:
        name = spark.createDataFrame([(pickup_zone,)], "zone string")
    return largest_tip_dropoff_zone_of(t.green(), t.zones(), name, start, end)


def zero_fare_vendor_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return zero_fare_vendor_trips_of(RawTables(spark, data_dir).yellow())


def trips_on_day(spark: SparkSession, data_dir: str, day: str = "2020-01-15") -> DataFrame:
    return trips_on_day_of(RawTables(spark, data_dir).yellow(), day)


def trips_on_day_sql(spark: SparkSession, data_dir: str, day: str = "2020-01-15") -> DataFrame:
    """The same count written in Spark SQL over a temporary view, with a bound parameter."""
    RawTables(spark, data_dir).yellow().createOrReplaceTempView("yellow_trips_raw")
    return spark.sql(
        "SELECT count(*) AS trips FROM yellow_trips_raw "
        "WHERE try_to_timestamp(tpep_pickup_datetime, 'yyyy-MM-dd HH:mm:ss') >= to_timestamp(:day) "
        "AND try_to_timestamp(tpep_pickup_datetime, 'yyyy-MM-dd HH:mm:ss') "
        "< to_timestamp(:day) + INTERVAL 1 DAY",
        args={"day": day},
    )


def longest_trip_hours_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest yellow trip in hours, written in Spark SQL over a temporary view."""
    RawTables(spark, data_dir).yellow().createOrReplaceTempView("yellow_trips_raw")
    return spark.sql(
        "SELECT CAST(max((unix_timestamp(try_to_timestamp(tpep_dropoff_datetime, 'yyyy-MM-dd HH:mm:ss')) "
        "- unix_timestamp(try_to_timestamp(tpep_pickup_datetime, 'yyyy-MM-dd HH:mm:ss'))) / 3600.0) AS DOUBLE) "
        "AS max_hours FROM yellow_trips_raw"
    )


def least_frequent_pickup_zone_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least frequent pickup zone name, written in Spark SQL."""
    tables = RawTables(spark, data_dir)
    tables.yellow().createOrReplaceTempView("yellow_trips_raw")
    tables.zones().createOrReplaceTempView("zones_raw")
    return spark.sql(
        """
        WITH counts AS (
            SELECT z.zone, count(*) AS trips
            FROM yellow_trips_raw AS y JOIN zones_raw AS z ON y.PULocationID = z.locationid
            GROUP BY z.zone)
        SELECT zone, trips FROM counts WHERE trips = (SELECT min(trips) FROM counts)
        """
    )


def longest_trip_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return longest_trip_hours_of(RawTables(spark, data_dir).yellow())


def least_frequent_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return least_frequent_pickup_zone_of(t.yellow(), t.zones())


def fhv_trips_for_bases(
    spark: SparkSession,
    data_dir: str,
    from_date: str = "2019-03-01",
    to_date: str = "2019-03-31",
    bases: list[str] | None = None,
) -> DataFrame:
    return fhv_trips_for_bases_of(
        RawTables(spark, data_dir).fhv(), from_date, to_date, bases or ["B90312"]
    )


def rows_per_service_period(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_trips_by_service(RawTables(spark, data_dir), ["source_file"])
    return rows_per_service_period_of(raw)


def approx_distinct_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_trips_by_service(RawTables(spark, data_dir), ["source_file", "PULocationID"])
    return approx_distinct_pickup_zones_of(raw)


def recent_days_window(
    spark: SparkSession, data_dir: str, as_of: str = "2019-11-01", days: int = 30
) -> DataFrame:
    raw = RawTables(spark, data_dir).green()
    start = dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=days)
    # The pickup text is part of the deduplication key, so filtering raw rows
    # on it before staging keeps or drops whole key groups: same result, and
    # the text range reaches the Parquet scan.
    raw = raw.where(text_time_range("lpep_pickup_datetime", start, as_of))
    return recent_days_window_of(stage_cab_trips(raw, "green"), as_of, days)


def source_freshness_check(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2021-08-01 00:00:00",
    error_after_hours: float = 6.0,
) -> DataFrame:
    return source_freshness_of(RawTables(spark, data_dir), as_of, error_after_hours)


# --- reference SQL (DuckDB) over the raw tables, used to test the plans ----

_TS = "'%Y-%m-%d %H:%M:%S'"

DISTANCE_BAND_COUNTS_SQL = f"""
WITH t AS (
    SELECT CASE WHEN trip_distance <= 1 THEN '0-1' WHEN trip_distance <= 3 THEN '1-3'
                WHEN trip_distance <= 7 THEN '3-7' WHEN trip_distance <= 10 THEN '7-10'
                WHEN trip_distance > 10 THEN '10+' END AS band
    FROM green_trips
    WHERE try_strptime(lpep_pickup_datetime, {_TS}) >= TIMESTAMP '2019-10-01'
      AND try_strptime(lpep_dropoff_datetime, {_TS}) < TIMESTAMP '2019-11-01'),
     b AS (SELECT unnest(['0-1', '1-3', '3-7', '7-10', '10+']) AS band)
SELECT b.band, CAST(count(t.band) AS BIGINT) AS trips
FROM b LEFT JOIN t ON b.band = t.band
GROUP BY b.band
"""

TOP_PICKUP_TIMES_BY_DISTANCE_SQL = f"""
SELECT try_strptime(lpep_pickup_datetime, {_TS}) AS pickup_datetime, max(trip_distance) AS max_distance
FROM green_trips
WHERE try_strptime(lpep_pickup_datetime, {_TS}) IS NOT NULL AND trip_distance IS NOT NULL
GROUP BY 1
ORDER BY max_distance DESC, pickup_datetime
LIMIT 5
"""

BUSY_PICKUP_ZONES_DAY_SQL = f"""
SELECT z.zone, CAST(sum(g.total_amount) AS DOUBLE) AS total_amount_sum
FROM green_trips AS g LEFT JOIN zones AS z ON g.PULocationID = z.locationid
WHERE try_strptime(g.lpep_pickup_datetime, {_TS}) >= TIMESTAMP '2019-10-18'
  AND try_strptime(g.lpep_pickup_datetime, {_TS}) < TIMESTAMP '2019-10-19'
GROUP BY z.zone
HAVING sum(g.total_amount) > 13000
"""

LARGEST_TIP_DROPOFF_ZONE_SQL = f"""
WITH c AS (
    SELECT * FROM green_trips
    WHERE try_strptime(lpep_pickup_datetime, {_TS}) >= TIMESTAMP '2019-10-01'
      AND try_strptime(lpep_pickup_datetime, {_TS}) < TIMESTAMP '2019-11-01'
      AND PULocationID IN (SELECT locationid FROM zones
                           WHERE zone = (SELECT zone FROM zones WHERE locationid = 74)))
SELECT DISTINCT z.zone AS dropoff_zone, c.tip_amount
FROM c LEFT JOIN zones AS z ON c.DOLocationID = z.locationid
WHERE c.tip_amount = (SELECT max(tip_amount) FROM c)
"""

ZERO_FARE_VENDOR_TRIPS_SQL = """
SELECT count(*) AS trips FROM yellow_trips WHERE fare_amount = 0 AND VendorID IS NOT NULL
"""

TRIPS_ON_DAY_SQL = f"""
SELECT count(*) AS trips FROM yellow_trips
WHERE CAST(try_strptime(tpep_pickup_datetime, {_TS}) AS DATE) = DATE '2020-01-15'
"""

LONGEST_TRIP_HOURS_SQL = f"""
SELECT max(date_diff('second', try_strptime(tpep_pickup_datetime, {_TS}),
                     try_strptime(tpep_dropoff_datetime, {_TS})) / 3600.0) AS max_hours
FROM yellow_trips
"""

LEAST_FREQUENT_PICKUP_ZONE_SQL = """
WITH c AS (
    SELECT z.zone, count(*) AS trips
    FROM yellow_trips AS y JOIN zones AS z ON y.PULocationID = z.locationid
    GROUP BY z.zone)
SELECT zone, trips FROM c WHERE trips = (SELECT min(trips) FROM c)
"""

FHV_TRIPS_FOR_BASES_SQL = f"""
SELECT count(*) AS trips FROM fhv_trips
WHERE CAST(try_strptime(dropoff_datetime, {_TS}) AS DATE) BETWEEN DATE '2019-03-01' AND DATE '2019-03-31'
  AND dispatching_base_num IN ('B90312')
"""

_RAW_BY_SERVICE_SQL = """
SELECT 'green' AS service, source_file, PULocationID FROM green_trips
UNION ALL SELECT 'yellow', source_file, PULocationID FROM yellow_trips
UNION ALL SELECT 'fhv', source_file, PULocationID FROM fhv_trips
"""

ROWS_PER_SERVICE_PERIOD_SQL = f"""
SELECT service,
       CAST(regexp_extract(source_file, '_([0-9]{{4}})-([0-9]{{2}})', 1) AS INTEGER) AS year,
       CAST(regexp_extract(source_file, '_([0-9]{{4}})-([0-9]{{2}})', 2) AS INTEGER) AS month,
       count(*) AS rows
FROM ({_RAW_BY_SERVICE_SQL}) AS r
GROUP BY 1, 2, 3
"""

RECENT_DAYS_WINDOW_SQL = f"""
SELECT * FROM ({STG_GREEN_TRIPS_SQL}) AS s
WHERE pickup_datetime >= TIMESTAMP '2019-10-02' AND pickup_datetime < TIMESTAMP '2019-11-01'
"""

SOURCE_FRESHNESS_CHECK_SQL = f"""
WITH p AS (
    SELECT 'green' AS service, try_strptime(lpep_pickup_datetime, {_TS}) AS t FROM green_trips
    UNION ALL SELECT 'yellow', try_strptime(tpep_pickup_datetime, {_TS}) FROM yellow_trips
    UNION ALL SELECT 'fhv', try_strptime(pickup_datetime, {_TS}) FROM fhv_trips),
     n AS (SELECT service, max(t) AS newest_pickup FROM p WHERE t <= TIMESTAMP '2021-08-01' GROUP BY 1)
SELECT service, newest_pickup,
       CAST(date_diff('microsecond', newest_pickup, TIMESTAMP '2021-08-01') / 3600000000.0 AS DOUBLE) AS age_hours,
       CASE WHEN date_diff('microsecond', newest_pickup, TIMESTAMP '2021-08-01') / 3600000000.0 > 6
            THEN 'error' ELSE 'pass' END AS status
FROM n
"""
