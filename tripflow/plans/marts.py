"""Marts over the trip fact and the for-hire trip table.

Every mart is one aggregation plan: the fact's partial aggregates are
combined map-side before the shuffle, so hot zones or months do not pile
up in one task. Percentiles are exact by default and approximate where
asked for; exact ones keep one count per distinct value and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.casts import MONEY, whole_seconds_between
from tripflow.functions.expressions import growth_percent, month_start, quarter_label
from tripflow.operators.relational import bounded_broadcast, top_n_per_group
from tripflow.plans.core import DIM_FHV_TRIPS_SQL, FACT_TRIPS_SQL, build_dim_zones, dim_fhv_trips_plan, fact_trips_plan
from tripflow.plans.staging import STG_FHV_TRIPS_SQL, stage_fhv_trips
from tripflow.sinks.tables import as_table, qualified
from tripflow.sources.tables import RawTables

REVENUE_PARTS = (
    ("fare", "fare_amount"),
    ("extra", "extra"),
    ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("ehail_fee", "ehail_fee"),
    ("improvement_surcharge", "improvement_surcharge"),
    ("total_amount", "total_amount"),
)

# Fare percentiles reported per service and month, and the payment types that count as paid.
FARE_PERCENTILES = (0.97, 0.95, 0.90)
PAID_DESCRIPTIONS = ("Cash", "Credit card")


def monthly_zone_revenue_of(fact: DataFrame) -> DataFrame:
    """Revenue components, trips and means per pickup zone name, month and service."""
    aggs = [F.sum(src).cast(MONEY).alias(f"revenue_monthly_{name}") for name, src in REVENUE_PARTS]
    return fact.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        *aggs,
        F.count("tripid").alias("total_monthly_trips"),
        F.avg("passenger_count").cast("double").alias("avg_monthly_passenger_count"),
        F.avg("trip_distance").cast("double").alias("avg_monthly_trip_distance"),
    )


def quarterly_revenue(fact: DataFrame, min_year: int) -> DataFrame:
    """Revenue per service and pickup quarter, from ``min_year`` on.

    The year bound is a timestamp range, so it reaches the scan as a
    pushed filter when the fact is stored.
    """
    start = F.make_timestamp(F.lit(min_year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return (
        fact.where(F.col("pickup_datetime") >= start)
        .groupBy(
            "service_type",
            F.year("pickup_datetime").cast("int").alias("year"),
            F.quarter("pickup_datetime").cast("int").alias("quarter"),
        )
        .agg(F.sum("total_amount").cast(MONEY).alias("revenue"))
        .withColumn("year_quarter", quarter_label("year", "quarter"))
    )


GROWTH_COLUMNS = (
    "service_type",
    "year",
    "quarter",
    "year_quarter",
    "revenue",
    "prev_year_revenue",
    "yoy_growth_percentage",
)


def quarterly_revenue_growth_of(fact: DataFrame, min_year: int = 2019) -> DataFrame:
    """Each quarter against the same service's same quarter one year earlier.

    The per-quarter aggregate is windowed by (service, quarter) in year
    order; the previous row counts only when it is exactly one year earlier,
    so a missing year gives NULL instead of an older year.
    """
    q = quarterly_revenue(fact, min_year)
    w = Window.partitionBy("service_type", "quarter").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("revenue").over(w))
    return (
        q.withColumn("prev_year_revenue", prev)
        .withColumn("yoy_growth_percentage", growth_percent("revenue", "prev_year_revenue"))
        .select(*GROWTH_COLUMNS)
    )


def quarterly_revenue_growth_literal_of(fact: DataFrame, min_year: int = 2019) -> DataFrame:
    """Growth against the revenue four rows earlier in (service, quarter label) order.

    This reproduces a lag without partitions: it crosses services and skips
    over missing quarters. The ordering window runs over the per-quarter
    aggregate, whose size is services x quarters, not the trip volume.
    """
    q = quarterly_revenue(fact, min_year)
    w = Window.orderBy("service_type", "year_quarter")
    return (
        q.withColumn("prev_year_revenue", F.lag("revenue", 4).over(w))
        .withColumn("yoy_growth_percentage", growth_percent("revenue", "prev_year_revenue"))
        .select(*GROWTH_COLUMNS)
    )


def quarterly_growth_ranking_of(growth: DataFrame, year: int = 2020) -> DataFrame:
    """One year's quarters ranked by growth within each service (NULL growth last)."""
    w = Window.partitionBy("service_type", "year").orderBy(
        F.col("yoy_growth_percentage").desc_nulls_last()
    )
    return (
        growth.where(F.col("year") == year)
        .withColumn("growth_rank", F.rank().over(w).cast("int"))
        .select("service_type", "year", "quarter", "year_quarter", "yoy_growth_percentage", "growth_rank")
    )


def paid_trips(fact: DataFrame) -> DataFrame:
    """Trips with a positive fare and distance paid in cash or by card."""
    return fact.where(
        (F.col("fare_amount") > 0)
        & (F.col("trip_distance") > 0)
        & F.col("payment_type_description").isin(*PAID_DESCRIPTIONS)
    ).withColumns(
        {
            "year": F.year("pickup_datetime").cast("int"),
            "month": F.month("pickup_datetime").cast("int"),
        }
    )


FARE_GROUP = ("service_type", "year", "month")


def monthly_fare_percentiles_of(fact: DataFrame) -> DataFrame:
    """Exact continuous fare p97, p95, p90 per service, year and month."""
    p = F.percentile(F.col("fare_amount").cast("double"), list(FARE_PERCENTILES))
    return (
        paid_trips(fact)
        .groupBy(*FARE_GROUP)
        .agg(p.alias("_p"))
        .select(
            *FARE_GROUP,
            F.col("_p")[0].alias("fare_p97"),
            F.col("_p")[1].alias("fare_p95"),
            F.col("_p")[2].alias("fare_p90"),
        )
    )


def per_trip_fare_percentiles_of(fact: DataFrame) -> DataFrame:
    """Every kept trip with its group's fare percentiles.

    The percentiles are aggregated once per group and joined back on the
    group key, instead of a window that would hold a whole month in one task.
    """
    trips = paid_trips(fact)
    groups = monthly_fare_percentiles_of(fact)
    g = bounded_broadcast(groups).select(
        *[F.col(c).alias(f"_g_{c}") for c in FARE_GROUP], "fare_p97", "fare_p95", "fare_p90"
    )
    cond = None
    for c in FARE_GROUP:
        term = trips[c].eqNullSafe(g[f"_g_{c}"])
        cond = term if cond is None else cond & term
    return trips.join(g, cond, "inner").select(
        "service_type", "tripid", "year", "month", "fare_p97", "fare_p95", "fare_p90"
    )


def discrete_fare_percentile_of(fact: DataFrame) -> DataFrame:
    """Discrete (observed-value) fare percentiles per service and month."""
    aggs = [
        F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY fare_amount)")
        .cast(MONEY)
        .alias(f"fare_p{int(round(p * 100))}_disc")
        for p in FARE_PERCENTILES
    ]
    return paid_trips(fact).groupBy(*FARE_GROUP).agg(*aggs)


def approx_monthly_fare_percentiles_of(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate fare percentiles: bounded memory per group, rank error ~1/accuracy."""
    p = F.percentile_approx("fare_amount", list(FARE_PERCENTILES), accuracy)
    return (
        paid_trips(fact)
        .groupBy(*FARE_GROUP)
        .agg(p.alias("_p"))
        .select(
            *FARE_GROUP,
            F.col("_p")[0].cast(MONEY).alias("fare_p97"),
            F.col("_p")[1].cast(MONEY).alias("fare_p95"),
            F.col("_p")[2].cast(MONEY).alias("fare_p90"),
        )
    )


TRAVEL_GROUP = ("year", "month", "pickup_locationid", "dropoff_locationid")


def _with_duration(fhv: DataFrame) -> DataFrame:
    return fhv.withColumn(
        "trip_duration", whole_seconds_between("pickup_datetime", "dropoff_datetime")
    )


def fhv_travel_time_p90_of(dim_fhv: DataFrame) -> DataFrame:
    """Exact p90 of trip seconds per year, month and location pair (by id)."""
    return (
        _with_duration(dim_fhv)
        .groupBy(*TRAVEL_GROUP, "pickup_zone", "dropoff_zone")
        .agg(F.percentile(F.col("trip_duration").cast("double"), 0.9).alias("p90"))
        .select(*TRAVEL_GROUP, "pickup_zone", "dropoff_zone", "p90")
    )


def approx_fhv_travel_time_p90_of(dim_fhv: DataFrame, accuracy: int = 10_000) -> DataFrame:
    return (
        _with_duration(dim_fhv)
        .groupBy(*TRAVEL_GROUP)
        .agg(F.percentile_approx("trip_duration", 0.9, accuracy).cast("bigint").alias("p90_approx"))
    )


def slowest_dropoff_zones_of(
    travel: DataFrame, zone_names: DataFrame, year: int = 2019, month: int = 11, n: int = 2
) -> DataFrame:
    """Per named pickup zone, the ``n`` dropoff zones with the longest p90 that month.

    ``zone_names`` is a one-column DataFrame (``zone``) of the pickup zone names.
    """
    names = bounded_broadcast(zone_names.select(F.col("zone").alias("pickup_zone")).distinct())
    candidates = (
        travel.where((F.col("year") == year) & (F.col("month") == month) & F.col("p90").isNotNull())
        .join(names, "pickup_zone", "left_semi")
        .select("pickup_zone", "dropoff_zone", "p90")
        .distinct()
    )
    return top_n_per_group(
        candidates,
        ["pickup_zone"],
        [F.col("p90").desc(), F.col("dropoff_zone").asc_nulls_first()],
        n,
        "slot",
    ).select("pickup_zone", F.col("slot").cast("int"), "dropoff_zone", "p90")


def monthly_service_trip_summary_of(fact: DataFrame, dim_fhv: DataFrame) -> DataFrame:
    """Trips, mean duration and cab revenue per service, year and month."""
    cabs = fact.select(
        F.col("service_type").alias("service"),
        "pickup_datetime",
        "dropoff_datetime",
        "total_amount",
    )
    fhv = dim_fhv.select(
        F.lit("FHV").alias("service"),
        "pickup_datetime",
        "dropoff_datetime",
        F.lit(None).cast(MONEY).alias("total_amount"),
    )
    return (
        cabs.unionByName(fhv)
        .where(F.col("pickup_datetime").isNotNull())
        .groupBy(
            "service",
            F.year("pickup_datetime").cast("int").alias("year"),
            F.month("pickup_datetime").cast("int").alias("month"),
        )
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg(whole_seconds_between("pickup_datetime", "dropoff_datetime")).cast("double").alias(
                "avg_duration_s"
            ),
            F.sum("total_amount").cast(MONEY).alias("revenue"),
        )
    )


def borough_flow_matrix_of(fact: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance between borough pairs per service and month."""
    return fact.groupBy(
        "service_type",
        month_start("pickup_datetime").alias("revenue_month"),
        "pickup_borough",
        "dropoff_borough",
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast(MONEY).alias("revenue"),
        F.avg("trip_distance").cast("double").alias("avg_distance"),
    )


def zone_pair_monthly_flows_of(fact: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` pickup-to-dropoff zone pairs by trips per service and month.

    Pairs are counted first (map-side combined), so the ranking window sees
    at most one row per zone pair and month.
    """
    pairs = (
        fact.where(F.col("pickup_datetime").isNotNull())
        .groupBy(
            "service_type",
            F.year("pickup_datetime").cast("int").alias("year"),
            F.month("pickup_datetime").cast("int").alias("month"),
            "pickup_locationid",
            "dropoff_locationid",
            "pickup_zone",
            "dropoff_zone",
        )
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    ranked = top_n_per_group(
        pairs,
        ["service_type", "year", "month"],
        [F.col("trips").desc(), F.col("pickup_locationid").asc(), F.col("dropoff_locationid").asc()],
        k,
        "rank",
    )
    return ranked.select(
        "service_type",
        "year",
        "month",
        F.col("rank").cast("int"),
        "pickup_locationid",
        "dropoff_locationid",
        "pickup_zone",
        "dropoff_zone",
        "trips",
    )


def tip_rate_by_payment_of(fact: DataFrame) -> DataFrame:
    """Tips as a share of fares per service, pickup month and payment type.

    tip_rate is total tips over total fares of trips with a positive fare,
    and mean_tip the mean tip of those trips.
    """
    paid = fact.where(F.col("fare_amount") > 0)
    return paid.groupBy(
        "service_type",
        F.year("pickup_datetime").cast("int").alias("year"),
        F.month("pickup_datetime").cast("int").alias("month"),
        "payment_type_description",
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum("tip_amount").cast("double") / F.sum("fare_amount").cast("double")).alias("tip_rate"),
        F.avg("tip_amount").cast("double").alias("mean_tip"),
    )


def hourly_demand_profile_of(fact: DataFrame) -> DataFrame:
    """Trips, mean fare and mean distance per service, ISO weekday (1 = Monday) and pickup hour."""
    return (
        fact.where(F.col("pickup_datetime").isNotNull())
        .groupBy(
            "service_type",
            ((F.dayofweek("pickup_datetime") + 5) % 7 + 1).cast("int").alias("weekday"),
            F.hour("pickup_datetime").cast("int").alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("fare_amount").cast("double").alias("mean_fare"),
            F.avg("trip_distance").cast("double").alias("mean_distance"),
        )
    )


def fhv_base_monthly_activity_of(stg_fhv: DataFrame) -> DataFrame:
    """Monthly for-hire trips per dispatching base, with base numbers normalized.

    Base numbers arrive in any case and padded with spaces; they are
    trimmed and upper-cased here (the staged rows keep them as sent).
    shared_trips counts trips flagged as shared rides (sr_flag '1').
    """
    base = F.upper(F.trim("dispatching_base_num"))
    return (
        stg_fhv.where(F.col("pickup_datetime").isNotNull())
        .groupBy(
            base.alias("base"),
            F.year("pickup_datetime").cast("int").alias("year"),
            F.month("pickup_datetime").cast("int").alias("month"),
        )
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("sr_flag") == "1").cast("bigint").alias("shared_trips"),
            F.count("pickup_locationid").alias("trips_with_pickup_zone"),
        )
    )


# --- jobs over raw tables --------------------------------------------------


def month_bounds(year: int, month: int) -> tuple[str, str]:
    """First days of the month and of the next month, as 'YYYY-MM-DD'."""
    nxt = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"{year:04d}-{month:02d}-01", f"{nxt[0]:04d}-{nxt[1]:02d}-01"


def trip_fact(spark: SparkSession, data_dir: str, fact_table: str | None, pickup_from: str | None = None) -> DataFrame:
    """The stored fact ``fact_table`` if one is named, else the fact planned over the raw trips."""
    if fact_table:
        return spark.table(qualified(spark, fact_table))
    return fact_trips_plan(RawTables(spark, data_dir), pickup_from=pickup_from)


def monthly_zone_revenue(spark: SparkSession, data_dir: str, fact_table: str | None = None) -> DataFrame:
    """Monthly revenue per pickup zone and service, written as a table."""
    fact = trip_fact(spark, data_dir, fact_table)
    return as_table(monthly_zone_revenue_of(fact), "monthly_zone_revenue")


def quarterly_revenue_growth(
    spark: SparkSession, data_dir: str, min_year: int = 2019, fact_table: str | None = None
) -> DataFrame:
    fact = trip_fact(spark, data_dir, fact_table, pickup_from=f"{min_year}-01-01")
    return as_table(quarterly_revenue_growth_of(fact, min_year), "quarterly_revenue_growth")


def quarterly_revenue_growth_literal(
    spark: SparkSession, data_dir: str, min_year: int = 2019
) -> DataFrame:
    fact = fact_trips_plan(RawTables(spark, data_dir), pickup_from=f"{min_year}-01-01")
    return quarterly_revenue_growth_literal_of(fact, min_year)


def quarterly_growth_ranking(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    fact = fact_trips_plan(RawTables(spark, data_dir), pickup_from=f"{year - 1}-01-01")
    return quarterly_growth_ranking_of(quarterly_revenue_growth_of(fact, year - 1), year)


def monthly_fare_percentiles(spark: SparkSession, data_dir: str, fact_table: str | None = None) -> DataFrame:
    fact = trip_fact(spark, data_dir, fact_table)
    return as_table(monthly_fare_percentiles_of(fact), "monthly_fare_percentiles")


def per_trip_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_trip_fare_percentiles_of(fact_trips_plan(RawTables(spark, data_dir)))


def discrete_fare_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return discrete_fare_percentile_of(fact_trips_plan(RawTables(spark, data_dir)))


def approx_monthly_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_monthly_fare_percentiles_of(fact_trips_plan(RawTables(spark, data_dir)))


def month_fare_percentiles(
    spark: SparkSession, data_dir: str, year: int = 2020, month: int = 4
) -> DataFrame:
    """Fare percentiles of each service for one month."""
    start, end = month_bounds(year, month)
    fact = fact_trips_plan(RawTables(spark, data_dir), pickup_from=start, pickup_until=end)
    return (
        monthly_fare_percentiles_of(fact)
        .where((F.col("year") == year) & (F.col("month") == month))
        .select("service_type", "fare_p97", "fare_p95", "fare_p90")
    )


def fhv_travel_time_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    dim_fhv = dim_fhv_trips_plan(RawTables(spark, data_dir))
    return as_table(fhv_travel_time_p90_of(dim_fhv), "fhv_travel_time_p90")


def approx_fhv_travel_time_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_fhv_travel_time_p90_of(dim_fhv_trips_plan(RawTables(spark, data_dir)))


# Default pickup zones of the slowest-dropoff report, by location id.
DEFAULT_SLOW_ZONE_IDS = (132, 138, 161)


def slowest_dropoff_zones(
    spark: SparkSession,
    data_dir: str,
    year: int = 2019,
    month: int = 11,
    pickup_zones: list[str] | None = None,
) -> DataFrame:
    """Two slowest dropoff zones per named pickup zone; names default to zones 132, 138, 161."""
    tables = RawTables(spark, data_dir)
    if pickup_zones is None:
        names = tables.zones().where(F.col("locationid").isin(*DEFAULT_SLOW_ZONE_IDS)).select("zone")
    else:
        names = spark.createDataFrame([(z,) for z in pickup_zones], "zone string")
    start, end = month_bounds(year, month)
    travel = fhv_travel_time_p90_of(dim_fhv_trips_plan(tables, pickup_from=start, pickup_until=end))
    return slowest_dropoff_zones_of(travel, names, year, month)


def monthly_service_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = RawTables(spark, data_dir)
    return monthly_service_trip_summary_of(fact_trips_plan(tables), dim_fhv_trips_plan(tables))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_flow_matrix_of(fact_trips_plan(RawTables(spark, data_dir)))


def fhv_base_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips per normalized dispatching base over the staged for-hire trips."""
    return fhv_base_monthly_activity_of(stage_fhv_trips(RawTables(spark, data_dir).fhv()))


def tip_rate_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return tip_rate_by_payment_of(fact_trips_plan(RawTables(spark, data_dir)))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_demand_profile_of(fact_trips_plan(RawTables(spark, data_dir)))


def zone_pair_monthly_flows(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return zone_pair_monthly_flows_of(fact_trips_plan(RawTables(spark, data_dir)), k)


AIRPORT_ZONES = ("Airports", "Airfield")


def airport_trip_share(spark: SparkSession, data_dir: str, airport_zones: Sequence[str] = AIRPORT_ZONES) -> DataFrame:
    """Monthly share of each cab service's trips that start or end in one of the given service zones."""
    tables = RawTables(spark, data_dir)
    # One row holds the ids of all airports, a few at most.
    airports = build_dim_zones(tables.zones()).where(F.col("service_zone").isin(*airport_zones)).agg(F.collect_set(F.col("locationid").cast("bigint")).alias("airports"))
    trips = fact_trips_plan(tables).join(F.broadcast(airports))
    at_airport = F.array_contains("airports", F.col("pickup_locationid")) | F.array_contains("airports", F.col("dropoff_locationid"))
    months = trips.groupBy("service_type", F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month"))
    counts = months.agg(F.count("*").alias("trips"), F.count_if(at_airport).alias("airport_trips"))
    return counts.withColumn("airport_share", F.col("airport_trips") / F.col("trips"))


# --- reference SQL (DuckDB) over the raw tables, used to test the plans ----

MONTHLY_ZONE_REVENUE_SQL = f"""
WITH fact AS ({FACT_TRIPS_SQL})
SELECT pickup_zone AS revenue_zone,
       CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
       service_type,
       CAST(sum(fare_amount) AS DECIMAL(38,9)) AS revenue_monthly_fare,
       CAST(sum(extra) AS DECIMAL(38,9)) AS revenue_monthly_extra,
       CAST(sum(mta_tax) AS DECIMAL(38,9)) AS revenue_monthly_mta_tax,
       CAST(sum(tip_amount) AS DECIMAL(38,9)) AS revenue_monthly_tip_amount,
       CAST(sum(tolls_amount) AS DECIMAL(38,9)) AS revenue_monthly_tolls_amount,
       CAST(sum(ehail_fee) AS DECIMAL(38,9)) AS revenue_monthly_ehail_fee,
       CAST(sum(improvement_surcharge) AS DECIMAL(38,9)) AS revenue_monthly_improvement_surcharge,
       CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue_monthly_total_amount,
       count(tripid) AS total_monthly_trips,
       CAST(avg(passenger_count) AS DOUBLE) AS avg_monthly_passenger_count,
       CAST(avg(trip_distance) AS DOUBLE) AS avg_monthly_trip_distance
FROM fact
GROUP BY 1, 2, 3
"""

_QUARTERS_SQL = f"""
SELECT service_type,
       CAST(year(pickup_datetime) AS INTEGER) AS year,
       CAST(quarter(pickup_datetime) AS INTEGER) AS quarter,
       CAST(year(pickup_datetime) AS VARCHAR) || '-Q' || CAST(quarter(pickup_datetime) AS VARCHAR) AS year_quarter,
       CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue
FROM ({FACT_TRIPS_SQL}) AS fact
WHERE pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00'
GROUP BY 1, 2, 3, 4
"""

_GROWTH_EXPR = (
    "CAST(round(100 * (revenue - prev_year_revenue) / nullif(prev_year_revenue, 0), 2) AS DOUBLE)"
)

QUARTERLY_REVENUE_GROWTH_SQL = f"""
WITH q AS ({_QUARTERS_SQL}),
     j AS (
        SELECT q.*, p.revenue AS prev_year_revenue
        FROM q LEFT JOIN q AS p
          ON p.service_type = q.service_type AND p.year = q.year - 1 AND p.quarter = q.quarter)
SELECT service_type, year, quarter, year_quarter, revenue, prev_year_revenue,
       {_GROWTH_EXPR} AS yoy_growth_percentage
FROM j
"""

QUARTERLY_REVENUE_GROWTH_LITERAL_SQL = f"""
WITH q AS ({_QUARTERS_SQL}),
     j AS (SELECT q.*, lag(revenue, 4) OVER (ORDER BY service_type, year_quarter) AS prev_year_revenue FROM q)
SELECT service_type, year, quarter, year_quarter, revenue, prev_year_revenue,
       {_GROWTH_EXPR} AS yoy_growth_percentage
FROM j
"""

QUARTERLY_GROWTH_RANKING_SQL = f"""
SELECT service_type, year, quarter, year_quarter, yoy_growth_percentage,
       CAST(rank() OVER (PARTITION BY service_type, year
                         ORDER BY yoy_growth_percentage DESC NULLS LAST) AS INTEGER) AS growth_rank
FROM ({QUARTERLY_REVENUE_GROWTH_SQL}) AS g
WHERE year = 2020
"""

_PAID_SQL = f"""
SELECT *, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month
FROM ({FACT_TRIPS_SQL}) AS fact
WHERE fare_amount > 0 AND trip_distance > 0 AND payment_type_description IN ('Cash', 'Credit card')
"""

MONTHLY_FARE_PERCENTILES_SQL = f"""
SELECT service_type, year, month,
       quantile_cont(CAST(fare_amount AS DOUBLE), 0.97) AS fare_p97,
       quantile_cont(CAST(fare_amount AS DOUBLE), 0.95) AS fare_p95,
       quantile_cont(CAST(fare_amount AS DOUBLE), 0.90) AS fare_p90
FROM ({_PAID_SQL}) AS paid
GROUP BY 1, 2, 3
"""

PER_TRIP_FARE_PERCENTILES_SQL = f"""
WITH paid AS ({_PAID_SQL}), g AS ({MONTHLY_FARE_PERCENTILES_SQL})
SELECT paid.service_type, paid.tripid, paid.year, paid.month, g.fare_p97, g.fare_p95, g.fare_p90
FROM paid JOIN g
  ON paid.service_type = g.service_type
 AND paid.year IS NOT DISTINCT FROM g.year
 AND paid.month IS NOT DISTINCT FROM g.month
"""

DISCRETE_FARE_PERCENTILE_SQL = f"""
WITH r AS (
    SELECT service_type, year, month, fare_amount,
           cume_dist() OVER (PARTITION BY service_type, year, month ORDER BY fare_amount) AS cd
    FROM ({_PAID_SQL}) AS paid)
SELECT service_type, year, month,
       CAST(min(fare_amount) FILTER (WHERE cd >= 0.97) AS DECIMAL(38,9)) AS fare_p97_disc,
       CAST(min(fare_amount) FILTER (WHERE cd >= 0.95) AS DECIMAL(38,9)) AS fare_p95_disc,
       CAST(min(fare_amount) FILTER (WHERE cd >= 0.90) AS DECIMAL(38,9)) AS fare_p90_disc
FROM r
GROUP BY 1, 2, 3
"""

MONTH_FARE_PERCENTILES_SQL = f"""
SELECT service_type, fare_p97, fare_p95, fare_p90
FROM ({MONTHLY_FARE_PERCENTILES_SQL}) AS m
WHERE year = 2020 AND month = 4
"""

FHV_TRAVEL_TIME_P90_SQL = f"""
SELECT year, month, pickup_locationid, dropoff_locationid, pickup_zone, dropoff_zone,
       quantile_cont(CAST(date_diff('second', pickup_datetime, dropoff_datetime) AS DOUBLE), 0.9) AS p90
FROM ({DIM_FHV_TRIPS_SQL}) AS d
GROUP BY 1, 2, 3, 4, 5, 6
"""

SLOWEST_DROPOFF_ZONES_SQL = f"""
WITH c AS (
    SELECT DISTINCT pickup_zone, dropoff_zone, p90
    FROM ({FHV_TRAVEL_TIME_P90_SQL}) AS t
    WHERE year = 2019 AND month = 11 AND p90 IS NOT NULL
      AND pickup_zone IN (SELECT zone FROM zones WHERE locationid IN (132, 138, 161))),
     r AS (SELECT *, row_number() OVER (PARTITION BY pickup_zone ORDER BY p90 DESC, dropoff_zone NULLS FIRST) AS slot FROM c)
SELECT pickup_zone, CAST(slot AS INTEGER) AS slot, dropoff_zone, p90
FROM r
WHERE slot <= 2
"""

MONTHLY_SERVICE_TRIP_SUMMARY_SQL = f"""
WITH u AS (
    SELECT service_type AS service, pickup_datetime, dropoff_datetime, total_amount FROM ({FACT_TRIPS_SQL}) AS f
    UNION ALL
    SELECT 'FHV', pickup_datetime, dropoff_datetime, CAST(NULL AS DECIMAL(38,9)) FROM ({DIM_FHV_TRIPS_SQL}) AS d)
SELECT service, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
       count(*) AS trips,
       CAST(avg(date_diff('second', pickup_datetime, dropoff_datetime)) AS DOUBLE) AS avg_duration_s,
       CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue
FROM u
WHERE pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3
"""

BOROUGH_FLOW_MATRIX_SQL = f"""
SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
       pickup_borough, dropoff_borough, count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue,
       CAST(avg(trip_distance) AS DOUBLE) AS avg_distance
FROM ({FACT_TRIPS_SQL}) AS f
GROUP BY 1, 2, 3, 4
"""

ZONE_PAIR_MONTHLY_FLOWS_SQL = f"""
WITH p AS (
    SELECT service_type, CAST(year(pickup_datetime) AS INTEGER) AS year,
           CAST(month(pickup_datetime) AS INTEGER) AS month,
           pickup_locationid, dropoff_locationid, pickup_zone, dropoff_zone, count(*) AS trips
    FROM ({FACT_TRIPS_SQL}) AS f
    WHERE pickup_datetime IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5, 6, 7),
     r AS (
    SELECT *, row_number() OVER (PARTITION BY service_type, year, month
                                 ORDER BY trips DESC, pickup_locationid, dropoff_locationid) AS rank
    FROM p)
SELECT service_type, year, month, CAST(rank AS INTEGER) AS rank, pickup_locationid, dropoff_locationid,
       pickup_zone, dropoff_zone, trips
FROM r
WHERE rank <= 10
"""

TIP_RATE_BY_PAYMENT_SQL = f"""
SELECT service_type, CAST(year(pickup_datetime) AS INTEGER) AS year,
       CAST(month(pickup_datetime) AS INTEGER) AS month, payment_type_description,
       count(*) AS trips,
       CAST(sum(tip_amount) AS DOUBLE) / CAST(sum(fare_amount) AS DOUBLE) AS tip_rate,
       CAST(avg(tip_amount) AS DOUBLE) AS mean_tip
FROM ({FACT_TRIPS_SQL}) AS f
WHERE fare_amount > 0
GROUP BY 1, 2, 3, 4
"""

HOURLY_DEMAND_PROFILE_SQL = f"""
SELECT service_type, CAST(isodow(pickup_datetime) AS INTEGER) AS weekday,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
       CAST(avg(fare_amount) AS DOUBLE) AS mean_fare, CAST(avg(trip_distance) AS DOUBLE) AS mean_distance
FROM ({FACT_TRIPS_SQL}) AS f
WHERE pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3
"""

FHV_BASE_MONTHLY_ACTIVITY_SQL = f"""
SELECT upper(trim(dispatching_base_num)) AS base,
       CAST(year(pickup_datetime) AS INTEGER) AS year,
       CAST(month(pickup_datetime) AS INTEGER) AS month,
       count(*) AS trips,
       count(*) FILTER (WHERE sr_flag = '1') AS shared_trips,
       count(*) FILTER (WHERE pickup_locationid IS NOT NULL) AS trips_with_pickup_zone
FROM ({STG_FHV_TRIPS_SQL}) AS f
WHERE pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3
"""

AIRPORT_TRIP_SHARE_SQL = f"""
WITH airports AS (SELECT locationid FROM zones WHERE service_zone IN ('Airports', 'Airfield'))
SELECT service_type, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month, count(*) AS trips,
       count(*) FILTER (WHERE pickup_locationid IN (FROM airports) OR dropoff_locationid IN (FROM airports)) AS airport_trips, airport_trips / trips AS airport_share
FROM ({FACT_TRIPS_SQL}) GROUP BY ALL
"""
