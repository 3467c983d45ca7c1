"""How soon cabs find their next passengers where they drop the last ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.following import with_next_time
from tripflow.operators.ranks import exact_percentile
from tripflow.plans.core import FACT_TRIPS_SQL
from tripflow.plans.marts import trip_fact

_MONTH = ["locationid", "year", "month"]


def zone_waits(fact: DataFrame, blocks: int | None = None) -> DataFrame:
    """Each arrival (locationid, zone, at) with ``wait_s``, the seconds to the next pickup in its zone.

    A trip arrives if its dropoff is later than its pickup. ``wait_s`` is NULL if no pickup follows.
    """
    pickup = F.struct(F.col("pickup_locationid").alias("locationid"), F.lit(None).cast("string").alias("zone"), F.col("pickup_datetime").alias("at"), F.lit(True).alias("is_pickup"))
    dropoff = F.struct(F.col("dropoff_locationid").alias("locationid"), F.col("dropoff_zone").alias("zone"), F.col("dropoff_datetime").alias("at"), F.lit(False).alias("is_pickup"))
    arrives = F.col("dropoff_datetime") > F.col("pickup_datetime")
    # Both events of a trip come from one pass over the fact.
    events = fact.select(F.explode(F.when(arrives, F.array(pickup, dropoff)).otherwise(F.array(pickup))).alias("event")).select("event.*")
    events = with_next_time(events.where("at is not null"), "locationid", "at", F.col("is_pickup"), "next_at", blocks)
    wait = F.col("next_at").cast("double") - F.col("at").cast("double")
    return events.where("not is_pickup").select("locationid", "zone", "at", wait.alias("wait_s"))


def zone_turnaround_of(fact: DataFrame) -> DataFrame:
    waits = zone_waits(fact).select(
        F.col("locationid").cast("long").alias("locationid"), F.year("at").alias("year"), F.month("at").alias("month"), "zone", "wait_s"
    )
    waits = waits.checkpoint(eager=True)  # read twice below
    counts = waits.groupBy(*_MONTH).agg(
        F.max("zone").alias("zone"),
        F.count("*").alias("arrivals"),
        F.count("wait_s").alias("followed"),
        F.count_if(F.col("wait_s") <= 300).alias("followed_5min"),
    )
    return counts.join(exact_percentile(waits, _MONTH, "wait_s", 0.5, "median_wait_s"), _MONTH, "left")


def zone_turnaround(spark: SparkSession, data_dir: str, fact_table: str | None = None) -> DataFrame:
    """Waits between a dropoff and the next pickup in the zone, by zone and month of the dropoff."""
    return zone_turnaround_of(trip_fact(spark, data_dir, fact_table))


# Reference SQL (DuckDB) over the raw tables.

ZONE_TURNAROUND_SQL = f"""
WITH fact AS ({FACT_TRIPS_SQL}),
arrivals AS (
  SELECT dropoff_locationid AS locationid, dropoff_zone AS zone, dropoff_datetime AS moment
  FROM fact WHERE dropoff_datetime > pickup_datetime
),
pickups AS (SELECT DISTINCT pickup_locationid AS locationid, pickup_datetime AS moment FROM fact WHERE pickup_datetime IS NOT NULL),
waits AS (
  SELECT a.*, epoch(p.moment) - epoch(a.moment) AS wait
  FROM arrivals AS a ASOF LEFT JOIN pickups AS p ON a.locationid = p.locationid AND a.moment <= p.moment
)
SELECT CAST(locationid AS BIGINT) AS locationid, year(moment) AS year, month(moment) AS month, max(zone) AS zone, count(*) AS arrivals,
       count(wait) AS followed, count(*) FILTER (WHERE wait <= 300) AS followed_5min, median(wait) AS median_wait_s
FROM waits GROUP BY ALL
"""
