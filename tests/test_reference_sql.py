"""Each query against its reference SQL (DuckDB over the same tables)."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from tripflow.plans import core, marts, staging

CASES = [
    ("stg_green_trips", staging.stg_green_trips, staging.STG_GREEN_TRIPS_SQL),
    ("stg_yellow_trips", staging.stg_yellow_trips, staging.STG_YELLOW_TRIPS_SQL),
    ("stg_fhv_trips", staging.stg_fhv_trips, staging.STG_FHV_TRIPS_SQL),
    ("dim_zones", core.dim_zones, core.DIM_ZONES_SQL),
    ("fact_trips", core.fact_trips, core.FACT_TRIPS_SQL),
    ("dim_fhv_trips", core.dim_fhv_trips, core.DIM_FHV_TRIPS_SQL),
    ("monthly_zone_revenue", marts.monthly_zone_revenue, marts.MONTHLY_ZONE_REVENUE_SQL),
    ("quarterly_revenue_growth", marts.quarterly_revenue_growth, marts.QUARTERLY_REVENUE_GROWTH_SQL),
    (
        "quarterly_revenue_growth_literal",
        marts.quarterly_revenue_growth_literal,
        marts.QUARTERLY_REVENUE_GROWTH_LITERAL_SQL,
    ),
    ("quarterly_growth_ranking", marts.quarterly_growth_ranking, marts.QUARTERLY_GROWTH_RANKING_SQL),
    ("monthly_fare_percentiles", marts.monthly_fare_percentiles, marts.MONTHLY_FARE_PERCENTILES_SQL),
    ("per_trip_fare_percentiles", marts.per_trip_fare_percentiles, marts.PER_TRIP_FARE_PERCENTILES_SQL),
    ("discrete_fare_percentile", marts.discrete_fare_percentile, marts.DISCRETE_FARE_PERCENTILE_SQL),
    ("month_fare_percentiles", marts.month_fare_percentiles, marts.MONTH_FARE_PERCENTILES_SQL),
    ("fhv_travel_time_p90", marts.fhv_travel_time_p90, marts.FHV_TRAVEL_TIME_P90_SQL),
    ("slowest_dropoff_zones", marts.slowest_dropoff_zones, marts.SLOWEST_DROPOFF_ZONES_SQL),
    (
        "monthly_service_trip_summary",
        marts.monthly_service_trip_summary,
        marts.MONTHLY_SERVICE_TRIP_SUMMARY_SQL,
    ),
    ("borough_flow_matrix", marts.borough_flow_matrix, marts.BOROUGH_FLOW_MATRIX_SQL),
    ("zone_pair_monthly_flows", marts.zone_pair_monthly_flows, marts.ZONE_PAIR_MONTHLY_FLOWS_SQL),
    ("tip_rate_by_payment", marts.tip_rate_by_payment, marts.TIP_RATE_BY_PAYMENT_SQL),
    ("hourly_demand_profile", marts.hourly_demand_profile, marts.HOURLY_DEMAND_PROFILE_SQL),
    ("fhv_base_monthly_activity", marts.fhv_base_monthly_activity, marts.FHV_BASE_MONTHLY_ACTIVITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, any_dir, name, job, sql):
    assert_same_rows(job(spark, any_dir), sql, any_dir)
