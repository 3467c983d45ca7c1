"""Outcomes of raw trip rows and shares of airport trips against their reference SQL."""

from __future__ import annotations

from compare import assert_same_rows
from tripflow.plans import marts


def test_airport_trip_share_matches_reference_sql(spark, any_dir):
    assert_same_rows(marts.airport_trip_share(spark, any_dir), marts.AIRPORT_TRIP_SHARE_SQL, any_dir)
