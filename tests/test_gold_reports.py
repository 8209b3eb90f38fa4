"""The gold reports against the same reports in SQL, on the sf0.01 tables and on the odd tables
(nulls, repeated facts, orphan keys)."""

from __future__ import annotations

import pytest

from staylens.plans import gold_reports as g
from tests.oracle import assert_same, duck

REPORTS = [
    (g.top_superhosts, g.TOP_SUPERHOSTS_SQL),
    (g.superhost_comparison, g.SUPERHOST_COMPARISON_SQL),
    (g.host_concentration, g.HOST_CONCENTRATION_SQL),
    (g.price_distribution, g.PRICE_DISTRIBUTION_SQL),
    (g.fee_analysis, g.FEE_ANALYSIS_SQL),
    (g.minimum_stay, g.MINIMUM_STAY_SQL),
    (g.cancellation_policies, g.CANCELLATION_POLICIES_SQL),
    (g.top_rated, g.TOP_RATED_SQL),
    (g.review_dimensions, g.REVIEW_DIMENSIONS_SQL),
    (g.amenity_tiers, g.AMENITY_TIERS_SQL),
    (g.price_hotspots, g.PRICE_HOTSPOTS_SQL),
    (g.zone_density, g.ZONE_DENSITY_SQL),
    (g.seasonality, g.SEASONALITY_SQL),
    (g.event_uplift, g.EVENT_UPLIFT_SQL),
    (g.instant_booking, g.INSTANT_BOOKING_SQL),
    (g.business_travel, g.BUSINESS_TRAVEL_SQL),
    (g.capacity_value, g.CAPACITY_VALUE_SQL),
    (g.price_quality_matrix, g.PRICE_QUALITY_MATRIX_SQL),
    (g.market_gaps, g.MARKET_GAPS_SQL),
    (g.top_performer_profile, g.TOP_PERFORMER_PROFILE_SQL),
    (g.property_price_changes, g.PROPERTY_PRICE_CHANGES_SQL),
    (g.host_portfolio_trend, g.HOST_PORTFOLIO_TREND_SQL),
]


@pytest.mark.parametrize("report,sql", REPORTS, ids=[r.__name__ for r, _ in REPORTS])
def test_report_matches_sql(report, sql, tables, sf_dir):
    result = report(tables)
    assert_same(result, sql, duck(sf_dir))
    assert result.count() > 0


@pytest.mark.parametrize("report,sql", REPORTS, ids=[r.__name__ for r, _ in REPORTS])
def test_report_matches_sql_on_odd_tables(report, sql, odd_tables, odd_dir):
    assert_same(report(odd_tables), sql, duck(odd_dir))
