"""Physical plans: no Python evaluation, no cartesian or nested-loop joins, filters and columns pushed into
the Parquet scan."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staylens.plans import cleaning, comparables
from staylens.plans import listing_history as h
from staylens.plans import gold_reports as g
from staylens.plans import raw_reports as r
from staylens.plans import silver_reports as s

GOLD = [g.top_superhosts, g.superhost_comparison, g.host_concentration, g.price_distribution, g.fee_analysis,
        g.minimum_stay, g.cancellation_policies, g.top_rated, g.review_dimensions, g.amenity_tiers, g.price_hotspots,
        g.zone_density, g.seasonality, g.event_uplift, g.instant_booking, g.business_travel, g.capacity_value,
        g.market_gaps, g.top_performer_profile, g.property_price_changes, g.host_portfolio_trend]
SILVER = [s.room_median_price, s.property_type_prices, s.superhost_summary, s.capacity_prices, s.policy_summary,
          s.monthly_summary, s.market_overview, s.host_attribute_history]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", GOLD, ids=[f.__name__ for f in GOLD])
def test_gold_report_plans(report, tables):
    plan = _plan(report(tables))
    assert not [f for f in FORBIDDEN if f in plan]


@pytest.mark.parametrize("report", SILVER, ids=[f.__name__ for f in SILVER])
def test_silver_report_plans(report, tables):
    plan = _plan(report(tables.listing_months))
    assert not [f for f in FORBIDDEN if f in plan]


def test_nearest_comparables_make_no_pairs_of_whole_groups(tables):
    plan = _plan(comparables.nearest_comparables(tables))
    assert not [f for f in FORBIDDEN if f in plan]


@pytest.mark.parametrize("report", [r.supply_turnover, r.amenity_premium, r.property_key_audit, h.monthly_terms, h.income_estimates], ids=lambda f: f.__name__)
def test_raw_report_plans(report, tables):
    plan = _plan(report(tables.listing_snapshots))
    assert not [f for f in FORBIDDEN if f in plan]


def test_filters_and_columns_reach_the_scan(tables):
    plan = _plan(g.price_distribution(tables))
    assert "GreaterThan(price,0.00)" in plan
    assert "ReadSchema: struct<srk_property_id:bigint,price:decimal(12,2)>" in plan
    season = _plan(g.seasonality(tables))
    assert "EqualTo(ano,2019)" in season and "srk_host_id" not in season.split("ReadSchema")[1].split("\n")[0]


def test_amenity_lists_are_parsed_once(tables):
    plan = _plan(r.amenity_premium(tables.listing_snapshots))
    assert plan.count("FileScan") == 1 and plan.count("regexp_extract_all") == 1


def test_parsing_of_all_columns_is_not_one_method(tables):
    # Spark marks steps that it fuses into one method with *(n)
    steps = [line for line in _plan(cleaning.parse_listing_fields(tables.listing_snapshots)).splitlines() if "Project" in line]
    assert "*(" not in steps[0]


def test_latest_delivery_carries_each_row_once(tables):
    plan = _plan(cleaning.latest_delivery(tables.listing_snapshots, ["id"]))
    assert "max_by" not in plan and "max(struct(loaded_at" in plan


def test_fences_read_stored_complete_rows(spark, tables, monkeypatch):
    seen, remove = [], cleaning.remove_outliers_in_order
    monkeypatch.setattr(cleaning, "remove_outliers_in_order", lambda df, *rest: seen.append(_plan(df.select("price"))) or remove(df, *rest))
    limit = spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    cleaning.clean_listings_to_silver(spark.createDataFrame([], tables.listing_snapshots.schema))
    assert "Filter " not in seen[0] and "host_name" not in seen[0]
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == limit


def test_only_complete_rows_are_parsed(spark, tables, monkeypatch):
    seen, parse = [], cleaning.parse_listing_fields
    monkeypatch.setattr(cleaning, "parse_listing_fields", lambda df, **more: seen.append(df.count()) or parse(df, **more))
    schema = tables.listing_snapshots.schema
    made_up = {"string": "1", "bigint": 1, "timestamp": dt.datetime(2019, 2, 1)}
    row = {f.name: made_up[f.dataType.simpleString()] for f in schema} | {"file_name": "jan2019.csv"}
    rows = [row, row | {"id": 2, "beds": "N/A"}, row | {"id": 3, "price": None}]
    cleaning.clean_listings_to_silver(spark.createDataFrame([tuple(r.values()) for r in rows], schema))
    assert seen == [1]


def test_text_with_two_points_is_no_number(spark):
    from staylens.functions.parsing import parse_double
    df = spark.createDataFrame([("9.0.0",), ("9.5",), (".5",), ("7.",), ("1..",), ("-3",)], "t string")
    assert [r[0] for r in df.select(parse_double(F.col("t"))).collect()] == [None, 9.5, 0.5, 7.0, None, -3.0]
