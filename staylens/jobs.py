"""Entry points by name: each takes a session and a folder of tables (``<folder>/<table>.parquet``) and
returns the job's result as a DataFrame.

Jobs that write (bronze, gold, normalized silver, relayouts, streams) put
their output in a fresh folder under the session's checkpoint root
(``spark.checkpoint.dir``), the shared location the cluster names for job
state, and return what they wrote, read back.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from staylens.plans import cleaning, comparables, fact_repair, gold_model, gold_releases, gold_reports, ingest, listing_history, profiling, raw_reports, silver_loads, silver_reports, statistics, validation
from staylens.session import materialize, scratch_path
from staylens.sources import sinks
from staylens.sources.tables import Tables
from staylens.streaming import listings as streaming


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).listing_snapshots


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).listing_months


# Gold modelling

def build_gold_star(spark: SparkSession, folder: str) -> DataFrame:
    return gold_model.build_gold_star(spark, _silver(spark, folder), "staylens_gold",
                                      scratch_path(spark, "gold")).row_counts


def dim_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return gold_model.host_dimension(_silver(spark, folder))


def dim_locations(spark: SparkSession, folder: str) -> DataFrame:
    return gold_model.location_dimension(_silver(spark, folder))


def dim_properties(spark: SparkSession, folder: str) -> DataFrame:
    return gold_model.property_dimension(_silver(spark, folder))


def dim_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return gold_model.review_dimension(_silver(spark, folder))


def fact_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return gold_model.fact_snapshots(_silver(spark, folder))


def property_keys(spark: SparkSession, folder: str) -> DataFrame:
    return gold_model.property_keys(_silver(spark, folder))


def gold_month_append(spark: SparkSession, folder: str) -> DataFrame:
    return gold_releases.load_last_month(spark, _silver(spark, folder), scratch_path(spark, "gold-months"))


def gold_release_history(spark: SparkSession, folder: str) -> DataFrame:
    return gold_releases.release_history(spark, _silver(spark, folder), scratch_path(spark, "gold-releases"))


def normalize_silver(spark: SparkSession, folder: str) -> DataFrame:
    tables = gold_model.normalize_silver(_silver(spark, folder))
    paths = gold_model.publish_normalized_silver(spark, tables, "staylens_silver", scratch_path(spark, "silver"))
    return spark.read.parquet(paths["host"])


def propagate_deletes(spark: SparkSession, folder: str) -> DataFrame:
    changed = gold_model.propagate_deletes(Tables(spark, folder))
    paths = sinks.publish_layer(spark, "staylens_gold_current", scratch_path(spark, "gold-deletes"), changed,
                                reset=False)
    return spark.read.parquet(paths["fact_ocorrencias"])


def cluster_fact_by_period(spark: SparkSession, folder: str) -> DataFrame:
    fact = Tables(spark, folder).fact_ocorrencias
    return gold_model.cluster_fact_by_period(spark, fact, scratch_path(spark, "fact-by-period"))


def layer_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.layer_refresh_run(spark, _raw(spark, folder), scratch_path(spark, "layers"), "run")


# Gold reports

def top_superhosts(spark: SparkSession, folder: str) -> DataFrame:
    return gold_reports.top_superhosts(Tables(spark, folder))


def superhost_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return gold_reports.superhost_comparison(Tables(spark, folder))


def host_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return gold_reports.host_concentration(Tables(spark, folder))


def price_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return gold_reports.price_distribution(Tables(spark, folder))


def fee_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return gold_reports.fee_analysis(Tables(spark, folder))


def minimum_stay(spark: SparkSession, folder: str) -> DataFrame:
    return gold_reports.minimum_stay(Tables(spark, folder))


def cancellation_policies(spark: SparkSession, folder: str) -> DataFrame:
    return gold_reports.cancellation_policies(Tables(spark, folder))


def top_rated(spark: SparkSession, folder: str) -> DataFrame:
    return gold_reports.top_rated(Tables(spark, folder))


def review_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return gold_reports.review_dimensions(Tables(spark, folder))


def amenity_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return gold_reports.amenity_tiers(Tables(spark, folder))


def price_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return gold_reports.price_hotspots(Tables(spark, folder))


def zone_density(spark: SparkSession, folder: str) -> DataFrame:
    return gold_reports.zone_density(Tables(spark, folder))


def seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return gold_reports.seasonality(Tables(spark, folder))


def event_uplift(spark: SparkSession, folder: str) -> DataFrame:
    return gold_reports.event_uplift(Tables(spark, folder))


def instant_booking(spark: SparkSession, folder: str) -> DataFrame:
    return gold_reports.instant_booking(Tables(spark, folder))


def business_travel(spark: SparkSession, folder: str) -> DataFrame:
    return gold_reports.business_travel(Tables(spark, folder))


def capacity_value(spark: SparkSession, folder: str) -> DataFrame:
    return gold_reports.capacity_value(Tables(spark, folder))


def price_quality_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return gold_reports.price_quality_matrix(Tables(spark, folder))


def market_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return gold_reports.market_gaps(Tables(spark, folder))


def top_performer_profile(spark: SparkSession, folder: str) -> DataFrame:
    return gold_reports.top_performer_profile(Tables(spark, folder))


def nearest_comparables(spark: SparkSession, folder: str) -> DataFrame:
    return comparables.nearest_comparables(Tables(spark, folder))


def gold_fact_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The sound facts; the quarantine and the rows removed per rule are written and shown beside them."""
    paths = fact_repair.publish_repaired_facts(Tables(spark, folder), "staylens_gold_repaired", scratch_path(spark, "gold-repair"))
    return spark.read.parquet(paths["fact_ocorrencias"])


def property_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return gold_reports.property_price_changes(Tables(spark, folder))


def host_portfolio_trend(spark: SparkSession, folder: str) -> DataFrame:
    return gold_reports.host_portfolio_trend(Tables(spark, folder))


# Ingestion, streaming and cleaning

def ingest_monthly_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    bronze = ingest.ingest_monthly_snapshots(_raw(spark, folder))
    paths = ingest.publish_bronze(spark, bronze, "staylens_bronze", scratch_path(spark, "bronze"))
    return spark.read.parquet(paths["bronze"]).select(*bronze.columns)


def stream_snapshot_ingest(spark: SparkSession, folder: str) -> DataFrame:
    base = scratch_path(spark, "bronze-stream")
    return streaming.stream_snapshot_ingest(spark, folder, f"{base}/bronze", f"{base}/checkpoint")


def refresh_month_partition(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    root = scratch_path(spark, "bronze-refresh")
    database = f"staylens_bronze_{zlib.crc32(folder.encode()):08x}"  # a table for each source, which keeps its refreshes of other months
    if not spark.catalog.tableExists(f"{database}.bronze"):
        ingest.publish_bronze(spark, ingest.ingest_monthly_snapshots(raw), database, root, csv_export=False)
    refreshed = ingest.apply_month_refresh(spark, raw, f"{database}.bronze", root)
    return refreshed.select(*ingest.refresh_month_partition(raw).columns)


def silver_month_append(spark: SparkSession, folder: str) -> DataFrame:
    database = f"staylens_silver_{zlib.crc32(folder.encode()):08x}"  # a table for each source, which keeps its other months
    return silver_loads.load_month(spark, _raw(spark, folder), database, scratch_path(spark, "silver-month"))


def cleaning_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    return silver_loads.cleaning_loss_report(_raw(spark, folder))


def published_listing_history(spark: SparkSession, folder: str) -> DataFrame:
    months = listing_history.monthly_terms(_raw(spark, folder))
    paths = listing_history.publish_listing_history(spark, months, "staylens_history", scratch_path(spark, "listing-history"))
    return spark.read.parquet(paths["listing_history"])


def income_estimates(spark: SparkSession, folder: str) -> DataFrame:
    return listing_history.income_estimates(_raw(spark, folder))


def stream_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    base = scratch_path(spark, "monthly-kpis")
    return streaming.stream_monthly_kpis(spark, folder, f"{base}/published", f"{base}/checkpoint")


def clean_listings_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_listings_to_silver(_raw(spark, folder))


def parse_listing_fields(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.parse_listing_fields(_raw(spark, folder))


def drop_sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_sparse_columns(_raw(spark, folder))


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_incomplete_rows(_raw(spark, folder))


def iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.iqr_fences(_silver(spark, folder))


def remove_outliers_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """The surviving rows; the fences and removed rows of each step are written and shown as staylens_audits.outlier_steps."""
    rows, steps = cleaning.remove_outliers_in_order(_silver(spark, folder))
    sinks.publish_layer(spark, "staylens_audits", scratch_path(spark, "outlier-steps"), {"outlier_steps": cleaning.outlier_steps(spark, steps)}, reset=False)
    return rows


def trim_price_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.trim_percentiles(_silver(spark, folder))


def fold_rare_categories(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.fold_rare_categories(_raw(spark, folder))


def sample_listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.sample_listing_rows(_silver(spark, folder))


# Silver reports

def room_median_price(spark: SparkSession, folder: str) -> DataFrame:
    return silver_reports.room_median_price(_silver(spark, folder))


def property_type_prices(spark: SparkSession, folder: str) -> DataFrame:
    return silver_reports.property_type_prices(_silver(spark, folder))


def superhost_summary(spark: SparkSession, folder: str) -> DataFrame:
    return silver_reports.superhost_summary(_silver(spark, folder))


def capacity_prices(spark: SparkSession, folder: str) -> DataFrame:
    return silver_reports.capacity_prices(_silver(spark, folder))


def policy_summary(spark: SparkSession, folder: str) -> DataFrame:
    return silver_reports.policy_summary(_silver(spark, folder))


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return silver_reports.monthly_summary(_silver(spark, folder))


def market_overview(spark: SparkSession, folder: str) -> DataFrame:
    return silver_reports.market_overview(_silver(spark, folder))


def host_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    return silver_reports.host_attribute_history(_silver(spark, folder))


# Statistics and profiling

def normalized_price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.normalized_price_histogram(_silver(spark, folder))


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.price_histogram(_silver(spark, folder))


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.box_stats(_silver(spark, folder))


def price_density(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.price_density(_silver(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.correlation_matrix(_silver(spark, folder))


def price_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.price_correlations(_silver(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.approx_price_quantiles(_silver(spark, folder))


def approx_distinct_hosts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.approx_distinct_hosts_by_month(_silver(spark, folder))


def price_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.price_model_fit(_silver(spark, folder))


def raw_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.raw_price_summary(_raw(spark, folder))


def price_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.price_summary(_silver(spark, folder))


def geo_extent(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.geo_extent(_silver(spark, folder))


def price_grid(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.price_grid(_silver(spark, folder))


def host_activity(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.host_activity(_raw(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_profile(_raw(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_numeric(_silver(spark, folder))


def describe_all(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_all(_silver(spark, folder))


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.missing_report(_raw(spark, folder))


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.quality_summary(_raw(spark, folder))


def category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.category_frequencies(_raw(spark, folder))


def review_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.review_coverage(_silver(spark, folder))


# Raw reports

def supply_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.supply_turnover(_raw(spark, folder))


def amenity_premium(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.amenity_premium(_raw(spark, folder))


def property_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit per listing; the number of listings per status is written and shown beside it."""
    audit = materialize(raw_reports.property_key_audit(_raw(spark, folder)), "key-audit")
    sinks.publish_layer(spark, "staylens_audits", scratch_path(spark, "audits"), {"property_key_status": raw_reports.key_status_counts(audit)}, reset=False)
    return audit


# Validation

def gold_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return validation.gold_row_counts(Tables(spark, folder))


def property_reuse_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return validation.property_reuse_ratio(Tables(spark, folder))


def gold_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return validation.gold_integrity_report(Tables(spark, folder))


def silver_null_check(spark: SparkSession, folder: str) -> DataFrame:
    return validation.silver_null_check(_silver(spark, folder))
