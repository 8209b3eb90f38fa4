"""Listings over time: a dated history of the terms that each listing offers, and what it earned at least.

Both start from one row for each listing and month, its latest delivery.  Picking it is a minimum, which combines before
the shuffle, so repeated and late deliveries cost little.  Afterwards a listing has at most twelve rows a year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.missing import MISSING_MARKERS
from staylens.plans.cleaning import parse_listing_fields
from staylens.plans.ingest import _month_sql, _rule_sql
from staylens.sources import sinks
from staylens.sources.snapshots import with_period

TERMS = ["property_type", "room_type", "accommodates", "bedrooms", "minimum_nights", "security_deposit", "cleaning_fee",
         "cancellation_policy", "instant_bookable"]


def _age() -> Column:
    """Smallest for the latest delivery; a delivery without a time counts as the oldest."""
    return F.coalesce(-F.unix_micros("loaded_at"), F.lit(2 ** 63 - 1)).alias("_age")


def _latest_terms(rows: DataFrame) -> DataFrame:
    best = F.min(F.struct(_age(), *TERMS, "price", "loaded_at")).alias("best")
    return rows.groupBy("id", "mes").agg(best).select("id", "mes", "best.loaded_at", *(f"best.{c}" for c in TERMS), "best.price")


def monthly_terms(raw: DataFrame, year: int = 2019) -> DataFrame:
    """Terms and price of each listing in each month with a row, by its latest delivery.

    Of deliveries at the same time, the one with the smallest terms counts, compared in column order with nulls first."""
    return _latest_terms(parse_listing_fields(with_period(raw, year), carry=("mes",)))


def add_deliveries(months: DataFrame, raw: DataFrame, year: int = 2019) -> DataFrame:
    """``months`` with further deliveries, however late.  The result is the same as if all had come at once."""
    return _latest_terms(months.unionByName(monthly_terms(raw, year)))


def month_versions(months: DataFrame) -> DataFrame:
    """``months`` with the ``version`` of the listing's terms that held then, and whether it is the listing's last."""
    by_time = Window.partitionBy("id").orderBy("mes")
    terms = F.struct(*TERMS)
    changed = (~terms.eqNullSafe(F.lag(terms).over(by_time))).cast("int")
    numbered = months.withColumn("_changed", changed).withColumn("version", F.sum("_changed").over(by_time).cast("int"))
    last = F.max("version").over(Window.partitionBy("id"))
    return numbered.withColumn("is_current", F.col("version") == last).drop("_changed")


def listing_history(months: DataFrame) -> DataFrame:
    """One row for each unbroken run of a listing's months with equal terms; months without a row don't break a run."""
    return month_versions(months).groupBy("id", "version", "is_current", *TERMS).agg(
        F.min("mes").alias("first_mes"), F.max("mes").alias("last_mes"), F.count("*").cast("int").alias("months")).select(
        "id", "version", "first_mes", "last_mes", "months", "is_current", *TERMS)


def publish_listing_history(spark: SparkSession, months: DataFrame, database: str, root: str) -> dict[str, str]:
    """Write and show the terms by month (to which later deliveries are added), the history made from them, and each
    month's price with the version that it belongs to."""
    paths = sinks.publish_layer(spark, database, root, {"monthly_terms": months}, reset=False)
    months = spark.read.parquet(paths["monthly_terms"])
    prices = month_versions(months).select("id", "mes", "version", "price")
    return paths | sinks.publish_layer(spark, database, root, {"listing_history": listing_history(months), "month_prices": prices}, reset=False)


def income_estimates(raw: DataFrame, year: int = 2019) -> DataFrame:
    """Per listing: months with a row, stays, nights and income, all at least.

    Each review gained since the listing's previous month stands for one stay of the month's minimum nights at the month's
    price.  Rows without a price, minimum stay or review count are left out."""
    needed = ["number_of_reviews", "price", "minimum_nights"]
    rows = parse_listing_fields(with_period(raw, year), carry=("mes",)).select("id", "mes", "loaded_at", *needed).dropna(subset=needed)
    best = F.min(F.struct(_age(), (-F.col("number_of_reviews")).alias("_fewer"), "price", "minimum_nights")).alias("best")
    months = rows.groupBy("id", "mes").agg(best).select("id", "mes", (-F.col("best._fewer")).alias("reviews"), "best.price", "best.minimum_nights")
    gained = F.col("reviews").cast("long") - F.lag("reviews").over(Window.partitionBy("id").orderBy("mes"))
    stays = months.withColumn("stays", F.greatest(F.coalesce(gained, F.lit(0)), F.lit(0)))
    stays = stays.withColumn("nights", F.col("stays") * F.col("minimum_nights"))
    return stays.groupBy("id").agg(
        F.count("*").cast("int").alias("months"), F.sum("stays").alias("stays"), F.sum("nights").alias("nights"),
        F.sum(F.col("nights").cast("decimal(20,0)") * F.col("price")).cast("double").alias("income"))


def _text_sql(c: str) -> str:
    return f"CASE WHEN {c} NOT IN ({', '.join(repr(m) for m in MISSING_MARKERS)}) THEN {c} END"


def _money_sql(c: str) -> str:
    return f"TRY_CAST(replace(replace({c}, '$', ''), ',', '') AS DECIMAL(12,2))"


def _whole_sql(c: str) -> str:
    return f"CASE WHEN TRY_CAST({c} AS DOUBLE) = floor(TRY_CAST({c} AS DOUBLE)) THEN TRY_CAST({c} AS DOUBLE)::INT END"


_TYPED_TERMS_SQL = ", ".join(f"{sql(c)} AS {c}" for c, sql in zip(TERMS, [
    _text_sql, _text_sql, _whole_sql, _whole_sql, _whole_sql, _money_sql, _money_sql, _text_sql, lambda c: f"CASE {c} WHEN 't' THEN true WHEN 'f' THEN false END"]))

LISTING_HISTORY_SQL = f"""
WITH typed AS (SELECT id, loaded_at, {_month_sql()} AS mes, {_TYPED_TERMS_SQL} FROM listing_snapshots WHERE {_rule_sql()}),
months AS (SELECT id, mes, ({', '.join(TERMS)}) AS terms, {', '.join(TERMS)} FROM typed
           QUALIFY row_number() OVER (PARTITION BY id, mes ORDER BY loaded_at DESC, {', '.join(f'{c} NULLS FIRST' for c in TERMS)}) = 1),
changes AS (SELECT *, row_number() OVER w = 1 OR terms IS DISTINCT FROM lag(terms) OVER w AS changed FROM months WINDOW w AS (PARTITION BY id ORDER BY mes)),
versions AS (SELECT *, (count(*) FILTER (WHERE changed) OVER (PARTITION BY id ORDER BY mes))::INT AS version FROM changes)
SELECT id, version, min(mes) AS first_mes, max(mes) AS last_mes, count(*)::INT AS months, version = max(version) OVER (PARTITION BY id) AS is_current, {', '.join(TERMS)}
FROM versions GROUP BY id, version, {', '.join(TERMS)}"""

INCOME_ESTIMATES_SQL = f"""
WITH typed AS (SELECT id, loaded_at, {_month_sql()} AS mes, {_money_sql('price')} AS price, {_whole_sql('minimum_nights')} AS minimum_nights,
                      {_whole_sql('number_of_reviews')} AS reviews FROM listing_snapshots WHERE {_rule_sql()}),
months AS (SELECT * FROM typed WHERE price IS NOT NULL AND minimum_nights IS NOT NULL AND reviews IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id, mes ORDER BY loaded_at DESC, reviews DESC, price, minimum_nights) = 1),
gains AS (SELECT *, greatest(coalesce(reviews - lag(reviews) OVER (PARTITION BY id ORDER BY mes), 0), 0) AS stays FROM months)
SELECT id, count(*)::INT AS months, sum(stays)::BIGINT AS stays, sum(stays * minimum_nights)::BIGINT AS nights,
       sum(stays * minimum_nights * price)::DOUBLE AS income
FROM gains GROUP BY id"""
