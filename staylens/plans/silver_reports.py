"""Reports over the silver listing-month table.

Every row is one listing in one month, so counts are listing-months, not
listings.  Groups leave out null keys; means of money are exact decimal
quotients; values round half away from zero.  The ``*_SQL`` constants state
the same reports in DuckDB SQL over ``listing_months``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.numeric import dbl_avg, dec_avg, int_avg, round_dbl, round_dec
from staylens.operators.quantiles import quantiles


def _r(expr: str, places: int = 2) -> str:
    return f"round(CAST(({expr}) AS DECIMAL(38,10)), {places})::DOUBLE"


def room_median_price(silver: DataFrame) -> DataFrame:
    """Median nightly price per room type (zero prices count), highest first."""
    return (silver.where(F.col("room_type").isNotNull()).groupBy("room_type")
            .agg(F.median(F.col("price").cast("double")).alias("median_price"))
            .orderBy(F.desc("median_price")))


ROOM_MEDIAN_PRICE_SQL = """
SELECT room_type, quantile_cont(price::DOUBLE, 0.5) AS median_price FROM listing_months
WHERE room_type IS NOT NULL GROUP BY room_type ORDER BY median_price DESC"""


def property_type_prices(silver: DataFrame, n: int = 15) -> DataFrame:
    """Price count, mean, median and deviation of the most common property types."""
    return (silver.where(F.col("property_type").isNotNull()).groupBy("property_type")
            .agg(F.count("price").alias("price_count"), round_dec(dec_avg("price")).alias("mean_price"),
                 round_dbl(F.median(F.col("price").cast("double"))).alias("median_price"),
                 round_dbl(F.stddev_samp(F.col("price").cast("double"))).alias("std_price"))
            .orderBy(F.desc("price_count"), F.asc("property_type")).limit(n))


PROPERTY_TYPE_PRICES_SQL = f"""
SELECT property_type, count(price) AS price_count, {_r('avg(price)')} AS mean_price,
       {_r('quantile_cont(price::DOUBLE, 0.5)')} AS median_price, {_r('stddev_samp(price::DOUBLE)')} AS std_price
FROM listing_months WHERE property_type IS NOT NULL GROUP BY property_type
ORDER BY price_count DESC, property_type LIMIT 15"""


def superhost_summary(silver: DataFrame) -> DataFrame:
    """Listing-months of superhosts against regular hosts (by each row's own flag): price, reviews, rating."""
    return (silver.where(F.col("host_is_superhost").isNotNull()).groupBy("host_is_superhost")
            .agg(F.count("price").alias("price_count"), round_dec(dec_avg("price")).alias("mean_price"),
                 round_dec(int_avg("number_of_reviews")).alias("mean_reviews"),
                 round_dbl(dbl_avg("review_scores_rating")).alias("mean_rating"))
            .select("host_is_superhost",
                    F.when(F.col("host_is_superhost"), "superhost").otherwise("regular").alias("label"),
                    "price_count", "mean_price", "mean_reviews", "mean_rating"))


SUPERHOST_SUMMARY_SQL = f"""
SELECT host_is_superhost, CASE WHEN host_is_superhost THEN 'superhost' ELSE 'regular' END AS label,
       count(price) AS price_count, {_r('avg(price)')} AS mean_price, {_r('avg(number_of_reviews)')} AS mean_reviews,
       {_r('avg(review_scores_rating)')} AS mean_rating
FROM listing_months WHERE host_is_superhost IS NOT NULL GROUP BY host_is_superhost"""


def capacity_prices(silver: DataFrame, min_rows: int = 10) -> DataFrame:
    """Mean and median price by guest capacity, for capacities with at least ``min_rows`` priced listing-months."""
    return (silver.where(F.col("accommodates").isNotNull()).groupBy("accommodates")
            .agg(round_dec(dec_avg("price")).alias("mean_price"),
                 round_dbl(F.median(F.col("price").cast("double"))).alias("median_price"),
                 F.count("price").alias("price_count"))
            .where(F.col("price_count") >= min_rows).orderBy("accommodates"))


CAPACITY_PRICES_SQL = f"""
SELECT accommodates, {_r('avg(price)')} AS mean_price, {_r('quantile_cont(price::DOUBLE, 0.5)')} AS median_price,
       count(price) AS price_count
FROM listing_months WHERE accommodates IS NOT NULL GROUP BY accommodates HAVING count(price) >= 10
ORDER BY accommodates"""


def policy_summary(silver: DataFrame) -> DataFrame:
    """Listing-months, mean price and mean rating per cancellation policy."""
    return (silver.where(F.col("cancellation_policy").isNotNull()).groupBy("cancellation_policy")
            .agg(F.count(F.lit(1)).alias("rows"), round_dec(dec_avg("price")).alias("mean_price"),
                 round_dbl(dbl_avg("review_scores_rating")).alias("mean_rating"))
            .orderBy(F.desc("rows"), F.asc("cancellation_policy")))


POLICY_SUMMARY_SQL = f"""
SELECT cancellation_policy, count(*) AS rows, {_r('avg(price)')} AS mean_price,
       {_r('avg(review_scores_rating)')} AS mean_rating
FROM listing_months WHERE cancellation_policy IS NOT NULL GROUP BY cancellation_policy
ORDER BY rows DESC, cancellation_policy"""


def monthly_summary(silver: DataFrame) -> DataFrame:
    """Mean price and listing-month count per year and month."""
    return (silver.groupBy("ano", "mes")
            .agg(round_dec(dec_avg("price")).alias("mean_price"), F.count(F.lit(1)).alias("rows"))
            .orderBy("ano", "mes"))


MONTHLY_SUMMARY_SQL = f"""
SELECT ano, mes, {_r('avg(price)')} AS mean_price, count(*) AS rows FROM listing_months
GROUP BY ano, mes ORDER BY ano, mes"""


def market_overview(silver: DataFrame) -> DataFrame:
    """One unrounded row: size, hosts, price level and spread, ratings, superhost share, typical capacity."""
    rows = F.count(F.lit(1))
    q = quantiles(F.col("price"), [0.5, 0.25, 0.75])
    raw = silver.agg(rows.alias("rows"), F.countDistinct("host_id").alias("hosts"),
                     dec_avg("price").cast("double").alias("mean_price"), q.alias("q"),
                     dbl_avg("review_scores_rating").alias("mean_rating"),
                     F.count_if(F.col("review_scores_rating") >= 90).alias("rated_90_rows"),
                     F.count_if(F.col("host_is_superhost")).alias("superhost_rows"),
                     dbl_avg("accommodates").alias("mean_accommodates"),
                     F.mode("accommodates", deterministic=True).alias("mode_accommodates"))
    share = lambda c: F.try_divide(F.col(c) * 100.0, F.col("rows"))
    return raw.select("rows", "hosts", F.try_divide(F.col("rows").cast("double"), F.col("hosts")).alias("rows_per_host"),
                      "mean_price", F.col("q")[0].alias("median_price"), F.col("q")[1].alias("q1_price"),
                      F.col("q")[2].alias("q3_price"), "mean_rating", "rated_90_rows",
                      share("rated_90_rows").alias("rated_90_pct"), "superhost_rows",
                      share("superhost_rows").alias("superhost_pct"), "mean_accommodates",
                      F.col("mode_accommodates").cast("int").alias("mode_accommodates"))


MARKET_OVERVIEW_SQL = """
SELECT count(*) AS rows, count(DISTINCT host_id) AS hosts, count(*) / count(DISTINCT host_id) AS rows_per_host,
       avg(price)::DOUBLE AS mean_price, quantile_cont(price::DOUBLE, 0.5) AS median_price,
       quantile_cont(price::DOUBLE, 0.25) AS q1_price, quantile_cont(price::DOUBLE, 0.75) AS q3_price,
       avg(review_scores_rating) AS mean_rating, count_if(review_scores_rating >= 90) AS rated_90_rows,
       100.0 * count_if(review_scores_rating >= 90) / count(*) AS rated_90_pct,
       count_if(host_is_superhost) AS superhost_rows, 100.0 * count_if(host_is_superhost) / count(*) AS superhost_pct,
       avg(accommodates) AS mean_accommodates,
       (SELECT accommodates FROM listing_months WHERE accommodates IS NOT NULL GROUP BY accommodates
        ORDER BY count(*) DESC, accommodates LIMIT 1) AS mode_accommodates
FROM listing_months"""


def host_attribute_history(silver: DataFrame) -> DataFrame:
    """Months in which a host's superhost status, response time or listing count changed from the host's
    previous month with rows.

    A host-month takes the column-wise maximum of its rows (as the host
    dimension does, superhost if any row says so).  The aggregate keyed by
    (host, year, month) combines map-side, so the property manager's many rows
    never meet in one task; the lag then runs per host over at most one row
    per month.  Only months with at least one change are returned.
    """
    monthly = (silver.groupBy("host_id", "ano", "mes")
               .agg(F.coalesce(F.bool_or("host_is_superhost"), F.lit(False)).alias("host_is_superhost"),
                    F.max("host_response_time").alias("host_response_time"),
                    F.max("host_listings_count").alias("host_listings_count")))
    by_host = Window.partitionBy("host_id").orderBy("ano", "mes")
    changed = lambda c: ~F.col(c).eqNullSafe(F.lag(c).over(by_host))
    flagged = monthly.select("*", F.lag("ano").over(by_host).isNotNull().alias("_has_previous"),
                             changed("host_is_superhost").alias("superhost_changed"),
                             changed("host_response_time").alias("response_time_changed"),
                             changed("host_listings_count").alias("listings_count_changed"))
    any_change = F.col("superhost_changed") | F.col("response_time_changed") | F.col("listings_count_changed")
    return (flagged.where(F.col("_has_previous") & any_change)
            .select("host_id", "ano", "mes", "host_is_superhost", "host_response_time", "host_listings_count",
                    "superhost_changed", "response_time_changed", "listings_count_changed"))


HOST_ATTRIBUTE_HISTORY_SQL = """
WITH m AS (SELECT host_id, ano, mes, coalesce(bool_or(host_is_superhost), false) AS host_is_superhost,
                  max(host_response_time) AS host_response_time, max(host_listings_count) AS host_listings_count
           FROM listing_months GROUP BY 1, 2, 3),
f AS (SELECT *, lag(ano) OVER w IS NOT NULL AS has_previous,
             host_is_superhost IS DISTINCT FROM lag(host_is_superhost) OVER w AS superhost_changed,
             host_response_time IS DISTINCT FROM lag(host_response_time) OVER w AS response_time_changed,
             host_listings_count IS DISTINCT FROM lag(host_listings_count) OVER w AS listings_count_changed
      FROM m WINDOW w AS (PARTITION BY host_id ORDER BY ano, mes))
SELECT host_id, ano, mes, host_is_superhost, host_response_time, host_listings_count, superhost_changed,
       response_time_changed, listings_count_changed
FROM f WHERE has_previous AND (superhost_changed OR response_time_changed OR listings_count_changed)
"""
