"""Reports over the gold star schema: hosts, pricing, fees, stays, policies, ratings, amenities, geography,
seasonality, booking modes, capacity, segments and market gaps.

Each report takes an object whose attributes ``dim_hosts``, ``dim_locations``,
``dim_properties``, ``dim_reviews`` and ``fact_ocorrencias`` are DataFrames
and returns a lazy DataFrame.

Joins are inner on equal surrogate keys unless a report says otherwise, and
every matching combination is one joined row, so a repeated fact counts each
time and means are weighted by a property's snapshots.  Dimension tables are
joined to each other first (one row per property) and the facts last, on
``srk_property_id``; no fact-level shuffle is keyed on the host, whose one
property manager holds a large share of the rows.  Whether a dimension is
broadcast is left to adaptive execution, which decides from its measured size.

Means of money are exact decimal quotients; every value rounds half away from
zero.  The ``*_SQL`` constants state the same reports in DuckDB SQL over the
five tables registered under their own names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.numeric import dbl_avg, dec_avg, exact_div, int_avg, pct, round_dbl, round_dec
from staylens.operators.quantiles import column_quantiles


def _props(t, *cols: str) -> DataFrame:
    return t.dim_properties.select("srk_property_id", *cols)


def _facts(t, *cols: str) -> DataFrame:
    return t.fact_ocorrencias.select("srk_property_id", *cols)


def _reviews(t, *cols: str) -> DataFrame:
    return t.dim_reviews.select("srk_property_id", *cols)


def _hosts(t, *cols: str) -> DataFrame:
    return t.dim_hosts.select("srk_host_id", *cols)


def _props_count() -> Column:
    return F.countDistinct("srk_property_id").alias("props")


def _share_of_total(col: str) -> Column:
    """100 * col / sum(col) over the (few) aggregated rows of a report."""
    return pct(F.col(col), F.sum(col).over(Window.partitionBy()))


def _money(c: str, places: int = 2) -> Column:
    return round_dec(dec_avg(c), places)


def _score(c: str, places: int = 2) -> Column:
    return round_dbl(dbl_avg(c), places)


def _count_mean(c: str, places: int = 1) -> Column:
    return round_dec(int_avg(c), places)


def _money_product_mean(a: str, b: str) -> Column:
    product = F.col(a) * F.col(b)
    return round_dec(exact_div(F.sum(product), F.count(product), 2))


# DuckDB spelling of the same rounding: through decimal(38,10), half away from zero.
def _r(expr: str, places: int = 2) -> str:
    return f"round(CAST(({expr}) AS DECIMAL(38,10)), {places})::DOUBLE"


def top_superhosts(t, min_props: int = 5, n: int = 20) -> DataFrame:
    """Superhosts with the largest portfolios: props, mean price, rating, reviews and price x minimum nights."""
    hosts = _hosts(t, "host_name", "host_is_superhost").where(F.col("host_is_superhost"))
    rows = (_props(t, "srk_host_id").join(hosts, "srk_host_id")
            .join(_reviews(t, "review_scores_rating", "number_of_reviews"), "srk_property_id", "left")
            .join(_facts(t, "price", "minimum_nights"), "srk_property_id"))
    report = (rows.groupBy("srk_host_id", "host_name", "host_is_superhost")
              .agg(_props_count(), _money("price").alias("mean_price"),
                   _score("review_scores_rating").alias("mean_rating"),
                   _count_mean("number_of_reviews", 0).alias("mean_reviews"),
                   _money_product_mean("price", "minimum_nights").alias("mean_min_revenue"))
              .where(F.col("props") >= min_props))
    return report.orderBy(F.desc("props"), F.desc_nulls_first("mean_price"), F.asc("srk_host_id")).limit(n)


TOP_SUPERHOSTS_SQL = f"""
SELECT h.srk_host_id, h.host_name, h.host_is_superhost, count(DISTINCT p.srk_property_id) AS props,
       {_r('avg(f.price)')} AS mean_price, {_r('avg(r.review_scores_rating)')} AS mean_rating,
       {_r('avg(r.number_of_reviews)', 0)} AS mean_reviews,
       {_r('avg(f.price * f.minimum_nights)')} AS mean_min_revenue
FROM dim_hosts h JOIN dim_properties p ON p.srk_host_id = h.srk_host_id
JOIN fact_ocorrencias f ON f.srk_property_id = p.srk_property_id
LEFT JOIN dim_reviews r ON r.srk_property_id = p.srk_property_id
WHERE h.host_is_superhost
GROUP BY h.srk_host_id, h.host_name, h.host_is_superhost
HAVING count(DISTINCT p.srk_property_id) >= 5
ORDER BY props DESC, mean_price DESC NULLS FIRST, h.srk_host_id
LIMIT 20
"""


def superhost_comparison(t) -> DataFrame:
    """Superhosts, regular hosts and hosts of unknown status: portfolio, price, ratings, amenities, response rate."""
    rows = (_props(t, "srk_host_id", "n_amenities")
            .join(_hosts(t, "host_is_superhost", "host_response_rate"), "srk_host_id")
            .join(_reviews(t, "review_scores_rating", "review_scores_cleanliness", "number_of_reviews"),
                  "srk_property_id", "left")
            .join(_facts(t, "price"), "srk_property_id"))
    label = (F.when(F.col("host_is_superhost"), "superhost")
             .when(~F.col("host_is_superhost"), "regular").otherwise("unknown"))
    return (rows.groupBy(label.alias("host_type"))
            .agg(F.countDistinct("srk_host_id").alias("hosts"), _props_count(),
                 _money("price").alias("mean_price"), _score("review_scores_rating").alias("mean_rating"),
                 _score("review_scores_cleanliness").alias("mean_cleanliness"),
                 _count_mean("number_of_reviews").alias("mean_reviews"),
                 _count_mean("n_amenities").alias("mean_amenities"),
                 _score("host_response_rate").alias("mean_response_rate"))
            .orderBy(F.desc_nulls_first("mean_price")))


SUPERHOST_COMPARISON_SQL = f"""
SELECT CASE WHEN h.host_is_superhost THEN 'superhost' WHEN NOT h.host_is_superhost THEN 'regular'
            ELSE 'unknown' END AS host_type,
       count(DISTINCT h.srk_host_id) AS hosts, count(DISTINCT p.srk_property_id) AS props,
       {_r('avg(f.price)')} AS mean_price, {_r('avg(r.review_scores_rating)')} AS mean_rating,
       {_r('avg(r.review_scores_cleanliness)')} AS mean_cleanliness,
       {_r('avg(r.number_of_reviews)', 1)} AS mean_reviews, {_r('avg(p.n_amenities)', 1)} AS mean_amenities,
       {_r('avg(h.host_response_rate)')} AS mean_response_rate
FROM dim_hosts h JOIN dim_properties p ON p.srk_host_id = h.srk_host_id
JOIN fact_ocorrencias f ON f.srk_property_id = p.srk_property_id
LEFT JOIN dim_reviews r ON r.srk_property_id = p.srk_property_id
GROUP BY 1
"""


def host_concentration(t) -> DataFrame:
    """Property supply by host portfolio band (1, 2-5, 6-10, 11-20, 21+): hosts, properties and their share."""
    per_host = (_props(t, "srk_host_id").join(_hosts(t), "srk_host_id")
                .groupBy("srk_host_id").agg(F.countDistinct("srk_property_id").alias("n")))
    n = F.col("n")
    band = (F.when(n == 1, "1").when(n <= 5, "2-5").when(n <= 10, "6-10").when(n <= 20, "11-20")
            .otherwise("21+"))
    return (per_host.groupBy(band.alias("portfolio_band"))
            .agg(F.count(F.lit(1)).alias("hosts"), F.sum("n").cast("long").alias("properties"))
            .withColumn("pct_properties", _share_of_total("properties"))
            .orderBy(F.desc("properties")))


HOST_CONCENTRATION_SQL = f"""
WITH per_host AS (
  SELECT h.srk_host_id, count(DISTINCT p.srk_property_id) AS n
  FROM dim_hosts h JOIN dim_properties p ON p.srk_host_id = h.srk_host_id GROUP BY h.srk_host_id),
bands AS (
  SELECT CASE WHEN n = 1 THEN '1' WHEN n <= 5 THEN '2-5' WHEN n <= 10 THEN '6-10' WHEN n <= 20 THEN '11-20'
              ELSE '21+' END AS portfolio_band, count(*) AS hosts, sum(n)::BIGINT AS properties
  FROM per_host GROUP BY 1)
SELECT portfolio_band, hosts, properties,
       {_r('100.0 * properties / sum(properties) OVER ()')} AS pct_properties
FROM bands ORDER BY properties DESC
"""


def price_distribution(t, min_props: int = 10) -> DataFrame:
    """Price spread per property type and room type over priced snapshots: extremes, quartiles, mean, deviation."""
    rows = (_props(t, "property_type", "room_type")
            .join(_facts(t, "price").where(F.col("price") > 0), "srk_property_id"))
    q = F.percentile(F.col("price").cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (rows.groupBy("property_type", "room_type")
            .agg(_props_count(), F.min("price").alias("min_p"), q.alias("q"), dec_avg("price").alias("mean_p"),
                 F.max("price").alias("max_p"), F.stddev_samp(F.col("price").cast("double")).alias("std_p"))
            .where(F.col("props") >= min_props)
            .select("property_type", "room_type", "props", round_dec(F.col("min_p")).alias("min_price"),
                    round_dbl(F.col("q")[0]).alias("q25_price"), round_dbl(F.col("q")[1]).alias("median_price"),
                    round_dec(F.col("mean_p")).alias("mean_price"), round_dbl(F.col("q")[2]).alias("q75_price"),
                    round_dec(F.col("max_p")).alias("max_price"), round_dbl(F.col("std_p")).alias("std_price"))
            .orderBy(F.desc_nulls_first("mean_price")))


PRICE_DISTRIBUTION_SQL = f"""
SELECT p.property_type, p.room_type, count(DISTINCT p.srk_property_id) AS props,
       {_r('min(f.price)')} AS min_price, {_r('quantile_cont(f.price::DOUBLE, 0.25)')} AS q25_price,
       {_r('quantile_cont(f.price::DOUBLE, 0.5)')} AS median_price, {_r('avg(f.price)')} AS mean_price,
       {_r('quantile_cont(f.price::DOUBLE, 0.75)')} AS q75_price, {_r('max(f.price)')} AS max_price,
       {_r('stddev_samp(f.price::DOUBLE)')} AS std_price
FROM dim_properties p JOIN fact_ocorrencias f ON f.srk_property_id = p.srk_property_id
WHERE f.price > 0
GROUP BY p.property_type, p.room_type
HAVING count(DISTINCT p.srk_property_id) >= 10
ORDER BY mean_price DESC
"""


def fee_analysis(t, min_rows: int = 20) -> DataFrame:
    """Cleaning fee and deposit burden per property and room type, and the fee as a percent of the price."""
    rows = (_props(t, "property_type", "room_type")
            .join(_facts(t, "price", "cleaning_fee", "security_deposit").where(F.col("price") > 0),
                  "srk_property_id"))
    fee = F.coalesce(F.col("cleaning_fee"), F.lit(0).cast("decimal(12,2)"))
    total = F.col("price") + fee
    ratio = fee * F.lit(100) / F.col("price")
    return (rows.groupBy("property_type", "room_type")
            .agg(F.count(F.lit(1)).alias("rows"), _money("price").alias("mean_price"),
                 _money("cleaning_fee").alias("mean_cleaning_fee"), _money("security_deposit").alias("mean_deposit"),
                 round_dec(exact_div(F.sum(total), F.count(total), 2)).alias("mean_total"),
                 round_dec(F.try_divide(F.sum(ratio), F.count(ratio))).alias("fee_pct"))
            .where(F.col("rows") >= min_rows)
            .orderBy(F.desc_nulls_first("fee_pct")))


FEE_ANALYSIS_SQL = f"""
SELECT p.property_type, p.room_type, count(*) AS rows, {_r('avg(f.price)')} AS mean_price,
       {_r('avg(f.cleaning_fee)')} AS mean_cleaning_fee, {_r('avg(f.security_deposit)')} AS mean_deposit,
       {_r('avg(f.price + coalesce(f.cleaning_fee, 0))')} AS mean_total,
       {_r('avg(coalesce(f.cleaning_fee, 0) * 100.0 / f.price)')} AS fee_pct
FROM dim_properties p JOIN fact_ocorrencias f ON f.srk_property_id = p.srk_property_id
WHERE f.price > 0
GROUP BY p.property_type, p.room_type
HAVING count(*) >= 20
ORDER BY fee_pct DESC
"""


def minimum_stay(t) -> DataFrame:
    """Price, price x minimum nights, value rating and reviews by the facts' minimum-night band."""
    rows = (_props(t).join(_reviews(t, "review_scores_value", "number_of_reviews"), "srk_property_id", "left")
            .join(_facts(t, "price", "minimum_nights"), "srk_property_id"))
    m = F.col("minimum_nights")
    band = (F.when(m == 1, "1").when(m.between(2, 3), "2-3").when(m.between(4, 7), "4-7")
            .when(m.between(8, 30), "8-30").otherwise("other"))
    return (rows.groupBy(band.alias("stay_band"))
            .agg(_props_count(), _money("price").alias("mean_price"),
                 _money_product_mean("price", "minimum_nights").alias("mean_min_revenue"),
                 _score("review_scores_value").alias("mean_value"),
                 _count_mean("number_of_reviews").alias("mean_reviews"))
            .orderBy(F.desc_nulls_first("mean_min_revenue")))


MINIMUM_STAY_SQL = f"""
SELECT CASE WHEN f.minimum_nights = 1 THEN '1' WHEN f.minimum_nights BETWEEN 2 AND 3 THEN '2-3'
            WHEN f.minimum_nights BETWEEN 4 AND 7 THEN '4-7' WHEN f.minimum_nights BETWEEN 8 AND 30 THEN '8-30'
            ELSE 'other' END AS stay_band,
       count(DISTINCT p.srk_property_id) AS props, {_r('avg(f.price)')} AS mean_price,
       {_r('avg(f.price * f.minimum_nights)')} AS mean_min_revenue,
       {_r('avg(r.review_scores_value)')} AS mean_value, {_r('avg(r.number_of_reviews)', 1)} AS mean_reviews
FROM dim_properties p JOIN fact_ocorrencias f ON f.srk_property_id = p.srk_property_id
LEFT JOIN dim_reviews r ON r.srk_property_id = p.srk_property_id
GROUP BY 1 ORDER BY mean_min_revenue DESC
"""


def cancellation_policies(t) -> DataFrame:
    """Supply, price, rating, reviews and share of properties per cancellation policy."""
    rows = (_props(t, "cancellation_policy")
            .join(_reviews(t, "review_scores_rating", "number_of_reviews"), "srk_property_id", "left")
            .join(_facts(t, "price"), "srk_property_id"))
    return (rows.groupBy("cancellation_policy")
            .agg(_props_count(), _money("price").alias("mean_price"),
                 _score("review_scores_rating").alias("mean_rating"),
                 _count_mean("number_of_reviews").alias("mean_reviews"))
            .withColumn("pct_props", _share_of_total("props"))
            .orderBy(F.desc("props")))


CANCELLATION_POLICIES_SQL = f"""
WITH g AS (
  SELECT p.cancellation_policy, count(DISTINCT p.srk_property_id) AS props, {_r('avg(f.price)')} AS mean_price,
         {_r('avg(r.review_scores_rating)')} AS mean_rating, {_r('avg(r.number_of_reviews)', 1)} AS mean_reviews
  FROM dim_properties p JOIN fact_ocorrencias f ON f.srk_property_id = p.srk_property_id
  LEFT JOIN dim_reviews r ON r.srk_property_id = p.srk_property_id
  GROUP BY p.cancellation_policy)
SELECT *, {_r('100.0 * props / sum(props) OVER ()')} AS pct_props FROM g ORDER BY props DESC
"""


def top_rated(t, min_rating: float = 95, min_reviews: int = 20, n: int = 30) -> DataFrame:
    """The best-rated monthly snapshots of well-reviewed properties (one property may fill several places)."""
    good = (t.dim_reviews.where((F.col("review_scores_rating") >= min_rating)
                                & (F.col("number_of_reviews") >= min_reviews))
            .select("srk_property_id", "number_of_reviews", "review_scores_rating", "review_scores_cleanliness",
                    "review_scores_communication", "review_scores_location", "review_scores_value"))
    rows = (_props(t, "srk_host_id", "property_type", "room_type", "accommodates", "bedrooms", "n_amenities")
            .join(_hosts(t, "host_name", "host_is_superhost"), "srk_host_id")
            .join(good, "srk_property_id")
            .join(_facts(t, "srk_fact_id", "price"), "srk_property_id"))
    order = [F.desc_nulls_first("review_scores_rating"), F.desc_nulls_first("number_of_reviews"),
             F.asc("srk_fact_id")]
    top = rows.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "srk_fact_id",
                      "property_type", "room_type", "accommodates", "bedrooms", "host_name", "host_is_superhost",
                      round_dec(F.col("price")).alias("price"), "number_of_reviews", "review_scores_rating",
                      "review_scores_cleanliness", "review_scores_communication", "review_scores_location",
                      "review_scores_value", "n_amenities")


TOP_RATED_SQL = f"""
SELECT (row_number() OVER (ORDER BY r.review_scores_rating DESC, r.number_of_reviews DESC, f.srk_fact_id))::INT
         AS rank,
       f.srk_fact_id, p.property_type, p.room_type, p.accommodates, p.bedrooms, h.host_name, h.host_is_superhost,
       {_r('f.price')} AS price, r.number_of_reviews, r.review_scores_rating, r.review_scores_cleanliness,
       r.review_scores_communication, r.review_scores_location, r.review_scores_value, p.n_amenities
FROM dim_properties p JOIN dim_hosts h ON h.srk_host_id = p.srk_host_id
JOIN fact_ocorrencias f ON f.srk_property_id = p.srk_property_id
JOIN dim_reviews r ON r.srk_property_id = p.srk_property_id
WHERE r.review_scores_rating >= 95 AND r.number_of_reviews >= 20
ORDER BY rank LIMIT 30
"""

_SUB_SCORES = ["accuracy", "cleanliness", "checkin", "communication", "location", "value"]


def review_dimensions(t) -> DataFrame:
    """Mean review scores per room type, and whether cleanliness or location is the strongest sub-score."""
    scores = ["review_scores_rating"] + [f"review_scores_{s}" for s in _SUB_SCORES]
    rows = _props(t, "room_type").join(t.dim_reviews.select("srk_property_id", "srk_review_id", *scores),
                                       "srk_property_id")
    raw = (rows.groupBy("room_type")
           .agg(F.countDistinct("srk_review_id").alias("reviews"),
                *[dbl_avg(c).alias(f"m_{c}") for c in scores]))
    best = F.greatest(*[F.col(f"m_review_scores_{s}") for s in _SUB_SCORES])
    strength = (F.when(F.col("m_review_scores_cleanliness") == best, "cleanliness")
                .when(F.col("m_review_scores_location") == best, "location").otherwise("other"))
    names = ["rating"] + _SUB_SCORES
    return (raw.select("room_type", "reviews",
                       *[round_dbl(F.col(f"m_{c}")).alias(f"mean_{nm}") for c, nm in zip(scores, names)],
                       strength.alias("strength"))
            .orderBy(F.desc_nulls_first("mean_rating")))


REVIEW_DIMENSIONS_SQL = f"""
WITH g AS (
  SELECT p.room_type, count(DISTINCT r.srk_review_id) AS reviews,
         avg(r.review_scores_rating) AS a_rating, avg(r.review_scores_accuracy) AS a_accuracy,
         avg(r.review_scores_cleanliness) AS a_cleanliness, avg(r.review_scores_checkin) AS a_checkin,
         avg(r.review_scores_communication) AS a_communication, avg(r.review_scores_location) AS a_location,
         avg(r.review_scores_value) AS a_value
  FROM dim_properties p JOIN dim_reviews r ON r.srk_property_id = p.srk_property_id
  GROUP BY p.room_type)
SELECT room_type, reviews, {_r('a_rating')} AS mean_rating, {_r('a_accuracy')} AS mean_accuracy,
       {_r('a_cleanliness')} AS mean_cleanliness, {_r('a_checkin')} AS mean_checkin,
       {_r('a_communication')} AS mean_communication, {_r('a_location')} AS mean_location,
       {_r('a_value')} AS mean_value,
       CASE WHEN a_cleanliness = greatest(a_accuracy, a_cleanliness, a_checkin, a_communication, a_location, a_value)
            THEN 'cleanliness'
            WHEN a_location = greatest(a_accuracy, a_cleanliness, a_checkin, a_communication, a_location, a_value)
            THEN 'location' ELSE 'other' END AS strength
FROM g ORDER BY mean_rating DESC
"""


def amenity_tiers(t) -> DataFrame:
    """Price, ratings and reviews by amenity-count band (0-9, 10-19, 20-29, 30-39, 40+)."""
    rows = (_props(t, "n_amenities")
            .join(_reviews(t, "review_scores_rating", "review_scores_value", "number_of_reviews"),
                  "srk_property_id", "left")
            .join(_facts(t, "price"), "srk_property_id"))
    a = F.col("n_amenities")
    band = (F.when(a < 10, "0-9").when(a < 20, "10-19").when(a < 30, "20-29").when(a < 40, "30-39")
            .otherwise("40+"))
    return (rows.groupBy(band.alias("amenity_band"))
            .agg(_props_count(), _count_mean("n_amenities").alias("mean_amenities"),
                 _money("price").alias("mean_price"), _score("review_scores_rating").alias("mean_rating"),
                 _score("review_scores_value").alias("mean_value"),
                 _count_mean("number_of_reviews").alias("mean_reviews"))
            .orderBy("amenity_band"))


AMENITY_TIERS_SQL = f"""
SELECT CASE WHEN p.n_amenities < 10 THEN '0-9' WHEN p.n_amenities < 20 THEN '10-19'
            WHEN p.n_amenities < 30 THEN '20-29' WHEN p.n_amenities < 40 THEN '30-39' ELSE '40+' END AS amenity_band,
       count(DISTINCT p.srk_property_id) AS props, {_r('avg(p.n_amenities)', 1)} AS mean_amenities,
       {_r('avg(f.price)')} AS mean_price, {_r('avg(r.review_scores_rating)')} AS mean_rating,
       {_r('avg(r.review_scores_value)')} AS mean_value, {_r('avg(r.number_of_reviews)', 1)} AS mean_reviews
FROM dim_properties p JOIN fact_ocorrencias f ON f.srk_property_id = p.srk_property_id
LEFT JOIN dim_reviews r ON r.srk_property_id = p.srk_property_id
GROUP BY 1 ORDER BY 1
"""


def zone_of(c: Column, places: int) -> Column:
    """A coordinate's map zone: its shortest decimal form rounded half away from zero to ``places``."""
    return F.round(c.cast("decimal(38,18)"), places).cast("double")


def price_hotspots(t, min_props: int = 10, n: int = 25) -> DataFrame:
    """The priciest map zones (coordinates to 3 places, about 100 m) with enough properties, with a price tier."""
    locations = t.dim_locations.select("srk_location_id", zone_of(F.col("latitude"), 3).alias("zone_lat"),
                                       zone_of(F.col("longitude"), 3).alias("zone_lon"))
    rows = (_props(t, "srk_location_id").join(locations, "srk_location_id")
            .join(_reviews(t, "review_scores_rating", "review_scores_location"), "srk_property_id", "left")
            .join(_facts(t, "price"), "srk_property_id"))
    raw = (rows.groupBy("zone_lat", "zone_lon")
           .agg(_props_count(), dec_avg("price").alias("m"), _score("review_scores_rating").alias("mean_rating"),
                _score("review_scores_location").alias("mean_location"))
           .where(F.col("props") >= min_props))
    m = F.col("m")
    tier = F.when(m >= 500, "luxury").when(m >= 300, "high").when(m >= 150, "mid").otherwise("budget")
    return (raw.select("zone_lat", "zone_lon", "props", round_dec(m).alias("mean_price"), "mean_rating",
                       "mean_location", tier.alias("price_tier"))
            .orderBy(F.desc_nulls_first("mean_price"), "zone_lat", "zone_lon").limit(n))


def _zone_sql(expr: str, places: int) -> str:
    return f"round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), {places})::DOUBLE"


PRICE_HOTSPOTS_SQL = f"""
WITH g AS (
  SELECT {_zone_sql('l.latitude', 3)} AS zone_lat, {_zone_sql('l.longitude', 3)} AS zone_lon,
         count(DISTINCT p.srk_property_id) AS props, avg(f.price) AS m,
         {_r('avg(r.review_scores_rating)')} AS mean_rating, {_r('avg(r.review_scores_location)')} AS mean_location
  FROM dim_locations l JOIN dim_properties p ON p.srk_location_id = l.srk_location_id
  JOIN fact_ocorrencias f ON f.srk_property_id = p.srk_property_id
  LEFT JOIN dim_reviews r ON r.srk_property_id = p.srk_property_id
  GROUP BY 1, 2 HAVING count(DISTINCT p.srk_property_id) >= 10)
SELECT zone_lat, zone_lon, props, {_r('m')} AS mean_price, mean_rating, mean_location,
       CASE WHEN m >= 500 THEN 'luxury' WHEN m >= 300 THEN 'high' WHEN m >= 150 THEN 'mid' ELSE 'budget' END
         AS price_tier
FROM g ORDER BY mean_price DESC NULLS FIRST, zone_lat, zone_lon LIMIT 25
"""


def zone_density(t) -> DataFrame:
    """How the density of 1 km zones (coordinates to 2 places) relates to price, by density band."""
    locations = t.dim_locations.select("srk_location_id", zone_of(F.col("latitude"), 2).alias("zone_lat"),
                                       zone_of(F.col("longitude"), 2).alias("zone_lon"))
    rows = (_props(t, "srk_location_id").join(locations, "srk_location_id")
            .join(_facts(t, "price"), "srk_property_id"))
    zones = (rows.groupBy("zone_lat", "zone_lon")
             .agg(F.countDistinct("srk_property_id").alias("n"), dec_avg("price").alias("p")))
    n = F.col("n")
    band = F.when(n < 5, "under 5").when(n < 15, "5-14").when(n < 30, "15-29").otherwise("30+")
    return (zones.groupBy(band.alias("density_band"))
            .agg(F.count(F.lit(1)).alias("zones"), round_dec(int_avg("n"), 1).alias("mean_props"),
                 round_dec(F.try_divide(F.sum("p"), F.count("p"))).alias("mean_price"))
            .orderBy(F.desc_nulls_first("mean_price")))


ZONE_DENSITY_SQL = f"""
WITH z AS (
  SELECT {_zone_sql('l.latitude', 2)} AS zone_lat, {_zone_sql('l.longitude', 2)} AS zone_lon,
         count(DISTINCT p.srk_property_id) AS n, avg(f.price) AS p
  FROM dim_locations l JOIN dim_properties p ON p.srk_location_id = l.srk_location_id
  JOIN fact_ocorrencias f ON f.srk_property_id = p.srk_property_id
  GROUP BY 1, 2)
SELECT CASE WHEN n < 5 THEN 'under 5' WHEN n < 15 THEN '5-14' WHEN n < 30 THEN '15-29' ELSE '30+' END
         AS density_band,
       count(*) AS zones, {_r('avg(n)', 1)} AS mean_props, {_r('avg(p)')} AS mean_price
FROM z GROUP BY 1 ORDER BY mean_price DESC
"""

# Month names used by the seasonality reports, January to December; the event months carry a note.
MONTH_NAMES = ["January", "February (Carnival)", "March", "April", "May", "June", "July (holidays)", "August",
               "September", "October", "November", "December (New Year)"]


def month_name(mes: Column) -> Column:
    """The month's name; null outside 1 to 12."""
    return F.get(F.array(*[F.lit(m) for m in MONTH_NAMES]), mes - 1)


def seasonality(t, year: int = 2019) -> DataFrame:
    """Monthly price level, range, cleaning fee and minimum stay over a year, priced snapshots only."""
    facts = t.fact_ocorrencias.where((F.col("ano") == year) & (F.col("price") > 0))
    return (facts.groupBy("mes")
            .agg(F.countDistinct("srk_fact_id").alias("facts"), _money("price").alias("mean_price"),
                 round_dec(F.min("price")).alias("min_price"), round_dec(F.max("price")).alias("max_price"),
                 _money("cleaning_fee").alias("mean_cleaning_fee"),
                 _count_mean("minimum_nights").alias("mean_min_nights"))
            .select("mes", month_name(F.col("mes")).alias("month_name"), "facts", "mean_price", "min_price",
                    "max_price", "mean_cleaning_fee", "mean_min_nights")
            .orderBy("mes"))


SEASONALITY_SQL = f"""
SELECT mes, ['January', 'February (Carnival)', 'March', 'April', 'May', 'June', 'July (holidays)', 'August',
             'September', 'October', 'November', 'December (New Year)'][mes] AS month_name,
       count(DISTINCT srk_fact_id) AS facts, {_r('avg(price)')} AS mean_price, {_r('min(price)')} AS min_price,
       {_r('max(price)')} AS max_price, {_r('avg(cleaning_fee)')} AS mean_cleaning_fee,
       {_r('avg(minimum_nights)', 1)} AS mean_min_nights
FROM fact_ocorrencias WHERE ano = 2019 AND price > 0
GROUP BY mes ORDER BY mes
"""


def event_uplift(t, year: int = 2019, months: tuple[int, ...] = (2, 12)) -> DataFrame:
    """Mean price of the event months against the unweighted mean of the other months' means."""
    monthly = (t.fact_ocorrencias.where((F.col("ano") == year) & (F.col("price") > 0))
               .groupBy("mes").agg(dec_avg("price").cast("decimal(30,14)").alias("m")))
    others = F.when(~F.col("mes").isin(*months), F.col("m"))
    whole = Window.partitionBy()
    with_base = monthly.withColumn("b", F.try_divide(F.sum(others).over(whole), F.count(others).over(whole)))
    m, b = F.col("m"), F.col("b")
    diff = m - b
    return (with_base.where(F.col("mes").isin(*months))
            .select("mes", month_name(F.col("mes")).alias("period"), round_dec(m).alias("mean_price"),
                    round_dec(b).alias("baseline"), round_dec(F.when(b.isNotNull(), diff)).alias("difference"),
                    round_dbl(F.try_divide(diff.cast("double") * 100, b.cast("double"))).alias("pct_change"))
            .orderBy("mes"))


EVENT_UPLIFT_SQL = f"""
WITH m AS (SELECT mes, avg(price) AS m FROM fact_ocorrencias WHERE ano = 2019 AND price > 0 GROUP BY mes),
b AS (SELECT avg(m) AS b FROM m WHERE mes NOT IN (2, 12))
SELECT mes, CASE mes WHEN 2 THEN 'February (Carnival)' ELSE 'December (New Year)' END AS period,
       {_r('m')} AS mean_price, {_r('b')} AS baseline, {_r('CASE WHEN b IS NOT NULL THEN m - b END')} AS difference,
       {_r('(m - b) * 100 / b')} AS pct_change
FROM m, b WHERE mes IN (2, 12) ORDER BY mes
"""


def instant_booking(t) -> DataFrame:
    """Supply, price, ratings and share of properties with and without instant booking."""
    rows = (_props(t, "instant_bookable")
            .join(_reviews(t, "review_scores_rating", "number_of_reviews", "review_scores_communication"),
                  "srk_property_id", "left")
            .join(_facts(t, "price"), "srk_property_id"))
    return (rows.groupBy("instant_bookable")
            .agg(_props_count(), _money("price").alias("mean_price"),
                 _score("review_scores_rating").alias("mean_rating"),
                 _count_mean("number_of_reviews").alias("mean_reviews"),
                 _score("review_scores_communication").alias("mean_communication"))
            .select("instant_bookable",
                    F.when(F.col("instant_bookable"), "instant").otherwise("not instant").alias("label"),
                    "props", "mean_price", "mean_rating", "mean_reviews", "mean_communication",
                    _share_of_total("props").alias("share_pct"))
            .orderBy(F.desc("props")))


INSTANT_BOOKING_SQL = f"""
WITH g AS (
  SELECT p.instant_bookable, count(DISTINCT p.srk_property_id) AS props, {_r('avg(f.price)')} AS mean_price,
         {_r('avg(r.review_scores_rating)')} AS mean_rating, {_r('avg(r.number_of_reviews)', 1)} AS mean_reviews,
         {_r('avg(r.review_scores_communication)')} AS mean_communication
  FROM dim_properties p JOIN fact_ocorrencias f ON f.srk_property_id = p.srk_property_id
  LEFT JOIN dim_reviews r ON r.srk_property_id = p.srk_property_id
  GROUP BY p.instant_bookable)
SELECT instant_bookable, CASE WHEN instant_bookable THEN 'instant' ELSE 'not instant' END AS label, props,
       mean_price, mean_rating, mean_reviews, mean_communication,
       {_r('100.0 * props / sum(props) OVER ()')} AS share_pct
FROM g ORDER BY props DESC
"""


def business_travel(t, min_props: int = 5) -> DataFrame:
    """Business-travel-ready supply by property type, room type and instant booking."""
    rows = (t.dim_properties.where(F.col("is_business_travel_ready"))
            .select("srk_property_id", "property_type", "room_type", "instant_bookable", "accommodates",
                    "n_amenities")
            .join(_reviews(t, "review_scores_cleanliness", "review_scores_communication", "review_scores_checkin"),
                  "srk_property_id", "left")
            .join(_facts(t, "price", "minimum_nights"), "srk_property_id"))
    return (rows.groupBy("property_type", "room_type", "instant_bookable")
            .agg(_props_count(), _money("price").alias("mean_price"),
                 _count_mean("accommodates").alias("mean_accommodates"),
                 _count_mean("n_amenities").alias("mean_amenities"),
                 _score("review_scores_cleanliness").alias("mean_cleanliness"),
                 _score("review_scores_communication").alias("mean_communication"),
                 _score("review_scores_checkin").alias("mean_checkin"),
                 _count_mean("minimum_nights").alias("mean_min_nights"))
            .where(F.col("props") >= min_props)
            .orderBy(F.desc("props")))


BUSINESS_TRAVEL_SQL = f"""
SELECT p.property_type, p.room_type, p.instant_bookable, count(DISTINCT p.srk_property_id) AS props,
       {_r('avg(f.price)')} AS mean_price, {_r('avg(p.accommodates)', 1)} AS mean_accommodates,
       {_r('avg(p.n_amenities)', 1)} AS mean_amenities, {_r('avg(r.review_scores_cleanliness)')} AS mean_cleanliness,
       {_r('avg(r.review_scores_communication)')} AS mean_communication,
       {_r('avg(r.review_scores_checkin)')} AS mean_checkin, {_r('avg(f.minimum_nights)', 1)} AS mean_min_nights
FROM dim_properties p JOIN fact_ocorrencias f ON f.srk_property_id = p.srk_property_id
LEFT JOIN dim_reviews r ON r.srk_property_id = p.srk_property_id
WHERE p.is_business_travel_ready
GROUP BY p.property_type, p.room_type, p.instant_bookable
HAVING count(DISTINCT p.srk_property_id) >= 5
ORDER BY props DESC
"""


def capacity_value(t, min_props: int = 10) -> DataFrame:
    """Price per guest and ratings by capacity (1-10), bedrooms and beds."""
    rows = (t.dim_properties.where(F.col("accommodates").between(1, 10) & F.col("bedrooms").isNotNull())
            .select("srk_property_id", "accommodates", "bedrooms", "beds")
            .join(_reviews(t, "review_scores_rating", "number_of_reviews"), "srk_property_id", "left")
            .join(_facts(t, "price", "minimum_nights"), "srk_property_id"))
    return (rows.groupBy("accommodates", "bedrooms", "beds")
            .agg(_props_count(), dec_avg("price").alias("m"), _score("review_scores_rating").alias("mean_rating"),
                 _count_mean("number_of_reviews").alias("mean_reviews"),
                 _count_mean("minimum_nights").alias("mean_min_nights"))
            .where(F.col("props") >= min_props)
            .select("accommodates", "bedrooms", "beds", "props", round_dec(F.col("m")).alias("mean_price"),
                    round_dec(F.try_divide(F.col("m"), F.col("accommodates"))).alias("price_per_guest"),
                    "mean_rating", "mean_reviews", "mean_min_nights")
            .orderBy("accommodates", "bedrooms"))


CAPACITY_VALUE_SQL = f"""
SELECT p.accommodates, p.bedrooms, p.beds, count(DISTINCT p.srk_property_id) AS props,
       {_r('avg(f.price)')} AS mean_price, {_r('avg(f.price) / p.accommodates')} AS price_per_guest,
       {_r('avg(r.review_scores_rating)')} AS mean_rating, {_r('avg(r.number_of_reviews)', 1)} AS mean_reviews,
       {_r('avg(f.minimum_nights)', 1)} AS mean_min_nights
FROM dim_properties p JOIN fact_ocorrencias f ON f.srk_property_id = p.srk_property_id
LEFT JOIN dim_reviews r ON r.srk_property_id = p.srk_property_id
WHERE p.accommodates BETWEEN 1 AND 10 AND p.bedrooms IS NOT NULL
GROUP BY p.accommodates, p.bedrooms, p.beds
HAVING count(DISTINCT p.srk_property_id) >= 10
ORDER BY p.accommodates, p.bedrooms
"""


def price_quality_matrix(t, min_reviews: int = 5) -> DataFrame:
    """Reviewed properties split at the median of their mean price and the median of their rating.

    The two medians are fetched and applied as literals rather than attached
    with a join; per-property means have as many distinct values as there are
    properties, so they go through the size-checked quantile routine.
    """
    rows = (t.dim_reviews.where(F.col("number_of_reviews") >= min_reviews)
            .select("srk_property_id", "review_scores_rating")
            .join(_props(t), "srk_property_id")
            .join(_facts(t, "price"), "srk_property_id"))
    per_property = (rows.groupBy("srk_property_id")
                    .agg(dec_avg("price").alias("a"), dbl_avg("review_scores_rating").alias("b")))
    med = column_quantiles(per_property, ["a", "b"], [0.5])
    a, b = F.col("a").cast("double"), F.col("b")
    ma, mb = F.lit(med["a"][0]).cast("double"), F.lit(med["b"][0]).cast("double")
    segment = (F.when((a >= ma) & (b >= mb), "premium").when((a >= ma) & (b < mb), "expensive")
               .when((a < ma) & (b >= mb), "value").otherwise("economy"))
    return (per_property.groupBy(segment.alias("segment"))
            .agg(F.count(F.lit(1)).alias("properties"),
                 round_dec(F.try_divide(F.sum("a"), F.count("a"))).alias("mean_price"),
                 _score("b").alias("mean_rating"))
            .withColumn("pct_properties", _share_of_total("properties"))
            .orderBy(F.desc("properties")))


PRICE_QUALITY_MATRIX_SQL = f"""
WITH pp AS (
  SELECT p.srk_property_id, avg(f.price) AS a, avg(r.review_scores_rating) AS b
  FROM dim_properties p JOIN fact_ocorrencias f ON f.srk_property_id = p.srk_property_id
  JOIN dim_reviews r ON r.srk_property_id = p.srk_property_id
  WHERE r.number_of_reviews >= 5
  GROUP BY p.srk_property_id),
med AS (SELECT quantile_cont(a, 0.5) AS ma, quantile_cont(b, 0.5) AS mb FROM pp),
seg AS (
  SELECT CASE WHEN a >= ma AND b >= mb THEN 'premium' WHEN a >= ma AND b < mb THEN 'expensive'
              WHEN a < ma AND b >= mb THEN 'value' ELSE 'economy' END AS segment, a, b
  FROM pp, med)
SELECT segment, count(*) AS properties, {_r('avg(a)')} AS mean_price, {_r('avg(b)')} AS mean_rating,
       {_r('100.0 * count(*) / sum(count(*)) OVER ()')} AS pct_properties
FROM seg GROUP BY segment ORDER BY properties DESC
"""


def market_gaps(t, min_props: int = 5, n: int = 25) -> DataFrame:
    """Segments (type, room, capacity band) with the highest demand (mean reviews) per unit of supply."""
    rows = (_props(t, "property_type", "room_type", "accommodates")
            .join(_reviews(t, "number_of_reviews"), "srk_property_id", "left")
            .join(_facts(t, "price"), "srk_property_id"))
    c = F.col("accommodates")
    segment = (F.when(c <= 2, "couple").when(c <= 4, "small family").when(c <= 6, "large family")
               .otherwise("group"))
    raw = (rows.groupBy("property_type", "room_type", segment.alias("segment"))
           .agg(_props_count(), int_avg("number_of_reviews").alias("d"), _money("price").alias("mean_price"))
           .where(F.col("props") >= min_props))
    return (raw.select("property_type", "room_type", "segment", F.col("props").alias("supply"),
                       round_dec(F.col("d"), 1).alias("demand"), "mean_price",
                       round_dec(F.try_divide(F.col("d"), F.col("props"))).alias("opportunity_index"))
            .orderBy(F.desc_nulls_first("opportunity_index"), "property_type", "room_type", "segment").limit(n))


MARKET_GAPS_SQL = f"""
SELECT p.property_type, p.room_type,
       CASE WHEN p.accommodates <= 2 THEN 'couple' WHEN p.accommodates <= 4 THEN 'small family'
            WHEN p.accommodates <= 6 THEN 'large family' ELSE 'group' END AS segment,
       count(DISTINCT p.srk_property_id) AS supply, {_r('avg(r.number_of_reviews)', 1)} AS demand,
       {_r('avg(f.price)')} AS mean_price,
       {_r('avg(r.number_of_reviews) / count(DISTINCT p.srk_property_id)')} AS opportunity_index
FROM dim_properties p JOIN fact_ocorrencias f ON f.srk_property_id = p.srk_property_id
LEFT JOIN dim_reviews r ON r.srk_property_id = p.srk_property_id
GROUP BY 1, 2, 3 HAVING count(DISTINCT p.srk_property_id) >= 5
ORDER BY opportunity_index DESC NULLS FIRST, 1, 2, 3 LIMIT 25
"""


def top_performer_profile(t, min_rating: float = 95, min_reviews: int = 30, n: int = 100) -> DataFrame:
    """One-row profile of the properties behind the best-rated well-reviewed snapshots.

    The top snapshots are at most ``n`` rows, so their property keys are
    broadcast to pick those properties' rows; every combination of a top
    snapshot with its property's facts counts, so a property weighs by its
    places times its facts.
    """
    good = (t.dim_reviews.where((F.col("review_scores_rating") >= min_rating)
                                & (F.col("number_of_reviews") >= min_reviews))
            .select("srk_property_id", "review_scores_rating", "number_of_reviews"))
    ranked = good.join(_props(t), "srk_property_id").join(_facts(t, "srk_fact_id"), "srk_property_id")
    top = (ranked.orderBy(F.desc("review_scores_rating"), F.desc("number_of_reviews"), F.asc("srk_fact_id"))
           .limit(n).select("srk_property_id"))
    scores = ["review_scores_rating", "review_scores_cleanliness", "review_scores_communication",
              "review_scores_location", "review_scores_value"]
    rows = (F.broadcast(top)
            .join(_props(t, "srk_host_id", "n_amenities", "instant_bookable"), "srk_property_id")
            .join(_hosts(t, "host_is_superhost"), "srk_host_id")
            .join(_facts(t, "price", "minimum_nights"), "srk_property_id")
            .join(_reviews(t, *scores), "srk_property_id"))
    n_rows = F.count(F.lit(1))
    return rows.agg(F.lit("top performers").alias("category"), _props_count(), _money("price").alias("mean_price"),
                    _score("review_scores_rating").alias("mean_rating"),
                    _score("review_scores_cleanliness").alias("mean_cleanliness"),
                    _score("review_scores_communication").alias("mean_communication"),
                    _score("review_scores_location").alias("mean_location"),
                    _score("review_scores_value").alias("mean_value"),
                    _count_mean("n_amenities").alias("mean_amenities"),
                    _count_mean("minimum_nights").alias("mean_min_nights"),
                    pct(F.count_if(F.col("host_is_superhost")), n_rows).alias("superhost_pct"),
                    pct(F.count_if(F.col("instant_bookable")), n_rows).alias("instant_pct"))


TOP_PERFORMER_PROFILE_SQL = f"""
WITH top AS (
  SELECT p.srk_property_id
  FROM dim_properties p JOIN dim_reviews r ON r.srk_property_id = p.srk_property_id
  JOIN fact_ocorrencias f ON f.srk_property_id = p.srk_property_id
  WHERE r.review_scores_rating >= 95 AND r.number_of_reviews >= 30
  ORDER BY r.review_scores_rating DESC, r.number_of_reviews DESC, f.srk_fact_id LIMIT 100)
SELECT 'top performers' AS category, count(DISTINCT p.srk_property_id) AS props, {_r('avg(f.price)')} AS mean_price,
       {_r('avg(r.review_scores_rating)')} AS mean_rating, {_r('avg(r.review_scores_cleanliness)')} AS mean_cleanliness,
       {_r('avg(r.review_scores_communication)')} AS mean_communication,
       {_r('avg(r.review_scores_location)')} AS mean_location, {_r('avg(r.review_scores_value)')} AS mean_value,
       {_r('avg(p.n_amenities)', 1)} AS mean_amenities, {_r('avg(f.minimum_nights)', 1)} AS mean_min_nights,
       {_r('100.0 * count_if(h.host_is_superhost) / count(*)')} AS superhost_pct,
       {_r('100.0 * count_if(p.instant_bookable) / count(*)')} AS instant_pct
FROM top t JOIN dim_properties p ON p.srk_property_id = t.srk_property_id
JOIN dim_hosts h ON h.srk_host_id = p.srk_host_id
JOIN fact_ocorrencias f ON f.srk_property_id = p.srk_property_id
JOIN dim_reviews r ON r.srk_property_id = p.srk_property_id
"""


def property_price_changes(t) -> DataFrame:
    """Per month: properties priced in that month and in an earlier month, how many raised, cut or kept their
    price against their previous priced month, and the mean percent change.

    A property's price in a month is the exact mean of its priced facts
    (price above 0) that month, so repeated facts do not count twice.  The
    previous month comes from a lag over each property's months; a property
    has at most one row per month, so no window partition is large.
    """
    monthly = (t.fact_ocorrencias.where(F.col("srk_property_id").isNotNull() & (F.col("price") > 0))
               .groupBy("srk_property_id", "ano", "mes").agg(dec_avg("price").cast("double").alias("p")))
    previous = F.lag("p").over(Window.partitionBy("srk_property_id").orderBy("ano", "mes"))
    changes = monthly.withColumn("prev", previous).where(F.col("prev").isNotNull())
    diff = F.col("p") - F.col("prev")
    return (changes.groupBy("ano", "mes")
            .agg(F.count(F.lit(1)).alias("properties"), F.count_if(diff > 0).alias("rises"),
                 F.count_if(diff < 0).alias("cuts"), F.count_if(diff == 0).alias("unchanged"),
                 round_dbl(F.avg(diff * 100 / F.col("prev"))).alias("mean_change_pct"))
            .orderBy("ano", "mes"))


PROPERTY_PRICE_CHANGES_SQL = f"""
WITH m AS (SELECT srk_property_id, ano, mes, avg(price)::DOUBLE AS p FROM fact_ocorrencias
           WHERE srk_property_id IS NOT NULL AND price > 0 GROUP BY 1, 2, 3),
c AS (SELECT ano, mes, p, lag(p) OVER (PARTITION BY srk_property_id ORDER BY ano, mes) AS prev FROM m)
SELECT ano, mes, count(*) AS properties, count_if(p > prev) AS rises, count_if(p < prev) AS cuts,
       count_if(p = prev) AS unchanged, {_r('avg((p - prev) * 100 / prev)')} AS mean_change_pct
FROM c WHERE prev IS NOT NULL GROUP BY ano, mes ORDER BY ano, mes
"""


def host_portfolio_trend(t) -> DataFrame:
    """Per host and month: properties with a snapshot, facts, mean price, and the change in properties since
    the host's previous month with facts.

    Facts carry their host key, so no join is needed.  The aggregate is
    keyed by (host, year, month) and combines map-side, which keeps the
    property manager's many rows from meeting in one task; the lag then runs
    per host over at most one row per month.  The result has one row per
    host-month, so it is left unordered.
    """
    monthly = (t.fact_ocorrencias.where(F.col("srk_host_id").isNotNull())
               .groupBy("srk_host_id", "ano", "mes")
               .agg(F.countDistinct("srk_property_id").alias("properties"), F.count(F.lit(1)).alias("facts"),
                    _money("price").alias("mean_price")))
    previous = F.lag("properties").over(Window.partitionBy("srk_host_id").orderBy("ano", "mes"))
    return monthly.withColumn("property_change", F.col("properties") - previous)


HOST_PORTFOLIO_TREND_SQL = f"""
WITH m AS (SELECT srk_host_id, ano, mes, count(DISTINCT srk_property_id) AS properties, count(*) AS facts,
                  {_r('avg(price)')} AS mean_price
           FROM fact_ocorrencias WHERE srk_host_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, properties - lag(properties) OVER (PARTITION BY srk_host_id ORDER BY ano, mes) AS property_change FROM m
"""
