"""Each property's price against those of the nearest properties of its kind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.nearest import nearest
from staylens.session import materialize


def mean_prices(facts: DataFrame) -> DataFrame:
    """Mean of each property's prices above 0; copies of a fact count once."""
    priced = facts.where("price > 0").select("srk_property_id", "srk_fact_id", "price")
    once = priced.repartition("srk_property_id").distinct()  # so that both steps share one shuffle
    return once.groupBy("srk_property_id").agg((F.sum("price").cast("double") / F.count("*")).alias("mean_price"))


def nearest_comparables(t, k: int = 10) -> DataFrame:
    """Per property with a price and a place: the median price of its ``k`` nearest comparables, which have the same room
    type and capacity, the distance of the farthest, and the property's own price in percent above that median."""
    homes = t.dim_properties.select("srk_property_id", "srk_location_id", "room_type", "accommodates")
    homes = homes.join(t.dim_locations, "srk_location_id").join(mean_prices(t.fact_ocorrencias), "srk_property_id")
    homes = materialize(homes.withColumnRenamed("srk_property_id", "id"), "priced-homes")
    near = nearest(homes, k, ["room_type", "accommodates"])
    prices = homes.select(F.col("id").alias("other"), F.col("mean_price").alias("price"))
    found = near.join(prices, "other").groupBy("id").agg(
        F.count("*").alias("comparables"), F.max("metres").alias("farthest_m"), F.percentile("price", 0.5).alias("comparable_price"))
    gap = 100 * (F.col("mean_price") / F.col("comparable_price") - 1)
    return homes.join(found, "id", "left").select(
        F.col("id").alias("srk_property_id"), "mean_price", F.coalesce("comparables", F.lit(0)).cast("int").alias("comparables"),
        "farthest_m", "comparable_price", gap.alias("gap_pct"))


NEAREST_COMPARABLES_SQL = """
WITH prices AS (SELECT srk_property_id, avg(price::DOUBLE) AS mean_price
                FROM (SELECT DISTINCT srk_property_id, srk_fact_id, price FROM fact_ocorrencias WHERE price > 0) GROUP BY 1),
homes AS (SELECT p.srk_property_id AS id, room_type, accommodates, radians(latitude) AS lat, radians(longitude) AS lon, mean_price
          FROM dim_properties p JOIN dim_locations USING (srk_location_id) JOIN prices USING (srk_property_id)),
pairs AS (SELECT a.id, b.id AS other, b.mean_price,
                 round(2 * 6371000 * asin(sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)))::BIGINT AS metres
          FROM homes a JOIN homes b ON a.room_type = b.room_type AND a.accommodates = b.accommodates AND a.id <> b.id),
near AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY id ORDER BY metres, other) <= 10),
found AS (SELECT id, count(*) AS comparables, max(metres) AS farthest_m, median(mean_price) AS comparable_price FROM near GROUP BY id)
SELECT id AS srk_property_id, mean_price, coalesce(comparables, 0)::INT AS comparables, farthest_m, comparable_price,
       100 * (mean_price / comparable_price - 1) AS gap_pct
FROM homes LEFT JOIN found USING (id)"""
