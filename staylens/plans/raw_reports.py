"""Reports over the raw monthly listing rows: supply from month to month, amenities and prices, and derived property keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.parsing import parse_list
from staylens.plans.ingest import _month_sql, _rule_sql
from staylens.sources.snapshots import with_period


def supply_turnover(raw: DataFrame, year: int = 2019) -> DataFrame:
    """Per month with rows: active listings, and those that are new, back after a gap, or gone since the month before.

    A listing's months are the bits of one number, which combines before the shuffle.  Listings with the same months are
    then counted together, so at most 4,095 rows are left to compare months on."""
    months = with_period(raw, year).groupBy("id").agg(F.bit_or(F.pow(2, F.col("mes") - 1).cast("int")).alias("months"))
    patterns = months.groupBy("months").agg(F.count("*").alias("listings"))
    every = patterns.agg(F.bit_or("months")).first()[0] or 0
    # for each month the bits of its own, of all earlier months, and of the last one before it that has rows
    bits = [(m + 1, 1 << m, (1 << m) - 1, 1 << (every & (1 << m) - 1).bit_length() >> 1) for m in range(12)]
    names = ("mes", "own", "earlier", "previous")
    calendar = F.inline(F.array(*(F.struct(*(F.lit(b).alias(n) for n, b in zip(names, month))) for month in bits)))

    def listings(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("listings"))), F.lit(0))

    active, earlier, previous = (F.col("months").bitwiseAND(F.col(c)) != 0 for c in names[1:])
    counts = patterns.select("months", "listings", calendar).groupBy("mes").agg(
        listings(active).alias("active"), listings(active & ~earlier).alias("new_listings"),
        listings(active & earlier & ~previous).alias("returned_listings"), listings(~active & previous).alias("left_listings"))
    return counts.where("active > 0").select(F.lit(year).alias("ano"), "*")


SUPPLY_TURNOVER_SQL = f"""
WITH seen AS (SELECT DISTINCT id, {_month_sql()} AS mes FROM listing_snapshots WHERE {_rule_sql()}),
months AS (SELECT mes, lag(mes) OVER (ORDER BY mes) AS previous FROM (SELECT DISTINCT mes FROM seen)),
active AS (SELECT m.mes, count(*) AS active, count(*) FILTER (WHERE first = m.mes) AS new_listings,
                  count(*) FILTER (WHERE first < m.mes AND last IS DISTINCT FROM m.previous) AS returned_listings
           FROM (SELECT *, lag(mes) OVER w AS last, min(mes) OVER (PARTITION BY id) AS first FROM seen WINDOW w AS (PARTITION BY id ORDER BY mes)) s
           JOIN months m USING (mes) GROUP BY 1),
gone AS (SELECT m.mes, count(*) AS n FROM months m JOIN seen s ON s.mes = m.previous
         WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.id = s.id AND x.mes = m.mes) GROUP BY 1)
SELECT 2019 AS ano, mes, active, new_listings, returned_listings, coalesce(n, 0) AS left_listings FROM active LEFT JOIN gone USING (mes)"""


def amenity_premium(raw: DataFrame) -> DataFrame:
    """Per room type and amenity: how many listing rows have it, their median price, and that in percent above the median of
    all rows of the room type.

    Rows are counted per price before the medians are taken, so a common amenity is a short list of prices."""
    price = F.translate("price", "$,", "").try_cast("double")
    # a filter on the parsed lists would parse every list twice
    rows = raw.select("room_type", price.alias("price"), "amenities").dropna()
    rows = rows.select("room_type", "price", F.array_distinct(parse_list(F.col("amenities"))).alias("items"))
    # the whole room type counts as one more item, which no list can hold
    items = F.explode(F.concat("items", F.array(F.lit(None).cast("string"))))
    prices = rows.select("room_type", "price", items.alias("amenity")).groupBy("room_type", "amenity", "price").agg(F.count("*").alias("rows"))
    medians = prices.groupBy("room_type", "amenity").agg(F.sum("rows").alias("rows"), F.percentile("price", 0.5, F.col("rows")).alias("median"))
    # a window over these few rows, since a join would parse all lists a second time
    room = Window.partitionBy("room_type")
    whole = {"all_rows": "rows", "room_median": "median"}
    medians = medians.withColumns({name: F.max(F.when(F.col("amenity").isNull(), F.col(c))).over(room) for name, c in whole.items()})
    return medians.where("amenity is not null").select(
        "room_type", "amenity", F.col("rows").alias("rows_with"), (100 * F.col("rows") / F.col("all_rows")).alias("share_pct"),
        F.col("median").alias("median_price"), "room_median",
        F.when(F.col("room_median") != 0, 100 * (F.col("median") / F.col("room_median") - 1)).alias("premium_pct"))


AMENITY_PREMIUM_SQL = """
WITH used AS (SELECT room_type, amenities, TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS price FROM listing_snapshots),
listed AS (SELECT row_number() OVER () AS n, * FROM used WHERE room_type IS NOT NULL AND amenities IS NOT NULL AND price IS NOT NULL),
items AS (SELECT DISTINCT n, room_type, price, trim(trim(trim(item), '"')) AS amenity
          FROM (SELECT n, room_type, price, unnest(regexp_extract_all(amenities[2:-2], '\\s*"[^"]*"\\s*|[^,]+')) AS item FROM listed)),
rooms AS (SELECT room_type, count(*) AS n, median(price) AS room_median FROM listed GROUP BY 1)
SELECT i.room_type, amenity, count(*) AS rows_with, 100 * count(*) / any_value(r.n) AS share_pct, median(price) AS median_price,
       any_value(room_median) AS room_median,
       CASE WHEN any_value(room_median) <> 0 THEN 100 * (median(price) / any_value(room_median) - 1) END AS premium_pct
FROM items i JOIN rooms r ON r.room_type = i.room_type WHERE amenity <> '' GROUP BY 1, 2"""


def property_key_audit(raw: DataFrame) -> DataFrame:
    """Per listing id: how many derived property keys it has, the most listings that share one of them, and a status.

    ``clean``: one key of its own; ``split``: several; ``merged``: its key is shared; ``both``; ``unkeyed``: no key."""
    parts = ["host_id", "room_type", "property_type"]
    coordinates = [F.round(F.col(c).try_cast("decimal(38,20)"), 5).alias(c) for c in ("latitude", "longitude")]
    pairs = raw.select("id", *parts, *coordinates).distinct()
    key = F.sha2(F.to_json(F.struct(*parts, "latitude", "longitude")), 256)
    complete = F.lit(True)
    for c in [*parts, "latitude", "longitude"]:
        complete = complete & F.col(c).isNotNull()
    pairs = pairs.select("id", F.when(complete, key).alias("key"))
    # sizes of keys travel back to their listings once per pair; adaptive execution splits keys with many listings
    sizes = pairs.where("key is not null").groupBy("key").agg(F.count("*").alias("listings"))
    keyed = pairs.where("key is not null").join(sizes, "key").select("id", "listings")
    found = keyed.unionByName(pairs.where("key is null").select("id", F.lit(None).cast("long").alias("listings")))
    found = found.groupBy("id").agg(F.count("listings").alias("property_keys"), F.coalesce(F.max("listings"), F.lit(0)).alias("listings_on_key"))
    split, merged = F.col("property_keys") > 1, F.col("listings_on_key") > 1
    status = F.when(F.col("property_keys") == 0, "unkeyed").when(split & merged, "both").when(split, "split").when(merged, "merged").otherwise("clean")
    return found.withColumn("status", status)


def key_status_counts(audit: DataFrame) -> DataFrame:
    """Listings per status of ``property_key_audit``."""
    return audit.groupBy("status").agg(F.count("*").alias("listings"))


PROPERTY_KEY_AUDIT_SQL = """
WITH rows AS (SELECT id, host_id, room_type, property_type, round(TRY_CAST(latitude AS DECIMAL(38,20)), 5) AS lat,
                     round(TRY_CAST(longitude AS DECIMAL(38,20)), 5) AS lon FROM listing_snapshots),
pairs AS (SELECT DISTINCT id, CASE WHEN host_id IS NOT NULL AND room_type IS NOT NULL AND property_type IS NOT NULL AND lat IS NOT NULL
                                        AND lon IS NOT NULL THEN (host_id, room_type, property_type, lat, lon) END AS key FROM rows),
sized AS (SELECT id, key, CASE WHEN key IS NOT NULL THEN count(*) OVER (PARTITION BY key) END AS n FROM pairs),
found AS (SELECT id, count(key) AS property_keys, coalesce(max(n), 0) AS listings_on_key FROM sized GROUP BY id)
SELECT *, CASE WHEN property_keys = 0 THEN 'unkeyed' WHEN property_keys > 1 AND listings_on_key > 1 THEN 'both' WHEN property_keys > 1 THEN 'split'
               WHEN listings_on_key > 1 THEN 'merged' ELSE 'clean' END AS status
FROM found"""
