"""Gold star schema from the silver listing-month table.

Hosts, locations, properties and reviews become dimensions with dense
surrogate keys; every silver row becomes a monthly fact.  A property is the
MD5 of its key text (host id, room type, property type and coordinates to five
places); its attributes and review scores come from its latest snapshot
(greatest year and month, then smallest ``row_id``), picked once and shared by
the property and review dimensions so that both describe the same snapshot.

Scale notes: the latest snapshot is an aggregate (``max_by``) that combines
map-side; surrogate keys use ``dense_number`` (range-partitioned, not a single
task, above a size limit); facts reach their keys through one join on the
property key (not on the host id, where one property manager holds a tenth of
the rows); lookups against dimensions are broadcast only when adaptive
execution measures them small enough.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.keys import property_key_text
from staylens.operators.latest import latest_per_key
from staylens.operators.numbering import dense_number
from staylens.schemas import FACT_COLUMNS, HOST_ATTRIBUTES, PROPERTY_ATTRIBUTES, REVIEW_ATTRIBUTES
from staylens.session import materialize
from staylens.sources import sinks
from staylens.sources.tables import StoredTables, columns_ddl


def with_property_key(silver: DataFrame) -> DataFrame:
    text = property_key_text(F.col("host_id"), F.col("room_type"), F.col("property_type"), F.col("latitude"),
                             F.col("longitude"))
    return silver.withColumn("key_text", text).withColumn("key_md5", F.md5(F.col("key_text")))


def property_keys(silver: DataFrame) -> DataFrame:
    """Each silver row's property key text and its lower-case hex MD5 (null when a part is null)."""
    return with_property_key(silver).select("row_id", "key_text", "key_md5")


def property_key_sql(alias: str = "") -> str:
    a = f"{alias}." if alias else ""
    coord = lambda c: f"CAST(CAST(CAST({a}{c} AS VARCHAR) AS DECIMAL(10,5)) AS VARCHAR)"
    return (f"CAST({a}host_id AS VARCHAR) || '_' || {a}room_type || '_' || {a}property_type || '_' || "
            f"{coord('latitude')} || '_' || {coord('longitude')}")


PROPERTY_KEYS_SQL = f"SELECT row_id, {property_key_sql()} AS key_text, md5({property_key_sql()}) AS key_md5 FROM listing_months"


def host_attributes(silver: DataFrame) -> DataFrame:
    """Column-wise maxima of each host's attributes; a superhost is one that any row calls so."""
    return (silver.groupBy("host_id")
            .agg(*[F.max(c).alias(c) for c in HOST_ATTRIBUTES],
                 F.coalesce(F.bool_or("host_is_superhost"), F.lit(False)).alias("host_is_superhost")))


def host_dimension(silver: DataFrame) -> DataFrame:
    """One row per host with its attributes, numbered by host id."""
    numbered = dense_number(host_attributes(silver), ["host_id"], "srk_host_id")
    return numbered.select("srk_host_id", F.col("host_id").alias("host_id_original"), "host_name",
                           "host_response_time", "host_response_rate", "host_is_superhost", "host_listings_count")


_HOSTS_SQL = """
  SELECT row_number() OVER (ORDER BY host_id) AS srk_host_id, host_id AS host_id_original,
         max(host_name) AS host_name, max(host_response_time) AS host_response_time,
         max(host_response_rate) AS host_response_rate, coalesce(bool_or(host_is_superhost), false)
           AS host_is_superhost, max(host_listings_count) AS host_listings_count
  FROM listing_months GROUP BY host_id"""

DIM_HOSTS_SQL = _HOSTS_SQL


def location_dimension(silver: DataFrame) -> DataFrame:
    """One row per distinct exact coordinate pair, numbered by latitude then longitude."""
    pairs = silver.select("latitude", "longitude").distinct()
    return dense_number(pairs, ["latitude", "longitude"], "srk_location_id").select(
        "srk_location_id", "latitude", "longitude")


_LOCATIONS_SQL = """
  SELECT row_number() OVER (ORDER BY latitude, longitude) AS srk_location_id, latitude, longitude
  FROM (SELECT DISTINCT latitude, longitude FROM listing_months)"""

DIM_LOCATIONS_SQL = _LOCATIONS_SQL


def latest_snapshots(silver: DataFrame) -> DataFrame:
    """One row per property key with its latest snapshot's attributes, numbered by the MD5 text."""
    keyed = with_property_key(silver).where(F.col("key_md5").isNotNull())
    values = ["host_id", "latitude", "longitude"] + PROPERTY_ATTRIBUTES + REVIEW_ATTRIBUTES
    latest = latest_per_key(keyed, ["key_md5"], [F.col("ano"), F.col("mes"), -F.col("row_id")], values)
    return dense_number(latest, ["key_md5"], "srk_property_id")


def property_map(silver: DataFrame, hosts: DataFrame | None = None, locations: DataFrame | None = None,
                 latest: DataFrame | None = None) -> DataFrame:
    """Latest snapshots with their host and location keys (and the MD5 that facts join on)."""
    hosts = hosts if hosts is not None else host_dimension(silver)
    locations = locations if locations is not None else location_dimension(silver)
    latest = latest if latest is not None else latest_snapshots(silver)
    host_keys = hosts.select(F.col("host_id_original").alias("host_id"), "srk_host_id")
    return (latest.join(host_keys, "host_id")
            .join(locations, ["latitude", "longitude"]))


def property_dimension(silver: DataFrame, pmap: DataFrame | None = None) -> DataFrame:
    pmap = pmap if pmap is not None else property_map(silver)
    return pmap.select("srk_property_id", F.col("srk_property_id").alias("property_id_original"), "srk_host_id",
                       "srk_location_id", *PROPERTY_ATTRIBUTES)


def review_dimension(silver: DataFrame, pmap: DataFrame | None = None) -> DataFrame:
    """Latest review count and scores per property; the review key equals the property key."""
    pmap = pmap if pmap is not None else property_map(silver)
    return pmap.select(F.col("srk_property_id").alias("srk_review_id"), "srk_host_id", "srk_property_id",
                       *REVIEW_ATTRIBUTES)


def fact_snapshots(silver: DataFrame, pmap: DataFrame | None = None) -> DataFrame:
    """Every silver row (repeats kept) with its host, property, location and review keys and its measures.

    The location is the property's (its latest snapshot's), not the row's.
    Facts are numbered by year, month, host key and ``row_id``.
    """
    pmap = pmap if pmap is not None else property_map(silver)
    keys = pmap.select("key_md5", "srk_property_id", "srk_host_id", "srk_location_id")
    rows = (with_property_key(silver)
            .select("key_md5", "row_id", "price", "security_deposit", "cleaning_fee", "guests_included",
                    "minimum_nights", "ano", "mes")
            .join(keys, "key_md5"))
    numbered = dense_number(rows, ["ano", "mes", "srk_host_id", "row_id"], "srk_fact_id")
    return numbered.select("srk_fact_id", "row_id", "srk_host_id", "srk_property_id", "srk_location_id",
                           F.col("srk_property_id").alias("srk_review_id"), "price", "security_deposit",
                           "cleaning_fee", "guests_included", "minimum_nights", "ano", "mes")


_GOLD_CTES = f"""
WITH hosts AS ({_HOSTS_SQL}),
locations AS ({_LOCATIONS_SQL}),
keyed AS (SELECT *, md5({property_key_sql()}) AS key_md5 FROM listing_months),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key_md5 ORDER BY ano DESC, mes DESC, row_id) AS rn
                 FROM keyed WHERE key_md5 IS NOT NULL) WHERE rn = 1),
props AS (
  SELECT row_number() OVER (ORDER BY l.key_md5) AS srk_property_id, l.*, h.srk_host_id, loc.srk_location_id
  FROM latest l JOIN hosts h ON h.host_id_original = l.host_id
  JOIN locations loc ON loc.latitude = l.latitude AND loc.longitude = l.longitude)
"""

DIM_PROPERTIES_SQL = _GOLD_CTES + """
SELECT srk_property_id, srk_property_id AS property_id_original, srk_host_id, srk_location_id, property_type,
       room_type, accommodates, bathrooms, bedrooms, beds, bed_type, instant_bookable, is_business_travel_ready,
       cancellation_policy, n_amenities
FROM props"""

DIM_REVIEWS_SQL = _GOLD_CTES + """
SELECT srk_property_id AS srk_review_id, srk_host_id, srk_property_id, number_of_reviews, review_scores_rating,
       review_scores_accuracy, review_scores_cleanliness, review_scores_checkin, review_scores_communication,
       review_scores_location, review_scores_value
FROM props"""

FACT_SNAPSHOTS_SQL = _GOLD_CTES + """
SELECT row_number() OVER (ORDER BY k.ano, k.mes, p.srk_host_id, k.row_id) AS srk_fact_id, k.row_id, p.srk_host_id,
       p.srk_property_id, p.srk_location_id, p.srk_property_id AS srk_review_id, k.price, k.security_deposit,
       k.cleaning_fee, k.guests_included, k.minimum_nights, k.ano, k.mes
FROM keyed k JOIN props p ON p.key_md5 = k.key_md5"""


@dataclass
class GoldBuild:
    """Outcome of a gold build: where each table went, its row counts and the key checks."""
    paths: dict[str, str]
    row_counts: DataFrame
    reuse: DataFrame
    integrity: DataFrame


def write_gold_star(spark: SparkSession, silver: DataFrame, base: str) -> StoredTables:
    """Write hosts, locations, properties, reviews and facts to ``base/<table>``, in that order: each written table feeds
    the next.  The fact table is partitioned by year and month."""
    stored: dict[str, tuple[str, list[str]]] = {}

    def write(name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        stored[name] = (columns_ddl(df), [sinks.write_parquet(df, f"{base}/{name}", partition_by)])
        return StoredTables(spark, stored).table(name)

    hosts = write("dim_hosts", host_dimension(silver))
    locations = write("dim_locations", location_dimension(silver))
    pmap = materialize(property_map(silver, hosts, locations, latest_snapshots(silver)), "property-map")
    write("dim_properties", property_dimension(silver, pmap))
    write("dim_reviews", review_dimension(silver, pmap))
    write("fact_ocorrencias", fact_snapshots(silver, pmap), ["ano", "mes"])
    return StoredTables(spark, stored)


def build_gold_star(spark: SparkSession, silver: DataFrame, database: str, root: str,
                    run_id: str | None = None, verify: bool = True) -> GoldBuild:
    """Rebuild the gold layer, verify its keys, then point ``database`` at the new tables and count the rows.

    Tables go to ``root/<run_id>/<table>``, and facts per property to ``property_reuse`` beside them.  Raises if a key
    check fails, and ``database`` then stays as it was.
    """
    from staylens.plans.validation import gold_integrity_report, gold_row_counts, property_reuse_ratio, require_sound_keys

    base = f"{root}/{run_id or sinks.new_run_id()}"
    gold = write_gold_star(spark, silver, base)
    integrity = materialize(gold_integrity_report(gold), "key-checks")
    if verify:
        require_sound_keys(integrity)
    reuse = property_reuse_ratio(gold)
    sinks.write_parquet(reuse, f"{base}/property_reuse")
    paths = {name: folders[0] for name, (_, folders) in gold.stored.items()}
    sinks.show_layer(spark, database, paths)
    return GoldBuild(paths, gold_row_counts(gold), spark.read.parquet(f"{base}/property_reuse"), integrity)


BUILD_GOLD_STAR_SQL = """
SELECT 'dim_hosts' AS table_name, count(DISTINCT host_id) AS row_count FROM listing_months
UNION ALL SELECT 'dim_locations', count(*) FROM (SELECT DISTINCT latitude, longitude FROM listing_months)
UNION ALL SELECT 'dim_properties', count(DISTINCT md5(""" + property_key_sql() + """)) FROM listing_months
UNION ALL SELECT 'dim_reviews', count(DISTINCT md5(""" + property_key_sql() + """)) FROM listing_months
UNION ALL SELECT 'fact_ocorrencias', count(*) FROM listing_months
"""


def normalize_silver(silver: DataFrame, as_of: _dt.datetime = _dt.datetime(2020, 1, 1)) -> dict[str, DataFrame]:
    """Normalized silver tables host, location, property and review with serial ids and audit timestamps.

    They reuse the gold numbering rules; the review table carries its host id
    but no link to the property.
    """
    stamp = F.lit(as_of).cast("timestamp")
    audit = [stamp.alias("created_at"), stamp.alias("updated_at")]
    hosts = host_dimension(silver)
    locations = location_dimension(silver)
    pmap = property_map(silver, hosts, locations)
    host = hosts.select(F.col("srk_host_id").alias("id_host"), F.col("host_id_original").alias("host_id"),
                        "host_name", "host_response_time", "host_response_rate", "host_is_superhost",
                        "host_listings_count", *audit)
    location = locations.select(F.col("srk_location_id").alias("id_location"), "latitude", "longitude", *audit)
    prop = pmap.select(F.col("srk_property_id").alias("id_property"), F.col("srk_host_id").alias("id_host"),
                       F.col("srk_location_id").alias("id_location"), "property_type", "room_type", "bed_type",
                       "accommodates", "bathrooms", "bedrooms", "beds", "instant_bookable",
                       "is_business_travel_ready", "cancellation_policy", *audit)
    review = pmap.select(F.col("srk_property_id").alias("id_review"), F.col("srk_host_id").alias("id_host"),
                         *REVIEW_ATTRIBUTES, *audit)
    return {"host": host, "location": location, "property": prop, "review": review}


def publish_normalized_silver(spark: SparkSession, tables: dict[str, DataFrame], database: str, root: str,
                              run_id: str | None = None) -> dict[str, str]:
    """Write the normalized tables, check that host ids and coordinate pairs are unique, then show them in ``database``."""
    base = f"{root}/{run_id or sinks.new_run_id()}"
    paths = {name: sinks.write_parquet(df, f"{base}/{name}") for name, df in tables.items()}
    for name, keys in (("host", ["host_id"]), ("location", ["latitude", "longitude"])):
        repeated = spark.read.parquet(paths[name]).groupBy(*keys).count().where("count > 1").count()
        if repeated:
            raise ValueError(f"normalized silver repeats {repeated} {name} keys")
    sinks.show_layer(spark, database, paths, reset=False)
    return paths


NORMALIZE_SILVER_SQL = """
SELECT srk_host_id AS id_host, host_id_original AS host_id, host_name, host_response_time, host_response_rate,
       host_is_superhost, host_listings_count, TIMESTAMP '2020-01-01 00:00:00' AS created_at,
       TIMESTAMP '2020-01-01 00:00:00' AS updated_at
FROM (""" + _HOSTS_SQL + ")"


def properties_to_retire(t, year: int = 2019, month: int = 12) -> DataFrame:
    """Property keys that no fact has in the given month (the default deletion set)."""
    seen = t.fact_ocorrencias.where((F.col("ano") == year) & (F.col("mes") == month)).select("srk_property_id")
    return t.dim_properties.select("srk_property_id").join(seen, "srk_property_id", "left_anti").distinct()


def propagate_deletes(t, deleted: DataFrame | None = None) -> dict[str, DataFrame]:
    """Remove properties (and their review rows) and null the fact keys that pointed to them.

    Returns the new ``dim_properties``, ``dim_reviews`` and ``fact_ocorrencias``.
    Fact rows are kept one for one; other keys, including dangling ones, are
    left as they are.
    """
    deleted = (deleted if deleted is not None else properties_to_retire(t)).select("srk_property_id").distinct()
    props = t.dim_properties.join(deleted, "srk_property_id", "left_anti")
    gone_reviews = (t.dim_reviews.join(deleted, "srk_property_id", "left_semi")
                    .select(F.col("srk_review_id").alias("_gone_review")).distinct())
    reviews = t.dim_reviews.join(deleted, "srk_property_id", "left_anti")
    gone_props = deleted.select(F.col("srk_property_id").alias("_gone_property"))
    facts = (t.fact_ocorrencias
             .join(gone_props, F.col("srk_property_id") == F.col("_gone_property"), "left")
             .join(gone_reviews, F.col("srk_review_id") == F.col("_gone_review"), "left")
             .withColumn("srk_property_id", F.when(F.col("_gone_property").isNull(), F.col("srk_property_id")))
             .withColumn("srk_review_id", F.when(F.col("_gone_review").isNull(), F.col("srk_review_id")))
             .select(*FACT_COLUMNS))
    return {"dim_properties": props, "dim_reviews": reviews, "fact_ocorrencias": facts}


def propagate_key_changes(child: DataFrame, column: str, changes: DataFrame) -> DataFrame:
    """Rewrite a foreign key after parent keys changed: ``changes`` holds (old_key, new_key) pairs, one per old
    key; a child key found there takes the new value (null when the parent was removed), others stay.

    The changes are joined, not collected, so any number of keys can move.
    """
    mapping = changes.select(F.col("old_key").alias("_old"), F.col("new_key").alias("_new"), F.lit(True).alias("_hit"))
    joined = child.join(mapping, F.col(column) == F.col("_old"), "left")
    return (joined.withColumn(column, F.when(F.col("_hit"), F.col("_new")).otherwise(F.col(column)))
            .select(*child.columns))


PROPAGATE_DELETES_SQL = """
WITH d AS (SELECT DISTINCT srk_property_id FROM dim_properties
           WHERE srk_property_id NOT IN (SELECT srk_property_id FROM fact_ocorrencias
                                         WHERE ano = 2019 AND mes = 12 AND srk_property_id IS NOT NULL)),
gr AS (SELECT DISTINCT srk_review_id FROM dim_reviews WHERE srk_property_id IN (SELECT srk_property_id FROM d))
SELECT srk_fact_id, srk_host_id,
       CASE WHEN srk_property_id IN (SELECT srk_property_id FROM d) THEN NULL ELSE srk_property_id END
         AS srk_property_id,
       srk_location_id,
       CASE WHEN srk_review_id IN (SELECT srk_review_id FROM gr WHERE srk_review_id IS NOT NULL) THEN NULL
            ELSE srk_review_id END AS srk_review_id,
       price, security_deposit, cleaning_fee, guests_included, minimum_nights, ano, mes
FROM fact_ocorrencias
"""


def cluster_fact_by_period(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Rewrite the fact table into ``path`` grouped by year and month folders and sorted by property then fact
    id inside them; returns the written table, which holds the same multiset of rows."""
    sinks.write_clustered(fact, path, ["ano", "mes"], ["srk_property_id", "srk_fact_id"])
    return spark.read.schema(fact.schema).parquet(path).select(*fact.columns)


CLUSTER_FACT_BY_PERIOD_SQL = "SELECT * FROM fact_ocorrencias"

