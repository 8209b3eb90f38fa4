"""Numbered releases of the gold star, and loading one more month into the current one.

A release is a list of folders for each of the five tables.  The list of releases is a small table of its own; its last
entry says which release is current.  Adding an entry is one commit of one file, so readers move to all five tables of a
release at once, and back to an earlier one the same way.  Folders are never written twice, so a release stays as it was.
One job at a time may publish to a root.

A new month keeps every key and fact already issued.  What it brings is numbered on from the greatest key, only its own
facts are written, and the release's fact table gains their folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.latest import latest_per_key
from staylens.operators.numbering import dense_number
from staylens.plans.gold_model import host_attributes, property_key_sql, with_property_key, write_gold_star
from staylens.plans.validation import gold_integrity_report, gold_row_counts, require_sound_keys
from staylens.schemas import FACT_MEASURES, GOLD_TABLES, HOST_ATTRIBUTES, PROPERTY_ATTRIBUTES, REVIEW_ATTRIBUTES
from staylens.session import materialize
from staylens.sources import sinks
from staylens.sources.tables import StoredTables, columns_ddl

ENTRY = "entry int, release int, tables map<string, struct<columns: string, folders: array<string>>>"


class GoldReleases:
    """The releases below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def entries(self) -> DataFrame:
        """Every switch so far, in order of ``entry``: the ``release`` that became current, and its ``tables``."""
        path = f"{self.root}/releases"
        if not sinks.exists(self.spark, path):
            return self.spark.createDataFrame([], ENTRY)
        return self.spark.read.schema(ENTRY).parquet(path)

    def _last(self, release: int | None = None):
        entries = self.entries()
        if release is not None:
            entries = entries.where(F.col("release") == release)
        return entries.orderBy(F.desc("entry")).limit(1).first()

    def _switch(self, release: int, tables: dict[str, tuple[str, list[str]]]) -> int:
        last = self._last()
        row = (last["entry"] + 1 if last else 1, release, tables)
        self.spark.createDataFrame([row], ENTRY).coalesce(1).write.mode("append").parquet(f"{self.root}/releases")
        return release

    def current_release(self) -> int | None:
        last = self._last()
        return last["release"] if last else None

    def tables(self, release: int | None = None) -> StoredTables | None:
        """The tables of a release, by default of the current one; ``None`` before the first release."""
        found = self._last(release)
        return StoredTables(self.spark, {name: (t["columns"], list(t["folders"])) for name, t in found["tables"].items()}) if found else None

    def publish(self, tables: StoredTables, unchecked: StoredTables | None = None) -> int:
        """Make ``tables`` the next release if their keys are sound; else raise, and the current release stays.

        ``unchecked`` are the same tables with only those facts that no earlier release has checked."""
        require_sound_keys(gold_integrity_report(unchecked or tables))
        newest = self.entries().agg(F.max("release")).first()[0] or 0
        return self._switch(newest + 1, tables.stored)

    def return_to(self, release: int) -> int:
        """Make an earlier release current again."""
        found = self._last(release)
        if not found:
            raise ValueError(f"there is no release {release}")
        return self._switch(release, {name: (t["columns"], list(t["folders"])) for name, t in found["tables"].items()})

    def rebuild(self, silver: DataFrame) -> int:
        """Build all five tables from ``silver`` and publish them."""
        return self.publish(write_gold_star(self.spark, silver, f"{self.root}/{sinks.new_run_id()}"))

    def append_month(self, silver: DataFrame, year: int, month: int) -> int | None:
        """Load the rows of one month into the current release and publish the result as the next.

        Rows whose ``row_id`` is already there are left out, so loading a month again publishes nothing."""
        gold = self.tables()
        rows = silver.where((F.col("ano") == year) & (F.col("mes") == month))
        there = gold.fact_ocorrencias.where((F.col("ano") == year) & (F.col("mes") == month)).select("row_id")
        rows = materialize(with_property_key(rows.join(there, "row_id", "left_anti")).where("key_md5 is not null"), "new-month")
        if rows.isEmpty():
            return self.current_release()
        base = f"{self.root}/{sinks.new_run_id()}"
        stored = dict(gold.stored)

        def write(name: str, df: DataFrame) -> DataFrame:
            stored[name] = (columns_ddl(df), [sinks.write_parquet(df, f"{base}/{name}")])
            return StoredTables(self.spark, stored).table(name)

        hosts = write("dim_hosts", extend_hosts(gold.dim_hosts, rows))
        locations = write("dim_locations", extend_locations(gold.dim_locations, rows))
        keys = materialize(property_keys_of(gold, rows, hosts, locations), "property-keys")
        write("dim_properties", _extend_attributes(gold.dim_properties, keys, PROPERTY_ATTRIBUTES, {
            "srk_property_id": F.col("srk_property_id"), "property_id_original": F.col("srk_property_id"),
            "srk_host_id": F.col("srk_host_id"), "srk_location_id": F.col("srk_location_id")}))
        write("dim_reviews", _extend_attributes(gold.dim_reviews, keys, REVIEW_ATTRIBUTES, {
            "srk_review_id": F.col("srk_property_id"), "srk_host_id": F.col("srk_host_id"), "srk_property_id": F.col("srk_property_id")}))
        write("fact_ocorrencias", month_facts(gold.fact_ocorrencias, rows, keys))
        checked = StoredTables(self.spark, dict(stored))
        columns, new = stored["fact_ocorrencias"]
        stored["fact_ocorrencias"] = (columns, gold.stored["fact_ocorrencias"][1] + new)
        return self.publish(StoredTables(self.spark, stored), unchecked=checked)


def _numbered_on(issued: DataFrame, new: DataFrame, order: list[str], key: str) -> DataFrame:
    """``new`` with ``key`` counting on, in ``order``, from the greatest one in ``issued``."""
    greatest = issued.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    return dense_number(new, order, key).withColumn(key, F.col(key) + F.lit(greatest))


def extend_hosts(hosts: DataFrame, rows: DataFrame) -> DataFrame:
    """The host dimension after ``rows``: known hosts keep their keys and take greater attributes, new ones follow."""
    seen = materialize(host_attributes(rows), "month-hosts")
    new = seen.join(hosts.select(F.col("host_id_original").alias("host_id")), "host_id", "left_anti")
    new = _numbered_on(hosts, new, ["host_id"], "srk_host_id").withColumnRenamed("host_id", "host_id_original")
    later = seen.select(F.col("host_id").alias("host_id_original"), F.struct(*HOST_ATTRIBUTES, "host_is_superhost").alias("later"))
    both = hosts.join(later, "host_id_original", "left")
    known = both.select("srk_host_id", "host_id_original", *(F.greatest(c, F.col("later")[c]).alias(c) for c in [*HOST_ATTRIBUTES, "host_is_superhost"]))
    return known.unionByName(new).select(*hosts.columns)


def extend_locations(locations: DataFrame, rows: DataFrame) -> DataFrame:
    """The location dimension with the coordinate pairs that it lacks."""
    new = rows.select("latitude", "longitude").distinct().join(locations, ["latitude", "longitude"], "left_anti")
    return locations.unionByName(_numbered_on(locations, new, ["latitude", "longitude"], "srk_location_id"))


def property_keys_of(gold, rows: DataFrame, hosts: DataFrame, locations: DataFrame) -> DataFrame:
    """Keys and latest attributes of every property in ``rows``, by the MD5 of its key text.

    A known property is found by the MD5 of its host, types and location in the star, and keeps its location."""
    latest = latest_per_key(rows, ["key_md5"], [-F.col("row_id")], ["host_id", "latitude", "longitude", *PROPERTY_ATTRIBUTES, *REVIEW_ATTRIBUTES])
    latest = materialize(latest.join(hosts.select(F.col("host_id_original").alias("host_id"), "srk_host_id"), "host_id"), "month-properties")
    issued = (gold.dim_properties.select("srk_property_id", "srk_host_id", "srk_location_id", "property_type", "room_type")
              .join(latest.select("srk_host_id", "host_id").distinct(), "srk_host_id").join(locations, "srk_location_id"))
    issued = with_property_key(issued).select("key_md5", "srk_property_id", "srk_location_id")
    known = latest.join(issued, "key_md5").drop("latitude", "longitude")
    new = latest.join(issued, "key_md5", "left_anti").join(locations, ["latitude", "longitude"]).drop("latitude", "longitude")
    return known.unionByName(_numbered_on(gold.dim_properties, new, ["key_md5"], "srk_property_id"))


def _extend_attributes(dimension: DataFrame, keys: DataFrame, attributes: list[str], own: dict[str, Column]) -> DataFrame:
    """The dimension with the rows of ``keys`` in place of its own rows of the same properties."""
    rows = keys.select(*(c.alias(name) for name, c in own.items()), *attributes)
    return dimension.join(rows.select("srk_property_id"), "srk_property_id", "left_anti").unionByName(rows).select(*dimension.columns)


def month_facts(facts: DataFrame, rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The facts of ``rows``, numbered on by host key and ``row_id``."""
    new = rows.select("key_md5", "row_id", *FACT_MEASURES, "ano", "mes").join(
        keys.select("key_md5", "srk_property_id", "srk_host_id", "srk_location_id", F.col("srk_property_id").alias("srk_review_id")), "key_md5")
    return _numbered_on(facts, new, ["srk_host_id", "row_id"], "srk_fact_id").select(*facts.columns)


def _latest_month(silver: DataFrame) -> tuple[int, int]:
    last = silver.agg(F.max(F.struct("ano", "mes")).alias("last")).first()["last"]
    return (last["ano"], last["mes"]) if last else (0, 0)


def _before(year: int, month: int) -> Column:
    return (F.col("ano") < year) | ((F.col("ano") == year) & (F.col("mes") < month))


def load_last_month(spark: SparkSession, silver: DataFrame, root: str, month: tuple[int, int] | None = None) -> DataFrame:
    """Release the star of all months before ``month`` (by default the latest), load that month, return the facts."""
    year, month = month or _latest_month(silver)
    releases = GoldReleases(spark, root)
    releases.rebuild(silver.where(_before(year, month)))
    releases.append_month(silver, year, month)
    return releases.tables().fact_ocorrencias


def release_history(spark: SparkSession, silver: DataFrame, root: str) -> DataFrame:
    """Release the star without its latest month, then with it; returns each release's tables and their sizes."""
    releases = GoldReleases(spark, root)
    numbers = [releases.rebuild(silver.where(_before(*_latest_month(silver)))), releases.rebuild(silver)]
    current = releases.current_release()
    counts = [gold_row_counts(releases.tables(n)).select(F.lit(n).alias("release"), "table_name", "row_count", F.lit(n == current).alias("is_current"))
              for n in numbers]
    return counts[0].unionAll(counts[1])


_STAR_SQL = f"""
WITH months AS (SELECT *, ano * 100 + mes AS m, md5({property_key_sql()}) AS key_md5 FROM listing_months),
last AS (SELECT max(m) AS last FROM months),
rows AS (SELECT months.*, m = last AS is_new FROM months, last),
hosts AS (SELECT host_id, row_number() OVER (ORDER BY bool_and(is_new), host_id) AS srk_host_id FROM rows GROUP BY host_id),
places AS (SELECT latitude, longitude, row_number() OVER (ORDER BY bool_and(is_new), latitude, longitude) AS srk_location_id
           FROM rows GROUP BY latitude, longitude),
props AS (SELECT key_md5, row_number() OVER (ORDER BY bool_and(is_new), key_md5) AS srk_property_id,
                 arg_min(struct_pack(latitude, longitude), struct_pack(a := is_new, b := -m, c := row_id)) AS place
          FROM rows GROUP BY key_md5)
"""

GOLD_MONTH_APPEND_SQL = _STAR_SQL + """
SELECT row_number() OVER (ORDER BY is_new, r.m, h.srk_host_id, r.row_id) AS srk_fact_id, r.row_id, h.srk_host_id, p.srk_property_id,
       l.srk_location_id, p.srk_property_id AS srk_review_id, r.price, r.security_deposit, r.cleaning_fee, r.guests_included,
       r.minimum_nights, r.ano, r.mes
FROM rows r JOIN hosts h USING (host_id) JOIN props p USING (key_md5)
JOIN places l ON l.latitude = p.place.latitude AND l.longitude = p.place.longitude"""

_COUNTS = {"dim_hosts": "count(DISTINCT host_id)", "dim_locations": "count(DISTINCT (latitude, longitude))", "dim_properties": "count(DISTINCT key_md5)",
           "dim_reviews": "count(DISTINCT key_md5)", "fact_ocorrencias": "count(*)"}
GOLD_RELEASES_SQL = _STAR_SQL + " UNION ALL ".join(
    f"SELECT {n} AS release, '{name}' AS table_name, {_COUNTS[name]} AS row_count, {n == 2} AS is_current FROM rows WHERE {rows}"
    for n, rows in ((1, "NOT is_new"), (2, "true")) for name in GOLD_TABLES)
