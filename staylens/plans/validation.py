"""Checks of a loaded gold star and of the silver table: sizes, reuse of properties, key integrity, nulls.

Primary, unique and foreign keys are not enforced on write in Parquet, so
they are checked after loading instead: each check is a small aggregate or an
anti join, and all checks of a report run as one job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.numeric import exact_div, pct, round_dec
from staylens.schemas import GOLD_TABLES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionAll, frames)


def gold_row_counts(t) -> DataFrame:
    """(table_name, row_count) for the five gold tables, repeats and null rows included."""
    return _union([t.table(name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
                   for name in GOLD_TABLES])


GOLD_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in GOLD_TABLES)


def property_reuse_ratio(t) -> DataFrame:
    """Facts, distinct properties and facts per property; passes when properties recur (ratio above 1)."""
    f = t.fact_ocorrencias
    counted = f.agg(F.count(F.lit(1)).alias("fact_rows"), F.countDistinct("srk_property_id").alias("distinct_properties"))
    ratio = round_dec(exact_div(F.col("fact_rows"), F.col("distinct_properties"), 0))
    return (counted.withColumn("ratio", ratio)
            .withColumn("passed", F.coalesce(F.col("ratio") > 1, F.lit(False))))


PROPERTY_REUSE_RATIO_SQL = """
SELECT fact_rows, distinct_properties,
       round(CAST(fact_rows / nullif(distinct_properties, 0) AS DECIMAL(38,10)), 2)::DOUBLE AS ratio,
       coalesce(round(CAST(fact_rows / nullif(distinct_properties, 0) AS DECIMAL(38,10)), 2) > 1, false) AS passed
FROM (SELECT count(*) AS fact_rows, count(DISTINCT srk_property_id) AS distinct_properties FROM fact_ocorrencias)
"""

# Foreign keys of the star: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("dim_properties", "srk_host_id", "dim_hosts", "srk_host_id"),
    ("dim_properties", "srk_location_id", "dim_locations", "srk_location_id"),
    ("dim_reviews", "srk_host_id", "dim_hosts", "srk_host_id"),
    ("dim_reviews", "srk_property_id", "dim_properties", "srk_property_id"),
    ("fact_ocorrencias", "srk_host_id", "dim_hosts", "srk_host_id"),
    ("fact_ocorrencias", "srk_property_id", "dim_properties", "srk_property_id"),
    ("fact_ocorrencias", "srk_location_id", "dim_locations", "srk_location_id"),
    ("fact_ocorrencias", "srk_review_id", "dim_reviews", "srk_review_id"),
]
PRIMARY_KEYS = [("dim_hosts", "srk_host_id"), ("dim_locations", "srk_location_id"),
                ("dim_properties", "srk_property_id"), ("dim_reviews", "srk_review_id"),
                ("fact_ocorrencias", "srk_fact_id")]
FACT_KEYS = ["srk_host_id", "srk_property_id", "srk_location_id", "srk_review_id"]


def null_keys(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, violations): rows where each key column is null, from one aggregate."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "violations").withColumn(
        "violations", F.col("violations").cast("long"))


def duplicate_keys(df: DataFrame, columns: list[str]) -> DataFrame:
    """Key values (all columns non-null) that occur in more than one row, with their row count."""
    present = F.lit(True)
    for c in columns:
        present = present & F.col(c).isNotNull()
    return df.where(present).groupBy(*columns).count().where(F.col("count") > 1)


def orphan_keys(child: DataFrame, parent: DataFrame, child_column: str, parent_column: str) -> DataFrame:
    """Child rows whose non-null key matches no parent key (a null key is not an orphan)."""
    keys = parent.select(F.col(parent_column).alias("_parent_key"))
    return (child.where(F.col(child_column).isNotNull())
            .join(keys, F.col(child_column) == F.col("_parent_key"), "left_anti"))


def _check(check: str, table: str, column: str, violations) -> DataFrame:
    return violations.select(F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                             F.lit(column).alias("column_name"), F.col("v").cast("long").alias("violations"))


def gold_integrity_report(t) -> DataFrame:
    """Null fact keys, repeated primary keys and orphan foreign keys: one row per check with its violations.

    A repeated key counts once per distinct value; an orphan counts once per
    child row; a null key is not an orphan.  Child rows are counted per key before they meet the parent keys, so a
    host with many facts is one row there.
    """
    checks = [null_keys(t.fact_ocorrencias, FACT_KEYS).select(
        F.lit("null_key").alias("check"), F.lit("fact_ocorrencias").alias("table_name"), "column_name", "violations")]
    for table, column in PRIMARY_KEYS:
        repeated = duplicate_keys(t.table(table).select(column), [column]).agg(F.count(F.lit(1)).alias("v"))
        checks.append(_check("duplicate_key", table, column, repeated))
    for child, column, parent, parent_column in FOREIGN_KEYS:
        keys = t.table(child).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
        orphans = orphan_keys(keys, t.table(parent), column, parent_column).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("v"))
        checks.append(_check("orphan_key", child, column, orphans))
    return _union(checks).withColumn("passed", F.col("violations") == 0)


def require_sound_keys(report: DataFrame) -> None:
    """Raise if a check of ``gold_integrity_report`` failed."""
    failed = report.where(~F.col("passed")).collect()
    if failed:
        raise ValueError(f"gold key checks failed: {[tuple(r) for r in failed]}")


GOLD_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    [f"SELECT 'null_key' AS \"check\", 'fact_ocorrencias' AS table_name, '{c}' AS column_name, "
     f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM fact_ocorrencias" for c in FACT_KEYS]
    + [f"SELECT 'duplicate_key', '{tb}', '{c}', (SELECT count(*) FROM (SELECT {c} FROM {tb} WHERE {c} IS NOT NULL "
       f"GROUP BY {c} HAVING count(*) > 1))" for tb, c in PRIMARY_KEYS]
    + [f"SELECT 'orphan_key', '{ch}', '{c}', (SELECT count(*) FROM {ch} x WHERE x.{c} IS NOT NULL AND NOT EXISTS "
       f"(SELECT 1 FROM {pa} y WHERE y.{pc} = x.{c}))" for ch, c, pa, pc in FOREIGN_KEYS]
).join(["SELECT *, violations = 0 AS passed FROM (", ")"])


def silver_null_check(silver: DataFrame) -> DataFrame:
    """Nulls per column of the silver table, their percent of the rows, and whether the column is complete."""
    cols = silver.columns
    counts = silver.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot(["_rows"], cols, "column_name", "nulls")
    null_pct = F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(pct(F.col("nulls"), F.col("_rows")))
    return long.select("column_name", F.col("nulls").cast("long").alias("nulls"), null_pct.alias("null_pct"),
                       (F.col("nulls") == 0).alias("passed"))


def silver_null_check_sql(columns: list[str]) -> str:
    parts = [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS n "
             f"FROM listing_months" for c in columns]
    return ("SELECT column_name, nulls, CASE WHEN n = 0 THEN 0.0 ELSE "
            "round(CAST(100.0 * nulls / n AS DECIMAL(38,10)), 2)::DOUBLE END AS null_pct, nulls = 0 AS passed FROM ("
            + " UNION ALL ".join(parts) + ")")


SILVER_NULL_CHECK_SQL = silver_null_check_sql(
    ["row_id", "host_id", "host_name", "host_response_time", "host_response_rate", "host_is_superhost",
     "host_listings_count", "latitude", "longitude", "property_type", "room_type", "accommodates", "bathrooms",
     "bedrooms", "beds", "bed_type", "price", "security_deposit", "cleaning_fee", "guests_included",
     "extra_people", "minimum_nights", "number_of_reviews", "review_scores_rating", "review_scores_accuracy",
     "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication",
     "review_scores_location", "review_scores_value", "instant_bookable", "is_business_travel_ready",
     "cancellation_policy", "ano", "mes", "n_amenities"])
