"""Profiles of the raw and silver tables: shape, types, completeness, distributions and concentration.

All profiles are schema-driven: they take whatever columns the table has.
Per-column statistics are computed in one wide aggregate (one pass over the
data, combined map-side) and then unpivoted into one row per column, instead
of one job per column.  Raw text counts as missing when it is null or one of
the missing markers.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.missing import MISSING_MARKERS, is_missing
from staylens.functions.numeric import exact_div, pct, round_dbl, round_dec
from staylens.functions.parsing import parse_money
from staylens.operators.numbering import rank_within
from staylens.operators.quantiles import column_quantiles, quantiles

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = (), only: str | list[str] | None = None) -> list[str]:
    """Numeric columns of ``df``; ``only`` narrows them to a list of names (absent ones are skipped) or to the names
    that hold a fragment."""
    found = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]
    return found if only is None else [c for c in found if (only in c if isinstance(only, str) else c in only)]


def _is_text(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.StringType)


def _missing(df: DataFrame, c: str) -> Column:
    return is_missing(F.col(c), _is_text(df, c))


def _markers_sql() -> str:
    return ", ".join("''" if m == "" else f"'{m}'" for m in MISSING_MARKERS)


def _missing_sql(c: str, text: bool) -> str:
    return f"({c} IS NULL OR {c} IN ({_markers_sql()}))" if text else f"({c} IS NULL)"


def _r(expr: str, places: int = 2) -> str:
    return f"round(CAST(({expr}) AS DECIMAL(38,10)), {places})::DOUBLE"


def column_profile(raw: DataFrame) -> DataFrame:
    """Each column's position, SQL type and count of present values, with the table's row count."""
    fields = raw.schema.fields
    counts = raw.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(~_missing(raw, f.name)).alias(f.name) for f in fields])
    long = counts.unpivot(["_rows"], [f.name for f in fields], "column_name", "present")
    info = raw.sparkSession.createDataFrame(
        [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "column_name string, position int, data_type string")
    return (long.join(F.broadcast(info), "column_name")
            .select("column_name", "position", "data_type", F.col("present").cast("long").alias("present"),
                    F.col("_rows").alias("total_rows"))
            .orderBy("position"))


def column_profile_sql(columns: list[tuple[str, str]]) -> str:
    parts = [f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, "
             f"count(*) FILTER (WHERE NOT {_missing_sql(c, t == 'string')}) AS present, count(*) AS total_rows "
             f"FROM listing_snapshots" for i, (c, t) in enumerate(columns)]
    return " UNION ALL ".join(parts)


RAW_SCHEMA = [("id", "bigint"), ("file_name", "string"), ("loaded_at", "timestamp")] + [
    (c, "bigint" if c == "host_id" else "string") for c in [
        "last_scraped", "name", "host_id", "host_name", "host_response_time", "host_response_rate",
        "host_is_superhost", "host_listings_count", "latitude", "longitude", "property_type", "room_type",
        "accommodates", "bathrooms", "bedrooms", "beds", "bed_type", "amenities", "price", "security_deposit",
        "cleaning_fee", "guests_included", "extra_people", "minimum_nights", "maximum_nights", "number_of_reviews",
        "review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness", "review_scores_checkin",
        "review_scores_communication", "review_scores_location", "review_scores_value", "instant_bookable",
        "is_business_travel_ready", "cancellation_policy", "square_feet"]]

COLUMN_PROFILE_SQL = column_profile_sql(RAW_SCHEMA)


def _numeric_stats(c: str, q: list[float | None]) -> Column:
    """Count, mean, deviation and extremes of a column, with its quartiles ``q`` computed beforehand."""
    v = F.col(c).cast("double")
    lit = lambda x: F.lit(x).cast("double")
    return F.struct(F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
                    F.min(v).alias("min"), lit(q[0]).alias("q25"), lit(q[1]).alias("q50"), lit(q[2]).alias("q75"),
                    F.max(v).alias("max"))


def _quartiles(df: DataFrame, cols: list[str]) -> dict[str, list[float | None]]:
    return column_quantiles(df, cols, [0.25, 0.5, 0.75])


def describe_numeric(silver: DataFrame, exclude: tuple[str, ...] = ("row_id",), only: str | list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles of every numeric column, as doubles, or of
    those that ``only`` names (see ``numeric_columns``)."""
    cols = numeric_columns(silver, exclude, only)
    if not cols:
        raise ValueError(f"no numeric column matches {only!r}")
    q = _quartiles(silver, cols)
    wide = silver.agg(*[_numeric_stats(c, q[c]).alias(c) for c in cols])
    return wide.unpivot([], cols, "column_name", "s").select("column_name", "s.*")


def describe_numeric_sql(columns: list[str], table: str = "listing_months") -> str:
    parts = [f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, "
             f"stddev_samp({c}::DOUBLE) AS stddev, min({c}::DOUBLE) AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25, "
             f"quantile_cont({c}::DOUBLE, 0.5) AS q50, quantile_cont({c}::DOUBLE, 0.75) AS q75, "
             f"max({c}::DOUBLE) AS max FROM {table}" for c in columns]
    return " UNION ALL ".join(parts)


SILVER_NUMERIC = ["host_id", "host_response_rate", "host_listings_count", "latitude", "longitude", "accommodates",
                  "bathrooms", "bedrooms", "beds", "price", "security_deposit", "cleaning_fee", "guests_included",
                  "extra_people", "minimum_nights", "number_of_reviews", "review_scores_rating",
                  "review_scores_accuracy", "review_scores_cleanliness", "review_scores_checkin",
                  "review_scores_communication", "review_scores_location", "review_scores_value", "ano", "mes",
                  "n_amenities"]
SILVER_OTHER = ["host_name", "host_response_time", "host_is_superhost", "property_type", "room_type", "bed_type",
                "instant_bookable", "is_business_travel_ready", "cancellation_policy"]

DESCRIBE_NUMERIC_SQL = describe_numeric_sql(SILVER_NUMERIC)


def describe_all(silver: DataFrame) -> DataFrame:
    """One profile row per column: numeric summary, or distinct count and most frequent value, plus missing.

    Top values come from a count per (column, value) and two small
    aggregates (greatest count, then smallest value at that count), not from
    a sort of every value.
    """
    numeric = numeric_columns(silver)
    other = [c for c in silver.columns if c not in numeric]
    rows = F.count(F.lit(1))
    q = _quartiles(silver, numeric)
    base = silver.agg(rows.alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_m_{c}") for c in silver.columns],
                      *[_numeric_stats(c, q[c]).alias(c) for c in numeric])
    missing = (base.unpivot(["_rows"], [f"_m_{c}" for c in silver.columns], "column_name", "missing")
               .select(F.substring("column_name", 4, 1000).alias("column_name"), "missing", "_rows"))
    stats = base.unpivot([], numeric, "column_name", "s").select("column_name", "s.*") if numeric else None
    tops = None
    if other:
        values = (silver.select(*[F.col(c).cast("string").alias(c) for c in other])
                  .unpivot([], other, "column_name", "value").where(F.col("value").isNotNull()))
        counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        best = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"), F.max("n").alias("freq"))
        tops = (counts.join(best, "column_name").where(F.col("n") == F.col("freq"))
                .groupBy("column_name", "distinct", "freq").agg(F.min("value").alias("top")))
    out = missing
    if stats is not None:
        out = out.join(stats, "column_name", "left")
    else:
        for c in ["count", "mean", "stddev", "min", "q25", "q50", "q75", "max"]:
            out = out.withColumn(c, F.lit(None).cast("double"))
    if tops is not None:
        out = out.join(tops, "column_name", "left")
    else:
        out = out.withColumn("distinct", F.lit(None).cast("long")).withColumn("top", F.lit(None).cast("string")) \
                 .withColumn("freq", F.lit(None).cast("long"))
    missing_pct = F.when(F.col("_rows") == 0, F.lit(None).cast("double")).otherwise(pct(F.col("missing"), F.col("_rows")))
    count = (F.col("_rows") - F.col("missing")).cast("long")
    order = F.array_position(F.array(*[F.lit(c) for c in silver.columns]), F.col("column_name"))
    return out.select("column_name", count.alias("count"), F.col("missing").cast("long").alias("missing"),
                      missing_pct.alias("missing_pct"), "mean", F.col("stddev").alias("std"), "min", "q25", "q50",
                      "q75", "max", "distinct", "top", "freq").orderBy(order)


def describe_all_sql(numeric: list[str], other: list[str], table: str = "listing_months") -> str:
    parts = []
    for c in numeric:
        parts.append(
            f"SELECT '{c}' AS column_name, count({c}) AS count, count(*) - count({c}) AS missing, "
            f"{_r(f'100.0 * (count(*) - count({c})) / count(*)')} AS missing_pct, avg({c}::DOUBLE) AS mean, "
            f"stddev_samp({c}::DOUBLE) AS std, min({c}::DOUBLE) AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25, "
            f"quantile_cont({c}::DOUBLE, 0.5) AS q50, quantile_cont({c}::DOUBLE, 0.75) AS q75, "
            f"max({c}::DOUBLE) AS max, NULL::BIGINT AS \"distinct\", NULL::VARCHAR AS top, NULL::BIGINT AS freq "
            f"FROM {table}")
    for c in other:
        parts.append(
            f"SELECT '{c}', count({c}), count(*) - count({c}), {_r(f'100.0 * (count(*) - count({c})) / count(*)')}, "
            f"NULL, NULL, NULL, NULL, NULL, NULL, NULL, count(DISTINCT {c}), "
            f"(SELECT v FROM (SELECT CAST({c} AS VARCHAR) AS v, count(*) AS n FROM {table} WHERE {c} IS NOT NULL "
            f"GROUP BY 1) ORDER BY n DESC, v LIMIT 1), "
            f"(SELECT max(n) FROM (SELECT count(*) AS n FROM {table} WHERE {c} IS NOT NULL GROUP BY {c})) "
            f"FROM {table}")
    return " UNION ALL ".join(parts)


DESCRIBE_ALL_SQL = describe_all_sql(["row_id"] + SILVER_NUMERIC, SILVER_OTHER)


def _missing_counts(raw: DataFrame) -> DataFrame:
    cols = raw.columns
    wide = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(_missing(raw, c)).alias(c) for c in cols])
    return wide.unpivot(["_rows"], cols, "column_name", "missing").withColumn("missing", F.col("missing").cast("long"))


def missing_report(raw: DataFrame, top: int = 20) -> DataFrame:
    """Columns with missing values ranked worst first (ties by name), with count and percent; the top ``top``."""
    counts = _missing_counts(raw).where(F.col("missing") > 0)
    rank = F.row_number().over(Window.orderBy(F.desc("missing"), F.asc("column_name")))
    return (counts.select("column_name", "missing", pct(F.col("missing"), F.col("_rows")).alias("missing_pct"),
                          rank.cast("int").alias("rank"))
            .where(F.col("rank") <= top).orderBy("rank"))


def _raw_missing_union() -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing_sql(c, t == 'string')}) AS missing, "
        f"count(*) AS n FROM listing_snapshots" for c, t in RAW_SCHEMA)


MISSING_REPORT_SQL = f"""
SELECT * FROM (
  SELECT column_name, missing, {_r('100.0 * missing / n')} AS missing_pct,
         (row_number() OVER (ORDER BY missing DESC, column_name))::INT AS rank
  FROM ({_raw_missing_union()}) WHERE missing > 0) WHERE rank <= 20 ORDER BY rank"""


def quality_summary(raw: DataFrame) -> DataFrame:
    """Rows, columns, missing cells (and their percent of all cells) and columns with any missing cell."""
    counts = _missing_counts(raw)
    n_cols = len(raw.columns)
    total = counts.agg(F.first("_rows").alias("rows"), F.sum("missing").cast("long").alias("missing_cells"),
                       F.count_if(F.col("missing") > 0).cast("int").alias("affected_columns"))
    cells = F.col("rows") * F.lit(n_cols)
    return total.select("rows", F.lit(n_cols).cast("int").alias("columns"), "missing_cells",
                        pct(F.col("missing_cells"), cells).alias("missing_pct"), "affected_columns")


QUALITY_SUMMARY_SQL = f"""
SELECT max(n) AS rows, {len(RAW_SCHEMA)} AS columns, sum(missing)::BIGINT AS missing_cells,
       {_r(f'100.0 * sum(missing) / nullif(max(n) * {len(RAW_SCHEMA)}, 0)')} AS missing_pct,
       count(*) FILTER (WHERE missing > 0)::INT AS affected_columns
FROM ({_raw_missing_union()})"""

CATEGORY_COLUMNS = ["property_type", "room_type", "accommodates", "bed_type", "cancellation_policy"]


def category_frequencies(raw: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Frequencies, shares and ranks of raw categorical values (exact text, nulls left out)."""
    values = (raw.select(*[F.col(c).cast("string").alias(c) for c in columns])
              .unpivot([], columns, "column_name", "value").where(F.col("value").isNotNull()))
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    ranked = rank_within(counts.withColumn("_order", -F.col("count")), ["column_name"], ["_order", "value"], "rank")
    totals = ranked.groupBy("column_name").agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("distinct_values"))
    return ranked.join(F.broadcast(totals), "column_name").select(  # a row for each column
        "column_name", "value", "count", pct(F.col("count"), F.col("total")).alias("share_pct"),
        F.col("rank").cast("int").alias("rank"), "distinct_values")


CATEGORY_FREQUENCIES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, value, count, {_r('100.0 * count / sum(count) OVER ()')} AS share_pct,
        (row_number() OVER (ORDER BY count DESC, value))::INT AS rank, count(*) OVER () AS distinct_values
        FROM (SELECT CAST({c} AS VARCHAR) AS value, count(*) AS count FROM listing_snapshots WHERE {c} IS NOT NULL
              GROUP BY 1)""" for c in CATEGORY_COLUMNS)


def review_coverage(silver: DataFrame) -> DataFrame:
    """Summary of review counts per listing-month and the rows with no reviews."""
    v = F.col("number_of_reviews")
    q = quantiles(v, [0.25, 0.5, 0.75])
    rows = F.count(F.lit(1))
    raw = silver.agg(rows.alias("rows"), F.avg(v.cast("double")).alias("mean"),
                     F.stddev_samp(v.cast("double")).alias("stddev"), F.min(v).cast("double").alias("min"),
                     q.alias("q"), F.max(v).cast("double").alias("max"), F.count_if(v == 0).alias("zero_rows"))
    return raw.select("rows", "mean", "stddev", "min", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                      F.col("q")[2].alias("q75"), "max", "zero_rows",
                      pct(F.col("zero_rows"), F.col("rows")).alias("zero_pct"))


REVIEW_COVERAGE_SQL = f"""
SELECT count(*) AS rows, avg(number_of_reviews::DOUBLE) AS mean, stddev_samp(number_of_reviews::DOUBLE) AS stddev,
       min(number_of_reviews)::DOUBLE AS min, quantile_cont(number_of_reviews::DOUBLE, 0.25) AS q25,
       quantile_cont(number_of_reviews::DOUBLE, 0.5) AS q50, quantile_cont(number_of_reviews::DOUBLE, 0.75) AS q75,
       max(number_of_reviews)::DOUBLE AS max, count_if(number_of_reviews = 0) AS zero_rows,
       {_r('100.0 * count_if(number_of_reviews = 0) / count(*)')} AS zero_pct
FROM listing_months"""


def raw_price_money(raw: DataFrame) -> Column:
    """Raw price text as a number: '$' and ',' removed; missing markers and unparseable text give null.
    A price column that is numeric already is only cast."""
    if dict(raw.dtypes)["price"] != "string":
        return F.col("price").cast("decimal(38,10)")
    text = F.when(~F.col("price").isin(*MISSING_MARKERS), F.col("price"))
    return parse_money(text, "decimal(38,10)")


def raw_price_summary(raw: DataFrame) -> DataFrame:
    """Range, centre, spread, zero count and missing count of raw prices after stripping currency text."""
    p = raw_price_money(raw).cast("double")
    return raw.select(p.alias("p")).agg(
        F.min("p").alias("min"), F.avg("p").alias("mean"), F.median("p").alias("median"), F.max("p").alias("max"),
        F.stddev_samp("p").alias("stddev"), F.count_if(F.col("p") == 0).alias("zero_count"),
        F.count_if(F.col("p").isNull()).alias("null_count"))


RAW_PRICE_SUMMARY_SQL = f"""
WITH p AS (SELECT TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(38,10))::DOUBLE AS p
           FROM (SELECT CASE WHEN price IN ({_markers_sql()}) THEN NULL ELSE price END AS price FROM listing_snapshots))
SELECT min(p) AS min, avg(p) AS mean, quantile_cont(p, 0.5) AS median, max(p) AS max, stddev_samp(p) AS stddev,
       count_if(p = 0) AS zero_count, count_if(p IS NULL) AS null_count FROM p"""


def price_summary(silver: DataFrame) -> DataFrame:
    """Silver price quartiles, mean, extremes, deviation and coefficient of variation (percent)."""
    p = F.col("price").cast("double")
    q = quantiles(F.col("price"), [0.25, 0.5, 0.75])
    raw = silver.agg(F.min(p).alias("min"), q.alias("q"), F.avg(p).alias("mean"), F.max(p).alias("max"),
                     F.stddev_samp(p).alias("stddev"))
    cv = F.when(F.col("mean") != 0, F.col("stddev") * 100 / F.col("mean"))
    return raw.select("min", F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q75"),
                      "mean", "max", "stddev", cv.alias("cv_pct"))


PRICE_SUMMARY_SQL = """
SELECT min(price::DOUBLE) AS min, quantile_cont(price::DOUBLE, 0.25) AS q25, quantile_cont(price::DOUBLE, 0.5) AS median,
       quantile_cont(price::DOUBLE, 0.75) AS q75, avg(price::DOUBLE) AS mean, max(price::DOUBLE) AS max,
       stddev_samp(price::DOUBLE) AS stddev,
       CASE WHEN avg(price::DOUBLE) <> 0 THEN stddev_samp(price::DOUBLE) * 100 / avg(price::DOUBLE) END AS cv_pct
FROM listing_months"""


def geo_extent(silver: DataFrame) -> DataFrame:
    """Bounding box and mean centre of the coordinates."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return silver.agg(F.min(lat).alias("min_lat"), F.max(lat).alias("max_lat"), F.avg(lat).alias("mean_lat"),
                      F.min(lon).alias("min_lon"), F.max(lon).alias("max_lon"), F.avg(lon).alias("mean_lon"))


GEO_EXTENT_SQL = """
SELECT min(latitude) AS min_lat, max(latitude) AS max_lat, avg(latitude) AS mean_lat, min(longitude) AS min_lon,
       max(longitude) AS max_lon, avg(longitude) AS mean_lon FROM listing_months"""


def price_grid(silver: DataFrame, cell: float = 0.01) -> DataFrame:
    """Listing-month count, exact price sum and mean price per square cell of ``cell`` degrees.

    Coordinates are taken as their printed decimals (five places) and divided
    exactly, so -22.98 falls in cell -2298.
    """
    size = F.lit(Decimal(str(cell)))
    cell_of = lambda c: F.floor(F.col(c).cast("decimal(10,5)") / size).cast("long")
    rows = silver.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("price").isNotNull())
    return (rows.groupBy(cell_of("latitude").alias("cell_lat"), cell_of("longitude").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("price").cast("decimal(22,2)").alias("price_sum"))
            .withColumn("mean_price", (F.col("price_sum") / F.col("rows")).cast("double")))


PRICE_GRID_SQL = """
SELECT floor(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(10,5)) * 100)::BIGINT AS cell_lat,
       floor(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(10,5)) * 100)::BIGINT AS cell_lon,
       count(*) AS rows, sum(price)::DECIMAL(22,2) AS price_sum, sum(price)::DOUBLE / count(*) AS mean_price
FROM listing_months WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND price IS NOT NULL
GROUP BY 1, 2"""


def host_activity(raw: DataFrame, top: int = 10) -> DataFrame:
    """The hosts with most raw rows, ranked, with the table's row count, host count and rows per host.

    The three global figures are one aggregate over the per-host counts and
    are attached as literals to the top rows.
    """
    per_host = raw.groupBy("host_id").agg(F.count(F.lit(1)).alias("rows"))
    totals = per_host.agg(F.sum("rows").alias("total_rows"),
                          F.count_if(F.col("host_id").isNotNull()).alias("total_hosts")).first()
    total_rows, total_hosts = int(totals["total_rows"] or 0), int(totals["total_hosts"] or 0)
    order = [F.desc("rows"), F.asc("host_id")]
    ranked = per_host.where(F.col("host_id").isNotNull()).orderBy(*order).limit(top)
    rows_per_host = round_dec(exact_div(F.lit(total_rows), F.lit(total_hosts), 0)) if total_hosts else F.lit(None)
    return ranked.select("host_id", "rows", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                         F.lit(total_rows).cast("long").alias("total_rows"),
                         F.lit(total_hosts).cast("long").alias("total_hosts"),
                         rows_per_host.cast("double").alias("rows_per_host"))


HOST_ACTIVITY_SQL = f"""
WITH h AS (SELECT host_id, count(*) AS rows FROM listing_snapshots WHERE host_id IS NOT NULL GROUP BY host_id),
g AS (SELECT count(*) AS total_rows, count(DISTINCT host_id) AS total_hosts FROM listing_snapshots)
SELECT host_id, rows, (row_number() OVER (ORDER BY rows DESC, host_id))::INT AS rank, total_rows, total_hosts,
       {_r('total_rows / nullif(total_hosts, 0)')} AS rows_per_host
FROM h, g ORDER BY rows DESC, host_id LIMIT 10"""
