"""Raw monthly listing rows to the typed, complete, outlier-free silver listing-month table.

Steps, each usable on its own: keep the year's monthly files; find columns too
sparse to keep; drop rows with a missing analysis value; parse text into typed
values; remove outliers by IQR fences fitted column after column on the
survivors; fold rare categories; count amenities.  Statistics (fences, counts
per category, sparse columns) are small aggregates; one lazy plan applies
them, and the picked and the typed rows are written once so that later aggregates reuse them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.missing import MISSING_MARKERS, is_missing, null_if_missing
from staylens.functions.parsing import (clean_name, count_items, parse_double, parse_flag, parse_int, parse_money,
                                        parse_percent)
from staylens.operators.categories import fold_rare
from staylens.operators.numbering import dense_number
from staylens.operators.quantiles import fit_fences, quantiles, within
from staylens.operators.sampling import sample_rows
from staylens.schemas import ANALYSIS_COLUMNS, SILVER_COLUMNS
from staylens.session import materialize
from staylens.sources.snapshots import with_period

# Rare categories: a value seen in fewer than this share of all rows is relabelled (property types below 2 %,
# bed types and cancellation policies below 5 %).  A column missing in more than 75 % of the rows is sparse.
RARE_RULES = [("property_type", 0.02, "Outros"), ("bed_type", 0.05, "Outros"), ("cancellation_policy", 0.05, "strict")]
SPARSE_LIMIT = 0.75
OUTLIER_ORDER = ["price", "accommodates", "bathrooms", "extra_people"]


def _markers_sql() -> str:
    return ", ".join("''" if m == "" else f"'{m}'" for m in MISSING_MARKERS)


def parse_listing_fields(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed values from raw text: percents, money, flags, trimmed title-case names, numbers, amenity count.

    ``carry`` names extra columns (such as ``ano`` and ``mes``) passed through unchanged.
    """
    text_cols = [c for c in ANALYSIS_COLUMNS if c != "host_id"]
    raw = raw.select("id", "file_name", "loaded_at", "host_id",
                     *[null_if_missing(F.col(c)).alias(c) for c in text_cols], *carry)
    t = F.col
    money = lambda c: parse_money(t(c)).alias(c)
    ints = lambda c: parse_int(t(c)).alias(c)
    dbl = lambda c: parse_double(t(c)).alias(c)
    flag = lambda c: parse_flag(t(c)).alias(c)
    return raw.select(
        "id", "file_name", "loaded_at", "host_id", clean_name(t("host_name")).alias("host_name"),
        t("host_response_time").alias("host_response_time"),
        parse_percent(t("host_response_rate")).alias("host_response_rate"), flag("host_is_superhost"),
        ints("host_listings_count"), dbl("latitude"), dbl("longitude"), t("property_type").alias("property_type"),
        t("room_type").alias("room_type"), ints("accommodates"), dbl("bathrooms"), ints("bedrooms"), ints("beds"),
        t("bed_type").alias("bed_type"), money("price"), money("security_deposit"), money("cleaning_fee"),
        ints("guests_included"), money("extra_people"), ints("minimum_nights"), ints("maximum_nights"),
        ints("number_of_reviews"),
        *[dbl(c) for c in ["review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
                           "review_scores_checkin", "review_scores_communication", "review_scores_location",
                           "review_scores_value"]],
        flag("instant_bookable"), flag("is_business_travel_ready"),
        t("cancellation_policy").alias("cancellation_policy"), count_items(t("amenities")).alias("n_amenities"),
        *carry)


def missing_counts(raw: DataFrame, columns: list[str] | None = None, markers: bool = True) -> DataFrame:
    """(column_name, missing, total) for each column, text markers counted as missing; one aggregate.

    Without ``markers`` only nulls count, which is much faster on rows whose markers are nulls already."""
    cols = columns or raw.columns
    text = {f.name for f in raw.schema.fields if markers and f.dataType.simpleString() == "string"}
    wide = raw.agg(F.count(F.lit(1)).alias("total"),
                   *[F.count_if(is_missing(F.col(c), c in text)).alias(c) for c in cols])
    return (wide.unpivot(["total"], cols, "column_name", "missing")
            .select("column_name", F.col("missing").cast("long").alias("missing"), "total"))


def drop_sparse_columns(raw: DataFrame, limit: float = SPARSE_LIMIT, markers: bool = True) -> DataFrame:
    """Missing count and share of every column, and whether it is sparse enough to drop (more than ``limit``)."""
    counts = missing_counts(raw, markers=markers)
    share = F.lit(Decimal(str(limit))).cast("decimal(20,10)")
    return counts.select("column_name", "missing",
                         F.try_divide(F.col("missing").cast("double"), F.col("total")).alias("null_fraction"),
                         (F.col("missing") > share * F.col("total")).alias("dropped"))


def sparse_columns(raw: DataFrame, limit: float = SPARSE_LIMIT, markers: bool = True) -> list[str]:
    return [r["column_name"] for r in drop_sparse_columns(raw, limit, markers).where("dropped").collect()]


def _missing_sql(c: str, text: bool) -> str:
    return f"({c} IS NULL OR {c} IN ({_markers_sql()}))" if text else f"({c} IS NULL)"


DROP_SPARSE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing_sql(c, txt)}) AS missing, "
    f"count(*) FILTER (WHERE {_missing_sql(c, txt)})::DOUBLE / count(*) AS null_fraction, "
    f"count(*) FILTER (WHERE {_missing_sql(c, txt)}) > 0.75 * count(*) AS dropped FROM listing_snapshots"
    for c, txt in [("id", False), ("file_name", True), ("loaded_at", False), ("last_scraped", True), ("name", True),
                   ("host_id", False)] + [(c, True) for c in ANALYSIS_COLUMNS[1:]] + [("square_feet", True)])


def drop_incomplete_rows(raw: DataFrame, year: int = 2019, columns: list[str] = ANALYSIS_COLUMNS) -> DataFrame:
    """Rows of the year's monthly files with every analysis column present (markers count as missing)."""
    rows = with_period(raw, year)
    text = {f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"}
    complete = F.lit(True)
    for c in columns:
        complete = complete & ~is_missing(F.col(c), c in text)
    return rows.where(complete).select("id", "file_name", "loaded_at", *columns)


def _file_rule_sql(year: int = 2019) -> str:
    months = ", ".join(f"'{m}'" for m in ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov",
                                          "dez"])
    return (f"file_name LIKE '%.csv' AND lower(substr(file_name, 1, 3)) IN ({months}) "
            f"AND substr(file_name, length(file_name) - 7, 4) = '{year}'")


DROP_INCOMPLETE_ROWS_SQL = (
    f"SELECT id, file_name, loaded_at, {', '.join(ANALYSIS_COLUMNS)} FROM listing_snapshots WHERE {_file_rule_sql()} AND "
    + " AND ".join(f"NOT {_missing_sql(c, c != 'host_id')}" for c in ANALYSIS_COLUMNS))


def fold_rare_categories(raw: DataFrame, rules=RARE_RULES) -> DataFrame:
    """Relabel rare property types, bed types and cancellation policies; counts are over all rows."""
    out = raw.select("id", "file_name", "loaded_at", *[c for c, _, _ in rules])
    for column, share, label in rules:
        out = fold_rare(out, column, share, label)
    return out.select("id", "file_name", "loaded_at", *[c for c, _, _ in rules])


def _fold_sql(c: str, share: float, label: str) -> str:
    return (f"CASE WHEN {c} IS NOT NULL AND (SELECT count(*) FROM listing_snapshots x WHERE x.{c} = s.{c}) "
            f"< {share} * (SELECT count(*) FROM listing_snapshots) THEN '{label}' ELSE {c} END AS {c}")


FOLD_RARE_CATEGORIES_SQL = ("SELECT id, file_name, loaded_at, " + ", ".join(_fold_sql(*r) for r in RARE_RULES)
                            + " FROM listing_snapshots s")


def remove_outliers(df: DataFrame, column: str, k: float = 1.5):
    """Rows within the column's IQR fences (bounds included; nulls go), the fences and the rows removed."""
    fences, rows = fit_fences(df, column, k)
    kept = df.where(within(F.col(column), fences.lower, fences.upper))
    return kept, fences, rows


def remove_outliers_in_order(df: DataFrame, columns: list[str] = OUTLIER_ORDER, k: float = 1.5):
    """Apply ``remove_outliers`` column after column, refitting on the survivors each time.

    Returns the surviving rows and a report with each step's fences and the
    rows it removed.  Each fit is one aggregate over the rows that survived
    the literal filters of the earlier steps.
    """
    report = []
    current = df
    previous_rows = None
    for column in columns:
        current_next, fences, rows = remove_outliers(current, column, k)
        if report:
            report[-1]["removed"] = previous_rows - rows
        report.append({"column": column, "n": fences.n, "q1": fences.q1, "q3": fences.q3, "lower": fences.lower,
                       "upper": fences.upper, "rows_before": rows})
        previous_rows = rows
        current = current_next
    if report:
        report[-1]["removed"] = previous_rows - current.count()
    return current, report


def outlier_steps(spark: SparkSession, report: list[dict]) -> DataFrame:
    """The report of ``remove_outliers_in_order`` as a table, one row for each step."""
    names = {"n": int, "q1": float, "q3": float, "lower": float, "upper": float, "rows_before": int, "removed": int}
    rows = [(i + 1, step["column"], *(None if step[k] is None else kind(step[k]) for k, kind in names.items())) for i, step in enumerate(report)]
    return spark.createDataFrame(rows, "step int, column_name string, n long, q1 double, q3 double, lower double, upper double, rows_before long, removed long")


def remove_outliers_in_order_sql(columns: list[str] = OUTLIER_ORDER, table: str = "listing_months") -> str:
    steps, source = [], table
    for i, c in enumerate(columns):
        steps.append(f"f{i} AS (SELECT quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.75) AS q3 "
                     f"FROM {source}), s{i} AS (SELECT {source}.* FROM {source}, f{i} "
                     f"WHERE {c}::DOUBLE BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))")
        source = f"s{i}"
    return "WITH " + ", ".join(steps) + f" SELECT * FROM {source}"


REMOVE_OUTLIERS_IN_ORDER_SQL = remove_outliers_in_order_sql()


def trim_percentiles(df: DataFrame, column: str = "price", lo: float = 0.05, hi: float = 0.95) -> DataFrame:
    """Rows whose value lies within the lo..hi interpolated quantiles (inclusive); nulls go."""
    q = df.agg(quantiles(F.col(column), [lo, hi]).alias("q")).first()["q"] or [None, None]
    return df.where(within(F.col(column), q[0], q[1]))


TRIM_PRICE_PERCENTILES_SQL = """
SELECT m.* FROM listing_months m,
  (SELECT quantile_cont(price::DOUBLE, 0.05) AS lo, quantile_cont(price::DOUBLE, 0.95) AS hi FROM listing_months) b
WHERE m.price::DOUBLE BETWEEN b.lo AND b.hi"""


def sample_listing_rows(silver: DataFrame, n: int = 90_000, seed: int = 0) -> DataFrame:
    """A seeded sample of exactly min(n, rows) silver rows without replacement."""
    return sample_rows(silver, n, seed, "row_id")


def latest_delivery(df: DataFrame, key: list[str], order: list[str] = ("loaded_at", "last_scraped")) -> DataFrame:
    """One row per key: the latest delivery (greatest ``order``); remaining ties go to the greatest values of the
    other columns in table order (nulls lowest), so reruns pick the same row (exact repeats are identical)."""
    rest = [c for c in df.columns if c not in key and c not in order]
    # the order takes in every other column, so its greatest value is the row itself
    return df.groupBy(*key).agg(F.max(F.struct(*order, *rest)).alias("_latest")).select(*key, "_latest.*").select(*df.columns)


def clean_listings_to_silver(raw: DataFrame, year: int = 2019, sparse_limit: float = SPARSE_LIMIT,
                             rare_rules=RARE_RULES, outlier_columns: list[str] = OUTLIER_ORDER, k: float = 1.5,
                             latest_only: bool = True, sample: int | None = None, seed: int = 0) -> DataFrame:
    """The silver table: typed, complete, outlier-free listing-months of the year, with a dense ``row_id``.

    ``latest_only`` keeps the latest delivery of each listing in each month
    (re-deliveries replace earlier ones, exact repeats collapse).  ``sample``
    draws a seeded fixed-size sample at the end.
    """
    rows = with_period(raw, year)
    if latest_only:
        rows = latest_delivery(rows, ["id", "ano", "mes"])
    kept = ["id", "file_name", "loaded_at"] + ANALYSIS_COLUMNS + ["ano", "mes"]
    text = {f.name for f in rows.schema.fields if f.dataType.simpleString() == "string"} & set(ANALYSIS_COLUMNS)
    # The pick above is a wide struct aggregate; writing it once serves the statistics below and keeps the optimizer from
    # re-deriving constraints through every unpacked field.  Missing markers become nulls, which are quick to count and to filter.
    rows = materialize(rows.select(*[null_if_missing(c).alias(c) if c in text else c for c in kept]), "listings-latest")
    sparse = [c for c in sparse_columns(rows, sparse_limit, markers=False) if c in ANALYSIS_COLUMNS]
    # A missing text has no typed value, so only rows that may stay are parsed.  Text that does not parse shows afterwards;
    # the typed rows are written before that filter, which would parse everything twice.
    whole = rows.na.drop("any", subset=[c for c in ANALYSIS_COLUMNS if c not in sparse])
    parsed = materialize(parse_listing_fields(whole, carry=("ano", "mes")), "listings-typed")
    analysis = [c for c in parsed.columns if c not in sparse and c not in ("maximum_nights",)]
    complete = parsed.na.drop("any", subset=[c for c in parsed.columns if c not in sparse]).select(*analysis)
    # Fences and category counts take many passes; over these rows each one reads its own few columns only.
    complete = materialize(complete, "listings-complete")
    survivors, _ = remove_outliers_in_order(complete, outlier_columns, k)
    for column, share, label in rare_rules:
        survivors = fold_rare(survivors, column, share, label)
    numbered = dense_number(survivors, ["ano", "mes", "id", "loaded_at", "file_name"], "row_id")
    silver = numbered.select(*[c for c in SILVER_COLUMNS if c in numbered.columns])
    if sample is not None:
        silver = sample_rows(silver, sample, seed, "row_id")
    return silver
