"""Single months into silver, by rules that earlier months set, and what each cleaning step removes.

A full cleaning run fits its rules to all rows, so each new month would change what is already published.  Here the rules
(columns too sparse to count, outlier bounds, common categories) are fitted once, saved as a small table and applied to
the new month alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.missing import is_missing
from staylens.operators.quantiles import within
from staylens.plans.cleaning import OUTLIER_ORDER, RARE_RULES, _missing_sql, parse_listing_fields, remove_outliers_in_order, sparse_columns
from staylens.plans.ingest import _rule_sql
from staylens.schemas import ANALYSIS_COLUMNS, SILVER_COLUMNS
from staylens.session import materialize
from staylens.sources import sinks
from staylens.sources.snapshots import with_period
from staylens.sources.tables import columns_ddl

MONTH_COLUMNS = ["id", *SILVER_COLUMNS[1:]]


@dataclass(frozen=True)
class CleaningRules:
    """Columns that may be missing, bounds of each outlier column in order, and each category column's common values."""

    sparse: list[str]
    bounds: dict[str, tuple[float | None, float | None]]
    common: dict[str, list[str]]

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [("sparse", c, None, None, None) for c in self.sparse]
        rows += [("bounds", c, *ends, None) for c, ends in self.bounds.items()]
        rows += [("common", c, None, None, values) for c, values in self.common.items()]
        return spark.createDataFrame(rows, "rule string, column_name string, lower double, upper double, categories array<string>").coalesce(1)

    @staticmethod
    def read(table: DataFrame) -> CleaningRules:
        rows = table.collect()
        bounds = {r["column_name"]: (r["lower"], r["upper"]) for r in rows if r["rule"] == "bounds"}
        return CleaningRules([r["column_name"] for r in rows if r["rule"] == "sparse"], {c: bounds[c] for c in OUTLIER_ORDER},
                             {r["column_name"]: r["categories"] for r in rows if r["rule"] == "common"})


def _complete(rows: DataFrame, sparse: list[str]) -> Column:
    text = {name for name, kind in rows.dtypes if kind == "string"}
    complete = F.lit(True)
    for c in ANALYSIS_COLUMNS:
        if c not in sparse:
            complete = complete & ~is_missing(F.col(c), c in text)
    return complete


def fit_rules(rows: DataFrame) -> tuple[CleaningRules, list[dict]]:
    """The rules that ``rows`` (raw, with ``ano`` and ``mes``) set, and the outlier steps with the rows that each removed."""
    sparse = sparse_columns(rows.select(*ANALYSIS_COLUMNS))
    typed = parse_listing_fields(rows.where(_complete(rows, sparse)))
    typed = materialize(typed.select(*OUTLIER_ORDER, *(c for c, _, _ in RARE_RULES)), "rule-columns")
    kept, steps = remove_outliers_in_order(typed)
    left = steps[-1]["rows_before"] - steps[-1]["removed"]
    common = {}
    for column, share, _ in RARE_RULES:  # at most 1 / share values are common
        counts = kept.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
        common[column] = sorted(r[0] for r in counts.where(F.col("n") >= F.lit(Decimal(str(share)) * left)).collect())
    return CleaningRules(sparse, {s["column"]: (s["lower"], s["upper"]) for s in steps}, common), steps


def rules_before(bronze: DataFrame, month: int) -> CleaningRules:
    """The rules set by the months before ``month``, or by the month itself if cleaning leaves nothing of them."""
    rules, steps = fit_rules(bronze.where(F.col("mes") < month))
    if steps[-1]["rows_before"] == steps[-1]["removed"]:
        rules, _ = fit_rules(bronze.where(F.col("mes") == month))
    return rules


def judge(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    """Typed ``rows`` with rare categories relabelled, and in ``removed_by`` the first rule that a row fails, if any."""
    typed = parse_listing_fields(rows.withColumn("_complete", _complete(rows, rules.sparse)), carry=("ano", "mes", "_complete"))
    failed = F.when(~F.col("_complete"), "complete")
    for column, ends in rules.bounds.items():
        failed = failed.when(~F.coalesce(within(F.col(column), *ends), F.lit(False)), column)
    folded = {c: F.when(F.col(c).isNull() | F.col(c).isin(rules.common[c]), F.col(c)).otherwise(label) for c, _, label in RARE_RULES}
    return typed.withColumn("removed_by", failed).withColumns(folded).select(*MONTH_COLUMNS, "removed_by")


def load_month(spark: SparkSession, raw: DataFrame, database: str, root: str, year: int = 2019, month: int | None = None,
               rules: CleaningRules | None = None) -> DataFrame:
    """Clean one month, by default the latest, and put it in place of that month in ``database.listing_months``.

    Other months stay as they are, and loading a month again changes nothing.  ``rules`` are those of an earlier load
    (``CleaningRules.read`` of its ``cleaning_rules`` table); without them the months before set them.  The rules and the
    rows that each one removed are shown beside the table.  Returns the month's rows."""
    bronze = with_period(raw, year)
    month = month or bronze.agg(F.max("mes")).first()[0] or 1
    rules = rules or rules_before(bronze, month)
    judged = materialize(judge(bronze.where(F.col("mes") == month), rules), "judged-month")
    rows = judged.where("removed_by is null").drop("removed_by")
    removed = judged.where("removed_by is not null").groupBy("removed_by").agg(F.count("*").alias("rows_removed"))
    sinks.publish_layer(spark, database, root, {"cleaning_rules": rules.table(spark), "rows_removed": removed}, reset=False)
    table = f"{database}.listing_months"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl(rows)}) USING parquet PARTITIONED BY (ano, mes)")
    sinks.replace_partition(spark, table, rows, {"ano": year, "mes": month}, root)
    return spark.table(table).where((F.col("ano") == year) & (F.col("mes") == month)).select(*rows.columns)


def cleaning_loss_report(raw: DataFrame, year: int = 2019) -> DataFrame:
    """Rows before and after each cleaning step, from the monthly files to silver, with the outlier bounds used."""
    bronze = with_period(raw, year)
    _, steps = fit_rules(bronze)
    found = [("period", raw.count(), bronze.count(), None, None)]
    found.append(("complete", found[0][2], steps[0]["rows_before"], None, None))
    found += [(s["column"], s["rows_before"], s["rows_before"] - s["removed"], s["lower"], s["upper"]) for s in steps]
    rows = [(i, name, before, after, before - after, 100 * (before - after) / before if before else None, *ends)
            for i, (name, before, after, *ends) in enumerate(found, 1)]
    return raw.sparkSession.createDataFrame(rows, "step int, step_name string, rows_in long, rows_out long, removed long, removed_pct double, lower double, upper double")


def _steps_sql(where: str) -> str:
    """Common table expressions of the steps: ``period``, ``complete``, and for outlier column i its bounds ``f<i>`` and survivors ``s<i>``."""
    missing = {c: _missing_sql(c, c != "host_id") for c in ANALYSIS_COLUMNS}
    sparse = ", ".join(f"count(*) FILTER (WHERE {m}) > 0.75 * count(*) AS no_{c}" for c, m in missing.items())
    money = {c: f"TRY_CAST(replace(replace({c}, '$', ''), ',', '') AS DOUBLE)" for c in ("price", "extra_people")}
    typed = ", ".join(f"{money.get(c, f'TRY_CAST({c} AS DOUBLE)')} AS {c}" for c in OUTLIER_ORDER)
    steps = [f"period AS (SELECT * FROM listing_snapshots WHERE {where})", f"sparse AS (SELECT {sparse} FROM period)",
             f"complete AS (SELECT id, {', '.join(c for c, _, _ in RARE_RULES)}, {typed} FROM period, sparse WHERE "
             + " AND ".join(f"(no_{c} OR NOT {m})" for c, m in missing.items()) + ")"]
    source = "complete"
    for i, c in enumerate(OUTLIER_ORDER):
        steps.append(f"q{i} AS (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM {source}), "
                     f"f{i} AS (SELECT q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q{i}), "
                     f"s{i} AS (SELECT {source}.* FROM {source}, f{i} WHERE {c} BETWEEN lower AND upper)")
        source = f"s{i}"
    return ", ".join(steps)


def _loss_sql() -> str:
    tables = ["listing_snapshots", "period", "complete", *(f"s{i}" for i in range(len(OUTLIER_ORDER)))]
    rows = []
    for i, name in enumerate(["period", "complete", *OUTLIER_ORDER]):
        ends = f"(SELECT lower FROM f{i - 2}), (SELECT upper FROM f{i - 2})" if i > 1 else "NULL::DOUBLE, NULL::DOUBLE"
        rows.append(f"SELECT {i + 1}, '{name}', (SELECT count(*) FROM {tables[i]}), (SELECT count(*) FROM {tables[i + 1]}), {ends}")
    return (f"WITH {_steps_sql(_rule_sql())}, steps(step, step_name, rows_in, rows_out, lower, upper) AS ({' UNION ALL '.join(rows)}) "
            "SELECT step, step_name, rows_in, rows_out, rows_in - rows_out AS removed, "
            "CASE WHEN rows_in > 0 THEN 100 * (rows_in - rows_out) / rows_in END AS removed_pct, lower, upper FROM steps")


CLEANING_LOSS_REPORT_SQL = _loss_sql()
