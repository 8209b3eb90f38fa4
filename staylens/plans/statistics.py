"""Distribution statistics of the silver table: fences, box plots, histogram, kernel density, correlations,
approximate quantiles and distinct counts, and a linear price model.

Only fitted statistics (a handful of numbers per column) reach the driver;
everything proportional to the data stays in aggregates that combine
map-side.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.quantiles import column_quantiles, quantiles
from staylens.plans.profiling import SILVER_NUMERIC, numeric_columns

OUTLIER_COLUMNS = ["price", "accommodates", "bathrooms", "extra_people"]


def iqr_fences(silver: DataFrame, k: float = 1.5, exclude: tuple[str, ...] = ("row_id", "ano", "mes")) -> DataFrame:
    """Quartiles and k x IQR fences of every numeric column (one aggregate for all columns)."""
    cols = numeric_columns(silver, exclude)
    q = column_quantiles(silver, cols, [0.25, 0.75])
    wide = silver.agg(*[F.struct(F.count(c).alias("n"),
                                 F.array(*[F.lit(x).cast("double") for x in q[c]]).alias("q")).alias(c) for c in cols])
    long = wide.unpivot([], cols, "column_name", "s")
    q1, q3 = F.col("s.q")[0], F.col("s.q")[1]
    iqr = q3 - q1
    return long.select("column_name", F.col("s.n").alias("n"), q1.alias("q1"), q3.alias("q3"), iqr.alias("iqr"),
                       (q1 - F.lit(k) * iqr).alias("lower"), (q3 + F.lit(k) * iqr).alias("upper"))


IQR_FENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, quantile_cont({c}::DOUBLE, 0.25) AS q1,
        quantile_cont({c}::DOUBLE, 0.75) AS q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower,
        q3 + 1.5 * (q3 - q1) AS upper FROM listing_months"""
    for c in SILVER_NUMERIC if c not in ("ano", "mes"))


def box_stats(silver: DataFrame, columns: list[str] = OUTLIER_COLUMNS, k: float = 1.5) -> DataFrame:
    """Quartiles, fences, whiskers (extreme values inside the fences) and outlier counts per column.

    The quartiles are one aggregate; the fences are applied as literals in a
    second aggregate.
    """
    q = column_quantiles(silver, columns, [0.25, 0.5, 0.75])
    parts = []
    for c in columns:
        q1, med, q3 = q[c]
        if q1 is None:
            lower = upper = iqr = None
        else:
            iqr = q3 - q1
            lower, upper = q1 - k * iqr, q3 + k * iqr
        v = F.col(c).cast("double")
        lo, hi = F.lit(lower).cast("double"), F.lit(upper).cast("double")
        parts.append(F.struct(F.lit(q1).cast("double").alias("q1"), F.lit(med).cast("double").alias("median"),
                              F.lit(q3).cast("double").alias("q3"), F.lit(iqr).cast("double").alias("iqr"),
                              lo.alias("lower_fence"), hi.alias("upper_fence"),
                              F.min(F.when(v >= lo, v)).alias("whisker_low"),
                              F.max(F.when(v <= hi, v)).alias("whisker_high"),
                              F.count_if((v < lo) | (v > hi)).alias("outliers")).alias(c))
    wide = silver.agg(*parts)
    return wide.unpivot([], columns, "column_name", "s").select("column_name", "s.*")


BOX_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, q1, median, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence,
        (SELECT min({c}::DOUBLE) FROM listing_months WHERE {c}::DOUBLE >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
        (SELECT max({c}::DOUBLE) FROM listing_months WHERE {c}::DOUBLE <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
        (SELECT count(*) FROM listing_months WHERE {c}::DOUBLE < q1 - 1.5 * (q3 - q1)
                                              OR {c}::DOUBLE > q3 + 1.5 * (q3 - q1)) AS outliers
        FROM (SELECT quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.5) AS median,
                     quantile_cont({c}::DOUBLE, 0.75) AS q3 FROM listing_months)"""
    for c in OUTLIER_COLUMNS)


def price_histogram(silver: DataFrame, bins: int = 50, column: str = "price") -> DataFrame:
    """Equal-width bins from the minimum to the maximum price, the maximum in the last bin, empty bins kept.

    Bin numbers are computed exactly on the decimal values.  The empty bins
    come from exploding 1..bins on the one-row extremes, and the counts (at
    most ``bins`` rows) are joined to them.
    """
    v = F.col(column).cast("decimal(38,10)")
    ext = silver.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    if ext["lo"] is None:
        return silver.sparkSession.createDataFrame([], "bin int, lower double, upper double, count long")
    lo, hi = Decimal(ext["lo"]), Decimal(ext["hi"])
    if lo == hi:
        lo, hi = lo - Decimal("0.5"), hi + Decimal("0.5")
    lo_c, width = F.lit(lo).cast("decimal(38,10)"), F.lit(hi - lo).cast("decimal(38,10)")
    # Integral division is exact on decimals, so a value on a bin edge is never pushed across it.
    bin_of = F.expr(f"least({bins}, CAST((CAST(`{column}` AS DECIMAL(24,6)) - CAST('{lo}' AS DECIMAL(24,6))) * {bins} "
                    f"div CAST('{hi - lo}' AS DECIMAL(24,6)) AS INT) + 1)")
    counts = (silver.where(F.col(column).isNotNull()).groupBy(bin_of.alias("bin"))
              .agg(F.count(F.lit(1)).alias("count")))
    edges = (silver.agg(F.count(F.lit(1)).alias("_n"))
             .select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")))
    lower = (lo_c + (F.col("bin") - 1) * width / F.lit(bins)).cast("double")
    upper = (lo_c + F.col("bin") * width / F.lit(bins)).cast("double")
    return (edges.join(F.broadcast(counts), "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"), lower.alias("lower"), upper.alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
            .orderBy("bin"))


PRICE_HISTOGRAM_SQL = """
WITH e AS (SELECT CASE WHEN min(price) = max(price) THEN min(price) - 0.5 ELSE min(price) END AS lo,
                  CASE WHEN min(price) = max(price) THEN max(price) + 0.5 ELSE max(price) END AS hi
           FROM listing_months),
b AS (SELECT least(50, (CAST(round((price - lo) * 100) AS BIGINT) * 50) // CAST(round((hi - lo) * 100) AS BIGINT) + 1)
             AS bin
      FROM listing_months, e WHERE price IS NOT NULL)
SELECT g.bin::INT AS bin, (e.lo + (g.bin - 1) * (e.hi - e.lo) / 50)::DOUBLE AS lower,
       (e.lo + g.bin * (e.hi - e.lo) / 50)::DOUBLE AS upper, count(b.bin) AS count
FROM e, range(1, 51) g(bin) LEFT JOIN b ON b.bin = g.bin
WHERE e.lo IS NOT NULL
GROUP BY g.bin, e.lo, e.hi ORDER BY g.bin"""


def normalized_price_histogram(silver: DataFrame, max_bins: int = 50, column: str = "price") -> DataFrame:
    """A histogram whose bars have a total area of 1: ``bin``, ``lower``, ``upper``, ``count`` and ``density``.

    The bin width follows the Freedman-Diaconis rule, twice the interquartile range over the cube root of the number
    of values, with at most ``max_bins`` bins; without an interquartile range there are ``max_bins``."""
    v = F.col(column).cast("double")
    n, low, high = silver.agg(F.count(v), F.min(v), F.max(v)).first()
    q1, q3 = column_quantiles(silver, [column], [0.25, 0.75])[column] if n else (0.0, 0.0)
    width = 2 * (q3 - q1) / max(n, 1) ** (1 / 3)
    bins = max(1, min(max_bins, int(np.ceil((high - low) / width)))) if width else max_bins
    bars = price_histogram(silver, bins, column)
    return bars.withColumn("density", F.col("count") / (F.lit(max(n, 1)) * (F.col("upper") - F.col("lower"))))


def price_density(silver: DataFrame, points: int = 200, column: str = "price") -> DataFrame:
    """Gaussian kernel density of prices on an even grid, bandwidth by Scott's rule (s * n^(-1/5)).

    Each distinct price carries its count and contributes to every grid point
    through an exploded array, summed per point; the work is (distinct prices)
    x (points) and the partial sums combine map-side.
    """
    v = F.col(column).cast("double")
    s = silver.agg(F.count(v).alias("n"), F.stddev_samp(v).alias("s"), F.min(v).alias("lo"),
                   F.max(v).alias("hi")).first()
    n, sd = s["n"], s["s"]
    empty = silver.sparkSession.createDataFrame([], "point int, x double, density double")
    if n is None or n < 2 or not sd:
        return empty
    h = sd * n ** (-0.2)
    lo, hi = s["lo"], s["hi"]
    step = (hi - lo) / (points - 1)
    counts = silver.where(v.isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("w"))
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    contrib = counts.select(F.posexplode(F.transform(
        grid, lambda i: F.col("w") * F.exp(-0.5 * F.pow((F.lit(lo) + i * F.lit(step) - F.col("v")) / F.lit(h), 2))))
        .alias("point", "c"))
    norm = 1.0 / (n * h * np.sqrt(2 * np.pi))
    return (contrib.groupBy("point").agg(F.sum("c").alias("c"))
            .select(F.col("point").cast("int").alias("point"), (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"),
                    (F.col("c") * F.lit(norm)).alias("density"))
            .orderBy("point"))


PRICE_DENSITY_SQL = """
WITH s AS (SELECT count(price) AS n, stddev_samp(price::DOUBLE) AS sd, min(price::DOUBLE) AS lo,
                  max(price::DOUBLE) AS hi FROM listing_months),
p AS (SELECT s.*, sd * pow(n, -0.2) AS h, (hi - lo) / 199 AS step FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT i AS point, lo + i * step AS x, h, n FROM p, range(0, 200) r(i))
SELECT g.point::INT AS point, g.x,
       sum(exp(-0.5 * pow((g.x - m.price::DOUBLE) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g, listing_months m WHERE m.price IS NOT NULL
GROUP BY g.point, g.x, g.n, g.h ORDER BY g.point"""


def _pairs(cols: list[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(cols) for b in cols[i:]]


def _pair_sums(silver: DataFrame, cols: list[str], centres: list[float]) -> dict[tuple[str, str], tuple]:
    """Sums for every ordered pair (a, b) in one pass: rows with both values, and over these rows the sum, sum of squares,
    least and greatest value of a, and the sum of products.  Values are taken relative to ``centres``."""
    names = ("n", "total", "squares", "products", "least", "most")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(cols)
        sums, least, most = np.zeros((4, k, k)), np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for batch in batches:
            if not batch.num_rows:
                continue
            there = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns])
            x = np.column_stack([c.fill_null(0.0).to_numpy(zero_copy_only=False) for c in batch.columns]) - centres
            x[~there] = 0.0
            flags = there.astype(float)
            sums += flags.T @ flags, x.T @ flags, (x * x).T @ flags, x.T @ x
            for j in range(k):
                both = there & there[:, [j]]
                least[:, j] = np.minimum(least[:, j], np.where(both, x, np.inf).min(axis=0))
                most[:, j] = np.maximum(most[:, j], np.where(both, x, -np.inf).max(axis=0))
        a, b = np.indices((k, k))
        values = dict(zip(names, (m.ravel() for m in (*sums, least, most))))
        yield pa.record_batch({"a": a.ravel(), "b": b.ravel(), **values})

    parts = silver.select(*[F.col(c).cast("double").alias(c) for c in cols]).mapInArrow(
        add_up, "a long, b long, " + ", ".join(f"{n} double" for n in names))
    merge = {"least": F.min, "most": F.max}
    found = parts.groupBy("a", "b").agg(*[merge.get(n, F.sum)(n).alias(n) for n in names]).collect()
    return {(cols[r["a"]], cols[r["b"]]): tuple(r[n] for n in names) for r in found}


def _pair_r(silver: DataFrame, cols: list[str], pairs: list[tuple[str, str]]) -> dict[tuple[str, str], float | None]:
    """Pearson r for each pair over the rows where both are present; null for fewer than two rows or a constant side.

    One aggregate finds the columns' means, and one more pass adds up every pair's products of distances from them,
    with or without nulls.  Only sums leave the executors, one row for each pair of columns.
    """
    means = silver.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first() if cols else {}
    sums = _pair_sums(silver, cols, [means[c] or 0.0 for c in cols]) if cols else {}

    def r(a: str, b: str) -> float | None:
        if (a, b) not in sums:
            return None
        (n, total_a, squares_a, products, *range_a), (_, total_b, squares_b, _, *range_b) = sums[a, b], sums[b, a]
        if n < 2 or range_a[0] == range_a[1] or range_b[0] == range_b[1]:
            return None
        if a == b:
            return 1.0
        spread = (squares_a - total_a ** 2 / n) * (squares_b - total_b ** 2 / n)
        value = (products - total_a * total_b / n) / spread ** 0.5 if spread > 0 else math.nan
        return None if math.isnan(value) else max(-1.0, min(1.0, value))

    return {(a, b): r(a, b) for a, b in pairs}


def correlation_matrix(silver: DataFrame, exclude: tuple[str, ...] = ("row_id",), only: str | list[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns (diagonal included), over rows where both are present.

    r is null for fewer than two rows or a constant column; the diagonal is
    exactly 1 otherwise, and r(a, b) = r(b, a) by construction.  ``only``
    narrows the columns (see ``numeric_columns``).
    """
    cols = numeric_columns(silver, exclude, only)
    r = _pair_r(silver, cols, _pairs(cols))
    rows = [(a, b, v) for (a, b), v in r.items()] + [(b, a, v) for (a, b), v in r.items() if a != b]
    return silver.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def price_correlations(silver: DataFrame, target: str = "price", exclude: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """Correlation of each numeric column with price, ranked from strongest positive (nulls last, then by name)."""
    cols = numeric_columns(silver, exclude)
    key = {c: (c, target) if c != target else (c, c) for c in cols}
    r = _pair_r(silver, cols, list(key.values()))
    ranked = sorted(((c, r[key[c]]) for c in cols), key=lambda x: (x[1] is None, -(x[1] or 0.0), x[0]))
    return silver.sparkSession.createDataFrame([(c, v, i + 1) for i, (c, v) in enumerate(ranked)],
                                               "column_name string, r double, rank int")


def approx_price_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Price deciles and quartiles per room type in one pass, each within 1/accuracy of its target rank.

    ``percentile_approx`` keeps a mergeable summary per group whose size
    depends on the accuracy, not on the data; 10,000 keeps the rank error at
    0.01 %, well inside the 1 % asked of the report.
    """
    probs = [0.10, 0.25, 0.50, 0.75, 0.90]
    q = F.percentile_approx(F.col("price").cast("double"), probs, accuracy)
    names = ["p10", "p25", "p50", "p75", "p90"]
    return (silver.where(F.col("room_type").isNotNull()).groupBy("room_type")
            .agg(F.count("price").alias("n"), q.alias("q"))
            .select("room_type", "n", *[F.col("q")[i].alias(nm) for i, nm in enumerate(names)]))


def approx_distinct_hosts_by_month(silver: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Rows and an estimate of distinct active hosts per month from a theta sketch.

    The sketch is exact while a month has fewer than 2^lg_entries hosts and
    keeps a relative standard error near 1/sqrt(2^lg_entries) (0.8 % at 14)
    beyond; sketches merge map-side, so a month's hosts never meet in one
    place.
    """
    return (silver.groupBy("ano", "mes")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.theta_sketch_estimate(F.theta_sketch_agg(F.col("host_id"), F.lit(lg_entries))).alias("distinct_hosts"))
            .select("ano", "mes", "rows", F.col("distinct_hosts").cast("long").alias("distinct_hosts"))
            .orderBy("ano", "mes"))


MODEL_FEATURES = ["accommodates", "bathrooms", "bedrooms", "beds", "guests_included", "minimum_nights",
                  "number_of_reviews", "review_scores_rating", "n_amenities"]


def price_model_fit(silver: DataFrame, features: list[str] = MODEL_FEATURES, label: str = "price") -> DataFrame:
    """Ordinary least squares of price on listing features with an intercept, and its R².

    A first pass centres and scales the features, so that one huge value
    doesn't hide the others.  The cross-product matrix X'X and X'y are sums,
    so one aggregate over the data yields them; the (features+1)-square system is solved on the driver,
    and a second aggregate gives the residual and total sums of squares.  No
    rows are returned when the features are collinear.
    """
    spark = silver.sparkSession
    cols = [F.lit(1.0)] + [F.col(c).cast("double") for c in features]
    y = F.col(label).cast("double")
    present = y.isNotNull()
    for c in features:
        present = present & F.col(c).isNotNull()
    data = silver.where(present)
    k = len(cols)
    moments = data.agg(*[f(c).alias(f"{n}{i}") for i, c in enumerate(cols) for n, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first()
    means = np.array([0.0] + [moments[f"mean{i}"] or 0.0 for i in range(1, k)])
    scales = np.array([1.0] + [moments[f"sd{i}"] or 1.0 for i in range(1, k)])
    cols = [(c - F.lit(float(m))) / F.lit(float(s)) for c, m, s in zip(cols, means, scales)]
    aggs = [F.sum(cols[i] * cols[j]).alias(f"x{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(cols[i] * y).alias(f"y{i}") for i in range(k)] + [F.count(F.lit(1)).alias("n"),
                                                                       F.avg(y).alias("ybar")]
    s = data.agg(*aggs).first()
    empty = spark.createDataFrame([], "term string, coefficient double")
    if not s["n"]:
        return empty
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = s[f"x{i}_{j}"]
    xty = np.array([s[f"y{i}"] for i in range(k)])
    if np.linalg.matrix_rank(xtx / s["n"], tol=1e-9) < k:  # mean products of scaled features, so the same limit fits any size
        return empty
    beta = np.linalg.solve(xtx, xty)
    fitted = sum(cols[i] * F.lit(float(beta[i])) for i in range(k))
    ss = data.agg(F.sum(F.pow(y - fitted, 2)).alias("sse"), F.sum(F.pow(y - F.lit(s["ybar"]), 2)).alias("sst")).first()
    r2 = None if not ss["sst"] else 1.0 - ss["sse"] / ss["sst"]
    beta = beta / scales
    beta[0] -= (beta[1:] * means[1:]).sum()
    rows = [("intercept", float(beta[0]))] + [(c, float(b)) for c, b in zip(features, beta[1:])] + [("r2", r2)]
    return spark.createDataFrame(rows, "term string, coefficient double")
