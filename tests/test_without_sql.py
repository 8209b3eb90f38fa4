"""Jobs whose result SQL cannot state, checked against plain Python, pandas and NumPy, exact round trips
or their stated error bounds."""

from __future__ import annotations

import math
import os
import re

import numpy as np

from staylens.plans import cleaning, statistics
from staylens.sources.tables import Tables

MARKERS = {"", "N/A", "n/a", "NA", "NaN", "nan", "null", "NULL", "None"}


def _text(v):
    return None if v is None or v in MARKERS else v


def _title(v):
    if v is None:
        return None
    v = re.sub(r"^\s+|\s+$", "", v)
    return "".join(p[:1].upper() + p[1:].lower() if p[:1].isalpha() else p
                   for p in re.findall(r"[^\W\d_]+|[\W\d_]+", v))


def _int(v):
    try:
        d = float(v)
    except (TypeError, ValueError):
        return None
    return int(d) if math.isfinite(d) and d == math.floor(d) and abs(d) < 2 ** 31 else None


def test_parse_listing_fields_matches_python(spark, data_root):
    raw = Tables(spark, os.path.join(data_root, "sf0.001")).listing_snapshots
    got = {(r.id, r.file_name, r.loaded_at): r for r in cleaning.parse_listing_fields(raw).collect()}
    for r in raw.collect():
        g = got[(r.id, r.file_name, r.loaded_at)]
        assert g.host_name == _title(_text(r.host_name)), (r.host_name, g.host_name)
        assert g.accommodates == _int(_text(r.accommodates))
        assert g.host_listings_count == _int(_text(r.host_listings_count))
        flag = _text(r.host_is_superhost)
        assert g.host_is_superhost == {"t": True, "f": False}.get(flag)
        amen = _text(r.amenities)
        assert g.n_amenities == (None if amen is None else amen.count(",") + 1)
        price = _text(r.price)
        if price is not None and re.fullmatch(r"\$?[\d,]+(\.\d+)?", price):
            assert float(g.price) == float(price.replace("$", "").replace(",", ""))


def test_correlations_match_pandas(spark, sf_dir):
    silver = Tables(spark, sf_dir).listing_months
    got = {(r.col_a, r.col_b): r.r for r in statistics.correlation_matrix(silver).collect()}
    pdf = silver.drop("row_id").toPandas()
    numeric = [c for c in pdf.columns if c in {a for a, _ in got}]
    want = pdf[numeric].astype(float).corr()
    for a in numeric:
        for b in numeric:
            w = want.loc[a, b]
            if pdf[a].nunique() < 2 or pdf[b].nunique() < 2:
                assert got[(a, b)] is None
            else:
                assert abs(got[(a, b)] - w) < 1e-9, (a, b, got[(a, b)], w)
    ranked = statistics.price_correlations(silver).collect()
    assert ranked[0].column_name == "price" and ranked[0].rank == 1


def test_price_model_matches_least_squares(spark, sf_dir):
    silver = Tables(spark, sf_dir).listing_months
    got = {r.term: r.coefficient for r in statistics.price_model_fit(silver).collect()}
    pdf = silver.select("price", *statistics.MODEL_FEATURES).toPandas().dropna().astype(float)
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c] for c in statistics.MODEL_FEATURES])
    beta, *_ = np.linalg.lstsq(x, pdf["price"].to_numpy(), rcond=None)
    assert abs(got["intercept"] - beta[0]) < 1e-6 * max(1, abs(beta[0]))
    for c, b in zip(statistics.MODEL_FEATURES, beta[1:]):
        assert abs(got[c] - b) < 1e-6 * max(1, abs(b))
    resid = pdf["price"] - x @ beta
    r2 = 1 - (resid ** 2).sum() / ((pdf["price"] - pdf["price"].mean()) ** 2).sum()
    assert abs(got["r2"] - r2) < 1e-9


def test_approximations_stay_within_their_bounds(spark, sf_dir):
    silver = Tables(spark, sf_dir).listing_months
    pdf = silver.select("room_type", "price", "host_id", "ano", "mes").toPandas()
    for r in statistics.approx_price_quantiles(silver).collect():
        prices = np.sort(pdf.loc[pdf.room_type == r.room_type, "price"].astype(float).to_numpy())
        n = len(prices)
        assert r.n == n
        got = [r.p10, r.p25, r.p50, r.p75, r.p90]
        assert got == sorted(got)
        for q, v in zip([0.1, 0.25, 0.5, 0.75, 0.9], got):
            lo = np.searchsorted(prices, v, "left")
            hi = np.searchsorted(prices, v, "right")
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1
    exact = pdf.groupby(["ano", "mes"]).host_id.nunique()
    for r in statistics.approx_distinct_hosts_by_month(silver).collect():
        e = exact[(r.ano, r.mes)]
        assert r.distinct_hosts == e if e < 100 else abs(r.distinct_hosts - e) <= 0.05 * e


def test_silver_pipeline_output_is_complete_and_typed(spark, data_root):
    raw = Tables(spark, os.path.join(data_root, "sf0.001")).listing_snapshots
    silver = cleaning.clean_listings_to_silver(raw)
    pdf = silver.toPandas()
    assert len(pdf) > 0 and not pdf.isna().any().any()
    assert pdf.row_id.is_unique and sorted(pdf.row_id) == list(range(1, len(pdf) + 1))
    stored = Tables(spark, os.path.join(data_root, "sf0.001")).listing_months
    assert silver.dtypes == stored.dtypes
    assert set(pdf.ano) == {2019} and set(pdf.mes) <= set(range(1, 13))


def test_normalized_histogram_and_chosen_columns(spark, data_root):
    from staylens.plans import profiling
    silver = Tables(spark, os.path.join(data_root, "sf0.001")).listing_months
    prices = silver.select("price").toPandas().price.astype(float).to_numpy()
    got = statistics.normalized_price_histogram(silver).toPandas()
    q1, q3 = np.quantile(prices, [0.25, 0.75])
    bins = min(50, int(np.ceil(np.ptp(prices) / (2 * (q3 - q1) / len(prices) ** (1 / 3)))))
    assert len(got) == bins and np.isclose((got.density * (got.upper - got.lower)).sum(), 1)
    assert profiling.numeric_columns(silver, only="review_scores") == [c for c in silver.columns if "review_scores" in c]
    pairs = statistics.correlation_matrix(silver, only=["price", "beds", "absent"]).collect()
    assert {(r.col_a, r.col_b) for r in pairs} == {(a, b) for a in ("price", "beds") for b in ("price", "beds")}


def test_outlier_steps_account_for_every_removed_row(spark, data_root):
    silver = Tables(spark, os.path.join(data_root, "sf0.001")).listing_months
    rows, report = cleaning.remove_outliers_in_order(silver)
    steps = cleaning.outlier_steps(spark, report).orderBy("step").collect()
    assert [s.column_name for s in steps] == cleaning.OUTLIER_ORDER
    assert sum(s.removed for s in steps) == silver.count() - rows.count() and all(s.lower <= s.upper for s in steps)
