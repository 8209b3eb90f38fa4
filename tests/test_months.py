"""Month loads by fixed rules, listing histories, running monthly totals and correlations on small rows and in every order of delivery."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staylens.plans import listing_history, statistics
from staylens.sources.tables import Tables
from staylens.streaming import listings as streaming


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.001")).listing_snapshots


def rows(df):
    return sorted(map(str, df.collect()))


def deliveries(spark, listed):
    """Raw rows from (id, month's file, day of delivery, minimum nights, price, reviews); everything else is missing."""
    rows = [(i, file, dt.datetime(2020, 1, day), nights, price, reviews) for i, file, day, nights, price, reviews in listed]
    found = spark.createDataFrame(rows, "id long, file_name string, loaded_at timestamp, minimum_nights string, price string, number_of_reviews string")
    from staylens.schemas import RAW_COLUMNS
    return found.withColumns({c: F.lit(None).cast("long" if c == "host_id" else "string") for c in RAW_COLUMNS if c not in found.columns})


LISTED = [(1, "jan2019.csv", 1, "2", "$10.00", "5"), (1, "fev2019.csv", 1, "2", "$20.00", "8"), (1, "fev2019.csv", 1, "2", "$20.00", "8"),
          (1, "abr2019.csv", 1, "3", "$30.00", "9"), (1, "mai2019.csv", 1, "2", "$30.00", "7"), (2, "mai2019.csv", 1, None, "$5.00", "1"),
          (1, "abr2019.csv", 9, "2", "$1,000.00", "10")]  # the last one comes late and corrects April


def test_late_deliveries_correct_past_versions(spark):
    def versions(months):
        return sorted((r.id, r.version, r.first_mes, r.last_mes, r.months, r.is_current, r.minimum_nights) for r in listing_history.listing_history(months).collect())

    on_time = listing_history.monthly_terms(deliveries(spark, LISTED[:-1]))
    assert versions(on_time) == [(1, 1, 1, 2, 2, False, 2), (1, 2, 4, 4, 1, False, 3), (1, 3, 5, 5, 1, True, 2), (2, 1, 5, 5, 1, True, None)]
    late = listing_history.add_deliveries(on_time, deliveries(spark, LISTED[-1:]))
    assert versions(late) == [(1, 1, 1, 5, 4, True, 2), (2, 1, 5, 5, 1, True, None)]
    assert rows(late) == rows(listing_history.monthly_terms(deliveries(spark, LISTED)))


def test_income_counts_reviews_gained(spark):
    found = listing_history.income_estimates(deliveries(spark, LISTED)).collect()
    # three stays of two nights in February, two of two nights in April; reviews fall in May; listing 2 has no minimum stay
    assert [tuple(r) for r in found] == [(1, 4, 5, 10, 3 * 2 * 20.0 + 2 * 2 * 1000.0)]


def test_every_batch_publishes_the_whole_monthly_table(spark, tmp_path):
    table = f"{tmp_path}/listing_snapshots.parquet"
    given = [(1, "jan2019.csv", "$10.00"), (1, "jan2019.csv", "$20.00"), (2, "jan2019.csv", "?"), (1, "fev2019.csv", "$7.00"), (3, "x.csv", "$1.00")]
    for part in (given[:1], given[1:3], given[3:]):
        spark.createDataFrame(part, "id long, file_name string, price string").coalesce(1).write.mode("append").parquet(table)
    run = (spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/progress")
    want = [(2019, 1, 3, 2, 2, 15.0), (2019, 2, 1, 1, 1, 7.0)]
    assert [tuple(r) for r in streaming.stream_monthly_kpis(*run, files_per_batch=1).collect()] == want
    published = spark.read.parquet(f"{tmp_path}/out").groupBy("epoch").agg(F.sum("rows").alias("n")).orderBy("epoch").collect()
    assert len(published) == 3 and published[-1].n == 4
    spark.createDataFrame([(1, "fev2019.csv", None)], "id long, file_name string, price string").write.mode("append").parquet(table)
    assert [tuple(r) for r in streaming.stream_monthly_kpis(*run).collect()] == [want[0], (2019, 2, 2, 1, 1, 7.0)]


def test_correlations_with_nulls_in_every_column_equal_pandas(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(400, 4)) @ rng.normal(size=(4, 4)) + [0, 50, -1e6, 3]
    data[rng.random(data.shape) < 0.2] = np.nan
    data[:, 3] = np.where(np.isnan(data[:, 0]), data[:, 3], 7.0)  # constant wherever the first column has a value
    frame = pd.DataFrame(data, columns=list("abcd"))
    listed = [[None if np.isnan(v) else float(v) for v in row] for row in data]
    found = statistics.correlation_matrix(spark.createDataFrame(listed, "a double, b double, c double, d double").repartition(7)).collect()
    want = frame.corr()
    assert len(found) == 16
    for r in found:
        if {r.col_a, r.col_b} == {"a", "d"}:
            assert r.r is None
        else:
            assert abs(r.r - want.loc[r.col_a, r.col_b]) < 1e-9
