"""Month loads, releases, repairs and nearest neighbours on small made-up rows and against brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.operators.nearest import _with_reach, nearest
from staylens.operators.numbering import rank_within
from staylens.operators.quantiles import column_quantiles
from staylens.plans import fact_repair, gold_model, gold_releases, raw_reports, statistics
from staylens.sources.tables import Tables
from staylens.streaming import listings as streaming


@pytest.fixture(scope="module")
def silver(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.001")).listing_months.where("mes >= 10")


def rows(df):
    return sorted(map(str, df.collect()))


def test_month_load_keeps_keys_and_a_rerun_adds_nothing(spark, silver, tmp_path):
    releases = gold_releases.GoldReleases(spark, str(tmp_path))
    assert releases.tables() is None
    releases.rebuild(silver.where("mes < 12"))
    before = releases.tables()
    assert releases.append_month(silver, 2019, 12) == 2
    after = releases.tables()
    for name, key in (("dim_hosts", "srk_host_id"), ("dim_locations", "srk_location_id"), ("dim_properties", "srk_property_id")):
        assert before.table(name).select(key).exceptAll(after.table(name).select(key)).isEmpty()
    assert before.fact_ocorrencias.exceptAll(after.fact_ocorrencias).isEmpty()
    # apart from keys, hosts and reviews are what a full build would state
    whole = gold_model.host_dimension(silver)
    assert rows(after.dim_hosts.drop("srk_host_id")) == rows(whole.drop("srk_host_id"))
    reviews = gold_model.review_dimension(silver).select("number_of_reviews", "review_scores_rating")
    assert rows(after.dim_reviews.select(*reviews.columns)) == rows(reviews)
    assert releases.append_month(silver, 2019, 12) == 2  # nothing new, so no new release


def test_releases_can_be_returned_to_and_survive_a_failed_build(spark, silver, tmp_path):
    releases = gold_releases.GoldReleases(spark, str(tmp_path))
    first = releases.rebuild(silver.where("mes = 10"))
    facts = rows(releases.tables().fact_ocorrencias)
    second = releases.rebuild(silver)
    assert (first, second, releases.current_release()) == (1, 2, 2)
    broken = releases.tables(second)
    columns, folders = broken.stored["dim_hosts"]
    broken.stored["dim_hosts"] = (columns, folders * 2)  # repeats every host key
    with pytest.raises(ValueError, match="duplicate_key"):
        releases.publish(broken)
    assert releases.current_release() == 2
    releases.return_to(1)
    assert releases.current_release() == 1 and rows(releases.tables().fact_ocorrencias) == facts
    assert releases.rebuild(silver.limit(0)) == 3 and releases.tables().fact_ocorrencias.isEmpty()
    with pytest.raises(ValueError):
        releases.return_to(9)


def test_repaired_and_quarantined_facts_add_up(tables):
    parts = fact_repair.repair_facts(tables)
    kept, gone = parts["fact_ocorrencias"], parts["fact_quarantine"]
    assert rows(kept.union(gone.drop("reason"))) == rows(tables.fact_ocorrencias)
    removed = {r.reason: r.rows_removed for r in parts["fact_repairs"].collect()}
    assert removed == {r: gone.where(F.col("reason") == r).count() for r in fact_repair.RULES} and removed["repeat"] > 0

    class Repaired(Tables):
        def table(self, name):
            return kept if name == "fact_ocorrencias" else tables.table(name)

    assert fact_repair.repair_facts(Repaired(tables.spark, ""))["fact_quarantine"].isEmpty()


def test_nearest_neighbours_equal_brute_force(spark):
    rng = random.Random(4)
    tower = [(-22.97 + rng.random() * 1e-5, -43.18) for _ in range(60)] + [(10.0, 10.0)] * 40
    scattered = [(rng.uniform(-90, 90), rng.choice([180, -180]) + rng.uniform(-1, 1)) for _ in range(80)]  # poles and date line
    places = tower + [(90.0, 0.0), (90.0, 50.0), (-90.0, 7.0)] + [(lat, (lon + 180) % 360 - 180) for lat, lon in scattered]
    points = [(i, rng.choice("ab") if i else "alone", lat, lon) for i, (lat, lon) in enumerate(places)]
    got = {}
    for r in nearest(spark.createDataFrame(points, "id long, kind string, latitude double, longitude double"), 5, ["kind"]).collect():
        got.setdefault(r.id, []).append((r.metres, r.other))

    def metres(a, b):
        x, y = (np.array([math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]) for lat, lon in (map(math.radians, p[2:]) for p in (a, b)))
        return int(math.floor(2 * 6_371_000 * math.asin(min(1, np.linalg.norm(x - y) / 2)) + 0.5))

    for p in points:
        assert sorted(got.get(p[0], [])) == sorted((metres(p, o), o[0]) for o in points if o[1] == p[1] and o[0] != p[0])[:5]


def test_neighbour_search_reaches_little_farther_than_the_answer(spark):
    rng = np.random.default_rng(5)
    places = np.vstack([rng.normal((3000, 3000), 5, (900, 2)), rng.uniform(0, 6000, (900, 2))])  # metres: a crowd in a wide plain
    points = spark.createDataFrame([(i, "a", float(y / 111_195), float(x / 111_195)) for i, (x, y) in enumerate(places)], "id long, kind string, latitude double, longitude double")
    farthest = {r.id: r.m for r in nearest(points, 3, ["kind"]).groupBy("id").agg(F.max("metres").alias("m")).collect()}
    apart = np.sqrt(((places[:, None] - places[None]) ** 2).sum(-1))
    assert all(abs(farthest[i] - np.sort(apart[i])[3]) <= 1 for i in range(len(places)))
    flat = points.selectExpr("id", "kind", "latitude * 111195 as x", "longitude * 111195 as y", "0D as z", "row_number() over (order by latitude, id) as n")
    line = {r.id: r.reach for r in _with_reach(flat, 3, ["kind"], ["x"]).collect()}
    along = np.abs(places[:, None, 1] - places[None, :, 1])
    for i in range(len(places)):  # in one dimension the points before and after hold the answer, save at the border of a block
        assert np.sort(along[i])[3] <= line[i] + 1e-6
    assert np.median([line[i] - np.sort(along[i])[3] for i in range(len(places))]) < 1.01


def test_quantiles_by_narrowing(spark):
    rng = np.random.default_rng(1)
    columns = {"even": rng.normal(size=3000), "few": rng.integers(0, 4, 3000) * 1.0, "wide": np.exp(rng.normal(size=3000) * 50)}
    df = spark.createDataFrame([tuple(map(float, r)) if i % 3 else (None, float(r[1]), None) for i, r in enumerate(zip(*columns.values()))], ", ".join(f"{c} double" for c in columns))
    probs = [0, 0.05, 0.25, 0.5, 1]
    for limits in ({}, {"accuracy": 50, "most_inside": 100}):
        got = column_quantiles(df, list(columns), probs, **limits)
        for c, v in columns.items():
            v = v if c == "few" else v[np.arange(3000) % 3 > 0]
            assert np.allclose(got[c], np.quantile(v, probs), rtol=1e-12)


def test_ranks_in_a_hot_group(spark):
    df = spark.range(5000).select(F.when(F.col("id") % 100 == 0, "rare").otherwise("hot").alias("g"), (-F.col("id")).alias("v"))
    got = rank_within(df, ["g"], ["v"], "rank")
    assert got.where("g = 'rare'").agg(F.max("rank")).first()[0] == 50
    assert got.where("g = 'hot' and rank = 1").first().v == -4999


def test_collinear_features_give_no_model(spark):
    n = 20_000
    x = spark.range(n).select((F.col("id") % 17).alias("a"), (F.col("id") % 23).alias("b"), (F.col("id") % 101).alias("price"))
    assert statistics.price_model_fit(x.withColumn("c", F.col("a") + F.col("b")), ["a", "b", "c"]).isEmpty()
    assert statistics.price_model_fit(x, ["a", "b"]).count() == 4


def test_amenities_in_quotes(spark):
    listed = [("Flat", '{TV,"Shampoo, soap", TV ,}', "$100.00"), ("Flat", "{}", "$50.00"), ("Flat", "{TV}", "1,000"), ("Room", "{Wifi}", "0"), ("Room", None, "5"), ("Room", "{a}", "x")]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in raw_reports.amenity_premium(spark.createDataFrame(listed, "room_type string, amenities string, price string")).collect()}
    assert got == {("Flat", "TV"): (2, 200 / 3, 550.0, 100.0, 100 * (5.5 - 1)), ("Flat", "Shampoo, soap"): (1, 100 / 3, 100.0, 100.0, 0.0), ("Room", "Wifi"): (1, 100.0, 0.0, 0.0, None)}


def test_amenity_rows_without_a_value_do_not_count(spark):
    listed = [("Flat", "{TV,TV}", "$100.00"), ("Flat", "{TV}", "NaN"), ("Flat", "{TV}", None), ("Flat", None, "$7.00"), (None, "{TV}", "$7.00"), ("Flat", "", "$300.00")]
    listed = spark.createDataFrame(listed * 2, "room_type string, amenities string, price string")
    assert [tuple(r) for r in raw_reports.amenity_premium(listed).collect()] == [("Flat", "TV", 2, 50.0, 100.0, 200.0, -50.0)]


def test_streaming_an_empty_table(spark, data_root, tmp_path):
    raw = Tables(spark, os.path.join(data_root, "sf0.001")).listing_snapshots
    raw.limit(0).write.parquet(str(tmp_path / "listing_snapshots.parquet"))
    bronze = streaming.stream_snapshot_ingest(spark, str(tmp_path), str(tmp_path / "bronze"), str(tmp_path / "state"))
    assert bronze.isEmpty() and bronze.columns == [*raw.columns, "ano", "mes"]
