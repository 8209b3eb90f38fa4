"""Hand-made inputs with known answers: file names, parsing, fences, folding, keys, numbering, sampling,
histogram edges, constant columns, empty and broken gold tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

from pyspark.sql import Window
from pyspark.sql import functions as F

from staylens.functions.parsing import clean_name, count_items, parse_flag, parse_money
from staylens.operators.categories import fold_rare
from staylens.operators.numbering import dense_number
from staylens.operators.quantiles import fit_fences
from staylens.operators.sampling import sample_rows
from staylens.plans import gold_model, gold_reports, statistics, validation
from staylens.plans.cleaning import remove_outliers


def test_parsing_rules(spark):
    # made-up raw text: prices, flags, host names and amenity lists, with a null row
    df = spark.createDataFrame(
        [("$1,250.00", "t", "d'avila ana-maria", "{}"), ("$0.00", "f", "JOÃO & érica", "{TV}"),
         ("abc", "x", " \tRui e Bia  ", '{TV,"a, b"}'), (None, None, None, None)],
        "price string, flag string, name string, amenities string")
    rows = df.select(parse_money(F.col("price")).alias("p"), parse_flag(F.col("flag")).alias("f"),
                     parse_flag(F.col("flag"), unknown=True).alias("f_true"), clean_name(F.col("name")).alias("n"),
                     count_items(F.col("amenities")).alias("a")).collect()
    assert [r.p for r in rows] == [Decimal("1250.00"), Decimal("0.00"), None, None]
    assert [r.f for r in rows] == [True, False, None, None]
    assert [r.f_true for r in rows] == [True, False, True, True]
    assert [r.n for r in rows] == ["D'Avila Ana-Maria", "João & Érica", "Rui E Bia", None]
    assert [r.a for r in rows] == [1, 1, 3, None]


def test_fences_are_refitted_and_inclusive(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]], "v double")
    fences, rows = fit_fences(df, "v")
    assert (fences.q1, fences.q3, rows) == (2.0, 4.0, 5)
    kept, fences, _ = remove_outliers(df, "v")
    assert sorted(r.v for r in kept.collect()) == [1.0, 2.0, 3.0, 4.0]
    quartiles = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "v double")
    assert fit_fences(quartiles, "v")[0].q1 == 1.75
    flat = spark.createDataFrame([(v,) for v in [1.0, 1.0, 1.0, 1.0, 2.0, None]], "v double")
    kept, fences, _ = remove_outliers(flat, "v")
    assert (fences.lower, fences.upper) == (1.0, 1.0) and kept.count() == 4


def test_rare_values_fold_below_the_limit_only(spark):
    rows = [("a",)] * 49 + [("b",)] * 50 + [("c",)] * 900 + [(None,)]
    df = spark.createDataFrame(rows, "t string")
    folded = fold_rare(df, "t", 0.05, "Outros")
    counts = {r.t: r["count"] for r in folded.groupBy("t").count().collect()}
    assert counts == {"Outros": 49, "b": 50, "c": 900, None: 1}


def _silver(spark, rows):
    cols = ("row_id long, host_id long, host_name string, host_response_time string, host_response_rate double, "
            "host_is_superhost boolean, host_listings_count int, latitude double, longitude double, "
            "property_type string, room_type string, accommodates int, bathrooms double, bedrooms int, beds int, "
            "bed_type string, price decimal(12,2), security_deposit decimal(12,2), cleaning_fee decimal(12,2), "
            "guests_included int, extra_people decimal(12,2), minimum_nights int, number_of_reviews int, "
            "review_scores_rating double, review_scores_accuracy double, review_scores_cleanliness double, "
            "review_scores_checkin double, review_scores_communication double, review_scores_location double, "
            "review_scores_value double, instant_bookable boolean, is_business_travel_ready boolean, "
            "cancellation_policy string, ano int, mes int, n_amenities int")
    return spark.createDataFrame(rows, cols)


def _row(row_id, host, superhost, lat, mes, price="100.00", name="Ana"):
    return (row_id, host, name, "within an hour", 90.0, superhost, 1, lat, -43.1, "Apartment", "Entire home/apt", 2,
            1.0, 1, 1, "Real Bed", Decimal(price), Decimal("0.00"), Decimal("10.00"), 1, Decimal("0.00"), 2, 5, 95.0,
            9.0, 9.0, 9.0, 9.0, 9.0, 9.0, True, False, "flexible", 2019, mes, 10)


def test_keys_twins_moves_and_lapsed_superhost(spark):
    # made-up listing-months: twins in one month, a listing that moves by 0.00001, a superhost who lapses
    silver = _silver(spark, [_row(1, 7, True, -22.9, 1), _row(2, 7, False, -22.9, 1, "120.00"),
                             _row(3, 7, False, -22.9, 2, name="Zoe"), _row(4, 7, False, -22.90001, 3)])
    keys = {r.row_id: r for r in gold_model.property_keys(silver).collect()}
    assert keys[1].key_text == "7_Entire home/apt_Apartment_-22.90000_-43.10000"
    assert keys[1].key_md5 == keys[2].key_md5 == keys[3].key_md5 != keys[4].key_md5
    hosts = gold_model.host_dimension(silver).collect()
    assert len(hosts) == 1 and hosts[0].host_is_superhost and hosts[0].host_name == "Zoe"
    props = gold_model.property_dimension(silver).collect()
    facts = gold_model.fact_snapshots(silver).collect()
    assert len(props) == 2 and len(facts) == 4
    assert sorted(f.srk_fact_id for f in facts) == [1, 2, 3, 4]


def test_coordinates_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(-43.123456,), (-22.9,), (-22.123455,)], "v double")
    from staylens.functions.keys import coordinate_text
    assert [r.t for r in df.select(coordinate_text(F.col("v")).alias("t")).collect()] == [
        "-43.12346", "-22.90000", "-22.12346"]


def test_distributed_numbering_equals_global_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("a"), (F.col("id") % 3).alias("b"))
    df = df.dropDuplicates(["a", "b"])
    spread = dense_number(df, ["b", "a"], "k")
    exact = df.withColumn("k2", F.row_number().over(Window.orderBy("b", "a")))
    joined = spread.join(exact, ["a", "b"])
    assert joined.where(F.col("k") != F.col("k2")).count() == 0 and joined.count() == df.count()


def test_sample_is_exact_and_repeatable(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "row_id")
    a = {r.row_id for r in sample_rows(df, 500, seed=3).collect()}
    b = {r.row_id for r in sample_rows(df.repartition(7), 500, seed=3).collect()}
    c = {r.row_id for r in sample_rows(df, 500, seed=4).collect()}
    assert len(a) == 500 and a == b and a != c
    assert sample_rows(df, 10_000, seed=3).count() == 3000


def test_histogram_edges(spark):
    silver = spark.createDataFrame([(Decimal(v),) for v in ["0.00", "5.00", "10.00"]], "price decimal(12,2)")
    bins = {r.bin: r["count"] for r in statistics.price_histogram(silver, bins=2).collect()}
    assert bins == {1: 1, 2: 2}
    flat = spark.createDataFrame([(Decimal("7.00"),)] * 3, "price decimal(12,2)")
    rows = statistics.price_histogram(flat, bins=4).collect()
    assert [(r.bin, r["count"]) for r in rows] == [(1, 0), (2, 0), (3, 3), (4, 0)]
    assert (rows[0].lower, rows[-1].upper) == (6.5, 7.5)


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5), (2.0, 4.0, 5), (3.0, 7.0, 5), (None, 1.0, 5)],
                               "x double, y double, c int")
    r = {(x.col_a, x.col_b): x.r for x in statistics.correlation_matrix(df).collect()}
    assert r[("c", "x")] is None and r[("c", "c")] is None and r[("x", "x")] == 1.0
    assert abs(r[("x", "y")] - 0.9933992677987828) < 1e-12 and r[("x", "y")] == r[("y", "x")]


def _gold(spark, facts=(), props=(), hosts=(), reviews=(), locations=()):
    return SimpleNamespace(
        fact_ocorrencias=spark.createDataFrame(list(facts), "srk_fact_id long, srk_host_id long, srk_property_id long, "
                                               "srk_location_id long, srk_review_id long, price decimal(12,2), "
                                               "security_deposit decimal(12,2), cleaning_fee decimal(12,2), "
                                               "guests_included int, minimum_nights int, ano int, mes int"),
        dim_properties=spark.createDataFrame(list(props), "srk_property_id long, property_id_original long, "
                                             "srk_host_id long, srk_location_id long, property_type string, "
                                             "room_type string, accommodates int, bathrooms double, bedrooms int, "
                                             "beds int, bed_type string, instant_bookable boolean, "
                                             "is_business_travel_ready boolean, cancellation_policy string, "
                                             "n_amenities int"),
        dim_hosts=spark.createDataFrame(list(hosts), "srk_host_id long, host_id_original long, host_name string, "
                                        "host_response_time string, host_response_rate double, "
                                        "host_is_superhost boolean, host_listings_count int"),
        dim_reviews=spark.createDataFrame(list(reviews), "srk_review_id long, srk_host_id long, srk_property_id long, "
                                          "number_of_reviews int, review_scores_rating double, "
                                          "review_scores_accuracy double, review_scores_cleanliness double, "
                                          "review_scores_checkin double, review_scores_communication double, "
                                          "review_scores_location double, review_scores_value double"),
        dim_locations=spark.createDataFrame(list(locations), "srk_location_id long, latitude double, longitude double"),
    )


def test_empty_gold(spark):
    g = _gold(spark)
    g.table = lambda name: getattr(g, name)
    profile = gold_reports.top_performer_profile(g).collect()
    assert len(profile) == 1 and profile[0].props == 0 and profile[0].mean_price is None
    assert gold_reports.price_distribution(g).count() == 0 and gold_reports.seasonality(g).count() == 0
    assert {r.table_name: r.row_count for r in validation.gold_row_counts(g).collect()} == {
        "dim_hosts": 0, "dim_locations": 0, "dim_properties": 0, "dim_reviews": 0, "fact_ocorrencias": 0}


def test_broken_keys_are_found(spark):
    # made-up star: a repeated fact id, a null property key and a fact pointing to a property that does not exist
    prop = (1, 1, 1, 1, "Apartment", "Entire home/apt", 2, 1.0, 1, 1, "Real Bed", True, False, "flexible", 10)
    fact = lambda i, p, loc: (i, 1, p, loc, p, Decimal("100.00"), None, None, 1, 2, 2019, 1)
    g = _gold(spark, facts=[fact(1, 1, 1), fact(1, 1, 1), fact(2, None, 1), fact(3, 9, 1)], props=[prop],
              hosts=[(1, 7, "Ana", "within an hour", 90.0, True, 1)], locations=[(1, -22.9, -43.1)],
              reviews=[(1, 1, 1, 5, 95.0, 9.0, 9.0, 9.0, 9.0, 9.0, 9.0)])
    g.table = lambda name: getattr(g, name)
    report = {(r.check, r.table_name, r.column_name): r.violations
              for r in validation.gold_integrity_report(g).collect()}
    assert report[("null_key", "fact_ocorrencias", "srk_property_id")] == 1
    assert report[("duplicate_key", "fact_ocorrencias", "srk_fact_id")] == 1
    assert report[("orphan_key", "fact_ocorrencias", "srk_property_id")] == 1
    assert report[("orphan_key", "fact_ocorrencias", "srk_review_id")] == 1
    assert report[("null_key", "fact_ocorrencias", "srk_review_id")] == 1
    assert sum(report.values()) == 5


def test_ranked_quantiles_equal_percentile(spark):
    from staylens.operators.quantiles import column_quantiles, quantiles
    df = spark.range(0, 20000).select((F.col("id") * 7 % 1013).alias("a"), (F.col("id") * 1.5).alias("b"),
                                      F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id") % 17).alias("c"))
    probs = [0.0, 0.25, 0.5, 0.75, 0.95, 1.0]
    exact = df.agg(*[quantiles(F.col(c), probs).alias(c) for c in "abc"]).first()
    ranked = column_quantiles(df.repartition(5), ["a", "b", "c"], probs)
    forced = column_quantiles(df, ["a", "b", "c"], probs)
    for c in "abc":
        assert all(abs(x - y) < 1e-9 for x, y in zip(exact[c], ranked[c]))
        assert all(abs(x - y) < 1e-9 for x, y in zip(exact[c], forced[c]))
    empty = df.where("a < 0")
    assert column_quantiles(empty, ["a"], probs) == {"a": [None] * len(probs)}


def test_key_checks_and_key_changes(spark):
    from staylens.plans.gold_model import propagate_key_changes
    # made-up child and parent keys: a repeat, a null, an orphan, and keys that move or disappear
    child = spark.createDataFrame([(1, 10), (2, 10), (3, None), (4, 99), (4, 11)], "id long, parent long")
    parent = spark.createDataFrame([(10,), (11,)], "key long")
    assert [tuple(r) for r in validation.null_keys(child, ["parent"]).collect()] == [("parent", 1)]
    assert [(r.id, r["count"]) for r in validation.duplicate_keys(child, ["id"]).collect()] == [(4, 2)]
    assert [r.id for r in validation.orphan_keys(child, parent, "parent", "key").collect()] == [4]
    changes = spark.createDataFrame([(10, 20), (11, None)], "old_key long, new_key long")
    moved = sorted(((r.id, r.parent) for r in propagate_key_changes(child, "parent", changes).collect()),
                   key=lambda x: (x[0], x[1] is not None, x[1] or 0))
    assert moved == [(1, 20), (2, 20), (3, None), (4, None), (4, 99)]


def test_numbers_with_letters_are_not_numbers(spark):
    from staylens.functions.parsing import parse_double, parse_int, parse_percent
    rows = spark.createDataFrame([("3d",), ("90f",), ("95f%",), ("inf",), ("3.0",), ("95%",)], "t string")
    got = rows.select(parse_double(F.col("t")), parse_int(F.col("t")), parse_percent(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(None,) * 3] * 4 + [(3.0, 3, 3.0), (None, None, 95.0)]


def test_price_model_with_one_huge_value(spark):
    rows = spark.createDataFrame([(float(i % 7), float(i % 11) if i else 1e8, 2.0 * (i % 7) + 5) for i in range(300)], "a double, b double, price double")
    fit = {r.term: r.coefficient for r in statistics.price_model_fit(rows, ["a", "b"]).collect()}
    assert abs(fit["a"] - 2) < 1e-6 and abs(fit["intercept"] - 5) < 1e-5


def test_stream_reads_part_files_and_later_deliveries(spark, tmp_path):
    from staylens.streaming.listings import stream_monthly_kpis, stream_snapshot_ingest
    rows = spark.createDataFrame([(i, "jan2019.csv", "$10.00") for i in range(20)], "id long, file_name string, price string")
    rows.repartition(3).write.parquet(f"{tmp_path}/listing_snapshots.parquet")
    run = [spark, str(tmp_path), f"{tmp_path}/bronze", f"{tmp_path}/progress"]
    assert stream_snapshot_ingest(*run).count() == 20
    rows.write.mode("append").parquet(f"{tmp_path}/listing_snapshots.parquet")
    assert stream_snapshot_ingest(*run).count() == 40
    kpis = stream_monthly_kpis(spark, str(tmp_path), f"{tmp_path}/kpis", f"{tmp_path}/kpi-progress").collect()
    assert [(r["rows"], r.listings, r.mean_price) for r in kpis] == [(40, 20, 10.0)]
