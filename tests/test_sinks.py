"""Writers: CSV export round trip, layer publishing that replaces instead of appending, and partition
replacement that leaves other partitions alone."""

from __future__ import annotations

import gzip
from contextlib import contextmanager

from staylens.sources import sinks


def test_publish_replaces_the_layer(spark, tmp_path):
    root = str(tmp_path / "layers")
    first = spark.createDataFrame([(1,), (2,)], "k long")
    sinks.publish_layer(spark, "sinks_test", root, {"t": first}, run_id="one")
    second = spark.createDataFrame([(3,)], "k long")
    sinks.publish_layer(spark, "sinks_test", root, {"t": second}, run_id="two")
    assert [r.k for r in spark.table("sinks_test.t").collect()] == [3]
    assert sorted(r.k for r in spark.read.parquet(f"{root}/one/t").collect()) == [1, 2]


def test_partition_replacement_touches_one_partition(spark, tmp_path):
    root = str(tmp_path / "bronze")
    rows = spark.createDataFrame([(1, 2019, 11), (2, 2019, 12), (3, 2019, 12)], "id long, ano int, mes int")
    path = sinks.write_parquet(rows, f"{root}/base", ["ano", "mes"])
    sinks.register_table(spark, "sinks_bronze", "bronze", path, partitioned=True)
    fresh = spark.createDataFrame([(9, 2019, 12)], "id long, ano int, mes int")
    for attempt in ("a", "b"):
        sinks.replace_partition(spark, "sinks_bronze.bronze", fresh, {"ano": 2019, "mes": 12}, root, run_id=attempt)
        got = sorted((r.id, r.mes) for r in spark.table("sinks_bronze.bronze").collect())
        assert got == [(1, 11), (9, 12)]


def test_reports_run_on_a_published_gold_layer(spark, tmp_path, data_root):
    import os

    from staylens.plans import gold_model, gold_reports
    from staylens.sources.tables import CatalogTables, Tables
    silver = Tables(spark, os.path.join(data_root, "sf0.001")).listing_months
    build = gold_model.build_gold_star(spark, silver, "published_gold", str(tmp_path / "gold"))
    counts = {r.table_name: r.row_count for r in build.row_counts.collect()}
    assert counts["fact_ocorrencias"] == silver.count() and counts["dim_reviews"] == counts["dim_properties"]
    layer = CatalogTables(spark, "published_gold")
    assert gold_reports.seasonality(layer).count() > 0
    assert build.reuse.first().passed


def test_partitioned_writes_keep_files_open(spark, tmp_path, monkeypatch):
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(setting, None)
    kept_open = sinks.files_kept_open

    @contextmanager
    def watched(session):
        with kept_open(session):
            seen.append(session.conf.get(setting))
            yield

    monkeypatch.setattr(sinks, "files_kept_open", watched)
    rows = spark.range(60).selectExpr("id", "id % 20 as mes")  # more partitions than files that stay open
    path = sinks.write_parquet(rows, str(tmp_path / "months"), ["mes"])
    assert seen == [str(sinks.OPEN_FILES)] and spark.conf.get(setting, None) == before
    assert sorted((r.id, r.mes) for r in spark.read.parquet(path).collect()) == [(i, i % 20) for i in range(60)]
