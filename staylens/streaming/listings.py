"""Delivered listing rows as a stream.

Progress lives in the checkpoint folder of each query, so a stopped job
resumes where it left off: the file sink's commit log makes bronze exactly
once, and the monthly indicators are stateful aggregates whose complete
result is republished after every batch.  Lateness never drops a row: late
deliveries count in their file's month, so no watermark is set.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.numeric import round_dec
from staylens.plans.ingest import _month_sql, _rule_sql
from staylens.sources.sinks import files_kept_open
from staylens.sources.snapshots import with_period


def read_stream(spark: SparkSession, folder: str, table: str = "listing_snapshots",
                files_per_batch: int | None = None) -> DataFrame:
    """The table's Parquet files in ``folder`` as a stream (schema taken from the files as they are now).

    The table may be one file or a folder of part files, and later deliveries may follow as ``<table>.parquet*``."""
    schema = spark.read.parquet(f"{folder}/{table}.parquet").schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{table}.parquet*")


def stream_snapshot_ingest(spark: SparkSession, folder: str, bronze_path: str, checkpoint: str, year: int = 2019,
                           table: str = "listing_snapshots", until_caught_up: bool = True) -> DataFrame:
    """Append the year's rows, tagged with year and month, to a bronze folder partitioned by year and month.

    With ``until_caught_up`` the query processes what has arrived and stops
    (``availableNow``); otherwise it keeps running and the handle's owner
    stops it.  Returns bronze as read through the sink's commit log, which
    lists only committed files, so a restart neither loses nor repeats rows.
    """
    rows = with_period(read_stream(spark, folder, table), year)
    writer = (rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
              .partitionBy("ano", "mes"))
    if until_caught_up:
        with files_kept_open(spark):
            writer.trigger(availableNow=True).start(bronze_path).awaitTermination()
    else:
        writer.start(bronze_path)
    return spark.read.schema(rows.schema).parquet(bronze_path)  # there may be no rows yet to tell the columns from


STREAM_SNAPSHOT_INGEST_SQL = (f"SELECT *, 2019 AS ano, {_month_sql()} AS mes FROM listing_snapshots "
                              f"WHERE {_rule_sql()}")


KPI_COLUMNS = "ano int, mes int, rows long, listings long, priced_rows long, mean_price double"


def latest_monthly_kpis(spark: SparkSession, out: str) -> DataFrame:
    """The monthly table that the last finished batch published."""
    published = spark.read.schema(f"{KPI_COLUMNS}, epoch long, attempt string").parquet(out)
    last = published.agg(F.max(F.struct("epoch", "attempt")).alias("last")).first()["last"]
    latest = published if last is None else published.where((F.col("epoch") == last[0]) & (F.col("attempt") == last[1]))
    return latest.drop("epoch", "attempt").orderBy("ano", "mes")


def stream_monthly_kpis(spark: SparkSession, folder: str, out: str, checkpoint: str, year: int = 2019,
                        table: str = "listing_snapshots", files_per_batch: int | None = None) -> DataFrame:
    """Running per-month rows, distinct listings, priced rows and mean asking price over the streamed rows.

    One query keeps all four.  Every row counts for its month's totals, and the first row of a listing in a month also
    counts as a listing, so both add up in the same aggregate.  Each batch publishes the whole monthly table as one
    file, which readers see complete or not at all; a batch that is run again after a stop publishes the same rows.
    """
    rows = with_period(read_stream(spark, folder, table, files_per_batch), year)
    price = F.translate(F.col("price"), "$,", "").try_cast("decimal(38,10)")
    seen = rows.select("ano", "mes", F.lit(1).alias("row"), price.alias("price"), F.lit(0).alias("listing"))
    first = rows.select("ano", "mes", "id").dropDuplicates().select(
        "ano", "mes", F.lit(0).alias("row"), F.lit(None).cast("decimal(38,10)").alias("price"), F.lit(1).alias("listing"))
    months = seen.union(first).groupBy("ano", "mes").agg(
        F.sum("row").alias("rows"), F.sum("listing").alias("listings"), F.count("price").alias("priced_rows"),
        round_dec(F.try_divide(F.sum("price"), F.count("price"))).alias("mean_price"))

    def publish(batch: DataFrame, epoch: int) -> None:
        typed = batch.select(F.col("ano").cast("int").alias("ano"), F.col("mes").cast("int").alias("mes"), "rows", "listings", "priced_rows", "mean_price")
        typed.coalesce(1).write.parquet(f"{out}/epoch={epoch}/attempt={uuid.uuid4().hex}")

    (months.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
     .foreachBatch(publish).trigger(availableNow=True).start().awaitTermination())
    return latest_monthly_kpis(spark, out)


STREAM_MONTHLY_KPIS_SQL = f"""
SELECT 2019 AS ano, {_month_sql()} AS mes, count(*) AS rows, count(DISTINCT id) AS listings,
       count(TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(38,10))) AS priced_rows,
       round(CAST(avg(TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(38,10))) AS DECIMAL(38,10)), 2)::DOUBLE
         AS mean_price
FROM listing_snapshots WHERE {_rule_sql()} GROUP BY 2 ORDER BY 2"""
