"""Writing layers: versioned table folders, catalog registration, partition replacement and CSV export.

Every write goes to a new folder of its own run, so a job never deletes or
overwrites files in place: readers see either the old or the new version
(the catalog switch is the commit), a failed or restarted run leaves at most
an unreferenced folder, and a rerun replaces what the catalog points to
instead of appending to it.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def new_run_id() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path)
        return True
    except AnalysisException:
        return False


OPEN_FILES = 16  # a year's months, and a few more


@contextmanager
def files_kept_open(spark: SparkSession) -> Iterator[None]:
    """Within it, a task that writes partitions keeps a file open for each of the first ``OPEN_FILES`` it meets.

    Otherwise Spark first sorts the task's rows by partition, and wide rows spill to disk."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, str(max(OPEN_FILES, int(before or 0))))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a new Parquet folder; fails rather than touching an existing one."""
    writer = df.write.mode("errorifexists")
    if not partition_by:
        writer.parquet(path)
        return path
    with files_kept_open(df.sparkSession):
        writer.partitionBy(*partition_by).parquet(path)
    return path


def write_csv(df: DataFrame, path: str, sep: str = ",") -> str:
    """Export as headed CSV (';' for bronze, ',' for silver), compressed with gzip, into a new folder."""
    (df.write.mode("errorifexists").option("header", True).option("compression", "gzip").option("sep", sep).option("quote", '"')
       .option("escape", '"').csv(path))
    return path


def write_clustered(df: DataFrame, path: str, partition_by: list[str], sort_by: list[str]) -> str:
    """Lay a table out for period, key and range reads.

    Rows are range-partitioned on (partition columns, sort columns), so each
    task holds a contiguous key range of one or two periods rather than a
    whole period, then sorted inside the task and written into one folder per
    period.  Each file then covers a narrow key range, and the Parquet
    min/max statistics let readers skip files by period, key or id range.
    """
    keys = list(partition_by) + list(sort_by)
    ranged = df.repartitionByRange(*[F.col(c) for c in keys]).sortWithinPartitions(*keys)
    ranged.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return path


def register_table(spark: SparkSession, database: str, table: str, path: str, partitioned: bool = False) -> str:
    """Point ``database.table`` at a folder (metadata only: dropping the old entry keeps its files)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    name = f"{database}.{table}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partitioned:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def show_layer(spark: SparkSession, database: str, paths: dict[str, str], reset: bool = True) -> None:
    """Show the tables stored in ``paths`` as views of ``database``.

    Each view moves to its new folder in one step, so readers never find a table missing.  With ``reset``, whatever else
    the database holds goes afterwards (its files stay).  To switch all tables in one step, use ``GoldReleases``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    there = {t.name: t.tableType for t in spark.catalog.listTables(database) if not t.isTemporary}
    for name, path in paths.items():
        if there.get(name, "VIEW") != "VIEW":
            spark.sql(f"DROP TABLE {database}.{name}")
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{path}`")
    for name in there.keys() - paths.keys() if reset else ():
        spark.sql(f"DROP {'VIEW' if there[name] == 'VIEW' else 'TABLE'} {database}.{name}")


def publish_layer(spark: SparkSession, database: str, root: str, tables: dict[str, DataFrame],
                  partition_by: dict[str, list[str]] | None = None, run_id: str | None = None,
                  reset: bool = True) -> dict[str, str]:
    """Write each table into ``root/<run_id>/<table>`` in the given order, then show them all in ``database``.

    With ``reset``, tables of an earlier run that this run does not write disappear from the database."""
    run_id = run_id or new_run_id()
    partition_by = partition_by or {}
    paths = {name: write_parquet(df, f"{root}/{run_id}/{name}", partition_by.get(name)) for name, df in tables.items()}
    show_layer(spark, database, paths, reset)
    return paths


def replace_partition(spark: SparkSession, table: str, df: DataFrame, values: dict[str, int], root: str,
                      run_id: str | None = None) -> str:
    """Replace one partition of a catalog table with ``df``'s rows; other partitions are untouched.

    The rows go to a new folder and the partition is re-pointed there, which
    is one catalog update: a rerun or a restart after a stop writes another
    folder and points at it, giving the same table.
    """
    run_id = run_id or new_run_id()
    spec_path = "/".join(f"{k}={v}" for k, v in values.items())
    path = f"{root}/{run_id}/{spec_path}"
    write_parquet(df.drop(*values.keys()), path)
    spec = ", ".join(f"{k}={int(v)}" for k, v in values.items())
    existing = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    if spec_path in existing:
        spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{path}'")
    else:
        spark.sql(f"ALTER TABLE {table} ADD PARTITION ({spec}) LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    return path
