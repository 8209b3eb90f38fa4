"""Access to a folder of tables stored one per Parquet path (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Lazily reads named tables from a folder; each attribute is a DataFrame.

    Reads are plain ``spark.read.parquet`` scans, so filters and column
    selections of the jobs reach the Parquet reader.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet", suffix: str = ".parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt
        self.suffix = suffix
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}{self.suffix}"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.format(self.fmt).load(self.path(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


class CatalogTables(Tables):
    """Tables of a catalog namespace (for example a published gold layer), read with ``spark.table``."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database
        self._cache = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.table(f"{self.database}.{name}")
        return self._cache[name]


class StoredTables(Tables):
    """Tables whose folders and columns are written down, so a table may have several folders, or no rows at all."""

    def __init__(self, spark: SparkSession, stored: dict[str, tuple[str, list[str]]]):
        """``stored`` has for each table its columns (as DDL) and its folders."""
        self.spark = spark
        self.stored = stored
        self._cache = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            columns, folders = self.stored[name]
            # folders with partitions of their own can't be read in one scan
            scans = [self.spark.read.schema(columns).parquet(folder) for folder in folders]
            self._cache[name] = reduce(DataFrame.unionByName, scans)
        return self._cache[name]


def columns_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)
