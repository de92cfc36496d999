"""Reading the warehouse, purchasing and product extracts with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwatch.schemas import SOURCES
from dockwatch.session import ensure_utc


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One source table, read with its declared schema (no inference)."""
    ensure_utc(spark)
    return spark.read.schema(SOURCES[name]).parquet(table_path(base_dir, name))


class Tables:
    """The source tables of one folder, each loaded on first use.

    Loading is lazy in the Spark sense too: a DataFrame is only a plan over
    the Parquet files, so filters and column choices made later reach the scan.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = ensure_utc(spark)
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialise a result once under a session name, replacing any earlier one.

    The rows are written by a reliable checkpoint (the session's shared
    checkpoint folder), so later reads of the view neither recompute the
    query nor see source changes made after staging.
    """
    staged = df.checkpoint(eager=True)
    staged.createOrReplaceTempView(name)
    return staged.sparkSession.table(name)


def scan_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transaction table as loaded with its declared schema."""
    return read_table(spark, base_dir, "tran_log")


SCAN_TABLE_SQL = "SELECT * FROM tran_log"
