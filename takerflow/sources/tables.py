"""Scans of the landed tables, always with a declared schema.

Each table is one Parquet dataset named ``<table>.parquet`` inside a tables folder. Reading
with the declared schema keeps column pruning and filter pushdown in the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from takerflow import schemas
from takerflow.session import new_work_dir


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table by name with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def trade_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trade_feed")


def trade_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trade_polls")


def bar_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bar_loads")


def bar_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bar_requests")


def exchanges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "exchanges")


def set_aside(rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write rejected input as a table that can be inspected and replayed; returns it read back.

    Without a folder, the table gets one under the session's shared work folder.
    """
    path = folder or new_work_dir(rows.sparkSession, name)
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
