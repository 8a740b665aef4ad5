"""Scans of the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


CATALOG_PREFIX = "catalog:"


def scan_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Full scan of an input table, read with its declared schema.

    ``base_dir`` is a folder of ``<name>.parquet`` tables, or
    ``catalog:<database>`` (``catalog:`` alone for the current database) to
    read tables registered in the session catalog; catalog columns are cast
    to the declared types.  Either way column pruning and filter pushdown
    reach the scan, so callers select and filter afterwards.
    """
    schema = TABLE_SCHEMAS[name]
    if base_dir.startswith(CATALOG_PREFIX):
        database = base_dir[len(CATALOG_PREFIX):].strip(".")
        table = spark.table(f"{database}.{name}" if database else name)
        return table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the input tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return scan_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
