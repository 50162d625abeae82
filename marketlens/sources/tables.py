"""Reading the raw marketplace exports.

Each export is one Parquet table (or a folder of part files) under a root path,
named as in :data:`marketlens.schemas.RAW_SCHEMAS`.  Reads use the declared
schema, so Catalyst prunes columns and pushes filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.schemas import RAW_SCHEMAS, RAW_TABLES
from marketlens.sources import files


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of export ``name`` under ``root``: ``name.parquet`` if present, else ``name``."""
    base = root.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if files.exists(spark, candidate):
        return candidate
    return f"{base}/{name}"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw export, typed by its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(spark, root, name))


def read_all_raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, root, name) for name in RAW_TABLES}
