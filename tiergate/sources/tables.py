"""Readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tiergate.sources.publication import latest_version, open_publication
from tiergate.sources.schemas import STAGING_SCHEMA, TABLE_SCHEMAS, conform_to_schema

STAGING_TABLE = "staging"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``. Enforce any declared schema, dropping extra columns."""
    path = table_path(data_dir, name)
    return (
        read_checked(spark, path, name)
        if name in TABLE_SCHEMAS
        else spark.read.parquet(path)
    )


def read_checked(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data and enforce the declared schema of the named input table."""
    return conform_to_schema(spark.read.parquet(path), TABLE_SCHEMAS[name])


def read_staging(
    spark: SparkSession, source: str, version: int | None = None
) -> DataFrame:
    """Read staged sales from a staging table published by this library, or from plain Parquet."""
    snapshot = open_publication(spark, source, version)
    if snapshot.version:
        return conform_to_schema(snapshot.read(STAGING_TABLE), STAGING_SCHEMA)
    return read_checked(spark, source, "raw_sales")


def read_staging_with_metadata(
    spark: SparkSession, source: str
) -> tuple[DataFrame, dict[str, str | int]]:
    """Return the staged sales and the metadata later jobs need to read the same version."""
    version = latest_version(spark, source)
    return read_staging(spark, source, version), {
        "source": source,
        "source_version": version,
    }
