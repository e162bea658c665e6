"""Read the raw tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_outliers.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table; known tables get their explicit schema, others the stored one."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_text_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A one-column ``line`` table of raw text lines, read with an explicit schema."""
    return read_table(spark, data_dir, name).select("line")
