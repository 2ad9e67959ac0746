"""Readers for the raw sources kept as Parquet tables in one folder, ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaystar.sources.schemas import DECLARED_SCHEMAS


def source_path(sources_dir: str, name: str) -> str:
    return f"{sources_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, sources_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one raw source.

    With ``declared`` the declared schema is applied (narrow for the registry);
    without it the footer schema is used, for profiling every column as stored.
    """
    reader = spark.read
    if declared:
        reader = reader.schema(DECLARED_SCHEMAS[name])
    return reader.parquet(source_path(sources_dir, name))
