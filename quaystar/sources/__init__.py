"""Sources and sinks: raw Parquet sources, delimited text and JSON scans, Parquet tables."""

from quaystar.sources.files import (
    infer_delimited_schema,
    read_delimited,
    read_nested_json,
    read_table,
    write_table,
)
from quaystar.sources.raw import read_source, source_path
from quaystar.sources.schemas import (
    COUNTY_TEMPERATURES,
    DECLARED_SCHEMAS,
    FOUND_REPORTS,
    LOSS_REPORTS,
    RAW_SOURCES,
    STATION_REGISTRY,
)

__all__ = [
    "COUNTY_TEMPERATURES",
    "DECLARED_SCHEMAS",
    "FOUND_REPORTS",
    "LOSS_REPORTS",
    "RAW_SOURCES",
    "STATION_REGISTRY",
    "infer_delimited_schema",
    "read_delimited",
    "read_nested_json",
    "read_source",
    "read_table",
    "source_path",
    "write_table",
]
