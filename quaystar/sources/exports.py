"""Readers for the sources in their published export formats.

Reports and temperatures are published as semicolon-separated text with French
headers, and the station registry as JSON records with a nested ``fields``
object. These readers bind the export columns by position to declared schemas
and rename them to the raw column names the rest of the package uses, so a
folder of exports and a folder of Parquet tables feed the same builders.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, FloatType, MapType, StringType, StructField, StructType

from quaystar.sources.files import read_delimited, read_nested_json
from quaystar.sources.schemas import FOUND_REPORTS, FOUND_REPORTS_SCHEMA, LOSS_REPORTS, STATION_REGISTRY_SCHEMA

# Export headers, in file order, and the raw column name each one maps to.
LOSS_EXPORT_COLUMNS = [
    ("Date", "date"),
    ("Gare", "gare"),
    ("Code UIC", "code_uic"),
    ("Nature d'objets", "nature_objets"),
    ("Type d'objets", "type_objets"),
    ("Type d'enregistrement", "type_enregistrement"),
]
FOUND_EXPORT_COLUMNS = [
    ("Date", "date"),
    ("Date et heure de restitution", "date_restitution"),
    ("Gare", "gare"),
    ("Code UIC", "code_uic"),
    ("Nature d'objets", "nature_objets"),
    ("Type d'objets", "type_objets"),
    ("Type d'enregistrement", "type_enregistrement"),
]
TEMPERATURE_EXPORT_COLUMNS = [
    ("Date", "date", DateType()),
    ("Code INSEE département", "code_insee_departement", StringType()),
    ("Département", "departement", StringType()),
    ("TMin (°C)", "tmin_c", FloatType()),
    ("TMax (°C)", "tmax_c", FloatType()),
    ("TMoy (°C)", "tmoy_c", FloatType()),
]


def _text_schema(columns: list[tuple[str, str]]) -> StructType:
    return StructType([StructField(header, StringType(), True) for header, _ in columns])


def read_loss_export(spark: SparkSession, path: str) -> DataFrame:
    """Loss reports from their export; times stay text, to be parsed with their offsets. Names may hold line breaks."""
    return read_delimited(spark, path, _text_schema(LOSS_EXPORT_COLUMNS), rename=dict(LOSS_EXPORT_COLUMNS), multi_line=True)


def read_found_export(spark: SparkSession, path: str) -> DataFrame:
    """Found-item reports from their export; times stay text."""
    return read_delimited(spark, path, _text_schema(FOUND_EXPORT_COLUMNS), rename=dict(FOUND_EXPORT_COLUMNS), multi_line=True)


def read_temperature_export(spark: SparkSession, path: str) -> DataFrame:
    """Daily county temperatures from their export, dates and floats typed on read."""
    schema = StructType([StructField(header, t, True) for header, _, t in TEMPERATURE_EXPORT_COLUMNS])
    rename = {header: name for header, name, _ in TEMPERATURE_EXPORT_COLUMNS}
    return read_delimited(spark, path, schema, rename=rename)


def parsed_files(files: DataFrame, *about: str) -> DataFrame:
    """Every record of delimited files given as rows: the columns ``about`` of its file, and ``record``, header to text.

    ``files`` has the whole text of a file in ``content``. A leading byte order mark is ignored, records end
    in LF or CRLF, a quoted field may hold separators, line breaks and doubled quotes, and nothing is trimmed.
    Each file's first record names its columns; it comes too, with every value NULL, so that a file
    without further records still shows its columns.
    """
    kept = files.select(*about, "content")
    schema = StructType([*kept.schema.fields[:-1], StructField("record", MapType(StringType(), StringType()))])
    made_as = to_arrow_schema(schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(1 << 31)
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column(len(about))[row].as_py() or ""
                records = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""), delimiter=";")
                header = next(records, [])
                found = [[(name, None) for name in header], *(list(zip(header, record)) for record in records if record)]
                of_file = [pa.repeat(batch.column(i)[row], len(found)) for i in range(len(about))]
                yield pa.RecordBatch.from_arrays([*of_file, pa.array(found, made_as.field("record").type)], schema=made_as)

    return kept.mapInArrow(parse, schema)


def published_reports(files: DataFrame) -> DataFrame:
    """Loss and found reports out of published files, with the columns of the raw found reports, file and source.

    Columns are bound by the names in each file's first record. A field without characters is missing.
    """
    names = {name: header for header, name in FOUND_EXPORT_COLUMNS}
    reports = parsed_files(files.where(F.col("source").isin(LOSS_REPORTS, FOUND_REPORTS)), "file_name", "source")
    typed = F.exists(F.map_values("record"), lambda value: value.isNotNull())
    fields = [F.nullif(F.col("record")[names[c]], F.lit("")).alias(c) for c in FOUND_REPORTS_SCHEMA.fieldNames()]
    return reports.where(typed).select("file_name", "source", *fields)


def read_registry_export(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The station registry from JSON records, reading only the members the stations dimension uses."""
    return read_nested_json(spark, path, STATION_REGISTRY_SCHEMA, multi_line=multi_line)
