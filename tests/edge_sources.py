"""A small hand-written set of raw sources covering the edge cases of the star schema.

All rows are made up for the tests. Times are Paris wall clocks with their
offsets, across the March 2020 clock change and a New Year whose ISO week is 53.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from quaystar.sources.schemas import (
    COUNTY_TEMPERATURES_SCHEMA,
    FOUND_REPORTS_SCHEMA,
    LOSS_REPORTS_SCHEMA,
)

KIND = "Sacs: valises, vêtements"

REGISTRY_DDL = (
    "recordid string, datasetid string, record_timestamp string, "
    "fields struct<uic_code:string, alias_libelle_noncontraint:string, "
    "latitude_entreeprincipale_wgs84:string, longitude_entreeprincipale_wgs84:string, "
    "commune_code:string, commune_libellemin:string, departement_numero:string, "
    "departement_libellemin:string, adresse_cp:string, gare_nbpltf:bigint, segmentdrg_libelle:string, "
    "gare:string, wgs_84:array<double>>, "
    "geometry struct<type:string, coordinates:array<double>>"
)


def station(code, name, county, platforms, lat="48.8", lon="2.3", category="a"):
    fields = (code, name, lat, lon, "001", "Ville", county, f"County {county}", f"{county}000", platforms, category,
              '{"a": 1}', [48.8, 2.3])
    return (f"rec{code}", "registry", "2022-12-29T00:30:57.195+01:00", fields, ("Point", [2.3, 48.8]))


STATIONS = [
    station("0000000001", "Alpha", "75", 2),
    station("0000000002", "Alpha", "2A", 1, lat=None, lon=""),
    station("0000000003", "Beta", "01", 1),
]

TEMPERATURES = [
    (dt.date(2020, 3, 29), "75", "Paris", 4.0, 12.0, 8.0),
    (dt.date(2020, 3, 29), "2A", "Corse", 9.0, 7.0, 8.0),
    (dt.date(2021, 1, 1), "01", "Ain", -2.5, None, None),
]

LOSSES = [
    ("2020-03-29T01:30:00+01:00", "Alpha", "0000000001", "Sac", KIND, "Perte déclarée"),
    ("2020-03-29T10:00:00+02:00", "Alpha", "0000000002", "Sac", KIND, "Perte déclarée"),
    ("2021-01-01T00:30:00+01:00", "Beta", "0000000003", "Sac", KIND, "Perte déclarée"),
    ("2020-03-29T10:00:00+02:00", None, None, "Sac", KIND, "Perte déclarée"),
    ("2017-06-01T12:00:00+02:00", "Gamma", "0000000099", "Sac", KIND, "Perte déclarée"),
]

FOUND = [
    ("2020-03-29T01:30:00+01:00", "2020-03-29T03:30:00+02:00", "Alpha", "0000000001", "Sac", KIND, "Objet trouvé"),
    ("2020-03-29T10:00:00+02:00", "2020-03-28T09:00:00+01:00", "Alpha", "0000000002", "Sac", KIND, "Objet trouvé"),
    ("2020-03-29T10:00:00+02:00", None, "Alpha", "0000000002", "Sac", KIND, "Objet trouvé"),
    ("2020-03-29T10:00:00+02:00", None, "Alpha", "0000000002", "Sac", KIND, "Objet trouvé"),
    ("2021-01-01T00:30:00+01:00", None, "Beta", "0000000003", "Sac", KIND, "Objet trouvé"),
    ("2021-01-01T00:30:00+01:00", "2021-01-01T02:00:00+01:00", None, None, "Sac", KIND, "Objet trouvé"),
]


def write_sources(spark: SparkSession, folder: str, stations=None, losses=None, found=None, temperatures=None) -> str:
    """Write the four raw tables as single Parquet files ``<folder>/<name>.parquet``."""
    tables = {
        "station_registry": (STATIONS if stations is None else stations, REGISTRY_DDL),
        "loss_reports": (LOSSES if losses is None else losses, LOSS_REPORTS_SCHEMA),
        "found_reports": (FOUND if found is None else found, FOUND_REPORTS_SCHEMA),
        "county_temperatures": (TEMPERATURES if temperatures is None else temperatures, COUNTY_TEMPERATURES_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        tmp = os.path.join(folder, f"_{name}")
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(tmp)
        part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
        os.replace(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))
    return folder
