"""Declared schemas of the raw lost-property sources.

Reading with a declared schema instead of the file footer keeps codes as text
(leading zeros matter), and for the registry it names only the eleven members of
``fields`` that the stations dimension uses, so Parquet's nested column pruning
reads nothing else.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LOSS_REPORTS = "loss_reports"
FOUND_REPORTS = "found_reports"
STATION_REGISTRY = "station_registry"
COUNTY_TEMPERATURES = "county_temperatures"
RAW_SOURCES = (STATION_REGISTRY, LOSS_REPORTS, FOUND_REPORTS, COUNTY_TEMPERATURES)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


LOSS_REPORTS_SCHEMA = StructType(
    _strings("date", "gare", "code_uic", "nature_objets", "type_objets", "type_enregistrement")
)

FOUND_REPORTS_SCHEMA = StructType(
    _strings(
        "date",
        "date_restitution",
        "gare",
        "code_uic",
        "nature_objets",
        "type_objets",
        "type_enregistrement",
    )
)

COUNTY_TEMPERATURES_SCHEMA = StructType(
    [
        StructField("date", DateType(), True),
        StructField("code_insee_departement", StringType(), True),
        StructField("departement", StringType(), True),
        StructField("tmin_c", FloatType(), True),
        StructField("tmax_c", FloatType(), True),
        StructField("tmoy_c", FloatType(), True),
    ]
)

# The members of ``fields`` that the stations dimension reads.
REGISTRY_FIELDS_USED = StructType(
    _strings(
        "uic_code",
        "alias_libelle_noncontraint",
        "latitude_entreeprincipale_wgs84",
        "longitude_entreeprincipale_wgs84",
        "commune_code",
        "commune_libellemin",
        "departement_numero",
        "departement_libellemin",
        "adresse_cp",
    )
    + [StructField("gare_nbpltf", LongType(), True)]
    + _strings("segmentdrg_libelle")
)

STATION_REGISTRY_SCHEMA = StructType([StructField("fields", REGISTRY_FIELDS_USED, True)])

DECLARED_SCHEMAS = {
    LOSS_REPORTS: LOSS_REPORTS_SCHEMA,
    FOUND_REPORTS: FOUND_REPORTS_SCHEMA,
    COUNTY_TEMPERATURES: COUNTY_TEMPERATURES_SCHEMA,
    STATION_REGISTRY: STATION_REGISTRY_SCHEMA,
}

# Which report columns the declared source schemas require, and the type each text must parse as.
REPORT_COLUMN_RULES = {
    LOSS_REPORTS: [
        ("date", True, "timestamp"),
        ("gare", False, "string"),
        ("code_uic", False, "string"),
        ("nature_objets", True, "string"),
        ("type_objets", True, "string"),
        ("type_enregistrement", True, "string"),
    ],
    FOUND_REPORTS: [
        ("date", True, "timestamp"),
        ("date_restitution", False, "timestamp"),
        ("gare", False, "string"),
        ("code_uic", False, "string"),
        ("nature_objets", True, "string"),
        ("type_objets", True, "string"),
        ("type_enregistrement", True, "string"),
    ],
    COUNTY_TEMPERATURES: [
        ("date", False, "date"),
        ("code_insee_departement", False, "string"),
        ("departement", False, "string"),
        ("tmin_c", False, "float"),
        ("tmax_c", False, "float"),
        ("tmoy_c", False, "float"),
    ],
}
