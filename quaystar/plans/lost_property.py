"""The lost-property star schema: typed sources, two dimensions and two facts.

Loss reports and found-item reports are events with no natural key. They are
typed (instants parsed, missing stations set to the default member), tied to the
station registry and enriched with the day's county temperatures. The station
dimension and the temperature series are small and bounded (they grow with the
network and the calendar, not with the report volume), so Spark broadcasts them
and the facts are built without a shuffle; the time dimension grows with the
reports and is deduplicated with a partial aggregation.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from quaystar.functions.numeric import try_number
from quaystar.functions.timeparse import (
    LOCAL_ZONE,
    calendar_parts,
    hours_between,
    local_day,
    parse_instant,
)
from quaystar.operators import quality
from quaystar.operators.aggregates import distinct_rows
from quaystar.operators.transforms import add_surrogate_key, append_default_member, stack_columns
from quaystar.sources import exports
from quaystar.sources.raw import read_source
from quaystar.sources.schemas import COUNTY_TEMPERATURES, FOUND_REPORTS, LOSS_REPORTS, STATION_REGISTRY

# Stand-in station for reports that name none, and the numeric value of its attributes.
DEFAULT_MEMBER = "NOT_A_STATION"
DEFAULT_NUMBER = -999

STATIONS_SCHEMA = StructType(
    [
        StructField("station_id", StringType(), True),
        StructField("station_name", StringType(), True),
        StructField("station_latitude", FloatType(), True),
        StructField("station_longitude", FloatType(), True),
        StructField("station_city_code", StringType(), True),
        StructField("station_city_name", StringType(), True),
        StructField("station_county_code", StringType(), True),
        StructField("station_county_name", StringType(), True),
        StructField("station_postal_code", StringType(), True),
        StructField("station_number_of_platforms", IntegerType(), True),
        StructField("station_category", StringType(), True),
    ]
)

TIME_SCHEMA = StructType(
    [
        StructField("date_and_time", TimestampType(), True),
        StructField("hour", IntegerType(), True),
        StructField("day", IntegerType(), True),
        StructField("week", IntegerType(), True),
        StructField("month", IntegerType(), True),
        StructField("year", IntegerType(), True),
        StructField("weekday", StringType(), True),
    ]
)

_TEMPERATURES = [
    StructField("min_temperature", FloatType(), True),
    StructField("max_temperature", FloatType(), True),
    StructField("avg_temperature", FloatType(), True),
]

LOSS_FACT_SCHEMA = StructType(
    [
        StructField("declaration_id", LongType(), True),
        StructField("date_and_time", TimestampType(), True),
        StructField("station_id", StringType(), True),
        StructField("property_nature", StringType(), True),
        StructField("property_type", StringType(), True),
    ]
    + _TEMPERATURES
)

FOUND_FACT_SCHEMA = StructType(
    [
        StructField("found_id", LongType(), True),
        StructField("date_and_time", TimestampType(), True),
        StructField("station_id", StringType(), True),
        StructField("property_nature", StringType(), True),
        StructField("property_type", StringType(), True),
        StructField("recovery_date", TimestampType(), True),
        StructField("delay_before_recovery", DoubleType(), True),
    ]
    + _TEMPERATURES
)

FACT_PARTITIONS = ("station_id", "property_type")
TIME_PARTITIONS = ("year", "month")


# ---------------------------------------------------------------- typed sources


def typed_loss_reports(raw: DataFrame) -> DataFrame:
    """Loss reports with project column names, parsed instants and the missing-station fill.

    Text is kept exactly; a malformed time becomes NULL and its row is kept.
    """
    return raw.select(
        parse_instant("date").alias("date_and_time"),
        F.coalesce(F.col("gare"), F.lit(DEFAULT_MEMBER)).alias("station_name"),
        F.coalesce(F.col("code_uic"), F.lit(DEFAULT_MEMBER)).alias("station_id"),
        F.col("nature_objets").alias("property_nature"),
        F.col("type_objets").alias("property_type"),
        F.col("type_enregistrement").alias("recording_type"),
    )


def typed_found_reports(raw: DataFrame, *about: str) -> DataFrame:
    """Found-item reports typed like loss reports, plus the recovery instant (NULL if never); columns ``about`` stay as they are."""
    return raw.select(
        *about,
        parse_instant("date").alias("date_and_time"),
        parse_instant("date_restitution").alias("recovery_date"),
        F.coalesce(F.col("gare"), F.lit(DEFAULT_MEMBER)).alias("station_name"),
        F.coalesce(F.col("code_uic"), F.lit(DEFAULT_MEMBER)).alias("station_id"),
        F.col("nature_objets").alias("property_nature"),
        F.col("type_objets").alias("property_type"),
        F.col("type_enregistrement").alias("recording_type"),
    )


def named_temperatures(raw: DataFrame) -> DataFrame:
    """County temperatures with project column names, before repair."""
    return raw.select(
        F.col("date"),
        F.col("code_insee_departement").alias("county_code"),
        F.col("departement").alias("county_name"),
        F.col("tmin_c").cast("float").alias("min_temperature"),
        F.col("tmax_c").cast("float").alias("max_temperature"),
        F.col("tmoy_c").cast("float").alias("avg_temperature"),
    )


def repaired_temperatures(raw: DataFrame) -> DataFrame:
    """County temperatures with the daily maximum raised to the minimum where it lies below.

    Minimum and average never change, a NULL on either side leaves the row as it is,
    and repairing twice equals repairing once.
    """
    return quality.repair_range(named_temperatures(raw), "min_temperature", "max_temperature")


def temperature_repair_count(raw: DataFrame) -> DataFrame:
    """The side output of the repair: how many rows had their maximum below the minimum."""
    return raw.agg(F.count_if(F.col("tmin_c") > F.col("tmax_c")).alias("repaired_rows"))


def repaired_temperatures_reported(raw: DataFrame) -> tuple[DataFrame, int]:
    """Repaired temperatures and the number of rows the repair changes, which is logged.

    The temperature series is bounded (counties by days), so counting its inverted
    rows is one small aggregate; the count never fails the job.
    """
    repaired_rows = int(temperature_repair_count(raw).first()[0])
    logging.getLogger("quaystar").info("temperature rows with the minimum above the maximum: %d", repaired_rows)
    return repaired_temperatures(raw), repaired_rows


# ---------------------------------------------------------------- stations


def flatten_registry(raw_registry: DataFrame) -> DataFrame:
    """The eleven used registry fields as typed top-level columns, without the default row.

    A NULL code or name becomes the default member's text. Coordinates are decimal
    text made float, NULL when empty or not a number; platforms become int.
    """
    f = F.col("fields")
    return raw_registry.select(
        F.coalesce(f.getField("uic_code"), F.lit(DEFAULT_MEMBER)).alias("station_id"),
        F.coalesce(f.getField("alias_libelle_noncontraint"), F.lit(DEFAULT_MEMBER)).alias("station_name"),
        try_number(f.getField("latitude_entreeprincipale_wgs84"), "float").alias("station_latitude"),
        try_number(f.getField("longitude_entreeprincipale_wgs84"), "float").alias("station_longitude"),
        f.getField("commune_code").alias("station_city_code"),
        f.getField("commune_libellemin").alias("station_city_name"),
        f.getField("departement_numero").alias("station_county_code"),
        f.getField("departement_libellemin").alias("station_county_name"),
        f.getField("adresse_cp").alias("station_postal_code"),
        f.getField("gare_nbpltf").try_cast("int").alias("station_number_of_platforms"),
        f.getField("segmentdrg_libelle").alias("station_category"),
    )


def stations_dimension(raw_registry: DataFrame) -> DataFrame:
    """The stations dimension: the flattened registry plus one default member."""
    return append_default_member(flatten_registry(raw_registry), DEFAULT_MEMBER, DEFAULT_NUMBER)


def stations_checks() -> list[quality.Check]:
    real = F.col("station_id") != F.lit(DEFAULT_MEMBER)
    return [
        quality.minimum_above("station_number_of_platforms", 0, where=real, name="platforms_above_zero"),
        quality.non_empty(),
        quality.unique_key("station_id"),
    ]


# ---------------------------------------------------------------- time


def observed_instants(raw_loss: DataFrame, raw_found: DataFrame) -> DataFrame:
    """Every raw declaration and recovery instant, parsed, repeats and NULLs included."""
    return stack_columns(
        [
            (raw_loss.select(parse_instant("date").alias("t")), "t"),
            (raw_found.select(parse_instant("date").alias("t")), "t"),
            (raw_found.select(parse_instant("date_restitution").alias("t")), "t"),
        ],
        "date_and_time",
    )


def with_time_parts(instants: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Instants with hour, day, ISO week, month, year and weekday in local time."""
    parts = calendar_parts("date_and_time", zone)
    return instants.select(F.col("date_and_time"), *[c.alias(n) for n, c in parts.items()])


def time_dimension(raw_loss: DataFrame, raw_found: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """One row per distinct observed instant (NULL once) with its local calendar parts.

    Instants come from the raw reports, before any repair or join, so the table also
    holds instants of reports the facts drop. Deduplication runs before the parts
    are derived, in tasks whose memory does not depend on the size of input splits.
    """
    return with_time_parts(distinct_rows(observed_instants(raw_loss, raw_found)), zone)


def time_checks() -> list[quality.Check]:
    return [quality.non_empty(), quality.unique_key("date_and_time")]


# ---------------------------------------------------------------- facts


def attach_station_and_temperatures(
    reports: DataFrame, stations: DataFrame, temperatures: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Keep reports at a known station (the default member included) and add the day's temperatures.

    The inner join on the station drops unknown codes. Temperatures join on the
    station's county and the local calendar day; no match leaves them NULL and k
    matching rows give k rows. Both right sides are bounded lookups that Spark
    broadcasts when their measured size is under the broadcast threshold and
    joins by sort-merge otherwise.
    """
    lookup = stations.select("station_id", "station_county_code")
    temps = temperatures.select(
        F.col("date").alias("_t_date"),
        F.col("county_code").alias("_t_county"),
        "min_temperature",
        "max_temperature",
        "avg_temperature",
    )
    with_county = reports.join(lookup, "station_id", "inner").withColumn("_day", local_day("date_and_time", zone))
    cond = (F.col("station_county_code") == F.col("_t_county")) & (F.col("_day") == F.col("_t_date"))
    return with_county.join(temps, cond, "left")


def loss_declaration_fact(
    typed_loss: DataFrame,
    stations: DataFrame,
    temperatures: DataFrame,
    zone: str = LOCAL_ZONE,
    id_offset: int = 0,
) -> DataFrame:
    """The loss fact: every loss at a known station or none, with temperatures and a unique id."""
    rows = attach_station_and_temperatures(typed_loss, stations, temperatures, zone)
    return add_surrogate_key(rows, "declaration_id", id_offset).select(*LOSS_FACT_SCHEMA.fieldNames())


def repaired_found_rows(rows: DataFrame) -> DataFrame:
    """Raise a recovery earlier than the declaration to the declaration, then derive the delay in hours."""
    repaired = quality.repair_range(rows, "date_and_time", "recovery_date")
    return repaired.withColumn(
        "delay_before_recovery", hours_between("date_and_time", "recovery_date").cast("double")
    )


def declared_and_found_fact(
    typed_found: DataFrame,
    stations: DataFrame,
    temperatures: DataFrame,
    zone: str = LOCAL_ZONE,
    id_offset: int = 0,
) -> DataFrame:
    """The found-item fact: repaired recovery time, delay before recovery, temperatures, unique id."""
    rows = repaired_found_rows(attach_station_and_temperatures(typed_found, stations, temperatures, zone))
    return add_surrogate_key(rows, "found_id", id_offset).select(*FOUND_FACT_SCHEMA.fieldNames())


def loss_checks() -> list[quality.Check]:
    return [quality.non_empty(), quality.unique_key("declaration_id")]


def found_checks() -> list[quality.Check]:
    return [quality.non_empty(), quality.unique_key("found_id")]


# ---------------------------------------------------------------- one set of sources


@dataclass
class LostPropertySources:
    """The four raw sources in one folder and every table derived from them, lazily.

    Each property is a lazy plan; nothing runs until a result is written or
    collected, and Catalyst prunes each plan to the columns its query needs.
    """

    spark: SparkSession
    sources_dir: str | None
    zone: str = LOCAL_ZONE

    @classmethod
    def from_frames(
        cls,
        raw_loss: DataFrame,
        raw_found: DataFrame,
        raw_registry: DataFrame,
        raw_temperatures: DataFrame,
        zone: str = LOCAL_ZONE,
    ) -> LostPropertySources:
        """Sources given as DataFrames with the raw columns, for instance one batch of reports."""
        s = cls(raw_loss.sparkSession, None, zone)
        s.__dict__.update(
            raw_loss=raw_loss, raw_found=raw_found, raw_registry=raw_registry, raw_temperatures=raw_temperatures
        )
        return s

    @classmethod
    def from_exports(
        cls,
        spark: SparkSession,
        loss_csv: str,
        found_csv: str,
        registry_json: str,
        temperatures_csv: str,
        multi_line: bool = False,
        zone: str = LOCAL_ZONE,
    ) -> LostPropertySources:
        """Sources read from their published exports: semicolon text for reports and temperatures, JSON for the registry."""
        return cls.from_frames(
            exports.read_loss_export(spark, loss_csv),
            exports.read_found_export(spark, found_csv),
            exports.read_registry_export(spark, registry_json, multi_line),
            exports.read_temperature_export(spark, temperatures_csv),
            zone,
        )

    @cached_property
    def raw_loss(self) -> DataFrame:
        return read_source(self.spark, self.sources_dir, LOSS_REPORTS)

    @cached_property
    def raw_found(self) -> DataFrame:
        return read_source(self.spark, self.sources_dir, FOUND_REPORTS)

    @cached_property
    def raw_registry(self) -> DataFrame:
        return read_source(self.spark, self.sources_dir, STATION_REGISTRY)

    @cached_property
    def raw_temperatures(self) -> DataFrame:
        return read_source(self.spark, self.sources_dir, COUNTY_TEMPERATURES)

    @cached_property
    def typed_loss(self) -> DataFrame:
        return typed_loss_reports(self.raw_loss)

    @cached_property
    def typed_found(self) -> DataFrame:
        return typed_found_reports(self.raw_found)

    @cached_property
    def temperatures(self) -> DataFrame:
        return repaired_temperatures(self.raw_temperatures)

    @cached_property
    def stations(self) -> DataFrame:
        return stations_dimension(self.raw_registry)

    @cached_property
    def time(self) -> DataFrame:
        return time_dimension(self.raw_loss, self.raw_found, self.zone)

    @cached_property
    def loss_fact(self) -> DataFrame:
        return loss_declaration_fact(self.typed_loss, self.stations, self.temperatures, self.zone)

    @cached_property
    def found_fact(self) -> DataFrame:
        return declared_and_found_fact(self.typed_found, self.stations, self.temperatures, self.zone)

    def quality_report(self) -> DataFrame:
        """Every run-time check of the build, as report rows, in one small job per table."""
        return self.quality_report_of(
            {
                "stations": self.stations,
                "time": self.time,
                "loss_declaration": self.loss_fact,
                "declared_and_found": self.found_fact,
            }
        )

    def quality_report_of(self, tables: dict[str, DataFrame]) -> DataFrame:
        """The checks of the build evaluated on the given tables, for instance persisted ones.

        The two range checks count rows of the inputs before repair: temperatures
        with the minimum above the maximum, and found items at a known station
        recovered before they were declared. They report and always pass.
        """
        found_before_repair = attach_station_and_temperatures(
            self.typed_found, self.stations, self.temperatures, self.zone
        )
        return quality.union_reports(
            [
                quality.check_report(
                    named_temperatures(self.raw_temperatures),
                    "temperature",
                    [quality.count_where("min_le_max", F.col("min_temperature") > F.col("max_temperature"))],
                ),
                quality.check_report(tables["stations"], "stations", stations_checks()),
                quality.check_report(tables["time"], "time", time_checks()),
                quality.check_report(tables["loss_declaration"], "loss_declaration", loss_checks()),
                quality.check_report(
                    found_before_repair,
                    "declared_and_found",
                    [
                        quality.count_where(
                            "declared_le_recovered", F.col("date_and_time") > F.col("recovery_date")
                        )
                    ],
                ),
                quality.check_report(tables["declared_and_found"], "declared_and_found", found_checks()),
            ]
        )
