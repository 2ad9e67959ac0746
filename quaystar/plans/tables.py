"""The star-schema tables and their inputs as queries over a folder of raw sources.

The typed inputs are lazy. The four tables are checked, written on their own and read
back, so a faulty source fails the query of the table it spoils.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaystar.plans.lost_property import LostPropertySources, flatten_registry, repaired_temperatures_reported, typed_found_reports
from quaystar.plans.star_schema import build_table
from quaystar.sources.exports import published_reports


def loss_reports_typed_load(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Loss reports with project names, parsed instants and the missing-station fill."""
    return LostPropertySources(spark, sources_dir).typed_loss


def found_reports_typed_load(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Found-item reports with project names, parsed instants and the missing-station fill."""
    return LostPropertySources(spark, sources_dir).typed_found


def published_reports_load(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Loss and found reports from the files that the service publishes, in one typed table."""
    reports = published_reports(spark.read.parquet(f"{sources_dir}/export_files.parquet"))
    return typed_found_reports(reports, "file_name", "source")


def station_registry_flatten(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The eleven used registry fields as typed columns, with no default row and no checks."""
    return flatten_registry(LostPropertySources(spark, sources_dir).raw_registry)


def temperature_range_repair(spark: SparkSession, sources_dir: str) -> DataFrame:
    """County temperatures with project names, maxima below the minimum raised to it.

    The number of repaired rows is counted and logged as a side output; see
    ``repaired_temperatures_reported``.
    """
    repaired, _ = repaired_temperatures_reported(LostPropertySources(spark, sources_dir).raw_temperatures)
    return repaired


def stations_dimension(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The stations dimension with its default member."""
    return build_table(spark, sources_dir, "stations")


def time_dimension(spark: SparkSession, sources_dir: str) -> DataFrame:
    """One row per distinct observed instant with its local calendar parts."""
    return build_table(spark, sources_dir, "time")


def loss_declaration_fact(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The loss fact, with temperatures and unique ids."""
    return build_table(spark, sources_dir, "loss_declaration")


def declared_and_found_fact(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The found-item fact, with repaired recovery times, delays, temperatures and unique ids."""
    return build_table(spark, sources_dir, "declared_and_found")


def data_quality_report(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Every run-time check of the build as rows of table, check, observed value and result."""
    return LostPropertySources(spark, sources_dir).quality_report()
