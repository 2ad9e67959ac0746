"""One report that answers the main business questions from a written star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystar.operators.profiling import union_all
from quaystar.plans import analytics
from quaystar.plans.lost_property import LostPropertySources
from quaystar.plans.star_schema import TABLES, build_from_sources, read_star_table, written_row_counts
from quaystar.workspace import fresh_dir


def _section(name: str, lines: DataFrame, label: str, value: str, *order: F.Column) -> DataFrame:
    """Lines of one section, numbered from 1; each section has at most one line per station."""
    place = F.row_number().over(Window.partitionBy("section").orderBy(*order))
    return lines.withColumn("section", F.lit(name)).select(
        "section", place.alias("position"), F.col(label).cast("string").alias("label"), F.col(value).cast("double").alias("value")
    )


def report_from(spark: SparkSession, root: str) -> DataFrame:
    """Row counts, top stations, top years and recovery rates of the tables under ``root``."""
    stations, time, losses, found = (read_star_table(spark, root, t.name) for t in TABLES)
    ranked = lambda value, name: (F.desc(value), F.asc_nulls_last(name))
    listed = F.array_position(F.array(*(F.lit(t.name) for t in TABLES)), F.col("table_name"))
    return union_all(
        [
            _section("row_counts", written_row_counts(spark, root), "table_name", "row_count", listed),
            _section("top_stations", analytics.top_stations_by_losses_from(losses, stations), "station_name", "count", *ranked("count", "station_name")),
            _section("top_years", analytics.top_years_by_losses_from(losses, time), "year", "count", *ranked("count", "year")),
            _section("recovery_rates", analytics.recovery_rate_by_station_from(found, stations), "station_name", "recovery_rate_pct", *ranked("recovery_rate_pct", "station_name")),
        ]
    )


def written_star_schema_report(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Build and write the star schema, then report from its files only."""
    root = fresh_dir(spark, "star_schema")
    build_from_sources(LostPropertySources(spark, sources_dir), root)
    return report_from(spark, root)
