"""Profiles and validation of the raw sources, before anything is built from them.

Profiles read each source with the schema stored in its files, so every column
is seen as exported. Each profile is one aggregate per source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.functions.timeparse import is_valid_instant_text, text_day
from quaystar.operators import profiling
from quaystar.sources.raw import read_source
from quaystar.sources.schemas import (
    COUNTY_TEMPERATURES,
    FOUND_REPORTS,
    LOSS_REPORTS,
    RAW_SOURCES,
    REPORT_COLUMN_RULES,
    STATION_REGISTRY,
)

# Candidate natural keys of each raw source.
CANDIDATE_KEYS = {
    STATION_REGISTRY: ["fields.uic_code"],
    LOSS_REPORTS: ["date", "code_uic", "nature_objets"],
    FOUND_REPORTS: ["date", "code_uic", "nature_objets", "type_objets"],
    COUNTY_TEMPERATURES: ["date", "code_insee_departement"],
}


def _raw(spark: SparkSession, sources_dir: str, name: str) -> DataFrame:
    return read_source(spark, sources_dir, name, declared=False)


def profile_row_counts(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Rows of each raw source, repeats included."""
    return profiling.union_all([profiling.row_count(_raw(spark, sources_dir, n), n) for n in RAW_SOURCES])


def profile_null_counts(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Missing values per column of each raw source; registry ``fields`` members appear as ``fields.member``."""
    frames = []
    for n in RAW_SOURCES:
        expand = ["fields"] if n == STATION_REGISTRY else []
        frames.append(profiling.null_counts(_raw(spark, sources_dir, n), n, expand))
    return profiling.union_all(frames)


def profile_duplicate_rows(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Surplus identical rows in each raw source, nested values compared whole."""
    return profiling.union_all([profiling.duplicate_rows(_raw(spark, sources_dir, n), n) for n in RAW_SOURCES])


def profile_duplicate_keys(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Surplus rows over each source's candidate key, showing whether a natural key exists."""
    return profiling.union_all(
        [profiling.duplicate_keys(_raw(spark, sources_dir, n), n, CANDIDATE_KEYS[n]) for n in RAW_SOURCES]
    )


def profile_date_range(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Earliest and latest calendar day of each time column; malformed texts and NULLs ignored.

    A report time contributes the day written before its 'T', which is its local day.
    """
    loss = _raw(spark, sources_dir, LOSS_REPORTS)
    found = _raw(spark, sources_dir, FOUND_REPORTS)
    temps = _raw(spark, sources_dir, COUNTY_TEMPERATURES)
    return profiling.union_all(
        [
            profiling.date_range(loss, LOSS_REPORTS, [("date", text_day("date"))]),
            profiling.date_range(
                found,
                FOUND_REPORTS,
                [("date", text_day("date")), ("date_restitution", text_day("date_restitution"))],
            ),
            profiling.date_range(temps, COUNTY_TEMPERATURES, [("date", F.col("date").cast("date"))]),
        ]
    )


def _invalid(column: str, type_name: str, stored_type: str) -> F.Column:
    c = F.col(column)
    if type_name == "timestamp":
        return c.isNotNull() & ~is_valid_instant_text(c)
    if type_name == "string" or stored_type == type_name:
        return F.lit(False)
    return c.isNotNull() & c.try_cast(type_name).isNull()


def source_validation_report(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Per source column: whether the declared schema requires it, NULLs, and values that do not parse.

    A report time is valid only as ``YYYY-MM-DDTHH:MM:SS`` plus a ``+HH:MM`` or
    ``-HH:MM`` offset naming a real calendar time; text columns never fail to parse,
    and columns already stored with their declared type have nothing to parse.
    """
    frames = []
    for source, rules in REPORT_COLUMN_RULES.items():
        df = _raw(spark, sources_dir, source)
        stored = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        aggs = []
        for i, (c, _, t) in enumerate(rules):
            aggs += [
                F.count_if(F.col(c).isNull()).alias(f"_n{i}"),
                F.count_if(_invalid(c, t, stored[c])).alias(f"_i{i}"),
            ]
        rows = [
            F.struct(
                F.lit(source).alias("source"),
                F.lit(c).alias("column_name"),
                F.lit(required).alias("required"),
                F.col(f"_n{i}").alias("null_count"),
                F.col(f"_i{i}").alias("invalid_count"),
            )
            for i, (c, required, _) in enumerate(rules)
        ]
        frames.append(df.agg(*aggs).select(F.inline(F.array(*rows))))
    return profiling.union_all(frames)
