"""Column types inferred from the delimited text that the service publishes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.functions.timeparse import is_valid_instant_text
from quaystar.sources.exports import parsed_files

#: Columns of codes, kept as text so that their leading zeros survive.
PINNED = ("Code UIC", "Code INSEE département")


def exported_values(exports: DataFrame) -> DataFrame:
    """``source``, ``column_name`` and ``value`` of every field, and one empty value per column of each file."""
    fields = parsed_files(exports, "source").select("source", F.explode("record").alias("column_name", "value"))
    return fields.fillna("", "value")


def raw_text_type_inference(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Per source and column of the exported text: the narrowest type that all values fit, codes pinned to text."""
    exports = spark.read.parquet(f"{sources_dir}/export_files.parquet").where("source <> 'station_registry'")
    value = F.col("value")
    a_day = value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).isNotNull()
    fits = {
        "bigint": value.rlike(r"\A-?[0-9]+\z"),
        "double": value.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"),
        "date": a_day,
        "timestamp": is_valid_instant_text("value"),
    }
    filled = value != ""
    found = exported_values(exports).groupBy("source", "column_name").agg(
        F.count_if(filled).alias("non_empty_values"),
        F.count_if(value.rlike(r"\A0[0-9]+\z")).alias("leading_zero_values"),
        *(F.bool_and(F.when(filled, fit)).alias(kind) for kind, fit in fits.items()),
    )
    inferred = F.coalesce(*(F.when(F.col(kind), F.lit(kind)) for kind in fits), F.lit("string"))
    pinned = F.col("column_name").isin(*PINNED)
    return found.select(
        "source", "column_name", inferred.alias("inferred_type"), pinned.alias("pinned"),
        F.when(pinned, "string").otherwise(inferred).alias("final_type"), "non_empty_values", "leading_zero_values",
    )
