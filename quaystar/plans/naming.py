"""Station codes tied together by the names typed beside them.

Reports and the registry pair a station code with a name. Codes seen with the same
name (after normalisation) are linked, and linked codes form components: a
component of several codes exposes a name shared by stations or a station
recorded under several codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.functions.text import normalised_name
from quaystar.operators.components import connected_components
from quaystar.plans.lost_property import LostPropertySources


def code_name_pairs(sources: LostPropertySources) -> DataFrame:
    """Distinct (code, name) pairs of the registry and both report tables, NULLs kept for codes."""
    registry = sources.raw_registry.select(
        F.col("fields.uic_code").alias("code"), F.col("fields.alias_libelle_noncontraint").alias("name")
    )
    loss = sources.raw_loss.select(F.col("code_uic").alias("code"), F.col("gare").alias("name"))
    found = sources.raw_found.select(F.col("code_uic").alias("code"), F.col("gare").alias("name"))
    return registry.unionByName(loss).unionByName(found).where(F.col("code").isNotNull()).distinct()


def station_code_components(sources: LostPropertySources) -> DataFrame:
    """Every non-NULL code with the smallest code of its name-linked component and the component size.

    Pairs are deduplicated before normalisation, and names are normalised once each,
    so a name typed on millions of reports costs one UDF call.
    """
    pairs = code_name_pairs(sources)
    names = pairs.where(F.col("name").isNotNull()).select("name").distinct()
    keys = names.withColumn("key", normalised_name("name"))
    edges = pairs.join(keys, "name").select(F.col("code").alias("id"), "key").where(F.col("key").isNotNull())
    nodes = pairs.select(F.col("code").alias("id"))
    return connected_components(nodes, edges).select(
        F.col("id").alias("code_uic"), "component", F.col("component_size").cast("bigint")
    )


def station_code_name_components(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Station codes grouped by shared normalised names, with each group's smallest code and size."""
    return station_code_components(LostPropertySources(spark, sources_dir))
