"""Analytical queries over the lost-property star schema.

Each query function takes a Spark session and the folder of raw sources and
returns a lazy DataFrame. The facts and dimensions are built on the fly from the
sources (see ``LostPropertySources``); ``*_from`` variants take the tables
themselves, for instance as read back from a written star schema.

Calendar parts of a fact row are those of its time dimension row. The time
dimension is derived from the same raw instants with the same function, so every
non-NULL fact instant has exactly one row there; the parts are therefore computed
directly from the fact's instant, which gives the same rows as the join without
shuffling two tables that both grow with the reports. ``attach_time_parts``
performs the real join when a written time table is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystar.functions.timeparse import LOCAL_ZONE, calendar_parts, hours_between, local_day
from quaystar.operators.aggregates import counts_side_by_side, group_count, group_rate, top_k, with_share
from quaystar.plans.lost_property import DEFAULT_MEMBER, LostPropertySources



def _real_station() -> Column:
    return F.col("station_id") != F.lit(DEFAULT_MEMBER)


def _recovered() -> Column:
    return F.col("recovery_date").isNotNull()


def attach_time_parts(
    fact: DataFrame, parts: Sequence[str], time: DataFrame | None = None, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Add calendar ``parts`` of each row's ``date_and_time``; NULL instants get NULL parts.

    With ``time`` the parts come from a left join with that table on the instant;
    without it they are derived from the instant, which is equivalent for a time
    dimension built from the same reports and needs no shuffle.
    """
    if time is not None:
        return fact.join(time.select("date_and_time", *parts), "date_and_time", "left")
    derived = calendar_parts("date_and_time", zone)
    return fact.withColumns({p: derived[p] for p in parts})


def attach_station_attributes(fact: DataFrame, stations: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Look up station attributes by id, keeping every fact row (the dimension is a bounded lookup)."""
    return fact.join(stations.select("station_id", *attributes), "station_id", "left")


# ---------------------------------------------------------------- rankings


def top_stations_by_losses_from(loss_fact: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    named = attach_station_attributes(loss_fact.where(_real_station()), stations, ["station_name"])
    return top_k(group_count(named, ["station_name"]), "count", ["station_name"], k)


def top_stations_by_losses(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The ten station names with the most loss declarations, the default member excluded.

    Stations sharing a name form one group; ties go to the name first in order.
    """
    s = LostPropertySources(spark, sources_dir)
    return top_stations_by_losses_from(s.loss_fact, s.stations)


def top_years_by_losses_from(loss_fact: DataFrame, time: DataFrame | None = None, k: int = 10) -> DataFrame:
    with_year = attach_time_parts(loss_fact, ["year"], time)
    return top_k(group_count(with_year, ["year"]), "count", ["year"], k)


def top_years_by_losses(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The ten local calendar years with the most loss declarations, the default member included."""
    return top_years_by_losses_from(LostPropertySources(spark, sources_dir).loss_fact)


def top_stations_by_found_items(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The ten station names where the most items were found, the default member excluded."""
    s = LostPropertySources(spark, sources_dir)
    named = attach_station_attributes(s.found_fact.where(_real_station()), s.stations, ["station_name"])
    return top_k(group_count(named, ["station_name"], "found_items"), "found_items", ["station_name"])


def top_property_natures_by_losses(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The ten fine property natures most often declared lost."""
    fact = LostPropertySources(spark, sources_dir).loss_fact
    return top_k(group_count(fact, ["property_nature"], "losses"), "losses", ["property_nature"])


# ---------------------------------------------------------------- recovery rates


def recovery_rate_by_station_from(found_fact: DataFrame, stations: DataFrame) -> DataFrame:
    named = attach_station_attributes(found_fact.where(_real_station()), stations, ["station_name"])
    rates = group_rate(named, ["station_name"], _recovered(), "_items", "_recovered", "recovery_rate_pct")
    return (
        rates.where(F.col("_recovered") > 0)
        .select("station_name", "recovery_rate_pct")
        .orderBy(F.col("recovery_rate_pct").desc(), F.col("station_name").asc_nulls_last())
    )


def recovery_rate_by_station(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Percentage of found items returned to their owners per station name, highest first.

    Names with no recovered item are left out; the default member is excluded.
    """
    s = LostPropertySources(spark, sources_dir)
    return recovery_rate_by_station_from(s.found_fact, s.stations)


def recovery_rate_by_property_type(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Found items, recovered items and their percentage per coarse property type."""
    fact = LostPropertySources(spark, sources_dir).found_fact
    return group_rate(fact, ["property_type"], _recovered(), "found_items", "recovered", "recovery_rate_pct")


def recovery_rate_by_year(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Found items, recovered items and their percentage per local calendar year of declaration."""
    fact = attach_time_parts(LostPropertySources(spark, sources_dir).found_fact, ["year"])
    return group_rate(fact, ["year"], _recovered(), "found_items", "recovered", "recovery_rate_pct")


def recovery_rate_by_hour(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Found items, recovered items and their percentage per local hour of declaration."""
    fact = attach_time_parts(LostPropertySources(spark, sources_dir).found_fact, ["hour"])
    return group_rate(fact, ["hour"], _recovered(), "found_items", "recovered", "recovery_rate_pct")


def recovery_rate_by_station_category(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Found items, recovered items and their percentage per station traffic category."""
    s = LostPropertySources(spark, sources_dir)
    fact = attach_station_attributes(s.found_fact, s.stations, ["station_category"])
    return group_rate(fact, ["station_category"], _recovered(), "found_items", "recovered", "recovery_rate_pct")


def monthly_found_and_recovered(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Found items and recovered items per local year and month of declaration."""
    fact = attach_time_parts(LostPropertySources(spark, sources_dir).found_fact, ["year", "month"])
    return fact.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("found_items"), F.count_if(_recovered()).alias("recovered")
    )


def recovery_delay_by_property_type(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Recovered items and the shortest and longest delay before recovery per property type."""
    fact = LostPropertySources(spark, sources_dir).found_fact.where(F.col("delay_before_recovery").isNotNull())
    return fact.groupBy("property_type").agg(
        F.count(F.lit(1)).alias("recovered"),
        F.min("delay_before_recovery").alias("min_delay_hours"),
        F.max("delay_before_recovery").alias("max_delay_hours"),
    )


# ---------------------------------------------------------------- loss breakdowns


def losses_by_property_type(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Loss declarations per coarse property type with each type's share of all declarations."""
    fact = LostPropertySources(spark, sources_dir).loss_fact
    return with_share(group_count(fact, ["property_type"], "losses"), "losses", "share_pct")


def losses_by_year_month(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Loss declarations per local calendar year and month."""
    fact = attach_time_parts(LostPropertySources(spark, sources_dir).loss_fact, ["year", "month"])
    return group_count(fact, ["year", "month"], "losses")


def losses_by_weekday_and_hour(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Loss declarations per local weekday (Mon to Sun) and hour of day."""
    fact = attach_time_parts(LostPropertySources(spark, sources_dir).loss_fact, ["weekday", "hour"])
    return group_count(fact, ["weekday", "hour"], "losses")


def losses_by_station_category(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Loss declarations and distinct declaring stations per station traffic category."""
    s = LostPropertySources(spark, sources_dir)
    fact = attach_station_attributes(s.loss_fact, s.stations, ["station_category"])
    return fact.groupBy("station_category").agg(
        F.count(F.lit(1)).alias("losses"), F.count_distinct("station_id").alias("stations")
    )


def losses_by_county(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Loss declarations per county of the declaring station."""
    s = LostPropertySources(spark, sources_dir)
    fact = attach_station_attributes(s.loss_fact, s.stations, ["station_county_code", "station_county_name"])
    return group_count(fact, ["station_county_code", "station_county_name"], "losses")


def losses_with_temperature_by_year(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Loss declarations per local year and how many of them carry a county temperature."""
    fact = attach_time_parts(LostPropertySources(spark, sources_dir).loss_fact, ["year"])
    has_temperature = (
        F.col("min_temperature").isNotNull()
        | F.col("max_temperature").isNotNull()
        | F.col("avg_temperature").isNotNull()
    )
    return fact.groupBy("year").agg(
        F.count(F.lit(1)).alias("losses"), F.count_if(has_temperature).alias("with_temperature")
    )


def losses_by_temperature_band(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Loss declarations per whole-degree band (floor) of the day's average county temperature."""
    fact = LostPropertySources(spark, sources_dir).loss_fact
    band = F.floor(F.col("avg_temperature")).cast("int")
    return group_count(fact.withColumn("band", band), ["band"], "losses")


def losses_by_station_and_year(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Loss declarations per station and local calendar year, the default member excluded."""
    fact = attach_time_parts(LostPropertySources(spark, sources_dir).loss_fact.where(_real_station()), ["year"])
    return group_count(fact, ["station_id", "year"], "losses")


def missing_station_share_by_year(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Per local year: declarations, those naming no station, and their percentage."""
    fact = attach_time_parts(LostPropertySources(spark, sources_dir).loss_fact, ["year"])
    return group_rate(fact, ["year"], ~_real_station(), "losses", "without_station", "without_station_pct")


# ---------------------------------------------------------------- losses beside found items


def _day_counts(fact: DataFrame, name: str) -> DataFrame:
    days = fact.select(local_day("date_and_time").alias("day")).where(F.col("day").isNotNull())
    return group_count(days, ["day"], name)


def daily_loss_and_found_counts(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Loss declarations and found items per local calendar day, a missing side counting 0."""
    s = LostPropertySources(spark, sources_dir)
    return counts_side_by_side(_day_counts(s.loss_fact, "losses"), _day_counts(s.found_fact, "found"), ["day"], "losses", "found")


def losses_and_found_by_station(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Loss declarations beside found items per station id, the default member included."""
    s = LostPropertySources(spark, sources_dir)
    return counts_side_by_side(
        group_count(s.loss_fact, ["station_id"], "losses"),
        group_count(s.found_fact, ["station_id"], "found"),
        ["station_id"],
        "losses",
        "found",
    )


# ---------------------------------------------------------------- estimates


def approx_distinct_natures_per_station(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Per station: exact loss declarations and an estimate of the distinct property natures.

    HyperLogLog++ keeps a fixed-size sketch per station and merges sketches across
    tasks, so the state per group does not grow with its rows; 1% relative standard
    deviation keeps the estimate well within 5%.
    """
    fact = LostPropertySources(spark, sources_dir).loss_fact
    return fact.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("losses"),
        F.approx_count_distinct("property_nature", 0.01).alias("distinct_natures"),
    )


def approx_distinct_stations_per_day(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Per local day: rows of both facts and an estimate of the distinct stations among them."""
    s = LostPropertySources(spark, sources_dir)
    rows = (
        s.loss_fact.select(local_day("date_and_time").alias("day"), "station_id")
        .unionByName(s.found_fact.select(local_day("date_and_time").alias("day"), "station_id"))
        .where(F.col("day").isNotNull())
    )
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("station_id", 0.01).alias("stations")
    )


def approx_recovery_delay_quantiles(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Per property type: recovered items and the 50th, 90th and 99th percentile delay.

    ``percentile_approx`` keeps a mergeable quantile summary per group; accuracy
    10000 bounds the rank error at 0.01% of the group, and each result is a delay
    that occurs in the data.
    """
    fact = LostPropertySources(spark, sources_dir).found_fact.where(F.col("delay_before_recovery").isNotNull())
    q = F.percentile_approx("delay_before_recovery", [0.5, 0.9, 0.99], 10000)
    return (
        fact.groupBy("property_type")
        .agg(F.count(F.lit(1)).alias("recovered"), q.alias("_q"))
        .select(
            "property_type",
            "recovered",
            F.col("_q")[0].alias("p50_hours"),
            F.col("_q")[1].alias("p90_hours"),
            F.col("_q")[2].alias("p99_hours"),
        )
    )


def approx_heavy_hitter_stations(spark: SparkSession, sources_dir: str, share: float = 0.01) -> DataFrame:
    """Stations that each hold at least ``share`` of the loss declarations naming a station.

    Counts per station come from a partial aggregation whose state is one counter
    per station, bounded by the registry, so they are exact at no extra cost; exact
    counts meet any error bound an estimate would have to.
    """
    fact = LostPropertySources(spark, sources_dir).loss_fact.where(_real_station())
    counts = group_count(fact, ["station_id"], "est_losses")
    total = F.sum("est_losses").over(Window.partitionBy())
    return (
        counts.withColumn("_n", total)
        .where(F.col("est_losses") >= F.lit(share) * F.col("_n"))
        .select("station_id", "est_losses")
    )


# ---------------------------------------------------------------- source diagnostics


def temperature_repairs_by_county(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Temperature rows per county and those whose maximum lies strictly below the minimum."""
    raw = LostPropertySources(spark, sources_dir).raw_temperatures
    return raw.groupBy(F.col("code_insee_departement").alias("county_code")).agg(
        F.count(F.lit(1)).alias("days"), F.count_if(F.col("tmax_c") < F.col("tmin_c")).alias("repaired")
    )


def temperature_key_duplicates(spark: SparkSession, sources_dir: str) -> DataFrame:
    """County and day pairs held by more than one temperature row; empty when the join adds no rows."""
    raw = LostPropertySources(spark, sources_dir).raw_temperatures
    return (
        raw.groupBy("date", F.col("code_insee_departement").alias("county_code"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def station_name_collisions(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Station names carried by two or more registry stations, with those ids sorted."""
    stations = LostPropertySources(spark, sources_dir).stations.where(_real_station())
    return (
        stations.groupBy("station_name")
        .agg(F.array_sort(F.collect_set("station_id")).alias("station_ids"))
        .withColumn("station_count", F.size("station_ids").cast("bigint"))
        .where(F.col("station_count") >= 2)
        .select("station_name", "station_count", "station_ids")
    )


def orphan_station_codes(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Report rows per source and station code that the registry lacks (rows the facts drop)."""
    s = LostPropertySources(spark, sources_dir)
    known = s.raw_registry.select(F.col("fields.uic_code").alias("code_uic")).where(F.col("code_uic").isNotNull())
    reports = (
        s.raw_loss.select(F.lit("loss_reports").alias("source"), "code_uic")
        .unionByName(s.raw_found.select(F.lit("found_reports").alias("source"), "code_uic"))
        .where(F.col("code_uic").isNotNull())
    )
    orphans = reports.join(known.distinct(), "code_uic", "left_anti")
    return group_count(orphans, ["source", "code_uic"], "rows")


def found_items_needing_repair(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Found items whose recovery time is strictly earlier than their declaration, as loaded."""
    typed = LostPropertySources(spark, sources_dir).typed_found
    return typed.where(F.col("recovery_date") < F.col("date_and_time")).select(
        "date_and_time",
        "recovery_date",
        "station_id",
        "property_nature",
        "property_type",
        hours_between("recovery_date", "date_and_time").cast("double").alias("early_hours"),
    )
