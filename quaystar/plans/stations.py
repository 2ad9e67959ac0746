"""Tables behind station dashboards: every station has its rows, also where nothing was reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystar.functions.numeric import percentage
from quaystar.functions.timeparse import LOCAL_ZONE, local_day
from quaystar.operators.aggregates import deal_by_key
from quaystar.plans.lost_property import DEFAULT_MEMBER, LostPropertySources


def _real_stations(stations: DataFrame, *columns: str) -> DataFrame:
    return stations.where(F.col("station_id") != DEFAULT_MEMBER).select("station_id", *columns)


def monthly_dashboard(loss_fact: DataFrame, found_fact: DataFrame, stations: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """One row per station and month with reports anywhere: losses, found and recovered items, and trends.

    ``losses_12_months`` covers the month and the eleven before it; ``losses_change_pct`` compares with
    the same month a year before and is NULL where that has no losses or no row. Both go by the
    calendar, so a month in which no station reported anything counts as empty.
    """
    month = F.trunc(local_day("date_and_time", zone), "month").alias("month")
    flag = lambda condition: condition.cast("int")
    losses = loss_fact.select("station_id", month, F.lit(1).alias("loss"), F.lit(0).alias("found"), F.lit(0).alias("back"))
    found = found_fact.select("station_id", month, F.lit(0).alias("loss"), F.lit(1).alias("found"), flag(F.col("recovery_date").isNotNull()).alias("back"))
    counts = losses.unionByName(found).where("month is not null").groupBy("station_id", "month").agg(
        F.sum("loss").alias("losses"), F.sum("found").alias("found_items"), F.sum("back").alias("recovered")
    )
    months = counts.agg(F.collect_set("month").alias("months"))  # one row, as long as the calendar
    grid = _real_stations(stations, "station_name").join(F.broadcast(months)).withColumn("month", F.explode("months")).drop("months")
    filled = grid.join(counts, ["station_id", "month"], "left").fillna(0, ["losses", "found_items", "recovered"])

    by_month = Window.partitionBy("station_id").orderBy(F.year("month") * 12 + F.month("month"))
    year_before = F.sum("losses").over(by_month.rangeBetween(-12, -12))
    return filled.select(
        "station_id",
        "month",
        "station_name",
        "losses",
        "found_items",
        "recovered",
        F.sum("losses").over(by_month.rangeBetween(-11, 0)).alias("losses_12_months"),
        percentage(F.col("losses") - year_before, year_before).alias("losses_change_pct"),
    )


def station_monthly_dashboard(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Monthly losses, found and recovered items of every station, with twelve-month totals and yearly change."""
    s = LostPropertySources(spark, sources_dir)
    return monthly_dashboard(s.loss_fact, s.found_fact, s.stations)


def recovery_outlook(found_fact: DataFrame, stations: DataFrame, enough: int = 30) -> DataFrame:
    """How often and how fast items go back, for every station and kind of property.

    A station's own items answer where there are ``enough`` of the kind, else those of all stations
    of its category, else those of the whole network; ``basis`` names the group used.
    """
    kind = ["property_type", "property_nature"]
    real = _real_stations(stations, "station_category")
    rows = found_fact.where(F.col("station_id") != DEFAULT_MEMBER).select("station_id", *kind, "recovery_date", "delay_before_recovery")
    delays = rows.join(real, "station_id").groupBy("station_id", "station_category", *kind, "delay_before_recovery").agg(
        F.count(F.lit(1)).alias("items"), F.count("recovery_date").alias("back")
    )

    def of_group(*keys: str) -> DataFrame:
        """Counts and exact median per group, from items counted by delay."""
        return delays.groupBy(*keys, *kind).agg(F.struct(
            F.sum("items").alias("found_items"),
            F.sum("back").alias("recovered"),
            F.percentile("delay_before_recovery", 0.5, F.col("items")).alias("median_delay_hours"),
        ).alias("_".join(["of", *keys])))

    network = of_group().withColumnRenamed("of", "of_network")
    every = real.join(F.broadcast(network.agg(F.collect_list(F.struct(*kind, "of_network")).alias("kinds"))))
    every = every.select("station_id", "station_category", F.inline("kinds"))
    by_category = of_group("station_category").withColumnsRenamed({c: f"same_{c}" for c in ("station_category", *kind)})
    same = F.col("station_category").eqNullSafe(F.col("same_station_category"))
    for column in kind:
        same &= F.col(column) == F.col(f"same_{column}")
    known = every.join(by_category, same, "left")
    known = known.join(of_group("station_id"), ["station_id", *kind], "left")

    has = lambda group: F.col(f"{group}.found_items") >= enough
    pick = lambda station, category, network: F.when(has("of_station_id"), station).when(has("of_station_category"), category).otherwise(network)
    chosen = pick(F.col("of_station_id"), F.col("of_station_category"), F.col("of_network"))
    return known.withColumn("basis", pick(F.lit("station"), F.lit("category"), F.lit("network"))).withColumn("chosen", chosen).select(
        "station_id", *kind, "basis", "chosen.found_items", "chosen.recovered",
        percentage("chosen.recovered", "chosen.found_items").alias("recovery_rate_pct"),
        "chosen.median_delay_hours",
    )


def recovery_guidance(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Chance and usual delay of getting an item back, for every station and kind of property."""
    s = LostPropertySources(spark, sources_dir)
    return recovery_outlook(s.found_fact, s.stations)


def leads_for_train_losses(typed_loss: DataFrame, typed_found: DataFrame, stations: DataFrame, days: int = 7, leads: int = 5) -> DataFrame:
    """For each day and kind of property lost at no known station: where most such items turned up in the ``days`` from then on.

    Items entered twice count once. Items are counted per day and station first, and each count is
    then added to the days whose losses it can answer, all where the items of a station and kind are together.
    As each count becomes ``days`` rows there, that many times more tasks share them.
    """
    kind = ["property_type", "property_nature"]
    lost = typed_loss.where((F.col("station_id") == DEFAULT_MEMBER) & F.col("date_and_time").isNotNull())
    losses = lost.groupBy(local_day("date_and_time").alias("day"), *kind).agg(F.count(F.lit(1)).alias("losses"))
    names = _real_stations(stations, "station_name")
    items = typed_found.where("date_and_time is not null").select("date_and_time", "station_id", *kind)
    items = items.join(names.select("station_id"), "station_id", "left_semi")
    items = deal_by_key(items, "station_id", *kind, times=days).distinct()
    daily = items.groupBy(local_day("date_and_time").alias("found_day"), "station_id", *kind).agg(F.count(F.lit(1)).alias("n"))
    answered = F.explode(F.sequence(F.date_sub("found_day", days - 1), "found_day")).alias("day")
    weekly = daily.select("station_id", *kind, "n", answered).groupBy("day", *kind, "station_id").agg(F.sum("n").alias("found_items"))
    best = Window.partitionBy("day", *kind).orderBy(F.desc("found_items"), "station_id")
    ranked = weekly.join(losses, ["day", *kind]).withColumn("position", F.row_number().over(best)).where(F.col("position") <= leads)
    return ranked.join(names, "station_id").select("day", *kind, "position", "station_id", "station_name", "found_items", "losses")


def train_loss_station_leads(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The stations to ask first about something lost on a train."""
    s = LostPropertySources(spark, sources_dir)
    return leads_for_train_losses(s.typed_loss, s.typed_found, s.stations)


def _total(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0.0))


def losses_by_weather(typed_loss: DataFrame, stations: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Losses of each kind per day and county, and how many more there are per degree of warmth.

    The slope is that of a regression within counties, days without a loss included. Those need no rows:
    as temperatures less their county's mean add up to zero, only days with losses add to the numerator.
    """
    days = temperatures.where("avg_temperature is not null").groupBy("county_code", "date").agg(
        F.avg(F.col("avg_temperature").cast("double")).alias("warmth")
    )
    in_county = Window.partitionBy("county_code")
    varies = F.max("warmth").over(in_county) > F.min("warmth").over(in_county)
    days = days.select("county_code", "date", F.when(varies, F.col("warmth") - F.avg("warmth").over(in_county)).otherwise(0.0).alias("t"))
    span = days.agg(F.count(F.lit(1)).alias("county_days"), _total(F.col("t") * F.col("t")).alias("spread"))
    lost = typed_loss.join(stations.select("station_id", F.col("station_county_code").alias("county_code")), "station_id")
    counted = lost.groupBy("property_type", "property_nature", "county_code", local_day("date_and_time").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    kinds = counted.join(days, ["county_code", "date"]).groupBy("property_type", "property_nature").agg(
        F.sum("n").alias("losses"), F.sum(F.col("n") * F.col("t")).alias("shared")
    )
    return kinds.join(F.broadcast(span)).select(
        "property_type",
        "property_nature",
        "losses",
        (F.col("losses") / F.col("county_days")).alias("losses_per_county_day"),
        F.when(F.col("spread") > 0, F.col("shared") / F.col("spread")).alias("change_per_degree"),
    )


def weather_effect_on_losses(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Kinds of property lost more on warm or on cold days."""
    s = LostPropertySources(spark, sources_dir)
    return losses_by_weather(s.typed_loss, s.stations, s.temperatures)
