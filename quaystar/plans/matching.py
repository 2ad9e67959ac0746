"""Which found item answers which declared loss, though the reports share no key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.functions.numeric import clamp_lower_bound
from quaystar.operators.matching import match_in_time
from quaystar.plans.lost_property import DEFAULT_MEMBER, LostPropertySources

#: A loss and an item can belong together when station, type and nature are the same.
ALIKE = ("station_id", "property_type", "property_nature")
WITHIN_HOURS = 720


def distinct_items(typed_found: DataFrame) -> DataFrame:
    """Found items entered twice made one, with their earliest recovery, raised to the declaration if earlier."""
    items = typed_found.groupBy("date_and_time", *ALIKE).agg(F.min("recovery_date").alias("recovery_date"))
    return items.withColumn("recovery_date", clamp_lower_bound("date_and_time", "recovery_date"))


def match_losses(typed_loss: DataFrame, typed_found: DataFrame, within_hours: int = WITHIN_HOURS) -> DataFrame:
    """Every loss with ``found_date`` and ``recovery_date`` of the item that answers it, NULL if none.

    Items are taken in order of time; each answers the nearest loss of the same station, type and nature
    that is still open and at most ``within_hours`` away. Losses and items without a time or a station fit nothing.
    """
    can_match = F.col("date_and_time").isNotNull() & (F.col("station_id") != DEFAULT_MEMBER)
    for kind in ("property_type", "property_nature"):
        can_match &= F.col(kind).isNotNull()
    time = F.unix_micros("date_and_time").alias("time")
    losses = typed_loss.select("date_and_time", *ALIKE)
    asks = losses.where(can_match).select(*ALIKE, time)
    answers = distinct_items(typed_found.where(can_match)).select(*ALIKE, time, F.unix_micros("recovery_date").alias("detail"))
    matched = match_in_time(asks, answers, ALIKE, within_hours).select(
        F.timestamp_micros("time").alias("date_and_time"),
        *ALIKE,
        F.timestamp_micros("answer_time").alias("found_date"),
        F.timestamp_micros("answer_detail").alias("recovery_date"),
    )
    nothing = F.lit(None).cast("timestamp")
    return matched.unionByName(losses.where(~can_match).withColumns({"found_date": nothing, "recovery_date": nothing}))


def loss_found_matching(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Every declared loss beside the found item that most plausibly answers it."""
    sources = LostPropertySources(spark, sources_dir)
    return match_losses(sources.typed_loss, sources.typed_found)
