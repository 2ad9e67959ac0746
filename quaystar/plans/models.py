"""Learned and forecast quantities over the lost-property facts.

* A recovery-likelihood model: logistic regression (Spark MLlib) on the kind of
  object, the station's traffic category and the local hour and weekday of the
  declaration, trained on past years and scored on the last one.
* A daily loss-volume forecast per station: the mean count of the same weekday
  over the last weeks of history, projected over the coming weeks.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.functions.timeparse import calendar_parts, local_day
from quaystar.plans.lost_property import DEFAULT_MEMBER, LostPropertySources

CATEGORICAL_FEATURES = ["property_type", "property_nature", "station_category", "hour_text", "weekday"]


def recovery_features(found_fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Found items with a declaration instant, their label and the model's input columns."""
    parts = calendar_parts("date_and_time")
    return (
        found_fact.where(F.col("date_and_time").isNotNull())
        .join(stations.select("station_id", "station_category"), "station_id", "left")
        .select(
            "date_and_time",
            "station_id",
            "property_nature",
            "property_type",
            F.col("recovery_date").isNotNull().alias("recovered"),
            F.col("recovery_date").isNotNull().cast("double").alias("label"),
            parts["year"].alias("year"),
            parts["hour"].cast("string").alias("hour_text"),
            parts["weekday"].alias("weekday"),
            F.coalesce("station_category", F.lit("unknown")).alias("station_category"),
        )
    )


def recovery_pipeline() -> Pipeline:
    """Index and one-hot encode the categorical inputs, then fit a regularised logistic regression.

    One indexer covers all columns, so their vocabularies are counted in a single
    pass. Values unseen in training fall into an extra bucket instead of failing.
    """
    indexer = StringIndexer(
        inputCols=CATEGORICAL_FEATURES,
        outputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="items", maxIter=50, regParam=0.001)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def score_recovery(found_fact: DataFrame, stations: DataFrame, last_training_year: int = 2021, scored_year: int = 2022) -> DataFrame:
    """Fit on local years up to ``last_training_year`` and score every item of ``scored_year``.

    The fit passes over its rows once per optimiser iteration, so items with the same
    inputs and label are counted first and weigh as many; scoring stays lazy.
    """
    rows = recovery_features(found_fact, stations)
    past = rows.where(F.col("year") <= last_training_year).groupBy(*CATEGORICAL_FEATURES, "label")
    train = past.agg(F.count(F.lit(1)).cast("double").alias("items")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = recovery_pipeline().fit(train)
    finally:
        train.unpersist()
    # Keep only the coefficients: the training summary holds the session, which must not travel with tasks.
    model = PipelineModel(stages=[*fitted.stages[:-1], fitted.stages[-1].copy()])
    scored = model.transform(rows.where(F.col("year") == scored_year))
    return scored.select(
        "date_and_time",
        "station_id",
        "property_nature",
        "property_type",
        "recovered",
        vector_to_array("probability")[1].alias("probability"),
    )


def recovery_likelihood_model(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Probability that each found item of 2022 goes back to its owner, learned from 2021 and before."""
    s = LostPropertySources(spark, sources_dir)
    return score_recovery(s.found_fact, s.stations)


def daily_station_counts(loss_fact: DataFrame) -> DataFrame:
    """Loss declarations per station and local day, real stations only."""
    return (
        loss_fact.where((F.col("station_id") != F.lit(DEFAULT_MEMBER)) & F.col("date_and_time").isNotNull())
        .groupBy("station_id", local_day("date_and_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("losses"))
    )


def _fading(end: date, half_life_days: int) -> Column:
    """Weight of a ``day``: one at ``end``, half of it ``half_life_days`` earlier."""
    return F.pow(F.lit(0.5), F.date_diff(F.lit(end), "day") / F.lit(half_life_days))


def weekday_forecast(
    daily: DataFrame, horizon_days: int = 28, half_life_days: int = 365, last_day: date | None = None
) -> DataFrame:
    """Forecast each station's daily count as the mean of the same weekday over the whole history, recent days weighing more.

    The state per station and weekday is one weighted sum, so partial sums merge, and those of an earlier
    day only need fading before new days are added. Days with no declaration count as 0 through the
    weights of the calendar and need no rows. Future days are generated per station with ``sequence``. Counts
    after ``last_day`` (by default the last day with a declaration) are not used, but their stations are forecast too.
    """
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    end = last_day or last
    if end is None:
        return daily.sparkSession.createDataFrame(
            [], "station_id string, day date, weekday string, forecast_losses double"
        )
    weekday, weight = F.dayofweek("day").alias("_dow"), _fading(end, half_life_days)
    state = daily.where(F.col("day") <= F.lit(end)).groupBy("station_id", weekday).agg(F.sum(F.col("losses") * weight).alias("_losses"))
    calendar = daily.sparkSession.range(1).select(F.explode(F.sequence(F.lit(min(first, end)), F.lit(end))).alias("day"))
    weights = calendar.groupBy(weekday).agg(F.sum(weight).alias("_days"))  # seven rows
    means = state.join(F.broadcast(weights), "_dow").select("station_id", "_dow", (F.col("_losses") / F.col("_days")).alias("forecast_losses"))
    stations = daily.select("station_id").distinct()
    future = stations.select(
        "station_id",
        F.explode(F.sequence(F.date_add(F.lit(end), 1), F.date_add(F.lit(end), horizon_days))).alias("day"),
    ).withColumn("_dow", F.dayofweek("day"))
    return (
        future.join(means, ["station_id", "_dow"], "left")
        .select(
            "station_id",
            "day",
            F.date_format("day", "E").alias("weekday"),
            F.coalesce("forecast_losses", F.lit(0.0)).alias("forecast_losses"),
        )
    )


def daily_loss_volume_forecast(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Daily loss declarations per station forecast for the four weeks after the last observed day."""
    return weekday_forecast(daily_station_counts(LostPropertySources(spark, sources_dir).loss_fact))


def forecast_backtest(daily: DataFrame, horizon_days: int = 28, half_life_days: int = 365) -> DataFrame:
    """Hold out the last ``horizon_days`` of history, forecast them from the days before, and score.

    One row per station: the root mean squared error of the weekday forecast
    over the held-out days, and that of forecasting zero, as a floor any forecast
    should beat. Squared error suits a mean forecast; with daily counts below one,
    absolute error would favour always forecasting zero. Days without a declaration
    count as 0 on both sides.
    """
    end = daily.agg(F.max("day")).first()[0]
    if end is None:
        return daily.sparkSession.createDataFrame(
            [], "station_id string, held_out_days int, forecast_rmse double, zero_rmse double"
        )
    cutoff = end - timedelta(days=horizon_days)
    forecast = weekday_forecast(daily, horizon_days, half_life_days, cutoff)
    actual = daily.where(F.col("day") > cutoff).select("station_id", "day", "losses")
    joined = forecast.join(actual, ["station_id", "day"], "left").fillna(0, subset=["losses"])
    return joined.groupBy("station_id").agg(
        F.count(F.lit(1)).cast("int").alias("held_out_days"),
        F.sqrt(F.avg(F.pow(F.col("forecast_losses") - F.col("losses"), 2))).alias("forecast_rmse"),
        F.sqrt(F.avg(F.pow(F.col("losses").cast("double"), 2))).alias("zero_rmse"),
    )


def daily_loss_forecast_backtest(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Accuracy of the daily loss forecast per station on the last four weeks, held out."""
    return forecast_backtest(daily_station_counts(LostPropertySources(spark, sources_dir).loss_fact))
