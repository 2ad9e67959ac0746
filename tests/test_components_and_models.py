"""Name components against a union-find, the recovery model's quality, and the forecast's shape."""

import unicodedata

import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from quaystar.operators.components import connected_components
from quaystar.plans import models, naming
from quaystar.plans.lost_property import LostPropertySources
from tests import bruteforce as bf


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in pairs:
        by_key.setdefault(key, []).append(node)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_on_a_chain(spark):
    nodes = spark.createDataFrame([(c,) for c in "abcdefg"], "id string")
    edges = spark.createDataFrame([("a", "k1"), ("b", "k1"), ("b", "k2"), ("c", "k2"), ("c", "k3"), ("d", "k3"), ("f", "k4"), ("g", "k4")], "id string, key string")
    got = {r.id: (r.component, r.component_size) for r in connected_components(nodes, edges).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "e": ("e", 1), "f": ("f", 2), "g": ("f", 2)}


def test_long_chain_settles(spark):
    codes = spark.range(500)
    edges = codes.selectExpr("id", "id as key").union(codes.selectExpr("id", "id + 1 as key"))
    got = connected_components(codes, edges).collect()
    assert len(got) == 500 and {(r.component, r.component_size) for r in got} == {(0, 500)}


def test_station_code_components_match_union_find(spark, sf001):
    pairs, nodes = set(), set()
    reg = bf.read(sf001, "station_registry")
    named = [(f["uic_code"], f["alias_libelle_noncontraint"]) for f in reg.fields if f is not None]
    for name in ("loss_reports", "found_reports"):
        raw = bf.read(sf001, name)
        named += list(zip(raw.code_uic, raw.gare))
    for code, name in named:
        if code is None:
            continue
        nodes.add(code)
        if name is not None:
            pairs.add((code, unicodedata.normalize("NFC", name).strip().casefold()))
    expected = _union_find(sorted(pairs), sorted(nodes))
    got = {r.code_uic: (r.component, r.component_size) for r in naming.station_code_name_components(spark, sf001).collect()}
    assert got == expected


def test_recovery_model_quality(spark, sf001):
    scored = models.recovery_likelihood_model(spark, sf001)
    s = models.LostPropertySources(spark, sf001)
    expected = s.found_fact.where(F.col("date_and_time").isNotNull()).where(
        F.year(F.convert_timezone(None, F.lit("Europe/Paris"), F.col("date_and_time").cast("timestamp_ntz"))) == 2022
    )
    assert scored.count() == expected.count()
    assert scored.where("probability < 0 or probability > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(
        scored.withColumn("label", F.col("recovered").cast("double"))
    )
    assert auc >= 0.62


def test_forecast_covers_each_station_for_four_weeks(spark, sf001):
    fc = models.daily_loss_volume_forecast(spark, sf001)
    per_station = fc.groupBy("station_id").count().collect()
    assert per_station and all(r["count"] == 28 for r in per_station)
    assert fc.where("forecast_losses < 0").count() == 0


def test_forecast_beats_zero_on_held_out_weeks(spark, sf001):
    rows = models.daily_loss_forecast_backtest(spark, sf001).collect()
    assert rows and all(r.held_out_days == 28 for r in rows)
    total_forecast = sum(r.forecast_rmse for r in rows)
    total_zero = sum(r.zero_rmse for r in rows)
    assert total_forecast < total_zero


def test_forecast_values_match_pandas(spark, sf001):
    fact = bf.loss_fact(sf001)
    real = fact[(fact.station_id != bf.DEFAULT) & fact.date_and_time.notna()]
    days = pd.to_datetime(bf.local(real.date_and_time).dt.strftime("%Y-%m-%d")).rename("day")
    counts = real.groupby([days, "station_id"]).size().unstack(fill_value=0)
    counts = counts.reindex(pd.date_range(days.min(), days.max()), fill_value=0)
    weight = pd.Series(0.5 ** ((days.max() - counts.index).days / 365), counts.index)
    means = counts.mul(weight, axis=0).groupby(counts.index.weekday).sum().div(weight.groupby(counts.index.weekday).sum(), axis=0)
    future = pd.date_range(days.max() + pd.Timedelta(days=1), periods=28)
    expected = {(s, d.date()): means.loc[d.weekday(), s] for s in counts.columns for d in future}
    got = {(r.station_id, r.day): r.forecast_losses for r in models.daily_loss_volume_forecast(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in expected)


def test_whole_history_forecasts_better_than_the_last_eight_weeks(spark, sf001):
    daily = models.daily_station_counts(LostPropertySources(spark, sf001).loss_fact)
    table = daily.toPandas()
    table["day"] = pd.to_datetime(table.day)
    counts = table.pivot(index="day", columns="station_id", values="losses").fillna(0)
    counts = counts.reindex(pd.date_range(table.day.min(), table.day.max()), fill_value=0)
    recent, held_out = counts.iloc[-84:-28], counts.iloc[-28:]
    eight_weeks = recent.groupby(recent.index.weekday).mean().loc[held_out.index.weekday].set_index(held_out.index)
    error = (((held_out - eight_weeks) ** 2).mean() ** 0.5).mean()
    assert models.forecast_backtest(daily).agg({"forecast_rmse": "avg"}).first()[0] < error
