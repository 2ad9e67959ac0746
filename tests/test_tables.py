"""The typed loads, the time dimension and the facts, row for row against pandas."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quaystar.plans import analytics, tables
from quaystar.plans.lost_property import LostPropertySources
from tests import bruteforce as bf


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _micros(ts: pd.Series) -> list:
    return [None if pd.isna(v) else int(v.value // 1000) for v in ts]


def _spark_micros(df, col):
    return df.withColumn(col, F.unix_micros(col))


def _multiset(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_typed_loss_load(spark, folder):
    raw = bf.read(folder, "loss_reports")
    expected = list(zip(
        _micros(bf.parse(raw.date)), raw.gare.where(raw.gare.notna(), bf.DEFAULT), raw.code_uic.where(raw.code_uic.notna(), bf.DEFAULT),
        raw.nature_objets, raw.type_objets, raw.type_enregistrement,
    ))
    got = _spark_micros(tables.loss_reports_typed_load(spark, folder), "date_and_time").collect()
    assert _multiset(got) == _multiset(expected)


def test_typed_found_load(spark, folder):
    raw = bf.read(folder, "found_reports")
    expected = list(zip(
        _micros(bf.parse(raw.date)), _micros(bf.parse(raw.date_restitution)),
        raw.gare.where(raw.gare.notna(), bf.DEFAULT), raw.code_uic.where(raw.code_uic.notna(), bf.DEFAULT),
        raw.nature_objets, raw.type_objets, raw.type_enregistrement,
    ))
    df = tables.found_reports_typed_load(spark, folder)
    got = _spark_micros(_spark_micros(df, "date_and_time"), "recovery_date").collect()
    assert _multiset(got) == _multiset(expected)


def test_time_dimension(spark, folder):
    loss, found = bf.read(folder, "loss_reports"), bf.read(folder, "found_reports")
    instants = pd.concat([bf.parse(loss.date), bf.parse(found.date), bf.parse(found.date_restitution)])
    distinct = instants.drop_duplicates()
    local = bf.local(distinct)
    expected = [
        (None,) * 7 if pd.isna(t) else (
            int(t.value // 1000), lt.hour, lt.day, int(lt.isocalendar()[1]), lt.month, lt.year, lt.strftime("%a"),
        )
        for t, lt in zip(distinct, local)
    ]
    got = _spark_micros(tables.time_dimension(spark, folder), "date_and_time").collect()
    assert _multiset(got) == _multiset(expected)


def test_loss_fact_rows(spark, folder):
    fact = bf.loss_fact(folder)
    expected = list(zip(
        _micros(fact.date_and_time), fact.station_id, fact.property_nature, fact.property_type,
        [None if pd.isna(v) else float(v) for v in fact.min_temperature],
        [None if pd.isna(v) else float(v) for v in fact.max_temperature],
        [None if pd.isna(v) else float(v) for v in fact.avg_temperature],
    ))
    df = tables.loss_declaration_fact(spark, folder)
    assert df.select("declaration_id").distinct().count() == df.count()
    got = _spark_micros(df.drop("declaration_id"), "date_and_time").collect()
    assert _multiset(got) == _multiset(expected)


def test_calendar_join_equals_derived_parts(spark, folder):
    s = LostPropertySources(spark, folder)
    parts = ["year", "month", "weekday", "hour"]
    persisted = s.loss_fact.persist()
    try:
        derived = analytics.attach_time_parts(persisted, parts).select("declaration_id", *parts)
        joined = analytics.attach_time_parts(persisted, parts, time=s.time).select("declaration_id", *parts)
        assert derived.exceptAll(joined).count() == 0 and joined.exceptAll(derived).count() == 0
    finally:
        persisted.unpersist()


def test_found_items_needing_repair_rows(spark, folder):
    raw = bf.read(folder, "found_reports")
    d, r = bf.parse(raw.date), bf.parse(raw.date_restitution)
    early = (r < d).fillna(False)
    sub = raw[early]
    expected = list(zip(
        _micros(d[early]), _micros(r[early]), sub.code_uic.where(sub.code_uic.notna(), bf.DEFAULT),
        sub.nature_objets, sub.type_objets,
        [round((a - b).total_seconds() / 3600.0, 9) for a, b in zip(d[early], r[early])],
    ))
    df = analytics.found_items_needing_repair(spark, folder)
    got = [
        tuple(x[:5]) + (round(x[5], 9),)
        for x in _spark_micros(_spark_micros(df, "date_and_time"), "recovery_date").collect()
    ]
    assert _multiset(got) == _multiset(expected)
